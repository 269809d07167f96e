"""Recover what refining dropped from new raw files, and append it to the processed table once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.operators.recovery import recover
from citypulse.sources import lake
from citypulse.streaming.refine import raw_file_stream
from citypulse.streaming.runner import batch_folder, per_batch


def recover_rejects(spark: SparkSession, raw_root: str, processed_path: str, home: str) -> DataFrame:
    """Repair and replay the rejects of every raw file that no earlier run has seen; what became of all so far.

    Run it after the refine job: positions are taken from the readings in ``processed_path``, to whose
    event days the recovered readings are added. ``home`` keeps the progress and the outcomes, in which
    rows with a reason are the quarantine (see ``operators.recovery.recover``). A run without
    new files, or one that repeats a batch after a stop, adds nothing twice.
    """
    outcomes = f"{home}/outcomes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(folder: str) -> None:
            kept = batch_folder(outcomes, batch_id)
            recover(batch, lake.read_processed(batch.sparkSession, processed_path)).write.mode("overwrite").parquet(kept)
            lake.write_processed(batch.sparkSession.read.parquet(kept).where("reason is null"), folder, mode="overwrite")

        lake.append_once(spark, write, f"{home}/staged/{batch_id}", processed_path)

    per_batch(raw_file_stream(spark, raw_root), handle, f"{home}/stream")
    return spark.read.parquet(outcomes).drop("batch")
