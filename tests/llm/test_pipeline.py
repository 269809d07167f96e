from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_pack_everything(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").withColumn("size", F.lit("extra"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.select("doc_id").distinct().count(), stage(spark, docs, small_root).cache()
        assert docs.columns == columns, name
        assert 0 < docs.select("doc_id").distinct().count() <= before
    pieces = corpus_pipeline.pack_sequences(spark, docs, small_root)
    copies = docs.groupBy("doc_id").count()
    held = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("each"))
    assert held.join(copies, "doc_id").where("n != each * count").count() == 0
    assert held.count() == copies.count()


def test_odd_documents(spark, odd_root):
    assert corpus_pipeline.run(spark, odd_root).count() > 0
