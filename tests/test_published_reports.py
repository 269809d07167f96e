"""Saved reports as files that read back exactly."""

import csv

from citypulse.operators.analytics import district_heatmap
from citypulse.plans import reports
from citypulse.plans.defaults import AS_OF
from citypulse.sources.lake import publish_file
from citypulse.sources.tables import readings


def test_each_report_is_one_file(spark, odd_root, tmp_path):
    published = {r.query: r for r in reports.publish_saved_reports(spark, odd_root, AS_OF, str(tmp_path)).collect()}
    assert set(published) == {"device_summary", "district_heatmap", "zscore_year_baseline", "processing_health"}
    before = {p: p.read_bytes() for p in tmp_path.rglob("*.csv")}
    assert len(before) == 4
    for r in published.values():
        assert r.results_path.startswith(f"file:{tmp_path}")
        with open(r.results_path.removeprefix("file:"), newline="", encoding="utf-8") as f:
            rows = list(csv.reader(f))
        assert len(rows) == r.row_count + 1
        if r.query == "district_heatmap":
            want = district_heatmap(readings(spark, odd_root), AS_OF)
            assert rows[0] == want.columns
            assert [row[0] for row in rows[1:]] == [x[0] or "" for x in want.collect()]
    later = reports.publish_saved_reports(spark, odd_root, "2027-01-01", str(tmp_path))
    assert later.count() == 4 and {p: p.read_bytes() for p in before} == before


def test_text_stays_as_it_is(spark, tmp_path):
    texts = [None, "", " a ", 'say "x", y', "b\\", "é"]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "t string, i int").repartition(3).orderBy("i")
    count, path = publish_file(rows, "texts", str(tmp_path / "t"))
    with open(path.removeprefix("file:"), encoding="utf-8") as f:
        assert f.read() == 't,i\n,0\n"",1\n a ,2\n"say ""x"", y",3\nb\\,4\né,5\n'
    assert count == 6
