"""Archives against a plain computation. Pages are made up."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.errors import PythonException

from citypulse.llm.warc import inflate, normalise, read_archives, records, write_archives

BLOCK = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


PAYLOADS = [None, "", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n\r\nb", "same", "same", "same", "\n", "z" * 200_000, "\U0001f600\r\n"]


@pytest.mark.parametrize("least", [0, 3, 5])
def test_pages_come_back(spark, tmp_path, least):
    rows = [(i, None if i == 4 else f"http://x/{i}\r\nbad", p, "d") for i, p in enumerate(PAYLOADS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    folder = f"file://{tmp_path}/w"
    write_archives(pages, f"{folder}/streams", least_bytes=least)
    index = normalise(spark, f"{folder}/streams", folder)
    got = {r.record_id: r for r in read_archives(index.orderBy("length")).collect()}
    assert len(got) == len(PAYLOADS)
    for i, payload in enumerate(p or "" for p in PAYLOADS):
        equal = [j for j, p in enumerate(PAYLOADS) if (p or "") == payload]
        first = max(equal) if len(payload.encode()) >= least else i
        r = got[f"<urn:page:{i}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload.encode()), sha1(payload))
        assert r.refers_to == (f"<urn:page:{first}>" if first != i else None)
        assert r.record_type == ("revisit" if first != i else "response")
        assert r.payload == (payload.encode() if first == i else None)


def test_each_record_is_a_member(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"text {i}") for i in range(20)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"file://{tmp_path}/s")
    (stream,) = tmp_path.glob("s/*.gz")
    assert stream.read_bytes().count(b"\x1f\x8b\x08") == 1
    for path, offset, length in normalise(spark, f"file://{tmp_path}/s", f"file://{tmp_path}").select("path", "offset", "length").collect():
        with open(path.removeprefix("file://"), "rb") as f:
            f.seek(offset)
            assert gzip.decompress(f.read(length)).startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/s")
    assert read_archives(normalise(spark, f"file://{tmp_path}/s", f"file://{tmp_path}")).count() == 0


def test_pages_without_key(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "same"), (7, "u", "same"), (None, "u", "own")], "page_id long, url string, html string")
    write_archives(pages, f"file://{tmp_path}/s")
    got = read_archives(normalise(spark, f"file://{tmp_path}/s", f"file://{tmp_path}")).select("record_id", "record_type", "refers_to").collect()
    none, seven = "<urn:page:>", "<urn:page:7>"
    assert set(map(tuple, got)) == {(none, "response", None), (none, "revisit", seven), (seven, "response", None)}


def test_damaged_archive(spark, tmp_path):
    # Deliberately cut short.
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad/x.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort"))
    with pytest.raises(PythonException, match="ends inside a record"):
        normalise(spark, f"file://{tmp_path}/bad", f"file://{tmp_path}/out")


def test_members_in_one_stream():
    stream = io.BytesIO(gzip.compress(BLOCK) + b"\0" * 3_000_000 + gzip.compress(BLOCK * 2) + b"\0")
    assert [b for _, b in records(inflate(stream))] == [b"hi"] * 3


def test_stream_cut_behind_a_whole_record():
    packer = zlib.compressobj(wbits=31)
    whole = packer.compress(BLOCK) + packer.flush(zlib.Z_SYNC_FLUSH)
    rest = packer.compress(BLOCK) + packer.flush()
    assert len(list(records(inflate(io.BytesIO(whole + rest))))) == 2
    for cut in (whole, whole + rest[:-1]):  # deliberately cut short
        with pytest.raises(ValueError, match="ends inside its compressed stream"):
            list(records(inflate(io.BytesIO(cut))))
