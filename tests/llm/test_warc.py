"""Web archives: a round trip through files, read in ranges of any size."""

import base64
import gzip
import hashlib
import random

import pytest

from keyflow.llm.warc import archived_pages, gzip_record, read_records, write_pages

SCHEMA = "page_id long, url string, html string, digest string, response_id int"


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_come_back_whole(spark, tmp_path, small_ranges):
    rng = random.Random(2)
    pages = {i: "".join(chr(rng.randint(32, 2000)) for _ in range(rng.randint(0, 900))) for i in range(1, 90)}
    pages |= {100: pages[7], 101: pages[7], 102: None, 103: "", 104: "\r\n\r\nWARC/1.1\r\n\r\n\0"}
    rows = [(i, f"http://x.org/{i}?a=é b\r\nWARC-Type: no", html, "own", 3) for i, html in pages.items()]
    write_pages(spark.createDataFrame([*rows, (None, None, "no id", None, None)], SCHEMA), str(tmp_path / "warc"))
    got = {r.record_id.removeprefix("urn:x-page:"): r for r in read_records(spark, str(tmp_path / "warc")).collect()}
    revisits = {"7": "101", "100": "101", "102": "103"}
    assert len(got) == len(pages) + 1
    assert got[""].payload == b"no id" and got[""].url is None
    for i, html in pages.items():
        record, payload = got[str(i)], (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), digest(payload))
        first = revisits.get(str(i))
        assert record.record_type == ("revisit" if first else "response")
        assert record.refers_to == (first and f"urn:x-page:{first}")
        assert record.payload == (None if first else payload)


def test_files_are_plain_gzip_even_with_very_large_pages(spark, tmp_path):
    rows = [(1, "http://x.org", "a" * (17 << 20)), (2, "http://x.org", "b"), (3, None, "c" * (16 << 20))]
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("part-*"))
    assert data.count(b"WARC/1.1\r\n") == 5
    got = read_records(spark, str(tmp_path / "warc")).filter("record_type = 'response'")
    assert sorted(r.payload_bytes for r in got.collect()) == [1, 16 << 20, 17 << 20]


def test_chance_markers_inside_records_do_no_harm(spark, tmp_path, small_ranges):
    rng = random.Random(4)
    payloads = [b"".join(rng.choice([b"\x1f\x8b\x08", b"\x1f\x8b\x08\x00", rng.randbytes(9)]) for _ in range(n))
                for n in (5, 4000, 1, 2500, 0, 700)]
    (tmp_path / "warc").mkdir()
    members = [gzip_record({"WARC-Type": "resource", "WARC-Record-ID": f"<{i}>"}, p) for i, p in enumerate(payloads)]
    stored = [gzip.compress(gzip.decompress(m), compresslevel=0) for m in members]
    (tmp_path / "warc" / "one.warc").write_bytes(b"".join(stored))
    got = {r.record_id: r.payload for r in read_records(spark, str(tmp_path / "warc")).collect()}
    assert got == {str(i): p for i, p in enumerate(payloads)}


def test_damaged_archives_fail(spark, tmp_path):
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "one.warc").write_bytes(gzip_record({"WARC-Type": "resource"}, b"text")[:-12])
    with pytest.raises(Exception, match="ends within a record"):
        read_records(spark, str(tmp_path / "cut")).collect()


def test_archived_pages(spark, tmp_path, data_root):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    got = archived_pages(spark, f"{data_root}/sf0.01").collect()
    last = {}
    for i in sorted(pages):
        last[pages[i] or ""] = i
    assert len(got) == len(pages)
    for r in got:
        payload, first = (pages[r.page_id] or "").encode(), last[pages[r.page_id] or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
