"""A log moved to more partitions keeps every record and every key's order."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.functions.binary import murmur2
from keyflow.plans.repartition import MOVED_COLUMNS, producer_partition, transaction_log_repartition
from keyflow.sources.logs import read_log


def plain_murmur2(data: bytes) -> int:
    """The published hash, byte by byte."""
    m, h = 0x5BD1E995, 0x9747B28C ^ len(data)
    for at in range(0, len(data) - 3, 4):
        k = int.from_bytes(data[at:at + 4], "little") * m % 2**32
        h = h * m % 2**32 ^ (k ^ k >> 24) * m % 2**32
    if len(data) % 4:
        h = (h ^ int.from_bytes(data[len(data) // 4 * 4:], "little")) * m % 2**32
    h = (h ^ h >> 13) * m % 2**32
    return h ^ h >> 15


def test_keys_go_where_producers_send_them(spark):
    keys = ["abc", "", "a", "ab", "abcd", "omnibus.settlement", "Ünïcode", "漢字かな", "x" * 5003, None]
    rows = spark.createDataFrame([(key,) for key in keys], "key string").select("key", murmur2(F.col("key")).alias("h"),
                                                                                producer_partition(F.col("key"), 12).alias("p")).collect()
    assert {r.key: r.h for r in rows} == {key: None if key is None else plain_murmur2(key.encode()) for key in keys}
    assert [(r.h & 0x7FFFFFFF, r.p) for r in rows if r.key == "abc"] == [(479470107, 3)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_moved_log_keeps_records_and_order(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    moved = transaction_log_repartition(spark, path)
    assert moved.columns == MOVED_COLUMNS
    got = moved.toPandas().sort_values(["log_ts", "log_partition", "log_offset"])
    old = read_log(spark, path, "bank_txns").distinct()
    assert moved.select(*old.columns).exceptAll(old).count() == 0 and len(got) == old.count()
    assert (got["new_offset"] == got.groupby("new_partition").cumcount()).all()
    keyed = got[got["key"].notna()]
    assert keyed["new_partition"].tolist() == [(plain_murmur2(key.encode()) & 0x7FFFFFFF) % 12 for key in keyed["key"]]
    bare = got[got["key"].isna()]
    assert (bare["new_partition"] == bare["log_partition"] % 12).all()


def test_files_hold_one_stretch_of_offsets_in_order(spark, data_root):
    moved = transaction_log_repartition(spark, os.path.join(data_root, "sf0.001"), partitions=3)
    for path in moved.inputFiles():
        offsets = pq.read_table(path.removeprefix("file://"), columns=["new_offset"], partitioning=None)["new_offset"].to_pylist()
        assert offsets == list(range(offsets[0], offsets[0] + len(offsets)))
