"""Jobs that go on over micro-batches, restarts and late records, on made-up logs."""

import json
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.sources.sinks import BatchFolderSink, last_batch_rows
from keyflow.streaming import balances as balance_streams
from keyflow.streaming import enrichment, overdrafts
from test_streaming import made_up_log


def payment(amount) -> str:
    return json.dumps({"amount": amount, "time": "2026-03-02T00:00:00Z"})


def spells(rows: list[tuple]) -> set[tuple]:
    """Spells below zero of (partition, offset, seconds, key, amount), one account after the other."""
    found = {}
    for key in {r[3] for r in rows}:
        balance, here = 0, None
        for partition, offset, second, _, amount in sorted((r for r in rows if r[3] == key), key=lambda r: (r[2], r[0], r[1])):
            was, balance = balance, balance + amount
            if was >= 0 > balance:
                here = (partition, offset)
                found[here] = [key, second, None, balance]
            elif here and was < 0:
                found[here][3] = min(found[here][3], balance)
                if balance >= 0:
                    found[here][2] = second
    return {(*place, *rest) for place, rest in found.items()}


def test_overdraft_spells_stay_open_over_micro_batches_and_crashes(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    rows = [(rng.randrange(2), i, i // 3, rng.choice("aaaaabc"), rng.randint(-9, 9)) for i in range(240)]
    rows.sort(key=lambda r: (r[2], r[0], r[1]))
    source, out = tmp_path / "log", str(tmp_path / "out")
    source.mkdir()
    write, crashes = BatchFolderSink.write, {"spells": 2, "accounts": 4}

    def failing(sink, df, batch_id):
        write(sink, df, batch_id)
        name = sink.folder.rsplit("/", 1)[1]
        if crashes.get(name) == batch_id:
            del crashes[name]
            raise RuntimeError("simulated crash")

    monkeypatch.setattr(BatchFolderSink, "write", failing)
    monkeypatch.setattr(overdrafts, "COMPACT_EVERY", 3)
    for piece in range(6):
        part = rows[piece * 40 : piece * 40 + 40]
        made_up_log(str(source / f"{piece}.parquet"), [(*r[:4], payment(r[4])) for r in [*part, part[7]]], True)
        time.sleep(0.02)
    for _ in range(2):
        with pytest.raises(Exception, match="simulated crash"):
            overdrafts.run_overdraft_stream(spark, str(source), out, max_files_per_trigger=1)
    got = overdrafts.run_overdraft_stream(spark, str(source), out, max_files_per_trigger=1)
    second = (F.unix_timestamp("opened_at") - F.unix_timestamp(F.lit("2026-03-02 00:00:00"))).alias("opened")
    closed = (F.unix_timestamp("closed_at") - F.unix_timestamp(F.lit("2026-03-02 00:00:00"))).alias("closed")
    expected = spells(rows)
    assert {tuple(r) for r in got.select("log_partition", "log_offset", "key", second, closed, "lowest").collect()} == expected
    assert len({r[2] for r in expected}) == 3 and any(r[4] is None for r in expected)


def test_openings_and_closings_are_published_once_by_a_job_that_runs_until_stopped(spark, tmp_path):
    source, out = tmp_path / "log", str(tmp_path / "out")
    source.mkdir()
    rows = [(0, i, i, "a", payment(amount)) for i, amount in enumerate([-1, -5, 6, -1, 3])]
    query = overdrafts.start_overdraft_stream(spark, str(source), out, every="0 seconds")
    for i, row in enumerate(rows):
        made_up_log(str(source / f"{i}.parquet"), [row], True)
        query.processAllAvailable()
    assert query.isActive
    query.stop()
    published = BatchFolderSink(f"{out}/spells").read(spark)
    assert published.filter("opens").count() == published.filter("closes").count() == 2
    assert [r.lowest for r in overdrafts.overdraft_spells(spark, out).orderBy("log_offset").collect()] == [-6, -1]


def test_late_profile_changes_correct_published_purchases(spark, tmp_path):
    profiles, buys, out = (tmp_path / name for name in ("profiles", "buys", "out"))
    profiles.mkdir()
    buys.mkdir()

    def run():
        left, inner = enrichment.run_purchase_enrichment_stream(spark, str(buys), str(out), profile_source=str(profiles))
        return [sorted(r.value for r in df.collect()) for df in (left, inner)]

    made_up_log(str(profiles / "a.parquet"), [(0, 1, 1, "u", "A"), (0, 1, 1, "u", "A"), (0, 2, 1, "v", "V")], True)
    made_up_log(str(buys / "a.parquet"), [(0, 1, 12, "u", "tea"), (0, 2, 5, "u", "ink"), (0, 3, 5, "v", "oil")], True)
    before = ["Purchase=ink,UserInfo=[A]", "Purchase=oil,UserInfo=[V]"]
    assert run() == [[*before, "Purchase=tea,UserInfo=[A]"]] * 2
    made_up_log(str(profiles / "b.parquet"), [(0, 3, 10, "u", "B")], True)
    assert run() == [[*before, "Purchase=tea,UserInfo=[B]"]] * 2
    made_up_log(str(profiles / "c.parquet"), [(0, 4, 11, "u", None)], True)
    assert run() == [[*before, "Purchase=tea,UserInfo=null"], before]
    assert run() == [[*before, "Purchase=tea,UserInfo=null"], before]


def test_compaction_keeps_the_last_row_of_each_key_and_removes_replaced_files(spark, tmp_path):
    sink = BatchFolderSink(str(tmp_path / "t"), key=["k"], compact_every=4)
    for batch in range(11):
        sink.write(spark.createDataFrame([(batch % 3, batch), (100 + batch, batch)], "k long, v long"), batch)
    stored = [p for p in (tmp_path / "t").rglob("part-*.parquet") if "_commits" not in str(p)]
    assert len({p.parent for p in stored}) < 11
    reader = BatchFolderSink(str(tmp_path / "t"), key=["k"])
    last = {r.k: r.v for r in last_batch_rows(reader.read(spark), ["k"]).collect()}
    assert last == {0: 9, 1: 10, 2: 8} | {100 + b: b for b in range(11)}
    sink.compact(spark, remove_now=True)
    assert {(r.k, r.v, r.batch) for r in reader.read(spark).collect()} == {(k, v, v) for k, v in last.items()}
    assert len({p.parent for p in (tmp_path / "t").rglob("part-*.parquet") if "_commits" not in str(p)}) == 1


def test_runs_of_send_numbers_grow_with_gaps_only():
    runs = np.zeros((0, 2), np.int64)
    rng = random.Random(3)
    numbers, seen = rng.sample(range(2000), 1900), set()
    for i in range(0, 1900, 100):
        new = np.array(numbers[i : i + 100])
        assert not balance_streams.in_runs(new, runs).any()
        runs = balance_streams.with_numbers(runs, new)
        seen |= set(new.tolist())
        assert balance_streams.in_runs(np.arange(2000), runs).tolist() == [n in seen for n in range(2000)]
    assert len(balance_streams.with_numbers(runs, np.array(sorted(set(range(2000)) - seen)))) == 1
