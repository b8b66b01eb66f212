"""Erased profiles leave every stored file, and strict jobs stop where the report says, on made-up logs."""

import pyarrow.parquet as pq
import pytest

from keyflow.plans import balances, colors, erasure, words
from keyflow.plans.strict_runs import strict_run_stops
from keyflow.session import shared_dir
from keyflow.sources.logs import read_log
from test_streaming import made_up_log


def stored_texts(folder) -> str:
    """All texts in the files under ``folder``."""
    texts = [str(pq.read_table(p).to_pylist()) if p.suffix == ".parquet" else p.read_bytes().decode("latin-1")
             for p in folder.rglob("*") if p.is_file()]
    return "\n".join(texts)


def test_erased_profiles_are_in_no_stored_file(spark, tmp_path):
    made_up_log(str(tmp_path / "profile_log.parquet"), [
        (0, 1, 1, "u", "First=Secret"), (0, 2, 20, "u", None), (0, 3, 30, "u", "First=Back"), (0, 4, 1, "v", "First=Val"),
        *[(1, i, 1, f"user{i}", "First=Kept") for i in range(40)]], True)
    made_up_log(str(tmp_path / "purchase_log.parquet"), [
        (0, 1, 5, "u", "tea,UserInfo=[x]"), (0, 2, 25, "u", "ink"), (0, 3, 35, "u", "oil"), (0, 4, 35, "v", ""),
        *[(1, i, 9, f"user{i}", "pen") for i in range(40)]], True)
    logs = [read_log(spark, str(tmp_path), name) for name in ("purchase_log", "profile_log")]
    out, shared = tmp_path / "out", shared_dir(spark).removeprefix("file:")
    left, inner = erasure.store_enriched(spark, *logs, str(out))
    assert "Secret" in stored_texts(out)
    before = {p for p in out.rglob("*.parquet")}
    erasure.erase_deleted(left, logs[1])
    erasure.erase_deleted(inner, logs[1], keep_purchases=False)
    assert "Secret" not in stored_texts(out) + stored_texts(type(tmp_path)(shared))
    assert len(before & {p for p in out.rglob("*.parquet")}) > len(before) / 2
    rows = {r.log_offset: (r.value, r.erased) for r in left.read().filter("log_partition = 0").collect()}
    assert rows == {1: ("Purchase=tea,UserInfo=[x],UserInfo=null", True), 2: ("Purchase=ink,UserInfo=null", False),
                    3: ("Purchase=oil,UserInfo=[First=Back]", False), 4: ("Purchase=,UserInfo=[First=Val]", False)}
    assert {r.log_offset for r in inner.read().filter("log_partition = 0").collect()} == {3, 4}
    version = left._version()
    erasure.erase_deleted(left, logs[1])
    assert left._version() == version


def test_strict_jobs_stop_where_the_report_says(spark, tmp_path):
    good = '{"amount":1,"time":"2026-03-02T00:00:00Z"}'
    bad = {"word_lines": (None, "null_value"), "color_votes": ("ann,", "missing_colour"), "bank_txns": ('{"amount":1}', "bad_time")}
    fine = {"word_lines": "a b", "color_votes": "ann,red", "bank_txns": good}
    jobs = {"word_lines": words.run_word_count, "color_votes": colors.run_favourite_color, "bank_txns": balances.run_account_balance}
    for log, (value, _) in bad.items():
        made_up_log(str(tmp_path / f"{log}.parquet"), [(0, 1, 1, "k", fine[log]), (0, 5, 2, "k", value), (0, 5, 2, "k", value),
                                                      (0, 9, 3, "k", fine[log]), (1, 2, 1, "k", fine[log])], log == "bank_txns")
    stops = {r.log: r for r in strict_run_stops(spark, str(tmp_path)).collect()}
    assert {log: (r.log_partition, r.log_offset, r.reason, r.unread, r.stops) for log, r in stops.items()} == {
        log: (0, 5, reason, 2, 1) for log, (_, reason) in bad.items()}
    for log, job in jobs.items():
        records = read_log(spark, str(tmp_path), log)
        with pytest.raises(Exception, match=rf"{bad[log][1]}\) at partition 0 offset 5"):
            job(records, str(tmp_path / f"{log}-strict"), strict=True)
        assert job(records.filter("log_offset <> 5"), str(tmp_path / f"{log}-good"), strict=True).count() > 0
