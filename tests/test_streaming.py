"""Streaming jobs equal their batch forms when the log lands in pieces and the job restarts between them."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from keyflow.plans import balances, colors, enrichment, words
from keyflow.sources.logs import drop_copies, read_log
from keyflow.streaming import balances as sb
from keyflow.streaming import colors as sc
from keyflow.streaming import enrichment as se
from keyflow.streaming import words as sw

PIECES = 3


def land_in_pieces(src_file: str, cuts):
    """Split a log file by append time at ``cuts``; yield folders that grow by one piece each time."""
    table = pq.read_table(src_file)
    table = table.sort_by([("log_ts", "ascending"), ("log_partition", "ascending"), ("log_offset", "ascending")])
    folder = tempfile.mkdtemp(prefix="landing-")
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        mask = None
        if bounds[i] is not None:
            mask = pc.greater_equal(table["log_ts"], bounds[i])
        if bounds[i + 1] is not None:
            upper = pc.less(table["log_ts"], bounds[i + 1])
            mask = upper if mask is None else pc.and_(mask, upper)
        piece = table if mask is None else table.filter(mask)
        pq.write_table(piece, os.path.join(folder, f"piece-{i:03d}.parquet"))
        yield folder


def time_cuts(src_file: str):
    ts = pq.read_table(src_file, columns=["log_ts"])["log_ts"]
    lo, hi = pc.min(ts).as_py(), pc.max(ts).as_py()
    return [lo + (hi - lo) * k / PIECES for k in range(1, PIECES)]


def run_in_pieces(data_dir, table, job):
    src = os.path.join(data_dir, f"{table}.parquet")
    out = tempfile.mkdtemp(prefix="stream-out-")
    result = None
    for folder in land_in_pieces(src, time_cuts(src)):
        result = job(folder, out)
    return result


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_word_count_stream(spark, small):
    got = run_in_pieces(small, "word_lines", lambda f, o: sw.run_word_count_stream(spark, f, o))
    lines = read_log(spark, small, "word_lines")
    assert_same_rows(got.toPandas(), words.count_words(words.tokens_of(words.line_records(lines))).toPandas())


def test_word_count_changelog_stream(spark, small):
    got = run_in_pieces(small, "word_lines", lambda f, o: sw.run_word_count_changelog_stream(spark, f, o))
    lines = read_log(spark, small, "word_lines")
    assert_same_rows(got.toPandas(), words.word_changelog(words.tokens_of(words.line_records(lines))).toPandas())


def test_favourite_color_streams(spark, small):
    votes = read_log(spark, small, "color_votes")
    accepted = colors.accepted_votes(colors.vote_records(votes))
    got = run_in_pieces(small, "color_votes", lambda f, o: sc.run_favourite_color_stream(spark, f, o))
    assert_same_rows(got.toPandas(), colors.colour_counts(colors.user_colours(accepted)).toPandas())
    got = run_in_pieces(small, "color_votes", lambda f, o: sc.run_favourite_color_changelog_stream(spark, f, o))
    assert_same_rows(got.toPandas(), colors.colour_changelog(accepted).toPandas())


def test_balance_streams(spark, small):
    log = read_log(spark, small, "bank_txns")
    got = run_in_pieces(small, "bank_txns", lambda f, o: sb.run_account_balance_stream(spark, f, o))
    assert_same_rows(got.toPandas(), balances.balance_table(balances.accepted_transactions(log)).toPandas())
    got = run_in_pieces(small, "bank_txns", lambda f, o: sb.run_account_balance_changelog_stream(spark, f, o))
    assert_same_rows(got.toPandas(), balances.balance_changelog(balances.accepted_transactions(log)).toPandas())
    got = run_in_pieces(small, "bank_txns", lambda f, o: sb.run_transaction_resend_dedup_stream(spark, f, o))
    expected = balances.drop_resends(log).select(*balances.LOG_COLUMNS)
    assert_same_rows(got.select(*balances.LOG_COLUMNS).toPandas(), expected.toPandas())
    got = run_in_pieces(small, "bank_txns", lambda f, o: sb.run_transaction_decode_stream(spark, f, o))
    expected = balances.typed_rows(balances.decoded(drop_copies(log)))
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_balance_changelog_decodes_every_staged_record_once(spark, monkeypatch):
    folder, out = (tempfile.mkdtemp(prefix="once-") for _ in range(2))
    payment = '{"amount":1,"time":"2026-03-02T00:00:00Z"}'
    made_up_log(os.path.join(folder, "a.parquet"), [(0, i, i, f"account{i % 50}", payment) for i in range(500)], True)
    decoded_rows, decode = spark.sparkContext.accumulator(0), sb.decoded

    def counted(batches):
        for batch in batches:
            decoded_rows.add(len(batch))
            yield batch

    monkeypatch.setattr(sb, "decoded", lambda rows: decode(rows.mapInPandas(counted, rows.schema)))
    assert sb.run_account_balance_changelog_stream(spark, folder, out).count() == 500
    assert decoded_rows.value == 500


def test_purchase_enrichment_stream(spark, small):
    profiles_file = os.path.join(small, "profile_log.parquet")
    purchases_file = os.path.join(small, "purchase_log.parquet")
    cuts = time_cuts(purchases_file)
    out = tempfile.mkdtemp(prefix="stream-out-")
    left = inner = None
    for prof_dir, buy_dir in zip(land_in_pieces(profiles_file, cuts), land_in_pieces(purchases_file, cuts)):
        left, inner = se.run_purchase_enrichment_stream(spark, buy_dir, out, profile_source=prof_dir)
    rows = enrichment.profile_as_of(enrichment.purchases(read_log(spark, small, "purchase_log")),
                                    enrichment.profile_records(read_log(spark, small, "profile_log")))
    expected = rows.select("log_partition", "log_offset", "key",
                           enrichment.enriched_value(F.col("value"), F.col("profile")).alias("value"))
    assert_same_rows(left.toPandas(), expected.toPandas())
    matched = rows.filter(F.col("profile").isNotNull()).select(
        "log_partition", "log_offset", "key", enrichment.enriched_value(F.col("value"), F.col("profile")).alias("value"))
    assert_same_rows(inner.toPandas(), matched.toPandas())


def test_custom_fold_stream_equals_batch(spark, small):
    from keyflow.operators.fold import fold_by_key, fold_by_key_stream
    from keyflow.streaming.common import append_to_folder

    def typed(df):
        return balances.typed_rows(balances.decoded(df)).select(
            "key", "log_ts", "log_partition", "log_offset", "amount", F.unix_millis("event_time").alias("event_ms"))

    order = ["log_ts", "log_partition", "log_offset"]

    def job(folder, out):
        stream = sb.transaction_records(spark, folder, None, None)
        folded = fold_by_key_stream(typed(stream), "key", order, balances.balance_initial, balances.balance_step,
                                    balances.BALANCE_STATE, carry=["log_partition", "log_offset"])
        append_to_folder(folded, f"{out}/folded", out, "folded")
        return spark.read.parquet(f"{out}/folded")

    got = run_in_pieces(small, "bank_txns", job)
    log = read_log(spark, small, "bank_txns")
    expected = fold_by_key(typed(drop_copies(log)), "key", order, balances.balance_initial,
                           balances.balance_step, balances.BALANCE_STATE, emit_every=True,
                           carry=["log_partition", "log_offset"])
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_streams_over_an_empty_landing_folder(spark):
    source = tempfile.mkdtemp(prefix="landing-empty-")
    assert sw.run_word_count_stream(spark, source, tempfile.mkdtemp(prefix="out-")).count() == 0
    assert sb.run_account_balance_stream(spark, source, tempfile.mkdtemp(prefix="out-")).count() == 0


def test_crash_after_sink_write_replays_without_double_counting(spark, small):
    from keyflow.sources.sinks import BatchFolderSink
    from keyflow.streaming.common import drop_copies_stream, log_stream, run_until_drained

    src = os.path.join(small, "word_lines.parquet")
    out = tempfile.mkdtemp(prefix="stream-out-")
    sink = BatchFolderSink(f"{out}/updates")
    attempts = {"armed": False, "crashed_batch": None}

    def crash_once_after_write(df, batch_id):
        sink.write(df, batch_id)
        if attempts["armed"] and attempts["crashed_batch"] is None:
            attempts["crashed_batch"] = batch_id
            raise RuntimeError("simulated crash after the sink write")

    def run(folder):
        lines = drop_copies_stream(log_stream(spark, folder, "word_lines"))
        counts = words.tokens_of(lines).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))
        run_until_drained(counts.writeStream.outputMode("update").foreachBatch(crash_once_after_write), out, "c")

    pieces = land_in_pieces(src, time_cuts(src))
    run(next(pieces))
    folder = next(pieces)
    attempts["armed"] = True
    with pytest.raises(Exception, match="simulated crash"):
        run(folder)
    run(folder)
    for folder in pieces:
        run(folder)
    got = sw.current_counts(sink.read(spark, "word string, count long"), "word")
    lines = read_log(spark, small, "word_lines")
    assert_same_rows(got.toPandas(), words.count_words(words.tokens_of(words.line_records(lines))).toPandas())
    committed = spark.read.parquet(sink.commits).groupBy("batch").count().collect()
    assert {r.batch: r["count"] for r in committed}.get(attempts["crashed_batch"]) == 2


def test_cut_inside_equal_append_times(spark):
    # Made-up transactions: two records share an append time across log partitions, and
    # the second landed piece starts between them (plus a landed copy of the first).
    import datetime as dt

    import pyarrow as pa

    t0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(milliseconds=250)
    value = '{"name":"a","amount":5,"time":"2026-03-02T12:00:00Z"}'
    rows = [(0, 10, t0, "a", value, 1, 1), (1, 20, t1, "a", value, 1, 2), (2, 30, t1, "b", value, 1, 3),
            (2, 31, t1 + dt.timedelta(seconds=1), "b", value, 1, 4)]
    schema = pa.schema([("log_partition", pa.int32()), ("log_offset", pa.int64()),
                        ("log_ts", pa.timestamp("us", tz="UTC")), ("key", pa.string()), ("value", pa.string()),
                        ("producer_id", pa.int64()), ("producer_seq", pa.int64())])

    def table(rs):
        return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rs], schema=schema)

    folder = tempfile.mkdtemp(prefix="landing-tie-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    pq.write_table(table(rows[:2]), os.path.join(folder, "piece-000.parquet"))
    sb.run_transaction_decode_stream(spark, folder, out)
    pq.write_table(table([rows[1], *rows[2:]]), os.path.join(folder, "piece-001.parquet"))
    got = sb.run_transaction_decode_stream(spark, folder, out)
    assert sorted(r.log_offset for r in got.collect()) == [10, 20, 30, 31]


def made_up_log(path, rows, producer=False):
    """Write made-up records (partition, offset, seconds, key, value) as one landed file."""
    import datetime as dt

    import pyarrow as pa

    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    fields = [("log_partition", pa.int32()), ("log_offset", pa.int64()), ("log_ts", pa.timestamp("us", tz="UTC")),
              ("key", pa.string()), ("value", pa.string())] + [("producer_id", pa.int64()), ("producer_seq", pa.int64())] * producer
    full = [(p, o, start + dt.timedelta(seconds=t), k, v, None, None) for p, o, t, k, v in rows]
    schema = pa.schema(fields)
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in full], schema=schema), path)


def test_a_lagging_log_partition_loses_nothing(spark):
    folder, out, decoded_out = (tempfile.mkdtemp(prefix="lag-") for _ in range(3))
    payment = '{"amount":1,"time":"2026-03-02T00:00:00Z"}'
    rows = {p: [(p, i, i, "a", f"word{i}") for i in range(50)] for p in (0, 1)}
    for p in (0, 1):
        # The second partition covers the same times but lands only after a whole run; some copies come with it.
        made_up_log(os.path.join(folder, f"lines-{p}.parquet"), rows[p] + rows[0][:5])
        counts = sw.run_word_count_stream(spark, folder, out, glob="lines-*")
        made_up_log(os.path.join(folder, f"txns-{p}.parquet"), [(*r[:4], payment) for r in rows[p] + rows[0][:5]], True)
        typed = sb.run_transaction_decode_stream(spark, folder, decoded_out, glob="txns-*")
    assert {r["count"] for r in counts.collect()} == {2} and counts.count() == 50
    assert typed.count() == 100


def test_purchases_get_the_profile_of_their_own_time_under_any_cut(spark):
    profiles, buys, out = (tempfile.mkdtemp(prefix="cut-") for _ in range(3))
    made_up_log(os.path.join(profiles, "a.parquet"), [(0, 1, 1, "u", "A")], True)
    made_up_log(os.path.join(profiles, "b.parquet"), [(0, 2, 10, "u", "B"), (0, 3, 20, "u", None)], True)
    made_up_log(os.path.join(buys, "a.parquet"), [(0, 1, 12, "u", "late"), (0, 2, 0, "u", "early")], True)
    se.run_purchase_enrichment_stream(spark, buys, out, profile_source=profiles, max_files_per_trigger=1)
    made_up_log(os.path.join(buys, "b.parquet"), [(0, 3, 5, "u", "first"), (0, 4, 25, "u", "gone")], True)
    left, inner = se.run_purchase_enrichment_stream(spark, buys, out, profile_source=profiles, max_files_per_trigger=1)
    assert sorted(r.value for r in left.collect()) == [
        "Purchase=early,UserInfo=null", "Purchase=first,UserInfo=[A]", "Purchase=gone,UserInfo=null",
        "Purchase=late,UserInfo=[B]"]
    assert sorted(r.value for r in inner.collect()) == ["Purchase=first,UserInfo=[A]", "Purchase=late,UserInfo=[B]"]


def test_new_profiles_reach_the_join_with_purchases_without_another_one(spark, monkeypatch):
    profiles, buys, out = (tempfile.mkdtemp(prefix="joins-") for _ in range(3))
    made_up_log(os.path.join(profiles, "a.parquet"), [(0, 1, 1, "u", "A"), (0, 2, 2, "nobody", "B"), (0, 3, 3, None, "C")], True)
    made_up_log(os.path.join(buys, "a.parquet"), [(0, 1, 5, "u", "x"), (0, 2, 6, "new", "y"), (0, 3, 7, None, "z"), (0, 4, 8, "u", None)], True)
    plans, as_of = [], se.profile_as_of

    def planned(purchases, known):
        plans.append(known._jdf.queryExecution().optimizedPlan().toString())
        return as_of(purchases, known)

    monkeypatch.setattr(se, "profile_as_of", planned)
    left, inner = se.run_purchase_enrichment_stream(spark, buys, out, profile_source=profiles)
    # The one join left narrows down the profiles stored before.
    assert plans and all(plan.count("LeftSemi") <= 1 for plan in plans)
    assert sorted(r.value for r in left.collect()) == ["Purchase=x,UserInfo=[A]", "Purchase=y,UserInfo=null"]
    assert [r.value for r in inner.collect()] == ["Purchase=x,UserInfo=[A]"]


def test_changelog_goes_on_after_a_crash_and_from_any_stream(spark, monkeypatch):
    from keyflow.sources.logs import read_log_stream
    from keyflow.sources.sinks import BatchFolderSink

    folder, out = (tempfile.mkdtemp(prefix="crash-") for _ in range(2))
    write, armed = BatchFolderSink.write, []

    def crash_before_changelog(sink, df, batch_id):
        if armed and sink.folder.endswith("changelog"):
            armed.clear()
            raise RuntimeError("simulated crash before the changelog write")
        write(sink, df, batch_id)

    monkeypatch.setattr(BatchFolderSink, "write", crash_before_changelog)

    def run():
        return sw.run_word_count_changelog_stream(spark, read_log_stream(spark, folder, "word_lines"), out)

    made_up_log(os.path.join(folder, "a.parquet"), [(0, 1, 1, None, "red red blue")])
    run()
    made_up_log(os.path.join(folder, "b.parquet"), [(0, 2, 2, None, "blue red")])
    armed.append(True)
    with pytest.raises(Exception, match="simulated crash"):
        run()
    rows = run().orderBy("log_offset", "pos").collect()
    assert [(r.word, r["count"]) for r in rows] == [("red", 1), ("red", 2), ("blue", 1), ("blue", 2), ("red", 3)]


def folder_table(table, files, producer=True):
    """A data folder with a made-up log table that consists of several files."""
    data_dir = tempfile.mkdtemp(prefix="folder-table-")
    os.mkdir(os.path.join(data_dir, f"{table}.parquet"))
    for i, rows in enumerate(files):
        made_up_log(os.path.join(data_dir, f"{table}.parquet", f"part-{i}.parquet"), rows, producer)
    return data_dir


def test_streams_read_tables_that_are_folders_of_files(spark):
    payment = '{"amount":1,"time":"2026-03-02T00:00:00Z"}'
    data_dir = folder_table("bank_txns", [[(0, 1, 1, "a", payment), (0, 2, 2, "a", "no json")],
                                          [(0, 1, 1, "a", payment), (1, 1, 3, "b", payment)]])
    typed = sb.transaction_decode_stream(spark, data_dir)
    assert sorted((r.log_partition, r.log_offset, r.amount) for r in typed.collect()) == [(0, 1, 1), (1, 1, 1)]
    assert sb.account_balance_stream(spark, data_dir).count() == 2
    words_dir = folder_table("word_lines", [[(0, 1, 1, None, "red")], [(0, 2, 2, None, "red blue")]], producer=False)
    assert {r.word: r["count"] for r in sw.word_count_stream(spark, words_dir).collect()} == {"red": 2, "blue": 1}


def test_decoding_stream_splits_off_rejects_and_takes_an_empty_log(spark):
    folder, out = (tempfile.mkdtemp(prefix="decode-") for _ in range(2))
    assert sb.run_transaction_decode_stream(spark, folder, out).count() == 0
    made_up_log(os.path.join(folder, "a.parquet"), [(0, 1, 1, "a", "no json"), (0, 2, 2, "a", '{"time":""}'), (0, 3, 3, None, "x")], True)
    assert sb.run_transaction_decode_stream(spark, folder, out).count() == 0
    rejects = spark.read.parquet(f"{out}/decoded").filter("outcome = 'rejected'")
    assert sorted((r.log_offset, r.value, r.reason) for r in rejects.collect()) == [
        (1, "no json", "bad_json"), (2, '{"time":""}', "missing_amount")]


def test_resend_removal_reads_a_folder_of_files_and_takes_an_empty_log(spark):
    empty = folder_table("bank_txns", [])
    assert sb.transaction_resend_dedup_stream(spark, empty).count() == 0
    data_dir = folder_table("bank_txns", [[(0, 1, 1, "a", "x")], [(0, 1, 1, "a", "x"), (0, 2, 2, "a", "x")]])
    got = sb.transaction_resend_dedup_stream(spark, data_dir)
    assert got.columns == balances.LOG_COLUMNS
    assert sorted(r.log_offset for r in got.collect()) == [1, 2]
