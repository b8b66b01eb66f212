"""Small hand-made logs with known answers. All rows are made up for these tests."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from keyflow.functions.text import line_tokens
from keyflow.operators.sketches import approx_distinct
from keyflow.operators.upsert import StoredTable
from keyflow.plans import balances, colors, enrichment, words
from keyflow.sources.logs import PRODUCER_LOG_SCHEMA, TEXT_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def text_log(spark, values, partition=0):
    rows = [(partition, 100 + i, T0 + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TEXT_LOG_SCHEMA)


def keyed_log(spark, rows):
    """rows: (offset, key, value[, producer_id, producer_seq]); log time follows the offset."""
    full = []
    for r in rows:
        off, key, value = r[:3]
        pid, seq = (r[3], r[4]) if len(r) > 3 else (None, None)
        full.append((0, off, T0 + dt.timedelta(seconds=off), key, value, pid, seq))
    return spark.createDataFrame(full, PRODUCER_LOG_SCHEMA)


def test_tokenizer_follows_java_split(spark):
    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "a  ": ["a"], "": [""], "  ": [], "a\tb": ["a\tb"],
             "a \n": ["a", "\n"], "A B": ["a", "b"]}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", line_tokens(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_word_changelog_counts_each_token_in_order(spark):
    lines = text_log(spark, ["red fox Jumps", "Fox sleeps red fox"])
    got = words.word_changelog(words.tokens_of(words.line_records(lines))).orderBy("log_offset", "pos").collect()
    assert [(r.word, r["count"]) for r in got] == [
        ("red", 1), ("fox", 1), ("jumps", 1), ("fox", 2), ("sleeps", 1), ("red", 2), ("fox", 3)]


def test_long_runs_of_delimiters_split_in_linear_time(spark):
    started = time.monotonic()
    lines = text_log(spark, ["a" + " " * 100_000 + "b"])
    assert words.count_words(words.tokens_of(words.line_records(lines))).count() == 3
    votes = colors.vote_records(text_log(spark, ["u,red" + "," * 100_000 + "x"]))
    assert colors.accepted_votes(votes).count() == 1
    assert time.monotonic() - started < 30


def test_amounts_are_cut_not_rounded_and_only_whole_json_objects_parse(spark):
    when = '"time":"2026-03-02T00:00:00Z"'
    cases = {'{"amount":5.99999999999,%s}': 5, '{"amount":-0.9999999999,%s}': 0, '{"amount":"7.9",%s}': 7,
             '{"memo":1,"memo":2,"amount":3,%s}': 3, '{"amount":true,%s}': 1, '{"amount":1e3,%s}': 1000,
             '{"amount":"1.9999999999e0",%s}': 1, '{"amount":1.9999999999e0,%s}': 1, '{"amount":"-299.99e-2",%s}': -2,
             '{"amount":"1.5E+2",%s}': 150, '{"amount":"9e-3",%s}': 0, '{"amount":"true",%s}': 0, '{"amount":"1e99",%s}': 0,
             '{"amount":" 12 ",%s}': 12, '{"amount":"",%s}': 0, '{"amount":".",%s}': 0, '{"amount":[4],%s}': 0,
             '{"amount":1,%s} more': "bad_json", '{"amount":1,%s},{}': "bad_json", '[{"amount":1,%s}]': "bad_json"}
    log = keyed_log(spark, [(i, "a", text % when) for i, text in enumerate(cases)])
    got = balances.decoded(log).orderBy("log_offset").collect()
    assert [r.amount if r.reason is None else r.reason for r in got] == list(cases.values())


def test_a_colour_chosen_for_part_of_a_day_is_in_the_daily_series(spark):
    records = colors.vote_records(text_log(spark, ["u,green", "u,red"]))
    daily = colors.daily_colour_counts(records, colors.accepted_votes(records))
    assert {r.colour: r["count"] for r in daily.collect()} == {"green": 0, "red": 1}


def test_an_increment_keeps_the_offsets_of_quiet_partitions(spark, tmp_path):
    log = keyed_log(spark, [(5, "a", "x")])
    balances.read_increment(log, {0: 3, 1: 40}, str(tmp_path))
    offsets = spark.read.parquet(f"{tmp_path}/next_offsets").collect()
    assert {r.log_partition: r.next_offset for r in offsets} == {0: 6, 1: 40}


def test_distinct_estimates_count_the_empty_string(spark):
    rows = spark.createDataFrame([("",), ("a",), ("",)], "word string")
    assert approx_distinct(rows, "word").first()[0] == 2


def test_an_unreadable_version_list_is_an_error_not_an_empty_table(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path / "new"))
    assert store.current_version() is None
    (tmp_path / "new" / "_versions").mkdir(parents=True)
    (tmp_path / "new" / "_versions" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        store.current_version()


def test_word_count_counts_copies_once_and_skips_nulls(spark):
    lines = text_log(spark, ["a b", None, "b"])
    copy = lines.filter("log_offset = 100")
    counts = words.count_words(words.tokens_of(words.line_records(lines.unionByName(copy))))
    assert {r.word: r["count"] for r in counts.collect()} == {"a": 1, "b": 2}


VOTES = ["u1,blue", "u2,green", "U1,RED", "u3,red,extra", "u2,yellow", "u4, red", "nocomma", "u3,red", ",green",
         "u5,"]


def test_votes_retract_and_keep_emptied_colour(spark):
    records = colors.vote_records(text_log(spark, VOTES))
    counts = colors.colour_counts(colors.user_colours(colors.accepted_votes(records)))
    assert {r.colour: r["count"] for r in counts.collect()} == {"blue": 0, "green": 2, "red": 2}
    rejects = colors.rejected_votes(records).collect()
    assert [(r.value, r.reason) for r in rejects] == [("u5,", "missing_colour")]


def test_colour_changelog_falls_then_rises(spark):
    accepted = colors.accepted_votes(colors.vote_records(text_log(spark, VOTES)))
    got = colors.colour_changelog(accepted).orderBy("log_offset", "step").collect()
    assert [(r.log_offset - 100, r.step, r.colour, r["count"]) for r in got] == [
        (0, 1, "blue", 1), (1, 1, "green", 1), (2, 0, "blue", 0), (2, 1, "red", 1), (3, 1, "red", 2),
        (7, 1, "red", 2), (8, 1, "green", 2)]


TXNS = [
    (1, "a", '{"name":"a","amount":10,"time":"2024-01-01T00:00:05Z"}'),
    (2, "a", '{"name":"a","amount":-3,"time":"2024-01-01T00:00:01Z"}'),
    (3, "a", '{"name":"z","amount":5.9,"time":"2024-01-01T00:00:06.123999Z"}'),
    (4, "b", '{"name":"b","amount":"7","time":"1969-12-31T23:59:59Z"}'),
    (5, "b", '{"name":"b","amount":null,"time":"2024-01-02T00:00:00.5Z"}'),
    (6, "b", '{"name":"b","time":"2024-01-03T00:00:00Z"}'),
    (7, "b", '{"name":"b","amount":1,"time":"2024-01-03"}'),
    (8, None, '{"name":"c","amount":1,"time":"2024-01-03T00:00:00Z"}'),
]


def test_balances_coerce_amounts_and_times(spark):
    log = keyed_log(spark, TXNS)
    table = {r.key: r.value for r in balances.balance_table(balances.accepted_transactions(log)).collect()}
    assert table == {"a": '{"count":3,"balance":12,"time":"2024-01-01T00:00:06.123Z"}',
                     "b": '{"count":2,"balance":7,"time":"2024-01-02T00:00:00.500Z"}'}
    rejects = balances.reject_rows(balances.decoded(log)).orderBy("log_offset").collect()
    assert [(r.log_offset, r.reason) for r in rejects] == [(6, "missing_amount"), (7, "bad_time")]


def test_balance_changelog_after_every_transaction(spark):
    log = keyed_log(spark, TXNS)
    got = balances.balance_changelog(balances.accepted_transactions(log)).orderBy("log_offset").collect()
    assert [r.value for r in got] == [
        '{"count":1,"balance":10,"time":"2024-01-01T00:00:05Z"}',
        '{"count":2,"balance":7,"time":"2024-01-01T00:00:05Z"}',
        '{"count":3,"balance":12,"time":"2024-01-01T00:00:06.123Z"}',
        '{"count":1,"balance":7,"time":"1970-01-01T00:00:00Z"}',
        '{"count":2,"balance":7,"time":"2024-01-02T00:00:00.500Z"}']


def test_resends_are_dropped_but_genuine_repeats_kept(spark):
    first = (1, "a", '{"name":"a","amount":10,"time":"2024-01-01T00:00:05Z"}', 7, 1)
    resend = (2, "a", first[2], 7, 1)
    repeat = (3, "a", first[2], 7, 2)
    once = balances.balance_table(balances.accepted_transactions(keyed_log(spark, [first, resend]))).first()
    assert once.value.startswith('{"count":1,"balance":10')
    twice = balances.balance_table(balances.accepted_transactions(keyed_log(spark, [first, resend, repeat]))).first()
    assert twice.value.startswith('{"count":2,"balance":20')


PROFILES = [(1, "u1", "First=A"), (4, "u1", "First=B"), (7, "u3", "First=C"), (9, "u3", None),
            (10, "u4", "First=D"), (11, "u4", None)]
PURCHASES = [(2, "u1", "p1"), (3, "u2", "p2"), (5, "u1", "p3"), (6, "u3", "p4"), (8, "u3", "p5"), (12, "u4", "p6")]


def test_enrichment_snapshot_and_as_of(spark):
    profiles = enrichment.profile_records(keyed_log(spark, PROFILES))
    buys = enrichment.purchases(keyed_log(spark, PURCHASES))
    table = enrichment.snapshot(profiles)
    left = {r.log_offset: r.value for r in enrichment.snapshot_join(buys, table, "left").collect()}
    assert left == {2: "Purchase=p1,UserInfo=[First=B]", 3: "Purchase=p2,UserInfo=null",
                    5: "Purchase=p3,UserInfo=[First=B]", 6: "Purchase=p4,UserInfo=null",
                    8: "Purchase=p5,UserInfo=null", 12: "Purchase=p6,UserInfo=null"}
    as_of = {r.log_offset: (r.profile, r.seen) for r in enrichment.profile_as_of(buys, profiles).collect()}
    assert as_of == {2: ("First=A", True), 3: (None, False), 5: ("First=B", True), 6: (None, False),
                     8: ("First=C", True), 12: (None, True)}


def test_profile_on_same_time_counts_as_earlier(spark):
    same = T0 + dt.timedelta(seconds=5)
    profiles = spark.createDataFrame([(1, 50, same, "u", "First=X", None, None)], PRODUCER_LOG_SCHEMA)
    buys = spark.createDataFrame([(0, 10, same, "u", "p", None, None)], PRODUCER_LOG_SCHEMA)
    row = enrichment.profile_as_of(enrichment.purchases(buys), enrichment.profile_records(profiles)).first()
    assert row.profile == "First=X"


def test_strict_decoding_stops_on_a_bad_record(spark):
    import pytest

    log = keyed_log(spark, TXNS)
    with pytest.raises(Exception, match="bad transaction record"):
        balances.decoded(log, strict=True).collect()
    good = keyed_log(spark, TXNS[:5])
    assert balances.decoded(good, strict=True).filter("reason is null").count() == 5


def test_custom_fold_every_state_equals_changelog(spark):
    from keyflow.operators.fold import fold_by_key

    log = keyed_log(spark, TXNS)
    acc = balances.accepted_transactions(log).select(
        "key", "log_ts", "log_partition", "log_offset", "amount", F.unix_millis("event_time").alias("event_ms"))
    folded = fold_by_key(acc, "key", ["log_ts", "log_partition", "log_offset"], balances.balance_initial,
                         balances.balance_step, balances.BALANCE_STATE, emit_every=True, carry=["log_offset"])
    got = [(r.log_offset, r["count"], r.balance, r.time_ms) for r in folded.orderBy("log_offset").collect()]
    assert got == [(1, 1, 10, 1704067205000), (2, 2, 7, 1704067205000), (3, 3, 12, 1704067206123),
                   (4, 1, 7, 0), (5, 2, 7, 1704153600500)]


def payment(amount, day=1):
    return f'{{"amount":{amount},"time":"2024-01-0{day}T00:00:00Z"}}'


def test_daily_close_is_the_last_update_of_each_day(spark):
    day = 86_400
    log = keyed_log(spark, [(1, "a", payment(5)), (2, "a", payment(-7)), (3, "b", payment(1)), (day + 1, "a", payment(4, 2))])
    got = balances.daily_close(balances.accepted_transactions(log)).orderBy("key", "day").collect()
    assert [(r.key, str(r.day), r.log_offset, r.value) for r in got] == [
        ("a", "2026-03-01", 2, '{"count":2,"balance":-2,"time":"2024-01-01T00:00:00Z"}'),
        ("a", "2026-03-02", day + 1, '{"count":3,"balance":2,"time":"2024-01-02T00:00:00Z"}'),
        ("b", "2026-03-01", 3, '{"count":1,"balance":1,"time":"2024-01-01T00:00:00Z"}')]


def test_delivery_impact_counts_copies_and_resends(spark):
    copied, resent, zero = (1, "a", payment(5), 1, 1), (3, "b", payment(2), 1, 2), (5, "c", payment(0))
    log = keyed_log(spark, [copied, copied, (2, "a", payment(1), 1, 9), resent, (4, "b", payment(2), 1, 2), zero, zero,
                            (6, "d", payment(3))])
    assert sorted(tuple(r) for r in balances.delivery_impact(log).collect()) == [
        ("a", 2, 6, 3, 11, 5), ("b", 1, 2, 2, 4, 2), ("c", 1, 0, 2, 0, 0)]


def test_field_changes_between_profile_records(spark):
    log = keyed_log(spark, [(1, "u", "First=A,Last=B"), (2, "u", "First=A,Last=,Bio=x=y,noise"), (3, "v", "First=Q,First=R"),
                            (4, "u", None), (5, "u", "")])
    got = enrichment.field_changes(enrichment.profile_records(log)).orderBy("log_offset", "field").collect()
    assert [(r.log_offset, r.field, r.old_value, r.new_value) for r in got] == [
        (1, "First", None, "A"), (1, "Last", None, "B"), (2, "Bio", None, "x=y"), (2, "Last", "B", ""),
        (3, "First", None, "R"), (4, "Bio", "x=y", None), (4, "First", "A", None), (4, "Last", "", None)]


def test_merged_folds_keep_the_order_of_a_key_that_spans_many_tasks(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    from keyflow.operators.fold import fold_by_key

    rows = spark.range(3000).select(F.when(F.col("id") < 2900, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 7)).alias("key"),
                                    (F.col("id") * 7919 % 3000).alias("at"))
    schema = StructType([StructField("seen", StringType())])

    def folded(**more):
        out = fold_by_key(rows, "key", ["at"], lambda: {"seen": ""}, lambda state, row: {"seen": f"{state['seen']} {row['at']}"},
                          schema, **more)
        return {r.key: r.seen for r in out.collect()}

    merged = folded(partitions=9, merge=lambda earlier, later: {"seen": earlier["seen"] + later["seen"]})
    assert merged == folded() and len(merged) == 8
    with pytest.raises(ValueError):
        folded(emit_every=True, merge=lambda earlier, later: later)


def test_a_buyer_of_many_products_pairs_them_in_blocks(spark):
    from itertools import combinations

    from keyflow.plans.affinity import product_pairs, purchased_product

    baskets = {"bulk": {f"p{i:02}" for i in range(40)}, "ann": {"p01", "p07", "tea"}, "bob": {"p01", "p07"}, "eve": {"ink"}}
    df = spark.createDataFrame([(buyer, product) for buyer, products in baskets.items() for product in products],
                               "buyer string, product string")
    expected = {}
    for products in baskets.values():
        for pair in combinations(sorted(products), 2):
            expected[pair] = expected.get(pair, 0) + 1
    got = product_pairs(df, block=4).collect()
    assert len(got) == len(expected)
    assert {(r.product_a, r.product_b): r.buyers_both for r in got} == expected
    values = {"Tea (4)": "Tea", "Tea  (4)": "Tea ", "A (1) (2)": "A (1)", " (4)": None, "Tea(4)": None, "Tea (4) ": None, "Tea (4)\n": None,
              "Two\nlines (3)": "Two\nlines", "Tea (٤)": None, "  (4)": " ", "": None}
    texts = spark.createDataFrame([(value,) for value in values], "value string")
    assert {r.value: r.product for r in texts.withColumn("product", purchased_product(F.col("value"))).collect()} == values


def test_a_lost_number_splits_a_senders_run(spark):
    from keyflow.plans.sends import send_runs

    rows = [("users", 1, 5, 9), ("users", 1, 6, 3), ("users", 1, 6, 2), ("users", 1, 9, 4), ("users", 2, 1, 1), ("users", None, 3, 1),
            ("users", 1, None, 1), ("transactions", 1, 7, 8)]
    records = spark.createDataFrame(rows, "logs string, producer_id long, producer_seq long, at long").withColumn(
        "log_ts", F.timestamp_seconds("at"))
    got = {(r.logs, r.producer_id, r.first_seq, r.last_seq, r.missing, int(r.first_ts.timestamp()), int(r.last_ts.timestamp()))
           for r in send_runs(records).collect()}
    assert got == {("users", 1, 5, 6, None, 9, 2), ("users", 1, 9, 9, 2, 4, 4), ("users", 2, 1, 1, None, 1, 1),
                   ("transactions", 1, 7, 7, None, 8, 8)}
