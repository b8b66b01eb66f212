"""Repaired transactions count once, and chains of shared addresses and handles make one person."""

import datetime as dt

from keyflow.operators.upsert import StoredTable
from keyflow.plans.balances import merge_transactions
from keyflow.plans.identity import identity_groups
from keyflow.plans.repairs import repair_rejects, repaired_accounts
from keyflow.sources.logs import PRODUCER_LOG_SCHEMA

UTC = dt.timezone.utc
WHEN = dt.datetime(2026, 3, 1, tzinfo=UTC)

# Times as JSON, and the instant they are repaired to.
REPAIRABLE = {
    '"2026-03-02T01:30:00+01:00"': dt.datetime(2026, 3, 2, 0, 30),
    '"2026-03-02T01:30:00.123456-18:00"': dt.datetime(2026, 3, 2, 19, 30, 0, 123000),
    '"2026-03-02"': dt.datetime(2026, 3, 2),
    "1772409600001": dt.datetime(2026, 3, 2, 0, 0, 0, 1000),
    "-5": dt.datetime(1970, 1, 1),
}
HOPELESS = ['"2026-03-02T01:30:00+18:01"', '"2026-03-02T01:30:00+01:60"', '"2026-02-30"', '"1772409600001"', "1772409600001.5",
            "1.7e12", "253402300800000", '"2026-03-02T01:30:00"', "true", "null", '"yesterday"', '["2026-03-02"]']


def log(spark, values, start=0):
    rows = [(0, start + i, WHEN, key, value, 7, start + i) for i, (key, value) in enumerate(values)]
    return spark.createDataFrame(rows, PRODUCER_LOG_SCHEMA)


def amount_at(time, amount=3):
    return f'{{"amount": {amount}, "time": {time}}}'


def test_only_times_in_another_form_are_repaired(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path), buckets=4)
    values = [(f"ok{i}", amount_at(t)) for i, t in enumerate(REPAIRABLE)] + [(f"bad{i}", amount_at(t)) for i, t in enumerate(HOPELESS)]
    merge_transactions(store, log(spark, [*values, ("none", '{"time": "2026-03-02"}'), ("text", "no json")]), keep_rejects=True)
    repair_rejects(store)
    got = {r.key: r for r in repaired_accounts(store).collect()}
    assert {k: r.time.astimezone(UTC).replace(tzinfo=None) for k, r in got.items()} == {
        f"ok{i}": time for i, time in enumerate(REPAIRABLE.values())}
    assert all((r.repaired, r.repaired_total, r["count"], r.balance) == (1, 3, 1, 3) for r in got.values())
    left = {r.key: r.reason for r in store.table("rejects").collect()}
    assert left == {f"bad{i}": "bad_time" for i in range(len(HOPELESS))} | {"none": "missing_amount", "text": "bad_json"}


def test_repairing_again_adds_nothing_and_later_rejects_are_added(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path), buckets=4)
    first = [("a", amount_at('"2026-03-04T00:00:00Z"', 10)), ("a", amount_at('"2026-03-02"', 5)), ("b", amount_at('"soon"'))]
    merge_transactions(store, log(spark, first), keep_rejects=True)
    for _ in range(2):
        repair_rejects(store)
        assert [tuple(r)[:5] for r in repaired_accounts(store).collect()] == [("a", 1, 5, 2, 15)]
    later = log(spark, first).union(log(spark, [("b", amount_at('"2026-03-05"', 1)), ("a", amount_at("1772409600001", 2))], start=3))
    merge_transactions(store, later, keep_rejects=True)
    merge_transactions(store, later, keep_rejects=True)
    repair_rejects(store)
    assert sorted(tuple(r)[:5] for r in repaired_accounts(store).collect()) == [("a", 2, 7, 3, 17), ("b", 1, 1, 1, 1)]
    assert [r.value for r in store.table("rejects").collect()] == [first[2][1]]


def test_persons_are_chains_of_shared_addresses_and_handles(spark):
    # Made-up profiles.
    profiles = {
        "d": "Email=x@example.org", "b": "First=B,Email=x@example.org,Handle=hb", "é": "Handle=hb,Email=y@example.org",
        "Z": "Email=y@example.org", "own": "Email=,Handle=", "own2": "Email=x@example.org,Email=", "blank": "",
        "case": "email=x@example.org,Email=X@example.org", "swap": "Handle=x@example.org", "space": " Email=x@example.org",
        "eq": "Email=x=1", "eq2": "Email=x=1", "name": "Email"}
    got = {r.key: (r.person, r["keys"]) for r in identity_groups(
        spark.createDataFrame(list(profiles.items()), "key string, profile string")).collect()}
    one = {k: ("Z", 4) for k in ("d", "b", "é", "Z")}
    assert got == {k: (k, 1) for k in profiles} | one | {"eq": ("eq", 2), "eq2": ("eq", 2)}


def test_an_address_shared_by_many_keys_and_no_profiles_at_all(spark):
    many = spark.range(3000).selectExpr("concat('u', id) AS key", "'Email=team@example.org' AS profile")
    assert {(r.person, r["keys"]) for r in identity_groups(many).collect()} == {("u0", 3000)}
    assert identity_groups(many.limit(0)).count() == 0
