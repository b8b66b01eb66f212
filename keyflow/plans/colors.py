"""Favourite colour: users' current choices and the number of users per colour.

Vote lines are ``user,colour``. A line without a comma is filtered; the user is
field 0 and the colour field 1 of the lower-cased line split at commas (trailing
empty fields dropped, nothing trimmed, extra fields ignored); only green, blue and
red are accepted. A null line or a comma line with no colour field is quarantined.
A user's current colour is their last accepted vote in log order, and a colour
that loses all its users stays in the result with count 0.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import vote_class, vote_fields, vote_reject_reason
from keyflow.functions.time import utc_day
from keyflow.operators.latest import latest_per_key
from keyflow.operators.running import running_aggregates
from keyflow.operators.upsert import Change, StoredTable, merge_counts
from keyflow.plans.words import encode_counts
from keyflow.session import new_run_dir, written_once
from keyflow.sources.logs import LOG_ORDER, drop_copies, read_log, stop_at_rejects
from keyflow.sources.sinks import write_split, write_table

VOTE_COLUMNS = ["log_partition", "log_offset", "log_ts", "user", "colour"]

# Point in time used by the registered point-in-time queries.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 15, 0, 0, 0, tzinfo=_dt.timezone.utc)


def classified_votes(votes: DataFrame) -> DataFrame:
    """Vote rows classified where they stand: ``class``, ``user`` and ``colour`` parsed, the raw
    line kept only for quarantined rows (parsing is per row, so it can precede any shuffle)."""
    fields = F.col("__fields")
    split = votes.withColumn("__fields", vote_fields(F.col("value")))
    named = split.withColumn("class", vote_class(F.col("value"), fields))
    return named.select(
        "log_partition", "log_offset", "log_ts", "class", F.get(fields, 0).alias("user"), F.get(fields, 1).alias("colour"),
        F.when(F.col("class") == "rejected", F.col("value")).alias("value"))


def vote_records(votes: DataFrame, keep_copies: bool = False) -> DataFrame:
    """One row per vote record (copies removed), classified and parsed.

    The copy removal runs on the parsed, narrow rows. ``keep_copies=True`` skips it,
    for results that only take each user's last vote and the set of colours chosen:
    a copy is an equal row at the same log position and cannot change those.
    """
    rows = classified_votes(votes)
    return rows if keep_copies else drop_copies(rows)


def accepted_votes(records: DataFrame) -> DataFrame:
    """Accepted votes re-keyed by user: ``log_partition, log_offset, log_ts, user, colour``."""
    return records.filter(F.col("class") == "accepted").select(*VOTE_COLUMNS)


def rejected_votes(records: DataFrame) -> DataFrame:
    return records.filter(F.col("class") == "rejected").select(
        "log_partition", "log_offset", "value", vote_reject_reason(F.col("value")).alias("reason"))


def stopping_votes(votes: DataFrame) -> DataFrame:
    """The position of every rejected vote line, and why it is rejected."""
    return classified_votes(votes).filter(F.col("class") == "rejected").select(
        "log_partition", "log_offset", "log_ts", vote_reject_reason(F.col("value")).alias("reason"))


def run_vote_parse(votes: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write accepted votes keyed by user, and apart from them rejects with reasons, once to ``out_dir/records``.

    With ``strict`` the job fails at a line that would be rejected, naming its position and the reason.
    """
    reason = F.when(F.col("class") == "rejected", vote_reject_reason(F.col("value")))
    records = vote_records(votes).filter(F.col("class") != "filtered").withColumn("reason", reason)
    records = stop_at_rejects(records) if strict else records
    accepted, _ = write_split(records, f"{out_dir}/records", F.col("reason").isNotNull())
    return accepted.select(*VOTE_COLUMNS)


def vote_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted (user, colour) votes, as the staged user-keyed stream."""
    return run_vote_parse(read_log(spark, data_dir, "color_votes"), new_run_dir(spark, "vote_parse"))


def vote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote lines quarantined with a reason: null lines and comma lines with no colour."""
    return rejected_votes(vote_records(read_log(spark, data_dir, "color_votes")))


def user_colours(accepted: DataFrame) -> DataFrame:
    """Current colour per user, plus the set of colours the user ever chose (at most the allow-list)."""
    return latest_per_key(accepted, ["user"], ["colour"],
                          extra=[F.collect_set("colour").alias("chosen")])


def user_color_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current favourite colour of every user with an accepted vote."""
    votes = read_log(spark, data_dir, "color_votes")
    return user_colours(accepted_votes(vote_records(votes, keep_copies=True))).select("user", "colour")


def colour_counts(users: DataFrame) -> DataFrame:
    """Users per current colour, with a 0 row for every colour anyone ever chose.

    Each user contributes one row per colour it chose (bounded by the allow-list),
    flagged when it is the current one, so the zero rows come from the same pass.
    """
    per_colour = users.select(F.col("colour").alias("current"), F.explode("chosen").alias("colour"))
    return per_colour.groupBy("colour").agg(
        F.sum(F.when(F.col("colour") == F.col("current"), 1).otherwise(0)).cast("long").alias("count"))


def run_favourite_color(votes: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """The favourite-colour job: staged votes, the user table, colour counts and rejects (see ``run_vote_parse``)."""
    staged = run_vote_parse(votes, out_dir, strict)
    users = write_table(user_colours(staged), f"{out_dir}/user_table")
    return write_table(colour_counts(users), f"{out_dir}/colour_counts")


def favourite_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users whose current favourite is each colour."""
    return run_favourite_color(read_log(spark, data_dir, "color_votes"), new_run_dir(spark, "favourite_color"))


def favourite_color_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour counts as binary key/value records."""
    votes = read_log(spark, data_dir, "color_votes")
    return encode_counts(colour_counts(user_colours(accepted_votes(vote_records(votes, keep_copies=True)))), "colour")


def favourite_color_as_of(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Colour counts as they stood at ``as_of`` (records appended at or before it)."""
    votes = read_log(spark, data_dir, "color_votes").filter(F.col("log_ts") <= F.lit(as_of))
    return colour_counts(user_colours(accepted_votes(vote_records(votes, keep_copies=True))))


def last_vote() -> dict[str, tuple[str, Column]]:
    """A user's last vote so far, as a running aggregate of their votes."""
    return {"last_vote": ("max", F.struct(*LOG_ORDER, "colour"))}


def previous_colour(accepted: DataFrame) -> DataFrame:
    """Adds ``prev``: the user's colour before each accepted vote (null for the first).

    "Last earlier vote" is the running max of ``(log order, colour)`` over strictly
    earlier rows, computed hot-user-safe by ``running_aggregates``.
    """
    running = running_aggregates(accepted, keys=["user"], order=LOG_ORDER, aggregates=last_vote(), include_current=False)
    return running.withColumn("prev", F.col("last_vote.colour")).drop("last_vote")


def colour_moves(votes: DataFrame) -> DataFrame:
    """What each vote changes in the colour counts: the old colour falls (step 0), then the new one rises (step 1)."""
    moved = F.col("prev").isNull() | (F.col("prev") != F.col("colour"))
    fall = F.when(F.col("prev") != F.col("colour"), F.struct(F.lit(0).alias("step"), F.col("prev").alias("colour"), F.lit(-1).alias("delta")))
    rise = F.struct(F.lit(1).alias("step"), "colour", F.when(moved, 1).otherwise(0).alias("delta"))
    return votes.select(*LOG_ORDER, F.explode(F.array_compact(F.array(fall, rise))).alias("move")).select(*LOG_ORDER, "move.*")


def colour_updates(running: DataFrame) -> DataFrame:
    """Changelog rows from moves with their colour's running count."""
    return running.select("log_partition", "log_offset", F.col("step").cast("int").alias("step"), "colour",
                          F.col("count").cast("long").alias("count"))


def colour_changelog(accepted: DataFrame) -> DataFrame:
    """Every update of the colour counts, in log order."""
    return colour_updates(running_aggregates(
        colour_moves(previous_colour(accepted)), keys=["colour"], order=[*LOG_ORDER, "step"],
        aggregates={"count": ("sum", F.col("delta"))}))


def favourite_color_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retraction changelog of the colour counts, one or two rows per accepted vote."""
    return colour_changelog(accepted_votes(vote_records(read_log(spark, data_dir, "color_votes"))))


def color_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users moved from one colour to another; first choices come from null."""
    votes = previous_colour(accepted_votes(vote_records(read_log(spark, data_dir, "color_votes"))))
    moves = votes.filter(F.col("prev").isNull() | (F.col("prev") != F.col("colour")))
    return moves.groupBy(F.col("prev").alias("from_colour"), F.col("colour").alias("to_colour")).agg(
        F.count(F.lit(1)).alias("moves"))


def vote_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: records, and how many were accepted, filtered and rejected."""
    records = vote_records(read_log(spark, data_dir, "color_votes"))

    def n(cls: str) -> Column:
        return F.sum(F.when(F.col("class") == cls, 1).otherwise(0)).cast("long").alias(cls)

    return records.groupBy(utc_day(F.col("log_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), n("accepted"), n("filtered"), n("rejected"))


def daily_colour_counts(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """End-of-day colour counts for every UTC day from the first to the last record.

    Each user's end-of-day colour changes are turned into -1/+1 deltas per
    (colour, day); the per-colour running sum over days is a window over that small
    table (colours × days). Users are never split across tasks by day, and the
    per-user step works on one row per user and day.
    """
    per_day = latest_per_key(accepted.withColumn("day", utc_day(F.col("log_ts"))), ["user", "day"], ["colour"])
    prev = F.lag("colour").over(Window.partitionBy("user").orderBy("day"))
    changes = per_day.withColumn("prev", prev).filter(F.col("prev").isNull() | (F.col("prev") != F.col("colour")))
    deltas = changes.select("day", "colour", F.lit(1).alias("delta")).unionByName(
        changes.filter(F.col("prev").isNotNull()).select("day", F.col("prev").alias("colour"),
                                                         F.lit(-1).alias("delta")))
    per_colour_day = deltas.groupBy("colour", "day").agg(F.sum("delta").alias("delta"))
    # The log's last day is one row; it is attached to the (at most three) colours by a
    # constant key so the plan stays an equi-join of two bounded tables.
    span = records.agg(F.max(utc_day(F.col("log_ts"))).alias("last")).withColumn("__one", F.lit(1))
    first_seen = accepted.groupBy("colour").agg(F.min(utc_day(F.col("log_ts"))).alias("since")).withColumn("__one", F.lit(1))
    calendar = first_seen.join(F.broadcast(span), on="__one").select(
        "colour", F.explode(F.sequence(F.col("since"), F.col("last"))).alias("day"))
    filled = calendar.join(per_colour_day, on=["colour", "day"], how="left").fillna(0, subset=["delta"])
    running = F.sum("delta").over(Window.partitionBy("colour").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return filled.select("day", "colour", running.cast("long").alias("count"))


def favourite_color_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour counts at the end of every UTC day of the log."""
    records = vote_records(read_log(spark, data_dir, "color_votes"))
    return daily_colour_counts(records, accepted_votes(records))


_VOTES_SQL = """
WITH rec AS (SELECT DISTINCT log_partition, log_offset, log_ts, value FROM color_votes),
f AS (
  SELECT *, CASE WHEN value <> '' AND regexp_replace(lower(value), ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(lower(value), ',+$', ''), ',') END AS fl
  FROM rec),
c AS (
  SELECT *, CASE WHEN value IS NULL THEN 'rejected'
                 WHEN NOT contains(value, ',') THEN 'filtered'
                 WHEN len(fl) < 2 THEN 'rejected'
                 WHEN fl[2] IN ('green', 'blue', 'red') THEN 'accepted'
                 ELSE 'filtered' END AS class
  FROM f),
acc AS (SELECT log_partition, log_offset, log_ts, fl[1] AS "user", fl[2] AS colour FROM c WHERE class = 'accepted'),
cur AS (
  SELECT "user", colour FROM (
    SELECT "user", colour, row_number() OVER (PARTITION BY "user" ORDER BY log_ts DESC, log_partition DESC,
                                                                          log_offset DESC) AS rn FROM acc)
  WHERE rn = 1)
"""

# Expected-result SQL (DuckDB, log tables as views) stating what each colour query returns.
VOTE_PARSE_SQL = _VOTES_SQL + "SELECT * FROM acc"
VOTE_REJECTS_SQL = _VOTES_SQL + """
SELECT log_partition, log_offset, value, CASE WHEN value IS NULL THEN 'null_value' ELSE 'missing_colour' END AS reason
FROM c WHERE class = 'rejected'"""
USER_COLOR_TABLE_SQL = _VOTES_SQL + "SELECT * FROM cur"
FAVOURITE_COLOR_SQL = _VOTES_SQL + """
SELECT s.colour, CAST(count(cur."user") AS BIGINT) AS count
FROM (SELECT DISTINCT colour FROM acc) s LEFT JOIN cur ON cur.colour = s.colour GROUP BY s.colour"""
FAVOURITE_COLOR_ENCODE_SQL = f"""
SELECT encode(colour) AS key, from_hex(lpad(to_hex(count), 16, '0')) AS value FROM ({FAVOURITE_COLOR_SQL})"""
FAVOURITE_COLOR_AS_OF_SQL = FAVOURITE_COLOR_SQL.replace(
    "FROM color_votes)", "FROM color_votes WHERE log_ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00')")
_PREV_SQL = _VOTES_SQL + """,
prev AS (
  SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY log_ts, log_partition, log_offset) AS prev FROM acc)
"""
FAVOURITE_COLOR_CHANGELOG_SQL = _PREV_SQL + """,
deltas AS (
  SELECT log_ts, log_partition, log_offset, 0 AS step, prev AS colour, -1 AS delta FROM prev
  WHERE prev IS NOT NULL AND prev <> colour
  UNION ALL
  SELECT log_ts, log_partition, log_offset, 1, colour, CASE WHEN prev = colour THEN 0 ELSE 1 END FROM prev)
SELECT log_partition, log_offset, step, colour,
       CAST(sum(delta) OVER (PARTITION BY colour ORDER BY log_ts, log_partition, log_offset, step
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM deltas"""
COLOR_SWITCH_MATRIX_SQL = _PREV_SQL + """
SELECT prev AS from_colour, colour AS to_colour, count(*) AS moves FROM prev
WHERE prev IS NULL OR prev <> colour GROUP BY 1, 2"""
VOTE_VOLUME_DAILY_SQL = _VOTES_SQL + """
SELECT CAST(timezone('UTC', log_ts) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE class = 'accepted') AS accepted, count(*) FILTER (WHERE class = 'filtered') AS filtered,
       count(*) FILTER (WHERE class = 'rejected') AS rejected
FROM c GROUP BY 1"""
FAVOURITE_COLOR_DAILY_SQL = _VOTES_SQL + """,
days AS (
  SELECT unnest(range(min(CAST(timezone('UTC', log_ts) AS DATE)),
                      max(CAST(timezone('UTC', log_ts) AS DATE)) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
  FROM rec),
colours AS (SELECT colour, min(CAST(timezone('UTC', log_ts) AS DATE)) AS since FROM acc GROUP BY colour),
state AS (
  SELECT d.day, a."user", arg_max(a.colour, (a.log_ts, a.log_partition, a.log_offset)) AS colour
  FROM days d JOIN acc a ON CAST(timezone('UTC', a.log_ts) AS DATE) <= d.day
  GROUP BY d.day, a."user")
SELECT d.day, c.colour, CAST(count(s."user") AS BIGINT) AS count
FROM days d JOIN colours c ON c.since <= d.day
LEFT JOIN state s ON s.day = d.day AND s.colour = c.colour
GROUP BY d.day, c.colour"""


def merge_votes(store: StoredTable, votes: DataFrame) -> DataFrame:
    """Merge votes not yet merged into the stored user table and colour counts.

    New records all come after the stored ones in log order, so a user's last new
    vote replaces the stored choice; a user who moved gives -1 to the old colour and
    +1 to the new one, and every colour chosen in the new votes gets a (possibly 0)
    row so emptied colours stay.
    """
    new = store.unmerged(votes)
    records = written_once(vote_records(new))
    latest = written_once(user_colours(accepted_votes(records)))
    by, buckets = F.xxhash64("user"), None
    users = latest.select("user", "colour")
    if store.current_version() is None:
        joined = latest.withColumn("old", F.lit(None).cast("string"))
    else:
        buckets = store.touched(latest, by)
        old_users = store.table("users", buckets)
        joined = latest.join(old_users.withColumnRenamed("colour", "old"), on="user", how="left")
        users = old_users.join(latest.select("user"), on="user", how="left_anti").unionByName(users)
    moved = F.col("old").isNull() | (F.col("old") != F.col("colour"))
    deltas = joined.select(F.explode("chosen").alias("colour"), F.lit(0).alias("d")).unionByName(
        joined.filter(moved).select("colour", F.lit(1).alias("d"))).unionByName(
        joined.filter(moved & F.col("old").isNotNull()).select(F.col("old").alias("colour"), F.lit(-1).alias("d")))
    delta = deltas.groupBy("colour").agg(F.sum("d").cast("long").alias("count"))
    store.commit({"users": Change(users, by, buckets), "counts": merge_counts(store, "counts", delta, "colour")}, records)
    return store.table("counts")


def favourite_color_upsert(spark: SparkSession, data_dir: str, cut: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Colour counts kept by merging: stored tables of the votes before ``cut``, then later votes merged in."""
    votes = read_log(spark, data_dir, "color_votes")
    store = StoredTable(spark, new_run_dir(spark, "favourite_color_upsert"))
    merge_votes(store, votes.filter(F.col("log_ts") < F.lit(cut)))
    return merge_votes(store, votes)


FAVOURITE_COLOR_UPSERT_SQL = FAVOURITE_COLOR_SQL
