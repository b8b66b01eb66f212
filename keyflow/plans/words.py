"""Word counting over free-text log lines.

A line's tokens are its lower-cased text split at single spaces, with Java's
trailing-empty rule (see ``keyflow.functions.text``). Landed copies of a record are
counted once and null lines are quarantined. Every job here is a Spark plan of
built-in expressions: scan → dedup aggregate → generate → partial aggregate →
exchange → final aggregate, with no Python on the row path except the
frequent-words sketch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.binary import long_big_endian, utf8_bytes
from keyflow.functions.text import line_tokens
from keyflow.functions.time import utc_day
from keyflow.operators.running import running_aggregates
from keyflow.operators.sketches import approx_distinct, heavy_hitters
from keyflow.operators.upsert import StoredTable, merge_counts
from keyflow.session import new_run_dir, written_once
from keyflow.sources.logs import LOG_ORDER, drop_copies, read_log, stop_at_rejects
from keyflow.sources.sinks import write_table

TOKEN_COLUMNS = ["log_partition", "log_offset", "log_ts", "pos", "token"]

# Where the registered upsert query cuts the log into a stored part and a newly arrived part.
DEFAULT_CUT = _dt.datetime(2026, 3, 15, 0, 0, 0, tzinfo=_dt.timezone.utc)


def line_records(lines: DataFrame) -> DataFrame:
    """One row per log record with its time and text (copies removed)."""
    return drop_copies(lines, ["log_ts", "value"])


def tokens_of(records: DataFrame) -> DataFrame:
    """One row per token: ``log_partition, log_offset, log_ts, pos, token``. Null lines give none."""
    return records.filter(F.col("value").isNotNull()).select(
        "log_partition", "log_offset", "log_ts",
        F.posexplode(line_tokens(F.col("value"))).alias("pos", "token"),
    )


def count_words(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def rejected_lines(records: DataFrame) -> DataFrame:
    """Lines without a text, which are quarantined."""
    return records.filter(F.col("value").isNull()).select(
        "log_partition", "log_offset", "log_ts", "value", F.lit("null_value").alias("reason"))


def run_word_count(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """The word counting job: counts to ``out_dir/counts``, null lines to ``out_dir/rejects``.

    With ``strict`` the job fails at a null line, naming its position.
    """
    records = line_records(lines)
    if strict:
        marked = records.withColumn("reason", F.when(F.col("value").isNull(), F.lit("null_value")))
        records = stop_at_rejects(marked).filter("reason is null").drop("reason")
    records = written_once(records)
    write_table(rejected_lines(records), f"{out_dir}/rejects")
    counts = write_table(count_words(tokens_of(records)), f"{out_dir}/counts")
    return counts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines (the job's final table)."""
    return run_word_count(read_log(spark, data_dir, "word_lines"), new_run_dir(spark, "word_count"))


def line_tokens_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's ordered tokens, one row per token."""
    toks = tokens_of(line_records(read_log(spark, data_dir, "word_lines")))
    return toks.select("log_partition", "log_offset", F.col("pos").cast("int").alias("pos"), "token")


def word_changelog(tokens: DataFrame) -> DataFrame:
    """The running count of each word after every token, in log order then position."""
    running = running_aggregates(
        tokens.select(*LOG_ORDER, "pos", "token"), keys=["token"], order=[*LOG_ORDER, "pos"],
        aggregates={"count": ("count", F.lit(1))},
    )
    return running.select("log_partition", "log_offset", F.col("pos").cast("int").alias("pos"),
                          F.col("token").alias("word"), F.col("count").cast("long").alias("count"))


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update per token: the word's count so far, as a changelog of the counts table."""
    return word_changelog(tokens_of(line_records(read_log(spark, data_dir, "word_lines"))))


def encode_counts(counts: DataFrame, key: str) -> DataFrame:
    """Binary key/value records: UTF-8 key, 8-byte big-endian count."""
    return counts.select(utf8_bytes(F.col(key)).alias("key"), long_big_endian(F.col("count")).alias("value"))


def word_count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word counts as binary key/value records, ready for a log topic."""
    return encode_counts(count_words(tokens_of(line_records(read_log(spark, data_dir, "word_lines")))), "word")


def top_n(counts: DataFrame, n: int, value: str, name: str) -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties by ``name`` ascending (UTF-8 byte order), ranked.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a merge of n rows
    per partition, so no task sees more than n rows per input partition.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(name).asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(name).asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), name, value)


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The most frequent words with their counts."""
    counts = count_words(tokens_of(line_records(read_log(spark, data_dir, "word_lines"))))
    return top_n(counts, n, "count", "word")


def word_heavy_hitters_approx(spark: SparkSession, data_dir: str, support: float = 0.001,
                              error: float = 0.0005) -> DataFrame:
    """Words making up at least ``support`` of all tokens, found in one bounded-memory pass."""
    toks = tokens_of(line_records(read_log(spark, data_dir, "word_lines")))
    return heavy_hitters(toks.select(F.col("token").alias("word")), "word", support, error)


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words (HLL sketch, about 0.4% standard error)."""
    toks = tokens_of(line_records(read_log(spark, data_dir, "word_lines")))
    return approx_distinct(toks.select(F.col("token").alias("words")), "words")


def word_count_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per UTC day of append time."""
    toks = tokens_of(line_records(read_log(spark, data_dir, "word_lines")))
    return toks.groupBy(utc_day(F.col("log_ts")).alias("day"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count"))


def keywords(tokens: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` words of each day that are most over-represented against the rest of the log.

    The score is the log-likelihood ratio of the word's share on the day and on all other days.
    After counting, a word has one row per day at most, so neither window sees the log's rows.
    """
    daily = tokens.groupBy(utc_day(F.col("log_ts")).alias("day"), F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    counts = written_once(daily.withColumn("everywhere", F.sum("count").over(Window.partitionBy("word"))))
    per_day = counts.groupBy("day").agg(F.sum("count").alias("tokens"))
    rows = counts.join(per_day, "day").withColumn("all_tokens", counts.agg(F.sum("count")).scalar())
    here, there = F.col("count").cast("double"), (F.col("everywhere") - F.col("count")).cast("double")
    share = F.col("everywhere") / F.col("all_tokens")
    expected_here, expected_there = F.col("tokens") * share, (F.col("all_tokens") - F.col("tokens")) * share
    score = 2 * (here * F.log(here / expected_here) + F.when(there > 0, there * F.log(there / expected_there)).otherwise(0.0))
    # Compared as whole numbers, since a share of exactly the expected size must not pass by rounding.
    more = F.col("count").cast("decimal(19,0)") * F.col("all_tokens") > F.col("tokens").cast("decimal(19,0)") * F.col("everywhere")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("score").desc(), "word"))
    return rows.filter(more).withColumn("score", score).withColumn("rank", rank).filter(F.col("rank") <= n).select(
        "day", "rank", "word", "count", "score")


def daily_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that stand out most on each day."""
    return keywords(tokens_of(line_records(read_log(spark, data_dir, "word_lines"))))


_TOKENS_SQL = """
WITH rec AS (SELECT DISTINCT log_partition, log_offset, log_ts, value FROM word_lines WHERE value IS NOT NULL),
split AS (
  SELECT log_partition, log_offset, log_ts,
         CASE WHEN value <> '' AND regexp_replace(lower(value), ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(lower(value), ' +$', ''), ' ') END AS t
  FROM rec),
tok AS (SELECT log_partition, log_offset, log_ts, unnest(range(len(t)))::INT AS pos, unnest(t) AS token FROM split)
"""

# Expected-result SQL (DuckDB, log tables as views) stating what each word query returns.
WORD_COUNT_SQL = _TOKENS_SQL + "SELECT token AS word, count(*) AS count FROM tok GROUP BY token"
LINE_TOKENS_SQL = _TOKENS_SQL + "SELECT log_partition, log_offset, pos, token FROM tok"
WORD_COUNT_CHANGELOG_SQL = _TOKENS_SQL + """
SELECT log_partition, log_offset, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY log_ts, log_partition, log_offset, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM tok"""
WORD_COUNT_DAILY_SQL = _TOKENS_SQL + """
SELECT CAST(timezone('UTC', log_ts) AS DATE) AS day, token AS word, count(*) AS count FROM tok GROUP BY 1, 2"""
TOP_WORDS_SQL = _TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS INT) AS rank, token AS word, count(*) AS count
FROM tok GROUP BY token ORDER BY count DESC, word LIMIT 100"""
DAILY_KEYWORDS_SQL = _TOKENS_SQL + """,
c AS (SELECT CAST(timezone('UTC', log_ts) AS DATE) AS day, token AS word, count(*) AS a FROM tok GROUP BY 1, 2),
t AS (
  SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY day) AS n, sum(a) OVER () AS total FROM c),
e AS (SELECT *, n * ((a + b) / total) AS e, (total - n) * ((a + b) / total) AS f FROM t WHERE a * total > n * (a + b)),
s AS (SELECT *, 2 * (a * ln(a / e) + CASE WHEN b > 0 THEN b * ln(b / f) ELSE 0 END) AS score FROM e)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INT) AS rank, word, a AS count, score
FROM s QUALIFY rank <= 20"""
WORD_COUNT_ENCODE_SQL = _TOKENS_SQL + """
SELECT encode(token) AS key, from_hex(lpad(to_hex(count(*)), 16, '0')) AS value FROM tok GROUP BY token"""


def merge_word_counts(store: StoredTable, lines: DataFrame) -> DataFrame:
    """Merge the counts of lines not yet merged into the stored word-count table."""
    new = store.unmerged(lines)
    records = written_once(line_records(new))
    delta = count_words(tokens_of(records))
    store.commit({"table": merge_counts(store, "table", delta, "word")}, records)
    return store.table()


def word_count_upsert(spark: SparkSession, data_dir: str, cut: _dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Word counts kept by merging: a table of the lines before ``cut``, then the later lines merged in."""
    lines = read_log(spark, data_dir, "word_lines")
    store = StoredTable(spark, new_run_dir(spark, "word_count_upsert"))
    merge_word_counts(store, lines.filter(F.col("log_ts") < F.lit(cut)))
    return merge_word_counts(store, lines)


WORD_COUNT_UPSERT_SQL = WORD_COUNT_SQL
