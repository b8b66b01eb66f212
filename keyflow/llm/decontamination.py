"""Finding benchmark items inside training documents, however long the documents are.

An item counts as leaked when a document contains at least 80% of its five-word
shingles. Comparing whole documents by MinHash would miss short items in long texts,
so the search asks for containment: items are partitioned by their number of
shingles, and each partition fixes how many of an item's smallest shingle hashes make
its sketch - one more than the largest item there may lack. A document that contains
an item therefore holds at least one hash of its sketch. Sketches keep only small
hashes, so most of a document's shingles are passed over before the join. Candidate
pairs are verified by counting the item's actual shingles in the document.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.session import written_once
from keyflow.sources.logs import table_path

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
BROADCAST_BYTES = 64 << 20


def words_of(text: Column) -> Column:
    """Lower-case words, taken as runs of letters and digits, so case and punctuation don't hide a copy."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, of_words, size: int = SHINGLE_WORDS) -> Column:
    """``of_words`` applied to every run of ``size`` words; none for a shorter or null text."""
    count = F.size(words) - size
    runs = F.transform(F.sequence(F.lit(0), count), lambda i: of_words(*[F.get(words, i + k) for k in range(size)]))
    return F.when(count >= 0, runs)


def _hash(*words: Column) -> Column:
    """A shingle's hash, from 0 up."""
    return F.shiftrightunsigned(F.xxhash64(*words), 1)


def item_shingles(items: DataFrame) -> DataFrame:
    """``item_id, shingle, hash, needed, size, words`` of every distinct shingle of ``items`` (``item_id``, ``text``).

    An item shorter than a shingle is a shingle of its own, with as many ``words`` as it has.
    """
    words = items.filter("item_id is not null").select("item_id", words_of(F.col("text")).alias("words"))

    def shingle(*w: Column) -> Column:
        return F.struct(F.concat_ws(" ", *w).alias("shingle"), _hash(*w).alias("hash"), F.lit(len(w)).alias("words"))

    runs = _shingles(F.col("words"), shingle)
    for size in range(1, SHINGLE_WORDS):
        runs = F.when(F.size("words") == size, _shingles(F.col("words"), shingle, size)).otherwise(runs)
    shingles = words.select("item_id", F.explode(runs).alias("s")).select("item_id", "s.*").distinct()
    size = F.count(F.lit(1)).over(Window.partitionBy("item_id"))
    return shingles.withColumn("size", size).withColumn("needed", F.ceil(F.col("size") * LEAST_CONTAINED))


def sketches(shingles: DataFrame) -> DataFrame:
    """The smallest hashes of every item: ``item_id, hash, words``.

    Items are partitioned by size, each partition reaching to twice its least size; all
    its sketches are as long as its largest size needs.
    """
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.col("size"))) + 1) - 1
    length = F.floor(largest * (1 - LEAST_CONTAINED) + 1e-9) + 1
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("hash"))
    return shingles.withColumn("rank", rank).filter(F.col("rank") <= length).select("item_id", "hash", "words")


def _small(df: DataFrame, size: int) -> DataFrame:
    """``df`` marked for broadcast if it has few bytes; otherwise joins shuffle it."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def _row_bytes(text: str | None = None) -> Column:
    """What a table's rows take: some numbers each, and ``text`` if there is one."""
    return F.coalesce(F.sum(F.lit(64) + (F.octet_length(text) if text else F.lit(0))), F.lit(0))


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, shared, shingles`` for every document of ``docs`` that contains an item.

    ``shared`` of the item's ``shingles`` distinct five-word shingles are in the document. An
    item under five words is a single shingle, so the document has all its words in a row.
    Empty and null texts have no shingle and match nothing, as do rows without an id; rows
    that repeat an id count as one text. Other columns are ignored. Only texts with a
    candidate are compared with the items word by word.
    """
    shingles = written_once(item_shingles(items))
    sketch = written_once(sketches(shingles))
    # The largest hash that matters for each length of shingle: at most five rows.
    limits = {r["words"]: r["limit"] for r in sketch.groupBy("words").agg(F.max("hash").alias("limit")).collect()}
    limits = limits or {SHINGLE_WORDS: -1}
    words = docs.filter("doc_id is not null").select("doc_id", words_of(F.col("text")).alias("words"))

    def all_sizes(of_words) -> list[Column]:
        return [F.coalesce(_shingles(F.col("words"), of_words, size), F.array()) for size in limits]

    small_hashes = [F.filter(found, lambda h: h <= limit) for found, limit in zip(all_sizes(_hash), limits.values())]
    seen = words.select("doc_id", F.explode(F.concat(*small_hashes)).alias("hash"))
    candidates = written_once(seen.join(_small(sketch.drop("words"), sketch.agg(_row_bytes()).first()[0]), "hash")
                              .select("doc_id", "item_id").distinct())

    found = candidates.select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(_small(found, found.agg(_row_bytes()).first()[0]), "doc_id", "left_semi").select(
        "doc_id", words_of(F.col("text")).alias("words"))
    runs = texts.select("doc_id", F.explode(F.concat(*all_sizes(lambda *w: F.concat_ws(" ", *w)))).alias("shingle"))
    known = _small(shingles, shingles.agg(_row_bytes("shingle")).first()[0])
    shared = (runs.join(known, "shingle").select("doc_id", "item_id", "shingle", "size", "needed")
              .distinct().groupBy("doc_id", "item_id", "size", "needed").agg(F.count(F.lit(1)).alias("shared")))
    return (shared.filter("shared >= needed").join(candidates, ["doc_id", "item_id"], "left_semi")
            .select("doc_id", "item_id", "shared", F.col("size").alias("shingles")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return leaked_items(spark.read.parquet(table_path(data_dir, "documents")),
                        spark.read.parquet(table_path(data_dir, "benchmark")))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item; rows without ``doc_id`` stay."""
    leaks = written_once(leaked_items(docs, items).select("doc_id").distinct())
    return docs.join(_small(leaks, leaks.agg(_row_bytes()).first()[0]), "doc_id", "left_anti")
