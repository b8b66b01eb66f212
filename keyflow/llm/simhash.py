"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles, so similar texts get similar fingerprints. Fingerprints at most
three bits apart link. Three bits lie in at most three of the eight bytes, so linked
fingerprints share five byte positions or more. An inverted index finds them: its
postings are the bytes at sets of four positions, chosen so that any three positions
leave one whole set untouched. Pairs that meet there are tallied over all eight
positions. Fewer than five shared bytes rule a pair out, which is a cheap first test; the
bit distance decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.components import connected_components
from keyflow.session import shared_dir
from keyflow.sources.logs import table_path

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16

# Sets of four of the eight byte positions such that any three positions miss at least one set.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def fingerprint_of(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text; 0 without words.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer than
    ``shingle`` words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans[i : i + SHINGLES_AT_ONCE]],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit integer column."""
    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        raw = column.cast(pa.large_binary())
        return pa.array(np.array([fingerprint_of(t.as_py(), shingle) for t in raw], np.uint64).view(np.int64))

    return fingerprints(text)


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a, b`` of rows of ``prints`` (``node``, distinct ``fingerprint``) at most ``most_bits`` (0 to 3) bits apart."""
    if not 0 <= most_bits <= 3:
        raise ValueError("the index finds pairs at most three bits apart")
    masks = [sum(0xFF << 8 * position for position in s) for s in POSITION_SETS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select("node", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("set", "shared"))
    one, two = postings.alias("one"), postings.alias("two")
    differing = F.col("one.fingerprint").bitwiseXOR(F.col("two.fingerprint"))
    tally = sum(((F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255))) == 0).cast("int") for i in range(8))
    return one.join(two, (F.col("one.set") == F.col("two.set")) & (F.col("one.shared") == F.col("two.shared"))
                    & (F.col("one.node") < F.col("two.node")) & (tally >= 8 - most_bits)
                    & (F.bit_count(differing) <= most_bits)).select(
        F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included. Equal fingerprints are reduced to one before the search, so copies cost a
    row each, not a pair each. Null and empty texts have fingerprint 0 and link like any
    other; a row without ``doc_id`` gets its group's component, null if none has an id.
    Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter(F.col("node").isNotNull())
    found = connected_components(fingerprint_links(firsts, most_bits))
    groups = firsts.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document; the fingerprint as 16 hex digits."""
    groups = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Different texts under one ``doc_id`` are documents of their own, while rows that repeat
    an id and its text are reduced to one. Rows without an id all stay.
    """
    named = docs.filter("doc_id is not null").withColumn("__version", F.xxhash64("text"))
    # An id and a hash of the text name a document.
    groups = near_duplicates(named.select(F.struct("doc_id", "__version").alias("doc_id"), "text"))
    extra = groups.filter("doc_id <> component_id").select("doc_id.*")
    kept = named.join(extra, ["doc_id", "__version"], "left_anti").dropDuplicates(["doc_id", "__version"])
    return kept.select(*docs.columns).unionByName(docs.filter("doc_id is null"))
