"""Passages of fifty words or more that occur in several documents, found in a sparse suffix array.

Of all places in the texts only some are kept: in every run of fifty words, a window, the
one where the ten words that hash lowest begin. The words alone decide that, so equal
windows keep equal places, about one in twenty. The text from each kept place on is a
suffix. Sorted, suffixes that begin alike stand side by side, and a match between
neighbours is extended to the left and right as far as the windows around the kept place
reach. Matches that touch are one passage.

The sorted suffixes are compared a batch at a time. Only suffixes that begin like the first
or the last one of a batch can have equals elsewhere. Their windows are compared across
batches by hash, so the windows of a passage that very many documents share spread over
tasks, though all places of one window meet in the same task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.words import NOT_SPACE, hashed_words, mixed, text_slices
from keyflow.session import written_once
from keyflow.sources.logs import table_path

LEAST_WORDS = 50
SEED_WORDS = 10
PLACES = LEAST_WORDS - SEED_WORDS + 1
WORD_BYTES = 4
# The filter takes 16 MB whatever the size of the corpus; a fuller one lets more suffixes through but loses none.
FILTER_BITS = 27
BUCKET_BITS = 15

_POWERS = np.full(LEAST_WORDS + PLACES, 0x9E3779B97F4A7C15, np.uint64).cumprod()
_INVERSE = np.full(LEAST_WORDS + PLACES, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64).cumprod()


def ten_word_runs(words: np.ndarray) -> np.ndarray:
    """A hash of the ten words from every place on."""
    places = max(len(words) - SEED_WORDS + 1, 0)
    runs = np.zeros(places, np.uint64)
    for i in range(SEED_WORDS):
        runs = runs * np.uint64(0x100000001B3) + words[i : i + places]
    return mixed(runs)


def lowest_places(runs: np.ndarray) -> np.ndarray:
    """For the window at every place, where its lowest run begins: the first of ``PLACES`` neighbouring ones."""
    low, width = np.arange(len(runs)), 1
    while width < PLACES:
        step = min(width, PLACES - width)
        one, two = low[:-step], low[step:]
        low = np.where(runs[two] < runs[one], two, one)
        width += step
    return low


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` of them, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _kept_places(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Slices of texts: words, then for every kept place its row, seed, first window, windows, and words before it."""
    for row, data, offsets in text_slices(column):
        words, _, texts = hashed_words(data, offsets, NOT_SPACE)
        if len(words) < LEAST_WORDS:
            continue
        runs = ten_word_runs(words)
        at = np.flatnonzero(texts[: 1 - LEAST_WORDS] == texts[LEAST_WORDS - 1 :])
        if not len(at):
            continue
        low, text = lowest_places(runs)[at], texts[at]
        new = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (text[1:] != text[:-1])))
        first_word = np.searchsorted(texts, np.arange(len(offsets)))[text[new]]
        yield words, row + text[new], runs[low[new]], at[new], np.diff(np.append(new, len(at))), low[new] - at[new], first_word


def shared_seeds(texts: DataFrame) -> np.ndarray:
    """A bitmap over the low bits of the seeds, the hashes of ten words at kept places, that several documents have."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for _, row, seed, *_ in _kept_places(batch.column("text")):
                yield pa.record_batch({"seed": seed.view(np.int64), "doc_id": ids[row]})

    shared = (texts.mapInArrow(seeds, "seed long, doc_id long").groupBy("seed")
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high"))
    bit = F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    buckets = (shared.select(F.shiftright(bit, BUCKET_BITS).alias("bucket"), (bit % (1 << BUCKET_BITS)).alias("bit"))
               .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = np.zeros((1 << FILTER_BITS - BUCKET_BITS, 1 << BUCKET_BITS - 3), np.uint8)
    for r in buckets.toLocalIterator():
        bitmap[r["bucket"]] = np.frombuffer(r["bits"], np.uint8)
    return bitmap.ravel()


def sorted_suffixes(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The suffixes whose seed is in ``bitmap``, sorted by their words.

    ``doc_id, begin, before, span``: ``span`` holds a hash of every word in the windows around the
    kept place, the first of which starts at word ``begin``; the suffix starts ``before`` words later.
    """
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for words, row, seed, start, windows, before, first_word in _kept_places(batch.column("text")):
                bit = seed & np.uint64((1 << FILTER_BITS) - 1)
                kept = np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                lengths = windows[kept] + LEAST_WORDS - 1
                span = (words[_spread(start[kept], lengths)] >> np.uint64(32)).astype(np.uint32)
                ends = (np.append(0, np.cumsum(lengths)) * WORD_BYTES).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": ids[row[kept]], "begin": start[kept] - first_word[kept], "before": before[kept],
                    "span": pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(ends), pa.py_buffer(span)])})

    suffix = F.expr(f"substring(span, {WORD_BYTES} * cast(before as int) + 1)")
    rows = texts.mapInArrow(suffixes, "doc_id long, begin long, before long, span binary")
    return rows.repartitionByRange(suffix, "doc_id").sortWithinPartitions(suffix)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of sorted suffixes that several documents have.

    ``window, doc_id, begin, last, first_doc``: runs of windows from ``begin`` to ``last`` that occur
    first in ``first_doc``. Where equals can stand in another batch, a row is a single window
    with its hash in ``window``, still to be compared.
    """
    for batch in batches:
        doc, begin, before = (batch.column(c).to_numpy() for c in ("doc_id", "begin", "before"))
        span = batch.column("span")
        offsets = np.frombuffer(span.buffers()[1], np.int32)[span.offset : span.offset + len(span) + 1] // WORD_BYTES
        if not len(span):
            continue
        words = np.frombuffer(span.buffers()[2], np.uint32, offsets[-1] - offsets[0], offsets[0] * WORD_BYTES)
        offsets = offsets.astype(np.int64) - offsets[0]
        lengths = np.diff(offsets)
        # The first ten words of every suffix: where they are those of the batch's first or last one, others can follow.
        seeds = words[(offsets[:-1] + before)[:, None] + np.arange(SEED_WORDS)]
        is_open = (seeds == seeds[0]).all(1) | (seeds == seeds[-1]).all(1)
        terms = mixed(words.astype(np.uint64) + np.uint64(1)) * _POWERS[_spread(np.zeros_like(lengths), lengths)]
        sums = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
        windows = lengths - LEAST_WORDS + 1
        row, shift = np.repeat(np.arange(len(span)), windows), _spread(np.zeros_like(windows), windows)
        at = offsets[row] + shift
        window = mixed((sums[at + LEAST_WORDS] - sums[at]) * _INVERSE[shift]).view(np.int64)
        place, owner, waits = begin[row] + shift, doc[row], is_open[row]
        yield pa.record_batch({"window": window[waits], "doc_id": owner[waits], "begin": place[waits], "last": place[waits],
                               "first_doc": owner[waits]})
        row, window, place, owner = row[~waits], window[~waits], place[~waits], owner[~waits]
        if not len(row):
            continue
        order = np.lexsort((owner, window))
        head = np.flatnonzero(np.append(True, np.diff(window[order]) != 0))
        times = np.diff(np.append(head, len(order)))
        first, last = np.empty_like(owner), np.empty_like(owner)
        first[order] = np.repeat(owner[order][head], times)
        last[order] = np.repeat(owner[order][head + times - 1], times)
        shared = np.flatnonzero(first < last)
        row, place, owner, first = row[shared], place[shared], owner[shared], first[shared]
        cut = np.flatnonzero((np.diff(row) != 0) | (np.diff(place) != 1) | (np.diff(first) != 0))
        heads, tails = np.append(0, cut + 1)[: len(row)], np.append(cut, len(row) - 1)[: len(row)]
        yield pa.record_batch({"window": pa.nulls(len(heads), pa.int64()), "doc_id": owner[heads], "begin": place[heads],
                               "last": place[tails], "first_doc": first[heads]})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, begin, end, first_doc`` of every passage of 50 words or more that another document has too.

    Words are runs without white space, A-Z in lower case, counted from 0; ``end`` is
    exclusive. ``first_doc`` is the smallest ``doc_id`` that has the passage, so keeping it
    there and cutting it elsewhere removes the repeats and leaves every word in one place
    at least. Passages with the same ``first_doc`` that touch or overlap are one; those
    with different ones can overlap.

    Null, empty and shorter texts have no passage; rows without ``doc_id`` are left out, and
    rows that repeat one count as the same document. Other columns are ignored.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = written_once(sorted_suffixes(texts, shared_seeds(texts)).mapInArrow(
        compare_neighbours, "window long, doc_id long, begin long, last long, first_doc long"))
    runs, equal = ["doc_id", "begin", "last", "first_doc"], Window.partitionBy("window")
    compared = found.filter("window is not null").select("doc_id", "begin", "last", F.min("doc_id").over(equal).alias("first_doc"),
                                                         F.max("doc_id").over(equal).alias("last_doc")).filter("first_doc < last_doc")
    shared = found.filter("window is null").select(*runs).union(compared.select(*runs))
    ordered = Window.partitionBy("doc_id", "first_doc").orderBy("begin")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("begin") - reached > LEAST_WORDS).cast("int"), F.lit(0))
    passages = shared.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(ordered))
    return passages.groupBy("doc_id", "first_doc", "passage").agg(
        F.min("begin").alias("begin"), (F.max("last") + LEAST_WORDS).alias("end")).select("doc_id", "begin", "end", "first_doc")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document shares with another one."""
    return repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
