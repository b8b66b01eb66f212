"""Which languages a text is written in, and in what proportions.

Every language has a distribution over hashed byte trigrams, counted from documents
of known language. A text is taken as a mixture of languages: expectation-maximisation
estimates the share of each, and the number of languages is chosen by likelihood less
a penalty for every further one, so a stray quote doesn't make a text bilingual.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.labels import held_out
from keyflow.llm.words import LETTERS, LOWER, text_slices
from keyflow.sources.logs import table_path

UNKNOWN = "und"
GRAM_BINS = 4096
TEXTS_AT_ONCE = 256

# Letters in lower case, anything else as a space.
_LETTER_OR_SPACE = np.where(LETTERS & ~np.isin(np.arange(256), np.arange(48, 58)), LOWER, 32).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Language names and, per language, the probability of every trigram bin."""

    languages: list[str]
    grams: np.ndarray


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed trigrams, a row per text; trigrams without a letter don't count.

    Every text counts as if a space stood before and after it, so even a single letter has a trigram.
    """
    texts, sizes = len(offsets) - 1, np.diff(offsets)
    b = np.full(len(data) + 2 * texts, 32, np.uint32)
    b[np.arange(len(data)) + 2 * np.repeat(np.arange(texts), sizes) + 1] = _LETTER_OR_SPACE[data]
    code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    owner = np.repeat(np.arange(texts), sizes + 2)
    counted = (code != 0x202020) & (owner[:-2] == owner[2:])
    place = (code[counted] * np.uint32(2654435761)) >> np.uint32(32 - 12)
    cells = np.bincount(owner[:-2][counted] * GRAM_BINS + place, minlength=texts * GRAM_BINS)
    return cells.reshape(texts, GRAM_BINS).astype(np.float32)


def counted_texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Trigram counts of an Arrow text column, a bounded number of texts at a time."""
    for row, data, offsets in text_slices(column):
        for i in range(0, len(offsets) - 1, TEXTS_AT_ONCE):
            part = offsets[i : i + TEXTS_AT_ONCE + 1]
            yield row + i, gram_counts(data[part[0] : part[-1]], part - part[0])


def shares(counts: np.ndarray, grams: np.ndarray, start: np.ndarray, steps: int) -> np.ndarray:
    """Language proportions of every text after some steps of expectation-maximisation; a share of 0 stays 0."""
    for _ in range(steps):
        start = start * ((counts / np.maximum(start @ grams, 1e-30)) @ grams.T)
        start = start / np.maximum(start.sum(1, keepdims=True), 1e-30)
    return start


def mixtures(counts: np.ndarray, grams: np.ndarray, penalty: float = 3.0) -> np.ndarray:
    """Proportions over the set of languages with the best penalised likelihood.

    Each further language has to raise the log-likelihood by ``penalty`` times the
    logarithm of the number of trigrams. Sets grow by the next likeliest language for as
    long as any mixture at all could still pay for one more.
    """
    texts, languages = len(counts), len(grams)
    blend = np.maximum(shares(counts, grams, np.full((texts, languages), 1 / languages, np.float32), 8), 1e-9)
    rank = (-blend).argsort(1).argsort(1)
    total = counts.sum(1)
    price = penalty * np.log(total + 2)
    # By Jensen's inequality no mixture is likelier than this.
    likely = np.maximum(blend @ grams, 1e-30)
    steepest = np.maximum(((counts / likely) @ grams.T).max(1), 1e-30)
    bound = (counts * np.log(likely)).sum(1) + total * np.log(steepest / np.maximum(total, 1))
    best, best_value = np.zeros_like(blend), np.full(texts, -np.inf)
    for size in range(1, languages + 1):
        going = np.flatnonzero(bound - size * price > best_value)
        if not len(going):
            break
        own = np.where(rank[going] < size, blend[going], 0)
        own = shares(counts[going], grams, own / np.maximum(own.sum(1, keepdims=True), 1e-30), 3 if size > 1 else 0)
        value = (counts[going] * np.log(np.maximum(own @ grams, 1e-30))).sum(1) - size * price[going]
        better = value > best_value[going]
        best[going[better]], best_value[going[better]] = own[better], value[better]
    return best


def language_model(known: DataFrame, per_language: int = 2_000, parts: int = 8) -> LanguageModel:
    """Trigram distributions from ``known`` (``doc_id, text, lang``), about ``per_language`` documents each.

    The documents are picked by a hash of their id at a rate that a count per language
    gives; rare languages are used whole. ``parts`` count vectors per language reach the
    driver.
    """
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("documents")).orderBy("lang").collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, GRAM_BINS), np.float32))
    rate = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["documents"]))])
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for row, counts in counted_texts(batch.column("text")):
                own = names[row : row + len(counts)]
                for name in set(own):
                    total[name] = total.get(name, 0) + counts[own == name].sum(0, dtype=np.float64)
        yield pa.record_batch({"lang": pa.array(list(total), pa.string()),
                               "grams": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    found: dict[str, np.ndarray] = {}
    for r in picked.select("lang", "text").repartition(parts).mapInArrow(count, "lang string, grams binary").collect():
        found[r["lang"]] = found.get(r["lang"], 0) + np.frombuffer(r["grams"])
    names = sorted(found)
    grams = np.array([found[name] for name in names]).reshape(len(names), GRAM_BINS) + 0.5
    return LanguageModel(names, (grams / grams.sum(1, keepdims=True)).astype(np.float32))


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct per text: the language with the largest share, that share, and all found languages."""
    @F.arrow_udf("lang string, share double, languages array<string>")
    def infer(column: pa.Array) -> pa.Array:
        names, top, found = [], [], []
        for _, counts in counted_texts(column):
            mix = mixtures(counts, model.grams) if model.languages else np.zeros((len(counts), 1))
            order = (-mix).argsort(1)
            for row, places, total in zip(mix, order, counts.sum(1)):
                known = bool(model.languages) and total > 0
                names.append(model.languages[places[0]] if known else UNKNOWN)
                top.append(float(min(row[places[0]], 1.0)) if known else 0.0)
                found.append([model.languages[i] for i in places if row[i] > 0] if known else [])
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(top, pa.float64()), pa.array(found, pa.list_(pa.string()))],
            names=["lang", "share", "languages"])

    return infer(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score, languages``.

    ``score`` is the share of the text in ``lang_pred``; ``languages`` lists all found,
    largest share first. A null text, or one without a letter, is ``und`` with score 0.
    Rows that repeat a document are scored each; other columns are not read. The model
    learns from documents with a language that are not held out.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    out = held_out(F.col("doc_id"), 4, 2)
    model = language_model(documents.filter(~out & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    found = documents.select("doc_id", out.alias("held_out"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
                             .alias("has_letter"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out",
                        F.when(F.col("has_letter"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("found.share")).otherwise(0.0).alias("score"),
                        F.when(F.col("has_letter"), F.col("found.languages")).otherwise(F.array().cast("array<string>"))
                        .alias("languages"))
