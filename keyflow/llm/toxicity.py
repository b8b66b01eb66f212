"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every feature has its own learning rate and
an L1 penalty keeps a weight at zero until enough evidence has gathered, so the
trained model is a short list of feature hashes and weights that travels to every
task. Training reads a bounded sample of labelled documents; scoring reads every
document once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.labels import held_out, labelled_sample
from keyflow.llm.words import hashed_words, mixed, text_slices
from keyflow.session import shared_dir
from keyflow.sources.logs import table_path

# Lengths in bytes of the word beginnings that are features beside whole words, for inflected and compound words.
STEM_BYTES = (4, 6, 8)
TOXIC_FROM = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes in rising order, the weight of each, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, stems, neighbouring pairs and pairs that skip a word, each with its text number."""
    words, stems, texts = hashed_words(data, offsets, stems=STEM_BYTES)
    found, where = [words, *stems], [texts] * (1 + len(stems))
    for gap in (1, 2):
        same = texts[gap:] == texts[:-gap]
        found.append(mixed(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
        where.append(texts[gap:][same])
    return np.concatenate(found), np.concatenate(where)


def _known(features: np.ndarray, texts: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, place in the vocabulary) of the features that the vocabulary holds, each pair once, by text."""
    if not len(vocabulary) or not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(vocabulary, features), len(vocabulary) - 1)
    hit = vocabulary[place] == features
    pairs = np.unique(texts[hit] * len(vocabulary) + place[hit])
    return pairs // len(vocabulary), pairs % len(vocabulary)


def ftrl_pass(rows: Iterator[tuple[np.ndarray, float]], z: np.ndarray, n: np.ndarray, alpha: float, beta: float,
              l1: float, l2: float, toxic_weight: float) -> None:
    """One pass of FTRL-proximal over (feature places, label), updating ``z`` and ``n``; the last place is the intercept.

    An example with label 1 counts ``toxic_weight`` times.
    """
    for places, label in rows:
        w = weights_of(z[places], n[places], alpha, beta, l1, l2)
        w[-1] = -z[-1] * alpha / (beta + np.sqrt(n[-1]))
        error = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label) * (toxic_weight if label else 1.0)
        grown = n[places] + error * error
        z[places] += error - (np.sqrt(grown) - np.sqrt(n[places])) / alpha * w
        n[places] = grown


def weights_of(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """The weights that FTRL-proximal state stands for: zero while ``|z|`` is at most ``l1``."""
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))


def train(sample: DataFrame, max_features: int = 1 << 18, min_documents: int = 5, epochs: int = 5, parts: int = 4,
          alpha: float = 4.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0, toxic_weight: float = 4.0) -> ToxicityModel:
    """Fit the model to ``sample`` (``text``, ``label``), a bounded set of labelled documents.

    Features seen in fewer than ``min_documents`` of them are left out and the
    ``max_features`` commonest others kept. In each epoch every one of ``parts`` tasks
    trains on its own share and the states are averaged, so what reaches the driver is
    ``parts`` pairs of vectors of ``max_features`` numbers at most. Toxic examples are
    the rare ones, so they count ``toxic_weight`` times.
    """
    shared_dir(sample.sparkSession)
    rows = sample.select("text", F.col("label").cast("double").alias("label")).repartition(parts).checkpoint()

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                features, texts = text_features(data, offsets)
                order = np.lexsort((texts, features))
                features, texts = features[order], texts[order]
                new = np.append(True, features[1:] != features[:-1])[: len(features)]
                once = new | np.append(True, texts[1:] != texts[:-1])[: len(features)]
                counts = np.add.reduceat(once, np.flatnonzero(new), dtype=np.int64)
                yield pa.record_batch({"feature": features[new].view(np.int64), "documents": counts})

    common = (rows.mapInArrow(seen, "feature long, documents long").groupBy("feature")
              .agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= min_documents)
              .orderBy(F.desc("documents"), "feature").limit(max_features).select("feature").toPandas())
    vocabulary = np.sort(common["feature"].to_numpy(np.int64).view(np.uint64))
    z, n = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, float]]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for row, data, offsets in text_slices(batch.column("text")):
                texts, places = _known(*text_features(data, offsets), vocabulary)
                for i, own in enumerate(np.split(places, np.searchsorted(texts, np.arange(1, len(offsets) - 1)))):
                    yield np.append(own, len(vocabulary)), labels[row + i]

    for _ in range(epochs):
        def epoch(batches: Iterator[pa.RecordBatch], z=z, n=n) -> Iterator[pa.RecordBatch]:
            own_z, own_n = z.copy(), n.copy()
            ftrl_pass(examples(batches), own_z, own_n, alpha, beta, l1, l2, toxic_weight)
            yield pa.record_batch({"z": [own_z.tobytes()], "n": [own_n.tobytes()]})

        states = rows.mapInArrow(epoch, "z binary, n binary").collect()
        z, n = (np.mean([np.frombuffer(s[k]) for s in states], axis=0) for k in ("z", "n"))
    weights = weights_of(z, n, alpha, beta, l1, l2)[:-1]
    used = weights != 0
    return ToxicityModel(vocabulary[used], weights[used], float(-z[-1] * alpha / (beta + np.sqrt(n[-1]))))


def scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The model's probability for every text of an Arrow column; an empty or null text gets the intercept's."""
    total = np.full(len(column), model.intercept)
    for row, data, offsets in text_slices(column):
        texts, places = _known(*text_features(data, offsets), model.features)
        total[row : row + len(offsets) - 1] += np.bincount(texts, model.weights[places], len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic, as a column expression."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(scores(column, model))

    return score(text)


def toxicity_model(spark: SparkSession, data_dir: str, sample_size: int = 10_000) -> ToxicityModel:
    """A model of ``labels.toxic``, trained on at most ``sample_size`` documents that are not held out."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return train(labelled_sample(documents, labels, F.col("toxic"), sample_size))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    ``predicted`` is 1 from a score of 0.7. Null and empty texts are scored like a text
    with no known word; rows that repeat a document are scored each; other columns are
    not read.
    """
    model = toxicity_model(spark, data_dir)
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` whose text scores below the toxicity threshold, with their columns unchanged."""
    model = toxicity_model(spark, data_dir)
    return docs.filter(toxicity_score(model, F.col("text")) < TOXIC_FROM)
