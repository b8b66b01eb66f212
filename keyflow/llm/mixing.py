"""Mixing a corpus to target weights when most documents' domain is unknown.

A classifier trained on a labelled table predicts how likely each document belongs to
each domain, and a document counts towards all of them in that proportion. Every
document then gets a sampling rate, found by least squares: starting from equal rates,
projected gradient steps move the expected tokens per domain to their targets while no
rate falls below zero. A step needs only the domain totals, so each is one aggregate
over a narrow table, and a document's rate follows from its own domain shares.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.labels import labelled_sample
from keyflow.llm.quality import AdditiveModel, described, fit_additive, profiles
from keyflow.session import shared_dir
from keyflow.sources.logs import table_path

# Share of the mixture's tokens that each domain should have.
TARGETS = {"good": 0.95, "poor": 0.05}


def domain_classifier(sample: DataFrame) -> dict[str, AdditiveModel]:
    """One additive model per domain of a bounded ``sample`` (``text``, ``label``), telling it from the others."""
    features, labels = described(sample.filter("label is not null"))
    return {str(name): fit_additive(features, (labels == name).astype(float)) for name in sorted(set(labels))}


def domain_shares(text: Column, models: dict[str, AdditiveModel]) -> Column:
    """How likely ``text`` belongs to each domain, in the order of ``models``; the shares add up to 1."""
    @F.arrow_udf("array<double>")
    def shares(column: pa.Array) -> pa.Array:
        found = [np.column_stack([m.scores(rows) for m in models.values()]) for _, rows in profiles(column)]
        scores = np.concatenate([np.zeros((0, len(models))), *found]) + 1e-9
        flat = (scores / scores.sum(1, keepdims=True)).ravel()
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * len(models), flat)

    return shares(text)


def rate(shares: Column, steps: list[np.ndarray]) -> Column:
    """A document's rate after the gradient ``steps``, each projected back to zero or more."""
    def moved(now: Column, step: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), now - sum(F.get(shares, k) * float(v) for k, v in enumerate(step)))

    return reduce(moved, steps, F.lit(1.0))


def fit_rates(known: DataFrame, weights: np.ndarray, patience: int = 8, tolerance: float = 1e-3) -> list[np.ndarray]:
    """Projected gradient steps that bring the tokens per domain of ``known`` (``tokens``, ``shares``) to ``weights``.

    Steps are scaled by the inverse of the domains' overlap among documents with a rate
    above zero. It stops when every domain's share is within ``tolerance`` of its weight, or
    when ``patience`` steps brought it no closer. Then no rates meet the targets, as when no
    document belongs to a domain as clearly as its target asks; the closest rates are kept
    and a warning gives the shares they reach. One row of totals per step reaches the driver.
    """
    domains, steps, misses, reached = len(weights), [], [], []
    while True:
        tokens, now = F.col("tokens"), F.col("rate")
        share = [F.get("shares", k) for k in range(domains)]
        totals = known.withColumn("rate", rate(F.col("shares"), steps)).agg(
            F.sum(tokens), *[F.sum(tokens * now * s) for s in share],
            *[F.sum(F.when(now > 0, tokens * a * b)) for a in share for b in share]).first()
        if not totals[0]:
            return steps
        have = np.array(totals[1 : domains + 1], dtype=float) / totals[0]
        misses.append(np.abs(have - weights).max())
        reached.append(have / max(have.sum(), 1e-12))
        if misses[-1] <= tolerance:
            return steps
        best = int(np.argmin(misses))
        if len(misses) > patience and misses[best] > 0.99 * min(misses[:-patience]):
            warnings.warn(f"no sampling rates meet the target weights {weights.round(3).tolist()}; "
                          f"the closest reach {reached[best].round(3).tolist()}", stacklevel=2)
            return steps[:best]
        overlap = np.array([x or 0.0 for x in totals[domains + 1 :]]).reshape(domains, domains) / totals[0]
        steps.append(np.linalg.solve(overlap + 1e-6 * np.eye(domains), have - weights))


def mixture_rates(docs: DataFrame, sample: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """``docs`` with ``tokens``, ``shares`` and ``rate``, a sampling rate from 0 to 1.

    ``sample`` (``text``, ``label``) shows what each domain looks like; ``targets`` says
    which share of the tokens it should have. Domains without an example are left out and
    the other targets scaled up; without any, every rate is 1. Targets that no rates can
    meet raise a warning that gives the shares reached. Rates are scaled so that the
    highest is 1: no document is repeated, and drawing each with its rate gives the
    largest such mixture. Null and empty texts have no tokens but get a rate like any other.
    """
    shared_dir(docs.sparkSession)
    models = domain_classifier(sample.filter(F.col("label").isin(list(targets))))
    scored = docs.withColumns({"tokens": F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long"),
                               "shares": domain_shares(F.col("text"), models) if models else F.array().cast("array<double>")})
    known = scored.select("tokens", "shares").checkpoint()
    weights = np.array([targets[name] for name in models], dtype=float)
    steps = fit_rates(known, weights / weights.sum()) if models else []
    highest = known.agg(F.max(rate(F.col("shares"), steps))).first()[0] or 1.0
    return scored.withColumn("rate", rate(F.col("shares"), steps) / highest)


def drawn(rate: Column, doc_id: Column, seed: int = 5) -> Column:
    """Whether a document is in the mixture: a repeatable draw by a hash of its id."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 30)) < rate * (1 << 30)


def labelled_domains(spark: SparkSession, data_dir: str, sample_size: int = 8_000) -> DataFrame:
    """Labelled texts of the domains ``good`` and ``poor``, by ``labels.quality``."""
    domain = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labelled_sample(spark.read.parquet(table_path(data_dir, "documents")),
                           spark.read.parquet(table_path(data_dir, "labels")), domain, sample_size)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's domain shares, sampling rate and draw: ``doc_id, source, tokens, shares, rate, drawn``."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    rates = mixture_rates(documents, labelled_domains(spark, data_dir), TARGETS)
    return rates.select("doc_id", "source", "tokens", "shares", "rate", drawn(F.col("rate"), F.col("doc_id")).alias("drawn"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` drawn into the mixture, with their columns unchanged; rows without ``doc_id`` share one draw."""
    own = {name: f"__{name}" for name in ("tokens", "shares", "rate")}
    rates = mixture_rates(docs.withColumnsRenamed(own), labelled_domains(spark, data_dir), TARGETS)
    kept = rates.filter(drawn(F.col("rate"), F.col("doc_id"))).drop(*own)
    return kept.withColumnsRenamed({hidden: name for name, hidden in own.items()}).select(*docs.columns)
