"""Which labelled documents a classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from 0 to ``folds - 1``: the CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds


def held_out(doc_id: Column, folds: int = 3, fold_out: int = 1) -> Column:
    """Whether a document is kept from training; one without an id always is."""
    return F.coalesce(fold(doc_id, folds) == fold_out, F.lit(True))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: Column, size: int) -> DataFrame:
    """``text, label`` of at most ``size`` labelled documents that are not held out.

    They are the first by a hash of their id, so the choice is random but repeatable.
    Only the chosen ids and labels are broadcast: at most ``size`` small rows. A document
    labelled twice counts once; null labels don't count.
    """
    chosen = (labels.select("doc_id", label.alias("label"))
              .filter(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "label").limit(size).dropDuplicates(["doc_id"]))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
