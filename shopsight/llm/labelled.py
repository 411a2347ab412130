"""Labelled documents to learn from, and the fold that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``. No id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents, as ``text`` and ``label`` (0 or 1), chosen evenly by a hash of the id.

    Labels that are null are left out; where a document has several, the largest counts.
    """
    known = (labels.where(F.col(label).isNotNull()).groupBy("doc_id")
             .agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "label")
