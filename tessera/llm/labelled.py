"""Held-out folds and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id, folds: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; 0 for a NULL id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, max_rows: int
) -> DataFrame:
    """``text, y`` of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows with the smallest id hashes are taken, so equal data gives an equal sample.  A document
    with several labels counts as positive if any is.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .where(fold(F.col("doc_id"), folds) != held_out)
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    # At most max_rows small rows.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")
