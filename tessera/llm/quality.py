"""Score documents for quality with boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import boosted_trees
from tessera.llm.labelled import fold, training_sample
from tessera.llm.shingles import text_chunks, word_hashes
from tessera.sources.tables import read_table

FOLDS, HELD_OUT = 3, 1
#: The trees are fitted on at most so many labelled documents.
MAX_TRAINING_ROWS = 20_000

#: Character classes counted per text; the byte class of every character not listed is "other".
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".", ",", "!?",
           "|", "*#%$&@^~+=_", "<>{}[]()/\\", "-:;'\""]
_CLASS = np.full(256, len(CLASSES), dtype=np.uint8)
for _number, _characters in enumerate(CLASSES):
    _CLASS[list(_characters.encode())] = _number
N_CLASSES = len(CLASSES) + 1
N_FEATURES = N_CLASSES + 7


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: class shares, length, and how words repeat."""
    out = np.zeros((len(texts), N_FEATURES))
    for first, data, offsets in text_chunks(texts):
        rows, sizes = len(offsets) - 1, np.diff(offsets)
        owner = np.repeat(np.arange(rows, dtype=np.int32) * N_CLASSES, sizes)
        counts = np.bincount(owner + _CLASS[data], minlength=rows * N_CLASSES).reshape(rows, N_CLASSES)
        part = out[first : first + rows]
        part[:, :N_CLASSES] = counts / np.maximum(sizes, 1)[:, None]
        words, bounds = word_hashes(data, offsets)
        n = np.diff(bounds)
        some = np.maximum(n, 1)
        repeated = np.zeros(len(words) + 1)
        repeated[1:][1:] = np.cumsum(words[1:] == words[:-1]) if len(words) else 0
        same_as_last = repeated[bounds[1:]] - repeated[np.minimum(bounds[:-1] + 1, bounds[1:])]
        distinct, pairs, common = np.zeros(rows), np.zeros(rows), np.zeros(rows)
        for row, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if end > start:
                own = words[start:end]
                ordered = np.sort(own)
                edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
                distinct[row] = len(edges) - 1
                common[row] = np.diff(edges).max()
                pairs[row] = len(np.unique(own[1:] * np.uint64(3) + own[:-1])) if end - start > 1 else 1
        part[:, N_CLASSES:] = np.stack([
            np.log1p(sizes), np.log1p(n), sizes / some, distinct / some, pairs / np.maximum(n - 1, 1),
            common / some, same_as_last / some], axis=1)
    return out


def fit_quality(sample: DataFrame) -> boosted_trees.Forest:
    """Fit the trees on ``text, y``; only the statistics of the bounded sample reach the driver."""
    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = document_statistics(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), pa.list_(pa.float64())), batch["y"].cast(pa.int32())], names=["x", "y"])

    rows = sample.mapInArrow(statistics, "x array<double>, y int").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, N_FEATURES))
    order = np.lexsort(x.T)  # the same forest in whatever order the rows arrive
    return boosted_trees.fit(x[order], rows["y"].to_numpy(dtype=float)[order])


def score_quality(documents: DataFrame, forest: boosted_trees.Forest) -> DataFrame:
    """``doc_id, score`` of every row; NULL and empty texts are scored by their (zero) statistics."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = forest.predict(document_statistics(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p)], names=["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by trees fitted outside the held-out third."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    forest = fit_quality(training_sample(documents, labels, "quality", FOLDS, HELD_OUT, MAX_TRAINING_ROWS))
    return score_quality(documents, forest).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
