"""Score documents for toxicity by their maximum-scoring segments.

Token scores are log-odds between toxic and clean labelled texts under a Dirichlet prior.  One
linear scan per text finds every maximal segment; each is judged by the extreme-value distribution
that such maxima follow in clean text of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fold, training_sample
from tessera.llm.shingles import NOT_ALPHANUMERIC, shingle_sets, text_chunks, word_hashes
from tessera.sources.tables import read_table

FOLDS, HELD_OUT = 4, 2
#: The token scores are fitted on at most so many labelled documents.
MAX_TRAINING_ROWS = 20_000
TOXIC_SCORE = 0.3
#: Besides whole words, stems of so many leading bytes are tokens, which covers inflected insults.
STEMS = (8, 7, 6)
#: Weight of the prior against the counts, and the z-score from which a token has its own score.
PRIOR_SHARE, MIN_Z = 0.1, 3.0
#: A toxic token is in at least so many toxic texts; fewer tell of one subject or author.  The number is
#: fixed, so that insults of a language or source with a small share of the toxic texts count too.
MIN_TEXTS = 3
#: A text's sketch has so many bands of so many smallest hashes.  Texts that share a band and this part of
#: the whole sketch are near copies; the part estimates how many of their word pairs are the same.
BANDS, BAND_HASHES, COPY_SHARE = 10, 4, 0.5
_FACTORS = np.random.default_rng(1).integers(0, 1 << 63, BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class SegmentModel:
    """Scores of telling tokens (ascending hashes), of all others, and the calibration."""

    tokens: np.ndarray
    scores: np.ndarray
    other: float
    decay: float
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * evidence + self.offset, -40, 40)))


def maximal_segments(places: np.ndarray, scores: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text as (first token, last token, score), in linear time.

    ``places`` and ``scores`` give the tokens with own scores; every other token scores ``other``,
    which is negative.  Segments are disjoint and none can be extended or split for a higher score.
    """
    found: list[list[float]] = []  # first, last, sum before, sum through
    links: list[int] = []  # the nearest earlier segment with a smaller sum before it
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total += other * (place - last - 1)
        last = place
        if score <= 0:
            total += score
            continue
        candidate = [place, place, total, total + score]
        total += score
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= candidate[2]:
                j = links[j]
            if j < 0 or found[j][3] >= candidate[3]:
                found.append(candidate)
                links.append(j)
                break
            candidate = [found[j][0], candidate[1], found[j][2], candidate[3]]
            del found[j:], links[j:]
    return [(int(a), int(b), through - before) for a, b, before, through in found]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hash of each text's word pairs under each of several hash functions."""
    for batch in batches:
        least = [(np.multiply.outer(_FACTORS, s).min(axis=1) if len(s) else _FACTORS) >> np.uint64(32)
                 for s in shingle_sets(batch["text"], 2)]
        sketches = pa.array([x.astype(np.uint32).tobytes() for x in least], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["text_id"], batch["y"], sketches], names=["text_id", "y", "sketch"])


def without_near_copies(sample: DataFrame) -> DataFrame:
    """Leave out texts that nearly equal another one with their label; ``sample`` is bounded, its rows distinct."""
    sample = sample.withColumn("text_id", F.xxhash64("text"))
    rows = sample.mapInArrow(_sketches, "text_id long, y int, sketch binary").toPandas().sort_values(["text_id", "y"])
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint32).reshape(len(rows), BANDS * BAND_HASHES)
    copy = np.zeros(len(rows), dtype=bool)
    for band in np.split(sketches, BANDS, axis=1) if len(rows) else ():
        _, first, at = np.unique(np.column_stack([rows["y"], band]), axis=0, return_index=True, return_inverse=True)
        first = first[at.reshape(-1)]
        copy |= (first < np.arange(len(rows))) & ((sketches == sketches[first]).mean(axis=1) >= COPY_SHARE)
    copies = sample.sparkSession.createDataFrame(
        [(int(i), int(y)) for i, y in zip(rows["text_id"][copy], rows["y"][copy])], "text_id long, y int")
    return sample.join(F.broadcast(copies), ["text_id", "y"], "left_anti").select("text", "y")


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each token, by label; repeats within a text count once."""
    for batch in batches:
        labels = batch["y"].to_numpy(zero_copy_only=False)
        for first, data, offsets in text_chunks(batch["text"]):
            words, bounds = word_hashes(data, offsets, NOT_ALPHANUMERIC, STEMS)
            held = [np.unique(words[:, a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            y = np.repeat(labels[first : first + len(held)], [len(h) for h in held])
            tokens, at = np.unique(np.concatenate(held), return_inverse=True)
            toxic = np.bincount(at, y, len(tokens)).astype(np.int64)
            every = np.bincount(at, minlength=len(tokens))
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens.view(np.int64)), pa.array(toxic), pa.array(every - toxic)],
                names=["token", "toxic", "clean"])


def fit_token_scores(sample: DataFrame) -> SegmentModel:
    """Log-odds of the tokens that tell toxic from clean texts; counts are summed by Spark.

    Only tokens whose log-odds differ from zero by ``MIN_Z`` deviations reach the driver; all others
    share one score, the log-odds of their joint share.
    """
    counts = sample.mapInArrow(_token_counts, "token long, toxic long, clean long").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    n_toxic, n_clean = float(total["toxic"] or 0), float(total["clean"] or 0)
    prior = (F.col("toxic") + F.col("clean")) * PRIOR_SHARE
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    whole = (n_toxic + n_clean) * PRIOR_SHARE
    odds = lambda part, n: F.log(part / (F.lit(n + whole) - part))
    scored = counts.withColumn("score", odds(a, n_toxic) - odds(b, n_clean)).where(
        (F.abs("score") / F.sqrt(1 / a + 1 / b) >= MIN_Z) & ((F.col("score") < 0) | (F.col("toxic") >= MIN_TEXTS)))
    told = scored.toPandas().sort_values("token") if n_toxic and n_clean else None
    counts.unpersist()
    if told is None or not len(told):
        return SegmentModel(np.zeros(0, np.uint64), np.zeros(0), -0.01, 1.0)
    rest_toxic = (n_toxic - told["toxic"].sum() + 1) / (n_toxic + 2)
    rest_clean = (n_clean - told["clean"].sum() + 1) / (n_clean + 2)
    other = min(-1e-2, float(np.log(rest_toxic / rest_clean)))
    tokens, scores = told["token"].to_numpy().view(np.uint64), told["score"].to_numpy(dtype=float)
    order = np.argsort(tokens)
    # The decay of chance maxima solves E[exp(decay * score)] = 1 over clean text.
    shares = np.append(told["clean"].to_numpy() / n_clean, rest_clean)
    every = np.append(scores, other)
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (shares * np.exp(middle * every)).sum() < 1 else (low, middle)
    return SegmentModel(tokens[order], scores[order], other, max(low, 0.05))


def text_evidence(texts: pa.Array, model: SegmentModel) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """Per text the summed evidence of its significant segments, and those segments.

    A segment of score S in a text of n tokens has about n * exp(-decay * S) rivals by chance; its
    evidence is the negative logarithm of that number where positive.  Texts without any have the
    evidence of their best segment, which is 0 or less.
    """
    evidence, segments = np.zeros(len(texts)), []
    for first, data, offsets in text_chunks(texts):
        words, bounds = word_hashes(data, offsets, NOT_ALPHANUMERIC, STEMS)
        every = np.full(words.shape[1], np.nan)
        for level in words[::-1] if len(model.tokens) else ():  # the longest known stem, or the word, counts
            at = np.minimum(np.searchsorted(model.tokens, level), len(model.tokens) - 1)
            known = np.flatnonzero(model.tokens[at] == level)
            every[known] = model.scores[at[known]]
        own = np.flatnonzero(~np.isnan(every))
        scores = every[own]
        edges = np.searchsorted(own, bounds)
        for row, (start, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
            n = max(1, int(bounds[row + 1] - bounds[row]))
            found = maximal_segments(own[start:end] - bounds[row], scores[start:end], model.other) if end > start else []
            rated = [(a, b, model.decay * s - float(np.log(n))) for a, b, s in found]
            significant = [x for x in rated if x[2] > 0]
            evidence[first + row] = (
                sum(x[2] for x in significant) if significant
                else max([x[2] for x in rated], default=-float(np.log(n)) - 1.0))
            segments.append(significant)
    return evidence, segments


def calibrate(sample: DataFrame, model: SegmentModel) -> SegmentModel:
    """Fit the two numbers that turn evidence into a probability, on the bounded sample."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(text_evidence(batch["text"], model)[0]), batch["y"].cast(pa.int32())], names=["x", "y"])

    rows = sample.mapInArrow(rate, "x double, y int").toPandas().sort_values(["x", "y"])
    x, y = np.minimum(rows["x"].to_numpy(dtype=float), 30.0), rows["y"].to_numpy(dtype=float)
    if not len(y) or y.min() == y.max():
        return SegmentModel(model.tokens, model.scores, model.other, model.decay, 1.0, -3.0)
    design, weights = np.stack([x, np.ones(len(x))], axis=1), np.array([0.5, -1.0])
    for _ in range(50):  # Newton steps on the logistic loss with a light ridge
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 0.1 * weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - np.clip(step, -2, 2)
    return SegmentModel(model.tokens, model.scores, model.other, model.decay, float(weights[0]), float(weights[1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> SegmentModel:
    """Token scores and calibration from labelled documents outside the held-out fold.

    Of near copies one text is used, or else the words of a text copied often would seem to tell.
    """
    sample = training_sample(documents, labels, "toxic", FOLDS, HELD_OUT, MAX_TRAINING_ROWS).distinct().persist()
    different = without_near_copies(sample)
    model = calibrate(different, fit_token_scores(different))
    sample.unpersist()
    return model


def score_toxicity(documents: DataFrame, model: SegmentModel, name: str = "toxicity") -> DataFrame:
    """``documents`` with a toxicity score per row in column ``name``, whole texts; NULL and empty texts score low.

    An existing column of that name is replaced; all other columns pass through.
    """
    columns = [c for c in documents.columns if c.lower() != name.lower()]
    rows = documents.select(*columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.probability(text_evidence(batch["text"], model)[0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], names=[*columns, name])

    schema = rows.withColumn(name, F.lit(0.0)).schema
    return rows.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted outside the held-out quarter."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"])
    model = fit_toxicity(documents, labels)
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
