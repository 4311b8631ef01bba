"""Toxic text: a linear classifier over character n-grams.

Features are the distinct character n-grams of a text, each scaled by its
naive Bayes log-count ratio between toxic and other texts; a logistic
regression on the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.text import ALPHANUMERIC, LOWER, mixed, text_chunks

ORDERS = (4, 5)
BUCKET_BITS = 18
#: Text whose n-grams are listed at once; about a hundred bytes for each of its bytes.
NGRAM_BYTES = 1 << 18
MAX_LABELLED = 10_000
MAX_FEATURES = 4_096
THRESHOLD = 0.7

_STEP = np.uint64(0x9FB21C651E98DF25)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each n-gram bucket (0 for most) and the intercept."""

    weights: np.ndarray
    intercept: float


def _ngrams(offsets: np.ndarray, data: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs of a chunk, for buckets in ``used``.

    Letters count as lower case, every sign as a space.
    """
    data = LOWER[data]
    codes = np.where(ALPHANUMERIC[data], data, 32).astype(np.uint64)
    n = codes.size
    found = []
    rolling = codes
    for order in range(2, max(ORDERS) + 1):
        if n < order:
            break
        rolling = rolling[: n - order + 1] * _STEP + codes[order - 1 :]
        if order in ORDERS:
            buckets = (mixed(rolling + np.uint64(order)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            at = np.flatnonzero(used[buckets])
            text = np.searchsorted(offsets, at, side="right") - 1
            inside = at + order <= offsets[text + 1]
            found.append((text[inside] << BUCKET_BITS) | buckets[at[inside]])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and other texts that hold each n-gram bucket."""
    size = 1 << BUCKET_BITS
    counts = np.zeros((2, size), np.int64)
    for batch in batches:
        toxic = np.asarray(batch.column(1).to_pylist(), np.int64)
        for rows, offsets, data in text_chunks(batch.column(0), NGRAM_BYTES):
            text, bucket = _ngrams(offsets, data, np.ones(size, bool))
            label = toxic[rows][text]
            for kind in (0, 1):
                counts[kind] += np.bincount(bucket[label == kind], minlength=size)
    seen = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(counts[1, seen]), pa.array(counts[0, seen])],
        names=["bucket", "toxic", "other"],
    )


def _active(chosen: np.ndarray):
    used = np.zeros(1 << BUCKET_BITS, bool)
    used[chosen] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1)
            for rows, offsets, data in text_chunks(batch.column(0), NGRAM_BYTES):
                text, bucket = _ngrams(offsets, data, used)
                bounds = np.searchsorted(text, np.arange(offsets.size)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [toxic[rows].cast(pa.int32()), pa.ListArray.from_arrays(bounds, pa.array(bucket.astype(np.int32)))],
                    names=["toxic", "buckets"],
                )

    return run


def _logistic(text: np.ndarray, feature: np.ndarray, ratios: np.ndarray, toxic: np.ndarray, penalty: float = 1e-3):
    """Weights of the scaled features and the intercept, by accelerated descent."""
    n, size = toxic.size, ratios.size
    if not n:
        return np.zeros(size), 0.0
    values = ratios[feature]
    weights, intercept = np.zeros(size), float(np.log((toxic.sum() + 0.5) / (n - toxic.sum() + 0.5)))
    ahead, ahead_intercept = weights, intercept
    # a bound of the curvature: texts' largest sum of squared values
    rate = 4 / (1 + np.bincount(text, values**2, n).max(initial=0))
    for step in range(400):
        margin = np.bincount(text, values * ahead[feature], n) + ahead_intercept
        error = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - toxic
        slope = np.bincount(feature, values * error[text], size) / n + penalty * ahead
        following, following_intercept = ahead - rate * slope, ahead_intercept - rate * error.mean()
        pull = step / (step + 3)
        ahead = following + pull * (following - weights)
        ahead_intercept = following_intercept + pull * (following_intercept - intercept)
        weights, intercept = following, following_intercept
    return weights * ratios, intercept


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Learn from labelled texts.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id``
    and ``toxic`` (0 or 1; rows with a null are left out, and of repeated ids
    a 1 counts). At most ``max_labelled`` labelled documents are used, the
    first by a hash of their id, which bounds what is sent to the tasks and
    gathered for the fit. Without labelled texts every score is 0.5.
    """
    sample = F.broadcast(
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max("toxic").cast("long").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_labelled)
    )
    rows = documents.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("labelled_id"))
    rows = rows.select("text", "label")
    counts = (
        rows.mapInArrow(_counted, "bucket long, toxic long, other long")
        .groupBy("bucket")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    totals = rows.agg(F.sum("label"), F.count("*")).first()
    n_toxic, n_other = totals[0] or 0, totals[1] - (totals[0] or 0)
    share = (F.col("toxic") + 1) / (n_toxic + 2), (F.col("other") + 1) / (n_other + 2)
    chosen = (
        counts.withColumn("ratio", F.log(share[0] / share[1]))
        .orderBy(F.desc((share[0] - share[1]) * F.col("ratio")), "bucket")
        .limit(max_features)
        .select("bucket", "ratio")
        .toPandas()
    )
    buckets, ratios = chosen["bucket"].to_numpy(np.int64), chosen["ratio"].to_numpy(float)
    active = rows.mapInArrow(_active(buckets), "toxic int, buckets array<int>").toArrow()
    toxic = active["toxic"].to_numpy().astype(float)
    lists = active["buckets"].combine_chunks()
    place = np.zeros(1 << BUCKET_BITS, np.int64)
    place[buckets] = np.arange(buckets.size)
    text = np.repeat(np.arange(toxic.size), lists.value_lengths().to_numpy(zero_copy_only=False))
    fitted, intercept = _logistic(text, place[lists.flatten().to_numpy()], ratios, toxic)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[buckets] = fitted
    return ToxicityModel(weights, float(intercept))


def _scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    scores = np.zeros(len(texts))
    for rows, offsets, data in text_chunks(texts, NGRAM_BYTES):
        text, bucket = _ngrams(offsets, data, model.weights != 0)
        margin = np.bincount(text, model.weights[bucket], offsets.size - 1) + model.intercept
        scores[rows] = 1 / (1 + np.exp(-np.clip(margin, -40, 40)))
    return scores


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` from 0 to 1.

    Null and empty texts get the score of a text without n-grams.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Drop the documents that score ``threshold`` or more; learns from ``labels``."""
    model = fit_toxicity(documents, labels)
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(at), model) < threshold))

    return documents.mapInArrow(run, documents.schema)
