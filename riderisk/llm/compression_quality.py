"""Text quality from how well known good and bad text helps to compress a document.

Two zstandard dictionaries are built, one from good and one from bad labelled
text.  A document is cut into pieces, each compressed with both dictionaries;
the differences of the compressed sizes, normalised by the larger, and the share
of the text that is left after compression are the features of a logistic
calibration fitted to labelled documents that no dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riderisk.llm.batches import add_columns
from riderisk.session import table_path

PIECE = 1000  # bytes compressed at a time
DICTIONARY_BYTES = 65_536
DICTIONARY_TEXTS = 1500  # labelled texts per class that the dictionaries are built from
EXCERPT = 6000  # characters taken from each of them
CALIBRATION_TEXTS = 6000  # further labelled texts, read whole, for the calibration
GOOD_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries as bytes, and the calibration's weights, intercept first."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _dictionary(texts: list[str]) -> bytes:
    data = [text.encode() for text in texts if text]
    cut = [piece[i:i + PIECE] for piece in data for i in range(0, len(piece), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, cut).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to choose from: use it as it is
        return b"".join(cut)[-DICTIONARY_BYTES:] or b"        "


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary),
                                    write_content_size=False, write_dict_id=False)


def features(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> list[float]:
    """Mean, largest and smallest normalised size difference, and the compressed share."""
    data = text.encode()
    cut = [data[i:i + PIECE] for i in range(0, len(data), PIECE)] or [b""]
    with_good = np.array([len(good.compress(piece)) for piece in cut])
    with_bad = np.array([len(bad.compress(piece)) for piece in cut])
    difference, larger = with_good - with_bad, np.maximum(with_good, with_bad)
    each = difference / larger
    return [10 * difference.sum() / larger.sum(), 10 * each.max(), 10 * each.min(),
            10 * np.minimum(with_good, with_bad).sum() / (len(data) + 20)]


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> tuple[float, ...]:
    """Newton's method for a ridge-penalised logistic regression."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curvature, x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())


def held_out(key: Column) -> Column:
    """True for the fifth of the keys that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def add_features(docs: DataFrame, good: bytes, bad: bytes, text: str = "text") -> DataFrame:
    def prepare():
        compressors = _compressor(good), _compressor(bad)

        def work(texts: list[str]) -> list[pa.Array]:
            return [pa.array([features(t, *compressors) for t in texts], pa.list_(pa.float64()))]

        return work

    return add_columns(docs, text, [T.StructField("quality_features", T.ArrayType(T.DoubleType()))], prepare)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit a model to labelled documents outside the held-out fifth.

    A bounded sample is used, chosen by a hash of the key: up to
    ``DICTIONARY_TEXTS`` texts per class for the dictionaries, from each of which
    ``EXCERPT`` characters are taken at a hashed place, and up to
    ``CALIBRATION_TEXTS`` other whole texts for the calibration.  Rows with a
    NULL key or label are not used.
    """
    order = F.xxhash64(F.col("key"))
    known = (labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label"))
             .where(F.col("key").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("key"))))
    texts = docs.select(docs[key].alias("key"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    first = [known.where((order % 2 == 0) & (F.col("label") == k)).orderBy(order, "key").limit(DICTIONARY_TEXTS) for k in (0, 1)]
    # Both samples have a fixed number of rows, so they are small enough to broadcast.
    room = F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1
    excerpt = F.substring(F.col("text"), (F.pmod(order, room) + 1).cast("int"), F.lit(EXCERPT))
    shown = texts.join(F.broadcast(first[0].union(first[1])), "key").select("key", "label", excerpt.alias("text")).collect()
    shown.sort(key=lambda row: str(row["key"]))
    good, bad = (_dictionary([row["text"] for row in shown if row["label"] == k]) for k in (1, 0))
    rest = known.where(order % 2 != 0).orderBy(order, "key").limit(CALIBRATION_TEXTS)
    rows = add_features(texts.join(F.broadcast(rest), "key"), good, bad).select("label", "quality_features").collect()
    x = np.array([row["quality_features"] for row in rows]).reshape(len(rows), 4)
    return QualityModel(good, bad, _fit_logistic(x, np.array([row["label"] for row in rows], float)))


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Append ``score``: the probability, from 0 to 1, that a text is good.

    Whole texts count; NULL and empty ones get the score of an empty text.
    """
    found = add_features(docs, model.good, model.bad, text)
    total = F.lit(model.weights[0])
    for i, weight in enumerate(model.weights[1:]):
        total = total + weight * F.col("quality_features")[i]
    return found.withColumn("score", 1 / (1 + F.exp(-total))).drop("quality_features")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, learning from the labels outside the held-out fifth."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = score(docs, fit(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
