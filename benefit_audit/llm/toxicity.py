"""A toxicity classifier over character n-grams, trained on labelled documents.

Texts become lower-cased words with single blanks, cut into overlapping n-grams
of ``GRAM`` bytes. Each n-gram a text holds counts once, scaled by its naive
Bayes log-count ratio (how much more common it is in toxic texts), and logistic
regression learns one weight for each of the most telling n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import Stager

GRAM = 5
# N-grams are hashed to this many bits.
HASH_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TO_WORDS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)


def grams(text: bytes | None) -> np.ndarray:
    """Hashed n-grams of a text, in order, repeats included."""
    flat = b" " + b" ".join((text or b"").translate(_TO_WORDS).split()) + b" "
    letters = np.frombuffer(flat, np.uint8)
    n = max(len(letters) - GRAM + 1, 0)
    packed = np.zeros(n, np.uint64)
    for i in range(GRAM):
        packed = packed << np.uint64(8) | letters[i : i + n]
    return packed * _SPREAD >> np.uint64(64 - HASH_BITS)


@dataclass
class ToxicityModel:
    """Weights of n-gram buckets (log-count ratio times regression weight) and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << HASH_BITS, np.float32)
        table[self.buckets] = self.weights
        return table


def fit(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    fit_rows: int = 20_000,
    features: int = 1024,
) -> ToxicityModel:
    """Train on up to ``fit_rows`` documents with a label of 0 or 1, drawn by a hash of their id.

    ``features`` n-grams enter the regression: those whose log-count ratio is
    furthest from zero for the number of texts they are in. Without labelled texts of
    both kinds there is nothing to learn, and every text scores near 0.
    """
    stage = Stager(docs.sparkSession)
    drawn = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("labelled"), F.col(label).cast("int").alias("label")
    )
    drawn = drawn.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(fit_rows)
    # At most fit_rows pairs of integers.
    texts = docs.select(F.col(doc_id).alias("of_doc"), F.col(text).cast("binary").alias("text"))
    known = stage(texts.join(F.broadcast(drawn), F.col("of_doc") == F.col("labelled")).select("label", "text"), "labelled")
    n_toxic, n = (int(x or 0) for x in known.agg(F.sum("label"), F.count("*")).first())
    if n_toxic in (0, n):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -30.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            for of, value in zip(batch.column("label").to_pylist(), batch.column("text")):
                seen[of, np.unique(grams(value.as_py()))] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, seen[:, used])], ["bucket", "clean", "toxic"])

    counts = known.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    ratio = F.log((F.col("toxic") + 1) / F.lit(n_toxic + 2)) - F.log((F.col("clean") + 1) / F.lit(n - n_toxic + 2))
    telling = F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("clean"))
    best = counts.withColumn("ratio", ratio).orderBy(telling.desc(), "bucket").limit(features).collect()
    buckets = np.array([r["bucket"] for r in best], np.int64)
    ratios = np.array([r["ratio"] for r in best])
    places = np.full(1 << HASH_BITS, -1, np.int16)
    places[buckets] = np.arange(len(buckets))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                found = places[grams(value.as_py())]
                rows.append(np.unique(found[found >= 0]).tolist())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.int16()))], ["label", "found"])

    rows = known.mapInArrow(present, "label int, found array<smallint>").collect()
    x = np.zeros((len(rows), len(buckets)), np.float32)
    for i, row in enumerate(rows):
        x[i, row["found"]] = 1
    weights, intercept = regress(x * ratios.astype(np.float32), np.array([r["label"] for r in rows], np.float32))
    return ToxicityModel(buckets, weights * ratios, intercept)


def regress(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty by accelerated gradient steps; weights and intercept."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    probe = np.ones(x.shape[1], x.dtype)
    for _ in range(20):  # the largest curvature, by power iteration
        probe = x.T @ (x @ probe)
        probe /= np.linalg.norm(probe)
    step = np.float32(1 / (0.26 * np.linalg.norm(x @ probe) ** 2 + penalty))
    w = ahead = np.zeros(x.shape[1], x.dtype)  # one type throughout, else x is converted in every round
    for i in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y
        slope = x.T @ error + np.float32(penalty) * np.append(ahead[:-1], np.float32(0))
        new = ahead - step * slope
        w, ahead = new, new + np.float32(i / (i + 3)) * (new - w)
    return w[:-1], float(w[-1])


def toxicity_score(model: ToxicityModel):
    """A function of a text column: the probability that the text is toxic. Null is an empty text."""
    buckets, weights, intercept = model.buckets, model.weights, model.intercept
    table: list[np.ndarray] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not table:
            table.append(ToxicityModel(buckets, weights, intercept).table())
        sums = []
        for text in texts:
            found = grams(text.as_py())
            found = np.unique(found[table[0][found] != 0])
            sums.append(float(table[0][found].sum(dtype=np.float64)) + intercept)
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return lambda text: score(F.col(text).cast("binary"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return docs.where(toxicity_score(model)(text) < threshold)
