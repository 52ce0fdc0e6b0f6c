"""Toxicity scores by a linear classifier on character n-grams.

Features are the n-grams of a text's distinct words, hashed to a table of
fixed size. Each is scaled by its naive Bayes log-count ratio, the logarithm
of how much more often toxic texts have it than others, before a logistic
regression is fitted on labelled texts. N-grams that speak clearly for
toxicity and that several texts have are enough; the others add noise to
long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from caixaforte.llm.texts import mixed, pack
from caixaforte.session import materialize

BUCKETS = 1 << 17
SHORTEST, LONGEST = 3, 6  # bytes of the n-grams; words are framed by spaces
MAX_TRAINING = 10_000  # labelled texts that the classifier is fitted on, a seeded sample beyond that
MIN_TEXTS = 5  # training texts that have an n-gram's bucket
MIN_RATIO = 2  # how many times as often toxic texts have it as others
REMEMBERED = 1_000_000


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every n-gram of every word: the word's index and the n-gram's bucket."""
    framed = [b" " + w.encode() + b" " for w in words]
    lengths = np.array([len(w) for w in framed], np.int64)
    data = np.frombuffer(b"".join(framed), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found, gram = [], data.copy()  # gram: the last n bytes up to each place, as a number
    for n in range(2, LONGEST + 1):
        gram[n - 1:] |= data[:len(data) - n + 1] << np.uint64(8 * (n - 1))
        if n >= SHORTEST:
            whole = np.flatnonzero(at >= n - 1)
            found.append((word[whole], (mixed(gram[whole] * np.uint64(8) + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64)))
    return np.concatenate([w for w, _ in found]), np.concatenate([b for _, b in found])


def distinct_words(text: bytes) -> list[str]:
    """In a fixed order, so that reruns add up scores alike."""
    return list(dict.fromkeys(text.decode().lower().split()))


@dataclass
class ToxicityModel:
    """Weight of each bucket and the intercept."""

    weights: np.ndarray
    intercept: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        word, bucket = grams(words)
        return np.bincount(word, self.weights[bucket], len(words))


def features(labelled: DataFrame) -> DataFrame:
    """(label, buckets, counts) of rows of (text, label): how many n-grams of a text's distinct words fall into each bucket."""
    def run(batches):
        for batch in batches:
            found = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = distinct_words(text or b"")
                found.append(np.unique(grams(words)[1], return_counts=True) if words else ([], []))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([b for b, _ in found], pa.list_(pa.int64())),
                                              pa.array([c for _, c in found], pa.list_(pa.int64()))], names=["label", "buckets", "counts"])

    return labelled.mapInArrow(run, "label double, buckets array<long>, counts array<long>")


def descend(texts: np.ndarray, buckets: np.ndarray, values: np.ndarray, labels: np.ndarray, penalty: float = 0.002,
            steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression by Adam, over sparse
    features given as (text, bucket, value)."""
    share = labels.mean()
    weights, at = np.zeros(BUCKETS), np.array(np.log(share / (1 - share)))
    moments = [np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0]
    for step in range(1, steps + 1):
        margin = np.bincount(texts, values * weights[buckets], len(labels)) + at
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels) / len(labels)
        gradients = np.bincount(buckets, values * error[texts], BUCKETS) + penalty * weights, error.sum()
        for i, (value, gradient, rate) in enumerate(zip((weights, at), gradients, (0.02, 0.05))):
            moments[2 * i] = 0.9 * moments[2 * i] + 0.1 * gradient
            moments[2 * i + 1] = 0.99 * moments[2 * i + 1] + 0.01 * gradient ** 2
            value -= rate * moments[2 * i] / (1 - 0.9 ** step) / (np.sqrt(moments[2 * i + 1] / (1 - 0.99 ** step)) + 1e-8)
    return weights, float(at)


def fit(texts: DataFrame, label: Column, max_training: int = MAX_TRAINING, seed: int = 5) -> ToxicityModel:
    """Fits on rows where ``label`` is 0 or 1, at most ``max_training`` of
    them, in one task. With one class only, or none, every text scores the
    toxic class's smoothed share."""
    labelled = texts.select(F.col("text").cast("string").alias("text"), label.cast("double").alias("label")).where("label in (0, 1)")
    chosen = labelled.orderBy(F.xxhash64(F.lit(seed), "text"), "label").limit(max_training).repartition(32, F.xxhash64("text"))
    rows = materialize(features(chosen))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0.0, 0), sizes.get(1.0, 0)
    held = rows.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).where(
        F.col("toxic") + F.col("clean") >= MIN_TEXTS).toPandas()  # at most BUCKETS rows
    ratio = np.zeros(BUCKETS)
    ratio[held["bucket"]] = np.log((held["toxic"] + 1) / (toxic + 2)) - np.log((held["clean"] + 1) / (clean + 2))
    ratio[ratio < np.log(MIN_RATIO)] = 0
    if not clean or not toxic or not ratio.any():
        return ToxicityModel(np.zeros(BUCKETS), float(np.log((toxic + 0.5) / (clean + 0.5))))

    def scale(batches):
        for batch in batches:
            pairs = [(b[ratio[b] > 0], c[ratio[b] > 0]) for b, c in zip(batch.column("buckets").to_numpy(zero_copy_only=False),
                                                                        batch.column("counts").to_numpy(zero_copy_only=False))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([b for b, _ in pairs], pa.list_(pa.int64())),
                                              pa.array([c * ratio[b] for b, c in pairs], pa.list_(pa.float64()))], names=["label", "buckets", "values"])

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("label", "ascending")])
        buckets = table["buckets"].combine_chunks()
        text = np.repeat(np.arange(len(table)), np.diff(buckets.offsets.to_numpy()))
        weights, intercept = descend(text, buckets.flatten().to_numpy(), table["values"].combine_chunks().flatten().to_numpy(), table["label"].to_numpy())
        return pa.table({"weights": pa.array([weights * ratio], pa.list_(pa.float64())), "intercept": [intercept]})

    scaled = rows.mapInArrow(scale, "label double, buckets array<long>, values array<double>")
    found = scaled.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(learn, "weights array<double>, intercept double").toArrow()
    return ToxicityModel(found["weights"].combine_chunks().flatten().to_numpy(), found["intercept"][0].as_py())


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``row`` (the document with all its columns) and ``score``, 0 to 1,
    higher if the text is likelier toxic. A null or empty text scores by the intercept alone."""
    shared, packed = docs.sparkSession.sparkContext.broadcast(model), pack(docs)

    def run(batches):
        known: dict[str, float] = {}
        for batch in batches:
            texts = [distinct_words(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            if len(known) > REMEMBERED:
                known.clear()
            new = list({w for words in texts for w in words if w not in known})
            for i in range(0, len(new), 50_000):
                known.update(zip(new[i:i + 50_000], shared.value.word_scores(new[i:i + 50_000]).tolist()))
            margins = np.array([sum(map(known.__getitem__, words)) for words in texts]) + shared.value.intercept
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))))], names=["row", "score"])

    return packed.mapInArrow(run, StructType([packed.schema["row"], StructField("score", DoubleType())]))
