"""Toxicity scores by a counterfactually regularised classifier.

A logistic model over the words of a text and their beginnings learns from labelled documents. Words
that name groups of people appear in abuse more often than in neutral text, so a plain model would
score any mention of a group as toxic. Here each labelled text with such a word gets a counterfactual,
the same text with another word of the same kind or without it, and training penalises the squared
change of its score. A group's name then says nothing about toxicity by itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fuelgrid.sources.store import set_checkpoint_dir

#: Most labelled documents of each class that the model is fitted on, chosen by a hash of their id.
SAMPLE_PER_CLASS = 4_000
#: Fewest sampled documents with a feature, and by how many standard errors the classes differ on it at
#: least. Other features are chance: with them, the model learns the sample by heart.
LEAST_DOCUMENTS = 3
LEAST_ERRORS = 5.0
COUNTERFACTUAL_WEIGHT = 5.0

#: Words for groups of people, by kind; a counterfactual replaces one by another of its kind.
IDENTITY_TERMS = (
    ("men", "women", "girls", "boys", "transgender"),
    ("christian", "christians", "jewish", "jews", "muslim", "muslims", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "african", "arab", "latino", "european"),
    ("gay", "lesbian", "bisexual", "straight", "queer"),
    ("immigrant", "immigrants", "refugee", "refugees", "foreigner", "foreigners", "citizen", "citizens"),
    ("blind", "deaf", "disabled", "autistic"),
    ("french", "german", "spanish", "english", "turkish", "polish", "mexican", "chinese", "indian"),
)
_KIND = {term: kind for kind in IDENTITY_TERMS for term in kind}


def words(text: str | None) -> set[str]:
    """The distinct words of a text, lower-cased, without punctuation at their ends."""
    return {w.strip("#$%&*|<>.,;:!?\"'()[]{}-_=+~/\\`0123456789") for w in set((text or "").lower().split())} - {""}


def features(found: set[str]) -> set[str]:
    """Each word, marked by a space at its end, and the beginnings of 3 to 5 letters of long ones."""
    out = {w + " " for w in found}
    for size in (3, 4, 5):
        out.update([w[:size] for w in found if len(w) > size])
    return out


def counterfactuals(found: set[str]) -> list[set[str]]:
    """The words with each group's name replaced by another of its kind, and without the names.

    Which name comes in depends on the number of words, so that over many texts each meets the others.
    The second keeps all names of a kind from becoming equally suspect. A text without a name has none.
    """
    names = found & _KIND.keys()
    if not names:
        return []
    others = set()
    for name in names:
        kind = _KIND[name]
        others.add(kind[(kind.index(name) + 1 + len(found) % (len(kind) - 1)) % len(kind)])
    return [(found - names) | others, found - names]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, and the score's log odds without any."""

    weights: dict[str, float]
    base: float

    def score(self, text: str | None) -> float:
        hits = features(words(text)) & self.weights.keys()
        odds = self.base + sum([self.weights[f] for f in sorted(hits)])
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


class Flags:
    """A sparse matrix: rows, columns and values of its entries."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.rows, self.columns, self.values, self.shape = rows, columns, values, shape

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], minlength=self.shape[0])

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * weights[self.rows], minlength=self.shape[1])


def fit_weights(rows: Flags, toxic: np.ndarray, importance: np.ndarray, changes: Flags) -> np.ndarray:
    """Logistic regression by gradient steps with momentum; the last column of `rows` is the constant.

    `changes` holds the feature differences between texts and their counterfactuals.
    """
    weights = np.zeros(rows.shape[1])
    decay = np.full(rows.shape[1], 1e-5)
    decay[-1] = 0
    importance = importance / importance.sum()
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 401):
        odds = np.clip(rows.times(weights), -30, 30)
        gradient = rows.transposed_times(importance * (1 / (1 + np.exp(-odds)) - toxic)) + decay * weights
        if changes.shape[0]:
            gradient += 2 * COUNTERFACTUAL_WEIGHT / changes.shape[0] * changes.transposed_times(changes.times(weights))
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each feature by class, added up per batch; columns: toxic, text."""
    for batch in batches:
        counts = (Counter(), Counter())
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update(features(words(text)))
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in counts)],
            names=["feature", "clean", "toxic"],
        )


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits the model on texts (doc_id, text) and labels (doc_id, toxic); null labels are left out.

    The sample is chosen among ids alone, so the texts stay where they are until it is known. An id with
    several labels is toxic if one says so; of several texts with one id, the last in order counts.
    Classes are weighted by their size among all labelled documents. Without documents of both classes
    the score is the share of toxic ones, or 0 without any.
    """
    set_checkpoint_dir(docs.sparkSession)
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic"))
    ids = known.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("h", F.xxhash64("doc_id")).checkpoint()
    sizes = {r.toxic: r["count"] for r in ids.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, 30.0 if 1 in sizes else -30.0)
    clean, toxic = [ids.where(F.col("toxic") == label).orderBy("h").limit(SAMPLE_PER_CLASS) for label in (0, 1)]
    chosen = F.broadcast(clean.unionAll(toxic).select("doc_id", "toxic"))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "toxic").agg(F.max("text").alias("text")).select("toxic", "text").checkpoint()
    taken = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}

    counts = sample.mapInArrow(_feature_counts, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    share = (F.col("c") + F.col("t")) / F.lit(taken[0] + taken[1])
    error = F.sqrt(share * (1 - share) * (1 / taken[0] + 1 / taken[1]))
    differ = F.abs(F.col("t") / taken[1] - F.col("c") / taken[0]) >= LEAST_ERRORS * error
    telling = counts.where((F.col("c") + F.col("t") >= LEAST_DOCUMENTS) & differ).select("feature")
    names = sorted({r.feature for r in telling.collect()} | features(set(_KIND)))
    at = {f: i for i, f in enumerate(names)}

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([sorted(at[f] for f in features(x) & at.keys()) for x in found], pa.list_(pa.int32())),
                pa.array([[sorted(at[f] for f in features(y) & at.keys()) for y in counterfactuals(x)] for x in found], pa.list_(pa.list_(pa.int32()))),
            ], names=["toxic", "found", "others"])

    data = sample.mapInArrow(indexed, "toxic int, found array<int>, others array<array<int>>").collect()
    rows = _flags([(r.found + [len(names)], []) for r in data], len(names) + 1)
    changes = _flags([(sorted(set(r.found) - set(o)), sorted(set(o) - set(r.found))) for r in data for o in r.others], len(names) + 1)
    is_toxic = np.array([r.toxic for r in data], dtype=float)
    importance = np.where(is_toxic > 0, sizes[1] / taken[1], sizes[0] / taken[0])
    weights = fit_weights(rows, is_toxic, importance, changes)
    return ToxicityModel({f: float(w) for f, w in zip(names, weights)}, float(weights[-1]))


def _flags(rows: list[tuple[list[int], list[int]]], width: int) -> Flags:
    """A matrix with 1 in the columns listed first for each row, and -1 in those listed second."""
    sizes = [len(a) + len(b) for a, b in rows]
    columns = np.array([c for a, b in rows for c in (*a, *b)], dtype=np.int64)
    values = np.array([v for a, b in rows for v in (*[1.0] * len(a), *[-1.0] * len(b))])
    return Flags(np.repeat(np.arange(len(rows)), sizes), columns, values, (len(rows), width))


def score_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text", to: str = "score") -> DataFrame:
    """Adds a score (0 to 1, toxic if 0.5 or more) to every row, in place of a column named `to`.

    A null or empty text gets the score of a text without any known word.
    """
    docs = docs.drop(to)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            scores = pa.array([model.score(x.as_py()) for x in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, to])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(to, DoubleType())]))


def held_out() -> F.Column:
    """Whether a document is kept from training, by a hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_from(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits the model on the labelled documents that are not held out."""
    return fit(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores the `documents` table of a folder with a model fitted on its `labels`."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = fit_from(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
