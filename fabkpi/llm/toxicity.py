"""Toxicity scores from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too. The non-negative risk estimator corrects for them with
the class prior: it takes the share that toxic documents would add out of the unlabelled loss and
never lets the rest fall below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabkpi.llm.text import text_or_empty

WORD = re.compile(r"[^\W\d_]+")
#: A word counts as itself and as its first letters, which catches inflected and joined forms.
STEMS = (5, 7)
#: A term counts anew when it has been seen this often in a text.
LEVELS = (1, 2, 4)


@dataclass(frozen=True)
class Settings:
    """Bounds of the training sample, and of the classifier that is fitted on the driver."""

    positives: int = 4_000
    unlabelled: int = 8_000
    terms: int = 20_000
    least_count: int = 4
    #: Least likelihood ratio statistic, exceeded by chance once in 10,000 terms.
    least_evidence: float = 15.1
    least_lift: float = 5.0
    steps: int = 400
    rate: float = 0.05
    decay: float = 1e-4


def terms(text: str) -> list[str]:
    """Distinct terms of a text: words and stems, with a mark for each level their count reaches."""
    words = Counter(WORD.findall(text.lower()))
    counts: Counter[str] = Counter()
    for word, n in words.items():
        counts[word] += n
        for size in STEMS:
            if len(word) > size:
                counts[word[:size] + "-"] += n
    return [f"{term} {level}" for term, n in counts.items() for level in LEVELS if n >= level]


def fit_positive_unlabelled(
    positive: list[list[int]], unlabelled: list[list[int]], size: int, prior: float, settings: Settings = Settings()
) -> np.ndarray:
    """Weights of `size` terms and, last, the bias. Each document is the list of its terms' numbers."""

    def flat(documents: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        counts = [len(document) for document in documents]
        return np.repeat(np.arange(len(documents)), counts), np.array([t for d in documents for t in d], np.int64)

    sides = [(*flat(documents), len(documents)) for documents in (positive, unlabelled)]
    weights = np.zeros(size + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, settings.steps + 1):
        chance = []
        for rows, columns, n in sides:
            margin = np.bincount(rows, weights[columns], n) + weights[-1]
            chance.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        in_positive, in_unlabelled = chance
        # Logistic loss: -log p for toxic documents, -log(1 - p) for others.
        negative_risk = -np.log1p(-in_unlabelled).mean() + prior * np.log1p(-in_positive).mean()
        toward_toxic = prior * (in_positive - 1) / len(in_positive)
        toward_clean = [-prior * in_positive / len(in_positive), in_unlabelled / len(in_unlabelled)]
        if negative_risk >= 0:
            pulls = [toward_toxic + toward_clean[0], toward_clean[1]]
        else:  # the estimate is below what a risk can be: step back from it
            pulls = [-toward_clean[0], -toward_clean[1]]
        gradient = settings.decay * np.append(weights[:-1], 0.0)
        for (_, columns, _), (rows, _, _), pull in zip(sides, sides, pulls, strict=True):
            gradient[:-1] += np.bincount(columns, pull[rows], size)
            gradient[-1] += pull.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= settings.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def _sample(ids: DataFrame, n: int) -> DataFrame:
    """At most n ids, those with the smallest hashes, so that the choice doesn't depend on order."""
    return ids.distinct().orderBy(F.xxhash64("id"), "id").limit(n)


def train(
    docs: DataFrame, labels: DataFrame, allowed: Column, settings: Settings = Settings(), id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> dict[str, float]:
    """Weights by term, with the bias under the empty term.

    Only labels of ids for which `allowed` holds are read: toxic ones as positives, all of them for
    the class prior. Without a toxic label the model gives every text the same score, 0.
    """
    spark = docs.sparkSession
    known = labels.where(allowed).select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("id is not null and label is not null")
    n, toxic = known.agg(F.count("*"), F.sum("label")).first()
    if not toxic:
        return {"": -30.0}
    prior = min(max(toxic / n, 1e-4), 0.9)
    positive = _sample(known.where("label = 1").select("id"), settings.positives).withColumn("positive", F.lit(1))
    others = docs.select(F.col(id_column).alias("id")).where("id is not null")
    chosen = positive.unionByName(_sample(others, settings.unlabelled).withColumn("positive", F.lit(0)))
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    # The sample has a fixed bound, so its ids can go to every task.
    sample = texts.join(F.broadcast(chosen), "id").select("positive", "text")
    # Exact copies are one example.
    sample = sample.dropDuplicates(["positive", "text"]).checkpoint()
    sizes = {row["positive"]: row["count"] for row in sample.groupBy("positive").count().collect()}
    n_positive, n_others = sizes.get(1, 0), sizes.get(0, 0)
    if not n_positive:
        return {"": -30.0}

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                counts = Counter(), Counter()
                for positive, text in zip(*(column.slice(start, 500).to_pylist() for column in batch.columns), strict=True):
                    counts[positive].update(terms(text))
                for positive, seen in enumerate(counts):
                    kinds = pa.array([positive] * len(seen), pa.int32())
                    yield pa.RecordBatch.from_arrays([kinds, pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], names=["positive", "term", "n"])

    seen = sample.mapInArrow(count_terms, "positive int, term string, n long").groupBy("term").agg(
        F.sum(F.col("n") * F.col("positive")).alias("p"), F.sum(F.col("n") * (1 - F.col("positive"))).alias("u")
    )
    share, lift = F.col("p") / n_positive, (F.col("p") / n_positive) / ((F.col("u") + 1) / (n_others + 1))
    # Against the same rate on both sides. A rare term counts too, as in a language with few examples.
    rate = (F.col("p") + F.col("u")) / (n_positive + n_others)
    gain = lambda n, size: F.when(n > 0, n * F.log(n / (size * rate))).otherwise(0.0)
    evidence = 2 * (gain(F.col("p"), n_positive) + gain(F.col("u"), n_others))
    useful = seen.where((F.col("p") >= settings.least_count) & (evidence >= settings.least_evidence) & (lift >= min(settings.least_lift, 0.5 / prior)))
    names = [row["term"] for row in useful.orderBy((share * F.log(lift)).desc(), "term").limit(settings.terms).collect()]
    numbers = {name: i for i, name in enumerate(names)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[numbers[t] for t in terms(text) if t in numbers] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["positive", "terms"])

    rows = sample.mapInArrow(number, "positive int, terms array<int>").collect()
    weights = fit_positive_unlabelled(
        [row["terms"] for row in rows if row["positive"]], [row["terms"] for row in rows if not row["positive"]], len(names), prior, settings
    )
    return dict(zip([*names, ""], weights.tolist(), strict=True))


def score(docs: DataFrame, model: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` with `score`, the chance that the whole text is toxic, from its terms alone.

    Null and empty texts get the score of a text without known terms. A column named score is replaced.
    """
    source = docs.drop("score")
    names, position = [*source.columns, "score"], source.columns.index(text_column)
    whole, stems = {}, {}
    for name, weight in model.items():
        if name:
            term, level = name.split(" ")
            (stems if term.endswith("-") else whole).setdefault(term.rstrip("-"), []).append((int(level), weight))
    sizes = sorted({len(stem) for stem in stems})
    bias = model[""]

    def weigh(text: str) -> float:
        counts: Counter[str] = Counter()
        total = bias
        for word, n in Counter(WORD.findall(text.lower())).items():
            if word in whole:
                total += sum(weight for level, weight in whole[word] if n >= level)
            for size in sizes:
                if len(word) > size and word[:size] in stems:
                    counts[word[:size]] += n
        return total + sum(weight for stem, n in counts.items() for level, weight in stems[stem] if n >= level)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([weigh(text.as_py() or "") for text in batch.column(position)], float)
            scores = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=names)

    return source.mapInArrow(rate, source.withColumn("score", F.lit(0.0)).schema)
