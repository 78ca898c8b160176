"""Toxicity classifier that does not hold the mention of a group against a text.

A logistic regression over the words of a text and their beginnings.  Labelled
texts that name a group are also taken with another group's name in its place;
a difference between the two scores is penalised, so that neutral mentions
don't raise a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlake.llm.staging import in_small_batches

# Terms that name groups of people; each may stand for any other.
IDENTITY_TERMS = ("african", "american", "arab", "asian", "atheist", "bisexual", "black", "blind", "buddhist",
                  "catholic", "chinese", "christian", "deaf", "disabled", "elderly", "european", "female", "gay",
                  "girls", "hindu", "homosexual", "immigrants", "indian", "jewish", "latino", "lesbian", "male", "men",
                  "mexican", "muslim", "old", "protestant", "queer", "refugees", "straight", "teenage", "transgender",
                  "white", "women", "young")
# Training uses at most this many labelled rows, chosen by a hash of doc_id.
MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 3_000
# Texts a feature must occur in.
MIN_TEXTS = 5
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 200_000


def features(word: str) -> list[str]:
    """A word and, marked by ``*``, its beginnings of 4 to 7 letters."""
    return [word, *(word[:n] + "*" for n in range(4, min(8, len(word) + 1)))]


class Featurizer:
    """Numbers of the chosen features that a set of words has."""

    def __init__(self, names: list[str]):
        self.numbers = {name: k for k, name in enumerate(names)}
        self.known: dict[str, tuple[int, ...]] = {}

    def of_word(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= _CACHED_WORDS:
                self.known.clear()
            found = tuple(self.numbers[f] for f in features(word) if f in self.numbers)
            self.known[word] = found
        return found

    def __call__(self, words: set[str]) -> set[int]:
        return {k for word in words for k in self.of_word(word)}


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


@dataclass
class ToxicityModel:
    names: list[str]
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, column: str = "toxicity") -> DataFrame:
        """``docs`` with a score from 0 to 1 for every row; null and empty texts get that of a text without words."""
        names, weights, bias = self.names, self.weights, self.bias

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            featurizer = Featurizer(names)
            for texts in batches:
                sums = [sum(weights[k] for k in sorted(featurizer(words_of(text)))) for text in texts]
                yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float) + bias, -30, 30))))

        return in_small_batches(docs).withColumn(column, scored("text"))


def _chosen_features(sample: DataFrame) -> list[str]:
    """The features whose share of toxic texts differs most surely from that of all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update({f for word in words_of(text) for f in features(word)})
        names = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"feature": pd.Series(names, dtype=object), "clean": [seen[0][n] for n in names],
                            "toxic": [seen[1][n] for n in names]})

    counts = sample.mapInPandas(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("clean") + F.col("toxic") >= MIN_TEXTS)
    totals = sample.groupBy("toxic").count().collect()
    clean, toxic = (sum(r["count"] for r in totals if r["toxic"] == k) for k in (0, 1))
    odds = F.expr(f"ln((toxic + 0.5) / ({toxic} - toxic + 0.5)) - ln((clean + 0.5) / ({clean} - clean + 0.5))")
    sure = odds / F.expr("sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))")
    best = counts.withColumn("sure", sure).where(F.abs("sure") > 3).orderBy(F.abs("sure").desc(), "feature")
    return [r["feature"] for r in best.limit(MAX_FEATURES).collect()]


def train(labelled: DataFrame, swap_penalty: float = 5.0, identity_terms: tuple[str, ...] = IDENTITY_TERMS,
          max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on ``labelled(doc_id, text, toxic)``; rows without a label or text are left out.

    At most ``max_rows`` rows take part, and only the numbers of their chosen
    features reach the driver.  Without rows of both kinds the model gives
    every text the share of toxic ones.
    """
    usable = in_small_batches(labelled).where("toxic IN (0, 1) AND text IS NOT NULL").select(
        "doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "toxic").persist()
    names = _chosen_features(sample)
    terms = sorted(set(identity_terms)) if len(set(identity_terms)) > 1 else []

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        featurizer = Featurizer(names)
        for batch in batches:
            out = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = words_of(text)
                own = featurizer(words)
                gained, lost = [], []
                for place, term in enumerate(terms):
                    if term in words:
                        other = terms[(place + 1 + len(words) % (len(terms) - 1)) % len(terms)]
                        swapped = featurizer(words - {term} | {other})
                        gained.append(sorted(swapped - own))
                        lost.append(sorted(own - swapped))
                out.append((int(toxic), sorted(own), gained, lost))
            yield pd.DataFrame(out, columns=["toxic", "own", "gained", "lost"])

    matrix = sample.mapInPandas(
        rows, "toxic int, own array<int>, gained array<array<int>>, lost array<array<int>>").collect()
    sample.unpersist()
    weights, bias = _fit([r["own"] for r in matrix], np.array([r["toxic"] for r in matrix], dtype=float),
                         [(g, x) for r in matrix for g, x in zip(r["gained"], r["lost"]) if g or x],
                         len(names), swap_penalty)
    return ToxicityModel(names, weights, bias)


def _fit(rows: list[list[int]], toxic: np.ndarray, swaps: list[tuple[list[int], list[int]]], width: int,
         swap_penalty: float, ridge: float = 2.0, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression whose loss adds the squared change of the margin under each swap."""
    def sparse(lists):
        return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]).astype(int),
                np.array([k for x in lists for k in x], dtype=int))

    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    weights, bias = np.zeros(width), float(np.log(share / (1 - share)))
    if not width or toxic.min() == toxic.max():
        return weights, bias
    row, column = sparse(rows)
    swap, changed = sparse([g + x for g, x in swaps])
    sign = np.array([s for g, x in swaps for s in [1.0] * len(g) + [-1.0] * len(x)])
    means, squares = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):  # Adam
        margin = bias + np.bincount(row, weights[column], minlength=len(toxic))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.append(np.bincount(column, error[row], minlength=width) + ridge * weights, error.sum())
        if swaps:
            change = np.bincount(swap, sign * weights[changed], minlength=len(swaps))
            slope[:-1] += 2 * swap_penalty * np.bincount(changed, sign * change[swap], minlength=width)
        means, squares = 0.9 * means + 0.1 * slope, 0.99 * squares + 0.01 * slope * slope
        move = 0.1 * (1 - step / (steps + 1)) * (means / (1 - 0.9 ** step)) / (
            np.sqrt(squares / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)
