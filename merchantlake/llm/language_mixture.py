"""Languages of a text as a mixture, from letter trigrams.

Each language is a distribution of trigrams learned from labelled texts.
Expectation maximisation finds the shares in which the languages explain a
text; a language joins the set only if the likelihood gains more than the
penalty for one more share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlake.llm.staging import in_small_batches

# Training uses at most this many labelled rows, chosen by a hash of doc_id.
MAX_TRAINING_ROWS = 20_000
TRIGRAM_BITS = 16
UNKNOWN = "und"
# Gain in log likelihood, per log of the trigrams, that one more language must bring.
PENALTY = 4.0


def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str, letters: np.ndarray) -> np.ndarray:
    """Hashed trigrams of lower-case letters; anything between words counts as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(letters[codes], codes, 32)
    codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 3:
        return np.empty(0, dtype=np.intp)
    mix = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    mix = (mix ^ (mix >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (mix >> np.uint32(32 - TRIGRAM_BITS)).astype(np.intp)


def shares(likelihood: np.ndarray, counts: np.ndarray, steps: int = 12) -> tuple[np.ndarray, float]:
    """Mixture shares of the columns of ``likelihood`` and the log likelihood they reach."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps):
        weights = counts / (likelihood @ share)
        share = share * (weights @ likelihood) / counts.sum()
    return share, float(counts @ np.log(likelihood @ share))


def explain(likelihood: np.ndarray, counts: np.ndarray, penalty: float = PENALTY) -> tuple[np.ndarray, np.ndarray]:
    """The chosen languages' numbers and shares, largest share first."""
    total = counts.sum()
    cost = penalty * np.log(total + 1)
    single = counts @ np.log(likelihood)
    share, best = shares(likelihood, counts)
    chosen, parts, reached = np.array([single.argmax()]), np.ones(1), single.max()
    if best - reached > cost:
        order = np.argsort(-share, kind="stable")
        for size in range(2, len(order) + 1):
            some, value = shares(likelihood[:, order[:size]], counts)
            if value - reached <= cost:
                break
            chosen, parts, reached = order[:size], some, value
    rank = np.argsort(-parts, kind="stable")
    return chosen[rank], parts[rank]


@dataclass
class LanguageModel:
    languages: list[str]
    likelihood: np.ndarray  # by trigram and language

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``lang_pred``, its ``score`` and the ``mixture`` of every whole text.

        ``mixture`` lists the chosen languages with their shares, largest
        first; ``lang_pred`` is the first.  The score is its share times its
        probability against the other languages.  Null texts and texts without
        letters are ``und`` with score 0 and an empty mixture.  Columns of
        ``docs`` with the new names give way.
        """
        names, likelihood = self.languages, docs.sparkSession.sparkContext.broadcast(self.likelihood)

        @F.pandas_udf("lang_pred string, score double, mixture array<struct<lang: string, share: double>>")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            letters = _letters()
            for texts in batches:
                rows = []
                for text in texts:
                    grams = trigrams(text, letters) if text else np.empty(0, dtype=np.intp)
                    if not len(grams) or not names:
                        rows.append((UNKNOWN, 0.0, []))
                        continue
                    found, counts = np.unique(grams, return_counts=True)
                    table = likelihood.value[found]
                    chosen, parts = explain(table, counts)
                    single = counts @ np.log(table)
                    sure = 1 / np.exp(np.clip(single - single[chosen[0]], -700, 50)).sum() if len(chosen) == 1 else 1.0
                    rows.append((names[chosen[0]], float(parts[0] * sure),
                                 [{"lang": names[k], "share": float(p)} for k, p in zip(chosen, parts)]))
                yield pd.DataFrame(rows, columns=["lang_pred", "score", "mixture"])

        kept = [c for c in docs.columns if c not in ("lang_pred", "score", "mixture")]
        return docs.withColumn("_language", predicted("text")).select(*kept, "_language.*")


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn the trigrams of each ``lang`` of ``labelled(doc_id, text, lang)``.

    At most ``max_rows`` rows take part; rows without a text or lang are left
    out.  Only one count per language and trigram reaches the driver.
    """
    usable = in_small_batches(labelled).where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = usable.join(F.broadcast(chosen), "doc_id", "left_semi")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, sums = _letters(), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                grams = np.bincount(trigrams(text, letters), minlength=1 << TRIGRAM_BITS)
                sums[lang] = sums.get(lang, 0) + grams
        for lang, grams in sums.items():
            found = np.flatnonzero(grams)
            yield pd.DataFrame({"lang": lang, "trigram": found, "count": grams[found]})

    counts = sample.mapInPandas(count, "lang string, trigram int, count long").groupBy("lang", "trigram").agg(
        F.sum("count").alias("count"))
    sums = counts.groupBy("lang").agg(F.collect_list("trigram").alias("trigrams"),
                                      F.collect_list("count").alias("counts")).orderBy("lang").collect()
    table = np.full((1 << TRIGRAM_BITS, len(sums)), 0.1)
    for k, row in enumerate(sums):
        table[row["trigrams"], k] += row["counts"]
    return LanguageModel([r["lang"] for r in sums], table / table.sum(axis=0))
