"""Remove lines and passages that repeat earlier text.

Every line is reduced to its words, and lines with equal digests are grouped
over the whole corpus; the first occurrence, in doc_id order, stays.  Headings
and other lines of a few words are left alone.

Copied text need not begin or end with a line.  So longer stretches of words
are grouped in the same way, wherever they stand.  Comparing every stretch
would take many times the text itself: each names one shorter run of words in
it, chosen by the words alone, so that equal stretches name equal runs, and
only stretches whose run occurs again are compared.  Nor are those inside
lines, or pairs of lines, that an earlier text has: these go as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlake.llm.shingles import CHUNK_BYTES, SPACES, mixed, unspaced_characters, word_hashes
from merchantlake.llm.staging import in_small_batches, staged

# A repeated line has at least this many words, and a repeated passage inside of lines at least so many.
MIN_LINE_WORDS = 10
MIN_WORDS = 25

SPANS = "array<struct<start: long, length: long>>"
# Texts without a doc_id rank from here on, in an order by their hash.
_UNNAMED = 1 << 62
_LOWER = (1 << 32) - 1
# Letters and digits make words, and so do all bytes of other scripts' letters.
_NO_WORD = SPACES | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LINE = np.uint64(0x5851F42D4C957F2D)
_ODD = np.uint64(1)


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; each character of a script written without spaces is a word."""
    letters = np.frombuffer(data, dtype=np.uint8)
    return word_hashes(letters, _NO_WORD, unspaced_characters(letters))


@dataclass
class _Units:
    """Lines and pairs of lines: first word, number of words, and digest, which is odd."""
    first: np.ndarray
    words: np.ndarray
    digest: np.ndarray

    def where(self, kept: np.ndarray) -> _Units:
        return _Units(self.first[kept], self.words[kept], self.digest[kept])


def _units(data: bytes, starts: np.ndarray, hashes: np.ndarray, text: np.ndarray, min_words: int,
           min_line_words: int) -> _Units:
    """Lines of at least ``min_line_words`` words, and neighbours in one text with ``min_words`` words together."""
    breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10)
    edges = np.unique(np.concatenate(([0], np.searchsorted(starts, breaks), [len(starts)])))
    first, words = edges[:-1], np.diff(edges)
    place = np.arange(len(starts)) - np.repeat(first, words)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * (mixed(place.astype(np.uint64) + _LINE) | _ODD))))
    digests = mixed(sums[first + words] - sums[first])
    pair = np.flatnonzero((text[first[:-1]] == text[first[1:]]) & (words[:-1] + words[1:] >= min_words))
    line = np.flatnonzero(words >= min_line_words)
    both = mixed(digests[pair] * _LINE + digests[pair + 1])
    return _Units(np.concatenate((first[line], first[pair])), np.concatenate((words[line], words[pair] + words[pair + 1])),
                  (np.concatenate((digests[line], both)) | _ODD).view(np.int64))


def _run_digests(hashes: np.ndarray, words: int) -> np.ndarray:
    """Digest of every run of ``words`` words."""
    count = max(0, len(hashes) - words + 1)
    digests = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)):
        digests += hashes[place:place + count] * factor
    return mixed(digests)


def _named_runs(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For every stretch of ``min_words`` words, the place and even digest of the run that it names: the smallest in it."""
    size = (min_words + 1) // 2
    runs = _run_digests(hashes, size)
    count = max(0, len(hashes) - min_words + 1)
    least, place = runs[:count].copy(), np.arange(count)
    for step in range(1, min_words - size + 1):
        smaller = np.flatnonzero(runs[step:step + count] < least)
        least[smaller] = runs[smaller + step]
        place[smaller] = smaller + step
    return place, (least & ~_ODD).view(np.int64)


def repeated_spans(data: bytes, marks: np.ndarray, min_words: int = MIN_WORDS,
                   min_line_words: int = MIN_LINE_WORDS) -> list[tuple[int, int]]:
    """Start and end, in bytes, of the parts to remove.

    A mark holds the number of a line's or stretch's first word in its lower half and the
    upper half of its digest in its own; marks of other texts are ignored.
    """
    starts, hashes = _words(data)
    stretches = _run_digests(hashes, min_words).view(np.int64)
    units = _units(data, starts, hashes, np.zeros(len(starts)), min_words, min_line_words)
    first = np.concatenate((np.arange(len(stretches)), units.first))
    words = np.concatenate((np.full(len(stretches), min_words), units.words))
    digests = np.concatenate((stretches, units.digest))
    marked = np.isin((digests >> 32 << 32) | first, marks)
    turns = (np.bincount(first[marked], minlength=len(starts) + 1)
             - np.bincount((first + words)[marked], minlength=len(starts) + 1))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(turns) > 0)).astype(np.int8)))
    ends = np.concatenate((starts, [len(data)]))
    return [(int(ends[a]), int(ends[b])) for a, b in zip(edges[::2], edges[1::2])]


@dataclass
class _Chunk:
    """Some texts at once: their ranks, the hash, text and number there of each word, and their lines."""
    ranks: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    number: np.ndarray
    units: _Units


def _in_chunks(batches: Iterator[pd.DataFrame], min_words: int, min_line_words: int,
               rows: Callable[[pd.DataFrame, _Chunk], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``rows`` of many texts at once."""
    def chunk(some: pd.DataFrame, texts: list[bytes]) -> pd.DataFrame:
        data = b"\n".join(texts)
        starts, hashes = _words(data)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        text = np.searchsorted(begins, starts, side="right") - 1
        number = np.arange(len(starts)) - np.searchsorted(starts, begins)[text]
        return rows(some, _Chunk(some["_rank"].to_numpy(), hashes, text, number,
                                 _units(data, starts, hashes, text, min_words, min_line_words)))

    for batch in batches:
        batch = batch[batch["text"].map(bool)]
        texts, size = [], 0
        for number, text in enumerate(batch["text"], 1):
            texts.append(text.encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= CHUNK_BYTES or number == len(batch):
                yield chunk(batch.iloc[number - len(texts):number], texts)
                texts, size = [], 0


def _within_texts(text: np.ndarray, min_words: int) -> np.ndarray:
    """Numbers of the stretches that lie in one text."""
    return np.flatnonzero(text[:max(0, len(text) - min_words + 1)] == text[min_words - 1:])


def _pairs_in(text: np.ndarray, digests: np.ndarray, of_texts: pd.Series) -> np.ndarray:
    """Which digests are among those listed for their own text."""
    listed = np.concatenate(of_texts.to_list()).astype(np.int64)
    owner = np.repeat(np.arange(len(of_texts)), of_texts.map(len))
    salt = mixed(np.arange(len(of_texts), dtype=np.uint64)).view(np.int64)
    return np.isin(digests ^ salt[text], listed ^ salt[owner])


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS,
                             min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """All rows and columns of ``docs(doc_id, text, ...)`` with repeated lines and passages cut out of ``text``.

    Adds ``removed``: start and length, in characters of the original text, of
    each stretch cut out.  Null and empty texts stay as they are.  Rows without
    a doc_id rank last, each text as a document of its own.  Rows equal in doc_id and text are one document, so
    each keeps what the document keeps.  A text that repeats earlier text from
    start to end becomes empty.  A column of ``docs`` named ``removed`` gives way.
    """
    unnamed = F.lit(_UNNAMED) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    rank = F.coalesce(F.col("doc_id").cast("long"), unnamed)
    docs = in_small_batches(docs)
    texts = docs.select(rank.alias("_rank"), "text")

    def named(some: pd.DataFrame, chunk: _Chunk) -> pd.DataFrame:
        own = _within_texts(chunk.text, min_words)
        place, run = (a[own] for a in _named_runs(chunk.hashes, min_words))
        new = np.flatnonzero(np.diff(place, prepend=-1))
        return pd.DataFrame({"run": np.concatenate((run[new], chunk.units.digest)),
                             "_rank": chunk.ranks[chunk.text[np.concatenate((own[new], chunk.units.first))]]})

    def compared(some: pd.DataFrame, chunk: _Chunk) -> pd.DataFrame:
        own = _within_texts(chunk.text, min_words)
        own = own[np.isin(_named_runs(chunk.hashes, min_words)[1][own], np.concatenate(some["_runs"].to_list()))]
        # A unit may be new in one text of the chunk and known in another.
        units = chunk.units.where(_pairs_in(chunk.text[chunk.units.first], chunk.units.digest, some["_runs"]))
        known = units.where(_pairs_in(chunk.text[units.first], units.digest, some["_known"]) & (units.words >= min_words))
        size = len(chunk.text) + 1
        inside = np.cumsum(np.bincount(known.first, minlength=size)
                           - np.bincount(known.first + known.words - min_words + 1, minlength=size)) > 0
        own = own[~inside[own]]
        at = np.concatenate((own, units.first))
        return pd.DataFrame({
            "digest": np.concatenate((_run_digests(chunk.hashes, min_words).view(np.int64)[own], units.digest)),
            "_rank": chunk.ranks[chunk.text[at]], "word": chunk.number[at].astype(np.int32),
            "words": np.concatenate((np.full(len(own), min_words), units.words)).astype(np.int32)})

    # What repeats is stored before each join, so that both sides are plain shuffles: Spark then splits a digest that
    # very many texts have.
    runs = texts.mapInPandas(lambda batches: _in_chunks(batches, min_words, min_line_words, named), "run long, _rank long")
    again = staged(runs.groupBy("run").agg(F.count("*").alias("count"), F.min("_rank").alias("first")).where(
        "count > 1").select("run", "first"), "repeated-runs")
    asked = runs.join(again, "run").groupBy("_rank").agg(
        F.collect_set("run").alias("_runs"),
        F.collect_set(F.when((F.col("run") % 2 != 0) & (F.col("first") < F.col("_rank")), F.col("run"))).alias("_known"))
    found = staged(texts.join(asked, "_rank").mapInPandas(
        lambda batches: _in_chunks(batches, min_words, min_line_words, compared),
        "digest long, _rank long, word int, words int"), "compared-stretches")
    first = found.groupBy("digest").agg(F.min(F.struct("_rank", "word")).alias("first"), F.count("*").alias("count"))
    first = staged(first.where("count > 1").select("digest", "first"), "repeated-stretches")
    # Within a text, a stretch that overlaps its first occurrence is part of it.
    later = found.join(first, "digest").where((F.col("_rank") > F.col("first._rank")) | (
        (F.col("_rank") == F.col("first._rank")) & (F.col("word") >= F.col("first.word") + F.col("words"))))
    mark = F.shiftleft(F.shiftright("digest", 32), 32).bitwiseOR(F.col("word").cast("long"))
    marks = later.groupBy("_rank").agg(F.collect_set(mark).alias("_repeated"))

    @F.pandas_udf(f"text string, removed {SPANS}")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marked in zip(texts, marks):
            if text is None or marked is None:
                rows.append((None, None))
                continue
            data, kept, removed, end, at = text.encode("utf-8", "surrogatepass"), [], [], 0, 0
            for a, b in repeated_spans(data, np.asarray(marked), min_words, min_line_words):
                kept.append(data[end:a].decode("utf-8", "surrogatepass"))
                length = len(data[a:b].decode("utf-8", "surrogatepass"))
                removed.append({"start": at + len(kept[-1]), "length": length})
                end, at = b, at + len(kept[-1]) + length
            rows.append(("".join(kept) + data[end:].decode("utf-8", "surrogatepass"), removed))
        return pd.DataFrame(rows, columns=["text", "removed"])

    # Texts without marks don't travel to Python.
    result = docs.select(F.struct("*").alias("_doc"), rank.alias("_rank")).join(marks, "_rank", "left").withColumn(
        "_cut", cut(F.when(F.col("_repeated").isNotNull(), F.col("_doc.text")), "_repeated"))
    cleaned = {"text": F.coalesce("_cut.text", "_doc.text")}
    return result.select(*(cleaned.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns if c != "removed"),
                         F.coalesce("_cut.removed", F.array().cast(SPANS)).alias("removed"))
