"""Count tokens by section from one encoding of each whole document.

A document is encoded once; the byte spans of its tokens are then joined with
the spans of its sections.  Counting each section's text by itself would give
other numbers, since tokens may cross the boundary between sections.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from merchantlake.llm.staging import in_small_batches

# How texts are split before byte pairs are merged; goes with the rank files of byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CACHED_PARTS = 400_000
RULES = ("first", "largest")


def read_ranks(path: str | None = None) -> bytes:
    """A rank file; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class TokenSpans:
    """Byte lengths of the tokens of a text, in order."""

    def __init__(self, rank_file: bytes):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.uint8)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.known: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        found = self.known.get(part)
        if found is None:
            if len(self.known) >= _CACHED_PARTS:
                self.known.clear()
            found = self.known[part] = self.sizes[self.encoding.encode_ordinary(part)].tobytes()
        return found

    def lengths(self, text: str) -> np.ndarray:
        if "  " in text or not text:
            return self.sizes[np.array(self.encoding.encode_ordinary(text), dtype=int)]
        # A single space always begins a token, so what lies between spaces can be looked up.
        first, *rest = text.split(" ")
        known, part = self.known.get, self.part
        parts = [" " + p for p in rest]
        return np.frombuffer(part(first) + b"".join([known(p) or part(p) for p in parts]), dtype=np.uint8)


def section_counts(lengths: np.ndarray, section_bytes: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; both arguments are byte lengths that add up to the same text."""
    ends = np.cumsum(lengths, dtype=np.int64)
    section_ends = np.cumsum(section_bytes, dtype=np.int64)
    owner = np.searchsorted(section_ends, ends - lengths, side="right")
    if rule == "largest":
        for token in np.flatnonzero(ends > section_ends[owner]):
            start, end, best = ends[token] - lengths[token], ends[token], 0
            for section in range(owner[token], np.searchsorted(section_ends, end - 1, side="right") + 1):
                low = section_ends[section] - section_bytes[section]
                covered = min(end, section_ends[section]) - max(start, low)
                if covered > best:
                    owner[token], best = section, covered
    return np.bincount(owner, minlength=len(section_bytes))


def tokens_by_section(docs: DataFrame, rank_file: bytes, rule: str = "first") -> DataFrame:
    """``doc_id, section, start, length, tokens`` for every line of every row of ``docs(doc_id, text)``.

    A section is a line with its line break; ``start`` and ``length`` are in
    characters.  A token that crosses a boundary counts once: for the section
    where it begins (``first``) or which holds most of its bytes, the earlier
    one when equal (``largest``).  A document's sections so add up to its
    tokens.  Null and empty texts have one empty section without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spans = TokenSpans(ranks.value)
        for batch in batches:
            sizes, lengths, tokens = [], [], []
            for text in batch["text"]:
                lines = [line + "\n" for line in (text or "").split("\n")]
                lines[-1] = lines[-1][:-1]
                if len(lines) > 1 and not lines[-1]:
                    lines.pop()
                chars = np.array([len(line) for line in lines])
                in_bytes = chars if (text or "").isascii() else np.array([len(line.encode()) for line in lines])
                sizes.append(len(lines))
                lengths.append(chars)
                tokens.append(section_counts(spans.lengths(text), in_bytes, rule) if text else np.zeros(1, dtype=int))
            if sizes:
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].astype("Int64").repeat(sizes).array,
                    "section": np.concatenate([np.arange(n) for n in sizes]),
                    "start": np.concatenate([np.cumsum(c) - c for c in lengths]),
                    "length": np.concatenate(lengths), "tokens": np.concatenate(tokens)})

    return in_small_batches(docs).select("doc_id", "text").mapInPandas(
        count, "doc_id long, section int, start long, length long, tokens long")
