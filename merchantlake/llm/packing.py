"""Pack tokenized documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence.  Only the histogram of
piece lengths decides the layout: lengths are placed longest first, each into
the packs that are shortest so far, as whole runs of packs with equal content.
Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlake.llm.staging import in_small_batches, staged

MAX_TOKENS = 4096
# Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 20_000
# Distinct words whose ids a worker remembers.
CACHED_WORDS = 450_000

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
PLACE_SCHEMA = "length long, first_rank long, packs long, first_sequence long, offset long"

_LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class _ByteSpelling(dict):
    """The letters that a byte-level vocabulary writes for each character, found when first asked for."""

    def __init__(self):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.byte_level.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordEncoder:
    """Encodes texts to the tokenizer's ids, remembering the ids of words.

    For tokenizers that drop white space and never merge across it, the ids of
    a text are those of its space-separated parts in order.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.spelling = _ByteSpelling()
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        plain = _LATIN_WORD.fullmatch(part)
        if plain and not plain[2]:
            word = part.lower()
            tokens = self.model.tokenize(word if word.isascii() else word.translate(self.spelling))
            return b"".join([self.id_bytes[token.id] for token in tokens])
        if plain:
            return self.part(plain[1]) + self.part(plain[2])
        return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def part(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            ids = self.known[part] = self._part(part)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit numbers."""
        known, part = self.known.get, self.part
        return b"".join([known(p) or part(p) for p in text.replace("\n", " ").split(" ") if p])


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = 2, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Cut every document's ids, followed by ``end_id``, into pieces of at most ``max_tokens``.

    Returns ``doc_id, start, length, ids, doc_tokens`` with the ids as
    little-endian unsigned 32-bit numbers.  A null or empty text is the end id
    alone; a null doc_id and repeated rows are kept like any other row.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = (encoder.encode(text) if text else b"") + end
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                for at in range(0, len(ids), 4 * max_tokens):
                    piece = ids[at:at + 4 * max_tokens]
                    rows.append((doc_id, at // 4, len(piece) // 4, piece, len(ids) // 4))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return in_small_batches(docs).select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA)


def plan_packs(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first layout of a length histogram.

    Returns runs ``(length, first_rank, packs, first_sequence, offset)``: the
    pieces of ``length`` ranked from ``first_rank`` go, one each, into ``packs``
    consecutive sequences at ``offset``.  The number of runs depends on
    ``max_tokens``, not on how many pieces there are.
    """
    packs: list[tuple[int, int, int]] = []  # (tokens used, first sequence, sequences), shortest first
    runs, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= max_tokens:
                used, first, count = heapq.heappop(packs)
                taken = min(count, left)
                if taken < count:
                    heapq.heappush(packs, (used, first + taken, count - taken))
            else:
                used, first, taken = 0, opened, left
                opened += taken
            runs.append((length, rank, taken, first, used))
            if used + length < max_tokens:
                heapq.heappush(packs, (used + length, first, taken))
            rank, left = rank + taken, left - taken
    return runs


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS, number: str | None = None) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs a ``length`` from 1 to ``max_tokens``; all other columns
    are carried along and break ties between pieces of one length, so equal
    rows may swap places but none is lost.  The column ``number``, if named,
    only tells otherwise equal pieces apart.  The input is read twice and
    should be a stored table.  No pieces give no sequences.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # max_tokens rows at most
    runs = plan_packs(histogram, max_tokens)
    groups = spark.createDataFrame([(n, -(-c // RANKED_TOGETHER)) for n, c in histogram.items()],
                                   "length long, _groups long")
    order = [c for c in pieces.columns if c not in ("length", number)]
    grouped = pieces.join(F.broadcast(groups), "length").withColumn(
        "_group", F.pmod(F.xxhash64(*order), F.col("_groups"))).drop("_groups")
    sizes = grouped.groupBy("length", "_group").count()
    before = sizes.select("length", "_group", (F.sum("count").over(
        Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    ranked = grouped.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy(*order, *([number] if number else []))) - 1).join(before, ["length", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    places = spark.createDataFrame(runs, PLACE_SCHEMA)
    inside = (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("first_rank") + F.col("packs"))
    return ranked.join(F.broadcast(places).withColumnRenamed("length", "_length"),
                       (F.col("length") == F.col("_length")) & inside).select(
        *pieces.columns, (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 2, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Every piece of every document with its ``ids`` and its place in the training sequences.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.
    The ids of a sequence are those of its pieces in the order of ``offset``.
    """
    pieces = tokenized_pieces(docs, tokenizer_json, end_id, max_tokens).withColumn(
        "_checksum", F.crc32("ids")).withColumn("_piece", F.monotonically_increasing_id())
    pieces = staged(pieces, "token-pieces")
    # Ranked without the ids, which are only moved once, to their places.
    places = pack(pieces.select("doc_id", "start", "length", "_checksum", "doc_tokens", "_piece"), max_tokens, "_piece")
    return places.join(pieces.select("_piece", "ids"), "_piece").select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
