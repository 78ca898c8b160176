"""Write the token ids of documents to binary files, and read them back.

A file is a run of little-endian 64-bit words.  It holds chunks, each a header
(see ``HEADER``), the documents' ids and lengths, the word where each block of
1024 token ids starts, the packed words, the escaped values and a closing
mark.  Spark's own writer commits the files, so they can lie in any store that
Spark reaches, and a lost executor leaves no half file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlake.llm.packing import WordEncoder
from merchantlake.llm.staging import in_small_batches, staged
from merchantlake.llm.word_packing import pack_words, unpack_words

HEADER = ("mark", "file", "chunk", "documents", "blocks", "words", "escaped")
MARK = 0x31304E454B4F54  # "TOKEN01"
CLOSING = "TOKENEND"
# A chunk is closed once it has so many token ids, a file once it has so many chunks.
CHUNK_IDS = 1 << 20
FILE_CHUNKS = 8
NO_DOC_ID = -1 << 63

DOCUMENT_SCHEMA = "file long, chunk long, doc_id long, start long, n_tokens long, ids binary"


def to_chunk(file: int, chunk: int, doc_ids: list[int | None], encoded: list[bytes]) -> bytes:
    """The bytes of a chunk without its closing mark; ``encoded`` has 32-bit ids."""
    words, block_starts, escaped = pack_words(np.frombuffer(b"".join(encoded), dtype="<u4"))
    header = [MARK, file, chunk, len(doc_ids), len(block_starts), len(words), len(escaped)]
    ids = [NO_DOC_ID if i is None else i for i in doc_ids]
    return b"".join([np.array(header + ids + [len(e) // 4 for e in encoded], dtype="<i8").tobytes(),
                     block_starts.astype("<i8").tobytes(), words.astype("<u8").tobytes(),
                     escaped.astype("<u8").tobytes()])


def read_chunks(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``file, chunk, doc_ids, lengths, token ids`` of every chunk of a file."""
    at, numbers, plain = 0, np.frombuffer(content, dtype="<i8"), np.frombuffer(content, dtype="<u8")

    def take(source: np.ndarray, count: int) -> np.ndarray:
        nonlocal at
        at += count
        return source[at - count:at]

    while at < len(numbers):
        mark, file, chunk, documents, blocks, words, escaped = map(int, take(numbers, len(HEADER)))
        if mark != MARK:
            raise ValueError("not a token file")
        doc_ids, lengths = take(numbers, documents), take(numbers, documents)
        take(numbers, blocks)
        tokens = unpack_words(take(plain, words), take(plain, escaped))
        if take(numbers, 1).tobytes() != CLOSING.encode():
            raise ValueError("a chunk of the token file is cut off")
        yield file, chunk, doc_ids, lengths, tokens


def _worker_encoder(shared: dict) -> WordEncoder:
    """The encoder of this worker, kept beside the broadcast definition so that later tasks know its words."""
    if "encoder" not in shared:
        shared["encoder"] = WordEncoder(shared["definition"])
    return shared["encoder"]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1) -> None:
    """Write the ids of every text of ``docs(doc_id, text)``, each followed by ``end_id``, to the new folder ``path``.

    Documents lie in ascending order of doc_id over the files and in them;
    null ids come first.  A null or empty text is the end id alone.  Repeated
    rows are all written.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, file, chunk = _worker_encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                encoded.append((encoder.encode(text) if text else b"") + end)
                size += len(encoded[-1]) // 4
                if size >= CHUNK_IDS:
                    yield pd.DataFrame({"chunk": [to_chunk(file, chunk, doc_ids, encoded)]})
                    doc_ids, encoded, size, chunk = [], [], 0, chunk + 1
        if doc_ids:
            yield pd.DataFrame({"chunk": [to_chunk(file, chunk, doc_ids, encoded)]})

    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Spark writes a string's bytes as they are.
    ordered.mapInPandas(encode, "chunk binary").select(F.col("chunk").cast("string")).write.options(
        lineSep=CLOSING, compression="none", maxRecordsPerFile=FILE_CHUNKS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, chunk, doc_id, start, n_tokens, ids`` of every document; ``start`` counts from the chunk's first id.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for file, chunk, doc_ids, lengths, tokens in read_chunks(content):
                    data, ends = tokens.astype("<u4").tobytes(), np.cumsum(lengths)
                    yield pd.DataFrame({
                        "file": file, "chunk": chunk,
                        "doc_id": pd.Series(doc_ids.astype("int64"), dtype="Int64").mask(doc_ids == NO_DOC_ID),
                        "start": ends - lengths, "n_tokens": lengths,
                        "ids": [data[4 * (b - n):4 * b] for b, n in zip(ends, lengths)]})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(decode, DOCUMENT_SCHEMA)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where every document's ids lie in the files as one sequence: ``doc_id, start, n_tokens, ids_crc32``."""
    documents = staged(read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-index")
    chunks = documents.groupBy(F.col("file").alias("_file"), F.col("chunk").alias("_chunk")).agg(
        F.sum("n_tokens").alias("_tokens"))
    files = chunks.groupBy("_file").agg(F.sum("_tokens").alias("_all"))
    # One row for each writing task.
    files = files.select("_file", (F.sum("_all").over(Window.orderBy("_file")) - F.col("_all")).alias("_before"))
    in_file = F.sum("_tokens").over(Window.partitionBy("_file").orderBy("_chunk")) - F.col("_tokens")
    starts = chunks.withColumn("_in_file", in_file).join(files, "_file").select(
        "_file", "_chunk", (F.col("_in_file") + F.col("_before")).alias("_shift"))
    return documents.join(starts, (F.col("file") == F.col("_file")) & (F.col("chunk") == F.col("_chunk"))).select(
        "doc_id", (F.col("start") + F.col("_shift")).alias("start"), "n_tokens", "ids_crc32")
