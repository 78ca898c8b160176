"""Round trips of packed words and token files. All texts are made up for the tests."""

import glob

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from merchantlake.llm import token_files
from merchantlake.llm.packing import read_tokenizer
from merchantlake.llm.word_packing import BLOCK, ESCAPE, pack_words, unpack_words

DOCS = "doc_id long, text string, chunk string"
VALUES = st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2 ** 64 - 1))


@settings(deadline=None)
@given(st.lists(st.tuples(VALUES, st.integers(1, 70)), max_size=60))
def test_packed_words_give_back_all_values(runs):
    values = np.array([v for value, times in runs for v in [value] * times], dtype=np.uint64)
    words, starts, escaped = pack_words(values)
    assert unpack_words(words, escaped).tolist() == values.tolist()
    assert len(words) <= len(values) and len(starts) == -(-len(values) // BLOCK)


def test_a_block_is_read_without_those_before_it():
    values = np.random.default_rng(1).integers(0, 2 ** 61, 3 * BLOCK + 5, dtype=np.uint64)
    words, starts, escaped = pack_words(values)
    before = int((words[:starts[2]] >> np.uint64(60) == ESCAPE).sum())
    assert unpack_words(words[starts[2]:], escaped[before:]).tolist() == values[2 * BLOCK:].tolist()


def test_small_values_share_words():
    assert len(pack_words(np.ones(600, dtype=np.uint64))[0]) == 10
    assert len(pack_words(np.full(600, 30_000, dtype=np.uint64))[0]) == 150


def test_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    definition = read_tokenizer()
    plain = Tokenizer.from_str(definition)
    texts = {k: f"Text number {k}, " * k for k in range(3, 60)} | {1: None, 2: "", 60: "word " * 9_000}
    docs = spark.createDataFrame([(k, t, "extra") for k, t in texts.items()], DOCS).repartition(5)
    token_files.write_token_files(docs, f"{tmp_path}/tokens", definition)
    stored = {r["doc_id"]: r["ids"] for r in token_files.read_token_files(spark, f"{tmp_path}/tokens").collect()}
    index = sorted(token_files.token_index(spark, f"{tmp_path}/tokens").collect())
    assert [r["doc_id"] for r in index] == sorted(texts)
    start = 0
    for row in index:
        ids = plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(stored[row["doc_id"]], dtype="<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_repeated_and_null_ids_are_written_and_no_documents_give_none(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b", ""), (4, "same", ""), (4, "same", "")], DOCS)
    token_files.write_token_files(docs, f"{tmp_path}/odd", read_tokenizer())
    rows = token_files.token_index(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in rows] == [(None, 0, 3), (4, 3, 2), (4, 5, 2)]
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", read_tokenizer())
    assert token_files.token_index(spark, f"{tmp_path}/none").count() == 0


def test_a_cut_off_file_is_refused(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b c", "")], DOCS)
    token_files.write_token_files(docs, f"{tmp_path}/tokens", read_tokenizer())
    with open(glob.glob(f"{tmp_path}/tokens/part-*")[0], "rb") as file:
        content = file.read()
    assert len(list(token_files.read_chunks(content))) == 1
    with pytest.raises(ValueError):
        list(token_files.read_chunks(content[:-8]))
