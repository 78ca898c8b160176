"""All stages of the corpus pipeline, on texts and labels made up for the test."""

import random

import corpus_pipeline
from merchantlake.llm.staging import staged

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghij", k=6)) for _ in range(words))


def test_every_stage_removes_what_it_should_and_nothing_else(spark, tmp_path):
    # Only toxic texts have a word in common, as clean ones may be about anything.
    texts = {k: f"{prose(k, 30)} {'dreadful' if k % 4 == 0 else 'zebra'[k % 5:]} {prose(k + 1000, 30)}" for k in range(240)}
    passage = prose(5000, 60)
    texts[301], texts[302] = f"{prose(301, 40)} {passage}", f"{prose(302, 40)} {passage} {prose(303, 40)}"
    texts[303], texts[304] = texts[1], texts[2].upper()
    texts[305], texts[306] = None, ""
    rows = [(k, text, "en" if k % 3 else None, "web", None if text is None else len(text)) for k, text in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    clean = {k for k in texts if k >= 240 or k % 4}
    expected = [clean, clean - {303, 304}, clean - {303, 304}, clean - {303, 304}, clean - {303, 304}]
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for (name, stage), kept in zip(corpus_pipeline.STAGES, expected, strict=True):
        docs = staged(stage(spark, docs, str(tmp_path)), "stage")
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} == kept, name
        if name != "packing":
            assert docs.columns == columns
        if name == "repeated passages":
            left = {r["doc_id"]: r["text"] for r in docs.collect()}
            assert left[302] == f"{prose(302, 40)} {prose(303, 40)}"
            assert {k: left[k] for k in kept - {302}} == {k: texts[k] for k in kept - {302}}
