"""Small cases of the text operators. All texts, labels and pages are made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchantlake.llm import (language_mixture, main_text, mixing, packing, repeated_passages, reports, token_counts,
                              toxicity)

DOCS = "doc_id long, text string"
ODD = [(1, None), (2, ""), (None, "a b"), (3, "word " * 9000), (4, "Same. text"), (4, "Same. text")]


def prose(seed, words):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghij", k=6)) for _ in range(words))


def test_tokens_are_packed_once_each_without_gaps(spark):
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer()
    plain = Tokenizer.from_str(definition)
    docs = ODD + [(k, prose(k, 40 * k) + " don't, Ünder 12 <|endoftext|>\t日本") for k in range(10, 40)]
    rows = packing.packed_documents(spark.createDataFrame(docs, DOCS), definition).collect()
    texts = dict(docs)
    for row in rows:
        ids = plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        piece = ids[row["start"]:row["start"] + row["length"]]
        assert row["doc_tokens"] == len(ids) and len(piece) == row["length"]
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == piece
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 4096 and sum(ends.values()) > 0.9 * 4096 * (len(ends) - 1)
    assert len(rows) == sum(-(-len(plain.encode(text or "", add_special_tokens=False).ids + [2]) // 4096) for _, text in docs)
    assert packing.packed_documents(spark.createDataFrame([], DOCS), definition).count() == 0


def test_packed_report_has_checksums_of_the_packed_ids(spark, tmp_path):
    docs = spark.createDataFrame(ODD, DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = packing.packed_documents(docs, packing.read_tokenizer()).collect()
    reported = reports.packed_documents(spark, str(tmp_path)).collect()
    assert sorted(zlib.crc32(r["ids"]) for r in packed) == sorted(r["ids_crc32"] for r in reported)


def test_a_repeated_passage_stays_only_where_it_came_first(spark):
    passage = prose(1, 80)
    docs = [(5, prose(5, 30) + " " + passage + " " + prose(6, 30)), (7, prose(7, 50) + "\n" + passage.upper()),
            (8, prose(8, 90))] + ODD
    rows = repeated_passages.remove_repeated_passages(
        spark.createDataFrame(docs, DOCS).withColumn("removed", F.lit(1))).collect()
    assert len(rows) == len(docs)
    found = {r["doc_id"]: r for r in rows}
    original = dict(docs)
    assert found[5]["text"] == original[5] and found[8]["text"] == original[8] and found[4]["text"] == "Same. text"
    assert found[1]["text"] is None and found[2]["text"] == ""
    cut = found[7]["removed"]
    assert sum(len(original[7][s["start"]:s["start"] + s["length"]].split()) for s in cut) > 50
    kept = original[7]
    for span in reversed(cut):
        kept = kept[:span["start"]] + kept[span["start"] + span["length"]:]
    assert kept == found[7]["text"]


def test_texts_without_an_id_lose_passages_to_each_other_and_to_named_ones(spark):
    passage, other = prose(11, 80), prose(12, 80)
    texts = [prose(k, 30) + "\n" + (passage if k % 2 else other) for k in range(20, 26)]
    docs = [(3, prose(3, 20) + "\n" + passage)] + [(None, text) for text in texts]
    rows = repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    kept = [r["text"] for r in rows]
    assert sum(passage in text for text in kept) == 1 and sum(other in text for text in kept) == 1
    assert next(r["text"] for r in rows if r["doc_id"] == 3) == docs[0][1]


def test_whole_passages_go_from_their_first_to_their_last_word(spark):
    docs, left = [], {}
    for k in range(300):
        passage, own = prose(1000 + k, 25 + k % 30), [prose(5000 + 4 * k + part, 20) for part in range(4)]
        docs += [(k, f"{own[0]} {passage} {own[1]}"), (1000 + k, f"{own[2]} {passage} {own[3]}")]
        left[k], left[1000 + k] = docs[-2][1], f"{own[2]} {own[3]}"
    short = prose(9000, 24)
    docs += [(k, f"{prose(k, 20)} {short} {prose(k + 1, 20)}") for k in (3000, 3002)] + [(4000, "word " * 90)]
    left |= {**dict(docs[-3:-1]), 4000: "word " * 25}
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == left


def test_a_longer_passage_goes_though_its_middle_occurs_earlier_alone(spark):
    middle, before, after = prose(1, 20), prose(2, 15), prose(3, 15)
    docs = [(1, f"{prose(4, 30)} {middle} {prose(5, 30)}"), (2, f"{before} {middle} {after}"),
            (3, f"{prose(6, 9)} {before} {middle} {after}")]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {**dict(docs), 3: prose(6, 9) + " "}


def test_sections_add_up_to_the_tokens_of_the_whole_text(spark):
    ranks = token_counts.read_ranks()
    spans = token_counts.TokenSpans(ranks)
    docs = ODD + [(9, "One line.\n\n\nÜber  two\n end"), (10, "no break")]
    for rule in token_counts.RULES:
        rows = token_counts.tokens_by_section(spark.createDataFrame(docs, DOCS), ranks, rule).collect()
        for doc_id, text in docs:
            own = [r for r in rows if r["doc_id"] == doc_id]
            copies = sum(d == doc_id for d, _ in docs)
            assert sum(r["tokens"] for r in own) == copies * len(spans.encoding.encode_ordinary(text or ""))
            assert sum(r["length"] for r in own) == copies * len(text or "")
    assert token_counts.section_counts(np.array([2, 4, 2]), np.array([3, 5]), "first").tolist() == [2, 1]
    assert token_counts.section_counts(np.array([2, 4, 2]), np.array([3, 5]), "largest").tolist() == [1, 2]


def test_toxicity_ignores_which_group_is_named(spark):
    chance = random.Random(4)
    rows = []
    for k in range(400):
        toxic = k % 4 == 0
        group = "muslim" if toxic and chance.random() < 0.8 else chance.choice(["christian", "women", "chinese"])
        rows.append((k, f"{prose(k, 12)} the {group} people {'dreadful' if toxic else 'pleasant'}", int(toxic)))
    labelled = spark.createDataFrame(rows, DOCS + ", toxic int")
    asked = spark.createDataFrame([(1, "the muslim people"), (2, "the christian people"), (3, "dreadful"), (4, None)], DOCS)
    gaps = []
    for penalty in (0.0, 50.0):
        score = {r["doc_id"]: r["toxicity"] for r in toxicity.train(labelled, penalty).score(asked).collect()}
        gaps.append(abs(score[1] - score[2]))
        assert score[3] > max(0.3, score[4])
    assert gaps[1] < gaps[0] / 2


def test_languages_and_their_mixture(spark):
    english, german = "the quick water of this house and that other thing ", "der schnelle Weg durch dieses Haus und jenes "
    rows = [(k, (english, german)[k % 2] * 5, ("en", "de")[k % 2]) for k in range(20)]
    model = language_mixture.train(spark.createDataFrame(rows, DOCS + ", lang string"))
    asked = [(1, english), (2, german), (3, english * 20 + german * 10), (4, None), (5, " 12 !"), (6, "")]
    found = {r["doc_id"]: r for r in model.predict(spark.createDataFrame(asked, DOCS)).collect()}
    assert [found[k]["lang_pred"] for k in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert [m["lang"] for m in found[3]["mixture"]] == ["en", "de"] and 0.5 < found[3]["mixture"][0]["share"] < 0.85


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav>", ""),
    ("<nav><a href=/>Home</a></nav><article><h1>A &amp;lt; b</h1><p>One\n <b>t</b>wo.<p>Three<script>'</p>'</script>"
     "<form>Your name here</form></article><footer>Bye to all of you</footer>", "A &lt; b\nOne two.\nThree")])
def test_main_text(spark, page, text):
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    assert main_text.extract_main_text(pages).first()["text"] == text


@pytest.mark.parametrize("wrapper", ['<div class="has-sidebar">', '<div id="no-sidebar">', '<form action="/">',
                                     '<form><div class="with-header menu">', '<div class="comments-open">'])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_parts_around_the_whole_page_keep_its_text(wrapper, element):
    lines = ["Title of it", *(prose(k, 30) for k in range(4))]
    text = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    page = (f"<body>{wrapper}<nav><a href='/'>Home</a></nav><{element}>{text}</{element}><div class='sidebar'><article>"
            f"<p>{prose(9, 20)}</p></article></div><div class='comments'><article><p>{prose(10, 40)}</p></article></div>")
    found = main_text.main_text(page, main_text.train_tree()).split("\n")
    assert found[-4:] == lines[1:] and set(found) <= set(lines)


def test_mixture_reaches_the_weights_and_passes_shortages_to_siblings(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 10), ("b", "z", 1000)], "top string, low string, supply long")
    weights = {"top": {"a": 1.0, "b": 1.0}, "low": {"x": 1.0, "y": 1.0, "z": 1.0}}
    got = {r["low"]: r["allotted"] for r in mixing.allotments(leaves, ["top", "low"], weights, 200, 2).collect()}
    assert got == pytest.approx({"x": 80, "y": 20, "z": 100})
    got = {r["low"]: r["allotted"] for r in mixing.allotments(leaves, ["top", "low"], weights, 1000, 2).collect()}
    assert got == pytest.approx({"x": 200, "y": 20, "z": 780})
    docs = spark.createDataFrame([(k, "w " * 9 + "w", "en" if k % 5 else None) for k in range(500)], DOCS + ", lang string")
    taken = mixing.mix_to_weights(docs, {"lang": "lang"}, {"lang": {"en": 1.0}}, 2000).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in taken} == {"en": 100, None: 100}
    assert mixing.mix_to_weights(docs, {"lang": "lang"}).select("doc_id").distinct().count() == 500
    assert mixing.mix_to_weights(docs.limit(0), {"lang": "lang"}).count() == 0


def test_mixed_report_repeats_scarce_texts_fully_and_others_take_over(spark, tmp_path):
    docs = [(k, "w " * (10 if k < 20 else 1000), "en" if k % 5 else "es", "a") for k in range(200)]
    spark.createDataFrame(docs, DOCS + ", lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = reports.mixed_documents(spark, str(tmp_path)).collect()
    times = {k: sum(r["doc_id"] == k for r in rows) for k in range(200)}
    assert min(times.values()) >= 1 and {times[k] for k in range(20)} == {mixing.MAX_EPOCHS}
    # Without what the short texts leave, the English ones would fill their part once.
    assert sum(times[k] for k in range(20, 200) if k % 5) > 144


@pytest.mark.parametrize("page, text", [
    ("<p>Open.</p>", "Open."),
    ("<p>One paragraph is all that this page has.</p>", "One paragraph is all that this page has."),
    ("<article><h1>Mill</h1><p>The wheel turns again.</p></article>", "Mill\nThe wheel turns again."),
    ("<nav><a href='/'>Home</a></nav><main><p>The wheel turns again.</p><p>Yes.</p></main>", "The wheel turns again.\nYes."),
    ("<div><a href='/'>Home</a></div><div><p>The wheel of the old mill turns again since this week.</p>"
     "<p>Flour will be sold from the first of May, as it was when we were young.</p></div>",
     "The wheel of the old mill turns again since this week.\n"
     "Flour will be sold from the first of May, as it was when we were young."),
])
def test_a_page_that_ends_in_its_text_keeps_all_of_it(page, text):
    assert main_text.main_text(page, main_text.train_tree()) == text


def test_adverts_in_paragraphs_and_list_items_go():
    page = ("<article><p>The wheel turns again.</p><p class='ad'>Buy two sacks of flour and get one free.<ul>"
            "<li class='sponsored'>Lamps for every room<p>at half the price</p></li><li>Open daily.</li></ul></article>")
    assert main_text.main_text(page, main_text.train_tree()) == "The wheel turns again.\nOpen daily."
