"""Repeated lines and passages. All texts are made up for the tests."""

import random
import re

import pytest

from merchantlake.llm.repeated_passages import remove_repeated_passages

DOCS = "doc_id long, text string"


def kept_words(docs, min_words, min_line_words):
    """Words that stay in each text, by comparing every line and stretch with all others."""
    seen, units = {}, []
    for doc_id, text in sorted(docs):
        at = 0
        words = text.lower().split()
        for line in text.lower().split("\n"):
            size = len(line.split())
            if size >= min_line_words:
                units.append((doc_id, at, ("line", *line.split())))
            at += size
        units += [(doc_id, k, tuple(words[k:k + min_words])) for k in range(len(words) - min_words + 1)]
    for doc_id, at, unit in sorted(units, key=lambda u: u[:2]):
        seen.setdefault(unit, (doc_id, at))
    gone = set()
    for doc_id, at, unit in units:
        size = len(unit) - (unit[0] == "line")
        first = seen[unit]
        if first[0] < doc_id or at >= first[1] + size:
            gone |= {(doc_id, k) for k in range(at, at + size)}
    return {doc_id: [w for k, w in enumerate(text.lower().split()) if (doc_id, k) not in gone] for doc_id, text in docs}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_texts_lose_what_a_comparison_of_all_finds(spark, seed):
    chance = random.Random(seed)
    lines = [" ".join(chance.choices("abcdefghijklmnop", k=chance.randrange(1, 12))) for _ in range(60)]
    docs = []
    for doc_id in range(120):
        parts = [chance.choice(lines) if chance.random() < 0.4 else " ".join(chance.choices("abcdefghijklmnop", k=9))
                 for _ in range(chance.randrange(1, 8))]
        docs.append((doc_id, "".join(part + chance.choice(["\n", " ", "\n\n"]) for part in parts)))
    found = remove_repeated_passages(spark.createDataFrame(docs, DOCS), 7, 3).collect()
    assert {r["doc_id"]: r["text"].lower().split() for r in found} == kept_words(docs, 7, 3)
    for row in found:
        kept = dict(docs)[row["doc_id"]]
        for span in reversed(row["removed"]):
            kept = kept[:span["start"]] + kept[span["start"] + span["length"]:]
        assert kept == row["text"]


def test_repeated_lines_go_and_short_ones_stay(spark):
    notice = "This shop uses cookies; by reading on you agree to them all."
    docs = [(1, f"Welcome\n{notice}\nFirst of all."), (2, f"Welcome\n{notice.upper()}\nSomething else."),
            (3, f"{notice}\n{notice}")]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()}
    assert found == {1: docs[0][1], 2: "Welcome\nSomething else.", 3: ""}


def test_scripts_without_spaces_have_words_too(spark):
    chance = random.Random(3)
    passage, own = ("".join(re.findall(r"\w", "".join(chr(chance.randrange(0x4E00, 0x9000)) for _ in range(40))))
                    for _ in range(2))
    docs = [(1, f"{own[:9]}{passage}。"), (2, f"{own[9:20]}{passage}{own[20:30]}"), (3, "สวัสดี" + own[30:])]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()}
    assert found == {**dict(docs), 2: own[9:20] + own[20:30]}


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], DOCS)).collect() == []
