"""Personal data and the words that reveal it.  All addresses, numbers and names are made up for the tests."""

import random
import re

import pytest

from starloom.llm import disclosure
from starloom.llm.disclosure import KINDS, entities, private_spans, sanitise

FORMS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text):
    """The forms as they are written down, without any shortcut."""
    found = []
    for kind, form in enumerate(FORMS):
        for m in re.finditer(form, text):
            digits = [int(c) for c in m.group() if c in "0123456789"]
            total = sum(digits[-1::-2]) + sum(d * 2 // 10 + d * 2 % 10 for d in digits[-2::-2])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and total % 10 == 0 or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_entities_equal_plain_patterns():
    r = random.Random(1)
    parts = ["1", "23", ".", ".", "@", "a", "b.c", "-", " ", "+", "4111111111111111", "(", ")", "1.2.3.4", "é", "x@y.z", "0255", "٣"]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(25)))
        assert entities(text) == plain(text), text


@pytest.mark.parametrize("text", ["a" * 3_000_000, "1" * 3_000_000, "+1" * 500_000, "@" * 1_000_000, "1." * 500_000, "a@b" * 300_000])
def test_long_runs_take_no_longer_than_their_length(text):
    assert all(end <= len(text) for _, _, end in entities(text))


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(2)
    common = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnop"]

    def prose(n):
        return " ".join(r.choice(common) for _ in range(n))

    texts = [f"{prose(30)} Zorblat {prose(3)} zed.9@mail.example {prose(30)}." for _ in range(5)]
    copy = f"{prose(20)} copied Quibble {prose(2)} 10.1.2.3 {prose(20)}"
    texts += [copy] * 6 + [prose(40) for _ in range(200)]
    texts += [None, "", "é +1 (555) 010-9999 é", "x" * 100_000 + " 10.1.2.3 " + "y " * 50_000]
    return spark.createDataFrame([(k, t, "s", 1) for k, t in enumerate(texts)] + [(None, None, None, None), (0, texts[0], "s", 1)],
                                 "doc_id long, text string, spans string, row int")


def test_words_that_reveal_an_entity_are_found(docs):
    rows = private_spans(docs, ["doc_id", "text"]).collect()
    assert len(rows) == docs.count()
    terms = {(r.doc_id, r.text[s.start:s.end]) for r in rows for s in r.spans if KINDS[s.kind] == "term"}
    assert terms == {(k, "Zorblat") for k in range(5)}  # what is copied proves nothing, common words tell little
    for r in rows:
        assert [(s.start, s.kind, s.end) for s in r.spans if s.share is None] == plain(r.text or "")


def test_sanitised_texts(docs):
    before = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    result = sanitise(docs)
    assert result.columns == docs.columns
    after = {r.doc_id: r.text for r in result.collect() if r.doc_id is not None}
    for k, text in before.items():
        if k < 5:
            assert "Zorblat" not in after[k] and "[email]" in after[k] and after[k].startswith(text[:text.index("Zorblat")])
        elif text is None or not plain(text):
            assert after[k] == text
    assert after[213] == "é [phone] é"


def test_share_decides_what_happens_to_a_word():
    text = "Ann 42 of a@b.c"
    spans = [(0, 4, 3, 0.92), (4, 4, 6, 0.92), (7, 4, 9, 0.99), (10, 0, 15, None)]
    assert disclosure._masked(text, spans) == "[name] [number]  [email]"


def test_no_documents(spark):
    assert private_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
