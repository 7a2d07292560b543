"""Token alignment against encoding every whole text by itself."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from starloom.llm.incidence import Incidence
from starloom.llm.token_alignment import align_documents, align_tokens

# Made up for the tests: white space of all kinds, marks and names of special tokens, and characters without a piece.
TEXTS = [None, "", " ", "  ", "a", "a ", "one two  three   \n  four", "x▁y z", "漢字 かな", "\n\n a\t b", "é́ ü", "<|endoftext|> hi <s> x</s>",
         "a　 b  c   d", "😀😀 👩‍👩‍👧", "we'll 'S it's", "\x1f  a\x00 b", "１２ 3", "\r\n  {\r\n", "x" * 300 + " " * 200,
         "the same words the same words", "the same words the same words", " " * 70_000, "tokenizers part long words differently " * 2000]


def test_products_equal_dense_ones():
    r = np.random.default_rng(1)
    a, b = r.random((7, 9)) < 0.4, r.random((9, 5)) < 0.4

    def sparse(m):
        return Incidence(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1], m.shape[1])

    rows, columns, counts = sparse(a).times(sparse(b))
    dense = np.zeros((7, 5), int)
    dense[rows, columns] = counts
    assert (dense == a.astype(int) @ b.astype(int)).all() and (counts > 0).all()
    assert np.array_equal(sparse(a).transposed().columns, np.nonzero(a.T)[1])


def test_links_of_a_word_cut_in_two_ways():
    # A cuts six bytes as ab|cd|ef, B as a|bcd|ef: both cut after d and after f.
    found = align_tokens(np.array([7, 8, 9]), np.array([1, 2, 3]), np.array([2, 2, 2]), np.array([1, 3, 2]))
    assert list(zip(*(x.tolist() for x in found.overlaps))) == [(0, 0, 1), (0, 1, 1), (1, 1, 2), (2, 2, 2)]
    assert found.ending.tolist() == [2, 3]
    assert list(zip(*(x.tolist() for x in found.group_links()))) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def plain(text, a, b):
    """(ids of A, ids of B) for each group of the whole text."""
    if not text or "▁" in text:
        return []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    letters = a.decoder
    ends_a = np.cumsum([len(letters.decode([t]).encode()) if "�" not in letters.decode([t]) else len(t) for t in ids_a.tokens])
    ends_b = np.cumsum([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b])
    assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
    both = np.intersect1d(ends_a, ends_b)
    cut_a, cut_b = np.searchsorted(ends_a, both) + 1, np.searchsorted(ends_b, both) + 1
    return [(ids_a.ids[i:j], ids_b[k:m]) for i, j, k, m in zip([0, *cut_a], cut_a, [0, *cut_b], cut_b)]


def test_documents_equal_whole_encoding(spark, tokenizers):
    rows = [(k, t, 1, "x") for k, t in enumerate(TEXTS)] + [(1, "a repeated id", 1, "x"), (None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links long, code string")
    documents, pairs = align_documents(docs)
    groups = [plain(text, *tokenizers) for _, text, *_ in rows]
    counts = Counter((g[0][-1], g[1][-1]) for own in groups for g in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)

    def expected(row, own):
        links = [(g[0][-1], g[1][-1]) for g in own]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        return (row[0], sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), hashlib.sha256(text.encode()).hexdigest() if own else "",
                len(own), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))

    got = Counter(map(tuple, documents.collect()))
    assert got == Counter(expected(row, own) for row, own in zip(rows, groups))
    assert {(r.a_id, r.b_id): r.links for r in pairs.collect()} == counts


def test_no_documents(spark):
    documents, pairs = align_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert documents.count() == 0 and pairs.count() == 0
