"""Aligning the tokens of two tokenizers on the same texts.

Tokens and the bytes they cover form incidence matrices A and B.  The product of A and the transpose of B
links the tokens that share bytes; where two linked tokens also end together, both tokenizations cut the text, and
these cuts part it into groups.  Products of token-group incidence link all tokens of a group.

Tokenizer A is a byte-level one, B a piece model with byte fallback.  Neither joins a word with the space after it, so
a text is taken apart at its spaces and each distinct word of a slice of texts is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.incidence import Incidence
from starloom.llm.words import pieces, ranges
from starloom.session import scratch_path

_MARK = "▁"  # the piece model's space
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG = 1 << 16  # characters from which the splitting pattern of the faster encoder might overflow its stack

#: Bytes after which a space starts a new word: those that end no white space character.
_CLOSES = np.ones(256, dtype=bool)
_CLOSES[:0x21] = False
_CLOSES[[0x85, 0xA0, 0xA8, 0xA9, 0xAF, 0x9F, *range(0x80, 0x8B)]] = False


class ByteTokens:
    """A byte-level tokenizer from its definition file."""

    def __init__(self, definition: str):
        from tiktoken import Encoding

        self.definition = definition
        vocabulary = json.loads(definition)["model"]["vocab"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; the others follow from 256 on
        letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        self.size = max(vocabulary.values()) + 2
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if not token.startswith("<|")}
        self.fast = Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(self.size, dtype=np.int32)
        self.lengths[list(ranks.values())] = [len(b) for b in ranks]

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.fast.encode_ordinary(w) if len(w) < _LONG else self._encode_long(w) for w in words]

    def _encode_long(self, word: str) -> list[int]:
        from tokenizers import Tokenizer

        slow = Tokenizer.from_str(self.definition)
        slow.encode_special_tokens = True
        return slow.encode(word, add_special_tokens=False).ids


class PieceTokens:
    """A piece model, which puts a space before what it encodes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.size = self.model.vocab_size()
        names = [self.model.id_to_piece(i) for i in range(self.size)]
        if any(_MARK in name.lstrip(_MARK) for name in names):
            raise ValueError("a piece that goes on after a word's end cannot be aligned word by word")
        self.lengths = np.array([1 if self.model.is_byte(i) else len(n.replace(_MARK, " ").encode()) for i, n in enumerate(names)], dtype=np.int32)
        self.space = self.model.piece_to_id(_MARK)

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of words that each begin with a space."""
        return [ids or [self.space] for ids in self.model.encode([w[1:] for w in words], num_threads=1)]


@dataclass
class Aligned:
    """Tokens of several words, one after another, and how they are linked."""

    a: np.ndarray  # ids
    b: np.ndarray
    overlaps: tuple[np.ndarray, np.ndarray, np.ndarray]  # token of A, token of B, bytes shared
    ending: np.ndarray  # overlaps whose tokens end together
    groups_a: Incidence  # tokens by group
    groups_b: Incidence

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """All (token of A, token of B) in the same group."""
        return self.groups_a.times(self.groups_b.transposed())[:2]


def align_tokens(a: np.ndarray, b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray) -> Aligned:
    """Align two tokenizations of the same bytes; ``lengths_*`` are the bytes of each token."""
    bytes_a, bytes_b = Incidence.of_runs(lengths_a), Incidence.of_runs(lengths_b)
    links = bytes_a.times(bytes_b.transposed())
    ends = bytes_a.first[1:][links[0]]
    ending = np.flatnonzero(ends == bytes_b.first[1:][links[1]])
    cuts = ends[ending]

    def groups(tokens: Incidence) -> Incidence:
        return Incidence(np.arange(len(tokens.first), dtype=np.int32), np.searchsorted(cuts, tokens.first[1:]).astype(np.int32), len(cuts))

    return Aligned(a, b, links, ending, groups(bytes_a), groups(bytes_b))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each text with a space before it, cut before the spaces where both tokenizers part: (first word of each text, words)."""
    texts = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.cast(pa.large_string()), pa.scalar("", pa.large_string()))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = np.frombuffer(data, dtype=np.uint8)[:bounds[-1]]
    cut = np.zeros(len(values) + 1, dtype=bool)
    cut[1:-1] = (values[1:] == 0x20) & _CLOSES[values[:-1]]
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), data])
    return np.searchsorted(cuts, bounds), words


def _joined(values: pa.Array, first: np.ndarray, by: str) -> pa.Array:
    """Runs of strings, each joined to one."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(first, pa.int64()), values), by)


class WordAligner:
    """Aligns texts through their distinct words."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.a, self.b = ByteTokens(byte_definition), PieceTokens(piece_model)

    def align(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, str]]:
        """Per text: tokens of A, tokens of B, codes of the links that end together, and its groups as text."""
        first, words = split_words(texts)
        coded = words.dictionary_encode()
        index, distinct = coded.indices.to_numpy(), coded.dictionary
        spelled = distinct.to_pylist()
        ids, counts = [], []
        for side in (self.a, self.b):
            encoded = side.encode(spelled)
            counts.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int64, counts[-1].sum()))
        known = self._same_bytes(distinct, spelled, ids, counts)
        if not known.all():  # without the words that a tokenizer changes, whose texts have no tokens
            ids = [i[np.repeat(known, n)] for i, n in zip(ids, counts)]
            counts = [np.where(known, n, 0) for n in counts]
        found = align_tokens(*ids, self.a.lengths[ids[0]], self.b.lengths[ids[1]])
        codes = ids[0][found.overlaps[0][found.ending]] * self.b.size + ids[1][found.overlaps[1][found.ending]]
        groups = pc.binary_join_element_wise(*(
            _joined(pc.cast(pa.array(i[g.columns]), pa.string()), g.first, ",")
            for i, g in zip(ids, (found.groups_a.transposed(), found.groups_b.transposed()))), "|")
        # Groups end with their last token of A, so they can be dealt to the words.
        ends_a = np.cumsum(counts[0])
        group_of_word = np.concatenate([[0], np.searchsorted(found.overlaps[0][found.ending], ends_a)])
        texts_of_words = _joined(groups, group_of_word, ";")
        per_word = np.diff(group_of_word)

        links = codes[ranges(group_of_word[:-1][index], per_word[index])]
        link_bounds = np.concatenate([[0], np.cumsum(per_word[index])])[first]
        n_a, n_b = (np.diff(np.concatenate([[0], np.cumsum(n[index])])[first]) for n in counts)
        wrong = np.diff(np.concatenate([[0], np.cumsum(~known[index])])[first]) > 0
        whole = _joined(texts_of_words.take(pa.array(index)), first, ";")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        for k in range(len(texts)):
            if wrong[k] or not sizes[k]:
                yield 0, 0, links[:0], ""
            else:
                yield int(n_a[k]), int(n_b[k]), links[link_bounds[k]:link_bounds[k + 1]], whole[k].as_py()

    def _same_bytes(self, distinct: pa.Array, spelled: list[str], ids: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
        """Words whose tokens spell them exactly, by both tokenizers."""
        size = pc.binary_length(distinct).to_numpy(zero_copy_only=False)
        same = np.ones(len(spelled), dtype=bool)
        for side, own, n in zip((self.a, self.b), ids, counts):
            sums = np.concatenate([[0], np.cumsum(side.lengths[own])])
            ends = np.cumsum(n)
            same &= sums[ends] - sums[ends - n] == size
        # Equal lengths may still hide a changed character: one that the piece model writes as a space.
        same &= ~pc.match_substring(distinct, _MARK).to_numpy(zero_copy_only=False)
        return same


_aligners: dict[int, WordAligner] = {}


def _align_documents(byte_definition, piece_model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(byte_definition.value)
        if key not in _aligners:  # one for the life of the worker process
            _aligners.clear()
            _aligners[key] = WordAligner(byte_definition.value, piece_model.value)
        for batch in batches:
            for at, texts in pieces(batch.column(1), 2 << 20):  # large slices share more words
                found = list(_aligners[key].align(pc.fill_null(texts, "")))
                digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for *_, groups in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                     pa.array([f[2].astype("<u4").tobytes() for f in found], pa.binary()), pa.array(digests, pa.string())],
                    names=["id", "n_a", "n_b", "links", "groups_sha256"])
    return run


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, links in pieces(batch.column(0), 16 << 20):
            codes, counts = np.unique(np.frombuffer(b"".join(links.to_pylist()), dtype="<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(counts, pa.int64())], names=["code", "links"])


def _look_up(pairs, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = pairs.value
        for batch in batches:
            at = batch.schema.get_field_index("links")
            results = []
            for _, links in pieces(batch.column(at), 16 << 20):
                rows = links.to_pylist()
                n = np.array([len(r) // 4 for r in rows])
                place = np.searchsorted(codes, np.frombuffer(b"".join(rows), dtype="<u4"))
                sums = [np.concatenate([[0], np.cumsum(values[place])]) for values in (best, counts)]
                ends = np.cumsum(n)
                results.append((n, *(s[ends] - s[ends - n] for s in sums)))
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*results)] if results else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], *map(pa.array, columns)], names=[*batch.schema.names[:at], "n_links", "n_best", "count_sum"])
    return run


def align_documents(docs: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None,
                    identity: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Per document how its tokens are linked, and per pair of ids how often it is linked: (documents, pairs).

    A link is a pair of tokens, one of each tokenizer, that end at the same byte.  Documents have identity, n_a, n_b,
    groups_sha256 (hash of the groups as ``a1,a2|b1;a3|b2``), n_links, n_best (links whose pair is the most frequent one of
    its B token in all documents, ties included) and count_sum (the frequencies of all links added up).  Pairs have a_id, b_id, links.

    Null and empty texts have no tokens, nor have texts that a tokenizer changes, such as those with the piece model's
    own space mark.  Repeated rows count each for itself.  The files default to ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.  Encoded documents are stored in the shared folder between the two steps.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_vocabulary or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    spark = docs.sparkSession
    width = PieceTokens(model).size
    if ByteTokens(definition).size * width >= 1 << 32:
        raise ValueError("the two vocabularies have too many pairs of ids")
    source = docs.select(F.col(identity).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "aligned")
    share = spark.sparkContext.broadcast  # vocabulary files: a few MB
    source.mapInArrow(_align_documents(share(definition), share(model)), f"id {kind}, n_a long, n_b long, links binary, groups_sha256 string").write.parquet(path)
    aligned = spark.read.parquet(path)
    # One token of a linked pair ends with the other, so there are at most as many pairs as bytes in both vocabularies.
    pairs = aligned.select("links").mapInArrow(_count_codes, "code long, links long").groupBy("code").agg(F.sum("links").alias("links"))
    table = pairs.toArrow()
    codes, counts = (table.column(c).to_numpy() for c in ("code", "links"))
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    most = np.zeros(width, dtype=np.int64)
    np.maximum.at(most, codes % width, counts)
    looked_up = aligned.select("id", "n_a", "n_b", "groups_sha256", "links").mapInArrow(
        _look_up(share((codes.astype(np.uint32), counts, counts == most[codes % width])), width),
        f"id {kind}, n_a long, n_b long, groups_sha256 string, n_links long, n_best long, count_sum long")
    frequencies = spark.createDataFrame(pa.table({"a_id": codes // width, "b_id": codes % width, "links": counts}))
    return looked_up.withColumnRenamed("id", identity), frequencies


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    documents, _ = align_documents(spark.read.parquet(f"{root}/documents.parquet"))
    # Both tokens of a link end a group, and every group ends so.
    return documents.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
