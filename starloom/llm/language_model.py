"""An interpolated modified Kneser-Ney bigram model, counted by Spark and memory-mapped by the workers that score with it.

Words and word pairs are known by 64-bit hashes.  Tasks reduce their texts to distinct pairs with counts, which are shuffled in
sorted blocks by hash range.  Each range becomes a file of sorted hash arrays in the shared folder, so a lookup is a binary
search in a mapped file and no worker loads the model.  A range is of bounded size and mapped only while it is searched, so memory
does not grow with the corpus.
"""

from __future__ import annotations

import mmap
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.blocks import each_block
from starloom.llm.language import held_out
from starloom.llm.words import mix, pieces, scan
from starloom.session import scratch_path

_START, _END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
_WORDS_AT_ONCE = 2_000_000
_RANGE_BYTES = 16 << 20  # of text whose pairs share a hash range
_SCORED_BYTES = 4 << 20  # of text scored at once: every range is mapped once for them
_PAIR = [("count", "u1")]
_OFTEN = [("count", "f8")]  # of pairs seen _MANY times and more, which have a file of their own
_MANY = 255
_WORD = [("count", "f8"), ("followed", "u4"), ("backoff", "f4")]


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Hash ranges 0 to shards-1, rising with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's predecessor, every token, and where each text starts; each text ends with an end token."""
    words = scan(texts)
    bounds = words.first + np.arange(len(words.first))
    token = np.insert(words.hashes, words.first[1:], _END)
    before = np.concatenate([[_START], token[:-1]]) if len(token) else token
    before[bounds[:-1]] = _START
    return before, token, bounds


def _summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return [keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)]


def _blob(*columns: np.ndarray) -> bytes:
    return b"".join(np.ascontiguousarray(c).tobytes() for c in columns)


def _columns(blob: bytes, *types: str) -> list[np.ndarray]:
    rows, at, found = len(blob) // sum(np.dtype(t).itemsize for t in types), 0, []
    for t in types:
        found.append(np.frombuffer(blob, dtype=t, count=rows, offset=at))
        at += rows * np.dtype(t).itemsize
    return found


def _rows(shards: list[int], blobs: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(blobs, pa.binary())], names=["shard", "blob"])


def _counted_pairs(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> Iterator[pa.RecordBatch]:
            before, token = (np.concatenate(x) for x in zip(*held))
            held.clear()
            key = _pair(before, token)
            order = np.argsort(key)
            key = key[order]
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            count = np.diff(np.append(first, len(key))).astype(np.uint32)
            before, token = before[order[first]], token[order[first]]
            cuts = np.searchsorted(_shard(key[first], shards), np.arange(shards + 1))
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:  # equal predecessors stand together, which compresses
                    own = a + np.argsort(before[a:b], kind="stable")
                    yield _rows([k], [_blob(before[own], token[own], count[own])])

        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                held.append(_tokens(texts)[:2])
                if sum(len(t) for _, t in held) >= _WORDS_AT_ONCE:
                    yield from out()
        if held:
            yield from out()
    return run


def _filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


@dataclass
class SortedFile:
    """A file with an array of sorted hashes, followed by one array for each of ``fields``."""

    path: str
    rows: int
    fields: list[tuple[str, str]]
    _copy: BinaryIO | None = field(default=None, repr=False)

    @staticmethod
    def write(folder: str, fields: list[tuple[str, str]], keys: np.ndarray, *values: np.ndarray) -> SortedFile:
        system, path = _filesystem(folder)
        system.create_dir(path)
        name = uuid.uuid4().hex  # a repeated task writes a file of its own
        with system.open_output_stream(f"{path}/{name}") as out:
            for column in (keys, *(v.astype(t) for v, (_, t) in zip(values, fields))):
                out.write(np.ascontiguousarray(column))
        return SortedFile(f"{folder}/{name}", len(keys), fields)

    def columns(self) -> list[np.ndarray]:
        """The hashes and each field, memory-mapped; from a store that cannot be mapped, through an unnamed local copy.

        Every call maps anew: pages that were read count as the worker's memory until their mapping is dropped.
        """
        system, path = _filesystem(self.path)
        if isinstance(system, pyarrow.fs.LocalFileSystem):
            with open(path, "rb") as file:
                data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            if self._copy is None:
                self._copy = tempfile.TemporaryFile()
                with system.open_input_stream(path) as source:
                    while part := source.read(1 << 22):
                        self._copy.write(part)
                self._copy.flush()
            data = mmap.mmap(self._copy.fileno(), 0, access=mmap.ACCESS_READ)
        found, at = [], 0
        for t in ("u8", *(t for _, t in self.fields)):
            found.append(np.frombuffer(data, dtype=t, count=self.rows, offset=at))
            at += self.rows * np.dtype(t).itemsize
        return found


def _lookup(files: dict[int, SortedFile], shards: int, keys: np.ndarray, fields: int) -> list[np.ndarray]:
    """The fields of every key; 0 where it is unknown."""
    distinct, back = np.unique(keys, return_inverse=True)
    found = [np.zeros(len(distinct)) for _ in range(fields)]
    cuts = np.searchsorted(_shard(distinct, shards), np.arange(shards + 1))
    for k, file in files.items():
        own = slice(cuts[k], cuts[k + 1])
        if file.rows and cuts[k] < cuts[k + 1]:
            known, *values = file.columns()
            at = np.minimum(np.searchsorted(known, distinct[own]), file.rows - 1)
            hit = known[at] == distinct[own]
            for n in range(fields):
                found[n][own] = np.where(hit, values[n][at], 0)
            del known, values
    return [f[back] for f in found]


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and above, from how many things were counted one to four times.

    Where such a number is 0, as in tiny corpora, the discounts are 0.5, 0.75 and 0.9.
    """
    if not min(ones, twos, threes, fours):
        return np.array([0, 0.5, 0.75, 0.9])
    y = ones / (ones + 2 * twos)
    return np.clip([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes], [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


def _merged_pairs(folder: str, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each hash range's pairs; pass on what they tell about single words, and the numbers of pairs seen one to four times."""
        for block in each_block(batches, "shard"):
            before, token, count = (np.concatenate(x) for x in zip(*(_columns(b.as_py(), "u8", "u8", "u4") for b in block["blob"])))
            key = _pair(before, token)
            order = np.argsort(key)
            key = key[order]
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            count = np.add.reduceat(count[order].astype(np.int64), first)
            before, token = before[order[first]], token[order[first]]
            file = SortedFile.write(folder, _PAIR, key[first], np.minimum(count, _MANY))
            often = count >= _MANY
            frequent = SortedFile.write(folder, _OFTEN, key[first][often], count[often])
            del key, order
            seen = [int((count == n).sum()) for n in (1, 2, 3, 4)]
            one = np.ones(len(token), dtype=np.int64)
            word, times, followed = _summed(token, count, one)
            context, *by_count = _summed(before, *((np.minimum(count, 3) == n).astype(np.int64) for n in (1, 2, 3)))
            zero = lambda x: np.zeros(len(x), dtype=np.int64)
            merged = _summed(np.concatenate([word, context]), np.concatenate([times, zero(context)]), np.concatenate([followed, zero(context)]),
                             *(np.concatenate([zero(word), n]) for n in by_count))
            cuts = np.searchsorted(_shard(merged[0], shards), np.arange(shards + 1))
            kept = [(k, _blob(merged[0][a:b], merged[1][a:b], *(m[a:b].astype(np.uint32) for m in merged[2:]))) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            n = len(kept)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in kept] + [None], pa.int32()), pa.array([b for _, b in kept] + [None], pa.binary()),
                 pa.array([None] * n + [block["shard"][0].as_py()], pa.int32()), pa.array([None] * n + [file.path]), pa.array([None] * n + [frequent.path]),
                 pa.array([None] * n + [[file.rows, *seen, frequent.rows]], pa.list_(pa.int64()))],
                names=["shard", "blob", "file_shard", "path", "frequent", "numbers"])
    return run


def _merged_words(folder: str, less: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each hash range's words: count, number of distinct predecessors, and the weight that its contexts leave to single words."""
        for block in each_block(batches, "shard"):
            parts = [_columns(b.as_py(), "u8", "i8", "u4", "u4", "u4", "u4") for b in block["blob"]]
            word, *sums = _summed(*(np.concatenate(x).astype(np.uint64 if k == 0 else np.int64) for k, x in enumerate(zip(*parts))))
            count, followed, once, twice, more = sums
            left = less[1] * once + less[2] * twice + less[3] * more
            file = SortedFile.write(folder, _WORD, word, count, followed, left)
            known = followed > 0
            numbers = [file.rows, int(known.sum()), int(count.sum()), *(int((followed == n).sum()) for n in (1, 2, 3, 4))]
            yield pa.RecordBatch.from_arrays([pa.array([block["shard"][0].as_py()], pa.int32()), pa.array([file.path]), pa.array([numbers], pa.list_(pa.int64()))],
                                             names=["file_shard", "path", "numbers"])
    return run


@dataclass
class BigramModel:
    """The files of a model and the few numbers that hold for all of it."""

    shards: int
    pairs: dict[int, SortedFile]
    frequent: dict[int, SortedFile]
    words: dict[int, SortedFile]
    texts: int
    tokens: int
    vocabulary: int
    distinct_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float  # the share of single-word probability that all words and one unknown word have equally

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text: tokens, known tokens, log10 probability by single counts with 0.5 added, and by the model."""
        before, token, bounds = _tokens(texts)
        if not len(texts):
            return [np.zeros(0)] * 4
        count, followed, left = _lookup(self.words, self.shards, np.append(token, _START), 3)
        previous = np.arange(-1, len(token) - 1)  # the predecessor's own place
        previous[bounds[:-1]] = len(token)
        count[-1] = self.texts
        context, left = count[previous], left[previous]
        count, followed = count[:-1], followed[:-1]
        pair = _pair(before, token)
        (together,) = _lookup(self.pairs, self.shards, pair, 1)
        many = np.flatnonzero(together == _MANY)
        (together[many],) = _lookup(self.frequent, self.shards, pair[many], 1)
        single = np.maximum(followed - self.word_discounts[np.minimum(followed, 3).astype(int)], 0) / max(self.distinct_pairs, 1) + self.word_rest / (self.vocabulary + 1)
        seen = np.maximum(context, 1)
        chance = np.where(context > 0, np.maximum(together - self.pair_discounts[np.minimum(together, 3).astype(int)], 0) / seen + left / seen * single, single)
        plain = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1)))
        total = lambda x: np.add.reduceat(x, bounds[:-1])
        return [np.diff(bounds), total((count > 0).astype(np.int64)), total(plain), total(np.log10(chance))]


def train(docs: DataFrame, text: str = "text") -> BigramModel:
    """Count all of ``docs``; a null text is an empty one.  The model's files stay in the folder of ``spark.checkpoint.dir``.

    There are at least as many hash ranges as the input has partitions, and more where those are large, so that a task can hold any range.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "bigrams")
    source = docs.select(F.col(text).alias("text"))
    texts, size = source.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = max(1, source.rdd.getNumPartitions(), -(-size // _RANGE_BYTES))
    blocks = source.mapInArrow(_counted_pairs(shards), "shard int, blob binary").repartition(shards, "shard").sortWithinPartitions("shard")
    merged = blocks.mapInArrow(_merged_pairs(folder, shards), "shard int, blob binary, file_shard int, path string, frequent string, numbers array<long>").checkpoint()
    pair_files = merged.where("path is not null").select("file_shard", "path", "frequent", "numbers").collect()
    pair_numbers = np.sum([r["numbers"] for r in pair_files], axis=0) if pair_files else np.zeros(6, dtype=int)
    less = discounts(*map(int, pair_numbers[1:5]))
    words = merged.where("shard is not null").select("shard", "blob").repartition(shards, "shard").sortWithinPartitions("shard")
    word_files = words.mapInArrow(_merged_words(folder, less), "file_shard int, path string, numbers array<long>").collect()
    word_numbers = np.sum([r["numbers"] for r in word_files], axis=0) if word_files else np.zeros(7, dtype=int)
    _, vocabulary, tokens, *followed = map(int, word_numbers)
    word_less = discounts(*followed)
    distinct = int(pair_numbers[0])
    rest = (word_less[1] * followed[0] + word_less[2] * followed[1] + word_less[3] * (vocabulary - followed[0] - followed[1])) / distinct if distinct else 1.0
    files = lambda rows, fields: {r["file_shard"]: SortedFile(r["path"], r["numbers"][0], fields) for r in rows}
    frequent = {r["file_shard"]: SortedFile(r["frequent"], r["numbers"][5], _OFTEN) for r in pair_files}
    return BigramModel(shards, files(pair_files, _PAIR), frequent, files(word_files, _WORD), texts, tokens, vocabulary, distinct, less, word_less, float(rest))


def score(docs: DataFrame, model: BigramModel, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: identity, n_tokens, n_known, base_score, score.

    Tokens are the words of the text and one end; an empty or null text has the end alone.  ``score`` is the text's log10 probability,
    so its perplexity is 10 ^ (-score / n_tokens); ``base_score`` is that of single words counted with 0.5 added.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column(1), _SCORED_BYTES):
                tokens, known, plain, own = model.score(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(plain), pa.array(own)],
                                                 names=["id", "n_tokens", "n_known", "base_score", "score"])

    source = docs.select(F.col(identity).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("id", identity)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is to a model of four fifths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 5)
    model = train(docs.where(~out))
    return score(docs, model).select("doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
