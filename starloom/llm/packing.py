"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two, the longest first.  Each piece is a
sequence of its own and equal lengths form a bucket: no sequence crosses documents and none needs padding.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import pieces, ranges

_WINDOW = 2 << 20
_BREAK = "\x01"  # between words; texts that hold it themselves are encoded plainly
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


class WordEncoder:
    """Token ids of many texts, encoding each distinct word of a slice of texts once.

    For tokenizers that drop white space, lower-case, and mark the ends of words.  Pieces are joined with a space in
    the place of that mark, so one call encodes all words.  Texts that name special tokens are encoded plainly, and so
    is everything if the tokenizer is of another kind.
    """

    def __init__(self, definition: str):
        self.definition = definition
        model = json.loads(definition)
        self.special = [t["content"] for t in model["added_tokens"]]
        self.fast = None
        if model["model"].get("end_of_word_suffix") == "</w>" and "Lowercase" in json.dumps(model["normalizer"]):
            from tiktoken import Encoding

            plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; the others follow from 256 on
            letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
            tokens = {bytes(letters[c] for c in name.removesuffix("</w>")) + b" " * name.endswith("</w>"): i
                      for name, i in model["model"]["vocab"].items() if name not in self.special}
            # A word's last letter takes its mark before anything else is joined.
            order = sorted(tokens, key=lambda t: (len(t) != 2 or t[-1:] != b" ", tokens[t]))
            self.ids = np.array([tokens[t] for t in order], dtype=np.uint32)
            self.end = order.index(_BREAK.encode() + b" ")
            self.fast = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks={t: k for k, t in enumerate(order)}, special_tokens={})

    def _plain(self, text: str) -> np.ndarray:
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _spaced(self, words: pa.Array, split: bool) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each); ``split`` tells if they still have to be cut into pieces."""
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array([0, len(words)], pa.int64()), words), f" {_BREAK} ")
        text = unicodedata.normalize("NFC", f"{joined[0].as_py()} {_BREAK} " if len(words) else "")
        text = text.lower() if "\u03a3" not in text else "".join(c.lower() for c in text)  # a final sigma is like any other
        ranks = np.array(self.fast.encode_ordinary(" ".join([*_PIECES.findall(text), ""]) if split else text), dtype=np.int32)
        breaks = np.flatnonzero(ranks == self.end)
        return self.ids[np.delete(ranks, breaks)], np.diff(breaks, prepend=-1) - 1

    def _texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each)."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        # Nearly all words are letters and perhaps a mark after them, which is a piece of its own.  Lower case turns one letter into two characters.
        words = pc.replace_substring_regex(coded.dictionary, r"^(\pL+)([.,;:!?]+)$", r"\1 \2")
        plain = pc.and_not(pc.match_substring_regex(words, r"^\pL+( [.,;:!?]+)?$"), pc.match_substring(words, "\u0130"))
        groups = [self._spaced(words.filter(plain), False), self._spaced(coded.dictionary.filter(pc.invert(plain)), True)]
        flat, lengths = (np.concatenate(x) for x in zip(*groups))
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        index = place[coded.indices.to_numpy()]
        bounds = np.cumsum(np.concatenate([[0], lengths[index]]))[np.cumsum(np.concatenate([[0], pc.list_value_length(split).to_numpy()]))]
        return flat[ranges((np.cumsum(lengths) - lengths)[index], lengths[index])], np.diff(bounds)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, each text's followed by ``end_id``, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        plainly = np.ones(len(texts), dtype=bool)
        if self.fast:
            plainly = np.logical_or.reduce([pc.match_substring(texts, s).to_numpy(zero_copy_only=False) for s in [_BREAK, *self.special]])
        if not plainly.any() and texts.nbytes <= 2 * _WINDOW:
            flat, counts = self._texts(texts)
        else:
            parts = [self._plain(t.as_py()) if plain else np.concatenate([self._texts(w)[0] for w in windows(t.as_py())])
                     for t, plain in zip(texts, plainly)]
            flat, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return np.insert(flat, np.cumsum(counts), np.uint32(end_id)), counts + 1


def windows(text: str) -> Iterator[pa.Array]:
    """A text in parts of about ``_WINDOW`` characters, cut at spaces."""
    at = 0
    while at < len(text) or at == 0:
        end = text.find(" ", at + _WINDOW)
        end = end if end >= 0 else len(text) + 1
        yield pa.array([text[at:end]])
        at = end


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, none above ``longest`` (itself one), that sum up to n; the longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


_encoders: dict[int, WordEncoder] = {}


def _cut(definition, end_id: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _encoders:  # one for the life of the worker process
            _encoders.clear()
            _encoders[key] = WordEncoder(definition.value)
        for batch in batches:
            for at, texts in pieces(batch.column(1), _WINDOW):  # large slices share more words
                ids, counts = _encoders[key].encode(texts, end_id)
                lengths = [binary_lengths(int(n), longest) for n in counts]
                row = np.repeat(np.arange(len(texts)), [len(x) for x in lengths])
                length = np.array([n for x in lengths for n in x], dtype=np.int64)
                ends = np.cumsum(length)
                start = ends - length - (np.cumsum(counts) - counts)[row]
                cuts = np.concatenate([[0], ends * 4])
                for k in range(0, len(row), 4096):  # rows of at most 64 MB
                    own = slice(k, k + 4096)
                    part = np.ascontiguousarray(ids.astype("<u4").view(np.uint8)[cuts[own][0]:cuts[min(k + 4096, len(row))]])
                    binary = pa.Array.from_buffers(pa.binary(), len(row[own]), [None, pa.py_buffer((cuts[k:k + len(row[own]) + 1] - cuts[k]).astype(np.int32)), pa.py_buffer(part)])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at, len(texts)).take(pa.array(row[own])), pa.array(start[own]), pa.array(length[own]), binary, pa.array(counts[row[own]].astype(np.int64))],
                        names=["id", "start", "length", "ids", "doc_tokens"])
    return run


def pack(docs: DataFrame, vocabulary: str | None = None, longest: int = 4096, end_id: int = 2, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: identity, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers, ``start`` the number of the document's ids before
    it.  ``length`` is a power of two up to ``longest`` and names the bucket.  Each piece fills the sequence ``sequence_id``, from offset 0.
    ``vocabulary`` is the definition file of a tokenizer; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    A null or empty text is the end id alone.  Repeated rows are packed each for itself.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file: a few MB
    source = docs.select(F.col(identity).alias("id"), F.col(text).alias("text"))
    cut = source.mapInArrow(_cut(definition, end_id, longest), f"id {source.schema['id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long")
    return cut.select(F.col("id").alias(identity), "start", "length", "ids", "doc_tokens",
                      F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences with one folder for each length, so that a batch can be read from one bucket."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of the documents lies in sequences of at most 4096 tokens."""
    return pack(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
