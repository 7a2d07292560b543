"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

Each distinct set of word shingles gets MinHash samples.  Bands of samples bring likely
pairs together; the samples, folded into an odd sketch (a bitmap in which each sample
flips one bit), then tell from the population count of two sketches' XOR how similar
they are.  What passes is gathered in groups, and links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.blocks import binary_rows, each_block, linked, paired_blocks
from starloom.llm.joins import sent_if_small
from starloom.llm.words import mix, pieces, ranges, scan
from starloom.operators.components import connected_components
from starloom.session import shared_dir

BANDS, BAND_ROWS = 20, 5
SKETCH_BITS = 512
#: Estimated similarity below which a pair is dropped: at 100 samples about six standard errors below the least threshold, 0.8.
LEAST_ESTIMATE = 0.6
_SAMPLES = np.random.default_rng(85).integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    found = scan(texts)
    n = len(found.hashes)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(words):
        runs[:max(n - k, 0)] += found.hashes[k:] * np.uint64(pow(0xD1342543DE82EF95, k + 1, 1 << 64))
    runs = mix(runs)
    for start, end in zip(found.first, found.first[1:]):
        if end - start >= words:
            own = np.sort(runs[start:end - words + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif end > start:
            yield mix(np.array([np.sum(found.hashes[start:end] * np.arange(3, 2 * (end - start) + 3, 2, dtype=np.uint64))]))
        else:
            yield found.hashes[:0]


def _signature(own: np.ndarray) -> np.ndarray:
    """MinHash samples of one set."""
    low, least = own.astype(np.uint32), np.full(len(_SAMPLES), 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(low), 1 << 14):
        np.minimum(least, np.multiply.outer(_SAMPLES, low[k:k + (1 << 14)]).min(axis=1), out=least)
    return least


def _sketches(samples: np.ndarray) -> np.ndarray:
    """Odd sketches as rows of 64-bit words: each sample, with its number, flips one of ``SKETCH_BITS`` bits."""
    bits = mix(samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flat = (bits.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS).ravel()
    odd = np.bincount(flat, minlength=len(samples) * SKETCH_BITS).reshape(-1, SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.uint64)


def most_differing_bits(least: float = LEAST_ESTIMATE) -> int:
    """The XOR population count of two sketches at which their estimated similarity is ``least``.

    Two sets of similarity J differ in (1 - J) k of k samples, two flips each.
    """
    flips = 2 * len(_SAMPLES) * (1 - least)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * flips / SKETCH_BITS))))


def _signed(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column(0)):
                sizes, ids, samples = [], [], []
                for own in shingle_sets(texts, words):
                    sizes.append(len(own))
                    ids.append(np.array([mix(own).sum(), np.bitwise_xor.reduce(mix(own ^ np.uint64(len(own))))], dtype=np.uint64).tobytes() if len(own) else None)
                    samples.append(_signature(own))
                samples = np.array(samples)
                bands = mix(mix(samples.reshape(-1, BANDS, BAND_ROWS)[:, :, :2].copy().view(np.uint64)[:, :, 0])
                            + mix(samples.reshape(-1, BANDS, BAND_ROWS)[:, :, 2:4].copy().view(np.uint64)[:, :, 0] ^ np.uint64(77))
                            + samples.reshape(-1, BANDS, BAND_ROWS)[:, :, 4] * np.uint64(_SEED) + np.arange(BANDS, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(at, len(texts)) for c in batch.columns[1:]), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.ravel().view(np.int64))),
                    pa.array([row.tobytes() for row in _sketches(samples)], pa.binary())],
                    names=[*batch.schema.names[1:], "n_shingles", "set_id", "bands", "sketch"])
    return run


_SEED = 0xA0761D6478BD642F


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each band's block between sets whose sketches are close."""
    most = most_differing_bits()
    for block in each_block(batches):
        sketches = binary_rows(block["sketch"], "u8")
        near = lambda some, rest: (np.bitwise_count(sketches[some][:, None] ^ sketches[rest][None]).sum(axis=2, dtype=np.int64) <= most).any(axis=0)
        yield _edges(block["set_id"], linked(len(sketches), near))


def _edges(ids: pa.ChunkedArray, group: np.ndarray) -> pa.RecordBatch:
    rows = np.flatnonzero(group != np.arange(len(group)))
    ids = ids.combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), ids.take(pa.array(group[rows]))], names=["a", "b"])


def _confirmed(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links inside each group's block between sets that are similar enough."""
        for block in each_block(batches):
            sets = [own for _, texts in pieces(block["text"]) for own in shingle_sets(texts, words)]
            sizes = np.array([len(own) for own in sets])
            names, ids = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            wanted = np.zeros(len(names), dtype=np.int64)

            def near(some: np.ndarray, rest: np.ndarray) -> np.ndarray:
                found = np.zeros(len(rest), dtype=bool)
                theirs = ids[ranges(starts[rest], sizes[rest])]
                cuts = np.cumsum(sizes[rest]) - sizes[rest]
                for one in some:
                    own = ids[starts[one]:starts[one] + sizes[one]]
                    wanted[own] = 1
                    shared = np.add.reduceat(wanted[theirs], cuts)
                    wanted[own] = 0
                    found |= 100 * shared >= percent * (sizes[one] + sizes[rest] - shared)
                return found

            yield _edges(block["set_id"], linked(len(sets), near, 16))
    return run


def _groups(docs: DataFrame, identity: str, text: str, words: int = 5,
            percent: int = 85, block_rows: int = 8192, block_bytes: int = 64 << 20) -> DataFrame:
    """What ``near_duplicate_groups`` returns, with the text's hash as ``text_key``."""
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100: the bands are laid out for that")
    spark = docs.sparkSession
    shared_dir(spark)
    source = docs.select(F.col(text).alias("text"), F.col(identity).alias("id"))
    kind = source.schema["id"].dataType.simpleString()
    signed = source.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _signed(words), f"id {kind}, text_key long, n_shingles long, set_id binary, bands array<long>, sketch binary").checkpoint()

    # One document stands for each distinct set.
    classes = (signed.where("set_id is not null").groupBy("set_id")
               .agg(F.min(F.struct("id", "text_key")).alias("one"), F.min("id").alias("least")))
    chosen = classes.select("set_id", "one.id", "one.text_key", "least").checkpoint()
    ones = (signed.join(chosen.select(F.col("set_id").alias("s"), F.col("id").alias("i"), F.col("text_key").alias("k")),
                        F.expr("set_id = s and id <=> i and text_key = k"), "left_semi")
            .select("set_id", "sketch", "bands").dropDuplicates(["set_id"]))
    banded = ones.select("set_id", "sketch", F.explode("bands").alias("band"))
    busy = banded.groupBy("band").count().where("count > 1").select("band")
    likely = paired_blocks(banded.join(busy, "band"), "band", F.col("set_id"), block_rows).select("block", "set_id", "sketch")
    candidates = connected_components(likely.mapInArrow(_alike, "a binary, b binary"), "a", "b")

    # Full sets of what remains, read again from the texts.
    members = candidates.join(chosen, F.col("node") == F.col("set_id")).select("set_id", "component", F.col("id").alias("i"), F.col("text_key").alias("k")).checkpoint()
    texts = (source.withColumn("text_key", F.xxhash64("text"))
             .join(sent_if_small(members), F.expr("text_key = k and id <=> i")).select("set_id", "component", "text").dropDuplicates(["set_id"]))
    whole = paired_blocks(texts, "component", F.col("set_id"), block_bytes, F.octet_length("text")).select("block", "set_id", "text")
    links = connected_components(whole.mapInArrow(_confirmed(words, percent), "a binary, b binary"), "a", "b")

    joined = links.join(chosen.select("set_id", "least"), F.col("node") == F.col("set_id"))
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = joined.join(smallest, "component").select("set_id", F.col("component_id").alias("reached"))
    own = chosen.join(groups, "set_id", "left").select("set_id", F.coalesce("reached", "least").alias("component_id"))
    return (signed.select("id", "text_key", "n_shingles", "set_id").join(own, "set_id", "left")
            .select("id", "text_key", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def near_duplicate_groups(docs: DataFrame, identity: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """One row per document: identity, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when 100 * |shared shingles| >= ``percent`` (85; 80 or more) * |all shingles of both|, a
    shingle being ``words`` (5) words; ``component_id`` is the smallest identity reachable by links, and ``kept`` marks
    the document that has it.  Documents with equal sets are one class from the start, so copies
    are never compared.  A document without words is linked with nothing.  A null identity never names a group unless
    all of its documents have none.  Repeated rows share their group.
    """
    return _groups(docs, identity, text, **settings).select(F.col("id").alias(identity), "n_shingles", "component_id", "kept")


def without_near_duplicates(docs: DataFrame, identity: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; settings as in ``near_duplicate_groups``.

    Of rows that repeat identity and text, one stays.
    """
    found = _groups(docs, identity, text, **settings).groupBy("id", "text_key").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    special = found.where("not kept or rows > 1").checkpoint()  # all others stay as they are, without a shuffle of their texts
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col(identity).alias("_own"), F.xxhash64(text).alias("_key"))
    same = F.expr("_own <=> id and _key = text_key")
    repeated = keyed.join(sent_if_small(special.where("kept")), same, "left_semi").dropDuplicates(["_own", "_key"])
    return keyed.join(sent_if_small(special), same, "left_anti").unionByName(repeated).select("row.*")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents at a similarity of 0.85, with the one to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
