"""Personal data in texts, and the words around it that give it away.

Protected entities are e-mail addresses, IP addresses, card numbers and phone numbers, found by their form.  A word that
stands near an entity may reveal it even after the entity is masked.  How much it reveals is estimated from the whole
corpus: the pointwise mutual information of word and entity, as a share of all the information in the entity
(its negative log probability).  A word that tells most of it is generalised, one that tells nearly all is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.joins import sent_if_small
from starloom.llm.words import NOT_ALPHANUMERIC, mix, pieces, ranges, scan
from starloom.session import scratch_path

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of an entity that are its context.
WINDOW = 10
#: Share of an entity's information from which a word is generalised, and from which it is removed.
GENERALISED, REMOVED = 0.9, 0.98
#: Different passages (by the words next to it) in which a word has to stand near the entity, so that copies of one passage prove nothing.
LEAST_PASSAGES = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        low = found.end() if found else at + 1
        at = text.find("@", low)


def entities(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all protected entities in code points, in order; kinds are places in ``KINDS``.

    Kinds are looked for independently, so they may overlap.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m.group())) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _structs(rows: int, counts: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """One list of structs for each row."""
    offsets = np.zeros(rows + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], names=list(fields)))


def _contexts(texts: pa.Array, spans: list[list[tuple[int, int, int]]], names: list[np.ndarray], window: int) -> Iterator[dict[str, np.ndarray]]:
    """Per text the words near its entities: word, entity, words next to it, and place in code points."""
    words = scan(texts, NOT_ALPHANUMERIC)
    letters = np.cumsum(np.concatenate([[0], (words.data & 0xC0) != 0x80]), dtype=np.int64)
    sizes = np.cumsum(np.concatenate([[0], pc.binary_length(texts).to_numpy(zero_copy_only=False)]))
    for k, own in enumerate(spans):
        mine = slice(words.first[k], words.first[k + 1])
        start, end = (letters[x[mine]] - letters[sizes[k]] for x in (words.starts, words.ends))
        hashes = words.hashes[mine]
        edged = np.concatenate([[0], hashes, [0]]).astype(np.uint64)
        around = mix(edged[:-2] * np.uint64(3) + mix(edged[2:].copy()))
        low, high = (np.array(x, dtype=np.int64) for x in ([s[0] for s in own], [s[2] for s in own]))
        covered = np.concatenate([[0], np.maximum.accumulate(high)])[np.searchsorted(low, start, "right")] > start
        free = np.flatnonzero(~covered)
        before = np.searchsorted(start[free], low)
        after = np.searchsorted(start[free], high)
        first, last = np.maximum(before - window, 0), np.minimum(after + window, len(free))
        near = free[ranges(first, last - first)]
        yield {"term": hashes[near].view(np.int64), "entity": np.repeat(names[k], last - first), "around": around[near].view(np.int64),
               "start": start[near].astype(np.int32), "end": end[near].astype(np.int32)}


def _find(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, texts in pieces(batch.column(0)):
                n = len(texts)
                hits = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "@|[0-9]"), False).to_numpy(zero_copy_only=False))
                found = {int(k): own for k in hits if (own := entities(texts[k].as_py()))}
                plain = [texts[k].as_py() for k in found]
                names = [np.array([int.from_bytes(blake2b(text[s:e].lower().encode(), digest_size=8).digest(), "little", signed=True) for s, _, e in own], np.int64)
                         for text, own in zip(plain, found.values())]
                contexts = list(_contexts(pa.array(plain, pa.string()), list(found.values()), names, window)) if found else []
                counts, near = np.zeros(n, np.int64), np.zeros(n, np.int64)
                rows = list(found)
                counts[rows] = [len(own) for own in found.values()]
                near[rows] = [len(c["term"]) for c in contexts]
                flat = np.array([s for own in found.values() for s in own], dtype=np.int32).reshape(-1, 3)
                fields = {"term": np.int64, "entity": np.int64, "around": np.int64, "start": np.int32, "end": np.int32}
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, n) for c in batch.columns[1:]), pa.array(np.arange(key, key + n)),
                     _structs(n, counts, start=flat[:, 0], kind=flat[:, 1], end=flat[:, 2], entity=np.concatenate([*names, np.zeros(0, np.int64)])),
                     _structs(n, near, **{f: np.concatenate([*(c[f] for c in contexts), np.zeros(0, kind)]) for f, kind in fields.items()})],
                    names=[*batch.schema.names[1:], "row", "found", "near"])
                key += n
    return run


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a slice each word occurs."""
    for batch in batches:
        for _, texts in pieces(batch.column(0)):
            words = scan(texts, NOT_ALPHANUMERIC)
            once = [np.unique(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
            terms, counts = np.unique(np.concatenate(once), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts, pa.int64())], names=["term", "documents"])


def disclosing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """(term, entity, share): words near an entity that tell at least ``GENERALISED`` of its information.

    ``found`` has the entities and the words near them, ``texts`` one column with all texts.  Probabilities are shares of documents.
    """
    near = found.select("row", F.explode("near").alias("n")).select("row", "n.term", "n.entity", "n.around")
    pairs = (near.groupBy("term", "entity").agg(F.countDistinct("around").alias("passages"), F.countDistinct("row").alias("together"))
             .where(F.col("passages") >= LEAST_PASSAGES))
    path = scratch_path(found.sparkSession, "pairs")
    pairs.write.parquet(path)
    pairs = found.sparkSession.read.parquet(path)
    holders = found.select("row", F.explode("found.entity").alias("entity")).distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("holders"))
    documents = (texts.mapInArrow(_count_documents, "term long, documents long")
                 .join(sent_if_small(pairs.select("term").distinct()), "term").groupBy("term").agg(F.sum("documents").alias("documents")))
    total = F.lit(found.count()).cast("double")
    told = F.log(total * F.col("together") / F.col("documents") / F.col("holders")) / F.log(total / F.col("holders"))
    return (pairs.join(documents, "term").join(holders, "entity").where(F.col("holders") < total)
            .select("term", "entity", told.alias("share")).where(F.col("share") >= GENERALISED))


def private_spans(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", window: int = WINDOW) -> DataFrame:
    """The columns ``keep`` and ``spans``, an array of (start, kind, end, share) in order, for every row of docs.

    Positions count code points, ends are exclusive.  ``kind`` is a place in ``KINDS``: entities have a null share, words that
    reveal an entity near them have the share of its information that they tell.  Null and empty texts have no spans.
    Repeated rows are judged each for itself, and count as documents.  Found entities are stored in the shared folder, with ``keep``.
    """
    spark = docs.sparkSession
    own = {f"keep_{k}": docs[c] for k, c in enumerate(keep)}
    source = docs.select(docs[text].alias("text"), *(c.alias(name) for name, c in own.items()))
    kept = "".join(f"{name} {source.schema[name].dataType.simpleString()}, " for name in own)
    path = scratch_path(spark, "entities")
    source.mapInArrow(_find(window), f"{kept}row long, found array<struct<start int, kind int, end int, entity long>>, "
                      "near array<struct<term long, entity long, around long, start int, end int>>").write.parquet(path)
    found = spark.read.parquet(path)
    telling = disclosing_terms(found, source.select("text"))
    terms = (found.select("row", F.explode("near").alias("n")).select("row", "n.term", "n.entity", "n.start", "n.end")
             .join(telling, ["term", "entity"]).groupBy("row", "start", "end").agg(F.max("share").alias("share"))
             .groupBy("row").agg(F.collect_list(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", "share")).alias("terms")))
    entity = F.transform("found", lambda s: F.struct(s["start"], s["kind"], s["end"], F.lit(None).cast("double").alias("share")))
    spans = F.array_sort(F.concat(entity, F.coalesce("terms", F.array().cast("array<struct<start int, kind int, end int, share double>>"))))
    return found.join(terms, "row", "left").select(*(F.col(name).alias(c) for name, c in zip(own, keep)), spans.alias("spans"))


def _masked(text: str, spans: Sequence) -> str:
    out, at = [], 0
    for start, kind, end, share in spans:
        if start < at:  # inside a span that is masked already
            start = min(at, end)
            if end <= at:
                continue
        word = text[start:end]
        if kind < KINDS.index("term"):
            general = f"[{KINDS[kind]}]"
        elif share >= REMOVED:
            general = ""
        else:
            general = "[number]" if word.isdigit() else "[name]" if word[:1].isupper() else "[word]"
        out += text[at:start], general
        at = end
    return "".join(out) + text[at:]


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with entities masked as ``[email]`` and so on, and revealing words generalised or removed.

    Null and clean texts stay as they are.
    """
    numbered = docs.toDF(*map(str, range(len(docs.columns))))  # names that cannot clash with ``spans``
    names, at = numbered.columns, docs.columns.index(text)
    found = private_spans(numbered, names, str(at))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, spans = batch.columns
            columns[at] = pa.array([_masked(t, [tuple(s.values()) for s in own]) if own else t
                                    for t, own in zip(columns[at].to_pylist(), spans.to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return found.mapInArrow(run, numbered.schema).toDF(*docs.columns)


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: how much of each kind, a hash of its places, and all spans with the words that reveal it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: kinds[s["kind"]] == kind)).cast("long").alias(f"n_{kind}")

    entity = F.filter("spans", lambda s: s["share"].isNull())
    return private_spans(docs).select("doc_id", *map(number, KINDS[:-1]), F.sha2(listed(entity), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
