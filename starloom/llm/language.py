"""Language identification in two steps: first the language family, then the language within it.

Both steps are one-versus-one linear support vector machines over the frequencies of hashed
byte trigrams.  A machine is linear in these frequencies, so a text of any length is scored by
averaging one weight per position.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import pieces

UNDETERMINED = "und"
#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}
_BITS = 12
_CODE = np.full(256, 0x20, dtype=np.uint32)
_CODE[97:123] = np.arange(97, 123)
_CODE[128:] = np.arange(128, 256)
_SCORE_SLOPE = 3.0


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed byte trigram at each position of all texts, and where each text starts.

    Texts stand between spaces, so that no trigram crosses two of them; what is not a letter counts as a space.
    """
    before, after, nothing = (pa.scalar(x, pa.large_string()) for x in ("  ", " ", ""))
    joined = pc.binary_join_element_wise(before, pc.fill_null(texts, "").cast(pa.large_string()), after, nothing)
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[joined.offset:joined.offset + len(joined) + 1]
    codes = _CODE[np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]]]
    hashed = codes * np.uint32(0x9E3779B1)
    hashed[:-1] += codes[1:] * np.uint32(0x85EBCA77)
    hashed[:-2] += codes[2:] * np.uint32(0xC2B2AE3D)
    hashed ^= hashed >> np.uint32(15)
    return (hashed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - _BITS), bounds - bounds[0]


def _frequencies(texts: pa.Array) -> pa.Array:
    """Per text the frequencies of all hashed trigrams, as 32-bit floats."""
    rows = []
    for _, part in pieces(texts):
        codes, bounds = _trigrams(part)
        rows += [(np.bincount(codes[a:b], minlength=1 << _BITS) / (b - a)).astype(np.float32).tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.array(rows, pa.binary())


def _machine(positive: np.ndarray, negative: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights, the last one the bias, of a linear support vector machine with squared hinge loss (dual coordinate descent)."""
    rows = np.concatenate([positive, negative]).astype(np.float64)
    scale = 1 / max(np.linalg.norm(rows, axis=1).mean(), 1e-12)
    rows = np.concatenate([rows * scale, np.ones((len(rows), 1))], axis=1)
    label = np.concatenate([np.ones(len(positive)), -np.ones(len(negative))])
    square = (rows * rows).sum(axis=1) + 0.5 / cost
    alpha, weights = np.zeros(len(rows)), np.zeros(rows.shape[1])
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for k in order.permutation(len(rows)):
            slope = label[k] * (rows[k] @ weights) - 1 + alpha[k] * 0.5 / cost
            new = max(alpha[k] - slope / square[k], 0.0)
            weights += (new - alpha[k]) * label[k] * rows[k]
            alpha[k] = new
    weights[:-1] *= scale
    return weights


@dataclass
class LanguageModel:
    """Families with their languages, and a machine for each pair of families and of languages in a family."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray]

    def _choose(self, classes: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text the class that wins its pairs most clearly, and how clearly on average (0 to 1)."""
        if len(classes) == 1:
            return np.zeros(n, dtype=np.int64), np.ones(n)
        won = np.zeros((len(classes), n))
        for a, b in combinations(range(len(classes)), 2):
            chance = 1 / (1 + np.exp(-_SCORE_SLOPE * np.clip(margins[classes[a], classes[b]], -20, 20)))
            won[a] += chance
            won[b] += 1 - chance
        best = won.argmax(axis=0)
        return best, won[best, np.arange(n)] / (len(classes) - 1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Languages and scores of texts given in lower case."""
        codes, bounds = _trigrams(texts)
        n, length = len(texts), np.diff(bounds)
        margins = {pair: np.add.reduceat(w[:-1].astype(np.float32)[codes], bounds[:-1], dtype=np.float64) / length + w[-1] for pair, w in self.machines.items()}
        names = list(self.families)
        family, sure = self._choose(names, margins, n)
        language, score = np.empty(n, dtype=object), np.zeros(n)
        for k, name in enumerate(names):
            own = family == k
            within, clear = self._choose(self.families[name], margins, n)
            language[own] = np.array(self.families[name], dtype=object)[within[own]]
            score[own] = (sure * clear)[own]
        return language, score


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 400) -> LanguageModel | None:
    """Learn from about ``rows_per_language`` different whole texts of each language, chosen by hash; null if no row has text and label.

    The sample bounds what the driver holds: 16 KB a row.  Rows whose text or language is null or whose text has no letter are left out.
    """
    usable = labelled.select(F.lower(F.col(text)).alias("text"), F.col(lang).alias("lang")).where("lang is not null").where(has_letter(F.col("text")))
    texts = labelled.groupBy(F.col(lang).alias("lang")).agg(F.approx_count_distinct(F.xxhash64(text)).alias("texts")).where("lang is not null")
    counts = {r["lang"]: max(r["texts"], 1) for r in texts.collect()}
    if not counts:
        return None
    most = F.create_map(*(F.lit(x) for k, v in counts.items() for x in (k, min(1.0, rows_per_language / v))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    features = F.arrow_udf(_frequencies, "binary")
    rows = usable.where(draw < most[F.col("lang")]).dropDuplicates(["lang", "text"]).select("lang", features("text").alias("f")).collect()
    by: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], bytes(r["f"]))):
        by.setdefault(r["lang"], []).append(np.frombuffer(r["f"], dtype=np.float32))
    if not by:
        return None
    family_of = {language: family for family, languages in FAMILIES.items() for language in languages}
    families: dict[str, list[str]] = {}
    for language in by:
        families.setdefault("family " + family_of.get(language, language), []).append(language)
    samples = {k: np.array(v) for k, v in by.items()}
    samples |= {name: np.concatenate([samples[x] for x in languages]) for name, languages in families.items()}
    pairs = [*combinations(families, 2), *(p for languages in families.values() for p in combinations(languages, 2))]
    return LanguageModel(families, {(a, b): _machine(samples[a], samples[b]) for a, b in pairs})


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; a null text has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _predictor(model: LanguageModel) -> Callable[[pa.Array], pa.Array]:
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(part) for _, part in pieces(texts)]
        language = pa.array([x for f in found for x in f[0]], pa.string())
        score = pa.array(np.concatenate([f[1] for f in found]) if found else [], pa.float64())
        return pa.StructArray.from_arrays([language, score], names=["lang", "score"])
    return predict


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language``: lang and score (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is every text without a model.
    Equal texts get equal results.  A ``language`` column that docs has is replaced.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("language", nothing)
    predict = F.arrow_udf(_predictor(model), "lang string, score double")
    return docs.withColumn("language", F.when(has_letter(F.col(text)), predict(F.lower(F.col(text)))).otherwise(nothing))


def held_out(identity: Column, parts: int) -> Column:
    """Whether a document is kept from training: crc32 of its id as text leaves 1 when divided by ``parts``."""
    return F.coalesce(F.crc32(identity.cast("string").cast("binary")) % parts == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id"), 3))
    model = train(docs.where("not held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
