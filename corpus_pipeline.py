"""From raw documents to packed training sequences, in stages that are each written before the next one starts.

``run(spark, folder)`` returns the packed sequences.
Each stage is a function (spark, docs, folder of the source tables) -> DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, mixing, near_duplicates, packing
from starloom.session import scratch_path


def _set_aside(docs: DataFrame, name: str, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage(docs)``, where a column of docs called ``name`` has another name meanwhile, as the stage uses this one itself."""
    own = next((c for c in docs.columns if c.lower() == name), None)
    if own is None:
        return stage(docs)
    other = name
    while other in {c.lower() for c in docs.columns}:
        other += "_"
    return stage(docs.withColumnRenamed(own, other)).withColumnRenamed(other, own)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go.

    A text in a language that no label teaches counts as the nearest one taught, and stays.  Without
    any label there is nothing to tell languages by, and every document with a letter stays.
    """
    model = language.train(docs)
    if model is None:
        return docs.where(language.has_letter(F.col("text")))

    def known(rows: DataFrame) -> DataFrame:
        return language.identify(rows, model).where(F.col("language.lang") != language.UNDETERMINED).select(*rows.columns)

    return _set_aside(docs, "language", known)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: a similarity of 0.8 or more over runs of five words."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    def repeated(rows: DataFrame) -> DataFrame:
        mixed = mixing.mix_sources(rows)
        return mixed.withColumn("mix", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int")))).select(*rows.columns)

    return _set_aside(docs, "mix", repeated)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of at most 4096 tokens, in buckets of equal length."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
