"""Mixing document sources to target weights by Pareto order sampling.

Each document has an expected number of copies of its own: in proportion to a preference, and scaled so that the
source's expected words meet its target.  The whole copies are certain; one more follows with
the remaining probability p.  Each document draws random odds u / (1 - u), divided by its
inclusion odds p / (1 - p); in the order of this rank, documents are taken while they fit into the
source's words, and one more document closes the gap that is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.joins import sent_if_small
from starloom.session import shared_dir

_BINS = 1 << 16
#: Preferences are rounded to this many steps for each doubling, so that sums for each step are enough to scale them.
_STEPS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Per source its summed size and target: source, source_size, target.

    Sources in code point order, null last, have ``weights`` in turn and share the sum of all sizes.
    No target exceeds ``most_copies`` times the source; what is cut goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.array(*map(F.lit, map(float, weights)))
    sources = (sources.withColumn("weight", F.element_at(given, (place % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * float(most_copies)).withColumn("full_at", F.col("most") / F.col("weight")))
    # One level per unit of weight; the sources that are full before it stay at their most.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - F.coalesce(full, F.lit(0.0))) / left
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target")))


def expected_copies(sizes: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """Per source and step of preference the expected copies of a document: source, source_size, target, step, times.

    ``times`` is in proportion to the preference 2 ** (step / 4), but ``most_copies`` at most, and the expected words of a source sum to its target.
    """
    steps = sizes.groupBy("source", "step").agg(F.sum("size").alias("words")).withColumnRenamed("source", "of")
    steps = steps.join(sent_if_small(targets), F.expr("of <=> source")).withColumn("preference", F.pow(F.lit(2.0), F.col("step") / _STEPS))
    # The highest preferences reach the most copies first; the first scale that asks no more of the next step is the right one.
    order = Window.partitionBy("source").orderBy(F.desc("step"))
    full = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most_copies
    left = F.sum(F.col("words") * F.col("preference")).over(order.rowsBetween(0, Window.unboundedFollowing))
    scale = F.when(left > 0, (F.col("target") - full) / left)
    fits = F.col("scale") * F.col("preference") <= most_copies
    return (steps.withColumn("scale", scale).withColumn("scale", F.max(F.when(fits, F.col("scale"))).over(Window.partitionBy("source")))
            .withColumn("times", F.when(F.col("source_size") == 0, 0.0).otherwise(
                F.coalesce(F.least(F.col("scale") * F.col("preference"), F.lit(float(most_copies))), F.lit(float(most_copies)))))
            .select("source", "source_size", "target", "step", "words", "times"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 0,
                identity: str = "doc_id", text: str = "text", source: str = "source", preference: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target, copies, taken, expected.

    ``size`` counts the words of a text (null: 0) and ``taken`` is copies times size.  Each source's taken words
    come near its target: one document of about the right size closes the last gap.  Within a source, the ``expected`` copies of a document are in proportion to
    the column ``preference``, rounded to a quarter of a doubling (null, zero, negative or not a number: 1); without one, to the
    square root of its size, as long texts are rare and hold more context.  Draws depend on ``seed``, identity and text alone, so
    reruns agree, and rows equal in both are taken together.  A null source is a source of its own.
    Documents without words get the certain copies and, by their rank, the extra one.  A ``mix`` column that docs has is replaced.
    """
    shared_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(identity), F.col(text)), 11) + 0.5) * 2.0**-53
    given = F.col(preference).cast("double") if preference else None
    liked = F.sqrt(F.greatest(size, F.lit(1))) if given is None else F.when((given > 0) & ~F.isnan(given), given).otherwise(1.0)
    step = F.greatest(F.lit(-400), F.least(F.lit(400), F.round(F.log2(liked) * _STEPS))).cast("int")
    # The columns of docs stay in a struct, so that none can clash with a name used here.
    drawn = docs.select(F.struct(*(c for c in docs.columns if c != "mix")).alias("row"), F.col(source).alias("own"),
                        size.alias("size"), draw.alias("draw"), step.alias("own_step"))
    sizes = drawn.select(F.col("own").alias("source"), "size", "draw", F.col("own_step").alias("step")).checkpoint()

    targets = source_targets(sizes, weights, most_copies).checkpoint()
    certain = F.floor("times")
    rates = (expected_copies(sizes, targets, most_copies).withColumn("certain", certain).withColumn("chance", F.col("times") - certain)
             .withColumn("wanted", F.col("target") - F.sum(F.col("certain") * F.col("words")).over(Window.partitionBy("source"))).checkpoint())
    rank = F.col("draw") / (1 - F.col("draw")) / (F.col("chance") / (1 - F.col("chance")))

    # The rank at which the wanted words are reached: first its bin, from the sums of all bins, then the exact document.
    ranked = (sizes.select(F.col("source").alias("of"), F.col("step").alias("s"), "size", "draw").join(sent_if_small(rates), F.expr("of <=> source and s = step"))
              .where("chance > 0").select("source", "wanted", "size", rank.alias("rank"))
              .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * _BINS)))
    so_far = Window.partitionBy("source").orderBy("bin")
    sums = (ranked.groupBy("source", "wanted", "bin").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
            .where("before <= wanted and wanted <= before + words")
            .groupBy("source").agg(F.min(F.struct("bin", "before")).alias("at"))
            .select(F.col("source").alias("of"), "at.*").checkpoint())
    in_bin = ranked.withColumnRenamed("bin", "b").join(sent_if_small(sums), F.expr("source <=> of and b = bin"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    fits = F.col("reached") <= F.col("wanted")
    cuts = (in_bin.withColumn("reached", reached).groupBy("source")
            .agg(F.coalesce(F.max(F.when(fits, F.col("rank"))), F.min("rank") * (1 - 1e-12)).alias("cut"),
                 (F.first("wanted") - F.coalesce(F.max(F.when(fits, F.col("reached"))), F.first("before"))).alias("gap"))
            .withColumnRenamed("source", "of").checkpoint())
    # Of the documents not taken, the one whose size is nearest to the gap closes it.
    closing = (ranked.join(sent_if_small(cuts), F.expr("source <=> of and rank > cut"))
               .groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "rank")).alias("next"),
                                      F.first("gap").alias("gap"))
               .where("next.off < gap").select(F.col("source").alias("closes"), F.col("next.rank").alias("closing")))
    plan = (rates.join(cuts, F.expr("source <=> of"), "left").join(closing, F.expr("source <=> closes"), "left")
            .select(F.col("source").alias("of"), "step", "source_size", "target", "times", "certain", "chance",
                    F.coalesce("cut", F.lit(-1.0)).alias("cut"), F.coalesce("closing", F.lit(-1.0)).alias("closing"))
            .checkpoint())
    own = F.when(F.col("chance") > 0, (rank <= F.col("cut")) | (rank == F.col("closing")))
    return (drawn.join(sent_if_small(plan), F.expr("own <=> of and own_step = step"), "left")
            .withColumn("copies", F.col("certain") + F.when(own, 1).otherwise(0))
            .select("row.*", F.struct("size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
                                      F.col("times").alias("expected")).alias("mix")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")
