"""Near-equal loads for owners of weighted items, with few items changing hands.

An owner asks for too much when its load is more than 1.1 times that of another and it could give the other its
lightest item without making it as heavy as itself.  Its ``need`` is the least load that all others must have so that it does not.
Loads are near equal when the highest need is no more than the lowest load, so two numbers tell whether
any pair of owners is out of balance, and no pairs are compared.

Owners trade in rounds, many at once: each bids with those that fall into its slot, and the one with the highest need always meets the
one with the lowest load.  Afterwards items go back to their first owners, as many at once as the balance allows.
Joins are merge joins: broadcasting would send every table through the driver, over and over again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import WIDE4
from starloom.session import remove_own_folder, scratch_path

_BUCKETS = 256


def _need(load: Column, lightest: Column) -> Column:
    """Eleven times the need, which keeps it exact."""
    return F.when(load > 0, F.least(load * 10, (load - lightest) * 11)).otherwise(0).cast(WIDE4)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` as a written table.

    A checkpoint would keep the estimated size of its plan, which joins multiply: after a dozen rounds planning would take minutes.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _loads(held: DataFrame, owners: DataFrame, folder: str) -> DataFrame:
    """Per owner: load, lightest item with its weight, need."""
    sums = held.groupBy(F.col("at").alias("owner")).agg(F.sum("weight").alias("load"), F.min(F.struct("weight", "item")).alias("light"))
    rows = (owners.join(sums.hint("merge"), "owner", "left")
            .select("owner", F.coalesce("load", F.lit(0)).cast(WIDE4).alias("load"), F.col("light.weight").alias("lightest"), F.col("light.item").alias("lightest_item"))
            .withColumn("need", _need(F.col("load"), F.col("lightest"))))
    return _stored(rows, folder)


def _trades(loads: DataFrame, turn: int) -> DataFrame | None:
    """(giver, to, half, lightest, lightest_item) for pairs out of balance, each owner gives and takes once at most; None if all loads are near equal."""
    state = loads.agg(F.max("need").alias("need"), F.min("load").alias("low"), F.max_by("owner", F.struct("need", "owner")).alias("first"),
                      F.min_by("owner", F.struct("load", "owner")).alias("last")).first()
    if state.need is None or state.need <= state.low * 11:
        return None
    asks, spare = F.col("need") > F.lit(state.low * 11), F.col("load") * 11 < F.lit(state.need)
    sides = loads.agg(F.count_if(asks), F.count_if(spare)).first()
    slot = F.when(F.col("owner").isin(state.first, state.last), -1).otherwise(F.pmod(F.xxhash64("owner", F.lit(turn)), F.lit(min(sides))))
    givers = loads.where(asks).select(slot.alias("slot"), F.col("owner").alias("giver"), "load", "need", "lightest", "lightest_item")
    takers = loads.where(spare).select(slot.alias("slot"), F.col("owner").alias("to"), F.col("load").alias("low"))
    met = givers.join(takers.hint("merge"), "slot").where("need > low * 11").withColumn("half", ((F.col("load") - F.col("low")) / 2).cast(WIDE4))
    bids = met.groupBy("giver").agg(F.min_by(F.struct("to", "need", "half", "lightest", "lightest_item"), F.struct("low", "to")).alias("bid"))
    best = bids.groupBy("bid.to").agg(F.max_by(F.struct("giver", "bid"), F.struct("bid.need", "giver")).alias("best"))
    return best.select("best.giver", "best.bid.*").drop("need")


def _given(held: DataFrame, trades: DataFrame) -> DataFrame:
    """(item, to): what each giver hands over: heavy items first, up to half of the difference, or else its lightest item."""
    offered = held.join(trades.hint("merge"), F.col("at") == F.col("giver")).where("weight <= half or item = lightest_item")
    # Running sums, first of buckets and then inside each, as one owner may hold a large part of all items.
    offered = offered.withColumn("bucket", F.struct(-F.floor(F.log2("weight")), F.pmod(F.xxhash64("item"), F.lit(_BUCKETS))))
    sums = offered.groupBy("giver", "bucket").agg(F.sum("weight").alias("sum"))
    before = Window.partitionBy("giver").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("giver", "bucket", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("giver", "bucket").orderBy("item")
    return (offered.join(sums.hint("merge"), ["giver", "bucket"]).withColumn("sum", F.col("before") + F.sum("weight").over(inside))
            .where("sum <= half or (lightest > half and item = lightest_item)").select(F.col("item").alias("gone"), "to"))


def _moved(held: DataFrame, moves: DataFrame) -> DataFrame:
    return (held.join(moves.hint("merge"), F.col("item") == F.col("gone"), "left")
            .select("item", "weight", "own", F.coalesce("to", "at").alias("at")))


def _returns(held: DataFrame, loads: DataFrame) -> DataFrame | None:
    """(gone, to): moved items that can all go back to their first owners at once; None if not even one can."""
    # The three lowest loads and highest needs tell those of all owners but the two that an item passes between.
    lows = loads.orderBy("load", "owner").limit(3).select("owner", "load").collect()
    needs = loads.orderBy(F.desc("need"), "owner").limit(3).select("owner", "need").collect()

    def of_others(rows):
        return F.coalesce(*(F.when(~F.lit(r[0]).isin(F.col("own"), F.col("at")), F.lit(r[1]).cast(WIDE4)) for r in rows), F.lit(None).cast(WIDE4))

    home = loads.select(F.col("owner").alias("own"), F.col("load").alias("home_load"), F.col("lightest").alias("home_lightest"))
    second = held.join(loads.hint("merge"), F.col("at") == F.col("owner")).where("item != lightest_item").groupBy("at").agg(F.min("weight").alias("second"))
    there = loads.select(F.col("owner").alias("at"), "load", "lightest", "lightest_item").join(second.hint("merge"), "at", "left")
    lightest_left = F.when(F.col("item") == F.col("lightest_item"), F.col("second")).otherwise(F.col("lightest"))
    back = (held.where("own != at").join(home.hint("merge"), "own").join(there.hint("merge"), "at")
            .withColumn("left", F.col("load") - F.col("weight")).withColumn("reached", F.col("home_load") + F.col("weight"))
            .withColumn("asks", _need(F.col("reached"), F.least("home_lightest", "weight")))
            .withColumn("high", F.greatest("asks", _need(F.col("left"), lightest_left), of_others(needs)))
            .withColumn("low", (F.least("left", "reached", of_others(lows)) * 11).cast(WIDE4))
            .where("high <= low").select("item", "own", "at", "asks", "left", "high", "low", (F.col("low") - F.col("high")).alias("room")).checkpoint())
    best = back.orderBy(F.desc("room"), "item").first()
    if best is None:
        return None
    # Between the best return's highest need and lowest load lies a level that other returns may not cross either.
    level = F.lit((best.high + best.low) / 2).cast(WIDE4)
    fit = back.where((F.col("item") == F.lit(best.item)) | ((F.col("asks") <= level) & (F.col("left") * 11 >= level)))
    fit = fit.withColumn("best", F.col("item") == F.lit(best.item)).select("item", F.explode(F.array("own", "at")).alias("owner"), "best", "room")
    chosen = fit.groupBy("owner").agg(F.max_by("item", F.struct("best", "room", "item")).alias("gone"))
    chosen = chosen.groupBy("gone").count().where("count = 2")  # the first choice of both owners
    return chosen.join(back.hint("merge"), F.col("gone") == F.col("item")).select("gone", F.col("own").alias("to"))


def balance(items: DataFrame, owners: DataFrame) -> DataFrame:
    """``items`` (item, weight, own) with the owner ``at`` that each is assigned to, out of ``owners`` (owner).

    Weights are positive decimals; items and owners occur once and are not null.  In the result no owner's load is more than 1.1 times another's, unless even its lightest
    item would lift the other to its own load or above; and no item with a new owner could go back alone without breaking that.
    Every trade brings two loads closer together and every return leaves one item fewer moved, so both come to an end.
    """
    spark = items.sparkSession
    folder = scratch_path(spark, "balance")
    try:
        owners = _stored(owners.select("owner"), folder)
        held = _stored(items.select("item", F.col("weight").cast(WIDE4).alias("weight"), "own", F.col("own").alias("at")), folder)
        loads, turn = _loads(held, owners, folder), 0
        while (trades := _trades(loads, turn)) is not None:
            held = _stored(_moved(held, _given(held, trades)), folder)
            loads, turn = _loads(held, owners, folder), turn + 1
        while (moves := _returns(held, loads)) is not None:
            held = _stored(_moved(held, moves), folder)
            loads = _loads(held, owners, folder)
        return held.checkpoint()
    finally:
        remove_own_folder(spark, folder)
