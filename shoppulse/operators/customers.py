"""What customers are worth, from their orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.time import wall_time_epoch_us
from shoppulse.operators.orders import SUM_TYPE

#: Ranges that all values of one measure are cut into, so that no task has to rank them all.
RANGES = 200


def customer_totals(orders: DataFrame) -> DataFrame:
    """(user_id, last_order, orders, gmv) of every signed-in customer; a message published again counts again."""
    known = orders.where(F.col("user_id") != "")
    return known.groupBy("user_id").agg(
        F.max("create_time").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(SUM_TYPE).alias("gmv")
    )


def _measures() -> dict[str, Column]:
    last = wall_time_epoch_us(F.col("last_order"), 0)
    return {"recency": last.cast(SUM_TYPE), "frequency": F.col("orders").cast(SUM_TYPE), "monetary": F.col("gmv")}


def _lowest_of_each_score(customers: DataFrame, top: int) -> DataFrame:
    """One row: for each measure, the lowest value of each score that is given.

    Equal values are counted first. Approximate quantiles of the distinct values only decide which of
    them are ranked together; the ranks are exact.
    """
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in _measures().items())))
    counts = customers.select(each.alias("m")).groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
    steps = [step / RANGES for step in range(1, RANGES)]
    cuts = counts.groupBy("measure").agg(F.percentile_approx("value", steps).alias("cuts"))  # one row for each measure
    ranged = counts.join(F.broadcast(cuts), "measure").withColumn("range", F.size(F.filter("cuts", lambda cut: cut <= F.col("value")))).drop("cuts")

    below = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("measure")
    ranges = ranged.groupBy("measure", "range").agg(F.sum("n").alias("in_range")).select(
        "measure", "range", F.coalesce(F.sum("in_range").over(below), F.lit(0)).alias("before"), F.sum("in_range").over(whole).alias("all")
    )
    within = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("before") + F.coalesce("within", F.lit(0))
    ranked = ranged.withColumn("within", F.sum("n").over(within)).join(F.broadcast(ranges), ["measure", "range"])
    scored = ranked.select("measure", "value", (1 + F.floor(top * smaller / F.col("all"))).cast("int").alias("score"))
    lowest = scored.groupBy("measure", "score").agg(F.min("value").alias("value"))

    def of(name: str) -> Column:
        return F.collect_list(F.when(F.col("measure") == name, F.struct("value", "score"))).alias(name)

    return lowest.agg(F.struct(*map(of, _measures())).alias("lowest"))


def value_scores(customers: DataFrame, top: int = 5) -> DataFrame:
    """``customers`` (see ``customer_totals``) with ``recency``, ``frequency`` and ``monetary`` from 1 to ``top``.

    A score is 1 plus the whole part of ``top`` times the share of customers whose value is smaller, so
    equal values get equal scores. ``customers`` is read twice; store it first.
    """
    marked = customers.select("*", _lowest_of_each_score(customers, top).scalar().alias("_lowest"))

    def score(name: str, value: Column) -> Column:
        reached = F.filter(F.col("_lowest")[name], lambda step: step["value"] <= value)
        return F.array_max(F.transform(reached, lambda step: step["score"])).alias(name)

    return marked.select(*customers.columns, *(score(name, value) for name, value in _measures().items()))
