"""Mixing sources to target weights by capped water-filling, in DataFrame functions only.

Sources in code-point order, null last, take the given weights in turn and share a multiple of
all words. No source may exceed ``max_epochs`` times its own words: what lies above is shared
again by weight among the others until none is above. A source whose target is, say, 1.3 times
its words gives every document once and a seeded choice of documents a second time. The choice
is made apart for long and short documents, the longest first, each class making up for what
the classes before it missed, so that the words taken come close to the target.

Null and empty texts have no words and follow their source's rate. Rows that are equal in
``doc_id`` and ``text`` share their fate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
#: Seeded choices are made among so many equal slices of a source's documents of like length.
SLICES = 1024
#: Up to so many rows (of about 60 bytes) the sampling plan is broadcast; beyond, it is joined by shuffle.
BROADCAST_ROWS = 200_000


def word_count(text: Column) -> Column:
    """Words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row (``source``, ``source_size``) for each source.

    With sources ordered by how soon they reach their caps, the level at which a source would
    stop if all before it are capped rises up to the true water level and falls after it.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = sizes.select(
        "*",
        F.element_at(F.array(*[F.lit(float(weight)) for weight in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("cap"),
        (F.sum("source_size").over(everything) * float(share)).alias("total"),
    )
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    capped = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighted.withColumn("level", (F.col("total") - capped) / open_weight)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def _plan(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """For each source and length class: the target, whole repetitions and the last slice that is taken once more."""
    slices = sized.groupBy("source", "length_class", "slice").agg(F.sum("size").alias("size"))
    classes = slices.groupBy("source", "length_class").agg(F.sum("size").alias("size"), F.sort_array(F.collect_list(F.struct("slice", "size"))).alias("slices"))
    sources = classes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sort_array(F.collect_list(F.struct("length_class", "size", "slices")), asc=False).alias("classes"))
    targeted = targets(sources.select("source", "source_size"), weights, share, max_epochs)
    planned = sources.drop("source_size").withColumnRenamed("source", "own").join(targeted, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    planned = planned.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
    # Slices of a class are taken in order as long as the middle of the next one lies below the class's part.
    return planned.selectExpr(
        "source",
        "source_size",
        "target",
        "whole",
        """inline(aggregate(classes,
             named_struct('missing', target - whole * source_size, 'left', source_size, 'cuts', cast(array() as array<struct<length_class: int, cut: int>>)),
             (state, class) -> transform(array(aggregate(class.slices,
                 named_struct('taken', 0L, 'cut', -1, 'open', true),
                 (at, next) -> if(at.open and at.taken + next.size / 2D < coalesce(try_divide(state.missing * class.size, state.left), 0),
                                  named_struct('taken', at.taken + next.size, 'cut', next.slice, 'open', true),
                                  named_struct('taken', at.taken, 'cut', at.cut, 'open', false)))),
               found -> named_struct('missing', state.missing - found.taken, 'left', state.left - class.size,
                                     'cuts', array_append(state.cuts, named_struct('length_class', class.length_class, 'cut', found.cut))))[0],
             state -> state.cuts))""",
    )


def mixed(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """One row for each document: ``document`` (all of its columns), ``size``, ``source_size``, ``target`` and ``copies``."""
    sized = documents.select(F.struct("*").alias("document"), F.col("source"), word_count(F.col("text")).alias("size"), F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(SLICES)).cast("int").alias("slice"))
    sized = sized.withColumn("length_class", F.floor(F.log2(F.col("size") + 1)).cast("int"))
    plan = checkpointed(_plan(sized.drop("document"), weights, share, max_epochs))
    plan = plan.withColumnsRenamed({"source": "plan_source", "length_class": "plan_class"})
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("length_class") == F.col("plan_class")))
    return joined.select("document", "size", "source_size", "target", (F.col("whole") + (F.col("slice") <= F.col("cut")).cast("long")).alias("copies"))


def repeated(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    return mixed(documents, **options).select("document", F.explode(F.expr("array_repeat(0, cast(copies as int))"))).select("document.*")
