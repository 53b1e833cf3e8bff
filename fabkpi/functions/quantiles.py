"""Exact and approximate percentiles per group, without one-task groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a scenario with billions of
orders. ``exact_percentiles`` instead makes two passes, whatever a group's size:

1. per group, the count and a quantile sketch (``percentile_approx``) give a
   narrow value window around each wanted rank; the window is wider than the
   sketch's rank error (n / accuracy) on both sides;
2. values inside a window are counted per distinct value; those below it
   become one row that keeps their count and largest value, those above it
   one that keeps their count and smallest. A running sum over (group,
   probability) turns the counts into rank ranges, and the two neighbouring
   ranks are interpolated. The edge rows matter in small groups, where a
   wanted rank may lie one beside the window.

A group sorts about 2 * margin * n values per probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    count_name: str | None = None,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Per group of ``keys``: linearly interpolated percentiles of ``value``.

    The percentile p is the value at 0-based rank p * (n - 1) of the sorted
    non-NULL values, interpolating between neighbours. Groups are compared
    null-safely, so a NULL key is a group of its own. Returns ``keys``, the
    optional count column and one column per entry of ``probs``.
    """
    names = list(probs)
    margin = 4.0 / accuracy
    g = [f"_g{i}" for i in range(len(keys))]
    gs = [f"{c}s" for c in g]
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(g, gs)]
    v = df.where(F.col(value).isNotNull()).select(
        *[F.col(k).alias(c) for k, c in zip(keys, g)], F.col(value).cast("double").alias("_v")
    )
    edges = [max(0.0, probs[n] - margin) for n in names] + [min(1.0, probs[n] + margin) for n in names]
    stats = v.groupBy(*g).agg(F.count("*").alias("_n"), F.percentile_approx("_v", edges, accuracy).alias("_edges"))
    windows = [
        F.struct(
            F.lit(i).alias("i"),
            F.col("_edges")[i].alias("lo"),
            F.col("_edges")[len(names) + i].alias("hi"),
            (F.lit(probs[name]) * (F.col("_n") - 1)).alias("pos"),
        )
        for i, name in enumerate(names)
    ]
    stats = stats.select(
        *[F.col(a).alias(b) for a, b in zip(g, gs)], "_n", F.explode(F.array(*windows)).alias("_w")
    ).select(*gs, "_n", "_w.i", "_w.lo", "_w.hi", "_w.pos")
    side = F.when(F.col("_v") < F.col("lo"), -1).when(F.col("_v") > F.col("hi"), 1).otherwise(0)
    counted = (
        v.join(stats, same)
        .select(*g, "i", "pos", "_v", side.alias("_side"))
        .groupBy(*g, "i", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_b"))
        .agg(F.count("*").alias("_c"), F.first("pos").alias("pos"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    )
    w = Window.partitionBy(*g, "i").orderBy("_side", "_b").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_end", F.sum("_c").over(w) - 1).withColumn("_start", F.col("_end") - F.col("_c") + 1)
    # Of the values below the window only the last rank can be wanted, of those above it only the first.
    reached = F.when(F.col("_side") > 0, F.col("_min")).otherwise(F.col("_max"))

    def at(rank):
        return F.max(F.when((F.col("_start") <= rank) & (F.col("_end") >= rank), reached))

    per_prob = (
        ranked.groupBy(*g, "i")
        .agg(F.first("pos").alias("pos"), at(F.floor("pos")).alias("_lo_v"), at(F.ceil("pos")).alias("_hi_v"))
        .withColumn("_p", F.col("_lo_v") + (F.col("pos") - F.floor("pos")) * (F.col("_hi_v") - F.col("_lo_v")))
    )
    out = per_prob.groupBy(*g).agg(
        *[F.max(F.when(F.col("i") == i, F.col("_p"))).alias(name) for i, name in enumerate(names)]
    )
    if count_name:
        counts = stats.where(F.col("i") == 0).select(*gs, F.col("_n").alias(count_name))
        out = counts.join(out, same, "left").drop(*g).select(*gs, count_name, *names)
        return out.select(*[F.col(b).alias(k) for b, k in zip(gs, keys)], count_name, *names)
    return out.select(*[F.col(a).alias(k) for a, k in zip(g, keys)], *names)


def approx_nearest_rank(
    df: DataFrame, keys: list[str], value: str, probs: dict[str, float], accuracy: int = ACCURACY
) -> DataFrame:
    """Observed values whose rank is within n / accuracy of the nearest rank ceil(p n).

    One pass with a mergeable sketch; fit for very large groups where an
    exact answer is not needed.
    """
    names = list(probs)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("num_orders"),
        F.percentile_approx(F.col(value).cast("double"), [probs[n] for n in names], accuracy).alias("_q"),
    )
    return agg.select(*keys, "num_orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
