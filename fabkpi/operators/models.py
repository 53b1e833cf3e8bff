"""Learned models of step yield and order lead time, judged on a later holdout period.

Each model starts from a physical estimate of the label (the step yield the
order's target implies; the order's ideal route time), learns a per-scenario
offset, and may add a gradient-boosted correction (Spark ML, distributed)
trained over all scenarios with the scenario as a categorical feature. Each
scenario's last 30% of its time range is held out; the models report the
holdout mean absolute error beside a constant baseline fitted on the
training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabkpi.functions.quantiles import exact_percentiles
from fabkpi.operators.flow import expected_step_yield, wip_timeline
from fabkpi.plans import views as V
from fabkpi.session import written_once
from fabkpi.sources.tables import SCENARIO, Warehouse

HOLDOUT_SHARE = 0.3
VALID_SHARE = 0.2
MIN_ROWS = 20
# How far a prediction may move from the constant baseline towards the model.
WEIGHTS = (0.25, 0.5, 0.75, 1.0)


def _split(df: DataFrame, time_col: str) -> DataFrame:
    """Mark rows in the last 30% of each scenario's range of ``time_col`` as holdout.

    The last 20% of the remaining training window is also marked as the
    validation slice used to choose between model variants. Rows without a
    time belong to the training rows.
    """
    rng = df.groupBy(SCENARIO).agg(F.min(time_col).alias("_t0"), F.max(time_col).alias("_t1"))
    span = F.col("_t1") - F.col("_t0")
    cut = F.col("_t0") + F.lit(1 - HOLDOUT_SHARE) * span
    valid_cut = F.col("_t0") + F.lit((1 - HOLDOUT_SHARE) * (1 - VALID_SHARE)) * span
    return (
        df.join(F.broadcast(rng), SCENARIO)
        .withColumn("_holdout", F.coalesce(F.col(time_col) >= cut, F.lit(False)))
        .withColumn("_valid", F.coalesce(~F.col("_holdout") & (F.col(time_col) >= valid_cut), F.lit(False)))
        .drop("_t0", "_t1")
    )


def _fit_and_score(
    rows: DataFrame,
    numeric: list[str],
    categorical: list[str],
    baseline: DataFrame,
) -> DataFrame:
    """Fit an anchored model and report per scenario n_train, n_holdout and both holdout errors.

    The model predicts ``anchor`` (a physical estimate of the label) plus a
    per-scenario median offset learned on the training rows, optionally plus
    a gradient-boosted correction trained on the remaining residual. The
    prediction is then drawn towards the constant baseline: per scenario, the
    variant and the weight are those whose gain over the baseline on the
    validation slice is largest after taking off two standard errors. Where
    none is clearly better, as with few rows, the baseline itself is
    predicted. The slice is part of the training window; holdout rows are
    never used for fitting or choosing.
    """
    counts = rows.groupBy(SCENARIO).agg(
        F.sum(F.when(~F.col("_holdout"), 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col("_holdout"), 1).otherwise(0)).cast("bigint").alias("n_holdout"),
    )
    keep = counts.where((F.col("n_train") >= MIN_ROWS) & (F.col("n_holdout") >= MIN_ROWS))
    # What has one row per scenario is broadcast, so that the rows stay where they are.
    data = rows.join(F.broadcast(keep.select(SCENARIO)), SCENARIO, "left_semi").fillna(-1.0, subset=numeric)
    train = data.where(~F.col("_holdout"))
    offsets = exact_percentiles(
        train.select(SCENARIO, (F.col("label") - F.col("anchor")).alias("_r")), [SCENARIO], "_r", {"_offset": 0.5}
    )
    data = data.join(F.broadcast(offsets), SCENARIO).withColumn("_simple", F.col("anchor") + F.col("_offset"))
    # Saved once: the fit, the scoring and the choice all read these rows.
    data = data.withColumn("_resid", F.col("label") - F.col("_simple")).checkpoint()
    cats = [SCENARIO] + categorical
    # A tree needs a bin for each value of a categorical column, unseen ones included.
    values = max(data.agg(*[F.count_distinct(c) for c in cats]).first()) + 2
    stages = [
        StringIndexer(inputCol=c, outputCol=f"_{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in cats
    ]
    stages.append(VectorAssembler(inputCols=numeric + [f"_{c}_ix" for c in cats], outputCol="_features"))
    stages.append(
        GBTRegressor(
            featuresCol="_features", labelCol="_resid", predictionCol="_corr", lossType="absolute",
            maxIter=15, maxDepth=3, stepSize=0.1, maxBins=max(64, values), seed=7,
        )
    )
    fitted = Pipeline(stages=stages).fit(data.where(~F.col("_holdout") & ~F.col("_valid")))
    scored = fitted.transform(data.where(F.col("_holdout") | F.col("_valid"))).withColumn(
        "_boosted", F.col("_simple") + F.col("_corr")
    )
    scored = scored.join(F.broadcast(baseline), SCENARIO)
    options = [
        F.col("_base") + weight * (F.col(variant) - F.col("_base"))
        for variant in ("_simple", "_boosted")
        for weight in WEIGHTS
    ]
    miss = F.abs(F.col("label") - F.col("_base"))
    gains = [miss - F.abs(F.col("label") - guess) for guess in options]
    sure = [F.avg(gain) - 2 * F.stddev_samp(gain) / F.sqrt(F.count(gain)) for gain in gains]
    best = F.array_max(F.array(*[F.struct(F.coalesce(s, F.lit(0.0)).alias("gain"), F.lit(i).alias("i")) for i, s in enumerate(sure)]))
    choice = (
        scored.where(F.col("_valid")).groupBy(SCENARIO).agg(best.alias("_best")).where("_best.gain > 0").select(SCENARIO, "_best.i")
    )
    held = scored.where(F.col("_holdout")).join(F.broadcast(choice), SCENARIO, "left")
    pred = F.coalesce(*[F.when(F.col("i") == i, guess) for i, guess in enumerate(options)], F.col("_base"))
    errors = held.groupBy(SCENARIO).agg(
        F.avg(F.abs(F.col("label") - F.col("_base"))).alias("mae_baseline"),
        F.avg(F.abs(F.col("label") - pred)).alias("mae_model"),
    )
    return keep.join(errors, SCENARIO).select(SCENARIO, "n_train", "n_holdout", "mae_baseline", "mae_model")


def step_yield_model(wh: Warehouse) -> DataFrame:
    """Step yield from order target, route length, step position, machine type and failures,
    against the training mean."""
    types = V.machines(wh).select(SCENARIO, "machine_id", "machine_type")
    rows = (
        expected_step_yield(wh)
        .where(F.col("observed_yield").isNotNull())
        .join(types, [SCENARIO, "machine_id"], "left")
        .select(
            SCENARIO,
            "process_end",
            F.col("observed_yield").alias("label"),
            F.col("target_yield_rate").cast("double").alias("target_yield_rate"),
            F.col("num_steps").cast("double").alias("num_steps"),
            F.col("step_number").cast("double").alias("step_number"),
            F.col("num_failures").cast("double").alias("num_failures"),
            F.col("expected_yield"),
            F.coalesce("expected_yield", F.lit(0.85)).alias("anchor"),
            F.coalesce("machine_type", F.lit("unknown")).alias("machine_type"),
        )
    )
    # The split, the baseline and the fit each read these rows, which join all steps to their orders.
    rows = _split(written_once(rows, "step-yields"), "process_end")
    base = rows.where(~F.col("_holdout")).groupBy(SCENARIO).agg(F.avg("label").alias("_base"))
    return _fit_and_score(
        rows,
        ["target_yield_rate", "num_steps", "step_number", "num_failures", "expected_yield"],
        ["machine_type"],
        base,
    )


def lead_time_model(wh: Warehouse) -> DataFrame:
    """Order lead time in days from order attributes and WIP at release, against the training median."""
    wip = wip_timeline(wh).select(SCENARIO, F.col("sim_time").alias("work_order_start_time"), "wip")
    rows = (
        V.order_facts(wh)
        .where(F.col("work_order_lead_time").isNotNull())
        .join(wip, [SCENARIO, "work_order_start_time"], "left")
        .select(
            SCENARIO,
            "work_order_start_time",
            (F.col("work_order_lead_time") / 86400).alias("label"),
            F.col("priority").cast("double").alias("priority"),
            F.coalesce("product_family", F.lit("unknown")).alias("product_family"),
            F.col("planned_quantity").cast("double").alias("planned_quantity"),
            F.col("num_steps").cast("double").alias("num_steps"),
            F.col("total_ideal_cycle_time").cast("double").alias("total_ideal_cycle_time"),
            F.col("wip").cast("double").alias("wip_at_release"),
            F.coalesce(F.col("total_ideal_cycle_time") / 86400, F.lit(0.0)).alias("anchor"),
        )
    )
    # The split, the baseline and the fit each read these rows, which join all orders to the work in progress.
    rows = _split(written_once(rows, "lead-times"), "work_order_start_time")
    base = exact_percentiles(rows.where(~F.col("_holdout")), [SCENARIO], "label", {"_base": 0.5})
    return _fit_and_score(
        rows,
        ["priority", "planned_quantity", "num_steps", "total_ideal_cycle_time", "wip_at_release"],
        ["product_family"],
        base,
    )
