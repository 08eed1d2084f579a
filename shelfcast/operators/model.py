"""The global demand forest and its evaluation against model-free baselines.

One random forest regression is fitted over the panel rows of the
highest-volume SKUs, with lag, rolling, calendar and price features and no SKU
id. Training, scoring and metrics are MLlib and DataFrame jobs: the training
rows are never collected, and scoring is a batched ``transform``.

Metrics are pooled over rows: WAPE = 100 * sum|y - p| / sum|y| (a zero
denominator counts as 1), MAE and RMSE.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import improvement, mae, rmse, wape

FEATURES = [
    "lag_1", "lag_2", "lag_4", "lag_8", "roll_mean_4", "roll_mean_8", "roll_std_8",
    "month", "weekofyear", "unit_price", "cost_price",
]
LABEL = "quantity"
HOLDOUT_WEEKS = 8
BACKTEST_ORIGINS = (1, 2, 3, 4)


@dataclass(frozen=True)
class ForestParams:
    """Forest settings: 120 trees of depth up to 14, 2 rows per leaf, all features per split."""

    num_trees: int = 120
    max_depth: int = 14
    min_rows_per_leaf: int = 2
    seed: int = 42
    # Week numbers run to 53, so at least 53 bins keep every week separable.
    max_bins: int = 64
    training_partitions: int = 8
    # Split statistics gathered per pass; every concurrent task holds a copy.
    # None sizes it from the heap in local mode (256 MB on a cluster).
    max_memory_mb: int | None = None


def _split_stats_memory(spark, params: ForestParams) -> int:
    """Memory for split statistics per pass, so that all concurrent tasks fit in the heap."""
    if params.max_memory_mb is not None:
        return params.max_memory_mb
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return 256
    heap_mb = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() // (1024 * 1024)
    return int(max(32, min(256, heap_mb // (4 * sc.defaultParallelism))))


def holdout_cutoff(last_week, weeks: int = HOLDOUT_WEEKS):
    """Cutoff date: rows before it train, rows on or after it test (weeks + 1 test weeks)."""
    return F.date_sub(last_week, 7 * weeks)


def split_rows(panel: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Train (date < cutoff) and test (date >= cutoff) rows of a panel."""
    return panel.where(F.col("date") < cutoff), panel.where(F.col("date") >= cutoff)


def holdout_summary(panel: DataFrame, cutoff) -> DataFrame:
    """Rows, SKUs and week range of the train and test splits, one row each."""
    split = F.when(F.col("date") < cutoff, F.lit("train")).otherwise(F.lit("test"))
    return panel.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sku_id").alias("skus"),
        F.min("date").alias("first_week"),
        F.max("date").alias("last_week"),
    ).withColumn("cutoff", cutoff)


def fit_forest(train: DataFrame, params: ForestParams = ForestParams()) -> PipelineModel:
    """Fit the demand forest on panel rows (features and ``quantity``).

    Rows are hash-partitioned by SKU and sorted, so a rerun on the same data
    sees the same partitions and the seeded bootstrap repeats exactly.
    """
    rows = (
        train.select("sku_id", "date", *FEATURES, F.col(LABEL).cast("double").alias(LABEL))
        .repartition(params.training_partitions, "sku_id")
        .sortWithinPartitions("sku_id", "date")
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_rows_per_leaf,
        featureSubsetStrategy="all",
        maxBins=params.max_bins,
        seed=params.seed,
        subsamplingRate=1.0,
        bootstrap=True,
        cacheNodeIds=True,
        maxMemoryInMB=_split_stats_memory(train.sparkSession, params),
    )
    return Pipeline(stages=[assembler, forest]).fit(rows)


def predictor(model: PipelineModel):
    """Batch predictor for the recursive forecast: adds ``prediction``."""

    def predict(df: DataFrame) -> DataFrame:
        cols = [F.col(c).cast("double").alias(c) if c in ("month", "weekofyear") else F.col(c) for c in df.columns]
        return model.transform(df.select(*cols)).drop("features")

    return predict


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` = max(0, forest output), unrounded."""
    return predictor(model)(rows).withColumn("prediction", F.greatest(F.col("prediction"), F.lit(0.0)))


def model_metrics(scored: DataFrame) -> DataFrame:
    """Baseline (lag_4) and model accuracy on scored test rows, one row."""
    y, p, b = F.col(LABEL), F.col("prediction"), F.col("lag_4")
    m = scored.agg(
        wape(y, b).alias("baseline_wape"),
        wape(y, p).alias("model_wape"),
        mae(y, b).alias("baseline_mae"),
        mae(y, p).alias("model_mae"),
        rmse(y, p).alias("model_rmse"),
    )
    return m.withColumn("improvement_pct", improvement("baseline_wape", "model_wape"))


def naive_metrics(test: DataFrame) -> DataFrame:
    """Accuracy of the lag-4 seasonal-naive prediction, pooled over rows."""
    return test.agg(
        F.count(F.lit(1)).alias("rows"),
        wape(LABEL, "lag_4").alias("baseline_wape"),
        mae(LABEL, "lag_4").alias("baseline_mae"),
    )


def sku_accuracy(test: DataFrame) -> DataFrame:
    """Per-SKU holdout accuracy of the seasonal-naive and moving-average predictions."""
    return test.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum(LABEL).cast("double").alias("actual_units"),
        wape(LABEL, "lag_4").alias("naive_wape"),
        mae(LABEL, "lag_4").alias("naive_mae"),
        wape(LABEL, "roll_mean_4").alias("ma_wape"),
        mae(LABEL, "roll_mean_4").alias("ma_mae"),
    )


def with_backtest_origins(panel: DataFrame, last_week, origins=BACKTEST_ORIGINS, weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Tag each panel row with every backtest origin whose window holds it.

    Origin o has cutoff = last_week - 7*weeks*o and window [cutoff, cutoff + 7*weeks].
    A row lies in at most two overlapping windows, found arithmetically from its
    distance to the last week, so no range join is needed.
    """
    span = 7 * weeks
    k = F.datediff(last_week, F.col("date"))
    lo = F.greatest(F.ceil(k / span).cast("int"), F.lit(min(origins)))
    hi = F.least((F.floor(k / span) + 1).cast("int"), F.lit(max(origins)))
    tagged = panel.where(lo <= hi).withColumn("origin", F.explode(F.sequence(lo, hi)))
    return tagged.where(F.col("origin").isin(*origins)).withColumn(
        "cutoff", F.date_sub(last_week, F.col("origin") * span)
    )


def naive_backtest(windows: DataFrame) -> DataFrame:
    """Per origin and method: rows, pooled WAPE and MAE of seasonal-naive and moving average."""
    methods = F.explode(
        F.array(
            F.struct(F.lit("seasonal_naive").alias("method"), F.col("lag_4").alias("p")),
            F.struct(F.lit("moving_average").alias("method"), F.col("roll_mean_4").alias("p")),
        )
    )
    long = windows.select("origin", "cutoff", LABEL, methods.alias("m")).select("origin", "cutoff", LABEL, "m.method", "m.p")
    return long.groupBy("origin", "method", "cutoff").agg(
        F.count(F.lit(1)).alias("rows"),
        wape(LABEL, "p").alias("wape"),
        mae(LABEL, "p").alias("mae"),
    ).select(F.col("origin").cast("int"), "method", "cutoff", "rows", "wape", "mae")


def scored_metrics(scored: DataFrame) -> DataFrame:
    """Rows and model WAPE, MAE and RMSE of scored rows."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        wape(LABEL, "prediction").alias("model_wape"),
        mae(LABEL, "prediction").alias("model_mae"),
        rmse(LABEL, "prediction").alias("model_rmse"),
    )


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Normalised impurity-reduction importance of each feature (11 values)."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray()
    return [(name, float(values[i])) for i, name in enumerate(FEATURES)]
