"""The nightly build: every output of a full run, rerunnable after a stop.

Stages run in dependency order and each writes its outputs under the run's
output folder. A stage whose outputs are all complete from the same run is
skipped on a rerun, so a build stopped half-way resumes at the first
unfinished stage. Later stages read what earlier stages wrote, which cuts the
lineage at every stage boundary.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import sales
from shelfcast.plans import ingest, modeling
from shelfcast.plans.inputs import RetailInputs
from shelfcast.plans.publish import output_path, publish_record, publish_table
from shelfcast.sources import extract_version, read_result
from shelfcast.sources.outputs import output_exists


def _stage_done(spark: SparkSession, data_dir: str, run_id: str, outputs: list[str]) -> bool:
    marker = output_path(spark, data_dir, f"_runs/{run_id}")
    return all(output_exists(spark, os.path.join(marker, name)) for name in outputs)


def _mark(spark: SparkSession, data_dir: str, run_id: str, name: str) -> None:
    marker = output_path(spark, data_dir, f"_runs/{run_id}/{name}")
    spark.range(1).select(F.lit(name).alias("output")).write.mode("overwrite").json(marker)


def nightly_build(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Clean, enrich, build the panel, evaluate, forecast, score risk and write every output.

    ``run_id`` names the run; calling again with the same ``run_id`` (for
    instance after a stop) skips the stages that run already finished. The
    default is new for every Spark application and every change of the extracts
    (today's UTC date, the application id and the files' version), so neither
    is ever served an earlier build. Returns one
    row per output: its name, stored path and row count.
    """
    if run_id is None:
        today = datetime.datetime.now(datetime.timezone.utc).date().isoformat()
        run_id = f"{today}-{spark.sparkContext.applicationId}-{extract_version(spark, data_dir)}"
    out = {name: output_path(spark, data_dir, name) for name in (
        "clean_sales_lines", "rejected_sales_lines", "merged_sales", "weekly_demand",
        "metrics", "forecast", "risk_scores", "summary",
    )}

    def stage(names: list[str], build) -> None:
        if _stage_done(spark, data_dir, run_id, names):
            return
        build()
        for name in names:
            _mark(spark, data_dir, run_id, name)

    stage(["clean_sales_lines", "rejected_sales_lines"], lambda: ingest.clean_sales_lines(spark, data_dir))
    # Later stages read the stored clean table, not the extract, and share what they derive from it.
    i = RetailInputs(spark, data_dir, clean=read_result(spark, out["clean_sales_lines"]))
    stage(["merged_sales"], lambda: publish_table(
        spark, data_dir, "merged_sales", sales.enrich_sales_lines(i.clean, i.sku_master, i.store_master, i.customer_master)))
    stage(["weekly_demand"], lambda: publish_table(spark, data_dir, "weekly_demand", i.panel().sortWithinPartitions("sku_id", "date")))
    stage(["metrics"], lambda: publish_record(spark, data_dir, "metrics", modeling.metrics(i)))
    stage(["forecast"], lambda: publish_table(spark, data_dir, "forecast", modeling.hybrid_forecast(i)))
    stage(["risk_scores"], lambda: modeling.publish_risk_scores(i))
    stage(["summary"], lambda: modeling.publish_summary(i, read_result(spark, out["risk_scores"])))

    rows = []
    for name, path in out.items():
        fmt = "json" if name in ("metrics", "summary") else "parquet"
        rows.append((name, path, read_result(spark, path, fmt=fmt).count()))
    return spark.createDataFrame(rows, "output string, path string, rows bigint")
