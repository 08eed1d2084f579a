"""Lazily built frames shared by the jobs over one data folder.

``RetailInputs`` reads each extract once per job and derives the common
intermediate frames (clean lines, weekly sums, week bounds, histories, risk
tables) on first use. Everything stays a lazy plan until an output is written
or collected, so Catalyst prunes columns and pushes filters across the whole
chain.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, demand, forecast, risk, stock
from shelfcast.session import materialize
from shelfcast.sources import read_table


class RetailInputs:
    """The six extracts of one data folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, clean: DataFrame | None = None):
        """``clean`` replaces cleaning of the extract, e.g. with a stored clean table."""
        self.spark = spark
        self.data_dir = data_dir
        self._clean = clean

    # Extracts -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("receipt_lines")

    @cached_property
    def sku_master(self) -> DataFrame:
        return self.table("sku_master")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("inventory_snapshot")

    @cached_property
    def customer_master(self) -> DataFrame:
        return self.table("customer_master")

    @cached_property
    def store_master(self) -> DataFrame:
        return self.table("store_master")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.table("promotions")

    @cached_property
    def snapshots(self) -> DataFrame:
        """Stock per store, SKU and snapshot date, the latest snapshot included."""
        return stock.stock_snapshots(self.table("inventory_history"), self.inventory)

    # Clean sales ----------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        if self._clean is not None:
            return self._clean
        return cleaning.clean_sales_lines(self.raw)

    @cached_property
    def weekly(self) -> DataFrame:
        """Weekly sums, materialised once as a table in the shared checkpoint folder.

        They feed the week bounds (scalar subqueries), the histories and the
        panel; without the cut each of those would repeat the dedupe of the
        whole extract. They are far smaller than the extract.
        """
        return materialize(demand.weekly_units(self.clean), "weekly_units")

    @cached_property
    def store_weekly(self) -> DataFrame:
        """Weekly sums per store and SKU, materialised once; lines without a store are in them too."""
        return materialize(demand.weekly_units(self.clean, ("store_id", "sku_id")), "store_weekly_units")

    @cached_property
    def bounds(self) -> DataFrame:
        return demand.week_bounds(self.weekly)

    @cached_property
    def volume(self) -> DataFrame:
        return demand.volume_from_weekly(self.weekly)

    # Panel and histories --------------------------------------------------
    @cached_property
    def skus(self) -> DataFrame:
        return demand.master_skus(self.sku_master)

    @cached_property
    def history(self) -> DataFrame:
        return demand.history_state(self.weekly, self.skus, self.bounds)

    @cached_property
    def recent(self) -> DataFrame:
        return demand.recent_demand(self.history)

    @cached_property
    def demand_outlook(self) -> DataFrame:
        """Recent mean demand and the moving-average six-week total, from one pass over the histories."""
        return self.history.select(
            "sku_id",
            demand.recent_demand_expr(F.col("history")).alias("avg_weekly_demand"),
            forecast.moving_average_total_expr(F.col("history")).alias("forecast_6w_units"),
        )

    @cached_property
    def model_skus(self) -> DataFrame:
        """The SKUs that the forest serves, a hundred rows, materialised because every forest job reads them several times."""
        return materialize(demand.model_skus(self.volume, self.sku_master), "model_skus")

    @cached_property
    def model_panel(self) -> DataFrame:
        """Dense panel of the model SKUs only, which is all the forest needs.

        Materialised once: each fit and each score reads it, and would otherwise
        go through the weekly sums of all SKUs again.
        """
        chosen = self.model_skus.select("sku_id")
        weekly = self.weekly.join(chosen, "sku_id", "left_semi")
        return materialize(demand.demand_panel(weekly, chosen, self.sku_master, self.bounds), "model_panel")

    def panel(self) -> DataFrame:
        return demand.demand_panel(self.weekly, self.skus, self.sku_master, self.bounds)

    # Forecast and risk ----------------------------------------------------
    @cached_property
    def ma_forecast(self) -> DataFrame:
        return forecast.moving_average_forecast(self.history, self.sku_master)

    @cached_property
    def ma_totals(self) -> DataFrame:
        return forecast.moving_average_totals(self.history)

    @cached_property
    def position(self) -> DataFrame:
        return risk.inventory_position(self.inventory)

    @cached_property
    def store_risk(self) -> DataFrame:
        """Risk per store and SKU, each pair judged by its own sales; pairs of SKUs missing from the master have no outlook."""
        keys = ("store_id", "sku_id")
        position = risk.store_position(self.inventory)
        pairs = position.select(*keys).join(self.skus, "sku_id", "left_semi")
        history = demand.history_state(self.store_weekly, pairs, demand.week_bounds(self.store_weekly), keys=keys)
        outlook = history.select(
            *keys,
            demand.recent_demand_expr(F.col("history")).alias("avg_weekly_demand"),
            forecast.moving_average_total_expr(F.col("history")).alias("forecast_6w_units"),
        )
        return risk.score_risk(position, outlook, self.sku_master, keys)

    @cached_property
    def risk_baseline(self) -> DataFrame:
        return risk.score_risk(self.position, self.demand_outlook, self.sku_master)
