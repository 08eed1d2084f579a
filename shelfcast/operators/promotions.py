"""Promotion calendar features and promotion tag audits.

A promotion targets every SKU ('All'), one SKU ('SKU'), a category
('Category') or a brand ('Brand'), and runs from ``start_date`` to
``end_date`` inclusive. Matching is exact text.

Weekly exposure is computed without pairing promotions with SKUs: each
promotion is expanded into the weeks it touches (bounded by its run), the
exposure is aggregated per (target, week) for each target kind, and the
panel picks up those small aggregates through four equi-joins. Days covered
are carried as a 7-bit mask per week so overlapping promotions are counted
once per day.

The promotion calendar is a planning table (a hundred promotions, not a
fact table), so its weekly exposures hold at most promotions x weeks rows
and are broadcast after a size check: the panel and the sales lines are
never shuffled to meet them, and a category or brand shared by millions of
SKUs cannot skew a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_if_small

from shelfcast.functions import week_ending
from shelfcast.operators.demand import bound_columns, seven_days, units_by_week

COMPARISON_WEEKS = 4
PANEL_SKUS = 2_000  # SKUs whose weeks one task holds
TARGET_ALL, TARGET_SKU, TARGET_CATEGORY, TARGET_BRAND = "All", "SKU", "Category", "Brand"


def promotion_weeks(promotions: DataFrame) -> DataFrame:
    """One row per promotion and Monday-to-Sunday week it overlaps, with the covered-day mask."""
    weeks = promotions.where(F.col("start_date") <= F.col("end_date")).select(
        "promo_id", "target_type", "target_value", "discount_pct", "start_date", "end_date",
        F.explode(F.sequence(week_ending("start_date"), week_ending("end_date"), seven_days())).alias("date"),
    )
    monday = F.date_sub("date", 6)
    lo = F.datediff(F.greatest("start_date", monday), monday)
    hi = F.datediff(F.least("end_date", "date"), monday)
    mask = F.pow(F.lit(2), hi + 1).cast("int") - F.pow(F.lit(2), lo).cast("int")
    return weeks.select("promo_id", "target_type", "target_value", "discount_pct", "date", mask.alias("day_mask"))


def _exposure(weeks: DataFrame, target_type: str, key: str) -> DataFrame:
    cols = ["date"] if key is None else [F.col("target_value").alias(key), "date"]
    return (
        weeks.where(F.col("target_type") == target_type)
        .groupBy(*cols)
        .agg(
            F.count(F.lit(1)).alias(f"n_{target_type}"),
            F.max("discount_pct").alias(f"d_{target_type}"),
            F.bit_or("day_mask").alias(f"m_{target_type}"),
            F.collect_list("promo_id").alias(f"p_{target_type}"),  # at most all promotions; not computed unless read
        )
    )


def panel_tasks(sku_master: DataFrame) -> int:
    """Tasks for a panel of SKUs and weeks: the list of SKUs alone looks too small to be shared out."""
    return sku_master.count() // PANEL_SKUS + 1


def promotion_exposure(sku_master: DataFrame, promotions: DataFrame, bounds: DataFrame) -> DataFrame:
    """Promotion exposure per master SKU and panel week, dealt out by SKU to ``panel_tasks``.

    active_promos = applying promotions active in the week, max_discount_pct
    their largest discount (0 when none), promo_days = days of the week covered
    by at least one of them, promo_ids = the promotions themselves.
    """
    first_week, last_week = bound_columns(bounds)
    skus = sku_master.where(F.col("sku_id").isNotNull()).select("sku_id", "category", "brand")
    skus = skus.repartition(panel_tasks(sku_master), "sku_id").dropDuplicates(["sku_id"])
    panel = skus.select(
        "sku_id", "category", "brand",
        F.explode(F.sequence(first_week, last_week, seven_days())).alias("date"),
    )
    weeks = promotion_weeks(promotions)
    joined = (
        panel.join(broadcast_if_small(_exposure(weeks, TARGET_ALL, None)), "date", "left")
        .join(broadcast_if_small(_exposure(weeks, TARGET_SKU, "sku_id")), ["sku_id", "date"], "left")
        .join(broadcast_if_small(_exposure(weeks, TARGET_CATEGORY, "category")), ["category", "date"], "left")
        .join(broadcast_if_small(_exposure(weeks, TARGET_BRAND, "brand")), ["brand", "date"], "left")
    )
    kinds = [TARGET_ALL, TARGET_SKU, TARGET_CATEGORY, TARGET_BRAND]
    count = sum((F.coalesce(F.col(f"n_{k}"), F.lit(0)) for k in kinds), F.lit(0))
    disc = F.greatest(*[F.coalesce(F.col(f"d_{k}"), F.lit(0.0)) for k in kinds])
    mask = F.lit(0)
    for k in kinds:
        mask = mask.bitwiseOR(F.coalesce(F.col(f"m_{k}"), F.lit(0)))
    return joined.select(
        "sku_id",
        "date",
        count.cast("int").alias("active_promos"),
        disc.cast("double").alias("max_discount_pct"),
        F.bit_count(mask).cast("int").alias("promo_days"),
        F.flatten(F.array(*[F.coalesce(F.col(f"p_{k}"), F.array().cast("array<string>")) for k in kinds])).alias("promo_ids"),
    )


def promotion_weekly_features(sku_master: DataFrame, promotions: DataFrame, bounds: DataFrame) -> DataFrame:
    """``promotion_exposure`` as demand features, without the promotions' ids."""
    return promotion_exposure(sku_master, promotions, bounds).drop("promo_ids")


def promotion_lift(weekly: DataFrame, sku_master: DataFrame, promotions: DataFrame, bounds: DataFrame) -> DataFrame:
    """Units sold in each promotion's weeks against the same SKUs' nearby weeks without any promotion.

    A SKU is compared with its own mean over the promotion-free weeks among the
    four before its first and the four after its last promotion week; a SKU
    without any is only counted in ``skipped_skus``. Those eight weeks are summed
    beside every panel week, so no promotion is joined with its comparison weeks.
    """
    sold = units_by_week(weekly.repartition(panel_tasks(sku_master), "sku_id"))  # where the SKU's panel weeks are
    panel = promotion_exposure(sku_master, promotions, bounds).join(sold, "sku_id", "left").select(
        "sku_id", "date", "active_promos", "promo_ids", F.coalesce(F.try_element_at("sold", "date"), F.lit(0.0)).alias("units"))
    by_week = Window.partitionBy("sku_id").orderBy("date")
    free = F.when(F.col("active_promos") == 0, F.col("units"))

    def free_weeks(first: int, last: int) -> Column:
        frame = by_week.rowsBetween(first, last)
        return F.struct(F.count(free).over(frame).alias("n"), F.coalesce(F.sum(free).over(frame), F.lit(0.0)).alias("units"))

    n = COMPARISON_WEEKS
    beside = panel.withColumns({"before": free_weeks(-n, -1), "after": free_weeks(1, n)})
    per_sku = beside.withColumn("promo_id", F.explode("promo_ids")).groupBy("promo_id", "sku_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.sum("units").alias("units"), F.min_by("before", "date").alias("before"), F.max_by("after", "date").alias("after"))
    compared = F.col("before.n") + F.col("after.n")
    normal = F.when(compared > 0, (F.col("before.units") + F.col("after.units")) / compared)
    sums = per_sku.withColumn("normal", normal).groupBy("promo_id").agg(
        F.count("normal").alias("skus"),
        F.count_if(F.col("normal").isNull()).alias("skipped_skus"),
        F.sum(F.when(F.col("normal").isNotNull(), F.col("weeks"))).alias("sku_weeks"),
        F.sum(F.when(F.col("normal").isNotNull(), F.col("units"))).alias("promo_units"),
        F.sum(F.col("normal") * F.col("weeks")).alias("baseline_units"),
    )
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("skus", "skipped_skus", "sku_weeks")}
    units = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("promo_units", "baseline_units")}
    lift = F.when(F.col("baseline_units") > 0, F.lit(100.0) * (F.col("promo_units") - F.col("baseline_units")) / F.col("baseline_units"))
    return promotions.select("promo_id").join(sums, "promo_id", "left").withColumns(counts | units).withColumn("lift_pct", lift)


def applies_to_sku(target_type, target_value, sku_id, category, brand, in_master):
    """Whether a promotion's target covers a SKU (a SKU not in the master matches only 'All')."""
    return (
        (target_type == TARGET_ALL)
        | (in_master & (target_type == TARGET_SKU) & (target_value == sku_id))
        | (in_master & (target_type == TARGET_CATEGORY) & (target_value == category))
        | (in_master & (target_type == TARGET_BRAND) & (target_value == brand))
    )


def promo_tag_mismatches(clean: DataFrame, sku_master: DataFrame, promotions: DataFrame) -> DataFrame:
    """Lines whose promotion tag is outside the promotion's dates or target, per promotion and issue."""
    promos = promotions.select("promo_id", "start_date", "end_date", "target_type", "target_value")
    skus = sku_master.select("sku_id", "category", "brand", F.lit(True).alias("in_master"))
    lines = clean.select("promo_id", "date", "sku_id", "total_value").join(broadcast_if_small(promos), "promo_id", "inner")
    lines = lines.join(skus, "sku_id", "left")
    fits = applies_to_sku(
        F.col("target_type"), F.col("target_value"), F.col("sku_id"), F.col("category"), F.col("brand"),
        F.coalesce(F.col("in_master"), F.lit(False)),
    )
    issue = (
        F.when((F.col("date") < F.col("start_date")) | (F.col("date") > F.col("end_date")), F.lit("out_of_window"))
        .when(~F.coalesce(fits, F.lit(False)), F.lit("wrong_target"))
    )
    return (
        lines.select("promo_id", issue.alias("issue"), "total_value")
        .where(F.col("issue").isNotNull())
        .groupBy("promo_id", "issue")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("total_value"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    )


def promotion_performance(clean: DataFrame, promotions: DataFrame) -> DataFrame:
    """Units, revenue and discount of lines per promotion tag, beside the promotion's terms.

    Lines are reduced to (promo, date) partial sums first, so the join with the
    promotion calendar sees one row per tag and day rather than every line.
    """
    daily = clean.groupBy("promo_id", "date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_value").alias("revenue"),
        F.sum("discount_pct").alias("disc_sum"),
        F.count("discount_pct").alias("disc_n"),
    )
    terms = promotions.select("promo_id", "promo_name", "promo_type", "discount_pct", "target_type", "start_date", "end_date")
    joined = daily.join(broadcast_if_small(terms), "promo_id", "left")
    in_window = (F.col("date") >= F.col("start_date")) & (F.col("date") <= F.col("end_date"))
    return joined.groupBy("promo_id", "promo_name", "promo_type", "discount_pct", "target_type").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.try_divide(F.sum("disc_sum"), F.sum("disc_n")).alias("avg_discount_pct"),
        F.coalesce(F.sum(F.when(in_window, F.col("lines"))), F.lit(0)).cast("bigint").alias("in_window_lines"),
    ).select(
        "promo_id", "promo_name", "promo_type", "discount_pct", "target_type", "lines", "units",
        "revenue", "avg_discount_pct", "in_window_lines",
    )
