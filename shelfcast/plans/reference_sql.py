"""Reference SQL for the deterministic jobs, written for DuckDB.

Each constant states, in plain SQL over the raw extracts (one view per table,
named as the table), what one job returns. The tests run both and compare
results. The SQL favours clarity over speed: it is a specification, not the
implementation, and only runs on test-sized data.
"""

from __future__ import annotations

# White space stripped around text before parsing, and the accepted shapes.
_EDGE = r"'^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$'"
_ISO_DATE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_PLAIN_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _week_ending(d: str) -> str:
    return f"({d} + CAST((7 - isodow({d})) % 7 AS INTEGER))"


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


CLEAN_CTES = [
    """distinct_raw AS (
  SELECT DISTINCT receipt_id, date, store_id, sku_id, customer_id, quantity, unit_price,
         total_value, channel, discount_pct, promo_id, loaded_at
  FROM receipt_lines)""",
    f"""typed AS (
  SELECT receipt_id, date, store_id, sku_id, customer_id, quantity, unit_price, total_value,
         channel, discount_pct, coalesce(promo_id, 'NO_PROMO') AS promo_id, loaded_at,
         CASE WHEN regexp_full_match(regexp_replace(date, {_EDGE}, '', 'g'), {_ISO_DATE})
              THEN try_cast(regexp_replace(date, {_EDGE}, '', 'g') AS DATE) END AS p_date,
         CASE WHEN regexp_full_match(regexp_replace(quantity, {_EDGE}, '', 'g'), {_PLAIN_DECIMAL})
              THEN try_cast(regexp_replace(quantity, {_EDGE}, '', 'g') AS DECIMAL(38,10)) END AS q_dec,
         try_cast(round(CASE WHEN regexp_full_match(regexp_replace(total_value, {_EDGE}, '', 'g'), {_PLAIN_DECIMAL})
              THEN try_cast(regexp_replace(total_value, {_EDGE}, '', 'g') AS DECIMAL(38,10)) END, 2) AS DECIMAL(18,2)) AS p_total
  FROM distinct_raw)""",
    """clean AS (
  SELECT p_date AS date, receipt_id, store_id, sku_id, customer_id,
         CASE WHEN q_dec = floor(q_dec) THEN try_cast(q_dec AS BIGINT) END AS quantity,
         unit_price, p_total AS total_value, channel, discount_pct, promo_id, loaded_at
  FROM typed WHERE p_date IS NOT NULL AND p_total IS NOT NULL)""",
]

WEEKLY_CTES = CLEAN_CTES + [
    f"""weekly AS (
  SELECT sku_id, {_week_ending('date')} AS week_ending,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines
  FROM clean WHERE sku_id IS NOT NULL GROUP BY ALL)""",
    "bounds AS (SELECT min(week_ending) AS first_week, max(week_ending) AS last_week FROM weekly)",
    "volume AS (SELECT sku_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines FROM clean WHERE sku_id IS NOT NULL GROUP BY sku_id)",
]

PANEL_CTES = WEEKLY_CTES + [
    """spine AS (
  SELECT m.sku_id, CAST(unnest(generate_series(b.first_week, b.last_week, INTERVAL 7 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT sku_id FROM sku_master WHERE sku_id IS NOT NULL) m, bounds b)""",
    """dense AS (
  SELECT s.sku_id, s.date, CAST(coalesce(w.units, 0) AS DOUBLE) AS quantity,
         m.category, m.subcategory, coalesce(m.unit_price, 0.0) AS unit_price,
         coalesce(m.cost_price, 0.0) AS cost_price,
         month(s.date) AS month, weekofyear(s.date) AS weekofyear, year(s.date) AS year
  FROM spine s
  LEFT JOIN weekly w ON w.sku_id = s.sku_id AND w.week_ending = s.date
  LEFT JOIN sku_master m ON m.sku_id = s.sku_id)""",
    """panel AS (
  SELECT sku_id, date, quantity, category, subcategory, unit_price, cost_price, month, weekofyear, year,
    lag(quantity, 1, 0.0) OVER w AS lag_1,
    lag(quantity, 2, 0.0) OVER w AS lag_2,
    lag(quantity, 4, 0.0) OVER w AS lag_4,
    lag(quantity, 8, 0.0) OVER w AS lag_8,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) = 4
         THEN avg(quantity) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) ELSE 0.0 END AS roll_mean_4,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) = 8
         THEN avg(quantity) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) ELSE 0.0 END AS roll_mean_8,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) = 8
         THEN stddev_samp(quantity) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) ELSE 0.0 END AS roll_std_8
  FROM dense
  WINDOW w AS (PARTITION BY sku_id ORDER BY date))""",
]

HISTORY_CTES = PANEL_CTES + [
    """history AS (
  SELECT p.sku_id, b.last_week, list(p.quantity ORDER BY p.date) AS history
  FROM panel p, bounds b
  WHERE p.date > b.last_week - INTERVAL 56 DAY
  GROUP BY p.sku_id, b.last_week)""",
    "recent AS (SELECT sku_id, list_avg(history) AS avg_weekly_demand FROM history)",
]

# Six recursive moving-average steps, each appending max(0, mean of the last 4).
_MA_STEPS = ["ma0 AS (SELECT sku_id, last_week, history AS h FROM history)"] + [
    f"ma{k} AS (SELECT sku_id, last_week, list_append(h, greatest(0.0, list_avg(h[-4:]))) AS h FROM ma{k - 1})"
    for k in range(1, 7)
]

FORECAST_CTES = HISTORY_CTES + _MA_STEPS + [
    """ma_forecast AS (
  SELECT f.sku_id, CAST(f.last_week + INTERVAL (7 * f.step) DAY AS DATE) AS forecast_week, f.units AS forecast_units,
         m.sku_name, m.category, coalesce(m.unit_price, 0.0) AS unit_price, coalesce(m.cost_price, 0.0) AS cost_price
  FROM (SELECT sku_id, last_week, unnest(range(1, 7)) AS step,
               unnest(h[len(h) - 5:]) AS units FROM ma6) f
  LEFT JOIN sku_master m ON m.sku_id = f.sku_id)""",
    "totals AS (SELECT sku_id, sum(forecast_units) AS forecast_6w_units FROM ma_forecast GROUP BY sku_id)",
]

RISK_CTES = FORECAST_CTES + [
    """position AS (
  SELECT sku_id, CAST(coalesce(sum(stock_on_hand), 0) AS BIGINT) AS stock_on_hand,
         CAST(coalesce(sum(reorder_point), 0) AS BIGINT) AS reorder_point,
         CAST(coalesce(sum(safety_stock), 0) AS BIGINT) AS safety_stock,
         count(DISTINCT store_id) AS stores
  FROM inventory_snapshot GROUP BY sku_id)""",
    """risk_base AS (
  SELECT p.sku_id, p.stock_on_hand, p.reorder_point, p.safety_stock,
         coalesce(r.avg_weekly_demand, 0.0) AS avg_weekly_demand,
         coalesce(t.forecast_6w_units, 0.0) AS forecast_6w_units,
         m.sku_name, coalesce(m.category, 'Unknown') AS category,
         coalesce(m.unit_price, 0.0) AS unit_price, coalesce(m.cost_price, 0.0) AS cost_price
  FROM position p
  LEFT JOIN recent r ON r.sku_id = p.sku_id
  LEFT JOIN totals t ON t.sku_id = p.sku_id
  LEFT JOIN sku_master m ON m.sku_id = p.sku_id)""",
    """risk_cover AS (
  SELECT *, CASE WHEN avg_weekly_demand = 0 THEN 99.0 ELSE stock_on_hand / avg_weekly_demand END AS weeks_cover,
         CASE WHEN forecast_6w_units = 0 THEN 0.0 ELSE greatest(stock_on_hand / forecast_6w_units - 1.0, 0.0) END AS overstock_ratio
  FROM risk_base)""",
    """risk_scored AS (
  SELECT *, least(greatest(1.0 - weeks_cover / 4.0, 0.0), 1.0) AS stockout_risk,
         least(greatest(overstock_ratio / 2.0, 0.0), 1.0) AS overstock_risk
  FROM risk_cover)""",
    """risk AS (
  SELECT sku_id, stock_on_hand, reorder_point, safety_stock, avg_weekly_demand, forecast_6w_units, sku_name,
         category, unit_price, cost_price, weeks_cover, stockout_risk, overstock_ratio, overstock_risk,
         CASE WHEN stockout_risk >= 0.5 AND overstock_risk < 0.5 THEN 'Reorder Now'
              WHEN stockout_risk < 0.5 AND overstock_risk >= 0.5 THEN 'Markdown / Clear'
              WHEN stockout_risk >= 0.5 AND overstock_risk >= 0.5 THEN 'Watch / Volatile'
              ELSE 'Healthy' END AS action,
         stockout_risk * avg_weekly_demand * unit_price * 4.0 AS sales_at_risk,
         greatest(stock_on_hand - forecast_6w_units, 0.0) * cost_price AS capital_locked
  FROM risk_scored)""",
]

MODEL_SKU_CTES = PANEL_CTES + [
    """model_skus AS (
  SELECT m.sku_id, coalesce(v.units, 0) AS units
  FROM (SELECT DISTINCT sku_id FROM sku_master WHERE sku_id IS NOT NULL) m
  LEFT JOIN volume v ON v.sku_id = m.sku_id
  ORDER BY units DESC, m.sku_id LIMIT 100)""",
    """model_panel AS (
  SELECT p.*, b.last_week - INTERVAL 56 DAY AS cutoff
  FROM panel p JOIN model_skus s ON s.sku_id = p.sku_id, bounds b)""",
]

# ---------------------------------------------------------------- cleaning

CLEAN_SALES_LINES_SQL = _with(*CLEAN_CTES) + "SELECT * FROM clean"

REJECTED_SALES_LINES_SQL = _with(*CLEAN_CTES) + """SELECT date, receipt_id, store_id, sku_id, customer_id, quantity,
       unit_price, total_value, channel, discount_pct, promo_id, loaded_at,
       CASE WHEN p_date IS NULL THEN 'bad_date' ELSE 'bad_total' END AS reason
FROM typed WHERE p_date IS NULL OR p_total IS NULL"""

INVALID_SALE_DATES_SQL = f"""SELECT date AS date_text, count(*) AS lines
FROM receipt_lines
WHERE date IS NOT NULL
  AND NOT coalesce(regexp_full_match(date, {_ISO_DATE}) AND try_cast(date AS DATE) IS NOT NULL, false)
GROUP BY date"""

INGEST_SUMMARY_SQL = _with(*CLEAN_CTES) + """SELECT
  (SELECT count(*) FROM receipt_lines) AS raw_rows,
  (SELECT count(*) FROM receipt_lines) - (SELECT count(*) FROM distinct_raw) AS repeated_rows,
  (SELECT count(*) FROM typed WHERE p_date IS NULL OR p_total IS NULL) AS rejected_rows,
  (SELECT count(*) FROM typed WHERE p_date IS NULL) AS bad_date_rows,
  (SELECT count(*) FROM typed WHERE p_date IS NOT NULL AND p_total IS NULL) AS bad_total_rows,
  (SELECT count(*) FROM clean) AS clean_rows,
  (SELECT count(*) FROM clean WHERE CAST(loaded_at AS DATE) - date >= 2) AS late_rows"""


def _profile_column(name: str, text: bool, check: str | None) -> str:
    trimmed = f"regexp_replace({name}, {_EDGE}, '', 'g')"
    blank = f"count(*) FILTER (WHERE {name} IS NOT NULL AND {trimmed} = '')" if text else "0"
    invalid = (
        f"count(*) FILTER (WHERE {name} IS NOT NULL AND {trimmed} <> '' AND ({check}))" if check else "0"
    )
    return (
        f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS null_values, "
        f"CAST({blank} AS BIGINT) AS blank_values, CAST({invalid} AS BIGINT) AS invalid_values, "
        f"count(DISTINCT {name}) AS distinct_values FROM receipt_lines"
    )


def _bad_number(name: str, whole: bool) -> str:
    trimmed = f"regexp_replace({name}, {_EDGE}, '', 'g')"
    value = f"try_cast({trimmed} AS DECIMAL(38,10))"
    bad = f"NOT coalesce(regexp_full_match({trimmed}, {_PLAIN_DECIMAL}), false) OR {value} IS NULL"
    if whole:
        bad += f" OR {value} <> floor({value}) OR try_cast({value} AS BIGINT) IS NULL"
    else:
        bad += f" OR try_cast(round({value}, 2) AS DECIMAL(18,2)) IS NULL"
    return bad


_BAD_DATE = (
    f"NOT coalesce(regexp_full_match(regexp_replace(date, {_EDGE}, '', 'g'), {_ISO_DATE}), false) "
    f"OR try_cast(regexp_replace(date, {_EDGE}, '', 'g') AS DATE) IS NULL"
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _profile_column("receipt_id", False, None),
        _profile_column("date", True, _BAD_DATE),
        _profile_column("store_id", True, None),
        _profile_column("sku_id", True, None),
        _profile_column("customer_id", True, None),
        _profile_column("quantity", True, _bad_number("quantity", True)),
        _profile_column("unit_price", False, None),
        _profile_column("total_value", True, _bad_number("total_value", False)),
        _profile_column("channel", True, None),
        _profile_column("discount_pct", False, None),
        _profile_column("promo_id", True, None),
        _profile_column("loaded_at", False, None),
    ]
)

ENRICH_SALES_LINES_SQL = _with(*CLEAN_CTES) + """SELECT c.*, k.sku_name, k.category, k.subcategory, k.brand,
       k.unit_price AS unit_price_sku, k.cost_price, k.launch_date,
       s.store_name, s.city, s.store_type, s.opening_date,
       u.customer_name, u.city AS city_cust, u.segment, u.loyalty_tier, u.join_date,
       year(c.date) AS year, month(c.date) AS month, weekofyear(c.date) AS week, dayname(c.date) AS weekday
FROM clean c
LEFT JOIN sku_master k ON k.sku_id = c.sku_id
LEFT JOIN store_master s ON s.store_id = c.store_id
LEFT JOIN customer_master u ON u.cust_id = c.customer_id"""

SALES_CALENDAR_SQL = _with(*CLEAN_CTES) + f"""SELECT date, year(date) AS year, month(date) AS month, weekofyear(date) AS iso_week,
       dayname(date) AS weekday, {_week_ending('date')} AS week_ending, count(*) AS lines
FROM clean GROUP BY date"""

ORPHAN_KEYS_SQL = _with(*CLEAN_CTES) + """SELECT 'clean_sales_lines' AS source, 'sku_id' AS key_column,
       count(DISTINCT sku_id) AS orphan_values, count(*) AS orphan_rows
FROM clean WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL)
UNION ALL
SELECT 'clean_sales_lines', 'store_id', count(DISTINCT store_id), count(*)
FROM clean WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_master WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'clean_sales_lines', 'customer_id', count(DISTINCT customer_id), count(*)
FROM clean WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT cust_id FROM customer_master WHERE cust_id IS NOT NULL)
UNION ALL
SELECT 'clean_sales_lines', 'promo_id', count(DISTINCT promo_id), count(*)
FROM clean WHERE promo_id IS NOT NULL AND promo_id <> 'NO_PROMO'
  AND promo_id NOT IN (SELECT promo_id FROM promotions WHERE promo_id IS NOT NULL)
UNION ALL
SELECT 'inventory_snapshot', 'sku_id', count(DISTINCT sku_id), count(*)
FROM inventory_snapshot WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL)"""

INVENTORY_QUALITY_SQL = """WITH d AS (
  SELECT store_id, sku_id, stock_on_hand, reorder_point, safety_stock, snapshot_date, count(*) AS copies
  FROM inventory_snapshot GROUP BY ALL)
SELECT d.store_id, sum(d.copies) AS rows, sum(d.copies) - count(*) AS repeated_rows,
       coalesce(sum(d.copies) FILTER (WHERE d.stock_on_hand IS NULL), 0) AS null_stock,
       coalesce(sum(d.copies) FILTER (WHERE d.stock_on_hand < 0), 0) AS negative_stock,
       coalesce(sum(d.copies) FILTER (WHERE d.sku_id IS NULL OR d.sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL)), 0) AS orphan_rows,
       count(DISTINCT d.sku_id) AS skus
FROM d GROUP BY d.store_id"""

SKU_MASTER_QUALITY_SQL = """WITH spellings AS (
  SELECT trim(category, ' \t\r\n\f\v') AS spelling, count(*) AS n FROM sku_master WHERE category IS NOT NULL GROUP BY 1),
canonical AS (
  SELECT lower(spelling) AS folded, first(spelling ORDER BY n DESC, spelling) AS canonical FROM spellings GROUP BY 1),
flags AS (
  SELECT m.*, c.canonical FROM sku_master m LEFT JOIN canonical c ON c.folded = lower(trim(m.category, ' \t\r\n\f\v')))
SELECT 'null_category' AS "check", count(*) FILTER (WHERE category IS NULL) AS skus FROM flags
UNION ALL SELECT 'category_not_canonical', count(*) FILTER (WHERE category <> canonical) FROM flags
UNION ALL SELECT 'null_subcategory', count(*) FILTER (WHERE subcategory IS NULL) FROM flags
UNION ALL SELECT 'null_unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM flags
UNION ALL SELECT 'null_cost_price', count(*) FILTER (WHERE cost_price IS NULL) FROM flags
UNION ALL SELECT 'cost_not_below_price', count(*) FILTER (WHERE cost_price >= unit_price) FROM flags
UNION ALL SELECT 'non_positive_price', count(*) FILTER (WHERE unit_price <= 0) FROM flags"""

# ---------------------------------------------------------------- analytics

SALES_KPIS_SQL = _with(*CLEAN_CTES) + """SELECT count(*) AS transactions, count(DISTINCT sku_id) AS skus,
       count(DISTINCT store_id) AS stores, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM clean"""

MONTHLY_REVENUE_SQL = _with(*CLEAN_CTES) + """SELECT strftime(date, '%Y-%m') AS month,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines
FROM clean GROUP BY 1"""

MONTHLY_REVENUE_DENSE_SQL = _with(
    *CLEAN_CTES,
    "m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS ms, sum(total_value) AS revenue FROM clean GROUP BY 1)",
    "s AS (SELECT CAST(unnest(generate_series(min(ms), max(ms), INTERVAL 1 MONTH)) AS DATE) AS ms FROM m)",
) + """SELECT last_day(s.ms) AS month_end, CAST(coalesce(m.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM s LEFT JOIN m ON m.ms = s.ms"""

CHANNEL_MIX_SQL = _with(
    *CLEAN_CTES,
    """g AS (SELECT strftime(date, '%Y-%m') AS month, lower(trim(channel, ' \t\r\n\f\v')) AS channel,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines,
       count(DISTINCT receipt_id) AS receipts
  FROM clean GROUP BY 1, 2)""",
) + """SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL
       ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share_of_revenue
FROM g"""

STORE_PERFORMANCE_SQL = _with(*CLEAN_CTES) + """SELECT c.store_id, s.store_name, s.city, s.store_type,
       CAST(coalesce(sum(c.total_value), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(c.quantity), 0) AS BIGINT) AS units, count(*) AS lines,
       count(DISTINCT c.receipt_id) AS receipts, count(DISTINCT c.customer_id) AS customers,
       min(c.date) AS first_date, max(c.date) AS last_date
FROM clean c LEFT JOIN store_master s ON s.store_id = c.store_id
GROUP BY c.store_id, s.store_name, s.city, s.store_type"""

CUSTOMER_SUMMARY_SQL = _with(*CLEAN_CTES) + f"""SELECT c.customer_id, u.segment, u.loyalty_tier,
       count(DISTINCT c.receipt_id) AS receipts, count(*) AS lines,
       CAST(coalesce(sum(c.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(c.total_value), 0) AS DECIMAL(18,2)) AS revenue,
       min(c.date) AS first_date, max(c.date) AS last_date,
       count(DISTINCT {_week_ending('c.date')}) AS active_weeks
FROM clean c LEFT JOIN customer_master u ON u.cust_id = c.customer_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_id, u.segment, u.loyalty_tier"""

BASKET_STATS_SQL = _with(
    *CLEAN_CTES,
    """first_line AS (
  SELECT receipt_id, store_id, date,
         row_number() OVER (PARTITION BY receipt_id ORDER BY date, store_id NULLS LAST) AS rn
  FROM clean)""",
    """baskets AS (
  SELECT c.receipt_id, f.store_id, strftime(f.date, '%Y-%m') AS month, count(*) AS lines,
         coalesce(sum(c.quantity), 0) AS units, coalesce(sum(c.total_value), 0) AS value
  FROM clean c JOIN first_line f ON f.receipt_id = c.receipt_id AND f.rn = 1
  GROUP BY c.receipt_id, f.store_id, f.date)""",
) + """SELECT store_id, month, count(*) AS receipts,
       CAST(sum(lines) AS DOUBLE) / count(*) AS avg_lines,
       CAST(sum(units) AS DOUBLE) / count(*) AS avg_units,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_value,
       CAST(max(value) AS DECIMAL(18,2)) AS max_value
FROM baskets GROUP BY store_id, month"""

DISCOUNT_BANDS_SQL = _with(*CLEAN_CTES) + """SELECT CASE WHEN discount_pct IS NULL THEN 'unknown'
            WHEN discount_pct = 0 THEN 'none'
            WHEN discount_pct > 0 AND discount_pct <= 10 THEN '0-10'
            WHEN discount_pct > 10 AND discount_pct <= 20 THEN '10-20'
            WHEN discount_pct > 20 AND discount_pct <= 30 THEN '20-30'
            WHEN discount_pct > 30 AND discount_pct <= 40 THEN '30-40'
            WHEN discount_pct > 40 AND discount_pct <= 50 THEN '40-50'
            WHEN discount_pct > 50 THEN '50+' ELSE 'unknown' END AS band,
       count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(18,2)) AS revenue, avg(unit_price) AS avg_unit_price
FROM clean GROUP BY 1"""

_ENRICHED_CTES = CLEAN_CTES + [
    """enriched AS (
  SELECT c.*, k.category, s.store_type, u.segment, u.loyalty_tier, u.city AS city_cust, dayname(c.date) AS weekday
  FROM clean c
  LEFT JOIN sku_master k ON k.sku_id = c.sku_id
  LEFT JOIN store_master s ON s.store_id = c.store_id
  LEFT JOIN customer_master u ON u.cust_id = c.customer_id)"""
]

WEEKDAY_SALES_PATTERN_SQL = _with(*_ENRICHED_CTES) + """SELECT weekday, store_type, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(18,2)) AS revenue, count(DISTINCT date) AS days,
       CAST(CAST(coalesce(sum(total_value), 0) AS DECIMAL(18,2)) AS DOUBLE) / count(DISTINCT date) AS avg_daily_revenue
FROM enriched GROUP BY weekday, store_type"""

CATEGORY_MONTHLY_SALES_SQL = _with(*_ENRICHED_CTES) + """SELECT strftime(date, '%Y-%m') AS month, category, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(18,2)) AS revenue, count(DISTINCT sku_id) AS skus
FROM enriched GROUP BY 1, 2"""

CUSTOMER_SEGMENT_SALES_SQL = _with(*_ENRICHED_CTES) + """SELECT segment, loyalty_tier, city_cust, count(*) AS lines,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT receipt_id) AS receipts
FROM enriched GROUP BY segment, loyalty_tier, city_cust"""

PRICE_REALISATION_SQL = _with(*CLEAN_CTES) + """SELECT c.sku_id, CAST(sum(c.quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(c.total_value), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(coalesce(sum(c.total_value), 0) AS DECIMAL(18,2)) AS DOUBLE) / sum(c.quantity) AS realised_price,
       m.unit_price AS list_price,
       CASE WHEN m.unit_price = 0 THEN NULL
            ELSE CAST(CAST(coalesce(sum(c.total_value), 0) AS DECIMAL(18,2)) AS DOUBLE) / sum(c.quantity) / m.unit_price END AS realisation,
       avg(c.unit_price) AS avg_shelf_price
FROM clean c JOIN sku_master m ON m.sku_id = c.sku_id
WHERE c.quantity > 0 AND m.unit_price IS NOT NULL
GROUP BY c.sku_id, m.unit_price"""

PROMOTION_PERFORMANCE_SQL = _with(*CLEAN_CTES) + """SELECT c.promo_id, p.promo_name, p.promo_type, p.discount_pct, p.target_type,
       count(*) AS lines, CAST(coalesce(sum(c.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(c.total_value), 0) AS DECIMAL(18,2)) AS revenue,
       avg(c.discount_pct) AS avg_discount_pct,
       count(*) FILTER (WHERE c.date BETWEEN p.start_date AND p.end_date) AS in_window_lines
FROM clean c LEFT JOIN promotions p ON p.promo_id = c.promo_id
GROUP BY c.promo_id, p.promo_name, p.promo_type, p.discount_pct, p.target_type"""

_APPLIES = """(p.target_type = 'All'
   OR (p.target_type = 'SKU' AND p.target_value = s.sku_id)
   OR (p.target_type = 'Category' AND p.target_value = s.category)
   OR (p.target_type = 'Brand' AND p.target_value = s.brand))"""

PROMOTION_WEEKLY_FEATURES_SQL = _with(
    *WEEKLY_CTES,
    """cells AS (
  SELECT m.sku_id, m.category, m.brand, CAST(unnest(generate_series(b.first_week, b.last_week, INTERVAL 7 DAY)) AS DATE) AS date
  FROM (SELECT * FROM sku_master WHERE sku_id IS NOT NULL) m, bounds b)""",
    f"""active AS (
  SELECT s.sku_id, s.date, p.promo_id, p.discount_pct,
         greatest(p.start_date, s.date - 6) AS lo, least(p.end_date, s.date) AS hi
  FROM cells s JOIN promotions p
    ON p.start_date <= s.date AND p.end_date >= s.date - 6 AND {_APPLIES})""",
    """days AS (
  SELECT sku_id, date, count(DISTINCT d) AS promo_days FROM (
    SELECT sku_id, date, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM active) GROUP BY sku_id, date)""",
) + """SELECT c.sku_id, c.date,
       CAST(coalesce((SELECT count(*) FROM active a WHERE a.sku_id = c.sku_id AND a.date = c.date), 0) AS INTEGER) AS active_promos,
       coalesce((SELECT max(a.discount_pct) FROM active a WHERE a.sku_id = c.sku_id AND a.date = c.date), 0.0) AS max_discount_pct,
       CAST(coalesce(d.promo_days, 0) AS INTEGER) AS promo_days
FROM cells c LEFT JOIN days d ON d.sku_id = c.sku_id AND d.date = c.date"""

PROMO_TAG_MISMATCHES_SQL = _with(
    *CLEAN_CTES,
    """tagged AS (
  SELECT c.promo_id, c.total_value,
         CASE WHEN c.date < p.start_date OR c.date > p.end_date THEN 'out_of_window'
              WHEN NOT coalesce(p.target_type = 'All'
                   OR (m.sku_id IS NOT NULL AND p.target_type = 'SKU' AND p.target_value = c.sku_id)
                   OR (m.sku_id IS NOT NULL AND p.target_type = 'Category' AND p.target_value = m.category)
                   OR (m.sku_id IS NOT NULL AND p.target_type = 'Brand' AND p.target_value = m.brand), false)
              THEN 'wrong_target' END AS issue
  FROM clean c JOIN promotions p ON p.promo_id = c.promo_id
  LEFT JOIN sku_master m ON m.sku_id = c.sku_id)""",
) + """SELECT promo_id, issue, count(*) AS lines, CAST(coalesce(sum(total_value), 0) AS DECIMAL(18,2)) AS revenue
FROM tagged WHERE issue IS NOT NULL GROUP BY promo_id, issue"""

# ---------------------------------------------------------------- demand

WEEKLY_UNITS_SQL = _with(*WEEKLY_CTES) + "SELECT sku_id, week_ending, units, lines FROM weekly"

SKU_VOLUME_SQL = _with(*WEEKLY_CTES) + "SELECT sku_id, units, lines FROM volume"

WEEK_BOUNDS_SQL = _with(*WEEKLY_CTES) + """SELECT first_week, last_week,
       CAST((last_week - first_week) / 7 + 1 AS INTEGER) AS weeks FROM bounds"""

WEEKLY_DEMAND_PANEL_SQL = _with(*PANEL_CTES) + "SELECT * FROM panel"

TOP_VOLUME_SKUS_SQL = _with(*WEEKLY_CTES) + """SELECT CAST(row_number() OVER (ORDER BY units DESC, sku_id) AS INTEGER) AS rank,
       sku_id, units, sku_id IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL) AS in_master
FROM volume ORDER BY units DESC, sku_id LIMIT 100"""

BEST_SELLERS_SQL = _with(*WEEKLY_CTES) + """SELECT CAST(row_number() OVER (ORDER BY units DESC, sku_id) AS INTEGER) AS rank, sku_id, units
FROM volume ORDER BY units DESC, sku_id LIMIT 10"""

HISTORY_STATE_SQL = _with(*HISTORY_CTES) + "SELECT sku_id, last_week, history FROM history"

RECENT_DEMAND_SQL = _with(*HISTORY_CTES) + "SELECT sku_id, avg_weekly_demand FROM recent"

NEXT_WEEK_FEATURES_SQL = _with(*HISTORY_CTES) + """SELECT h.sku_id, CAST(h.last_week + INTERVAL 7 DAY AS DATE) AS forecast_week,
       CASE WHEN len(h.history) >= 1 THEN h.history[-1] ELSE 0.0 END AS lag_1,
       CASE WHEN len(h.history) >= 2 THEN h.history[-2] ELSE 0.0 END AS lag_2,
       CASE WHEN len(h.history) >= 4 THEN h.history[-4] ELSE 0.0 END AS lag_4,
       CASE WHEN len(h.history) >= 8 THEN h.history[-8] ELSE 0.0 END AS lag_8,
       list_avg(h.history[-4:]) AS roll_mean_4,
       list_avg(h.history[-8:]) AS roll_mean_8,
       list_aggregate(h.history[-8:], 'stddev_pop') AS roll_std_8,
       month(h.last_week + INTERVAL 7 DAY) AS month,
       weekofyear(h.last_week + INTERVAL 7 DAY) AS weekofyear,
       coalesce(m.unit_price, 0.0) AS unit_price, coalesce(m.cost_price, 0.0) AS cost_price
FROM history h LEFT JOIN sku_master m ON m.sku_id = h.sku_id"""

MOVING_AVERAGE_FORECAST_SQL = _with(*FORECAST_CTES) + "SELECT * FROM ma_forecast"

FORECAST_HORIZON_TOTALS_SQL = _with(*FORECAST_CTES) + "SELECT sku_id, forecast_6w_units FROM totals"

HOLDOUT_SPLIT_SQL = _with(*MODEL_SKU_CTES) + """SELECT CASE WHEN date < cutoff THEN 'train' ELSE 'test' END AS split,
       count(*) AS rows, count(DISTINCT sku_id) AS skus, min(date) AS first_week, max(date) AS last_week,
       CAST(min(cutoff) AS DATE) AS cutoff
FROM model_panel GROUP BY 1"""


def _wape(y: str, p: str) -> str:
    return (
        f"100.0 * sum(abs({y} - {p})) / CASE WHEN sum(abs({y})) = 0 THEN 1.0 ELSE sum(abs({y})) END"
    )


SEASONAL_NAIVE_EVALUATION_SQL = _with(*MODEL_SKU_CTES) + f"""SELECT count(*) AS rows,
       {_wape('quantity', 'lag_4')} AS baseline_wape, avg(abs(quantity - lag_4)) AS baseline_mae
FROM model_panel WHERE date >= cutoff"""

SKU_FORECAST_ACCURACY_SQL = _with(*MODEL_SKU_CTES) + f"""SELECT sku_id, count(*) AS weeks, sum(quantity) AS actual_units,
       {_wape('quantity', 'lag_4')} AS naive_wape, avg(abs(quantity - lag_4)) AS naive_mae,
       {_wape('quantity', 'roll_mean_4')} AS ma_wape, avg(abs(quantity - roll_mean_4)) AS ma_mae
FROM model_panel WHERE date >= cutoff GROUP BY sku_id"""

ROLLING_ORIGIN_BACKTEST_NAIVE_SQL = _with(
    *MODEL_SKU_CTES,
    """windows AS (
  SELECT o.origin, CAST(b.last_week - INTERVAL (56 * o.origin) DAY AS DATE) AS cutoff, p.quantity, p.lag_4, p.roll_mean_4
  FROM (SELECT unnest(range(1, 5)) AS origin) o, bounds b, model_panel p
  WHERE p.date >= b.last_week - INTERVAL (56 * o.origin) DAY
    AND p.date <= b.last_week - INTERVAL (56 * o.origin) DAY + INTERVAL 56 DAY)""",
) + f"""SELECT CAST(origin AS INTEGER) AS origin, 'seasonal_naive' AS method, cutoff, count(*) AS rows,
       {_wape('quantity', 'lag_4')} AS wape, avg(abs(quantity - lag_4)) AS mae
FROM windows GROUP BY origin, cutoff
UNION ALL
SELECT CAST(origin AS INTEGER), 'moving_average', cutoff, count(*),
       {_wape('quantity', 'roll_mean_4')}, avg(abs(quantity - roll_mean_4))
FROM windows GROUP BY origin, cutoff"""

# ---------------------------------------------------------------- risk

INVENTORY_POSITION_SQL = _with(*RISK_CTES) + "SELECT * FROM position"

INVENTORY_RISK_BASELINE_SQL = _with(*RISK_CTES) + "SELECT * FROM risk"

ACTION_QUEUE_SQL = _with(*RISK_CTES) + """SELECT CAST(row_number() OVER (ORDER BY stockout_risk DESC, overstock_risk DESC, sku_id) AS INTEGER) AS rank,
       sku_id, sku_name, category, stock_on_hand, avg_weekly_demand, weeks_cover, stockout_risk,
       overstock_risk, action, sales_at_risk, capital_locked
FROM risk ORDER BY stockout_risk DESC, overstock_risk DESC, sku_id LIMIT 100"""

RISK_KPIS_SQL = _with(*RISK_CTES) + """SELECT count(*) FILTER (WHERE action = 'Reorder Now') AS stockout_risk_skus,
       count(*) FILTER (WHERE action = 'Markdown / Clear') AS markdown_skus,
       count(*) FILTER (WHERE action = 'Watch / Volatile') AS watch_skus,
       count(*) FILTER (WHERE action = 'Healthy') AS healthy_skus,
       coalesce(sum(sales_at_risk), 0.0) AS sales_at_risk, coalesce(sum(capital_locked), 0.0) AS capital_locked
FROM risk"""

ACTION_COUNTS_SQL = _with(*RISK_CTES) + """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, action) AS INTEGER) AS position,
       action, count(*) AS skus
FROM risk GROUP BY action"""

CATEGORY_RISK_EXPOSURE_SQL = _with(*RISK_CTES) + """SELECT category, count(*) AS skus,
       count(*) FILTER (WHERE action = 'Reorder Now') AS reorder_skus,
       count(*) FILTER (WHERE action = 'Markdown / Clear') AS markdown_skus,
       count(*) FILTER (WHERE action = 'Watch / Volatile') AS watch_skus,
       CAST(coalesce(sum(stock_on_hand), 0) AS BIGINT) AS stock_on_hand,
       coalesce(sum(sales_at_risk), 0.0) AS sales_at_risk, coalesce(sum(capital_locked), 0.0) AS capital_locked
FROM risk GROUP BY category"""

CATEGORY_OPTIONS_SQL = _with(*RISK_CTES) + """SELECT 1 AS position, 'All' AS category
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY category) + 1 AS INTEGER), category
FROM (SELECT DISTINCT category FROM risk WHERE category IS NOT NULL)"""

UNSCORED_SKUS_SQL = _with(*RISK_CTES) + """SELECT h.sku_id, r.avg_weekly_demand, t.forecast_6w_units
FROM history h
LEFT JOIN recent r ON r.sku_id = h.sku_id
LEFT JOIN totals t ON t.sku_id = h.sku_id
WHERE h.sku_id NOT IN (SELECT sku_id FROM inventory_snapshot WHERE sku_id IS NOT NULL)"""

UNSOLD_SKUS_SQL = _with(*RISK_CTES) + """SELECT m.sku_id, m.category, m.launch_date, m.unit_price, m.cost_price,
       CAST(coalesce(p.stock_on_hand, 0) AS BIGINT) AS stock_on_hand
FROM sku_master m LEFT JOIN position p ON p.sku_id = m.sku_id
WHERE m.sku_id NOT IN (SELECT sku_id FROM clean WHERE sku_id IS NOT NULL)"""

FORECAST_BY_CATEGORY_SQL = _with(*FORECAST_CTES) + "SELECT * FROM ma_forecast"

FORECAST_SKU_CHOICES_SQL = _with(*FORECAST_CTES) + """SELECT CAST(row_number() OVER (ORDER BY sku_id) AS INTEGER) AS position, sku_id
FROM (SELECT DISTINCT sku_id FROM ma_forecast WHERE sku_id IS NOT NULL)
ORDER BY sku_id LIMIT 500"""

# ---------------------------------------------------------------- dashboard

SKU_WEEKLY_HISTORY_SQL = _with(
    *WEEKLY_CTES,
    "pick AS (SELECT sku_id FROM volume ORDER BY units DESC, sku_id LIMIT 1)",
    "w AS (SELECT week_ending AS week, CAST(units AS DOUBLE) AS units FROM weekly WHERE sku_id = (SELECT sku_id FROM pick))",
    "s AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM w)",
) + "SELECT s.week, coalesce(w.units, 0.0) AS units FROM s LEFT JOIN w ON w.week = s.week"


# ---------------------------------------------------------------- stores and stock

_RISK_FORMULAS = RISK_CTES[-3:]

STORE_RISK_CTES = WEEKLY_CTES + [
    """store_weekly AS (
  SELECT store_id, sku_id, """ + _week_ending("date") + """ AS week, sum(quantity) AS units
  FROM clean WHERE store_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL)""",
    """last_weeks AS (
  SELECT CAST(unnest(generate_series(greatest(first_week, last_week - 49), last_week, INTERVAL 7 DAY)) AS DATE) AS week FROM bounds)""",
    """store_stock AS (
  SELECT store_id, sku_id, CAST(coalesce(sum(stock_on_hand), 0) AS BIGINT) AS stock_on_hand,
         CAST(coalesce(sum(reorder_point), 0) AS BIGINT) AS reorder_point, CAST(coalesce(sum(safety_stock), 0) AS BIGINT) AS safety_stock
  FROM inventory_snapshot GROUP BY store_id, sku_id)""",
    """store_ma0 AS (
  SELECT p.store_id, p.sku_id, list(CAST(coalesce(w.units, 0) AS DOUBLE) ORDER BY l.week) AS h
  FROM store_stock p JOIN sku_master m ON m.sku_id = p.sku_id CROSS JOIN last_weeks l
  LEFT JOIN store_weekly w ON w.store_id = p.store_id AND w.sku_id = p.sku_id AND w.week = l.week
  GROUP BY p.store_id, p.sku_id)""",
] + [
    f"store_ma{k} AS (SELECT store_id, sku_id, list_append(h, greatest(0.0, list_avg(h[-4:]))) AS h FROM store_ma{k - 1})"
    for k in range(1, 7)
] + [
    """risk_base AS (
  SELECT p.*, coalesce(list_avg(a.h), 0.0) AS avg_weekly_demand, coalesce(list_sum(f.h[-6:]), 0.0) AS forecast_6w_units,
         m.sku_name, coalesce(m.category, 'Unknown') AS category,
         coalesce(m.unit_price, 0.0) AS unit_price, coalesce(m.cost_price, 0.0) AS cost_price
  FROM store_stock p
  LEFT JOIN store_ma0 a ON a.store_id = p.store_id AND a.sku_id = p.sku_id
  LEFT JOIN store_ma6 f ON f.store_id = p.store_id AND f.sku_id = p.sku_id
  LEFT JOIN sku_master m ON m.sku_id = p.sku_id)""",
    *_RISK_FORMULAS[:2],
    _RISK_FORMULAS[2].replace("risk AS (\n  SELECT sku_id", "store_risk AS (\n  SELECT store_id, sku_id"),
]

STORE_RISK_SCORES_SQL = _with(*STORE_RISK_CTES) + """SELECT store_id, sku_id, sku_name, category, stock_on_hand, reorder_point, safety_stock,
       avg_weekly_demand, forecast_6w_units, unit_price, cost_price, weeks_cover, stockout_risk, overstock_ratio, overstock_risk,
       action, sales_at_risk, capital_locked
FROM store_risk"""

# Every unit is a row here: the n-th needed unit of a SKU meets the n-th spare one.
REPLENISHMENT_PLAN_SQL = _with(
    *STORE_RISK_CTES,
    """needed AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY stockout_risk DESC, store_id) AS n FROM (
    SELECT sku_id, store_id, stockout_risk, cost_price, unnest(range(CAST(ceil(4 * avg_weekly_demand - stock_on_hand) AS BIGINT)))
    FROM store_risk WHERE action = 'Reorder Now' AND 4 * avg_weekly_demand - stock_on_hand > 0))""",
    """spare AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY units DESC, store_id) AS n FROM (
    SELECT sku_id, store_id, floor(stock_on_hand - forecast_6w_units) AS units,
           unnest(range(CAST(floor(stock_on_hand - forecast_6w_units) AS BIGINT)))
    FROM store_risk WHERE action = 'Markdown / Clear' AND stock_on_hand - forecast_6w_units >= 1))""",
) + """SELECT n.sku_id, n.store_id AS to_store, s.store_id AS from_store, count(*) AS units,
       CASE WHEN s.store_id IS NULL THEN count(*) * max(n.cost_price) ELSE 0.0 END AS purchase_cost
FROM needed n LEFT JOIN spare s ON s.sku_id = n.sku_id AND s.n = n.n
GROUP BY n.sku_id, n.store_id, s.store_id"""

SNAPSHOT_CTES = CLEAN_CTES + [
    """snapshots AS (
  SELECT store_id, sku_id, snapshot_date AS date, CAST(sum(stock_on_hand) AS BIGINT) AS stock
  FROM (SELECT store_id, sku_id, snapshot_date, stock_on_hand FROM inventory_history
        UNION SELECT store_id, sku_id, snapshot_date, stock_on_hand FROM inventory_snapshot)
  WHERE stock_on_hand IS NOT NULL GROUP BY ALL)""",
]

LEDGER_CTES = SNAPSHOT_CTES + [
    """periods AS (
  SELECT store_id, sku_id, lag(date) OVER w AS opening_date, date AS closing_date, lag(stock) OVER w AS opening_stock, stock AS closing_stock
  FROM snapshots WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY date))""",
    """ledger AS (
  SELECT p.store_id, p.sku_id, opening_date, closing_date, opening_stock, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold, closing_stock
  FROM periods p LEFT JOIN clean c
    ON c.store_id = p.store_id AND c.sku_id = p.sku_id AND c.date > p.opening_date AND c.date <= p.closing_date
  WHERE opening_date IS NOT NULL GROUP BY ALL)""",
]

STOCK_LEDGER_SQL = _with(*LEDGER_CTES) + """SELECT store_id, sku_id, opening_date, closing_date, opening_stock, units_sold, closing_stock - opening_stock + units_sold AS other_change,
       closing_stock, CASE WHEN units_sold + closing_stock > 0 THEN units_sold / (units_sold + closing_stock) END AS sell_through
FROM ledger"""

STOCKOUT_LOST_SALES_SQL = _with(
    *LEDGER_CTES,
    """weeks AS (
  SELECT store_id, sku_id, closing_date, greatest(units_sold, 0) AS units, opening_stock <= 0 AND closing_stock <= 0 AS empty
  FROM ledger WHERE closing_date - opening_date = 7)""",
    "usual AS (SELECT store_id, sku_id, coalesce(avg(units) FILTER (WHERE NOT empty), 0.0) AS usual FROM weeks GROUP BY ALL)",
    """losses AS (
  SELECT w.sku_id, closing_date, count(*) FILTER (WHERE empty) AS empty_stores, CAST(sum(units) AS BIGINT) AS units_sold,
         sum(greatest(usual - units, 0.0)) FILTER (WHERE empty) AS lost_units
  FROM weeks w JOIN usual u ON u.store_id = w.store_id AND u.sku_id = w.sku_id GROUP BY ALL)""",
) + """SELECT l.*, lost_units * coalesce(m.unit_price, 0.0) AS lost_revenue
FROM losses l LEFT JOIN sku_master m ON m.sku_id = l.sku_id WHERE empty_stores > 0"""

REORDER_POINT_REVIEW_SQL = _with(
    *STORE_RISK_CTES[: STORE_RISK_CTES.index(next(c for c in STORE_RISK_CTES if c.startswith("last_weeks")))],
    """year_weeks AS (
  SELECT CAST(unnest(generate_series(greatest(first_week, last_week - 364), last_week, INTERVAL 7 DAY)) AS DATE) AS week FROM bounds)""",
    """points AS (SELECT store_id, sku_id, max(reorder_point) AS reorder_point FROM inventory_snapshot GROUP BY ALL)""",
    """periods AS (
  SELECT p.store_id, p.sku_id, p.reorder_point, coalesce(a.units, 0) + coalesce(b.units, 0) AS demand
  FROM points p JOIN year_weeks y ON y.week > (SELECT min(week) FROM year_weeks)
  LEFT JOIN store_weekly a ON a.store_id = p.store_id AND a.sku_id = p.sku_id AND a.week = y.week
  LEFT JOIN store_weekly b ON b.store_id = p.store_id AND b.sku_id = p.sku_id AND b.week = y.week - 7)""",
) + """SELECT store_id, sku_id, reorder_point, count(*) AS periods, CAST(max(demand) AS BIGINT) AS max_demand,
       CASE WHEN reorder_point IS NOT NULL THEN count(*) FILTER (WHERE demand <= reorder_point) / count(*) END AS covered_share,
       CAST(greatest(0, quantile_disc(demand, 0.95)) AS BIGINT) AS needed_point
FROM periods GROUP BY store_id, sku_id, reorder_point"""

STOCKOUT_RISK_BACKTEST_SQL = _with(
    *SNAPSHOT_CTES,
    """demand AS (
  SELECT s.store_id, s.sku_id, s.date, s.stock, coalesce(sum(c.quantity), 0) / 8.0 AS weekly
  FROM snapshots s LEFT JOIN clean c
    ON c.store_id = s.store_id AND c.sku_id = s.sku_id AND c.date > s.date - 56 AND c.date <= s.date
  WHERE s.stock > 0 AND s.date <= (SELECT max(date) FROM snapshots) - 28 GROUP BY ALL)""",
    """outcomes AS (
  SELECT d.store_id, d.sku_id, d.date, 1 - CASE WHEN weekly = 0 THEN 99.0 ELSE d.stock / weekly END / 4 >= 0.5 AS flagged, min(l.stock) <= 0 AS ran_out
  FROM demand d JOIN snapshots l ON l.store_id = d.store_id AND l.sku_id = d.sku_id AND l.date > d.date AND l.date <= d.date + 28
  GROUP BY d.store_id, d.sku_id, d.date, flagged)""",
) + """SELECT date AS snapshot_date, flagged, count(*) AS scored, count(*) FILTER (WHERE ran_out) AS ran_out,
       count(*) FILTER (WHERE ran_out) / count(*) AS ran_out_share
FROM outcomes GROUP BY date, flagged"""

NET_WEEKLY_DEMAND_SQL = _with(
    *CLEAN_CTES,
    "lines AS (SELECT * FROM clean WHERE sku_id IS NOT NULL AND quantity IS NOT NULL)",
    """links AS (
  SELECT return_receipt_id, sku_id, min(sale_receipt_id) AS sale_receipt_id FROM return_links
  WHERE sale_receipt_id IS NOT NULL GROUP BY ALL)""",
    """resolved AS (
  SELECT l.sku_id, l.quantity, l.date, coalesce(CASE WHEN l.quantity < 0 THEN (
           SELECT min(s.date) FROM links k JOIN lines s ON s.receipt_id = k.sale_receipt_id AND s.sku_id = k.sku_id AND s.quantity > 0
           WHERE k.return_receipt_id = l.receipt_id AND k.sku_id = l.sku_id) END, l.date) AS counted
  FROM lines l)""",
    f"dated AS (SELECT sku_id, quantity, {_week_ending('date')} AS own_week, {_week_ending('counted')} AS week_ending FROM resolved)",
) + """SELECT sku_id, week_ending, CAST(coalesce(sum(quantity) FILTER (WHERE quantity >= 0), 0) AS BIGINT) AS sold_units,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0 AND own_week <> week_ending), 0) AS BIGINT) AS moved_units,
       CAST(sum(quantity) AS BIGINT) AS net_units
FROM dated GROUP BY sku_id, week_ending"""

PROMOTION_LIFT_SQL = _with(
    *PANEL_CTES,
    f"""active AS (
  SELECT s.sku_id, s.date, s.quantity, p.promo_id
  FROM (SELECT d.*, m.brand FROM panel d JOIN sku_master m ON m.sku_id = d.sku_id) s JOIN promotions p
    ON p.start_date <= s.date AND p.end_date >= s.date - 6 AND p.start_date <= p.end_date AND {_APPLIES})""",
    "free AS (SELECT sku_id, date, quantity FROM panel ANTI JOIN active USING (sku_id, date))",
    """promoted AS (
  SELECT promo_id, sku_id, count(*) AS weeks, sum(quantity) AS units, min(date) AS first_week, max(date) AS last_week
  FROM active GROUP BY promo_id, sku_id)""",
    """compared AS (
  SELECT p.promo_id, p.sku_id, p.weeks, p.units, avg(f.quantity) AS normal
  FROM promoted p LEFT JOIN free f ON f.sku_id = p.sku_id
    AND ((f.date < p.first_week AND f.date >= p.first_week - 28) OR (f.date > p.last_week AND f.date <= p.last_week + 28))
  GROUP BY ALL)""",
    """sums AS (
  SELECT p.promo_id, count(c.normal) AS skus, count(c.sku_id) - count(c.normal) AS skipped_skus,
         CAST(coalesce(sum(c.weeks) FILTER (WHERE normal IS NOT NULL), 0) AS BIGINT) AS sku_weeks,
         coalesce(sum(c.units) FILTER (WHERE normal IS NOT NULL), 0.0) AS promo_units, coalesce(sum(normal * weeks), 0.0) AS baseline_units
  FROM promotions p LEFT JOIN compared c ON c.promo_id = p.promo_id GROUP BY p.promo_id)""",
) + """SELECT *, CASE WHEN baseline_units > 0 THEN 100.0 * (promo_units - baseline_units) / baseline_units END AS lift_pct FROM sums"""

FORECAST_BACKTEST_BY_CATEGORY_SQL = _with(
    *MODEL_SKU_CTES,
    """origins AS (
  SELECT o.origin, b.last_week - 56 * o.origin AS cutoff
  FROM (SELECT CAST(unnest(range(1, 5)) AS INTEGER) AS origin) o, bounds b WHERE b.last_week - 56 * o.origin > b.first_week)""",
    """back0 AS (
  SELECT o.origin, o.cutoff, p.sku_id, list(p.quantity ORDER BY p.date) AS h
  FROM panel p ANTI JOIN model_skus USING (sku_id) JOIN origins o ON p.date < o.cutoff AND p.date >= o.cutoff - 56
  GROUP BY ALL)""",
    *[f"back{k} AS (SELECT origin, cutoff, sku_id, list_append(h, greatest(0.0, list_avg(h[-4:]))) AS h FROM back{k - 1})" for k in range(1, 7)],
    """predicted AS (
  SELECT f.origin, f.cutoff, coalesce(a.category, 'Unknown') AS category, a.sku_id, a.date, a.quantity AS y, f.h[len(f.h) - 5 + (a.date - f.cutoff) // 7] AS p
  FROM back6 f JOIN panel a ON a.sku_id = f.sku_id AND a.date >= f.cutoff AND a.date <= f.cutoff + 35)""",
    f"""by_sku AS (
  SELECT origin, cutoff, category, count(DISTINCT sku_id) AS skus, count(*) AS rows, sum(y) AS actual_units, sum(p) AS forecast_units,
         {_wape('y', 'p')} AS sku_wape
  FROM predicted GROUP BY ALL)""",
    f"""by_week AS (
  SELECT origin, category, {_wape('y', 'p')} AS category_wape
  FROM (SELECT origin, category, date, sum(y) AS y, sum(p) AS p FROM predicted GROUP BY ALL) GROUP BY origin, category)""",
) + """SELECT CAST(origin AS INTEGER) AS origin, cutoff, category, skus, rows, actual_units, forecast_units, sku_wape, category_wape
FROM by_sku JOIN by_week USING (origin, category)"""

PLANNER_CATEGORY_ACTIONS_SQL = _with(
    *RISK_CTES,
    "chart AS (SELECT category, action, sales_at_risk, capital_locked FROM risk WHERE category <> 'All' UNION ALL SELECT 'All', action, sales_at_risk, capital_locked FROM risk)",
) + """SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, action) AS INTEGER) AS position, action,
       count(*) AS skus, sum(sales_at_risk) AS sales_at_risk, sum(capital_locked) AS capital_locked
FROM chart GROUP BY category, action"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job whose result SQL can state exactly."""
    return {
        "clean_sales_lines": CLEAN_SALES_LINES_SQL,
        "rejected_sales_lines": REJECTED_SALES_LINES_SQL,
        "invalid_sale_dates": INVALID_SALE_DATES_SQL,
        "ingest_summary": INGEST_SUMMARY_SQL,
        "column_profile": COLUMN_PROFILE_SQL,
        "enrich_sales_lines": ENRICH_SALES_LINES_SQL,
        "sales_calendar": SALES_CALENDAR_SQL,
        "orphan_keys": ORPHAN_KEYS_SQL,
        "inventory_quality": INVENTORY_QUALITY_SQL,
        "sku_master_quality": SKU_MASTER_QUALITY_SQL,
        "sales_kpis": SALES_KPIS_SQL,
        "monthly_revenue": MONTHLY_REVENUE_SQL,
        "monthly_revenue_dense": MONTHLY_REVENUE_DENSE_SQL,
        "channel_mix": CHANNEL_MIX_SQL,
        "store_performance": STORE_PERFORMANCE_SQL,
        "customer_summary": CUSTOMER_SUMMARY_SQL,
        "basket_stats": BASKET_STATS_SQL,
        "discount_bands": DISCOUNT_BANDS_SQL,
        "weekday_sales_pattern": WEEKDAY_SALES_PATTERN_SQL,
        "category_monthly_sales": CATEGORY_MONTHLY_SALES_SQL,
        "customer_segment_sales": CUSTOMER_SEGMENT_SALES_SQL,
        "price_realisation": PRICE_REALISATION_SQL,
        "promotion_performance": PROMOTION_PERFORMANCE_SQL,
        "promotion_weekly_features": PROMOTION_WEEKLY_FEATURES_SQL,
        "promo_tag_mismatches": PROMO_TAG_MISMATCHES_SQL,
        "weekly_units": WEEKLY_UNITS_SQL,
        "sku_volume": SKU_VOLUME_SQL,
        "week_bounds": WEEK_BOUNDS_SQL,
        "weekly_demand_panel": WEEKLY_DEMAND_PANEL_SQL,
        "top_volume_skus": TOP_VOLUME_SKUS_SQL,
        "best_sellers": BEST_SELLERS_SQL,
        "history_state": HISTORY_STATE_SQL,
        "recent_demand": RECENT_DEMAND_SQL,
        "next_week_features": NEXT_WEEK_FEATURES_SQL,
        "moving_average_forecast": MOVING_AVERAGE_FORECAST_SQL,
        "forecast_horizon_totals": FORECAST_HORIZON_TOTALS_SQL,
        "holdout_split": HOLDOUT_SPLIT_SQL,
        "seasonal_naive_evaluation": SEASONAL_NAIVE_EVALUATION_SQL,
        "sku_forecast_accuracy": SKU_FORECAST_ACCURACY_SQL,
        "rolling_origin_backtest_naive": ROLLING_ORIGIN_BACKTEST_NAIVE_SQL,
        "inventory_position": INVENTORY_POSITION_SQL,
        "inventory_risk_baseline": INVENTORY_RISK_BASELINE_SQL,
        "action_queue": ACTION_QUEUE_SQL,
        "risk_kpis": RISK_KPIS_SQL,
        "action_counts": ACTION_COUNTS_SQL,
        "category_risk_exposure": CATEGORY_RISK_EXPOSURE_SQL,
        "category_options": CATEGORY_OPTIONS_SQL,
        "unscored_skus": UNSCORED_SKUS_SQL,
        "unsold_skus": UNSOLD_SKUS_SQL,
        "forecast_by_category": FORECAST_BY_CATEGORY_SQL,
        "forecast_sku_choices": FORECAST_SKU_CHOICES_SQL,
        "sku_weekly_history": SKU_WEEKLY_HISTORY_SQL,
        "store_risk_scores": STORE_RISK_SCORES_SQL,
        "replenishment_plan": REPLENISHMENT_PLAN_SQL,
        "stock_ledger": STOCK_LEDGER_SQL,
        "stockout_lost_sales": STOCKOUT_LOST_SALES_SQL,
        "reorder_point_review": REORDER_POINT_REVIEW_SQL,
        "stockout_risk_backtest": STOCKOUT_RISK_BACKTEST_SQL,
        "net_weekly_demand": NET_WEEKLY_DEMAND_SQL,
        "promotion_lift": PROMOTION_LIFT_SQL,
        "forecast_backtest_by_category": FORECAST_BACKTEST_BY_CATEGORY_SQL,
        "planner_category_actions": PLANNER_CATEGORY_ACTIONS_SQL,
    }
