"""Builders for small hand-made frames used across tests."""

from __future__ import annotations

import datetime as dt

from shelfcast.sources import SCHEMAS

LOADED = dt.datetime(2024, 1, 2, 3, 0, 0)


def raw_line(
    date="2024-01-01", receipt_id=1, store_id="ST01", sku_id="SKU1", customer_id="C1", quantity="1",
    unit_price=10.0, total_value="10.00", channel="In-Store", discount_pct=0.0, promo_id=None, loaded_at=LOADED,
):
    """One raw extract line; arguments override the defaults."""
    return (receipt_id, date, store_id, sku_id, customer_id, quantity, unit_price, total_value,
            channel, discount_pct, promo_id, loaded_at)


def raw_frame(spark, lines):
    return spark.createDataFrame(lines, SCHEMAS["receipt_lines"])


def sku_frame(spark, rows):
    """rows: (sku_id, category, unit_price, cost_price) tuples."""
    full = [(s, f"name {s}", c, "sub", "brand", u, k, dt.date(2020, 1, 1)) for s, c, u, k in rows]
    return spark.createDataFrame(full, SCHEMAS["sku_master"])
