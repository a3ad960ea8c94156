"""Build a customer-year panel from orders and line items, to reuse the scoring on sales data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.functions.numbers import finite, round_half_away
from panelgauge.operators.periods import lag_one_period
from panelgauge.spec import PanelSpec

CUSTOMER_PANEL_SPEC = PanelSpec(
    entity="entity_id",
    period="year",
    features=(
        "spend",
        "spend_growth_pct",
        "avg_quantity",
        "return_discount_pct",
        "tax_offset",
        "open_line_pct",
    ),
)

# Tax is measured in percentage points above this rate.
STANDARD_TAX_PCT = 4


def build_customer_panel(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return one row per customer and calendar year with at least one order.

    Line items are pre-aggregated to sums and counts per order, so the join key is unique on both
    sides, regardless of order or customer size.
    """
    measures = {
        "avg_quantity": finite(F.col("l_quantity")),
        "return_discount_pct": F.when(
            F.col("l_returnflag") == "R", _to_hundredths("l_discount")
        ),
        "tax_offset": _to_hundredths("l_tax") - STANDARD_TAX_PCT,
        "open_line_pct": F.when(F.col("l_linestatus") == "O", 100.0).otherwise(0.0),
    }
    per_order = line_items.groupBy(F.col("l_orderkey").alias("order_key")).agg(
        *[F.sum(value).alias(f"{name}_sum") for name, value in measures.items()],
        *[F.count(value).alias(f"{name}_count") for name, value in measures.items()],
    )
    valid_orders = orders.dropna(subset=["o_custkey", "o_orderdate"]).select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("entity_id"),
        F.year("o_orderdate").alias("year"),
        _to_hundredths("o_totalprice").cast("long").alias("cents"),
    )
    means = [
        F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(m) for m in measures
    ]
    per_year = (
        valid_orders.join(per_order, "order_key", "left")
        .groupBy(*CUSTOMER_PANEL_SPEC.key)
        .agg(F.sum("cents").alias("cents"), *means)
        .withColumn(
            "before",
            lag_one_period(
                "cents", [CUSTOMER_PANEL_SPEC.entity], CUSTOMER_PANEL_SPEC.period
            ),
        )
    )
    cents = F.col("cents")
    previous_cents = F.col("before")
    growth = F.try_divide((cents - previous_cents) * 200.0, cents + previous_cents)
    return per_year.withColumns(
        {"spend": cents / 100, "spend_growth_pct": growth}
    ).select(*CUSTOMER_PANEL_SPEC.columns)


def build_customer_attributes(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return each customer's name, region and tier. Unmatched foreign keys give a null region."""
    return (
        customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left")
        .select("c_custkey", "c_name", "r_name", "c_mktsegment")
        .toDF("entity_id", "entity_name", "region", "tier")
    )


def _to_hundredths(column: str) -> Column:
    return round_half_away(finite(F.col(column)) * 100)
