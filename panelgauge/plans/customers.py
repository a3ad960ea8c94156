"""The imputation, weighting, scoring and ranking pipeline applied to a customer panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelgauge.operators.ranking import with_rank
from panelgauge.operators.scoring import score_panel
from panelgauge.sources.sales import (
    CUSTOMER_PANEL_SPEC,
    build_customer_attributes,
    build_customer_panel,
)
from panelgauge.sources.tables import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    REGION,
    read_input,
)


def customer_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and line items into six features per customer and year."""
    orders, line_items = (
        read_input(spark, data_dir, table) for table in (ORDERS, LINEITEM)
    )
    return build_customer_panel(orders, line_items)


def customer_panel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by composite score in the latest year."""
    latest = score_panel(
        customer_year_panel(spark, data_dir), CUSTOMER_PANEL_SPEC
    ).latest
    ranked = with_rank(
        latest.select(*CUSTOMER_PANEL_SPEC.key, "score"), "global_rank", "score"
    )
    dimensions = (
        read_input(spark, data_dir, table) for table in (CUSTOMER, NATION, REGION)
    )
    return ranked.join(
        build_customer_attributes(*dimensions), "entity_id", "left"
    ).select(
        "entity_id", "entity_name", "region", "tier", "year", "score", "global_rank"
    )
