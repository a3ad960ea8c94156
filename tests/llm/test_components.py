"""Test that query planning for connected components does not get costlier with each iteration."""

from panelgauge.llm.components import connected_components
from tests.support import assert_same_rows


def test_plan_size_estimate_does_not_compound_across_iterations(spark):
    labels = connected_components(spark.range(15).selectExpr("id", "id + 1 AS next"))
    assert_same_rows(labels, [(node, 0) for node in range(16)])
    estimate = labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert estimate.bit_length() <= 64
