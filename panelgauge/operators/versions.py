"""SCD Type 2 history of entity attributes, built from observations that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.errors import InvalidHistoryError
from panelgauge.operators.changes import detect_value_changes

BEFORE_ALL, AFTER_ALL = -(2**63), 2**63 - 1


def build_scd2_history(
    df: DataFrame, entity: str, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse an entity's consecutive observations with equal attributes into one version.

    Comparison is null-safe, and the input must be unique per entity and `time_col`. `version_no`
    starts at 1. `valid_from` and `last_seen` are the version's first and last observation times,
    and `valid_to` is the start of the next version, or null. No single task receives all of an
    entity's rows, even for heavily skewed keys.
    """

    def event_columns(order: Column, state: Column, timestamp: Column) -> list[Column]:
        value = F.struct(
            F.struct(state.alias("of")).alias("state"), timestamp.alias("at")
        )
        return [F.col(entity), order.alias("order"), value.alias("value")]

    # Pad each entity with sentinel rows so that every version starts and ends with a change.
    bounds = F.explode(F.lit([BEFORE_ALL, AFTER_ALL]))
    sentinels = (
        df.select(entity)
        .distinct()
        .select(*event_columns(bounds, F.lit(None), F.lit(None)))
    )
    events = df.select(
        *event_columns(F.unix_micros(time_col), F.struct(*attributes), F.col(time_col))
    )
    changes = detect_value_changes(
        events.union(sentinels), [entity], ["order"], lambda value: value.state
    )

    version_no = F.col("change_no").cast("int")
    join_keys = [entity, "version_no"]
    version_starts = changes.select(entity, version_no, "value.state.of.*", "value.at")
    version_ends = changes.select(
        entity, version_no - 1, "previous_value.at", "value.at"
    )
    return version_starts.toDF(*join_keys, *attributes, "valid_from").join(
        version_ends.toDF(*join_keys, "last_seen", "valid_to"), join_keys
    )


def validate_scd2_history(versions: DataFrame, entity: str) -> None:
    """Raise `InvalidHistoryError` unless each entity has one open version and no overlaps."""
    version_no = F.col("version_no")
    join_keys = [entity, "version_no"]
    next_versions = versions.select(entity, version_no - 1, "valid_from").toDF(
        *join_keys, "next_from"
    )
    is_valid = F.expr(
        "valid_to <=> next_from AND valid_from <= last_seen AND (last_seen < valid_to) IS NOT FALSE"
    )
    invalid_entities = (
        versions.join(next_versions, join_keys, "left")
        .groupBy(entity)
        .agg(
            (F.bool_and(is_valid) & (F.count_if(F.isnull("valid_to")) == 1)).alias(
                "sound"
            )
        )
        .filter(~F.col("sound"))
    )
    count, example = invalid_entities.agg(F.count("*"), F.min(entity)).first()
    if count:
        raise InvalidHistoryError(
            f"{count} histories overlap or aren't open once, such as {example!r}"
        )
