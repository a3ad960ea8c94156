"""The declared schema and key of every table that the jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelgauge.economy import FEATURES
from panelgauge.errors import SchemaMismatchError
from panelgauge.operators.placement import SEGMENT_MODEL_SCHEMA
from panelgauge.operators.scoring import MODEL_SCHEMA


@dataclass(frozen=True)
class Table:
    """A table definition with a name, a DDL schema and an optional unique `key`.

    If `compression` is not set, writes use the session's default codec.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    compression: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame, **options) -> Table:
        """Define a table from a DataFrame's schema, for query results with no declared schema."""
        return cls(name, df.schema.toNullable().toDDL(), **options)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def unchecked(self) -> Table:
        """Return a copy without the key, for writers that already guarantee uniqueness."""
        return replace(self, key=())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in order, without casting. Raise on a schema mismatch."""
        actual_types = dict(df.dtypes)
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if mismatches := [
            f"{name} {dtype}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]:
            raise SchemaMismatchError(
                f"rows for {self.name} lack {', '.join(mismatches)}"
            )
        return df.select(*expected_types)


def input_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table, which may be a Parquet file or a folder."""
    return f"{data_dir}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(input_path(data_dir, table))


_FEATURES_DDL = ", ".join(f"{name} DOUBLE" for name in FEATURES)
_RESPONSE_DDL = "page_no INT, http_status INT, fetched_at TIMESTAMP, body STRING"
_SCORES_DDL = (
    "country_code STRING, country_name STRING, region STRING, income_level STRING, year INT,"
    f" {_FEATURES_DDL}, score DOUBLE, segment_id INT, segment_name STRING"
)
_MOVERS_DDL = (
    "country_code STRING, country_name STRING, score_start DOUBLE, score_end DOUBLE,"
    " improvement DOUBLE"
)
_PANEL_DDL = f"country_code STRING, country_name STRING, year INT, {_FEATURES_DDL}"
_COUNTRY_YEAR_KEY = ("country_code", "year")
# Every refresh rewrites the yearly tables and retains the old files, so use zstd to save space.
_YEAR_PARTITION_OPTIONS = {"partition_by": ("year",), "compression": "zstd"}

# Configuration.
INDICATOR_CATALOG = Table(
    "indicator_catalog",
    "indicator_code STRING, feature STRING, feature_order INT, display_label STRING,"
    " is_core BOOLEAN",
)
DASHBOARD_SELECTIONS = Table(
    "dashboard_selections",
    "selection_id BIGINT, slice_years ARRAY<INT>, regions ARRAY<STRING>,"
    " income_levels ARRAY<STRING>, country_names ARRAY<STRING>, name_search STRING",
)
DOWNLOAD_REQUESTS = Table(
    "download_requests", "request_id BIGINT, indicator_code STRING"
)

# Raw landing tables.
COUNTRY_PAGES = Table("country_pages", f"page_id BIGINT, {_RESPONSE_DDL}")
INDICATOR_PAGES = Table(
    "indicator_pages",
    f"page_id BIGINT, request_id BIGINT, indicator_code STRING, {_RESPONSE_DDL}",
)
OBSERVATIONS = Table(
    "observations",
    "record_id BIGINT, indicator_code STRING, country_code STRING, country_name STRING, year INT,"
    " value DOUBLE, fetched_at TIMESTAMP",
)

# The star schema. The raw fact table has no unique key, because it may retain reloaded rows.
DIM_COUNTRY = Table(
    "dim_country",
    "code STRING, name STRING, region STRING, income_level STRING",
    key=("code",),
)
DIM_YEAR = Table("dim_year", "year INT", key=("year",))
FACT_ECONOMIC = Table(
    "fact_economic", f"id BIGINT, {_PANEL_DDL}", **_YEAR_PARTITION_OPTIONS
)
FACT_SCORES = Table(
    "fact_scores",
    f"id BIGINT, {_SCORES_DDL}",
    key=_COUNTRY_YEAR_KEY,
    **_YEAR_PARTITION_OPTIONS,
)
MOVERS = Table("movers", f"id BIGINT, {_MOVERS_DDL}", key=("country_code",))
STAR_SCHEMA = (DIM_COUNTRY, DIM_YEAR, FACT_ECONOMIC, FACT_SCORES, MOVERS)

# Auxiliary tables that the jobs maintain alongside the star schema.
SCORE_MODEL = Table("score_model", MODEL_SCHEMA)
SEGMENT_MODEL = Table("segment_model", SEGMENT_MODEL_SCHEMA)
FILLED_PANEL = Table("filled_panel", _PANEL_DDL, partition_by=("year",))
SUPERSEDED_FACTS = Table("superseded_facts", FACT_ECONOMIC.ddl)
QUARANTINED_PAGES = Table(
    "quarantined_pages",
    "feed STRING, page_id BIGINT, http_status INT, reason STRING, body STRING",
)
QUARANTINED_RECORDS = Table(
    "quarantined_records",
    "feed STRING, page_id BIGINT, record_no INT, indicator_code STRING, country_code STRING,"
    " reason STRING, raw_record STRING",
)
QUARANTINED_OBSERVATIONS = Table(
    "quarantined_observations", f"{OBSERVATIONS.ddl}, reason STRING"
)

# Exports for spreadsheets and dashboard tools.
PANEL_CSV = Table("panel_csv", _PANEL_DDL, file_format="csv")
SCORES_CSV = Table("scores_csv", _SCORES_DDL, file_format="csv")
MOVERS_CSV = Table("movers_csv", _MOVERS_DDL, file_format="csv")

# Sales data. Only the columns needed for the customer panel are declared.
ORDERS = Table(
    "orders",
    "o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ",
)
LINEITEM = Table(
    "lineitem",
    "l_orderkey BIGINT, l_quantity DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING,"
    " l_linestatus STRING",
)
CUSTOMER = Table(
    "customer", "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_mktsegment STRING"
)
NATION = Table("nation", "n_nationkey INT, n_regionkey INT")
REGION = Table("region", "r_regionkey INT, r_name STRING")
