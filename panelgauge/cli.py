"""The command line: one sub-command per job, for people and for schedulers."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelgauge.economy import FEATURES, RESCORE_FEATURES
from panelgauge.errors import PanelError
from panelgauge.jobs import (
    backfill,
    charts,
    dashboard_data,
    download,
    exports,
    full_run,
    history,
    ingest,
    maintenance,
    report_pack,
    serving,
)
from panelgauge.jobs.rescore import rescore_stored_facts, write_rescore
from panelgauge.plans.registry import QUERIES
from panelgauge.reporting import measures
from panelgauge.reporting.slicers import Slicers
from panelgauge.runtime import build_session, create_local_dataframe
from panelgauge.sources import tables
from panelgauge.sources.catalog import Catalog
from panelgauge.sources.jdbc import Database
from panelgauge.sources.service import PagedService
from panelgauge.sources.transport import HttpTransport
from panelgauge.sources.warehouse import Warehouse
from panelgauge.streaming import cards, monitor, pages, panel
from panelgauge.streaming.batches import read_parquet_stream

log = logging.getLogger(__name__)

UPDATE_JOBS = {
    "dimension": maintenance.add_listed_countries,
    "append": maintenance.append_feed,
    "upsert": maintenance.merge_feed,
}
CARDS = {
    "cards": measures.cards,
    "period_change": measures.period_change,
    "top_entity": measures.top_entity,
}
VISUALS = {
    "entity_means": measures.entity_means,
    "score_bands": measures.score_bands,
    "trend": measures.trend,
    "segment_counts": measures.segment_counts,
    "tier_by_segment": measures.tier_by_segment,
    "scatter": measures.scatter,
}
STREAM_INPUTS = {
    "parse": tables.INDICATOR_PAGES,
    "dimension": tables.COUNTRY_PAGES,
    "monitor": tables.OBSERVATIONS,
    "panel": tables.OBSERVATIONS,
    "rescore": tables.OBSERVATIONS,
    "cards": tables.OBSERVATIONS,
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelgauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        result = options.command(spark, options)
    except PanelError as refusal:
        log.error("%s", refusal)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelgauge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command, *, data: bool = True, warehouse: bool = True
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        if data:
            sub.add_argument("--data", required=True, help="folder of the input tables")
        if warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="root folder of the warehouse"
            )
        sub.add_argument(
            "--master", help="Spark master, if spark-submit doesn't set it"
        )
        sub.add_argument(
            "--output", help="write the result to this new folder; don't show it"
        )
        sub.add_argument("--show", type=int, default=20, help="how many rows to show")
        return sub

    sub = add(_download, warehouse=False)
    sub.add_argument("--url", required=True, help="base address of the service")
    sub.add_argument("--timeout", type=float, default=PagedService.timeout)
    sub.add_argument("--pause", type=float, default=PagedService.pause)
    sub.add_argument(
        "--max-tasks", type=int, default=8, help="how many calls may run at once"
    )
    sub.add_argument(
        "--calls-per-second",
        type=float,
        default=PagedService.calls_per_second,
        help="the budget of all tasks together",
    )
    sub.add_argument(
        "--resume", action="store_true", help="only fetch pages that are lacking"
    )
    add(_ingest)
    sub = add(_rescore, data=False)
    sub.add_argument(
        "--data", help="take facts and dimension from here, not from the warehouse"
    )
    sub.add_argument(
        "--features", nargs="+", choices=FEATURES, default=RESCORE_FEATURES
    )
    add(_charts)
    sub = add(_run)
    sub.add_argument("--run-id", required=True, help="give the same id again to resume")
    sub.add_argument("--stop-after", help="a step, such as rescore/scores")
    add(_reports, data=False)
    add(_refresh)
    add(_pages)
    add(_backfill).add_argument(
        "--months",
        nargs="+",
        type=date.fromisoformat,
        help="first days, such as 2023-07-01",
    )
    add(_views, data=False)
    sub = add(_export, data=False)
    sub.add_argument("--data", help="first score and publish the facts in this folder")
    sub.add_argument(
        "--status", action="store_true", help="only tell which exports are current"
    )
    add(_history)
    sub = add(_update)
    sub.add_argument("kind", choices=UPDATE_JOBS)
    sub.add_argument(
        "--repeat", action="store_true", help="check that a second load has no effect"
    )
    sub = add(_mirror, data=False)
    sub.add_argument("--jdbc-url", required=True)
    sub.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with user, password and so on"
    )
    sub = add(_stream)
    sub.add_argument("kind", choices=STREAM_INPUTS)
    sub.add_argument(
        "--source", required=True, help="folder in which Parquet files arrive"
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    sub.add_argument("--files-per-batch", type=int)
    add(_query, warehouse=False).add_argument("name", choices=QUERIES, metavar="name")
    sub = add(_measure, data=False)
    sub.add_argument("name", choices=["rows", "options", *CARDS, *VISUALS])
    sub.add_argument("--years", nargs="+", type=int, default=())
    for slicer in ("--regions", "--income-levels", "--countries"):
        sub.add_argument(slicer, nargs="+", default=())
    sub.add_argument(
        "--search", default="", help="text that the country's name must contain"
    )
    sub.add_argument(
        "--by",
        nargs="+",
        choices=["region", "income_level"],
        default=(),
        help="split a card",
    )
    add(_sql, data=False).add_argument("statement")
    sub = add(_tables, data=False)
    sub.add_argument(
        "--superseded", action="store_true", help="print the folders no longer in use"
    )
    return parser


def _download(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch the country list and all catalogued indicators, and land the responses."""
    service = PagedService(
        HttpTransport(options.url),
        timeout=options.timeout,
        pause=options.pause,
        max_tasks=options.max_tasks,
        calls_per_second=options.calls_per_second,
    )
    if options.resume:
        return download.resume_download(spark, service, options.data).lacking
    return download.download(
        spark, Catalog.read(spark, options.data), service, options.data
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Recreate the star schema, with scores and movers, from the landed responses."""
    return ingest.ingest_and_score(spark, options.data, options.warehouse)


def _rescore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refit on chosen features and replace scores, movers and their exports."""
    if options.data:
        return rescore_stored_facts(
            spark, options.data, options.warehouse, options.features
        )
    with exports.publishing(Warehouse(spark, options.warehouse)) as draft:
        facts = draft.read(tables.FACT_ECONOMIC)
        dimension = draft.read(tables.DIM_COUNTRY)
        write_rescore(draft, facts, dimension, options.features)
    return draft.read(tables.FACT_SCORES)


def _charts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the data of the six charts from the stored scores."""
    warehouse = Warehouse(spark, options.warehouse)
    labels = Catalog.read(spark, options.data).labels
    charts.write_charts(warehouse.current(), warehouse.outputs, labels)
    return charts.read_chart_items(warehouse.outputs)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest, rescore and write the chart data, skipping stages that have finished."""
    warehouse = Warehouse(spark, options.warehouse)
    ran = full_run.run_stages(
        warehouse, options.data, options.run_id, options.stop_after
    )
    log.info("ran %s", ", ".join(ran) or "nothing")


def _reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the eight reports from the stored tables."""
    release = Warehouse(spark, options.warehouse).current()
    return report_pack.publish_reports(release, release.read(tables.FACT_ECONOMIC))


def _pages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the data of the dashboard's pages for all saved selections from the stored tables."""
    warehouse = Warehouse(spark, options.warehouse)
    selections = tables.read_input(spark, options.data, tables.DASHBOARD_SELECTIONS)
    return dashboard_data.write_pages(
        warehouse.current(), selections, warehouse.outputs
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the scores as of the end of each month of the feed."""
    return backfill.score_backfill(
        spark, options.data, options.warehouse, options.months
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish a new snapshot of scores, dimension and movers for the dashboard."""
    return serving.dashboard_refresh(spark, options.data, options.warehouse)


def _views(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Define views in the catalog through which a dashboard always sees the latest results."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.attach(serving.LIVE_VIEWS.values())
    serving.expose_live_views(warehouse)
    return spark.sql(f"SHOW VIEWS IN {warehouse.database} LIKE 'live_*'")


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the stored panel, scores and movers as CSV, unless current, and compare them."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.status:
        found = exports.states(warehouse.current())
        lines = [(export.name, state) for export, state in found.items()]
        return create_local_dataframe(spark, lines, "export STRING, state STRING")
    if options.data:
        return serving.csv_export(spark, options.data, options.warehouse)
    with exports.publishing(warehouse) as draft:
        exports.register_exports(
            draft,
            [csv for csv, table in exports.EXPORT_SOURCES.items() if draft.has(table)],
        )
    return exports.reconcile_exports(draft)


def _history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the landed country pages into the dated history of the dimension."""
    warehouse = Warehouse(spark, options.warehouse)
    history.merge_country_pages(
        tables.read_input(spark, options.data, tables.COUNTRY_PAGES), warehouse.root
    )
    return warehouse.current().read_or_empty(history.HISTORY)


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add new countries, append new facts, or merge new and revised figures."""
    return UPDATE_JOBS[options.kind](
        spark, options.data, options.warehouse, repeat=options.repeat
    )


def _mirror(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload a relational database with the star schema."""
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    release = Warehouse(spark, options.warehouse).current()
    serving.mirror_star_schema(release, Database(options.jdbc_url, properties))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process arriving files: all that are there now, or continuously."""
    warehouse = Warehouse(spark, options.warehouse)
    rows = read_parquet_stream(
        spark, options.source, STREAM_INPUTS[options.kind], options.files_per_batch
    )
    codes = Catalog.read(spark, options.data).codes
    writers = {
        "parse": lambda: pages.parse_pages(rows, warehouse.root),
        "dimension": lambda: pages.load_dimension(rows, warehouse),
        "monitor": lambda: monitor.monitor_feed(rows, warehouse),
        "panel": lambda: panel.upsert_panel(rows, warehouse, codes),
        "rescore": lambda: panel.rescore_on_arrival(rows, warehouse, codes),
        "cards": lambda: cards.build_live_cards_writer(rows, warehouse, codes),
    }
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writers[options.kind]().trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one named query on the input tables."""
    return QUERIES[options.name](spark, options.data)


def _measure(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show a card or visual of the dashboard from the stored scores, under the given slicers."""
    scores = Warehouse(spark, options.warehouse).read(tables.FACT_SCORES)
    slicers = Slicers(
        options.years,
        options.regions,
        options.income_levels,
        options.countries,
        options.search,
    )
    if options.name == "options":
        return measures.get_slicer_options(scores, slicers.as_selection(spark))
    if options.name in CARDS:
        return CARDS[options.name](scores, slicers.as_selection(spark), options.by)
    if options.name in VISUALS:
        return VISUALS[options.name](
            slicers.apply(scores), Slicers().as_selection(spark)
        )
    return slicers.apply(scores)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement on the star schema."""
    release = Warehouse(spark, options.warehouse).current()
    for table in filter(release.has, tables.STAR_SCHEMA):
        release.read(table).createOrReplaceTempView(table.name)
    return spark.sql(options.statement)


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders in which each table, export and report now lies."""
    warehouse = Warehouse(spark, options.warehouse)
    listing = (
        warehouse.superseded() if options.superseded else warehouse.current().folders
    )
    for name, folders in sorted(listing.items()):
        print(name, *[warehouse.path(name, folder) for folder in folders], sep="\t")
    for name in [] if options.superseded else warehouse.outputs.names():
        print(name, f"{warehouse.outputs.root}/{name}", sep="\t")
