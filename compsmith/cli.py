"""Run valuation jobs and queries on a lake of Parquet tables."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from compsmith.jobs.backfill import backfill, repair
from compsmith.jobs.bronze import land_documents, read_deliveries
from compsmith.jobs.daily import run_daily
from compsmith.jobs.gold import MARTS, publish_marts, read_marts
from compsmith.jobs.history import get_canonical_snapshots
from compsmith.jobs.registry import register_sources
from compsmith.jobs.runs import audited
from compsmith.jobs.serving import (
    load_star,
    publish_audit,
    refresh_dashboard,
    register_star,
)
from compsmith.plans.calendar import filter_by_date_range
from compsmith.plans.lookups import build_industry_lookup
from compsmith.plans.monitoring import aggregate_run_events
from compsmith.plans.quality import get_latest_reports
from compsmith.plans.registry import active_sources
from compsmith.queries.catalog import QUERIES
from compsmith.session import build_session
from compsmith.sources import tables
from compsmith.sources.json_folders import read_json_folders
from compsmith.sources.lake import Lake
from compsmith.streaming.cells import merge_continuously, score_continuously
from compsmith.streaming.documents import flatten_continuously
from compsmith.streaming.industries import version_continuously
from compsmith.streaming.run_monitor import monitor_continuously
from compsmith.streaming.runner import await_queries, read_stream

_STREAMS = {
    "flatten": (tables.DELIVERIES, flatten_continuously),
    "scores": (tables.STAGED_CELLS, score_continuously),
    "merge": (tables.STAGED_CELLS, merge_continuously),
    "industries": (tables.STAGED_INDUSTRIES, version_continuously),
    "runs": (tables.RUN_EVENTS, monitor_continuously),
}
_SQL_TABLES = (
    tables.STAGED_CELLS,
    tables.VALIDATED_CELLS,
    tables.CANONICAL_CELLS,
    tables.INDUSTRIES,
    tables.BRACKETS,
    tables.QUALITY_REPORTS,
    tables.MERGE_HISTORY,
    tables.CELL_HISTORY,
    tables.RESTATEMENTS,
    tables.LANDING_REPORTS,
    tables.FILE_REPORTS,
    tables.INDUSTRY_REJECTS,
    tables.RUN_EVENTS,
    *MARTS,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("compsmith").setLevel(logging.INFO)
    options.command(
        Lake(build_session(), options.lake, options.base, options.database), options
    )


def _cmd_register(lake: Lake, options: Namespace) -> None:
    """Add sources to the registry, or change their settings."""
    register_sources(
        lake,
        options.sources,
        incremental=options.incremental,
        active=not options.off,
        url=options.url,
        target_path=options.target_path,
    )


def _cmd_daily(lake: Lake, options: Namespace) -> None:
    """Run the daily job, from delivered documents to the marts."""
    day = options.date or _utc_today()
    deliveries_df = _read_inbox(lake, options.inbox, day)
    print(
        run_daily(
            lake, day, deliveries=deliveries_df, enforce_quality=options.enforce_quality
        )
    )


def _cmd_backfill(lake: Lake, options: Namespace) -> None:
    """Land and merge a range of dates, resuming where an earlier backfill stopped."""
    with audited(lake, "backfill") as run:
        deliveries_df = filter_by_date_range(
            _read_inbox(lake, options.inbox), options.start, options.end
        )
        land_documents(
            lake, run, deliveries_df, active_sources(lake.read(tables.SOURCE_REGISTRY))
        )
        backfill(
            lake,
            run,
            options.start,
            options.end,
            dates_per_step=options.dates_per_step,
            redo=options.redo,
        )
        publish_marts(lake)


def _cmd_repair(lake: Lake, options: Namespace) -> None:
    """Land late-arriving documents, reprocess their dates, and show or save the restated cells."""
    with audited(lake, "repair") as run:
        deliveries_df = filter_by_date_range(
            _read_inbox(lake, options.inbox), options.start, options.end
        )
        land_documents(
            lake, run, deliveries_df, active_sources(lake.read(tables.SOURCE_REGISTRY))
        )
        restatements_df = repair(lake, run)
        publish_marts(lake)
    _output_result(restatements_df, options)


def _cmd_as_of(lake: Lake, options: Namespace) -> None:
    """Show or save a snapshot of the canonical table as of one date, or of every merged date."""
    _output_result(get_canonical_snapshots(lake, options.date), options)


def _cmd_serve(lake: Lake, options: Namespace) -> None:
    """Load the star schema from the marts, and refresh the dashboard and the audit table."""
    with audited(lake, "serving_load"):
        if lake.has(tables.STAGED_INDUSTRIES):
            industries_df = lake.read(tables.STAGED_INDUSTRIES)
        else:
            lookup_df = build_industry_lookup(lake.read(tables.CANONICAL_CELLS))
            industries_df = lookup_df.withColumn(
                "load_date", lit(options.date or _utc_today())
            )
        load_star(lake, read_marts(lake), industries_df)
        refresh_dashboard(lake)
    publish_audit(lake)


def _cmd_stream(lake: Lake, options: Namespace) -> None:
    """Run a streaming job on the files that arrive under a source root."""
    table, job = _STREAMS[options.job]
    await_queries(
        job(read_stream(Lake(lake.spark, options.source), table), lake, options.every)
    )


def _cmd_query(lake: Lake, options: Namespace) -> None:
    """Show or save the result of a predefined query without modifying the lake."""
    query = QUERIES[options.name]
    date_kwargs = {"day": options.date} if options.date else {}
    if date_kwargs and "day" not in inspect.signature(query).parameters:
        raise SystemExit(f"The query {options.name} takes no date.")
    _output_result(query(lake.spark, lake.root, **date_kwargs), options)


def _cmd_sql(lake: Lake, options: Namespace) -> None:
    """Show or save the result of a Spark SQL statement on the lake's tables, views and audit log."""
    lake.register(*filter(lake.has, _SQL_TABLES))
    audit_df = aggregate_run_events(lake.read_or_empty(tables.RUN_EVENTS))
    audit_df.createOrReplaceTempView(tables.RUN_AUDIT.sql_name)
    reports_df = get_latest_reports(lake.read_or_empty(tables.QUALITY_REPORTS))
    reports_df.createOrReplaceTempView("current_quality_reports")
    if lake.has(tables.FACT):
        register_star(lake)
    _output_result(lake.spark.sql(options.statement), options)


def _utc_today() -> date:
    return datetime.now(UTC).date()


def _read_inbox(lake: Lake, inbox: str | None, day: date | None = None) -> DataFrame:
    if not inbox:
        return read_deliveries(lake)
    sources_df = active_sources(lake.read(tables.SOURCE_REGISTRY))
    return read_json_folders(sources_df, inbox, day and [day])


def _output_result(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.format(options.format).option("header", True).save(
            options.output
        )
    else:
        result_df.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="compsmith", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Lake, Namespace], None]
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.add_argument("lake", help="the lake's root folder")
        command_parser.set_defaults(command=handler, base=None, database=None)
        return command_parser

    register_cmd = add_command("register", _cmd_register)
    register_cmd.add_argument("sources", nargs="+", help="source names")
    register_cmd.add_argument(
        "--incremental", action="store_true", help="copy once a day at most"
    )
    register_cmd.add_argument(
        "--off", action="store_true", help="stop ingesting these sources"
    )
    register_cmd.add_argument(
        "--url", help="its last part names the file; default: <source>.json"
    )
    register_cmd.add_argument(
        "--target-path", help="the folder in the inbox; default: feeds"
    )

    daily_cmd = add_command("daily", _cmd_daily)
    daily_cmd.add_argument(
        "--enforce-quality", action="store_true", help="do not merge a FAILED batch"
    )

    backfill_cmd = add_command("backfill", _cmd_backfill)
    backfill_cmd.add_argument("--dates-per-step", type=int, default=31)
    backfill_cmd.add_argument(
        "--redo", action="store_true", help="also merge dates that are done"
    )

    repair_cmd = add_command("repair", _cmd_repair)
    as_of_cmd = add_command("as-of", _cmd_as_of)
    serve_cmd = add_command("serve", _cmd_serve)

    stream_cmd = add_command("stream", _cmd_stream)
    stream_cmd.add_argument("job", choices=_STREAMS)
    stream_cmd.add_argument(
        "source", help="the root under which the job's input table arrives"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query_cmd = add_command("query", _cmd_query)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )

    sql_cmd = add_command("sql", _cmd_sql)
    sql_cmd.add_argument("statement")

    for cmd in (
        register_cmd,
        daily_cmd,
        backfill_cmd,
        repair_cmd,
        as_of_cmd,
        serve_cmd,
        stream_cmd,
    ):
        cmd.add_argument(
            "--base", help="a read-only root for tables that the lake does not have"
        )
        cmd.add_argument(
            "--database", help="the catalog database in which to register tables"
        )
    for cmd in (daily_cmd, serve_cmd):
        cmd.add_argument(
            "--date", type=date.fromisoformat, help="default: today in UTC"
        )
    for cmd in (as_of_cmd, query_cmd):
        cmd.add_argument(
            "--date", type=date.fromisoformat, help="the ingestion or as-of date"
        )
    for cmd in (backfill_cmd, repair_cmd):
        cmd.add_argument("--start", type=date.fromisoformat, default=date.min)
        cmd.add_argument("--end", type=date.fromisoformat, default=date.max)
    for cmd in (daily_cmd, backfill_cmd, repair_cmd):
        cmd.add_argument(
            "--inbox", help="read deliveries from dated folders of JSON files"
        )
    for cmd in (repair_cmd, as_of_cmd, query_cmd, sql_cmd):
        cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")
        cmd.add_argument("--output", help="save all rows to this new folder instead")
        cmd.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
    return parser
