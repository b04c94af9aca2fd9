"""Command-line interface: ``python -m laborlake JOB ...`` runs a job; ``... query NAME SNAPSHOT`` runs a query.

A job's arguments are derived from its function signature. DataFrame parameters are passed as a
Parquet directory or glob pattern.
"""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from laborlake.analytics.sampling import sample_counties
from laborlake.models import forecasts
from laborlake.operators.revisions import panel_as_of
from laborlake.plans import backfill, consolidate, exports, ingest, maintenance, publish
from laborlake.quality.raw_zone import check_labor_figures
from laborlake.session import build_session
from laborlake.sinks.compaction import compact_parquet
from laborlake.sources.catalog import register_external_table
from laborlake.sources.parquet import read_parquet_glob
from laborlake.sources.workbooks import scan_workbook_files
from laborlake.storage import Lake
from laborlake.streaming import raw_zone, revisions, totals
from laborlake.streaming.feeds import Feed

JOBS = [
    ingest.ingest_workbooks,
    ingest.ingest_new_workbooks,
    ingest.load_sheets,
    ingest.ingest_csv_exports,
    ingest.reload_year,
    publish.enrich_and_publish,
    backfill.backfill_and_publish,
    backfill.resume_backfill,
    exports.export_employment_workbooks,
    exports.export_population_workbooks,
    exports.export_population_counts,
    exports.export_panel,
    exports.export_rates_wide,
    exports.enrich_csv_exports,
    consolidate.consolidate_deliveries,
    panel_as_of,
    maintenance.deduplicate_county_years,
    maintenance.upsert_revisions,
    compact_parquet,
    register_external_table,
    check_labor_figures,
    sample_counties,
    forecasts.forecast_county_rates,
    forecasts.predict_unemployment_onset,
    raw_zone.ingest_workbook_feed,
    raw_zone.enrich_raw_feed,
    revisions.track_latest_figures,
    revisions.count_daily_revisions,
    revisions.raise_revision_alerts,
    totals.track_state_year_totals,
]

QUERY_PACKAGES = [
    "plans",
    "sources",
    "sinks",
    "operators",
    "quality",
    "analytics",
    "models",
    "streaming",
]

# argparse options by type annotation. Parameters of other types keep their defaults.
_ARGUMENT_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat, "help": "such as 2023-04-15T12:00Z"},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"nargs": "*", "type": int},
    Lake: {"type": Lake, "help": "root folder of the lake"},
    DataFrame: {"help": "Parquet folder or pattern"},
}
_WORKBOOKS = "files"
_OUTPUT_HELP = (
    "write the result to this new Parquet folder instead of showing its first rows"
)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = [
        importlib.import_module(f"laborlake.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        options = _ARGUMENT_OPTIONS_BY_TYPE.get(parameter.annotation)
        if parameter.annotation is Feed:
            parser.add_argument("inbox", help="folder in which Parquet files arrive")
            parser.add_argument("checkpoint", help="folder for the job's progress")
            parser.add_argument(
                "--interval",
                help='keep running, with a batch every so often, such as "10 minutes"',
            )
        elif parameter.annotation is DataFrame and name == _WORKBOOKS:
            parser.add_argument(name, help="landing folder")
        elif options is not None and parameter.default is parameter.empty:
            parser.add_argument(name, **options)
        elif options is not None:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **options,
            )


def _resolve_job_arguments(
    spark: SparkSession, job: Callable, args: argparse.Namespace
) -> dict[str, Any]:
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            job_kwargs[name] = spark
        elif parameter.annotation is Feed:
            job_kwargs[name] = Feed(args.inbox, args.checkpoint, args.interval)
        elif parameter.annotation is DataFrame:
            reader = scan_workbook_files if name == _WORKBOOKS else read_parquet_glob
            job_kwargs[name] = reader(spark, getattr(args, name))
        elif name in args:
            job_kwargs[name] = getattr(args, name)
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "laborlake",
        description="Load, check, publish and analyze county labor figures.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__,
            help=_get_doc_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        job_parser.set_defaults(job=job)
        _add_job_arguments(job_parser, job)
        if inspect.signature(job).return_annotation is DataFrame:
            job_parser.add_argument("--output", help=_OUTPUT_HELP)
    subparsers.add_parser("queries", help="List the queries.")
    query_parser = subparsers.add_parser("query", help="Run a query on a snapshot.")
    query_parser.add_argument("name", choices=find_queries(), metavar="NAME")
    query_parser.add_argument("snapshot", help="folder of Parquet tables")
    query_parser.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in find_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("laborlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        result = find_queries()[args.name](spark, args.snapshot)
    else:
        result = args.job(**_resolve_job_arguments(spark, args.job, args))

    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, ingest.LoadReport):
        print(result)
