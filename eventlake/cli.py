"""The command line: ``python -m eventlake <job> ...``. The exit status is 1 if the job failed."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlake.datasets import DATASETS
from eventlake.ingest.discover import DiscoveryResult, discover
from eventlake.ingest.manifest import (
    FILE_KEY,
    FILE_NAME_KEY,
    Manifest,
    summarize_progress,
)
from eventlake.ingest.pull import PullState, pull
from eventlake.plans.build import Build, build, run_tests
from eventlake.plans.refresh import refresh
from eventlake.plans.schemas import define_schemas
from eventlake.plans.warehouse import Warehouse
from eventlake.session import get_or_create_session
from eventlake.sources.catalog import read_catalog
from eventlake.sources.servers import WebServer, fetch_pages

MAX_DISPLAY_ROWS = 50


def run_discover(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Read the directory pages of the catalog's sources and merge their files into the manifest."""
    catalog_df = read_catalog(spark, args.catalog)
    pages_df = fetch_pages(catalog_df, WebServer(args.connections))
    return _report_discovery(discover(catalog_df, pages_df, args.manifest))


def run_pull(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Download the pending files into the landing folder and update the manifest."""
    mark_on = FILE_KEY if args.mark_own_source else FILE_NAME_KEY
    server = WebServer(args.connections)
    return _report_pull(
        pull(
            spark,
            args.manifest,
            args.landing,
            server,
            mark_on=mark_on,
            waves=args.waves,
        )
    )


def run_status(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show download progress per source."""
    _show(
        "Manifest",
        summarize_progress(Manifest(spark, args.manifest).read()).orderBy(
            "source_name", "status"
        ),
    )
    return True


def run_reset(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Clear the manifest, so that all files are discovered and downloaded again."""
    print(f"Deleted {Manifest(spark, args.manifest).reset()} rows")
    return True


def run_build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load, stage and test the landed files, and publish the warehouse on success."""
    result = build(
        spark,
        args.landing,
        args.warehouse,
        not args.no_tests,
        args.marts,
        dict(args.files),
    )
    return _report_build(result)


def run_test(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the tests on the latest build."""
    steps = run_tests(Warehouse(spark, args.warehouse).built())
    for step in steps:
        print(
            f"{step.node}: {step.status}"
            + (f" ({step.row_count} rows)" if step.row_count else "")
        )
    return all(step.status == "ok" for step in steps)


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Discover, download and build in a single run."""
    result = refresh(
        read_catalog(spark, args.catalog),
        args.manifest,
        args.landing,
        args.warehouse,
        server=WebServer(args.connections),
        with_tests=not args.no_tests,
        with_marts=args.marts,
        patterns=dict(args.files),
        waves=args.waves,
    )
    return all(
        [
            _report_discovery(result.discovery),
            _report_pull(result.pull),
            _report_build(result.build),
        ]
    )


def run_models(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the published layers and models."""
    _show("Published", Warehouse(spark, args.warehouse).published().listing())
    return True


def run_sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run Spark SQL over the published models, optionally qualified by schema (raw, staging or marts)."""
    models = Warehouse(spark, args.warehouse).published()
    models.register()
    define_schemas(models)
    spark.sql(args.query).show(MAX_DISPLAY_ROWS, truncate=False)
    return True


def _parse_dataset_pattern(text: str) -> tuple[str, str]:
    name, _, pattern = text.partition("=")
    if name not in DATASETS or not pattern:
        raise argparse.ArgumentTypeError(
            f"expected DATASET=PATTERN with one of {', '.join(DATASETS)}"
        )
    return name, pattern


OPTIONS = {
    "--catalog": {"required": True, "help": "JSON or YAML file that lists the sources"},
    "--manifest": {"required": True, "help": "folder of the manifest"},
    "--landing": {"required": True, "help": "folder that files are downloaded to"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--connections": {
        "type": int,
        "help": "requests at a time (default: one per core)",
    },
    "--waves": {
        "type": int,
        "default": 4,
        "help": "how often to commit the manifest on the way (default: 4)",
    },
    "--mark-own-source": {
        "action": "store_true",
        "help": "do not mark namesakes in other sources",
    },
    "--no-tests": {"action": "store_true", "help": "publish without running the tests"},
    "--marts": {
        "action": "store_true",
        "help": "also build the current events and the marts",
    },
    "--files": {
        "type": _parse_dataset_pattern,
        "action": "append",
        "default": [],
        "metavar": "DATASET=PATTERN",
        "help": "load a dataset from these files instead of its landing folder",
    },
    "query": {"help": "a statement that selects from the models by name"},
}

JOBS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], bool], str]] = {
    "discover": (run_discover, "--catalog --manifest --connections"),
    "pull": (run_pull, "--manifest --landing --connections --waves --mark-own-source"),
    "status": (run_status, "--manifest"),
    "reset": (run_reset, "--manifest"),
    "build": (run_build, "--landing --warehouse --no-tests --marts --files"),
    "test": (run_test, "--warehouse"),
    "refresh": (
        run_refresh,
        "--catalog --manifest --landing --warehouse --connections --waves --no-tests --marts --files",
    ),
    "models": (run_models, "--warehouse"),
    "sql": (run_sql, "--warehouse query"),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: as set by spark-submit)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    return (
        0
        if args.job(
            SparkSession.getActiveSession() or get_or_create_session(args.master), args
        )
        else 1
    )


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _check_empty(title: str, df: DataFrame) -> bool:
    """Return True if the DataFrame is empty; otherwise show its rows and return False."""
    if df.isEmpty():
        return True
    _show(title, df)
    return False


def _report_discovery(result: DiscoveryResult) -> bool:
    _show("Files discovered", result.per_source.orderBy("source_name"))
    _check_empty("Table rows that list no file", result.unreadable_rows)
    _check_empty("Files with conflicting sightings", result.conflicts)
    return _check_empty("Pages that failed", result.failed_pages)


def _report_pull(result: PullState) -> bool:
    print(f"Landed {result.attempts.filter('ok').count()} files")
    return _check_empty("Downloads that failed and stay pending", result.failures)


def _report_build(result: Build) -> bool:
    _show("Build", result.report)
    return result.published
