"""The command line: one subcommand per job, and ``query`` for any single analysis."""

import argparse
import importlib
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyline import plans
from tallyline.operators.lineage import checkpoint
from tallyline.plans.catalog.csv_files import publish_tracks
from tallyline.plans.catalog.reports import run_track_report
from tallyline.plans.catalog.scores import export_track_scores
from tallyline.plans.catalog.updates import run_catalog_upsert
from tallyline.plans.clients.page_loads import run_page_loads
from tallyline.plans.clients.sharing import export_anonymized
from tallyline.plans.logs.ingest import run_log_ingest, run_quarantine_replay
from tallyline.plans.logs.reports import split_reports, run_log_report
from tallyline.plans.logs.totals import run_daily_totals
from tallyline.plans.models.bots import run_bot_scoring, run_bot_training
from tallyline.plans.models.repair import run_feature_repair
from tallyline.plans.traffic.estimates import run_unique_clients
from tallyline.plans.traffic.warehouse import run_warehouse_load
from tallyline.session import create_session
from tallyline.sources.files import file_lines
from tallyline.sources.tables import read_table, store_table, stream_table
from tallyline.streaming.chart import TrackChart
from tallyline.streaming.logs import LiveLogReports, LogIngest
from tallyline.streaming.requests import (
    AbandonedCarts,
    ErrorWindows,
    LiveSessions,
    RateAlerts,
)
from tallyline.streaming.runner import await_all

logger = logging.getLogger("tallyline")

Arguments = argparse.Namespace
QueryFunction = Callable[[SparkSession, str], DataFrame]

# Each streaming job and the table whose rows it follows.
_STREAMING_JOBS = {
    "log-ingest": (LogIngest, "access_log"),
    "log-report": (LiveLogReports, "access_log"),
    "error-windows": (ErrorWindows, "requests"),
    "rate-alerts": (RateAlerts, "requests"),
    "sessions": (LiveSessions, "requests"),
    "abandoned-carts": (AbandonedCarts, "requests"),
    "track-chart": (TrackChart, "track_updates"),
}
# Printing is for reports. An analysis with more rows than this is to be stored with --output.
_MAX_DISPLAY_ROWS = 10_000


def discover_queries() -> dict[str, QueryFunction]:
    """Every ``query_*`` function of :mod:`tallyline.plans`, by its name without that prefix."""
    found = {}
    for entry in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, value in vars(importlib.import_module(entry.name)).items():
            if name.startswith("query_") and value.__module__ == entry.name:
                found[name.removeprefix("query_")] = value
    return dict(sorted(found.items()))


def _show_results(results: dict[str, DataFrame]) -> None:
    """Print reports whole."""
    for title, result in results.items():
        print(f"\n{title}")
        result.show(2**31 - 1, truncate=False)


def log_report(spark: SparkSession, args: Arguments) -> None:
    """Parse raw log files and export the five traffic reports as CSV."""
    _show_results(
        split_reports(run_log_report(spark, args.files, args.output, args.zone))
    )


def track_report(spark: SparkSession, args: Arguments) -> None:
    """Compute the six catalogue reports from CSV exports and export the top tracks."""
    _show_results(run_track_report(spark, args.files, args.output, args.export))


def validate_tracks(spark: SparkSession, args: Arguments) -> None:
    """Store the good lines of catalogue CSV exports and quarantine the others."""
    with file_lines(spark, args.files) as lines:
        faults = publish_tracks(lines, args.output)
    _show_results({"Faults": faults.groupBy("fault").count()})


def log_ingest(spark: SparkSession, args: Arguments) -> None:
    """Load access_log into a typed table by day, and its bad lines into a quarantine."""
    outcomes = run_log_ingest(read_table(spark, args.data, "access_log"), args.output)
    _show_results({"Lines in the store": outcomes.groupBy("outcome").sum("lines")})


def replay_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Recover the requests in the quarantine of the store that log-ingest wrote to --output."""
    lines = run_quarantine_replay(spark, args.output)
    _show_results({"Quarantined lines": lines.groupBy("reason", "recovered").count()})


def page_loads(spark: SparkSession, args: Arguments) -> None:
    """Store every page view with the resources that it loaded, and the resources that no view explains."""
    run_page_loads(read_table(spark, args.data, "requests"), args.output)


def daily_totals(spark: SparkSession, args: Arguments) -> None:
    """Merge the deliveries of access_log that are new into stored daily totals."""
    run_daily_totals(
        read_table(spark, args.data, "access_log"), args.output, args.runs, args.before
    )


def load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Load the complete deliveries of requests that are new into a star schema."""
    run_warehouse_load(
        read_table(spark, args.data, "requests"), args.output, args.runs, args.before
    )


def unique_clients(spark: SparkSession, args: Arguments) -> None:
    """Merge requests into stored daily summaries, and estimate the distinct clients from those."""
    estimates = run_unique_clients(
        read_table(spark, args.data, "requests"), args.output
    )
    _show_results({"Distinct clients": estimates.orderBy("period", "period_start")})


def catalog_upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge track_updates into the stored catalogue, which starts out as tracks."""
    tracks, updates = (
        read_table(spark, args.data, name) for name in ("tracks", "track_updates")
    )
    run_catalog_upsert(tracks, updates, args.output, args.fold)


def repair_features(spark: SparkSession, args: Arguments) -> None:
    """Store the catalogue with estimates for missing and impossible audio features, and report their error."""
    tables = run_feature_repair(read_table(spark, args.data, "tracks"), args.output)
    _show_results(
        {"Mean absolute errors on held-out values": tables["errors"].orderBy("feature")}
    )


def export_scores(spark: SparkSession, args: Arguments) -> None:
    """Export every track with its club score and tempo range as CSV."""
    export_track_scores(read_table(spark, args.data, "tracks"), args.output)


def anonymize(spark: SparkSession, args: Arguments) -> None:
    """Export the requests with pseudonyms for their addresses."""
    secret = args.secret_file.read_text(encoding="utf-8").strip()
    export_anonymized(read_table(spark, args.data, "requests"), args.output, secret)


def train_bots(spark: SparkSession, args: Arguments) -> None:
    """Learn the bot model from client_labels, save it and score every address."""
    requests, labels = (
        read_table(spark, args.data, name) for name in ("requests", "client_labels")
    )
    store_table(
        run_bot_training(requests, labels, args.model), f"{args.output}/bot_scores"
    )


def score_bots(spark: SparkSession, args: Arguments) -> None:
    """Score every address with a saved bot model."""
    scores = run_bot_scoring(read_table(spark, args.data, "requests"), args.model)
    store_table(scores, f"{args.output}/bot_scores")


def stream(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of arriving Parquet files, and resume where the last run stopped."""
    job_class, table = _STREAMING_JOBS[args.job]
    if job_class is not TrackChart:
        job = job_class(spark, args.output)
    elif args.data:
        job = TrackChart(read_table(spark, args.data, "tracks"), args.output)
    else:
        raise ValueError(
            "track-chart needs --data, the folder that holds the tracks table"
        )
    await_all(
        job.start(
            stream_table(spark, args.input, table, args.batch_size), args.interval
        )
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run one analysis on the input tables, and print or store its result."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        store_table(result, f"{args.output}/{args.name}")
        return
    result = checkpoint(result)
    if (rows := result.count()) > _MAX_DISPLAY_ROWS:
        raise ValueError(
            f"{args.name} has {rows} rows, too many to print; pass --output"
        )
    _show_results({args.name: result})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, reads: str | None, must_write: bool = True) -> Callable:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if reads == "files":
            sub.add_argument("files", nargs="+", help="input files, folders or globs")
        elif reads == "tables":
            sub.add_argument(
                "--data", required=True, help="folder of <table>.parquet inputs"
            )
        sub.add_argument(
            "--output",
            required=must_write,
            help="folder in which to put the output folders",
        )
        return sub.add_argument

    command(log_report, "files")(
        "--zone", default="UTC", help="time zone of the hourly report"
    )
    command(track_report, "files")(
        "--export", nargs="+", default=["top_tracks"], help="reports to write"
    )
    command(validate_tracks, "files")
    for run in (log_ingest, page_loads, unique_clients, repair_features, export_scores):
        command(run, "tables")
    command(replay_quarantine, None)
    command(catalog_upsert, "tables")(
        "--fold", action="store_true", help="move all changes into the catalogue now"
    )
    for run in (train_bots, score_bots):
        command(run, "tables")(
            "--model", required=True, help="folder of the saved model"
        )
    command(anonymize, "tables")(
        "--secret-file", required=True, type=Path, help="local file with the secret"
    )

    for run in (daily_totals, load_warehouse):
        option = command(run, "tables")
        option(
            "--runs",
            type=int,
            default=1,
            help="number of steps in which to merge a backlog",
        )
        option(
            "--before",
            type=date.fromisoformat,
            help="first incomplete delivery date; by default the latest",
        )

    option = command(stream, None)
    option("job", choices=_STREAMING_JOBS)
    option("--input", required=True, help="folder in which Parquet files arrive")
    option("--data", help="folder of the tracks table, for track-chart")
    option(
        "--interval",
        help='time between batches, such as "1 minute"; without it, catch up and end',
    )
    option("--batch-size", help="most input per batch, such as 50g")

    names = discover_queries()
    command(query, "tables", must_write=False)(
        "name", choices=names, metavar="name", help=", ".join(names)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. A failure is logged and gives exit status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    name = args.run.__name__
    running = SparkSession.getActiveSession()
    spark = running or create_session(f"tallyline {name}")
    try:
        args.run(spark, args)
    except Exception:
        logger.exception("%s failed", name)
        return 1
    finally:
        if running is None:
            spark.stop()
    logger.info("%s finished", name)
    return 0
