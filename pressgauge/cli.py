"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pressgauge.jobs import archive, ingest, labels, monitor, reporting
from pressgauge.jobs.cycles import run_periodically
from pressgauge.operators.audit import audit
from pressgauge.operators.sentiment import Scorer, score
from pressgauge.operators.sentiment_full import score_full_rules
from pressgauge.period import DEFAULT_PERIOD, Period
from pressgauge.plans import (
    collecting,
    estimates,
    insights,
    live,
    models,
    scoring,
    storing,
)
from pressgauge.plans import reporting as report_plans
from pressgauge.session import build_session
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.schemas import TABLE_SCHEMAS
from pressgauge.sources.tables import Tables
from pressgauge.sources.versions import VersionedFolder
from pressgauge.streaming.batches import Sink
from pressgauge.streaming.ingest import ingest_landed, run_ingest_loop
from pressgauge.streaming.views import VIEWS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pressgauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return options.run(spark, options) or 0
    except (FileNotFoundError, FileExistsError) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in `pressgauge.plans`, keyed by name."""
    modules = (
        collecting,
        storing,
        scoring,
        report_plans,
        insights,
        live,
        estimates,
        models,
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, options: Namespace) -> int:
    """Run the full pipeline, once or periodically: API backfill, feeds, sentiment and reports."""
    io_args = _tables(spark, options), options.store, options.output
    config_args = (
        options.skip,
        options.sanitize,
        _get_scorer(options),
        options.downloads,
    )

    def run_once() -> dict[str, Exception]:
        return monitor.run_monitor(*io_args, _get_period(options), *config_args)

    if options.every_hours:
        run_periodically(run_once, timedelta(hours=options.every_hours))
    return 1 if run_once() else 0


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest new articles from one landing table."""
    jobs = {
        "feeds": partial(ingest.ingest_feeds, sanitize=options.sanitize),
        "api": ingest.ingest_responses,
        "collected": ingest.ingest_collected,
    }
    jobs[options.channel](_tables(spark, options), options.store)


def _fill_gaps(spark: SparkSession, options: Namespace) -> None:
    """Backfill the store with missing articles that match in the provider's archive."""
    archive.fill_gaps(_tables(spark, options), options.store, _get_period(options))


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Ingest articles from payloads that landed since the last run, once or periodically."""
    tables = _tables(spark, options)
    if options.every_hours:
        interval = timedelta(hours=options.every_hours)
        run_ingest_loop(
            tables,
            options.store,
            options.checkpoint,
            interval,
            sanitize=options.sanitize,
        )
    else:
        ingest_landed(tables, options.store, options.checkpoint, options.sanitize)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Update one streaming view from a landing directory, and show its first rows."""
    view = VIEWS[options.view]
    sink = Sink(
        options.output, options.checkpoint, options.every, options.max_partitions
    )
    period = Period(options.start, options.present or datetime(9999, 1, 1))
    view.start(_tables(spark, options), period, sink).awaitTermination()
    view.read(spark, options.output).show(truncate=60)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Backfill sentiment for stored articles that have not been scored."""
    labels.backfill_sentiment(
        _tables(spark, options), options.store, _get_scorer(options)
    )


def _reclassify(spark: SparkSession, options: Namespace) -> None:
    """Relabel the stored articles after a change to the list of politicians."""
    labels.reclassify(_tables(spark, options), options.store)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Publish the CSV export and the report tables, and print their paths."""
    tables = _tables(spark, options)
    period = _get_period(options)
    published_paths = reporting.publish_reports(
        tables, options.store, options.output, period
    )
    for name, path in published_paths.items():
        print(name, path)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Publish only the CSV export, and print its path."""
    print(
        reporting.export_csv(spark, options.store, options.output, _get_period(options))
    )


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Print the number of stored articles that violate each data quality rule."""
    news_df = NewsStore.open(spark, options.store).read()
    audit(news_df, _tables(spark, options).roster(), _get_period(options)).show()


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Create a store from an existing Parquet table of articles, without copying it."""
    NewsStore.adopt(spark, options.store, options.path)


def _import_csv(spark: SparkSession, options: Namespace) -> None:
    """Create a store from articles in CSV, preserving their ids and labels."""
    ingest.import_csv(spark, options.path, options.store)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the store into a few large files per month."""
    NewsStore.open(spark, options.store).compact()


def _parts(spark: SparkSession, options: Namespace) -> None:
    """Print the active and superseded directories of a store or output."""
    folder = VersionedFolder(spark, options.path)
    for role, paths in {**folder.parts, "superseded": folder.superseded()}.items():
        for path in paths:
            print(role, path)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a data directory, and show its first rows or save it as Parquet."""
    query = get_named_queries()[options.name]
    accepts_period = "period" in inspect.signature(query).parameters
    result_df = query(
        spark,
        options.data,
        **({"period": _get_period(options)} if accepts_period else {}),
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


def _tables(spark: SparkSession, options: Namespace) -> Tables:
    return Tables(spark, options.data, dict(options.table))


def _get_period(options: Namespace) -> Period:
    return Period(options.start, options.present or datetime.now(timezone.utc))


def _get_scorer(options: Namespace) -> Scorer:
    return score_full_rules if options.full_rules else score


def _table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLE_SCHEMAS or not path:
        raise ArgumentTypeError(
            f"expected NAME=PATH with one of the names {', '.join(TABLE_SCHEMAS)}"
        )
    return name, path


_ARGUMENTS = {
    "--data": dict(
        required=True, help="folder that holds the input tables as NAME.parquet"
    ),
    "--table": dict(
        type=_table_path,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read one table from another place, as Parquet, .csv or .jsonl",
    ),
    "--store": dict(required=True, help="folder of the news store"),
    "--output": dict(required=True, help="folder in which the results are published"),
    "--start": dict(
        type=datetime.fromisoformat,
        default=DEFAULT_PERIOD.start,
        help="first instant to report on, UTC (default: %(default)s)",
    ),
    "--present": dict(
        type=datetime.fromisoformat, help="last instant, UTC (default: now)"
    ),
    "--skip": dict(
        choices=monitor.STEPS, action="append", default=[], help="leave out a step"
    ),
    "--checkpoint": dict(
        required=True, help="folder that remembers which files were read"
    ),
    "--every-hours": dict(
        type=float, help="keep running, with this pause between cycles"
    ),
    "--downloads": dict(
        metavar="FOLDER", help="take the payloads from its unread plain files"
    ),
    "--full-rules": dict(action="store_true", help="also score emoticons and idioms"),
    "--sanitize": dict(
        action="store_true", help="store the markup of feeds as safe HTML"
    ),
    "--every": dict(
        metavar="INTERVAL", help="keep running, for example every '5 minutes'"
    ),
    "--max-partitions": dict(
        type=int, help="use at most so many shuffle and state partitions"
    ),
    "--save": dict(metavar="PATH", help="a new folder for the whole result"),
    "channel": dict(choices=["feeds", "api", "collected"]),
    "view": dict(choices=VIEWS),
    "name": dict(
        choices=get_named_queries(), metavar="NAME", help="one of: %(choices)s"
    ),
    "path": dict(),
}
_COMMANDS = {
    "run": (
        _run,
        "--data --table --store --output --start --present --skip --sanitize --full-rules "
        "--downloads --every-hours",
    ),
    "ingest": (_ingest, "channel --data --table --store --sanitize"),
    "follow": (_follow, "--data --table --store --checkpoint --every-hours --sanitize"),
    "fill-gaps": (_fill_gaps, "--data --table --store --start --present"),
    "watch": (
        _watch,
        "view --data --table --output --checkpoint --every --max-partitions --start --present",
    ),
    "score": (_score, "--data --table --store --full-rules"),
    "reclassify": (_reclassify, "--data --table --store"),
    "report": (_report, "--data --table --store --output --start --present"),
    "export": (_export, "--store --output --start --present"),
    "audit": (_audit, "--data --table --store --start --present"),
    "adopt": (_adopt, "path --store"),
    "import-csv": (_import_csv, "path --store"),
    "compact": (_compact, "--store"),
    "parts": (_parts, "path"),
    "query": (_query, "name --data --start --present --save"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="pressgauge", description="Press coverage monitoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
