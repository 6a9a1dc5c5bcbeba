"""Entry-page conversion funnels and clickstream analysis on Apache Spark."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from entrylens.catalog import STREAM_JOBS, named_queries
from entrylens.dataset import Inputs
from entrylens.operators.funnels import FUNNELS
from entrylens.plans import late_hits, privacy
from entrylens.plans.analyses import run_analyses
from entrylens.plans.audit import audit_export
from entrylens.plans.backfill import DAYS_PER_LOAD, backfill, reload_days
from entrylens.plans.daily import append_funnels, load_day, run_nightly
from entrylens.plans.ingest import extract_feed_hits, ingest_feed
from entrylens.plans.report_table import compact_report, open_report_folder
from entrylens.plans.visitors import compact_visitors, load_visitors, visitor_table
from entrylens.runtime import build_session, release_scratch
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources.export import Export, hit_table, write_shards
from entrylens.sources.schemas import FEED_LINE_SCHEMA, SchemaMismatchError
from entrylens.sources.table import TableLayoutError

log = logging.getLogger("entrylens")


class AuditFailedError(RuntimeError):
    """Raised when a shard contains hits that would fail a run in strict mode."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 0 on success, or 1 if the input data or target fails validation."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {query.__doc__}" for name, query in named_queries().items()
            )
        )
        return 0
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        args.run(spark, args)
    except (
        AuditFailedError,
        SchemaMismatchError,
        FileExistsError,
        FileNotFoundError,
        TableLayoutError,
    ) as error:
        log.error("%s", error)
        return 1
    finally:
        release_scratch(spark)
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand except `list` sets `run` to its handler."""
    parser = ArgumentParser(prog="entrylens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--settings",
        type=_load_settings,
        default=DEFAULT_SETTINGS,
        help="JSON file with fields of Settings",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")

    def add_cmd(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        **path_options: str,
    ) -> ArgumentParser:
        cmd_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd_parser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            cmd_parser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return cmd_parser

    hits_help = "the nested hits"
    report_help = "the report's folder"
    feed_help = "Parquet files of raw feed lines"
    target_help = "the report's folder or, without a slash, its name in the catalog"
    daily = add_cmd("daily", _run_daily, source=hits_help, target=target_help)
    nightly = add_cmd("nightly", _run_nightly, source=hits_help, target=target_help)
    append = add_cmd("append", _run_append, source=hits_help, target=target_help)
    backfill_cmd = add_cmd(
        "backfill", _run_backfill, source=hits_help, target=target_help
    )
    reload = add_cmd("reload", _run_reload, source=hits_help, target=report_help)
    restate = add_cmd(
        "restate",
        _run_restate,
        source="the hit table",
        target=report_help,
        changes="table of the corrections",
    )
    visitors = add_cmd(
        "visitors", _run_visitors, source=hits_help, target="the visitor table"
    )
    add_cmd(
        "audit", _run_audit, source=hits_help, quarantine="table of the faulty hits"
    )
    add_cmd("shard", _run_shard, source=hits_help, target="a new folder")
    add_cmd("import-hits", _run_import_hits, source=hits_help, target="the hit table")
    add_cmd(
        "ingest",
        _run_ingest,
        source=feed_help,
        target="the hit table",
        quarantine="table of the rejected lines",
    )
    add_cmd(
        "merge",
        _run_merge,
        source=feed_help,
        target="the hit table",
        quarantine="table of the rejected lines",
    )
    add_cmd(
        "compact-report",
        _run_compact_report,
        source=report_help,
        target="table of kept rows",
        removed="table of the rest",
    )
    add_cmd(
        "erase",
        _run_erase,
        requests="the visitors",
        hits="the hit table",
        visitors="their table",
        report=report_help,
    )
    expire = add_cmd(
        "expire",
        _run_expire,
        source="the daily shards",
        target="folder of the two session archives",
    )
    stream = add_cmd(
        "stream",
        _run_stream,
        source="where Parquet files arrive",
        target="folder of the job's tables",
    )
    query = add_cmd("query", _run_query, source="folder of the input tables")

    for cmd in (daily, backfill_cmd, reload, restate):
        cmd.add_argument("--funnel", required=True, choices=FUNNELS)
    for cmd in (daily, nightly, expire):
        cmd.add_argument(
            "--run-date", type=date.fromisoformat, help="default: today in UTC"
        )
    for cmd in (append, backfill_cmd, reload, visitors, query):
        cmd.add_argument(
            "--first",
            type=date.fromisoformat,
            default=date.min,
            help="default: the source's first day",
        )
        cmd.add_argument(
            "--last",
            type=date.fromisoformat,
            default=date.max,
            help="default: the source's last day",
        )
    for cmd in (nightly, append):
        cmd.add_argument("--funnels", nargs="+", choices=FUNNELS, default=list(FUNNELS))
    visitors.add_argument(
        "--fold", action="store_true", help="then store one row per visitor"
    )
    backfill_cmd.add_argument(
        "--sessions", metavar="PATH", help="also keep the sessions in this table"
    )
    backfill_cmd.add_argument("--days-per-load", type=int, default=DAYS_PER_LOAD)
    backfill_cmd.add_argument(
        "--max-loads", type=int, help="stop after this many loads; a later run goes on"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop after catching up"
    )
    stream.add_argument(
        "--snapshot",
        metavar="PATH",
        help="a new folder for the result as it stands at the end",
    )
    query.add_argument(
        "names",
        nargs="+",
        choices=named_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    query.add_argument(
        "--hits",
        metavar="PATH",
        help="the nested hits, if they are not in the source folder",
    )
    query.add_argument(
        "--target",
        metavar="PATH",
        help="gets a folder per name; without it, the first rows are shown",
    )
    return parser


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Append yesterday's rows for one funnel to the report (not idempotent)."""
    load_day(
        spark,
        FUNNELS[args.funnel],
        args.source,
        args.target,
        args.run_date,
        args.settings,
    )


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Append yesterday's funnels to the report, skipping those already loaded."""
    funnels = [FUNNELS[name] for name in args.funnels]
    run_nightly(spark, args.source, args.target, args.run_date, funnels, args.settings)


def _run_append(spark: SparkSession, args: Namespace) -> None:
    """Append the funnels for a date range to the report (not idempotent)."""
    funnels = [FUNNELS[name] for name in args.funnels]
    append_funnels(
        spark, args.source, args.target, args.first, args.last, funnels, args.settings
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill one funnel over a date range, resuming where a previous run stopped."""
    backfill(
        spark,
        FUNNELS[args.funnel],
        args.source,
        args.target,
        args.first,
        args.last,
        sessions_target=args.sessions,
        days_per_load=args.days_per_load,
        max_loads=args.max_loads,
        settings=args.settings,
    )


def _run_reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one funnel's rows for a date range."""
    funnel = FUNNELS[args.funnel]
    reload_days(
        spark, funnel, args.source, args.target, args.first, args.last, args.settings
    )


def _run_restate(spark: SparkSession, args: Namespace) -> None:
    """Restate one funnel for the dates that received late-arriving hits."""
    hits = hit_table(spark, args.source)
    report = open_report_folder(spark, args.target)
    changes = late_hits.change_table(spark, args.changes)
    late_hits.restate(FUNNELS[args.funnel], hits, report, changes, args.settings)


def _run_visitors(spark: SparkSession, args: Namespace) -> None:
    """Merge the sessions in a date range into the visitor table."""
    visitors = load_visitors(
        spark, args.source, args.target, args.first, args.last, args.settings
    )
    if args.fold:
        compact_visitors(visitors)


def _run_audit(spark: SparkSession, args: Namespace) -> None:
    """Print the audit results for each daily shard as JSON lines, and exit with an error if any shard fails."""
    failures = 0
    for row in audit_export(
        spark, args.source, args.quarantine, args.settings
    ).toLocalIterator():
        print(json.dumps(row.asDict()))
        failures += not row.passes
    if failures:
        raise AuditFailedError(
            f"{failures} shards do not pass; their faulty hits are in {args.quarantine}"
        )


def _run_shard(spark: SparkSession, args: Namespace) -> None:
    """Shard hits by date, writing one directory per day."""
    write_shards(spark.read.parquet(args.source), args.target)


def _run_import_hits(spark: SparkSession, args: Namespace) -> None:
    """Initialise a hit table from an export, so that late-arriving hits can be merged into it."""
    late_hits.import_hits(Export(spark, args.source).read(), args.target)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest each feed line once, into either the hit table or the quarantine table."""
    ingest_feed(
        spark.read.schema(FEED_LINE_SCHEMA).parquet(args.source),
        args.target,
        args.quarantine,
    )


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Insert the feed hits that are not already in the hit table."""
    feed_hits = extract_feed_hits(
        spark.read.schema(FEED_LINE_SCHEMA).parquet(args.source), args.quarantine
    )
    log.info(
        "inserted %d hits",
        late_hits.merge_hits(hit_table(spark, args.target), feed_hits).row_count,
    )


def _run_compact_report(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate loads from a report."""
    compact_report(spark, args.source, args.target, args.removed)


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Erase visitors from three tables, and print the stale directories you must delete to complete the erasure."""
    hits = hit_table(spark, args.hits)
    visitors = visitor_table(spark, args.visitors)
    requests = spark.read.parquet(args.requests)
    report = open_report_folder(spark, args.report)
    print(
        *privacy.erase_visitors(requests, hits, visitors, report, args.settings),
        sep="\n",
    )


def _run_expire(spark: SparkSession, args: Namespace) -> None:
    """Archive the sessions of shards past their retention period, and print the shards that are safe to delete."""
    archive_paths = (f"{args.target}/{name}" for name in FUNNELS)
    expired_shards = privacy.archive_expired_shards(
        spark, args.source, *archive_paths, args.run_date, args.settings
    )
    print(*expired_shards, sep="\n")


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    job = STREAM_JOBS[args.job](spark, args.target, args.settings)
    job.start(args.source, args.interval).awaitTermination()
    if args.snapshot:
        job.result().write.parquet(args.snapshot)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run named queries, optionally limited to a date range."""
    inputs = Inputs(args.source, args.hits, args.first, args.last, args.settings)
    if args.target:
        run_analyses(spark, args.names, inputs, args.target)
    else:
        for name in args.names:
            named_queries()[name](spark, inputs).show(truncate=60)
