"""Command-line interface with one subcommand per job, all run against one warehouse directory."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from lapsewise.functions.cycles import CHURN_WINDOW_DAYS, cycle_of, stated_cycle
from lapsewise.functions.dates import month_ends
from lapsewise.operators.semantic import (
    VIEWS,
    Filter,
    Request,
    UnknownFieldError,
    drill_through,
    formatted,
)
from lapsewise.plans import (
    checks,
    install,
    load,
    maintenance,
    reporting,
    restatement,
    scoring,
    training,
)
from lapsewise.plans.analyses import ANALYSES
from lapsewise.plans.full_run import STAGES, run_scoring, run_stages
from lapsewise.plans.ingest import handle_notifications, ingest_files
from lapsewise.session import build_session
from lapsewise.sources import tables
from lapsewise.sources.extracts import file_stream_reader, stream_extract
from lapsewise.sources.landing import LandingFolder
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming import churn, flow, loads, reports

Command = Callable[[Warehouse, Namespace], int | None]

_ENTITIES = {entity.name: entity for entity in tables.ENTITIES}
_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CYCLE_MAPPINGS = {"marks": cycle_of, "stated": stated_cycle}
_STREAMS = (
    "ingest",
    "flow",
    "merge-payments",
    "merge-orders",
    "new-providers",
    "payment-totals",
    "current-cycle",
    "cycle-analysis",
    "payment-features",
    "churn-alerts",
)


def _create(warehouse: Warehouse, args: Namespace) -> None:
    """Create any missing tables, and optionally populate them from Parquet extracts."""
    install.create_tables(warehouse)
    if args.extracts:
        tables_to_import = (*tables.STAGING_TABLES, *tables.STAR_TABLES)
        install.import_extracts(warehouse, args.extracts, *tables_to_import)


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run the full pipeline, from landed files to reports and a training snapshot."""
    landing = LandingFolder(warehouse.spark, args.landing, args.settle)
    run_stages(
        warehouse,
        landing.files(),
        args.run_time,
        args.snapshot,
        args.window_days,
        args.stages,
        landing.record_lines,
    )


def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Stage and merge new files, then score with a saved model as of the day before the run."""
    landing = LandingFolder(warehouse.spark, args.landing, args.settle)
    run_date = args.run_time.date()
    run_scoring(
        warehouse, landing.files(), args.version, run_date, landing.record_lines
    )


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Stage new CSV files from a landing folder, or the files listed in upload notifications."""
    landing = LandingFolder(warehouse.spark, args.landing, args.settle)
    if args.notices:
        reader = warehouse.spark.read.schema(tables.LANDING_EVENTS.ddl)
        notifications = reader.json(args.notices, mode="FAILFAST")
        handle_notifications(
            warehouse,
            notifications,
            landing.files_at(notifications),
            landing.record_lines,
        )
    else:
        ingest_files(warehouse, landing.files(), landing.record_lines)


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Stream uploads into staging by watching a landing folder or a notifications folder."""
    landing = LandingFolder(warehouse.spark, args.landing, args.settle)
    if args.notices:
        reader = file_stream_reader(
            warehouse.spark, tables.LANDING_EVENTS.ddl, args.files_per_batch
        )
        notifications = reader.json(args.notices, mode="FAILFAST")
        loads.start_notice_handling(
            warehouse, notifications, landing, args.every
        ).awaitTermination()
    else:
        loads.start_watch(warehouse, landing, args.every).awaitTermination()


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Insert new providers, payments and orders from staging."""
    if args.all:
        load.load_star(warehouse, warehouse.staging(), args.run_time, args.first_wins)
    else:
        load.load_pending(warehouse, args.run_time, args.first_wins)


def _correct(warehouse: Warehouse, args: Namespace) -> None:
    """Replace stored rows with the latest staged version of each id."""
    staged = getattr(warehouse.staging(args.from_load), args.entity)
    maintenance.apply_corrections(warehouse, _ENTITIES[args.entity], staged)


def _repair(warehouse: Warehouse, _: Namespace) -> None:
    """Deduplicate orders and quarantine the duplicate rows."""
    maintenance.deduplicate_orders(warehouse)


def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Compact monthly fact partitions that contain many small files."""
    for entity in tables.ENTITIES:
        maintenance.compact(warehouse, entity)


def _archive(warehouse: Warehouse, args: Namespace) -> None:
    """Archive rows that were staged before a cutoff time and are already in the fact tables."""
    for entity in tables.ENTITIES:
        maintenance.archive_staging(warehouse, warehouse.star(), entity, args.until)


def _rollback(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back the loads in a time range from staging, facts and reports, then rerun the merge."""
    restatement.roll_back(warehouse, args.since, args.until, args.run_time)


def _remap(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute the cycles of all stored orders, and restate the reports and a snapshot."""
    snapshot_dates = [args.snapshot] if args.snapshot else []
    restatement.remap_cycles(
        warehouse, _CYCLE_MAPPINGS[args.mapping], args.run_time, snapshot_dates
    )


def _unite(warehouse: Warehouse, args: Namespace) -> None:
    """Reassign facts from misspelled provider ids to canonical ids, and restate downstream data."""
    restatement.merge_aliases(
        warehouse, args.run_time, [args.snapshot] if args.snapshot else []
    )


def _history(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild the SCD Type 2 history of each provider's subscription cycles."""
    providers, _, orders = warehouse.star()
    load.rebuild_cycle_history(warehouse, providers, orders)


def _check(warehouse: Warehouse, _: Namespace) -> int:
    """Count the data quality findings; the exit status is 1 if there are any."""
    counts = checks.count_findings(warehouse.star())
    for check, count in counts.items():
        print(f"{check}: {count}")
    return int(any(counts.values()))


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild both reporting tables, or refresh them incrementally starting at --from-load."""
    if args.from_load:
        staging = warehouse.staging(args.from_load)
        reporting.refresh_segmentation(warehouse, staging, args.run_time.date())
        reporting.refresh_cycle_analysis(warehouse, staging)
    else:
        reporting.rebuild_reports(warehouse, warehouse.star(), args.run_time.date())


def _explore(warehouse: Warehouse, args: Namespace) -> None:
    """Show or export measures from a reporting table, grouped by dimensions."""
    filters = [
        Filter(field, comparison, value.split(",") if comparison == "in" else value)
        for field, comparison, value in args.where
    ]
    result = reporting.execute_request(
        warehouse, Request(args.view, args.by, args.measures, filters)
    )
    if args.by:
        result = result.orderBy(args.by)
    _show_or_export(
        formatted(VIEWS[args.view], result) if args.formatted else result, args
    )


def _drill(warehouse: Warehouse, args: Namespace) -> None:
    """Show or export the detail rows behind one cell of an explore result."""
    view = VIEWS[args.view]
    cell = {name: value or None for name, value in args.cell}
    _show_or_export(drill_through(view, warehouse.read(view.table), cell), args)


def _analyze(warehouse: Warehouse, args: Namespace) -> None:
    """Show or export a retention analysis, as of the day before the run."""
    as_of = scoring.get_scoring_snapshot_date(args.run_time.date())
    _show_or_export(ANALYSES[args.analysis](warehouse.star(), as_of), args)


def _show_or_export(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.csv(args.output, header=True, **_CSV_WRITE_OPTIONS)
    else:
        df.show(args.rows, truncate=False)


def _snapshot(warehouse: Warehouse, args: Namespace) -> None:
    """Write one snapshot of labels and features to the training table."""
    star = warehouse.star()
    training.write_snapshot(
        warehouse,
        star,
        args.date,
        args.run_time,
        args.observed_through,
        args.window_days,
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Write a training snapshot for every month end in a date range."""
    snapshot_dates = month_ends(args.first, args.last)
    observed_through = args.observed_through or args.last
    if not snapshot_dates:
        raise argparse.ArgumentError(
            None, f"No month ends from {args.first} to {args.last}."
        )
    star = warehouse.star()
    training.backfill(
        warehouse,
        star,
        snapshot_dates,
        args.run_time,
        observed_through,
        args.window_days,
    )
    if args.feature_windows:
        training.backfill_windows(
            warehouse, star, snapshot_dates, observed_through, args.feature_windows
        )


def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Fit the churn model on the training table, and save it."""
    scoring.train_model(warehouse, warehouse.read(tables.TRAINING_DATA), args.version)


def _backtest(warehouse: Warehouse, args: Namespace) -> None:
    """Train on the month-end snapshots in a date range, and evaluate on its end date."""
    snapshot_dates = month_ends(args.first, args.last)
    observed_through = args.observed_through or scoring.get_scoring_snapshot_date(
        args.run_time.date()
    )
    scoring.backtest(
        warehouse,
        warehouse.star(),
        snapshot_dates,
        args.last,
        observed_through,
        args.run_time,
    )
    warehouse.read(tables.BACKTEST_REPORTS, snapshot_date=[args.last]).show(
        truncate=False
    )


def _score(warehouse: Warehouse, args: Namespace) -> None:
    """Score every provider's churn risk with a saved model, as of the day before the run."""
    star = warehouse.star()
    scoring.score_providers(
        warehouse, star, args.version, args.run_time.date(), args.run_time
    )


def _reasons(warehouse: Warehouse, args: Namespace) -> None:
    """Show or export churn risk reasons, starting with providers that can still be retained."""
    reasons = scoring.explain_scores(warehouse, args.version, args.run_time.date())
    sort_columns = ["can_be_kept", "churn_probability", "provider_id", "reason_rank"]
    _show_or_export(
        reasons.orderBy(sort_columns, ascending=[False, False, True, True]), args
    )


def _follow(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that updates a table from an append-only feed of Parquet extracts."""
    read_stream = partial(
        stream_extract, warehouse.spark, args.feed, files_per_batch=args.files_per_batch
    )
    read_payments = partial(read_stream, tables.FACT_PAYMENTS)
    read_orders = partial(read_stream, tables.FACT_ORDERS)
    match args.job:
        case "merge-payments" | "merge-orders":
            entity = _ENTITIES[args.job.removeprefix("merge-")]
            query = loads.start_fact_merge(
                warehouse, entity, read_stream(entity.staging), args.every
            )
        case "ingest":
            query = loads.start_ingest(
                warehouse, read_stream(tables.LANDING_FILES), args.every
            )
        case "flow":
            run_time = None if args.every else args.run_time
            query = flow.start_flow(
                warehouse, read_stream(tables.LANDING_FILES), run_time, args.every
            )
        case "new-providers":
            staging = tables.Staging(*map(read_stream, tables.STAGING_TABLES))
            query = loads.start_provider_registration(warehouse, staging, args.every)
        case "payment-totals":
            query = reports.start_payment_totals(warehouse, read_payments(), args.every)
        case "current-cycle":
            query = reports.start_current_cycle(warehouse, read_orders(), args.every)
        case "cycle-analysis":
            query = reports.start_cycle_analysis(
                warehouse, read_payments(), read_orders(), args.every
            )
        case "payment-features":
            query = churn.start_payment_features(warehouse, read_payments(), args.every)
        case "churn-alerts":
            through_date = None if args.every else args.run_time.date()
            query = churn.start_churn_alerts(
                warehouse, read_orders(), through_date, args.every
            )
    query.awaitTermination()


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_DATE_ARG_OPTIONS = {"type": date.fromisoformat}
_NAME_LIST_ARG_OPTIONS = {"nargs": "+", "metavar": "NAME"}

_ARGUMENTS = {
    "landing": {"help": "the folder into which CSV files are uploaded"},
    "feed": {"help": "a folder with a <table>.parquet subfolder for each table"},
    "job": {"choices": _STREAMS},
    "entity": {"choices": _ENTITIES},
    "view": {"choices": VIEWS},
    "cell": {
        "nargs": "*",
        "type": _pair,
        "help": "DIMENSION=VALUE, with no value for null",
    },
    "analysis": {"choices": ANALYSES},
    "version": {"help": "the name under which the model is saved"},
    "mapping": {
        "choices": _CYCLE_MAPPINGS,
        "help": "the marks 3m, 6m and 9m, or any stated months",
    },
    "since": {"type": _instant, "help": "the first load time; UTC unless it says so"},
    "until": {"type": _instant, "help": "the first load time that is left alone"},
    "date": _DATE_ARG_OPTIONS,
    "first": _DATE_ARG_OPTIONS,
    "last": _DATE_ARG_OPTIONS,
    "--extracts": {
        "help": "a folder with the staging and star tables as <table>.parquet"
    },
    "--notices": {
        "help": "JSON lines with event_id, bucket (URI or subfolder) and object_name"
    },
    "--settle": {
        "type": float,
        "default": 0,
        "help": "leave files younger than these seconds",
    },
    "--feature-windows": {
        "nargs": "+",
        "type": int,
        "help": "also write features of these days",
    },
    "--snapshot": {
        **_DATE_ARG_OPTIONS,
        "help": "the training snapshot to write (default: none)",
    },
    "--observed-through": {
        **_DATE_ARG_OPTIONS,
        "help": "the last day that labels may see",
    },
    "--window-days": {
        "type": int,
        "default": CHURN_WINDOW_DAYS,
        "help": "the churn window",
    },
    "--stages": {"nargs": "+", "choices": STAGES, "default": STAGES},
    "--from-load": {
        "type": int,
        "default": 0,
        "help": "leave out the ingests before this one",
    },
    "--first-wins": {
        "action": "store_true",
        "help": "insert only one row of each new id",
    },
    "--all": {
        "action": "store_true",
        "help": "also merge the ingests that were merged before",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: catch up)"
    },
    "--files-per-batch": {"type": int},
    "--by": {**_NAME_LIST_ARG_OPTIONS, "default": [], "help": "dimensions"},
    "--measures": {
        **_NAME_LIST_ARG_OPTIONS,
        "default": ["kpis"],
        "help": "measures and measure sets",
    },
    "--where": {
        "nargs": 3,
        "action": "append",
        "default": [],
        "metavar": ("FIELD", "OP", "VALUE"),
    },
    "--formatted": {"action": "store_true", "help": "show dollars and percentages"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "--output": {"help": "write all rows as CSV to this new folder instead"},
}

_COMMANDS: dict[Command, Sequence[str]] = {
    _create: ["--extracts"],
    _run: ["landing", "--settle", "--snapshot", "--window-days", "--stages"],
    _daily: ["landing", "version", "--settle"],
    _ingest: ["landing", "--settle", "--notices"],
    _watch: ["landing", "--settle", "--notices", "--every", "--files-per-batch"],
    _load: ["--first-wins", "--all"],
    _correct: ["entity", "--from-load"],
    _repair: [],
    _compact: [],
    _archive: ["until"],
    _rollback: ["since", "until"],
    _remap: ["mapping", "--snapshot"],
    _unite: ["--snapshot"],
    _history: [],
    _check: [],
    _report: ["--from-load"],
    _explore: [
        "view",
        "--by",
        "--measures",
        "--where",
        "--formatted",
        "--rows",
        "--output",
    ],
    _drill: ["view", "cell", "--rows", "--output"],
    _analyze: ["analysis", "--rows", "--output"],
    _snapshot: ["date", "--observed-through", "--window-days"],
    _backfill: [
        "first",
        "last",
        "--observed-through",
        "--window-days",
        "--feature-windows",
    ],
    _train: ["version"],
    _backtest: ["first", "last", "--observed-through"],
    _score: ["version"],
    _reasons: ["version", "--rows", "--output"],
    _follow: ["job", "feed", "--every", "--files-per-batch"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "lapsewise", description="Subscription churn analytics."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    parser.add_argument(
        "--prefix", default="", help="put in front of the namespaces' names"
    )
    parser.add_argument(
        "--run-time",
        type=_instant,
        default=datetime.now(timezone.utc),
        help="stamps new rows and decides what today is; UTC unless it says so (default: now)",
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which takes precedence over the recommended ones",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)
    spark = build_session(
        settings={"spark.sql.warehouse.dir": args.warehouse, **dict(args.conf)}
    )
    try:
        return args.command(Warehouse(spark, args.warehouse, args.prefix), args) or 0
    except (UnknownFieldError, argparse.ArgumentError) as error:
        parser.error(str(error))
