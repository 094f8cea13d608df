"""The command line: set up, feed, load and query a warehouse."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import utc_now
from lakemart.model.feeds import FEEDS
from lakemart.monitoring.load_log import register_log_views
from lakemart.plans.loads import LAYERS, LoadFailed, resume_load, run_load
from lakemart.plans.member_snapshot import MemberSnapshot
from lakemart.plans.replay import DAYS_PER_COMMIT, replay_days
from lakemart.plans.setup import set_up_warehouse
from lakemart.plans.staging import read_staged_sales
from lakemart.quality import constraints, deliveries, histories
from lakemart.quality.star import integrity, reconciliation, repairable_links
from lakemart.questions.answers import answer_requests
from lakemart.questions.evaluation import Evaluation, read_pairs
from lakemart.questions.generation import generate_replies, create_http_model
from lakemart.questions.sandbox import Limits, Refused, create_star_sandbox
from lakemart.questions.schema_notes import render_schema_notes
from lakemart.reports.standard import STANDARD_REPORTS
from lakemart.reports.star import slice_star
from lakemart.session import SPARK_ERRORS, build_session, describe_error
from lakemart.sources.catalog import INTERNAL_TABLES, PUBLIC_TABLES
from lakemart.sources.export import write_csv
from lakemart.sources.ingest import LOAD_TYPES, IngestFailed, ingest
from lakemart.sources.warehouse import Warehouse
from lakemart.streaming.customers import stream_customer_history
from lakemart.streaming.deliveries import Pace, finish
from lakemart.streaming.facts import stream_facts
from lakemart.streaming.sales import stream_clean, stream_raw

_LOG_VIEWS = {
    "runs": "v_pipeline_runs",
    "latest": "v_latest_runs",
    "failed": "v_failed_runs",
    "summary": "v_etl_summary",
}
_CHECKS = {
    "foreign-keys": constraints.foreign_key_check,
    "natural-keys": constraints.natural_key_check,
    "star-keys": constraints.star_key_check,
    "log-values": constraints.log_domain_check,
    "histories": histories.history_integrity_check,
    "bookings": histories.point_in_time_audit,
    "staged-values": deliveries.staging_constraint_check,
    "repeated-sales": deliveries.duplicate_key_check,
    "amounts": deliveries.sale_amount_check,
}
_STAR_CHECKS = {
    "star": integrity,
    "reconcile": reconciliation,
    "unknown-links": repairable_links,
}
_STREAMS = {
    "raw": stream_raw,
    "clean": stream_clean,
    "customers": stream_customer_history,
    "facts": stream_facts,
}
_TABLES = {table.qualified_name: table for table in (*INTERNAL_TABLES, *PUBLIC_TABLES)}
_MAX_DISPLAY_ROWS = 50


def _setup(warehouse: Warehouse, options: argparse.Namespace) -> None:
    print(*set_up_warehouse(warehouse, options.from_step, options.dry_run), sep="\n")


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    feeds = [feed for feed in FEEDS if options.feed in (None, feed.name)]
    print(
        ingest(
            warehouse,
            options.landing,
            options.load_type,
            feeds,
            options.file,
            options.force,
        )
    )


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    print(
        "Loaded",
        *run_load(warehouse, options.layers, options.load_date, options.rebuild)
    )


def _resume(warehouse: Warehouse, options: argparse.Namespace) -> None:
    print("Loaded", *(resume_load(warehouse) or ["nothing; the last load is complete"]))


def _replay(warehouse: Warehouse, options: argparse.Namespace) -> None:
    days = replay_days(warehouse, options.until, options.days_per_commit)
    print("Loaded", *(days or ["no further day"]))


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    finish(_STREAMS[options.kind](warehouse, options.landing, Pace(options.interval)))


def _snapshot(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    snapshot = MemberSnapshot(warehouse.spark, options.output)
    snapshot.save(read_staged_sales(warehouse.snapshot()))
    return snapshot.counters()


def _report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return slice_star(warehouse.snapshot(), STANDARD_REPORTS[options.name])


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return create_star_sandbox(warehouse).prepare(options.statement)


def _log(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    register_log_views(warehouse.spark, warehouse.root.path, utc_now())
    return warehouse.spark.table(_LOG_VIEWS[options.view])


def _check(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.name in _STAR_CHECKS:
        return _STAR_CHECKS[options.name](warehouse.snapshot())
    return _CHECKS[options.name](warehouse.spark, warehouse.root.path)


def _notes(warehouse: Warehouse, options: argparse.Namespace) -> None:
    print(render_schema_notes(warehouse.snapshot()))


def _build_requests(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    requests = read_pairs(warehouse.spark, options.pairs)
    if not options.model:
        return requests
    written = generate_replies(
        requests,
        create_http_model(*options.model),
        render_schema_notes(warehouse.snapshot()),
    )
    return written.withColumn("model_name", F.lit(options.model[1]))


def _answer(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    sandbox = create_star_sandbox(
        warehouse, Limits(options.timeout, options.concurrency)
    )
    return answer_requests(_build_requests(warehouse, options), sandbox, options.output)


def _evaluate(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    sandbox = create_star_sandbox(
        warehouse, Limits(options.timeout, options.concurrency)
    )
    evaluation = Evaluation(warehouse.spark, options.output)
    evaluation.run(_build_requests(warehouse, options), sandbox, options.start_from)
    return evaluation.summarise()


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    warehouse.compact(_TABLES[options.table])


def _unused(warehouse: Warehouse, options: argparse.Namespace) -> None:
    print(*warehouse.unused_folders(), sep="\n")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakemart", description=__doc__)
    parser.add_argument("warehouse", help="the warehouse's root folder")
    commands = parser.add_subparsers(required=True)

    def command(
        run, description: str, has_result: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(run.__name__.lstrip("_"), help=description)
        sub.set_defaults(run=run)
        if has_result:
            sub.add_argument("--csv", help="write the whole result to this new folder")
        return sub

    sub = command(_setup, "create the tables and their unknown members")
    sub.add_argument("--from-step", type=int, default=1)
    sub.add_argument("--dry-run", action="store_true", help="only list the steps")

    sub = command(_ingest, "append batch files to the raw tables")
    sub.add_argument("landing", help="the folder that holds offline/ and online/")
    sub.add_argument("--load-type", choices=LOAD_TYPES, default="all")
    sub.add_argument("--feed", choices=[feed.name for feed in FEEDS])
    sub.add_argument("--file", help="only this file, relative to the landing folder")
    sub.add_argument(
        "--force", action="store_true", help="replace batches already loaded"
    )

    sub = command(_load, "take the raw rows through staging, core and star")
    sub.add_argument(
        "--layers", nargs="+", type=str.upper, choices=LAYERS, default=list(LAYERS)
    )
    sub.add_argument(
        "--load-date", type=date.fromisoformat, help="when new versions start"
    )
    sub.add_argument("--rebuild", action="store_true", help="stage all raw rows anew")

    command(_resume, "finish a load that failed or was killed")

    sub = command(_replay, "backfill a new warehouse as if it had been loaded nightly")
    sub.add_argument("--until", type=date.fromisoformat, default=date.max)
    sub.add_argument("--days-per-commit", type=int, default=DAYS_PER_COMMIT)

    sub = command(_stream, "load files of raw rows as they land")
    sub.add_argument("kind", choices=_STREAMS)
    sub.add_argument("landing", help="the folder that holds offline/ and online/")
    sub.add_argument(
        "--interval", help='keep running and look this often, e.g. "5 minutes"'
    )

    sub = command(
        _snapshot, "save the members' latest state and highest ids", has_result=True
    )
    sub.add_argument("output", help="the snapshot's folder")

    sub = command(_report, "answer one of the standard reports", has_result=True)
    sub.add_argument(
        "name", choices=STANDARD_REPORTS, metavar="NAME", help="one of %(choices)s"
    )

    sub = command(_sql, "run a read-only query on the star schema", has_result=True)
    sub.add_argument("statement")

    sub = command(_log, "show the load log", has_result=True)
    sub.add_argument("view", choices=_LOG_VIEWS)

    sub = command(_check, "run a data-quality check", has_result=True)
    sub.add_argument("name", choices=[*_CHECKS, *_STAR_CHECKS])

    def add_question_options(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--model", nargs=2, metavar=("URL", "NAME"), help="ask for new replies"
        )
        sub.add_argument(
            "--timeout", type=float, default=Limits.timeout, metavar="SECONDS"
        )
        sub.add_argument("--concurrency", type=int, default=Limits.concurrency)

    command(_notes, "print the schema notes that a model is given")

    sub = command(_answer, "answer questions on the star", has_result=True)
    sub.add_argument(
        "pairs", metavar="questions", help="a JSON array of {id, question, reply}"
    )
    sub.add_argument("output", help="a new folder for the responses and their rows")
    add_question_options(sub)

    sub = command(
        _evaluate, "score a model's SQL against hand-written SQL", has_result=True
    )
    sub.add_argument(
        "pairs", help="a JSON array of {id, category, question, sql, reply}"
    )
    sub.add_argument(
        "output", help="the folder for the results; name it again to resume"
    )
    sub.add_argument(
        "--start-from", type=int, help="leave out the pairs with a lower id"
    )
    add_question_options(sub)

    sub = command(_compact, "merge a table's many small files")
    sub.add_argument(
        "table", choices=_TABLES, metavar="TABLE", help="one of %(choices)s"
    )

    command(_unused, "list the folders that no table uses any more")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; the exit status is 1 if it failed."""
    options = _parser().parse_args(arguments)
    try:
        result = options.run(Warehouse(build_session(), options.warehouse), options)
        if result is not None and options.csv:
            write_csv(result, options.csv)
        elif result is not None:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)
    except (
        LoadFailed,
        IngestFailed,
        Refused,
        OSError,
        ValueError,
        *SPARK_ERRORS,
    ) as error:
        print(describe_error(error), file=sys.stderr)
        return 1
    return 0
