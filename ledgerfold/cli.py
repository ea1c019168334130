"""Command-line interface. Exits with 1 if an extraction failed, or 2 if it could not start."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerfold import __version__
from ledgerfold.plans.corrections import apply_corrections, compute_pending_corrections
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.plans.run import (
    Pause,
    RunReport,
    InvalidSourceGroupError,
    resume_extraction,
    run_extraction,
)
from ledgerfold.queries import discover_queries
from ledgerfold.queries.common import YEAR_END_RUN
from ledgerfold.reports.period_close import period_close
from ledgerfold.reports.tie_out import tie_out
from ledgerfold.runtime import session_builder
from ledgerfold.settings import (
    STANDARD_CLASSES,
    WAITING_GROUP,
    Mode,
    RunSettings,
    VariableNames,
)
from ledgerfold.sources.database import BillingDatabase
from ledgerfold.sources.database_store import DatabaseStore
from ledgerfold.sources.lease import LeaseHeldError, LeaseLostError, WriterLease
from ledgerfold.sources.ledger_files import export_ledger
from ledgerfold.sources.line_archive import LineArchive
from ledgerfold.sources.parquet_schemas import verify_file_schemas
from ledgerfold.sources.run_store import (
    FolderStore,
    NoOpenRunError,
    PeriodClosedError,
    RunInProgressError,
    RunStore,
    UnknownRunError,
)
from ledgerfold.sources.schemas import SOURCE_SCHEMAS, SchemaMismatchError
from ledgerfold.sources.tables import BillingTables

_EXPECTED_ERRORS = (
    SchemaMismatchError,
    RunInProgressError,
    NoOpenRunError,
    UnknownRunError,
    InvalidSourceGroupError,
    LeaseHeldError,
    LeaseLostError,
    PeriodClosedError,
    FileExistsError,
    FileNotFoundError,
    argparse.ArgumentError,
)

_REPORTS = {
    "summary": RunReport.summary,
    "extractions": RunReport.extractions,
    "failures": lambda report: report.audit_table("failure_log"),
    "warnings": RunReport.warnings,
    "rejected-lines": RunReport.rejected_lines,
    "line-control": RunReport.line_control,
    "changes": RunReport.invoice_changes,
    "journal": RunReport.journal,
    "tie-out": lambda report: tie_out(report.store, report.group),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerfold").setLevel(logging.INFO)
    try:
        return args.action(args)
    except _EXPECTED_ERRORS as error:
        print(f"ledgerfold: {error}", file=sys.stderr)
        return 2


def _run(args: argparse.Namespace) -> int:
    settings = RunSettings(
        args.run_date,
        args.mode,
        args.source_group,
        dict(args.bill_class or STANDARD_CLASSES),
        VariableNames.from_dict(args.variable_names),
        args.exact_shares,
    )
    tables, store = _open_for_run(args)
    with store.writing(args.take_over):
        return _finish_run(
            run_extraction(tables, store, settings, args.pause_after, args.paged)
        )


def _resume(args: argparse.Namespace) -> int:
    tables, store = _open_for_run(args)
    with store.writing(args.take_over):
        return _finish_run(
            resume_extraction(tables, store, args.pause_after, args.paged)
        )


def _book_corrections(args: argparse.Namespace) -> int:
    tables, store = _open_for_run(args)
    if not isinstance(store, FolderStore):
        raise argparse.ArgumentError(
            None, "a billing database keeps no record of edits"
        )
    if args.preview:
        return _output_result(
            compute_pending_corrections(tables, store, args.run_date), args.to
        )
    with store.writing(args.take_over):
        return max(
            map(_finish_run, apply_corrections(tables, store, args.run_date)), default=0
        )


def _finish_run(report: RunReport) -> int:
    report.summary().orderBy("invoicing_co_id", "status").show(1000)
    report.line_control().show()
    state = "finished" if report.store.open_run() is None else "paused"
    print(f"group {report.group} {state}")
    return int(report.failed())


def _receive(args: argparse.Namespace) -> int:
    _, store = _open_tables_and_store(args)
    if not isinstance(store, FolderStore):
        raise argparse.ArgumentError(
            None, "a billing database receives its documents by itself"
        )
    documents = _spark().read.parquet(args.documents)
    schema = SOURCE_SCHEMAS["inv_summary"]
    schema.verify(args.documents, documents.schema)
    with store.writing(args.take_over):
        store.receive(args.delivery, documents.select(*schema.columns))
    return 0


def _archive_lines(args: argparse.Namespace) -> int:
    schema = SOURCE_SCHEMAS["billdetails"]
    lines = _spark().read.schema(schema.ddl).parquet(args.lines)
    verify_file_schemas(_spark(), args.lines, args.lines, schema)
    bills = BillingTables.from_parquet(_spark(), args.tables)["billsummary"]
    LineArchive(_spark(), args.archive).file(
        args.delivery, lines, bills, args.take_over
    )
    return 0


def _close_period(args: argparse.Namespace) -> int:
    store = FolderStore(_spark(), args.store)
    if not args.preview:
        store.close_period(args.last_day)
    report = period_close(store, sorted({*store.closing_dates(), args.last_day}))
    return _output_result(report.filter(report.closing_date == args.last_day), args.to)


def _export(args: argparse.Namespace) -> int:
    _, store = _open_tables_and_store(args)
    print(
        *export_ledger(RunReport(store, args.group).successful_ledger(), args.to),
        sep="\n",
    )
    return 0


def _report(args: argparse.Namespace) -> int:
    if args.database:
        store = DatabaseStore(BillingDatabase(_spark(), **args.database))
    else:
        store = FolderStore(_spark(), args.store)
    if store.run_of(args.group) is None:
        raise UnknownRunError(f"the store has no run of group {args.group}")
    return _output_result(_REPORTS[args.name](RunReport(store, args.group)), args.to)


def _query(args: argparse.Namespace) -> int:
    """Run a query. Given a store, use its invoices, register and the group's run settings."""
    tables = BillingTables.from_parquet(_spark(), args.tables)
    settings = YEAR_END_RUN
    if args.store:
        store = FolderStore(_spark(), args.store, tables)
        tables = store.current_tables(args.group)
        run = store.run_of(args.group)
        settings = run.settings if run else settings
    settings = replace(
        settings,
        run_date=args.run_date or settings.run_date,
        mode=Mode.NORMAL if args.group == WAITING_GROUP else Mode.ERROR,
        source_group=args.group,
    )
    return _output_result(
        discover_queries()[args.name](_spark(), LedgerPlan(tables, settings)), args.to
    )


def _output_result(result: DataFrame, path: str | None) -> int:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=False)
    return 0


def _list_queries(args: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name:36}{query.__doc__}")
    return 0


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _open_tables_and_store(args: argparse.Namespace) -> tuple[BillingTables, RunStore]:
    if args.database:
        database = BillingDatabase(_spark(), **args.database)
        lease = args.store and WriterLease(_spark(), f"{args.store}/lease")
        return database.tables(), DatabaseStore(database, lease=lease)
    if not args.store:
        raise argparse.ArgumentError(None, "--tables and --catalog need a --store")
    if args.catalog:
        tables = BillingTables.from_catalog(_spark(), args.catalog)
    else:
        tables = BillingTables.from_parquet(_spark(), args.tables)
    return tables, FolderStore(_spark(), args.store, tables)


def _open_for_run(args: argparse.Namespace) -> tuple[BillingTables, RunStore]:
    tables, store = _open_tables_and_store(args)
    return (
        LineArchive(_spark(), args.archive).serving(tables) if args.archive else tables
    ), store


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _parse_bill_class(text: str) -> tuple[str, tuple[int, ...]]:
    name, types = text.split("=")
    return name, tuple(int(bill_type) for bill_type in types.split(","))


def _build_parser() -> argparse.ArgumentParser:
    storage_opts = argparse.ArgumentParser(add_help=False)
    source = storage_opts.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables", help="folder with the source tables as <name>.parquet"
    )
    source.add_argument("--catalog", help="catalog database with the source tables")
    source.add_argument(
        "--database", type=_read_json, help="JSON file with the JDBC connection"
    )
    storage_opts.add_argument(
        "--store", help="shared folder for invoices, register and audit tables"
    )

    writer_opts = argparse.ArgumentParser(add_help=False)
    writer_opts.add_argument(
        "--take-over", action="store_true", help="the last writer is dead"
    )

    booking_opts = argparse.ArgumentParser(
        add_help=False, parents=[storage_opts, writer_opts]
    )
    booking_opts.add_argument("--archive", help="take the bill lines from this archive")

    execution_opts = argparse.ArgumentParser(add_help=False, parents=[booking_opts])
    execution_opts.add_argument(
        "--paged", action="store_true", help="page all books, not just wide ones"
    )
    execution_opts.add_argument(
        "--pause-after", type=Pause, metavar="{registering,booking}"
    )

    run_opts = argparse.ArgumentParser(add_help=False, parents=[execution_opts])
    run_opts.add_argument("--run-date", type=date.fromisoformat, required=True)
    run_opts.add_argument(
        "--bill-class", type=_parse_bill_class, action="append", metavar="PERIODIC=1,3"
    )
    run_opts.add_argument(
        "--variable-names", type=_read_json, default={}, metavar="JSON_FILE"
    )
    run_opts.add_argument(
        "--exact-shares", action="store_true", help="no floating-point noise"
    )

    parser = argparse.ArgumentParser(
        prog="ledgerfold", description="Revenue extraction on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", parents=[run_opts], help="extract the waiting invoices"
    )
    run.set_defaults(action=_run, mode=Mode.NORMAL, source_group=WAITING_GROUP)

    rerun = commands.add_parser(
        "rerun", parents=[run_opts], help="extract a group again"
    )
    rerun.add_argument("source_group", type=int)
    rerun.set_defaults(action=_run, mode=Mode.ERROR)

    resume = commands.add_parser(
        "resume", parents=[execution_opts], help="finish a stopped run"
    )
    resume.set_defaults(action=_resume)

    receive = commands.add_parser(
        "receive", parents=[storage_opts, writer_opts], help="add tax documents"
    )
    receive.add_argument("documents", help="Parquet path")
    receive.add_argument(
        "--delivery", required=True, help="a name; each is taken once only"
    )
    receive.set_defaults(action=_receive)

    file_lines = commands.add_parser(
        "file-lines", parents=[writer_opts], help="add lines to an archive"
    )
    file_lines.add_argument("lines", help="Parquet path")
    file_lines.add_argument("--archive", required=True)
    file_lines.add_argument(
        "--tables", required=True, help="folder with billsummary.parquet"
    )
    file_lines.add_argument(
        "--delivery", required=True, help="a name; each is taken once only"
    )
    file_lines.set_defaults(action=_archive_lines)

    export = commands.add_parser(
        "export", parents=[storage_opts], help="write a run's ledger files"
    )
    export.add_argument("group", type=int)
    export.add_argument("--to", required=True)
    export.set_defaults(action=_export)

    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--to", help="new Parquet folder; without it the first rows are shown"
    )

    report = commands.add_parser(
        "report", parents=[output_opts], help="read back a stored run"
    )
    report.add_argument("name", choices=_REPORTS)
    report.add_argument("group", type=int)
    report_source = report.add_mutually_exclusive_group(required=True)
    report_source.add_argument("--store")
    report_source.add_argument("--database", type=_read_json)
    report.set_defaults(action=_report)

    correct = commands.add_parser(
        "correct",
        parents=[booking_opts, output_opts],
        help="rerun the groups whose invoices have changed",
    )
    correct.add_argument("--run-date", type=date.fromisoformat, required=True)
    correct.add_argument(
        "--preview", action="store_true", help="show the cells that would change"
    )
    correct.set_defaults(action=_book_corrections)

    close = commands.add_parser(
        "close", parents=[output_opts], help="close an accounting period"
    )
    close.add_argument("last_day", type=date.fromisoformat)
    close.add_argument("--store", required=True)
    close.add_argument(
        "--preview", action="store_true", help="report, but leave the period open"
    )
    close.set_defaults(action=_close_period)

    query = commands.add_parser(
        "query", parents=[output_opts], help="work out a ready-made query"
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--tables", required=True)
    query.add_argument(
        "--store", help="take invoices and register as the runs there left them"
    )
    query.add_argument(
        "--group", type=int, default=WAITING_GROUP, help="default: those waiting"
    )
    query.add_argument(
        "--run-date", type=date.fromisoformat, help="default: that of the group"
    )
    query.set_defaults(action=_query)

    commands.add_parser("queries", help="list the queries").set_defaults(
        action=_list_queries
    )
    return parser
