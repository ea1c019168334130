"""Tests for the run lifecycle: numbering, pause and resume, crash recovery, error mode and the CLI."""

from dataclasses import replace
from datetime import date

import pytest

from ledgerfold.cli import main
from ledgerfold.keys import EXTRACTION_KEY
from ledgerfold.operators.register import (
    conform_to_register_schema,
    assign_extraction_numbers,
)
from ledgerfold.plans.run import (
    Pause,
    InvalidSourceGroupError,
    resume_extraction,
    run_extraction,
)
from ledgerfold.queries.runs import rerun_after_repair
from ledgerfold.reports.tie_out import tie_out
from ledgerfold.settings import Mode, RunSettings, VariableNames
from ledgerfold.sources.ledger_files import read_export
from ledgerfold.sources.run_store import FolderStore, NoOpenRunError, RunInProgressError
from ledgerfold.sources.stored_table import StoredTable
from ledgerfold.sources.tables import BillingTables
from tests.billing import SETTINGS, Billing, day, make_timestamp, write_rows
from tests.comparing import collect_sorted_rows

RESULT_COLUMNS = (
    "extraction_seq",
    "ext_group_id",
    "status",
    "tot_revenue_mny",
    "allocated_mny",
)
EXPECTED_FIRST_RUN = [
    ("24-0000007", 4, "SUCCESS", 100, 100),
    ("24-0000008", 4, "FAILED", 0, 0),
    ("25-0000001", 5, "SUCCESS", 100, 100),
    ("25-0000009", 5, "FAILED", 30, 0),
    ("25-0000010", 5, "SUCCESS", 0, 0),
]


def make_backlog_billing() -> Billing:
    """Build valid, failing and undated extractions, non-invoice documents and two pending entries."""
    return (
        Billing.configured()
        .code(40, 4, "RE")
        .add("revenuecode", (41, "No policy yet"))
        .bill(1, {40: 100})
        .bill(2, {40: 10, 41: 20})
        .bill(None, {40: 1})
        .bill(1, {40: 1000}, document="IN ")
        .bill(1, {40: 1000}, document=None)
        .add("audit_rev_ext", ("24-0000007", 4, 2, None, day(1), "PERIODIC", "PENDING"))
        .add(
            "audit_rev_ext", ("24-0000008", 4, 77, None, day(1), "PERIODIC", "PENDING")
        )
    )


def groups(store):
    return [
        group
        for _, group in collect_sorted_rows(
            store.documents(), "account_num", "ext_group_id"
        )
    ]


@pytest.fixture
def tables(spark, tmp_path):
    return make_backlog_billing().tables(spark, tmp_path / "tables")


@pytest.fixture
def open_store(spark, tmp_path, tables):
    """Return a factory that reopens the same store, simulating a process restart."""
    return lambda: FolderStore(spark, str(tmp_path / "store"), tables)


@pytest.mark.parametrize(
    ("history", "numbers"),
    [
        ([], [1, 2, 3]),
        (["25-0000005", "24-0000900"], [901, 902, 903]),
        (["24-0000900"], [1, 901, 902]),
        (["26-0000005", "99-999", "25-12345678"], [6, 7, 8]),
    ],
)
def test_assigns_extraction_numbers(spark, history, numbers):
    register = spark.createDataFrame(
        [(seq,) for seq in history], "extraction_seq string"
    )
    extractions = spark.createDataFrame(
        [
            (3, "PERIODIC", day(1), 2),
            (2, "PERIODIC", None, 1),
            (2, "PERIODIC", day(9), 0),
        ],
        "invoicing_co_id bigint, bill_type_name string, vat_date date, invoice_count bigint",
    )
    pending = assign_extraction_numbers(
        extractions, register, SETTINGS.run_date, group=1
    )
    assert collect_sorted_rows(
        pending, "invoice_count", "extraction_seq", "status", "extraction_dat"
    ) == [
        (index, f"25-{number:07d}", "PENDING", None)
        for index, number in enumerate(numbers)
    ]


def test_extraction_numbers_stay_unique_beyond_seven_digits(spark):
    register = conform_to_register_schema(
        spark.createDataFrame([("25-9999999",)], "extraction_seq string")
    )
    extraction = spark.createDataFrame(
        [(2, "PERIODIC", day(1), 0)], [*EXTRACTION_KEY, "invoice_count"]
    )
    for group in (1, 2):
        pending = assign_extraction_numbers(
            extraction, register, SETTINGS.run_date, group
        )
        register = register.union(pending)
    assert collect_sorted_rows(register, "extraction_seq")[:2] == [
        ("25-10000000",),
        ("25-10000001",),
    ]


def test_paused_run_resumes_from_persisted_state(tables, open_store):
    run_extraction(tables, open_store(), SETTINGS, Pause.AFTER_REGISTERING)
    assert collect_sorted_rows(open_store().register(), "status") == [("PENDING",)] * 5
    assert groups(open_store()) == [0, 0, 0, -1, 0]
    with pytest.raises(RunInProgressError):
        open_store().receive("late", tables["inv_summary"])
    with pytest.raises(RunInProgressError):
        run_extraction(
            tables, open_store(), replace(SETTINGS, run_date=date(2025, 1, 7))
        )

    paused_report = resume_extraction(tables, open_store(), Pause.AFTER_BOOKING)
    assert (
        collect_sorted_rows(paused_report.extractions(), *RESULT_COLUMNS)
        == EXPECTED_FIRST_RUN
    )
    assert groups(open_store()) == [0, 0, 0, -1, 0]

    report = resume_extraction(tables, open_store())
    assert groups(open_store()) == [5, 5, 5, -1, 0]
    assert report.failed()
    assert collect_sorted_rows(
        report.successful_ledger(), "vat_date", "post_general_mny"
    ) == [(day(1), 100)]
    assert collect_sorted_rows(
        report.audit_table("failure_log"), "extraction_seq", "reason"
    ) == [
        ("24-0000008", "10"),
        ("25-0000009", "12"),
    ]

    empty_report = run_extraction(tables, open_store(), SETTINGS)
    assert not empty_report.failed() and empty_report.extractions().isEmpty()
    assert (
        collect_sorted_rows(report.extractions(), *RESULT_COLUMNS) == EXPECTED_FIRST_RUN
    )
    with pytest.raises(NoOpenRunError):
        resume_extraction(tables, open_store())


def test_retry_after_crash_between_writes_is_idempotent(
    tables, open_store, monkeypatch
):
    def simulate_crash(*args):
        raise OSError("a crash made up for the test")

    # Crash first between the audit table and register writes, then between the claim and the run log.
    for cls, method in [(StoredTable, "replace"), (FolderStore, "finish")]:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(cls, method, simulate_crash)
            run_extraction(tables, open_store(), SETTINGS)
    report = run_extraction(tables, open_store(), SETTINGS)
    assert (
        collect_sorted_rows(report.extractions(), *RESULT_COLUMNS) == EXPECTED_FIRST_RUN
    )
    assert groups(open_store()) == [5, 5, 5, -1, 0]
    assert open_store().open_run() is None


def test_cli_reruns_failed_group_after_repair(spark, tmp_path, capsys):
    def run_cli(*args, folder):
        return main([*args, "--tables", folder, "--store", str(tmp_path / "store")])

    faulty_dir = make_backlog_billing().save(tmp_path / "faulty")
    assert run_cli("run", "--run-date", "2025-01-06", folder=faulty_dir) == 1
    assert "group 5 finished" in capsys.readouterr().out

    impact_path = str(tmp_path / "impact")
    assert (
        run_cli(
            "query",
            "failure_impact",
            "--group",
            "5",
            "--to",
            impact_path,
            folder=faulty_dir,
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(impact_path), "revenue_code_id", "held_mny"
    ) == [(41, 30)]
    assert main(["report", "warnings", "5", "--store", str(tmp_path / "store")]) == 0
    assert "EMPTY" in capsys.readouterr().out
    assert main(["report", "tie-out", "6", "--store", str(tmp_path / "store")]) == 2

    assert run_cli("resume", folder=faulty_dir) == 2
    assert "no open run" in capsys.readouterr().err

    late_rows = [("000000", 1, "Company 2", day(1), 0, "IN", make_timestamp(400))]
    delivery_path = write_rows(tmp_path / "late.parquet", "inv_summary", late_rows)
    for _ in range(2):
        assert (
            run_cli("receive", delivery_path, "--delivery", "late", folder=faulty_dir)
            == 0
        )

    repaired_dir = (
        make_backlog_billing()
        .add("rev_criteria", (2, 41, "N", 4, "RE"))
        .save(tmp_path / "mended")
    )
    assert run_cli("rerun", "5", "--run-date", "2025-01-07", folder=repaired_dir) == 0
    store = FolderStore(
        spark, str(tmp_path / "store"), BillingTables.from_parquet(spark, repaired_dir)
    )
    assert groups(store) == [0, 6, 6, 6, -1, 0]
    assert collect_sorted_rows(
        store.register().filter("ext_group_id > 4"), "ext_group_id", "status"
    ) == ([(5, "INVALID")] * 3 + [(6, "SUCCESS")] * 3)

    assert (
        run_cli("export", "6", "--to", str(tmp_path / "export"), folder=repaired_dir)
        == 0
    )
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path / "export")), "export_line"
    ) == [
        ("2|PERIODIC|01/01/2024|40|00|0.100|0.100|0.100",),
        ("2|PERIODIC|02/01/2024|40|00|0.010|0.010|0.010",),
        ("2|PERIODIC|02/01/2024|41|00|0.020|0.020|0.020",),
    ]


@pytest.mark.parametrize(
    ("mode", "group"), [(Mode.NORMAL, 5), (Mode.ERROR, 0), (Mode.ERROR, -1)]
)
def test_rejects_invalid_source_group_for_mode(tables, open_store, mode, group):
    with pytest.raises(InvalidSourceGroupError):
        run_extraction(
            tables, open_store(), replace(SETTINGS, mode=mode, source_group=group)
        )
    assert open_store().open_run() is None


def test_next_run_ingests_new_invoices_and_scopes_warnings_per_run(
    spark, tmp_path, open_store
):
    first_report = run_extraction(
        make_backlog_billing().tables(spark, tmp_path / "first"), open_store(), SETTINGS
    )

    billing = (
        make_backlog_billing().code(42, 4, "RE").code(81, 5, "DS", charges=[40, 42])
    )
    billing.code(80, 3, "DS", charges=[40]).variable("CO2_INV_DEFAULT REVCODE", 43)
    billing.variable("CO2_INV_DEFAULT REGION", 0).bill(
        40, {40: 100, 42: -30, 81: -150, 80: -7}
    )
    billing.add("inv_summary", billing.rows["inv_summary"][0])
    tables = billing.tables(spark, tmp_path / "second")
    second_run_date = date(2025, 2, 3)
    second_report = run_extraction(tables, open_store(), RunSettings(second_run_date))
    empty_report = run_extraction(tables, open_store(), RunSettings(date(2025, 3, 3)))

    received = open_store().received_documents()
    assert received.count() == 7 and empty_report.extractions().isEmpty()
    new_documents = received.filter(received.received_dat > SETTINGS.run_date)
    assert collect_sorted_rows(
        new_documents, "account_num", "ext_group_id", "received_dat"
    ) == [
        ("000000", 6, second_run_date),
        ("000005", 6, second_run_date),
    ]
    warning_columns = (
        "vat_date",
        "warning",
        "discount_code_id",
        "revenue_code_id",
        "amount_mny",
    )
    assert collect_sorted_rows(first_report.warnings(), *warning_columns) == [
        (None, "EMPTY", None, None, 0)
    ]
    assert collect_sorted_rows(second_report.warnings(), *warning_columns) == [
        (day(40), "LOST", None, 43, -7),
        (day(40), "OVER_DISCOUNT", 81, 40, -50),
        (day(40), "SKIPPED", 81, 42, -30),
        (day(40), "UNCOVERED", 80, 40, -7),
    ]
    standalone_store = FolderStore(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(tie_out(standalone_store).drop("run_date")) == [
        (5, 2, None, 0, 0, 0, 0, 0),
        (5, 2, day(1), 130, 30, 0, 100, 200),
        (5, 77, day(1), 0, 0, 0, 0, 0),
        (6, 2, day(1), 100, 0, 0, 0, 100),
        (6, 2, day(32), -87, 0, -7, 0, -80),
    ]
    assert collect_sorted_rows(
        tie_out(standalone_store, run_date=second_run_date), "ext_group_id"
    ) == [(6,), (6,)]


def test_rerun_reverses_previous_bookings_and_books_successful_extractions(
    spark, tmp_path
):
    folder = make_backlog_billing().save(tmp_path)
    repaired_billing = Billing.configured().code(40, 3, "RE").code(41, 4, "RE")
    for table in ("rev_criteria", "region_map", "discount_rules"):
        write_rows(
            tmp_path / f"{table}_mended.parquet", table, repaired_billing.rows[table]
        )
    entry_columns = (
        "entry_kind",
        "extraction_seq",
        "ext_group_id",
        "region_code",
        "post_general_mny",
    )
    assert collect_sorted_rows(rerun_after_repair(spark, folder), *entry_columns) == [
        ("BOOKING", "25-0000011", 6, "01", 100),
        ("BOOKING", "25-0000012", 6, "00", 20),
        ("BOOKING", "25-0000012", 6, "01", 10),
        ("REVERSAL", "25-0000001", 5, "00", -100),
    ]


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    folder = make_backlog_billing().save(tmp_path / "tables")
    output_path = str(tmp_path / "result")
    assert main(["queries"]) == 0
    assert "regional_revenue_ledger" in capsys.readouterr().out
    assert (
        main(["query", "extraction_list", "--tables", folder, "--to", output_path]) == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "vat_date", "invoice_count"
    ) == [
        (None, 0),
        (day(1), 1),
        (day(2), 1),
    ]


def test_settings_round_trip_through_json():
    names = VariableNames(plug_code={7: "X"})
    settings = RunSettings(
        day(5), Mode.ERROR, 9, {"ALL": (1, 2)}, names, exact_shares=True
    )
    assert RunSettings.from_json(settings.to_json()) == settings


@pytest.mark.parametrize("classes", [{}, {"PERIODIC": (1, 3), "INTERIM": (3,)}])
def test_rejects_empty_or_overlapping_bill_classes(classes):
    with pytest.raises(ValueError):
        replace(SETTINGS, bill_classes=classes)
