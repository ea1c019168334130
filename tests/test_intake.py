"""Incremental invoice ingestion: shuffle cost, changes to claimed invoices, and rejected lines."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerfold.cli import main
from ledgerfold.operators import digests
from ledgerfold.plans.run import run_extraction
from ledgerfold.settings import Mode, RunSettings
from ledgerfold.sources.run_store import FolderStore
from ledgerfold.sources.stored_table import StoredTable
from tests.billing import SETTINGS, Billing, day, make_timestamp, write_rows
from tests.comparing import collect_sorted_rows

FEBRUARY = RunSettings(date(2025, 2, 3))
MARCH = RunSettings(date(2025, 3, 3))


def test_digests_ignore_row_order_but_detect_duplicates_and_null_positions(spark):
    def compute_digests(rows):
        df = spark.createDataFrame(rows, "bucket long, a long, b long")
        return digests.compute_bucket_digests(df, ["a", "b"])

    before = [
        (0, 1, 2),
        (0, 3, 4),
        (1, 5, None),
        (2, 7, 7),
        (3, 1, 1),
        (3, 2, 2),
        (4, 0, 0),
    ]
    after = [
        (0, 3, 4),
        (0, 1, 2),
        (1, None, 5),
        *[(2, 7, 7)] * 3,
        (3, 1, 2),
        (3, 2, 1),
        (5, 0, 0),
    ]
    mismatched_df = digests.find_mismatched_buckets(
        compute_digests(before), compute_digests(after)
    )
    assert collect_sorted_rows(mismatched_df) == [(1,), (2,), (3,), (4,), (5,)]


def test_only_changed_buckets_are_shuffled(spark, tmp_path, metered):
    def make_source(row_count: int):
        return spark.range(row_count, numPartitions=4).selectExpr(
            "string(id % 2000) AS account_num",
            "id div 2000 AS bill_sequence",
            "'Company 2' AS invoicing_co_name",
            "date_add(DATE '2024-01-01', int(id div 2000)) AS vat_date",
            "7L AS ext_group_id",
            "'IN' AS invoice_type",
            "timestamp_seconds(1704067200 + id div 2000 * 86400 + id % 2000) AS loaded_dtm",
        )

    store = FolderStore(spark, str(tmp_path))
    for _ in range(2):
        store.take_up(make_source(240_000), SETTINGS)
    with metered() as noop_metrics:
        store.take_up(make_source(240_000), SETTINGS)
    assert (
        noop_metrics.shuffled_rows < 1500
        and noop_metrics.rows_out("FileScan.*account_num") == 0
    )

    edited_date = F.expr(
        "if(account_num = '5' AND bill_sequence = 3, vat_date + 1, vat_date)"
    )
    with metered() as update_metrics:
        store.take_up(
            make_source(242_000).withColumn("vat_date", edited_date), SETTINGS
        )
    assert update_metrics.shuffled_rows < 20_000
    assert store.documents().count() == 242_001


def test_withdrawal_does_not_shuffle_active_documents(spark, tmp_path, metered):
    source_df = spark.range(20_000).selectExpr(
        "string(id div 2) AS account_num",
        "1L AS bill_sequence",
        "string(NULL) AS invoicing_co_name",
        "DATE '2024-01-01' AS vat_date",
        "7L AS ext_group_id",
        "'IN' AS invoice_type",
        "timestamp_seconds(1704067200) AS loaded_dtm",
        "id",
    )
    store = FolderStore(spark, str(tmp_path))
    store.take_up(source_df.drop("id"), SETTINGS)
    store.take_up(source_df.filter("id > 2").drop("id"), SETTINGS)
    with metered() as metrics:
        active_counts = Counter(
            row.account_num for row in store.standing_documents([7]).collect()
        )
    assert active_counts == Counter(str(row_id // 2) for row_id in range(3, 20_000))
    assert metrics.shuffled_rows < 1000


def test_store_tracks_random_source_changes(spark, tmp_path, scrambled, monkeypatch):
    monkeypatch.setattr("ledgerfold.sources.invoice_intake.DOCUMENTS_PER_SHARE", 50)
    rng = random.Random(1)
    store = FolderStore(spark, str(tmp_path / "store"))
    ingested, previous = Counter(), Counter()
    for batch in range(4):
        current = Counter(rng.choices(scrambled.rows["inv_summary"][:200], k=250))
        path = write_rows(
            tmp_path / f"{batch}.parquet", "inv_summary", list(current.elements())
        )
        differences = collect_sorted_rows(
            store.source_differences(spark.read.parquet(path))
        )
        assert {row[:7]: row[7:9] for row in differences} == {
            row: (current[row] - previous[row], max(current[row] - ingested[row], 0))
            for row in current | previous
            if current[row] != previous[row]
        }
        store.take_up(spark.read.parquet(path), SETTINGS)
        ingested, previous = ingested | current, current
    stored_rows = collect_sorted_rows(store.documents().drop("ext_group_id"))
    assert Counter(stored_rows) == Counter(
        (*row[:4], *row[5:]) for row in ingested.elements()
    )


def make_initial_delivery() -> Billing:
    billing = Billing.configured().code(40, 4, "RE").bill(1, {40: 100, "x": 7})
    return billing.bill(2, {40: 200}).bill(3, {40: 300, 99: 5}).bill(4, {40: 400})


def corrected() -> Billing:
    """Build a delivery with invoice 1 redated, 2 withdrawn, 3 resent, 4 reloaded and 5 added."""
    billing = make_initial_delivery().bill(5, {40: 500})
    redated, _, resent, reloaded, new = billing.rows["inv_summary"]
    billing.rows["inv_summary"] = [
        (*redated[:3], day(9), *redated[4:]),
        *(resent, resent),
        (*reloaded[:6], make_timestamp(50)),
        new,
    ]
    return billing


CHANGE_COLUMNS = (
    "account_num",
    "vat_date",
    "claimed_group",
    "change_kind",
    "row_change",
)
EXPECTED_CHANGES = [
    ("000000", day(1), 1, "EDITED", -1, 107, 0),
    ("000000", day(9), 1, "EDITED", 1, 107, 0),
    ("000001", day(2), 1, "WITHDRAWN", -1, 200, 0),
    ("000002", day(3), 1, "RESENT", 1, 305, 300),
]


def booked(report) -> list:
    return collect_sorted_rows(report.extractions(), "vat_date", "tot_revenue_mny")


@pytest.fixture
def store(spark, tmp_path):
    """Return a store after a run that claimed the initial delivery as group 1."""
    tables = make_initial_delivery().tables(spark, tmp_path / "first")
    store = FolderStore(spark, str(tmp_path / "store"), tables)
    run_extraction(tables, store, SETTINGS)
    return store


def test_edit_is_reported_once_and_booked_only_on_rerun(
    spark, tmp_path, store, metered
):
    tables = corrected().tables(spark, tmp_path / "second")
    ledger_table = "audit_byregion"
    first_ledger = collect_sorted_rows(store.audit_table(ledger_table))
    with metered() as metrics:
        second_run = run_extraction(tables, store, FEBRUARY)
    assert (
        metrics.rows_out("FileScan.*sum_attr_1_value") == tables["billdetails"].count()
    )
    assert (
        collect_sorted_rows(
            second_run.invoice_changes(), *CHANGE_COLUMNS, "bill_mny", "again_mny"
        )
        == EXPECTED_CHANGES
    )
    assert booked(second_run) == [(day(3), 300), (day(5), 500)]
    assert (
        collect_sorted_rows(store.audit_table(ledger_table).filter("ext_group_id = 1"))
        == first_ledger
    )

    third_run = run_extraction(tables, store, MARCH)
    assert third_run.invoice_changes().isEmpty() and booked(third_run) == []

    rerun = run_extraction(tables, store, RunSettings(MARCH.run_date, Mode.ERROR, 1))
    assert booked(rerun) == [(day(3), 300), (day(4), 400), (day(9), 100)]


def test_interrupted_ingestion_completes_on_retry(spark, tmp_path, store, monkeypatch):
    def crash(*args):
        raise OSError("a crash made up for the test")

    def append_invoices_or_crash(table, rows, label=None):
        (original_append if table.path.endswith("inv_summary") else crash)(
            table, rows, label
        )

    tables = corrected().tables(spark, tmp_path / "second")
    original_append = StoredTable.append
    faults = [
        (StoredTable, "append", append_invoices_or_crash),
        (FolderStore, "finish", crash),
    ]
    for target_class, method_name, stub in faults:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(target_class, method_name, stub)
            run_extraction(tables, store, FEBRUARY)
    report = run_extraction(tables, store, FEBRUARY)
    assert (
        collect_sorted_rows(
            store.invoice_changes(), *CHANGE_COLUMNS, "bill_mny", "again_mny"
        )
        == EXPECTED_CHANGES
    )
    assert (
        booked(report) == [(day(3), 300), (day(5), 500)]
        and store.documents().count() == 8
    )


def test_fully_withdrawn_group_can_be_reversed(spark, tmp_path, store):
    billing = make_initial_delivery()
    late_rows = [
        ("000009", *billing.rows["inv_summary"][0][1:4], 1, "IN", make_timestamp())
    ]
    store.receive(
        "late", spark.read.parquet(write_rows(tmp_path / "x", "inv_summary", late_rows))
    )
    billing.rows["inv_summary"] = []
    tables = billing.tables(spark, tmp_path / "second")

    empty_run = run_extraction(tables, store, FEBRUARY)
    changes = collect_sorted_rows(
        empty_run.invoice_changes(), "change_kind", "found_dat", "bill_mny"
    )
    assert changes == [
        ("WITHDRAWN", FEBRUARY.run_date, amount) for amount in (107, 200, 305, 400)
    ]
    assert collect_sorted_rows(empty_run.line_control()) == [(2, 0, 0, 0, 0)]

    rerun = run_extraction(tables, store, RunSettings(MARCH.run_date, Mode.ERROR, 1))
    assert rerun.group == empty_run.group and rerun.invoice_changes().isEmpty()
    assert collect_sorted_rows(rerun.journal(), "post_general_mny") == [
        (-400,),
        (-300,),
        (-200,),
        (-100,),
    ]
    assert collect_sorted_rows(store.register(), "status") == [("INVALID",)] * 4


def test_rejected_lines_are_stored_with_their_run(spark, tmp_path, capsys):
    # The invalid revenue code strings are intentional.
    billing = (
        Billing.configured()
        .code(40, 4, "RE")
        .bill(1, {" 040": 100, " ": 1, "4O": 2, 41: 4})
    )
    billing.bill(None, {"undated": 8}).bill(1, {"parked": 16}, document="CN")
    billing.add("billdetails", ("000000", 1, None, -1, None, None, make_timestamp()))
    billing.add(
        "billdetails", ("000000", 1, "other feed", 0, 32, None, make_timestamp())
    )
    billing.add("inv_summary", billing.rows["inv_summary"][0])
    billing.add(
        "audit_rev_ext", ("24-0000007", 4, 2, None, day(1), "PERIODIC", "PENDING")
    )
    tables = billing.tables(spark, tmp_path / "tables")
    store_path = str(tmp_path / "store")
    report = run_extraction(tables, FolderStore(spark, store_path, tables), SETTINGS)

    rejected = [(None, "NO_CODE", 0), (" ", "NO_CODE", 2), ("41", "UNKNOWN_CODE", 8)]
    rejected += [("4O", "BAD_CODE", 4)]
    columns = ("extraction_seq", "ext_group_id", "line_count", "group_attr_1", "reason")
    assert collect_sorted_rows(report.rejected_lines(), *columns, "rejected_mny") == [
        (seq, 5, 2, *row) for seq in ("24-0000007", "25-0000001") for row in rejected
    ]
    assert (
        collect_sorted_rows(report.line_control()) == [(5, 2, 200, 8, 14)]
        and not report.failed()
    )
    assert main(["report", "rejected-lines", "5", "--store", store_path]) == 0
    assert "UNKNOWN_CODE" in capsys.readouterr().out
