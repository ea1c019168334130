"""Line archive partitioned by bill issue month: partition pruning and completeness."""

from dataclasses import replace
from datetime import date

from ledgerfold.cli import main
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.plans.run import run_extraction
from ledgerfold.settings import Mode
from ledgerfold.sources.line_archive import LineArchive
from ledgerfold.sources.run_store import FolderStore
from ledgerfold.sources.tables import BillingTables
from tests.billing import SETTINGS, Billing, make_timestamp, write_rows
from tests.comparing import collect_sorted_rows, fetch_sql_rows

GROUP_MONTH_LINES_SQL = """
    WITH issues AS (
        SELECT account_num, bill_seq,
               date_trunc('month', make_timestamp(epoch_us(min(bill_dtm)))) AS month
        FROM billsummary GROUP BY account_num, bill_seq)
    SELECT count(*) FROM billdetails LEFT JOIN issues USING (account_num, bill_seq)
    WHERE month IS NULL OR month IN (
        SELECT month FROM issues JOIN inv_summary USING (account_num)
        WHERE bill_seq = bill_sequence AND ext_group_id = {group})"""


def test_rerun_prunes_partitions_without_changing_results(
    spark, data_dir, tmp_path, metered
):
    path = str(data_dir / "sf0.01")
    tables = BillingTables.from_parquet(spark, path)
    archive = LineArchive(spark, str(tmp_path))
    archive.file("history", tables["billdetails"], tables["billsummary"])
    group = (
        tables["inv_summary"]
        .filter("ext_group_id > 0")
        .selectExpr("mode(ext_group_id, true)")
    )
    group = group.first()[0]
    settings = replace(SETTINGS, mode=Mode.ERROR, source_group=group)

    def rerun(source: BillingTables, store_name: str) -> list:
        store = FolderStore(spark, str(tmp_path / store_name), source)
        return collect_sorted_rows(
            run_extraction(source, store, settings).audit_table("audit_byregion")
        )

    with metered() as metrics:
        archive_result = rerun(archive.serving(tables), "archived")
    assert archive_result == rerun(tables, "plain") != []
    ((partition_row_count,),) = fetch_sql_rows(
        path, GROUP_MONTH_LINES_SQL.format(group=group)
    )
    scanned_row_count = metrics.rows_out("FileScan.*sum_attr_1_value")
    assert (
        0 < scanned_row_count <= partition_row_count < tables["billdetails"].count() / 3
    )


def test_no_lines_are_lost_when_lines_or_bills_arrive_late(spark, tmp_path):
    def make_line(account: str, amount: int, created_day: int) -> tuple:
        return (account, 1, "40", -1, amount, None, make_timestamp(created_day))

    def archive_delivery(delivery: str, lines: list, issue_days: dict) -> None:
        bills = [
            (account, 1, 1, make_timestamp(day)) for account, day in issue_days.items()
        ]
        write_rows(tmp_path / delivery / "billsummary.parquet", "billsummary", bills)
        path = write_rows(tmp_path / delivery / "lines.parquet", "billdetails", lines)
        path_args = [
            "--archive",
            str(tmp_path / "archive"),
            "--tables",
            str(tmp_path / delivery),
        ]
        assert main(["file-lines", path, "--delivery", delivery, *path_args]) == 0

    archive_delivery(
        "first",
        [make_line("000000", 1, 300), make_line("000001", 10, 1)],
        {"000000": 100},
    )
    # By the second delivery, bill 1 has a corrected date, bill 2 has arrived, and bill 3 has not.
    late_lines = [make_line("000000", 100, 1), make_line("000002", 1000, 1)]
    for _ in range(2):
        archive_delivery("second", late_lines, {"000000": 40, "000001": 200})

    archive = LineArchive(spark, str(tmp_path / "archive"))
    assert collect_sorted_rows(archive.lines(), "sum_attr_1_value", "issue_month") == [
        (1, date(2024, 4, 1)),
        (10, date(2024, 7, 1)),
        (100, date(2024, 2, 1)),
        (1000, None),
    ]
    billing = Billing.configured().code(40, 4, "RE").bill(1, {}).bill(1, {}).bill(1, {})
    plan = LedgerPlan(
        archive.serving(billing.tables(spark, tmp_path / "tables")), SETTINGS
    )
    assert collect_sorted_rows(
        plan.code_revenue(plan.source_bills()), "orig_revenue_mny"
    ) == [(1111,)]
