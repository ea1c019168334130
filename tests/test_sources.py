import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ledgerfold.operators.upsert import sum_by
from ledgerfold.plans import deliveries, stored_ledger
from ledgerfold.plans.ingest import LineIngestor
from ledgerfold.queries.controls import source_tables_load
from ledgerfold.queries.ledger import ledger_file_export
from ledgerfold.queries.runs import revenue_extraction_run
from ledgerfold.sources import change_log
from ledgerfold.sources.bill_line_files import read_bill_lines, write_bill_lines
from ledgerfold.sources.folders import ConcurrentWriteError
from ledgerfold.sources.ledger_files import export_ledger, read_export
from ledgerfold.sources.schemas import (
    LEDGER_SCHEMA,
    SOURCE_SCHEMAS,
    SchemaMismatchError,
    TableSchema,
)
from ledgerfold.sources.stored_table import StoredTable
from ledgerfold.sources.tables import BillingTables
from tests.billing import Billing, day, make_timestamp, write_rows
from tests.comparing import collect_sorted_rows

HEADER = ",".join(SOURCE_SCHEMAS["billdetails"].columns)


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"account_num": ["1"]}, "accountattributes: column region is missing"),
        (
            {"account_num": [1], "region": ["a"]},
            "column account_num is bigint, expected string",
        ),
    ],
)
def test_rejects_table_with_schema_mismatch(spark, tmp_path, columns, message):
    folder = Billing().save(tmp_path)
    pq.write_table(pa.table(columns), tmp_path / "accountattributes.parquet")
    with pytest.raises(SchemaMismatchError, match=message):
        source_tables_load(spark, folder)


class TestTableOfTwoFiles:
    @pytest.fixture
    def second_file(self, tmp_path):
        billing = (
            Billing.configured().code(40, 4, "RE").bill(1, {40: 100}).bill(1, {40: 50})
        )
        for table, rows in billing.rows.items():
            for part in (0, 1):
                write_rows(
                    tmp_path / f"{table}.parquet/part {part}.parquet",
                    table,
                    rows[part::2],
                )
        return tmp_path / "billdetails.parquet/part 1.parquet"

    def test_validates_schema_from_footers_without_scanning(
        self, spark, tmp_path, second_file, metered
    ):
        with metered() as meter:
            lines = BillingTables.from_parquet(spark, str(tmp_path))["billdetails"]
        assert meter.rows_out("FileScan") == 0 and lines.count() == 2

    @pytest.mark.parametrize("column", SOURCE_SCHEMAS["billdetails"].columns[2:])
    def test_rejects_file_with_missing_column(
        self, spark, tmp_path, second_file, column
    ):
        pq.write_table(pq.read_table(second_file).drop_columns(column), second_file)
        with pytest.raises(
            SchemaMismatchError, match=f"part%201.parquet: column {column} is missing"
        ):
            BillingTables.from_parquet(spark, str(tmp_path))["billdetails"]

    @pytest.mark.parametrize(
        "query", [source_tables_load, revenue_extraction_run, ledger_file_export]
    )
    def test_jobs_fail_fast_on_column_type_mismatch(
        self, spark, tmp_path, second_file, query
    ):
        lines = pq.read_table(second_file)
        int32_amounts = lines["sum_attr_1_value"].cast(pa.int32())
        pq.write_table(
            lines.set_column(4, "sum_attr_1_value", int32_amounts), second_file
        )
        with pytest.raises(
            SchemaMismatchError, match="sum_attr_1_value is int, expected bigint"
        ):
            query(spark, str(tmp_path))


def test_change_log_compacts_by_tier_and_skips_duplicate_labels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "WRITES_PER_TIER", 2)
    schema = TableSchema("id bigint, amount bigint")
    log = change_log.ChangeLog(
        spark, str(tmp_path), schema, lambda df: sum_by(df, ["id"])
    )
    for batch in [1, 2, 3, 4, 2, 5]:
        changes = spark.range(0, 2, numPartitions=1).selectExpr(
            "id", f"{batch}L AS amount"
        )
        log.add(changes, str(batch))
    assert collect_sorted_rows(log.read()) == [(0, 15), (1, 15)]
    assert len(log.read().inputFiles()) == 2


class TestStoredTable:
    SCHEMA = TableSchema("part bigint, value string")

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(
            spark, str(tmp_path / "table"), self.SCHEMA, partition_by="part"
        )
        assert not table.exists() and collect_sorted_rows(table.read()) == []
        table.append(self.frame(spark, (1, "a"), (2, "b"), (None, "c")))
        return table

    def frame(self, spark, *rows):
        return spark.createDataFrame(list(rows), self.SCHEMA.ddl)

    def test_replace_partitions_preserves_other_partitions(self, spark, table):
        snapshot_df = table.read()
        table.replace_partitions([1, None], self.frame(spark, (1, "x"), (2, "y")))
        assert collect_sorted_rows(table.read()) == [(1, "x"), (2, "b"), (2, "y")]
        assert collect_sorted_rows(table.read([1])) == [(1, "x")]
        assert collect_sorted_rows(snapshot_df) == [(None, "c"), (1, "a"), (2, "b")]

    def test_write_is_superseded_once_all_its_partitions_are_replaced(
        self, spark, table
    ):
        table.replace_partitions([1, 2], self.frame(spark, (1, "x")))
        assert table.superseded() == []
        table.replace_partitions([None], self.frame(spark, (2, "y")))
        (first_write_path,) = table.superseded()
        assert spark.read.parquet(first_write_path).count() == 3

    def test_append_is_idempotent_per_label(self, spark, table):
        for label in ("day/1.1", "1", "day/1.1"):
            table.append(self.frame(spark, (3, label)), label)
        assert collect_sorted_rows(table.read([3])) == [(3, "1"), (3, "day/1.1")]

    def test_rejects_conflicting_concurrent_write(self, spark, table, monkeypatch):
        original_save = DataFrameWriter.save

        def save_after_concurrent_write(*args, **options):
            monkeypatch.undo()
            table.append(self.frame(spark, (4, "faster")))
            original_save(*args, **options)

        monkeypatch.setattr(DataFrameWriter, "save", save_after_concurrent_write)
        with pytest.raises(ConcurrentWriteError):
            table.append(self.frame(spark, (4, "slower")))
        assert collect_sorted_rows(table.read([4])) == [(4, "faster")]

    def test_failed_write_leaves_table_unchanged(self, table):
        failing_df = table.read().selectExpr(
            "part", "string(raise_error('made up')) AS value"
        )
        with pytest.raises(Exception, match="made up"):
            table.replace(failing_df, "batch")
        assert table.read().count() == 3 and not table.has_applied("batch")


def test_export_replaces_and_archives_previous_export(spark, tmp_path):
    def export_and_read_files(*cells):
        rows = [
            (company, "PERIODIC", day(32), 7, region, 1500, 0, -50)
            for company, region in cells
        ]
        export_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA.ddl), str(export_dir))
        return sorted(
            (file.parent.name, file.read_text()) for file in export_dir.rglob("part-*")
        )

    export_dir = tmp_path / "inbox"
    assert len(export_and_read_files((2, "01"), (3, "01"))) == 2
    expected_line = "3|PERIODIC|01/02/2024|7|0   1|1.500|0.000|-0.050"
    assert export_and_read_files((3, "0|\r\n1")) == [
        ("invoicing_co_id=3", expected_line + "\n")
    ]
    assert [folder.name for folder in export_dir.rglob("invoicing_co_id=*")] == [
        "invoicing_co_id=3"
    ]
    assert collect_sorted_rows(read_export(spark, str(export_dir))) == [
        (3, expected_line)
    ]
    assert (
        export_and_read_files() == []
        and collect_sorted_rows(read_export(spark, str(export_dir))) == []
    )
    assert len(list((tmp_path / "inbox-archive").rglob("part-*"))) == 3


def test_export_does_not_overwrite_non_export_directory(spark, tmp_path):
    (tmp_path / "ledger").mkdir()
    with pytest.raises(FileExistsError):
        export_ledger(spark.createDataFrame([], LEDGER_SCHEMA.ddl), str(tmp_path))


def test_bill_lines_round_trip_through_csv(spark, tmp_path):
    # Synthetic edge-case strings.
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "NULL",
        "#a",
        "﻿é📶",
    ]
    texts += [
        "\n",
        "\r",
        "a\r\nb",
        "a\n\nb\r",
        '",\n"',
        "\t",
        "a\0b",
        "\0",
        HEADER,
        "x" * 5000,
    ]
    billing = Billing()
    for n, text in enumerate(texts * 2):
        line = (
            text or "007",
            n % 3,
            text,
            None,
            -(2**63),
            text,
            make_timestamp(microseconds=1),
        )
        billing.add("billdetails", line)
    lines = billing.tables(spark, tmp_path)["billdetails"]
    write_bill_lines(lines.repartition(3), str(tmp_path / "export"))
    reloaded_lines = read_bill_lines(spark, str(tmp_path / "export"))
    assert collect_sorted_rows(reloaded_lines) == collect_sorted_rows(
        lines, "*", "string(NULL)"
    )


def test_ingestion_quarantines_invalid_records(spark, tmp_path):
    # The last record is intentionally malformed.
    records = ['" 07",-1,1', ",-1,2", '"  ",-1,3', "7x,-1,4", "8,-1,5", "7,-1,twelve"]
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "\n".join([HEADER, *(f"01,1,{r},note,2024-01-31 23:59:59" for r in records)])
    )
    ingestor = LineIngestor(spark, str(tmp_path / "lines"))
    for _ in range(2):
        ingestor.load(
            "january", str(csv_path), spark.range(7, 8).toDF("revenue_code_id")
        )
    assert collect_sorted_rows(
        ingestor.accepted(), "group_attr_1", "revenue_code_id", "created_dtm"
    ) == [(" 07", 7, make_timestamp(32, seconds=-1))]
    assert collect_sorted_rows(
        ingestor.quarantine(), "sum_attr_1_value", "group_attr_1", "verdict"
    ) == [
        (None, "7", "UNREADABLE"),
        (2, None, "NO_CODE"),
        (3, "  ", "NO_CODE"),
        (4, "7x", "BAD_CODE"),
        (5, "8", "UNKNOWN_CODE"),
    ]
    assert (
        sum(
            count
            for (count,) in collect_sorted_rows(ingestor.control_totals(), "line_count")
        )
        == 6
    )


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        HEADER.replace("bill_seq", "other") + "\n1,1,1,1,1,a,\n"
    )
    with pytest.raises(Exception, match="export.csv"):
        read_bill_lines(spark, str(tmp_path / "export.csv")).collect()


def test_merge_delivery_accumulates_cells_and_is_idempotent(spark, tmp_path):
    table = deliveries.open_cell_table(spark, str(tmp_path))
    schema = table.read().drop("deliveries").schema
    for name, regions in [
        ("first", ["01"]),
        ("second", ["01", "02"]),
        ("first", ["01"]),
    ]:
        cells = [(2, "PERIODIC", day(1), 7, region, 100, 3) for region in regions]
        deliveries.merge_delivery(table, name, spark.createDataFrame(cells, schema))
    assert [row[4:] for row in collect_sorted_rows(table.read())] == [
        ("01", 200, 6, 2),
        ("02", 100, 3, 1),
    ]


def test_repeated_backfill_overwrites_only_selected_group(spark, tmp_path):
    def make_history_plan(criteria):
        billing = Billing.configured().code(7, criteria, "RE")
        billing.bill(1, {7: 10}, group=5).bill(1, {7: 20}, group=6)
        return billing.plan(spark, tmp_path / str(criteria))

    table = stored_ledger.open_ledger_table(spark, str(tmp_path / "ledger"))
    stored_ledger.backfill(make_history_plan(4), table)
    stored_ledger.backfill(make_history_plan(3), table, groups=[6])
    assert collect_sorted_rows(
        table.read(), "source_group", "region_code", "post_general_mny"
    ) == [
        (5, "00", 10),
        (6, "01", 20),
    ]
