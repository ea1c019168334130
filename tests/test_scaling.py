"""Tests for physical plan shape and the correctness of operators that split large groups."""

import random
import re
from dataclasses import replace
from itertools import accumulate, pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerfold.keys import BILL_KEY
from ledgerfold.operators import bloom
from ledgerfold.operators.components import connected_components
from ledgerfold.operators.ordering import with_running_totals
from ledgerfold.operators.reconciliation import ledger
from ledgerfold.operators.skew import salted_join
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.plans.run import run_extraction
from ledgerfold.queries.definitions import load_query_sql
from ledgerfold.queries.ledger import ledger_restatement_delta
from ledgerfold.reports.completeness import find_sequence_gaps
from ledgerfold.reports.discount_analysis import attribute_discounts_within_bills
from ledgerfold.runtime import new_scratch_path, session_settings
from ledgerfold.sources.run_store import FolderStore
from ledgerfold.sources.schemas import SOURCE_SCHEMAS
from ledgerfold.sources.tables import BillingTables
from tests.billing import SETTINGS, Billing
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def tables(spark, scrambled_dir):
    return BillingTables.from_parquet(spark, scrambled_dir)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate production-sized tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_salted_join_distributes_hot_key_with_contiguous_rows(spark, as_if_large):
    skewed_df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "id", "greatest(id, 30000) AS k"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS k", "id + 1 AS worth")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, no_aqe_conf):
        by_partition = salted_join(skewed_df, lookup_df, ["k"], ["id"]).groupBy(
            F.spark_partition_id()
        )
        partition_stats = collect_sorted_rows(
            by_partition.agg(F.count("*"), F.sum("worth"))
        )
    assert sum(count for _, count, _ in partition_stats) == 90_000
    assert sum(total for *_, total in partition_stats) == sum(
        max(n, 30_000) + 1 for n in range(90_000)
    )
    assert max(count for _, count, _ in partition_stats) < 15_000


def test_large_line_table_is_scanned_once_and_bloom_filtered_before_shuffle(
    spark, data_dir, metered
):
    tables = BillingTables(
        BillingTables.from_parquet(spark, str(data_dir / "sf0.01")).read
    )
    group = tables["inv_summary"].selectExpr("max(ext_group_id)").first()[0]
    plan = LedgerPlan(tables, replace(SETTINGS, source_group=group))
    group_line_count = plan.tagged_lines(plan.source_bills()).count()
    with metered() as meter:
        ledger(plan.source_books()).collect()
    total_line_count = tables["billdetails"].count()
    assert meter.rows_out("FileScan.*group_attr_1") == total_line_count
    assert (
        0
        < meter.rows_out("BroadcastHashJoin.*bloom_block")
        < group_line_count + total_line_count / 8
    )


def test_skew_join_splits_large_bill_with_contiguous_lines(
    spark, tmp_path, as_if_large, plan_of
):
    billing = Billing.configured().code(40, 4, "RE")
    for _ in range(50):
        billing.bill(1, {40: 1})
    first_line = billing.rows["billdetails"][0]
    billing.add(
        "billdetails",
        *((*first_line[:4], amount, *first_line[5:]) for amount in range(40_000)),
    )
    lines_path = f"{billing.save(tmp_path)}/billdetails.parquet"
    pq.write_table(pq.read_table(lines_path), lines_path, row_group_size=4000)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, small_partition_conf):
        tables = BillingTables(BillingTables.from_parquet(spark, str(tmp_path)).read)
        plan = LedgerPlan(tables, SETTINGS)
        revenue_df = plan.code_revenue(plan.source_bills())
        assert [row.orig_revenue_mny for row in revenue_df.collect()] == [
            50 + sum(range(40_000))
        ]
    assert "skew=true" in plan_of(revenue_df)


def test_ledger_scans_lines_once_without_python_udfs(tables, as_if_large, plan_of):
    plan = plan_of(ledger(LedgerPlan(tables, SETTINGS).source_books()))
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "group_attr_1" in line
    ]
    assert "EqualTo(revenue_feed_id,-1)" in scan and "line_text" not in scan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("aggregate(discounts") == 1
    shuffle_joins = re.findall("SortMergeJoin|ShuffledHashJoin", plan)
    assert len(shuffle_joins) == 3, "only the four growing tables meet by shuffle"


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_uses_hash_join_only_when_bills_fit_hash_table(
    tables, plan_of, monkeypatch, limit, join
):
    monkeypatch.setattr("ledgerfold.plans.ledger.BILLS_PER_HASH_TABLE", limit)
    plan = LedgerPlan(BillingTables(tables.read), SETTINGS)
    assert join in plan_of(plan.code_revenue(plan.source_bills()))


def test_bucketed_lines_are_joined_without_shuffle(spark, tables, as_if_large, plan_of):
    spark.sql("CREATE DATABASE bucketed")
    for name in SOURCE_SCHEMAS:
        writer = tables[name].write
        if name == "billdetails":
            writer = writer.bucketBy(4, *BILL_KEY)
        writer.saveAsTable(f"bucketed.{name}")
    catalog_tables = BillingTables.from_catalog(spark, "bucketed")
    plans = [LedgerPlan(tables, SETTINGS), LedgerPlan(catalog_tables, SETTINGS)]
    unbucketed, bucketed = (plan.code_revenue(plan.source_bills()) for plan in plans)
    assert (
        plan_of(bucketed).count("Exchange hash")
        == plan_of(unbucketed).count("Exchange hash") - 1
    )
    assert collect_sorted_rows(bucketed) == collect_sorted_rows(unbucketed)


@pytest.mark.parametrize(
    ("max_blocks", "most_strangers"), [(1000, 2000), (100, 25_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_blocks, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    matched_df = bloom.bloom_semi_join(
        spark.range(100_000), spark.range(0, 100_000, 20), ["id"], 5000
    )
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)"
    ).first()
    assert true_positives == 5000 and false_positives < most_strangers
    unmatched_df = bloom.bloom_anti_join(
        spark.range(100_000), spark.range(0, 100_000, 20), ["id"], 5000
    )
    assert (
        unmatched_df.count() == 95_000 - false_positives
        and unmatched_df.intersect(matched_df).isEmpty()
    )


def test_discount_attribution_scales_partitions_with_line_count(
    spark, tables, scrambled_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        "ledgerfold.runtime.ROWS_PER_TASK", tables["billdetails"].count() // 12
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shares = attribute_discounts_within_bills(
            LedgerPlan(BillingTables(tables.read), SETTINGS)
        )
    assert len(shares.inputFiles()) >= 10
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert_matches_sql(
        shares, scrambled_dir, load_query_sql("bill_level_discount_attribution")
    )


def test_restatement_groups_bills_once_for_both_versions(spark, tmp_path, metered):
    billing = (
        Billing.configured()
        .code(40, 4, "RE")
        .bill(1, {40: 10})
        .bill(1, {40: 5}, bill_type=3)
    )
    plan = LedgerPlan(BillingTables(billing.tables(spark, tmp_path).read), SETTINGS)
    with metered() as meter:
        changes = collect_sorted_rows(
            ledger_restatement_delta(spark, plan), "bill_type_name", "delta_mny"
        )
    assert changes == [("PERIODIC", 5)]
    assert meter.rows_out("FileScan.*bill_type_id") == 2


def test_run_on_large_tables_materializes_bills_once(spark, tmp_path, metered):
    billing = Billing.configured().code(40, 4, "RE").bill(1, {40: 10}).bill(1, {40: 5})
    tables = BillingTables(billing.tables(spark, tmp_path / "tables").read)
    with metered() as meter:
        report = run_extraction(
            tables, FolderStore(spark, str(tmp_path / "store"), tables), SETTINGS
        )
    assert collect_sorted_rows(report.extractions(), "status", "tot_revenue_mny") == [
        ("SUCCESS", 15)
    ]
    assert meter.rows_out("InsertInto.*/bills-") == 2


def test_run_on_large_tables_avoids_sort_merge_join_on_bills(
    spark, tmp_path, as_if_large, metered, monkeypatch
):
    monkeypatch.setattr("ledgerfold.runtime.ROWS_PER_TASK", 1)
    billing = Billing.configured().code(40, 4, "RE").bill(1, {40: 10}).bill(1, {40: 5})
    tables = BillingTables(billing.tables(spark, tmp_path / "tables").read)
    default_conf = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"}
    with session_settings(spark, default_conf), metered() as meter:
        report = run_extraction(
            tables, FolderStore(spark, str(tmp_path / "store"), tables), SETTINGS
        )
    assert collect_sorted_rows(report.extractions(), "status", "tot_revenue_mny") == [
        ("SUCCESS", 15)
    ]
    assert meter.rows_out("SortMergeJoin.*account_num") == 0


def test_running_totals_continue_across_range_partitions(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaaaaabc"), n, rng.randrange(-5, 50)) for n in range(400)]
    df = spark.createDataFrame(rows, "team string, n int, money bigint")
    expected = []
    for team in "abc":
        team_rows = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[2], row[1])
        )
        totals = list(accumulate(row[2] for row in team_rows))
        expected += [
            (*row, i + 1, totals[i], len(team_rows), totals[-1])
            for i, row in enumerate(team_rows)
        ]
    ranked_df = with_running_totals(df, ["team"], [F.desc("money"), "n"], "money")
    assert collect_sorted_rows(ranked_df) == sorted(expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(7).sample(range(10, 310), 300)
    edges = [(1, a, b) for a, b in pairwise(chain)] + [(1, 999, 999)]
    edges += [(2, 500, leaf) for leaf in range(5, 100)] * 2
    components = connected_components(
        spark.createDataFrame(edges, "graph int, node int, other int")
    )
    expected = [(1, node, 10) for node in chain] + [(1, 999, 999)]
    expected += [(2, node, 5) for node in [500, *range(5, 100)]]
    assert collect_sorted_rows(components) == sorted(expected)


@pytest.mark.parametrize("block_bits", [0, 1, 2, 3])
def test_finds_sequence_gaps_across_block_boundaries(tables, scrambled_dir, block_bits):
    gaps = find_sequence_gaps(tables, block_bits)
    assert_matches_sql(gaps, scrambled_dir, load_query_sql("bill_sequence_gaps"))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert spark.conf.get("spark.checkpoint.dir", "") in first_path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")
