"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from ledgerfold.queries import analytics
from ledgerfold.queries.definitions import prepend_ctes
from ledgerfold.reports import sketches
from tests.comparing import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["scrambled", "sample"])
def folder(request, scrambled_dir, data_dir):
    return scrambled_dir if request.param == "scrambled" else str(data_dir / "sf0.1")


def test_approx_billed_accounts_within_tolerance(spark, folder):
    query = """-- uses: parsed_lines
        SELECT revenue_code_id, line_month, count(*), count(DISTINCT account_num)
        FROM parsed_lines SEMI JOIN revenuecode USING (revenue_code_id)
        WHERE revenue_feed_id = -1 GROUP BY CUBE (revenue_code_id, line_month)"""
    exact = {row[:3]: row[3] for row in fetch_sql_rows(folder, prepend_ctes(query))}
    result = analytics.approx_billed_accounts(spark, folder)
    estimates = {row[:3]: row[3] for row in collect_sorted_rows(result)}
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_approx_bill_amount_quantiles_within_rank_tolerance(spark, folder):
    query = """-- uses: tagged_lines, scoped_invoices=all_invoices
        SELECT company, class, month, list(money ORDER BY money)
        FROM (SELECT invoicing_co_id AS company, x.bill_type_name AS class, account_num, bill_seq,
                     date_trunc('month', x.vat_date)::DATE AS month,
                     sum(amount_mny)::BIGINT AS money
              FROM tagged_lines GROUP BY ALL)
        GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in fetch_sql_rows(folder, prepend_ctes(query))}
    estimates = collect_sorted_rows(
        analytics.approx_bill_amount_quantiles(spark, folder)
    )
    assert len(estimates) == 6 * len(exact)
    for *group_key, percentile, count, amount in estimates:
        amounts = exact[tuple(group_key)]
        ranks = range(
            bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
        )
        assert count == len(amounts)
        assert any(
            abs(rank - count * percentile / 100) <= 0.002 * count + 1 for rank in ranks
        )


def test_approx_heavy_hitter_accounts_within_tolerance(spark, folder):
    query = """-- uses: parsed_lines
        SELECT line_month, account_num, sum(count(*)) OVER (PARTITION BY line_month)::INT, count(*)
        FROM parsed_lines GROUP BY line_month, account_num"""
    exact = {row[:3]: row[3] for row in fetch_sql_rows(folder, prepend_ctes(query))}
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(analytics.approx_heavy_accounts(spark, folder))
    }
    assert {
        key for key, line_count in exact.items() if line_count >= 0.005 * key[2]
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact[key] >= 0.004 * key[2]
            and abs(estimate - exact[key]) <= 0.001 * key[2]
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    account_expr = """CASE WHEN id % 3 = 0 THEN 'a third'
                      WHEN id % 600 IN (1, 2, 4) THEN ''
                      WHEN id % 600 IN (5, 7) THEN 'too small'
                      ELSE string(id) END AS account_num"""
    lines = spark.range(300_000).selectExpr(
        account_expr, "timestamp_seconds(id) AS created_dtm"
    )
    estimates = dict(
        collect_sorted_rows(
            sketches.find_heavy_hitter_accounts(lines), "account_num", "line_estimate"
        )
    )
    assert estimates == {
        "a third": pytest.approx(100_000, abs=300),
        "": pytest.approx(1500, abs=300),
    }
