"""Model tests: held-out accuracy on the sample tables, data leakage, and edge-case inputs."""

import math
from copy import deepcopy

import numpy as np
import pytest

from ledgerfold.models.naive_bayes import predict_held_out
from ledgerfold.models.termination import build_monthly_snapshots
from ledgerfold.plans.ledger import LedgerPlan
from ledgerfold.queries import models
from ledgerfold.queries.common import resolve_plan
from ledgerfold.queries.definitions import prepend_ctes
from tests.billing import Billing, make_timestamp
from tests.comparing import collect_sorted_rows, run_duckdb_query

MODELS = [
    models.revenue_forecast,
    models.bill_amount_anomalies,
    models.termination_risk,
    models.missing_region_prediction,
    models.account_revenue_mix_segments,
    models.policy_suggestion,
]


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.1")


def table(df):
    return df.toArrow().to_pandas()


def change_amounts_from(billing, cutoff):
    modified = deepcopy(billing)
    modified.rows["billdetails"] = [
        (*line[:4], 123, *line[5:]) if line[-1] >= cutoff else line
        for line in billing.rows["billdetails"]
    ]
    return modified


def test_forecast_beats_naive_baseline(spark, sample):
    result = table(models.revenue_forecast(spark, sample))
    forecast_error = (result.forecast_mny - result.actual_mny).abs().sum()
    assert forecast_error < (result.naive_mny - result.actual_mny).abs().sum()


def test_forecast_ignores_outlier_and_held_out_months(spark, tmp_path):
    billing = Billing.configured().code(1, 4, "RE").code(2, 4, "RE").code(3, 4, "RE")
    for month, amount in enumerate([100] * 6 + [90_000, 7]):
        billing.bill(10 + 31 * month, {1: amount})
    billing.bill(10, {2: 50}).bill(10 + 31 * 7, {3: 50})
    forecast_df = models.revenue_forecast(spark, billing.save(tmp_path)).drop(
        "target_month"
    )
    assert collect_sorted_rows(forecast_df) == [(1, 7, 90_000, 100.0), (2, 0, 0, 0.0)]


def test_spikes_are_flagged_in_top_one_percent(spark, sample):
    bills = table(models.bill_amount_anomalies(spark, sample))
    bills = bills.sort_values(
        ["score", "account_num", "bill_seq"], ascending=[False, True, True]
    )
    assert (
        bills.flagged == (np.arange(len(bills)) < math.ceil(len(bills) / 100))
    ).all()
    history = bills.groupby("account_num").amount_mny
    median = history.transform("median")
    count = history.transform("size")
    spikes = bills[(count >= 6) & (median > 0) & (bills.amount_mny > 10 * median)]
    assert len(spikes) > 10 and spikes.flagged.mean() > 0.9


def test_spike_outranks_refunds_and_large_new_accounts(spark, tmp_path):
    histories = {
        "spiking": [0, 0, 0, 10, 10, 51],
        "refunded": [100] * 6 + [-9000],
        "new": [90_000],
        "mostly free": [0] * 6 + [5000],
    }
    billing = Billing()
    for account, amounts in histories.items():
        for bill_seq, amount in enumerate(amounts):
            billing.add(
                "billdetails",
                (account, bill_seq, None, -1, amount, None, make_timestamp()),
            )
    flagged_df = models.bill_amount_anomalies(spark, billing.save(tmp_path)).where(
        "flagged"
    )
    assert collect_sorted_rows(flagged_df, "account_num", "amount_mny", "score") == [
        ("spiking", 51, 9.2)
    ]


def test_termination_risk_auc_exceeds_threshold(spark, sample):
    result = table(models.termination_risk(spark, sample))
    n_pos = result.terminated.sum()
    n_neg = (~result.terminated).sum()
    concordant_pairs = (
        result.risk.rank()[result.terminated].sum() - n_pos * (n_pos + 1) / 2
    )
    assert concordant_pairs / (n_pos * n_neg) > 0.7


def test_training_snapshots_include_early_termination(spark, tmp_path):
    billing = Billing().add(
        "billsummary", ("a", 1, 1, make_timestamp(5)), ("a", 2, 4, make_timestamp(40))
    )
    snapshots_df = build_monthly_snapshots(
        billing.tables(spark, tmp_path), models.LAST_QUARTER, 3, 12
    )
    assert collect_sorted_rows(snapshots_df, "snapshot", "terminated") == [(-8, True)]


def test_termination_risk_does_not_leak_future_data(
    spark, scrambled, scrambled_dir, tmp_path
):
    cutoff = make_timestamp(275)
    modified = change_amounts_from(scrambled, cutoff)
    modified.rows["billsummary"] = [
        bill for bill in modified.rows["billsummary"] if bill[-1] < cutoff
    ]
    risks = [
        collect_sorted_rows(
            models.termination_risk(spark, tables_dir), "account_num", "risk"
        )
        for tables_dir in (scrambled_dir, modified.save(tmp_path))
    ]
    assert risks[0] == risks[1] and len({risk for _, risk in risks[0]}) > 1


def test_held_out_regions_are_predicted(spark, sample):
    result = table(models.missing_region_prediction(spark, sample))
    labelled = result.dropna(subset="known_region")
    assert (labelled.predicted_region == labelled.known_region).mean() > 0.85
    assert set(result.predicted_region) <= set(labelled.known_region)
    assert len(result) > len(labelled) and result.confidence.between(0, 1).all()


def test_naive_bayes_predictions_are_leave_one_out(spark):
    def predict_first(*examples):
        rows = [(n, label, {token: 2}) for n, (label, token) in enumerate(examples)]
        df = spark.createDataFrame(
            rows, "n int, label string, tokens map<string, bigint>"
        )
        return collect_sorted_rows(
            predict_held_out(df), "n", "prediction", "confidence"
        )[0][1:]

    train = [("north", "snow"), ("north", "snow"), ("south", "sun")]
    unlabelled = predict_first((None, "sun"), *train)
    assert unlabelled[0] == "south"
    assert (
        predict_first(("north", "sun"), *train)
        == predict_first(("unique", "sun"), *train)
        == unlabelled
    )
    assert predict_first(("alone", "sun")) == (None, 0.0)


def test_segments_are_compact_with_correct_centroid_distances(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    query = """-- uses: parsed_lines
        SELECT account_num, regexp_replace(revenue_code_name, '^(ET.{8})..$', '\\1') AS product,
               sum(amount_mny)::DOUBLE AS money
        FROM parsed_lines JOIN revenuecode USING (revenue_code_id)
        WHERE revenue_feed_id = -1 AND amount_mny > 0 GROUP BY ALL"""
    charges = run_duckdb_query(tables_dir, prepend_ctes(query)).to_pandas()
    charges = charges.pivot(
        index="account_num", columns="product", values="money"
    ).fillna(0)
    mixes = charges.div(charges.sum(axis=1), axis=0)
    result = table(models.account_revenue_mix_segments(spark, tables_dir))
    result = result.set_index("account_num").sort_index()
    centroids = mixes.groupby(result.segment).mean()
    distances = ((mixes.values[:, None] - centroids.values[None]) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and (result.charge_mny == charges.sum(axis=1)).all()
    )
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.99
    assert result.distance.sum() < 0.5 * ((mixes - mixes.mean()) ** 2).values.sum()


def test_policies_are_suggested_for_codes_without_policy(spark, sample):
    result = table(models.policy_suggestion(spark, sample))
    policies = run_duckdb_query(sample, "FROM rev_criteria").to_pandas()
    assert len(result) > 0
    assert result.merge(policies, on=["invoicing_co_id", "revenue_code_id"]).empty
    assert result.revenue_type.notna().all()


def test_suggestions_match_held_out_policies(spark, sample):
    plan = resolve_plan(spark, sample)
    criteria_df = plan.tables["rev_criteria"]
    is_held_out = "revenue_code_id % 5 = 0"
    tables = plan.tables.replace(rev_criteria=criteria_df.where(f"NOT {is_held_out}"))
    suggested = table(
        models.policy_suggestion(spark, LedgerPlan(tables, plan.settings))
    )
    held_out = table(criteria_df.where(is_held_out))
    joined = suggested.merge(
        held_out, on=["invoicing_co_id", "revenue_code_id"], suffixes=("", "_true")
    )
    type_matches = joined.revenue_type == joined.revenue_type_true
    assert len(joined) > 100 and type_matches.mean() > 0.9
    assert (
        type_matches & (joined.region_criteria == joined.region_criteria_true)
    ).mean() > 0.7


@pytest.mark.parametrize("model", MODELS)
def test_models_return_finite_values_on_random_tables(spark, scrambled_dir, model):
    result_df = model(spark, scrambled_dir)
    values = collect_sorted_rows(
        result_df, *(name for name, dtype in result_df.dtypes if dtype == "double")
    )
    assert values and np.isfinite(np.array(values, dtype=float)).all()


@pytest.mark.parametrize("bills", [0, 1])
@pytest.mark.parametrize("model", MODELS)
def test_models_handle_insufficient_training_data(spark, tmp_path, model, bills):
    billing = (
        Billing.configured().code(1, 4, "RE").bill(1, {1: 5}) if bills else Billing()
    )
    assert len(collect_sorted_rows(model(spark, billing.save(tmp_path)))) <= bills
