"""Accounting period close across runs and reruns."""

from datetime import date

import pytest

from ledgerfold.cli import main
from ledgerfold.plans.run import run_extraction
from ledgerfold.reports.period_close import period_close
from ledgerfold.settings import Mode, RunSettings
from ledgerfold.sources.run_store import FolderStore, PeriodClosedError
from tests.billing import SETTINGS, day
from tests.comparing import collect_sorted_rows
from tests.test_runs import make_backlog_billing

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 31)


def test_rerun_posts_only_to_its_own_period(spark, tmp_path):
    tables = make_backlog_billing().tables(spark, tmp_path / "faulty")
    path = str(tmp_path / "store")
    run_extraction(tables, FolderStore(spark, path, tables), SETTINGS)
    assert (
        main(
            ["close", str(JANUARY), "--store", path, "--to", str(tmp_path / "january")]
        )
        == 0
    )
    # The earlier pending extraction books 100 alongside the new one; the rerun must not reverse it.
    january_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "january")))
    assert january_rows == [(JANUARY, 2, day(1), "00", 0, 200, 0, 200)]

    fixed_tables = (
        make_backlog_billing()
        .add("rev_criteria", (2, 41, "N", 3, "RE"))
        .tables(spark, tmp_path / "mended")
    )
    store = FolderStore(spark, path)
    with pytest.raises(PeriodClosedError):
        run_extraction(fixed_tables, store, RunSettings(JANUARY, Mode.ERROR, 5))
    run_extraction(fixed_tables, store, RunSettings(FEBRUARY, Mode.ERROR, 5))
    assert collect_sorted_rows(
        period_close(store, [date(2024, 12, 31), JANUARY, FEBRUARY, MARCH])
    ) == [
        *january_rows,
        (FEBRUARY, 2, day(1), "00", 200, 110, 100, 210),
        (FEBRUARY, 2, day(1), "01", 0, 20, 0, 20),
        (MARCH, 2, day(1), "00", 210, 0, 0, 210),
        (MARCH, 2, day(1), "01", 20, 0, 0, 20),
    ]


@pytest.mark.parametrize("dates", [[], [MARCH, JANUARY], [MARCH, MARCH]])
def test_empty_or_non_increasing_close_dates_are_rejected(spark, tmp_path, dates):
    with pytest.raises(ValueError, match="rising"):
        period_close(FolderStore(spark, str(tmp_path)), dates)
