"""Single-writer lease: mutual exclusion, expiry, takeover and fencing."""

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from ledgerfold.cli import main
from ledgerfold.plans.run import RunSteps, resume_extraction, run_extraction
from ledgerfold.sources.lease import LeaseHeldError, LeaseLostError, WriterLease
from ledgerfold.sources.run_store import FolderStore
from tests.billing import SETTINGS
from tests.comparing import collect_sorted_rows
from tests.test_runs import EXPECTED_FIRST_RUN, RESULT_COLUMNS, make_backlog_billing


@pytest.fixture
def now():
    return [0]


@pytest.fixture
def lease(spark, tmp_path, now):
    """Return a factory that opens the same lease as a separate process would, on a fake clock."""
    return lambda: WriterLease(
        spark, str(tmp_path), timedelta(seconds=100), lambda: now[0]
    )


def test_fencing_token_increases_per_holder_even_after_failure(lease):
    first_lease = lease()
    with first_lease.held() as token, first_lease.held() as nested_token:
        assert token == nested_token == 1
    with pytest.raises(OSError), lease().held():
        raise OSError("a crash made up for the test")
    with first_lease.held() as token:
        assert token == 3
    with pytest.raises(LeaseLostError):
        first_lease.confirm()


def test_lease_renews_on_commit_and_expires_when_idle(lease, now):
    first_lease = lease()
    with first_lease.held():
        now[0] = 90
        first_lease.confirm()
        now[0] = 180
        with pytest.raises(LeaseHeldError), lease().held():
            pass
        now[0] = 300
        with lease().held() as token, pytest.raises(LeaseLostError):
            first_lease.confirm()
        assert token == 2
        with pytest.raises(LeaseLostError):
            first_lease.confirm()


@pytest.mark.parametrize("one_process", [False, True])
def test_at_most_one_concurrent_writer_acquires_lease(lease, one_process):
    barrier = threading.Barrier(6, timeout=60)
    shared_lease = lease()

    def try_acquire(_) -> bool:
        writer_lease = shared_lease if one_process else lease()
        barrier.wait()
        try:
            with writer_lease.held():
                barrier.wait()
                return True
        except LeaseHeldError:
            barrier.wait()
            return False

    with ThreadPoolExecutor(6) as pool:
        for _ in range(5):
            assert sum(pool.map(try_acquire, range(6))) <= 1
    with lease().held():
        pass


def test_second_writer_is_rejected_before_writing(spark, tmp_path, capsys):
    tables_dir = make_backlog_billing().save(tmp_path / "tables")
    store_dir = tmp_path / "store"
    with FolderStore(spark, str(store_dir)).writing():
        paths_before = sorted(store_dir.rglob("*"))
        argv = [
            "run",
            "--run-date",
            "2025-01-06",
            "--tables",
            tables_dir,
            "--store",
            str(store_dir),
        ]
        assert main(argv) == 2 and sorted(store_dir.rglob("*")) == paths_before
    assert spark.sparkContext.applicationId in capsys.readouterr().err


def test_stale_writer_cannot_commit_after_takeover(spark, tmp_path, monkeypatch):
    tables = make_backlog_billing().tables(spark, tmp_path / "tables")
    old_writer, new_writer = (
        FolderStore(spark, str(tmp_path / "store"), tables) for _ in range(2)
    )

    def book_then_lose_lease(steps):
        monkeypatch.undo()
        booked = steps.book()
        with new_writer.writing(take_over=True):
            reports.append(resume_extraction(tables, new_writer))
        commits.extend(tmp_path.rglob("_commits/*"))
        return booked

    reports, commits = [], []
    monkeypatch.setattr(RunSteps, "book", book_then_lose_lease)
    with pytest.raises(LeaseLostError):
        run_extraction(tables, old_writer, SETTINGS)
    assert sorted(tmp_path.rglob("_commits/*")) == sorted(commits)
    assert (
        collect_sorted_rows(reports[0].extractions(), *RESULT_COLUMNS)
        == EXPECTED_FIRST_RUN
    )
