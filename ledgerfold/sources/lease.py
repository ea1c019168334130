"""A file-based single-writer lease for a shared directory.

A writer claims the next fencing token by creating a file, then checks for competing claims. If two
writers race, at least one detects the other and aborts. Once a higher token exists, the holder of
a lower one can no longer commit, however long it was paused.
Claims, renewals and releases each create a new file; files are never modified or deleted.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from ledgerfold.sources.folders import Folder

_RELEASED = "released"


class LeaseHeldError(RuntimeError):
    """Raised when another writer holds the lease. This job has not written any data."""


class LeaseLostError(RuntimeError):
    """Raised when another job has taken over the lease. This job must stop writing."""


class WriterLease:
    """A lease stored at ``path`` that expires if its holder does not commit within ``term``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        term: timedelta = timedelta(hours=6),
        clock: Callable[[], float] = time.time,
    ) -> None:
        self._folder = Folder(spark, path)
        self._application = spark.sparkContext.applicationId
        self._term = term.total_seconds()
        self._clock = clock
        self._one_thread = threading.RLock()
        self._renewing = threading.Lock()
        self._number: int | None = None
        self._holder = ""
        self._expiry = 0

    @contextmanager
    def held(self, take_over: bool = False) -> Iterator[int]:
        """Acquire the lease, yield its fencing token and release on exit. Reentrant per thread.

        ``take_over`` acquires an unexpired lease; use it when the holder is known to be dead.
        """
        if not self._one_thread.acquire(blocking=False):
            raise LeaseHeldError(f"another thread holds {self._folder.path}")
        is_outermost = self._number is None
        try:
            if is_outermost:
                self._acquire(take_over)
            yield self._number
        finally:
            try:
                if is_outermost and self._number is not None:
                    self._note(_RELEASED)
            finally:
                if is_outermost:
                    self._number = None
                self._one_thread.release()

    def confirm(self) -> None:
        """Renew the lease before a commit, or raise :class:`LeaseLostError` if it is not held."""
        if self._number is None or self._entries(self._number + 1):
            raise LeaseLostError(f"this job does not hold {self._folder.path} any more")
        with self._renewing:
            if self._clock() + self._term > self._expiry:
                self._renew()

    def _acquire(self, take_over: bool) -> None:
        last_token = max(
            (int(name.partition(".")[0]) for name in self._folder.names()), default=0
        )
        if not take_over and (active_claims := self._live_claims(last_token)):
            application_id = self._folder.read_text(active_claims[0])
            raise LeaseHeldError(
                f"application {application_id} holds {self._folder.path}"
            )
        self._number, self._holder = last_token + 1, uuid.uuid4().hex
        self._renew()
        if len(self._entries(self._number)) > 1:
            raise LeaseHeldError(
                f"another job has claimed {self._folder.path} at the same time"
            )

    def _live_claims(self, token: int) -> list[str]:
        entries = {name: name.split(".")[1:] for name in self._entries(token)}
        released_holders = {
            holder for holder, state in entries.values() if state == _RELEASED
        }
        return [
            name
            for name, (holder, expiry) in entries.items()
            if holder not in released_holders and int(expiry) > self._clock()
        ]

    def _renew(self) -> None:
        """Renew for the term plus 10%, so that most commits do not need to write a renewal file."""
        self._expiry = int(self._clock() + 1.1 * self._term) + 1
        self._note(str(self._expiry))

    def _note(self, state: str) -> None:
        name = f"{self._number:08d}.{self._holder}.{state}"
        self._folder.add_file(name, self._application.encode())

    def _entries(self, token: int) -> list[str]:
        return self._folder.names(f"{token:08d}.*")
