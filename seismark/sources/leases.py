"""File system leases that enforce a single writer across processes and hosts."""

from __future__ import annotations

import atexit
import logging
import os
import socket
import threading
import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from seismark.sources.folders import Folder, OwnedFolder

logger = logging.getLogger(__name__)

LEASE_SECONDS = 120.0

_RENEWAL_SECONDS = 1.0
_HELD_LEASES: set[WriterLease] = set()


class WriterConflict(RuntimeError):
    """Raised when another job is writing to the same table."""


class WriterLease:
    """An exclusive write lease, stored in ``path`` as an entry named after its process and renewed by a heartbeat.

    A crashed writer's entry is left in place but expires after ``seconds``, or immediately if its process
    ran on this host and has exited. Two writers that start simultaneously may both fail to acquire the lease.
    """

    def __init__(self, spark: SparkSession, path: str, seconds: float = LEASE_SECONDS):
        self._folder = Folder(spark, path)
        self._seconds = seconds
        self._name = f"{socket.gethostname()}@{os.getpid()}@{uuid.uuid4().hex}"
        self._entry = OwnedFolder(spark, f"{self._folder.path}/{self._name}")
        self._is_needed: Callable[[], bool] = lambda: True
        self._released = threading.Event()
        self._guard = threading.Lock()

        _release_matching_leases(
            lambda lease: lease._folder.path == self._folder.path
            and not lease._is_needed()
        )
        self._refuse_beside_others()
        self._entry.create()
        self._renewed = time.monotonic()
        _HELD_LEASES.add(self)
        try:
            self._refuse_beside_others()
        except WriterConflict:
            self.release()
            raise
        threading.Thread(target=self._renew, daemon=True).start()

    def hold_while(self, is_needed: Callable[[], bool]) -> None:
        """Release the lease automatically once ``is_needed`` returns False."""
        self._is_needed = is_needed

    def confirm(self) -> None:
        """Raise ``WriterConflict`` unless the lease is still guaranteed to be exclusive."""
        if (
            self._released.is_set()
            or time.monotonic() - self._renewed > self._seconds / 2
        ):
            raise WriterConflict(
                f"The lease in {self._folder.path} has lapsed, so another job may be writing"
            )

    def release(self) -> None:
        with self._guard:
            if not self._released.is_set():
                self._released.set()
                _HELD_LEASES.discard(self)
                self._entry.discard()

    def _renew(self) -> None:
        while not self._released.wait(_RENEWAL_SECONDS):
            try:
                if not self._is_needed():
                    return self.release()
                self.confirm()
                with self._guard:
                    if not self._released.is_set():
                        self._entry.set_modified(time.time())
                        self._renewed = time.monotonic()
            except WriterConflict:
                return None
            except Py4JError as error:
                logger.warning(
                    "Could not renew the lease in %s: %s", self._folder.path, error
                )

    def _refuse_beside_others(self) -> None:
        for name, modified_at in self._folder.modification_times().items():
            host, pid, _ = name.split("@")
            has_crashed = host == socket.gethostname() and not _is_running(int(pid))
            if (
                name != self._name
                and not has_crashed
                and time.time() - modified_at < self._seconds
            ):
                raise WriterConflict(
                    f"Process {pid} on {host} is already writing; see {self._folder.path}"
                )


def _is_running(pid: int) -> bool:
    try:
        os.kill(pid, 0)
    except ProcessLookupError:
        return False
    except PermissionError:
        return True
    return True


@atexit.register
def _release_matching_leases(
    is_done: Callable[[WriterLease], bool] = lambda lease: True,
) -> None:
    for lease in list(_HELD_LEASES):
        if is_done(lease):
            lease.release()
