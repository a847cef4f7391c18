"""Audit logging, with one row per job run."""

from __future__ import annotations

import io
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from saldo.sources import files
from saldo.tables import RUNS

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

log = logging.getLogger(__name__)


@dataclass
class Run:
    """An audit record. The job sets ``rows_processed`` and may append to ``message``."""

    log_id: int
    process_name: str
    start_time: datetime
    message: str
    status: str = STARTED
    end_time: datetime | None = None
    rows_processed: int | None = None


class AuditLog:
    """Records job runs in the audit table at ``path``.

    Each run or batch of runs has its own Parquet file, so a status update cannot affect other runs. The
    file is written from the driver without a Spark job, so failures are recorded even if all executors are lost.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self.issued_ids: list[int] = []

    @contextmanager
    def run(self, process_name: str, message: str) -> Iterator[Run]:
        """Record STARTED on entry and SUCCESS or FAILED on exit. Exceptions are re-raised."""
        with self.runs(process_name, [message]) as (run,):
            yield run

    @contextmanager
    def runs(self, process_name: str, messages: Sequence[str]) -> Iterator[list[Run]]:
        """Like ``run``, but record one row per message for a batch of runs that succeed or fail together."""
        runs = [
            Run(self._next_id(), process_name, datetime.now(UTC), message)
            for message in messages
        ]
        file = files.ManagedFile(
            self._spark, self._path, f"run-{runs[0].log_id}", "parquet"
        )
        _write_runs(runs, file)
        try:
            yield runs
        except BaseException as error:
            reason = f"{type(error).__name__}: {str(error).strip()}".splitlines()[0]
            for run in runs:
                run.status, run.end_time, run.message = (
                    FAILED,
                    datetime.now(UTC),
                    f"{run.message}; {reason}",
                )
            _write_runs(runs, file)
            raise
        for run in runs:
            run.status, run.end_time = SUCCESS, datetime.now(UTC)
        _write_runs(runs, file)

    def _next_id(self) -> int:
        """Return a monotonically increasing ID, timestamp-based so separate applications need no shared counter."""
        last_id = self.issued_ids[-1] if self.issued_ids else self._highest_stored_id()
        self.issued_ids.append(max(last_id + 1, time.time_ns() // 1000))
        return self.issued_ids[-1]

    def _highest_stored_id(self) -> int:
        if not files.exists(self._spark, self._path):
            return 0
        return (
            self._spark.read.schema(RUNS.schema)
            .parquet(self._path)
            .agg(F.max("log_id"))
            .first()[0]
            or 0
        )


def _write_runs(runs: Sequence[Run], file: files.ManagedFile) -> None:
    buffer = io.BytesIO()
    pq.write_table(
        pa.Table.from_pylist(
            [asdict(run) for run in runs], to_arrow_schema(RUNS.schema)
        ),
        buffer,
    )
    file.write(buffer.getvalue())
    for run in runs:
        log.info("%s %s: %s", run.process_name, run.status, run.message)
