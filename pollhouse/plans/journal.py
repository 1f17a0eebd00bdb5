"""Persistent event log of runs and their steps, used to resume an interrupted run."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from pollhouse.sources.storage import RecordLog

RUN_STEP = "run"
STARTED = "started"
FINISHED = "finished"
FAILED = "failed"

_EVENT_SCHEMA = "number bigint, run_id string, step string, status string, at timestamp, error string"


class Journal:
    """Event log for a new run or, with `resume`, for the last run if it never finished.

    Only the last run can be resumed, since each run overwrites the output of earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool = False):
        self._log = RecordLog(spark, folder)
        self._next_number = len(self._log)
        self.run_id = uuid.uuid4().hex
        self.finished_steps: set[str] = set()
        if resume and self._next_number:
            last_run_id = self._log.read(self._next_number - 1)["run_id"]
            newest_first = map(self._log.read, reversed(range(self._next_number)))
            events = takewhile(
                lambda event: event["run_id"] == last_run_id, newest_first
            )
            finished_steps = {
                event["step"] for event in events if event["status"] == FINISHED
            }
            if RUN_STEP not in finished_steps:
                self.run_id = last_run_id
                self.finished_steps = finished_steps

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Record the start of the wrapped block, then its completion or failure."""
        self._record(name, STARTED)
        try:
            yield
        except Exception as error:
            self._record(name, FAILED, f"{type(error).__name__}: {error}")
            raise
        self._record(name, FINISHED)
        self.finished_steps.add(name)

    def _record(self, step: str, status: str, error: str | None = None) -> None:
        event = {
            "number": self._next_number,
            "run_id": self.run_id,
            "step": step,
            "status": status,
            "at": datetime.now(UTC).isoformat(),
            "error": error,
        }
        self._log.write(self._next_number, event)
        self._next_number += 1


def read_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events of all runs; `number` is their sequence number."""
    return spark.read.schema(_EVENT_SCHEMA).json(folder)
