"""Helpers for writing job run log and activity log entries."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from tillworks.operators.frames import create_literal_df
from tillworks.operators.logs import build_activity_entries
from tillworks.sources.schemas import ACTIVITY_LOG, RUN_LOG, TABLES
from tillworks.sources.warehouse import Warehouse

# Target chat channel for each agent's log entries. This module does not send any messages.
CHANNELS = {
    "monitor": "#ops-watch",
    "quality": "#table-care",
    "insights": "#trade-notes",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Run:
    """Row count and status reported by a running job."""

    rows_processed: int = 0
    status: str = "success"


@contextmanager
def logged_run(store: Warehouse, job_name: str, run_time: datetime) -> Iterator[Run]:
    """Time the block and append its outcome to the run log, even if it raises."""
    run, start_time = Run(), time.monotonic()
    try:
        yield run
    except BaseException:
        run.status = "failed"
        raise
    finally:
        elapsed_seconds = time.monotonic() - start_time
        entry = {
            "run_id": f"run-{uuid4().hex}",
            "pipeline_name": job_name,
            "run_date": run_time,
            "status": run.status,
            "duration_seconds": round(elapsed_seconds),
            "rows_processed": run.rows_processed,
            "rows_per_second": round(
                run.rows_processed / max(elapsed_seconds, 0.001), 2
            ),
        }
        store.append(
            RUN_LOG, create_literal_df(store.spark, [entry], TABLES[RUN_LOG].ddl)
        )


def log_activity(
    store: Warehouse, agent: str, findings: DataFrame, run_time: datetime
) -> None:
    """Append findings (``status``, ``summary``) to the activity log without rewriting it."""
    store.append(
        ACTIVITY_LOG,
        build_activity_entries(findings, agent, CHANNELS.get(agent), run_time),
    )
