"""End-to-end pipelines from landed files to reports and a training snapshot, or to scores."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame

from lapsewise.functions.cycles import CHURN_WINDOW_DAYS
from lapsewise.operators.records import content_lines
from lapsewise.plans.ingest import LineReader, ingest_files
from lapsewise.plans.install import create_tables
from lapsewise.plans.load import load_pending
from lapsewise.plans.reporting import rebuild_reports
from lapsewise.plans.scoring import score_providers
from lapsewise.plans.training import write_snapshot
from lapsewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("create", "ingest", "load", "report", "snapshot")


def run_stages(
    warehouse: Warehouse,
    files: DataFrame,
    run_time: datetime,
    snapshot: date | None = None,
    window_days: int = CHURN_WINDOW_DAYS,
    stages: Collection[str] = STAGES,
    read_lines: LineReader = content_lines,
) -> None:
    """Run the selected stages in pipeline order, skipping the snapshot if ``snapshot`` is None.

    Reports compute recency as of the UTC date of ``run_time``. Every stage is idempotent, so an
    interrupted run can be restarted from the beginning or with only the remaining stages.
    """
    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}.")
    run_date = run_time.astimezone(timezone.utc).date()
    stage_runners = {
        "create": lambda: create_tables(warehouse),
        "ingest": lambda: ingest_files(warehouse, files, read_lines),
        "load": lambda: load_pending(warehouse, run_time),
        "report": lambda: rebuild_reports(warehouse, warehouse.star(), run_date),
    }
    if snapshot:
        stage_runners["snapshot"] = lambda: write_snapshot(
            warehouse, warehouse.star(), snapshot, run_time, window_days=window_days
        )
    for name, run_stage in stage_runners.items():
        if name in stages:
            run_stage()
            log.info("Finished stage %s", name)


def run_scoring(
    warehouse: Warehouse,
    files: DataFrame,
    model_version: str,
    run_date: date,
    read_lines: LineReader = content_lines,
) -> None:
    """Stage and merge the new files, then score the day before ``run_date`` with a saved model."""
    run_time = datetime.combine(run_date, time(), timezone.utc)
    stages = ("create", "ingest", "load")
    run_stages(warehouse, files, run_time, stages=stages, read_lines=read_lines)
    score_providers(warehouse, warehouse.star(), model_version, run_date, run_time)
