"""The end-to-end pipeline as one stream: landing files to staging, star schema and reports."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.dates import truncate_to_month
from lapsewise.operators import merges
from lapsewise.operators.keys import KeySet
from lapsewise.plans import load, reporting
from lapsewise.plans.ingest import ingest_files
from lapsewise.plans.upsert import collect_partition_values
from lapsewise.session import run_concurrently
from lapsewise.sources.tables import ENTITIES, KNOWN_IDS, STAR_TABLES, Entity, Staging
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming.runner import start_job

_JOB = "flow"


def start_flow(
    warehouse: Warehouse,
    files: DataFrame,
    run_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage and merge each batch of ``files``, then refresh the affected rows of both reports.

    Files with the same ``landed_at`` form one load. For an ID that was not in the fact table when
    the job first started, all rows from its earliest load are kept, regardless of how the files are
    batched or ordered. The merge log is written last, so a failure in any stage only replays
    idempotent work. Without ``run_time``, each batch uses the current time.
    """
    for entity in ENTITIES:
        load.snapshot_known_ids(warehouse, entity, _JOB)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest_files(warehouse, batch_df)
        if pending_load_ids := load.get_pending_load_ids(warehouse):
            _merge_and_report(
                warehouse, pending_load_ids, run_time or datetime.now(timezone.utc)
            )

    return start_job(warehouse, _JOB, files, process_batch, interval)


def _merge_and_report(
    warehouse: Warehouse, load_ids: range, run_time: datetime
) -> None:
    new_staging = warehouse.staging(load_ids[0])
    run_date = run_time.astimezone(timezone.utc).date()
    warehouse.prepare(*STAR_TABLES)
    results = [load.merge_providers(warehouse, new_staging, run_time)]
    affected_dfs = []
    with ExitStack() as stack:
        for entity, incoming_df, staged_df in zip(
            ENTITIES, new_staging, warehouse.staging(), strict=True
        ):
            previous_df = staged_df.filter(F.col("load_id") < load_ids[0])
            known_ids = load.read_known_ids(warehouse, entity, _JOB)
            conflicts_df = merges.find_conflicting_ids(
                incoming_df, previous_df, known_ids, entity
            )
            conflicting_ids = stack.enter_context(warehouse.temporary(conflicts_df))
            # An earlier load supersedes rows that may belong to other providers and months.
            matched_df = KeySet(conflicting_ids.dropna(), entity.fact.key).keep(
                staged_df
            )
            versions_df = stack.enter_context(warehouse.temporary(matched_df))
            affected_dfs.append(incoming_df.unionByName(versions_df))
            results.append(
                _merge_earliest_loads(
                    warehouse, entity, incoming_df, conflicting_ids, versions_df
                )
            )
        refresh_tasks = [
            partial(
                reporting.refresh_segmentation,
                warehouse,
                Staging(*affected_dfs),
                run_date,
            ),
            partial(
                reporting.refresh_cycle_analysis, warehouse, Staging(*affected_dfs)
            ),
        ]
        run_concurrently(warehouse.spark, refresh_tasks)
    load.log_merges(warehouse, results, run_time, load_ids[-1])


def _merge_earliest_loads(
    warehouse: Warehouse,
    entity: Entity,
    incoming_df: DataFrame,
    conflicting_ids: DataFrame,
    versions_df: DataFrame,
) -> load.MergeResult:
    """Upsert the non-conflicting incoming rows, plus each ID's earliest load in ``versions_df``."""
    non_conflicting_df = KeySet(conflicting_ids, entity.fact.key).drop(incoming_df)
    earliest_df = KeySet(
        conflicting_ids.dropna(), [entity.id_column, "load_timestamp"]
    ).keep(versions_df)
    fact_df = merges.to_fact_schema(non_conflicting_df.unionByName(earliest_df), entity)
    months = collect_partition_values(
        incoming_df.unionByName(versions_df), truncate_to_month(entity.date_column)
    )
    with warehouse.temporary(
        fact_df.filter(merges.has_required_values(entity.fact))
    ) as valid_df:
        return load.upsert_fact_rows(warehouse, entity, valid_df, months)
