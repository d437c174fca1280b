"""Consume the audit log as a change data capture (CDC) stream."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import audit
from ratebook.sources.warehouse import Warehouse
from ratebook.sources.writes import Append, Write, quarantine
from ratebook.streaming.runner import CATCH_UP, Pace, Stream
from ratebook.streaming.sinks import merge_by_key, make_rank_deduplicator

_ENTITY_KEY = ("entity", "entity_key")
_CHANGE_COLUMNS = ("audit_id", "changed_at", "json_after", "change_kind")


def stream_audit_mirror(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP
) -> DataFrame:
    """Upsert audit log changes into `audit_mirror` and return the rows that have not been deleted.

    The table stores the latest change per entity key, including delete tombstones, so a late-arriving
    older change cannot overwrite a row or restore a deleted one. Changes with a malformed row image go
    to `quarantine/audit_stream`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def apply_changes(batch_df: DataFrame) -> list[Write]:
        changes_df = batch_df.filter(audit.is_replayable()).select(
            *_ENTITY_KEY, *_CHANGE_COLUMNS
        )
        return [
            *merge_by_key(
                warehouse,
                "audit_mirror",
                _ENTITY_KEY,
                changes_df,
                make_rank_deduplicator(_ENTITY_KEY, audit.CHANGE_ORDER),
            ),
            quarantine("audit_stream", batch_df.filter(~audit.is_replayable()), Append),
        ]

    Stream(
        warehouse,
        "audit_mirror",
        "audit_log",
        apply_changes,
        ["audit_mirror", "quarantine/audit_stream"],
    ).run(pace)
    return warehouse.read("audit_mirror").filter(~audit.is_delete()).drop("change_kind")
