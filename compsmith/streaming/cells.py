"""Streaming quality scoring and upserts of staged cells. Late duplicates invalidate the original.

Cells may have a ``revision`` column, as they do in staging tables published by jobs. The highest
revision of a date supersedes the lower ones, so rerunning the daily job does not mark every cell as
a duplicate. Each revision of a date is stored as one slice of the state store.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    format_string,
    lit,
    map_from_arrays,
)
from pyspark.sql.streaming import StreamingQuery

from compsmith.domain import BATCH_KEY, BUSINESS_KEY
from compsmith.functions.times import arrived_late
from compsmith.operators.joins import null_safe_join
from compsmith.operators.spreading import spread_by
from compsmith.plans import quality
from compsmith.plans.history import upsert_latest
from compsmith.plans.quality import DEFAULT_POLICY, QualityPolicy
from compsmith.scratch import materialized
from compsmith.sources.lake import Lake
from compsmith.sources.table import Table
from compsmith.sources.tables import CANONICAL_CELLS, CELL_COLUMNS
from compsmith.streaming.ledger import (
    StateStore,
    get_baseline_snapshot,
    apply_batch_deltas,
)
from compsmith.streaming.runner import start

LIVE_SCORES = Table(
    "live_quality_scores",
    {
        "ingestion_date": "date",
        "total_records": "bigint",
        "valid_records": "bigint",
        "duplicate_records": "bigint",
        "late_records": "bigint",
        "quality_score": "double",
        "quality_status": "string",
        "batch_id": "bigint",
    },
)

_SUM_COLUMNS = ["late_records"]
_KEY_STATS_COLUMNS = {
    **CELL_COLUMNS,
    **dict.fromkeys(("key_count", "null_records", *_SUM_COLUMNS), "bigint"),
    "is_valid": "boolean",
}
_SCORE_STATE = StateStore("score_ledger", _KEY_STATS_COLUMNS, BATCH_KEY)
_MERGE_STATE = StateStore("merge_ledger", _KEY_STATS_COLUMNS, BATCH_KEY)


def score_continuously(
    staged: DataFrame,
    lake: Lake,
    every: str | None = None,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Maintain a quality score per ingestion date from each micro-batch's per-key deltas."""
    count_columns = [name for name in LIVE_SCORES.columns if name.endswith("_records")]

    def get_signed_counts(key_stats_df: DataFrame, sign: int) -> DataFrame:
        signed_columns = ((col(name) * sign).alias(name) for name in count_columns)
        return quality.count_from_key_stats(key_stats_df, _SUM_COLUMNS).select(
            "ingestion_date", *signed_columns
        )

    def update_scores(batch: DataFrame, batch_id: int) -> None:
        with _update_key_stats(_SCORE_STATE, lake, batch, batch_id, policy) as (
            before_df,
            after_df,
        ):
            deltas_df = get_signed_counts(after_df, 1).unionByName(
                get_signed_counts(before_df, -1)
            )
            scores_df = lake.read_or_empty(LIVE_SCORES)
            totals_df = apply_batch_deltas(
                scores_df, "ingestion_date", batch_id, deltas_df
            )
            lake.replace(LIVE_SCORES, quality.with_quality_score(totals_df, policy))

    return [
        start(staged.writeStream.foreachBatch(update_scores), lake, LIVE_SCORES, every)
    ]


def merge_continuously(
    staged: DataFrame,
    lake: Lake,
    every: str | None = None,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Maintain the canonical table with each key's latest valid row, regardless of arrival order.

    Each micro-batch upserts its valid rows. State for other dates is read only for keys whose
    earliest or latest row the batch invalidates. Those keys are rebuilt from their remaining valid
    rows, or deleted if none remain.
    """
    baseline_df = get_baseline_snapshot(lake, CANONICAL_CELLS)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with _update_key_stats(_MERGE_STATE, lake, batch, batch_id, policy) as (
            before_df,
            after_df,
        ):
            target_df, valid_df = lake.read_or_empty(
                CANONICAL_CELLS
            ), quality.filter_accepted(after_df)
            with materialized(
                _find_invalidated_keys(target_df, before_df, valid_df)
            ) as invalidated_df:
                if not invalidated_df.isEmpty():
                    entries = _MERGE_STATE.entries(lake, batch_id + 1, ["*"])
                    latest_entries = {
                        name: entries[name] for name in _get_latest_revisions(entries)
                    }
                    history_df = _MERGE_STATE.read(lake, latest_entries, invalidated_df)
                    valid_df = valid_df.unionByName(quality.filter_accepted(history_df))
                    target_df = null_safe_join(
                        target_df, invalidated_df, BUSINESS_KEY, "left_anti"
                    ).unionByName(
                        null_safe_join(
                            baseline_df, invalidated_df, BUSINESS_KEY, "left_semi"
                        )
                    )
                lake.replace(CANONICAL_CELLS, _upsert_incoming(target_df, valid_df))

    return [
        start(
            staged.writeStream.foreachBatch(merge_batch), lake, CANONICAL_CELLS, every
        )
    ]


@contextmanager
def _update_key_stats(
    ledger: StateStore,
    lake: Lake,
    batch: DataFrame,
    batch_id: int,
    policy: QualityPolicy,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Apply a micro-batch to the state store and yield the affected keys' before and after stats."""
    if "revision" not in batch.columns:
        batch = batch.withColumn("revision", lit(0))
    date_str = col("ingestion_date").cast("string")
    # Formatting costs more than the aggregation, so build each slice name once rather than per row.
    slice_name = format_string("%s_%08d", date_str, "revision")
    revision_key = concat_ws("_", date_str, "revision")
    revisions_df = batch.select("ingestion_date", "revision").distinct()
    incoming_slices = dict(revisions_df.select(slice_name, revision_key).collect())
    entries = ledger.entries(
        lake, batch_id, {f"{_get_slice_date(name)}_*" for name in incoming_slices}
    )
    latest_slices = _get_latest_revisions([*entries, *incoming_slices])
    active_entries = {name: entries[name] for name in latest_slices & entries.keys()}
    superseded_entries = {
        name: entries[name] for name in _get_latest_revisions(entries) - latest_slices
    }

    if stale_revisions := [
        incoming_slices[name] for name in incoming_slices.keys() - latest_slices
    ]:
        batch = batch.filter(~revision_key.isin(stale_revisions))
    is_late = arrived_late("staged_at", "ingestion_date").cast("int")
    cells_df = batch.withColumn("late_records", is_late)
    slice_lookup = map_from_arrays(
        lit([*map(_get_slice_date, latest_slices), ""]), lit([*latest_slices, ""])
    )[date_str]
    with materialized(
        quality.aggregate_key_stats(cells_df, policy, _SUM_COLUMNS)
    ) as batch_stats_df:
        before_df = ledger.read(
            lake, active_entries, batch_stats_df.select(*BATCH_KEY)
        ).drop("slice")
        num_keys = batch_stats_df.count()
        combined_df = spread_by(
            before_df.unionByName(batch_stats_df), BATCH_KEY, num_keys
        )
        after_df = (
            quality.merge_key_stats(combined_df, _SUM_COLUMNS)
            if active_entries
            else batch_stats_df
        )
        # Repartition first, since each task writing to the state store sorts all its rows by slice.
        updates_df = spread_by(after_df, BATCH_KEY, num_keys).withColumn(
            "slice", slice_lookup
        )
        ledger.file(lake, active_entries, batch_id, updates_df)
        yield before_df.unionByName(
            ledger.read(lake, superseded_entries).drop("slice")
        ), after_df


def _find_invalidated_keys(
    target_df: DataFrame, before_df: DataFrame, valid_df: DataFrame
) -> DataFrame:
    """Return the keys whose earliest or latest row was valid in ``before_df`` but no longer is."""
    previously_valid_df = quality.filter_accepted(before_df).select(*BATCH_KEY)
    invalidated_df = null_safe_join(
        previously_valid_df, valid_df.select(*BATCH_KEY), BATCH_KEY, "left_anti"
    )
    source_date = explode(array("first_ingestion_date", "ingestion_date")).alias(
        "ingestion_date"
    )
    lineage_df = target_df.select(*BUSINESS_KEY, source_date)
    return null_safe_join(lineage_df, invalidated_df, BATCH_KEY, "left_semi").select(
        *BUSINESS_KEY
    )


def _upsert_incoming(target_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Apply ``upsert_latest`` to incoming keys only; if they are few, other rows skip the shuffle."""
    incoming_keys_df = valid_df.select(*BUSINESS_KEY)
    merged_df = upsert_latest(
        null_safe_join(target_df, incoming_keys_df, BUSINESS_KEY, "left_semi"), valid_df
    )
    unchanged_df = null_safe_join(
        target_df, incoming_keys_df, BUSINESS_KEY, "left_anti"
    )
    return unchanged_df.unionByName(merged_df.drop("outcome"))


def _get_slice_date(slice_name: str) -> str:
    return slice_name.partition("_")[0]


def _get_latest_revisions(slice_names: Iterable[str]) -> set[str]:
    return set({_get_slice_date(name): name for name in sorted(slice_names)}.values())
