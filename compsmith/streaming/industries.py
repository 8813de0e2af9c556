"""Maintain the SCD Type 2 industry dimension from a stream of out-of-order classifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from compsmith.operators.rows import union_by_name
from compsmith.plans.star import INDUSTRY_DIMENSION
from compsmith.scratch import materialized
from compsmith.sources.lake import Lake
from compsmith.sources.table import Table
from compsmith.sources.tables import DIM_INDUSTRY, STAGED_INDUSTRIES
from compsmith.streaming.ledger import StateStore, get_baseline_snapshot, list_slices
from compsmith.streaming.runner import start

_VERSION_KEY = list(STAGED_INDUSTRIES.columns)
_CLASSIFICATION_STATE = StateStore(
    "classification_ledger", STAGED_INDUSTRIES.columns, _VERSION_KEY
)
_KEY_HIGH_WATER_MARK = Table("highest_industry_key", {"industry_key": "bigint"})


def version_continuously(
    classifications: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the dimension as if all classifications so far had been loaded in date order.

    A late-arriving row can shift, add or remove a version, so each micro-batch replays the affected
    sub-verticals from its earliest load date onward. State for earlier dates is not read; the
    dimension versions created on those dates are used instead. Retained versions keep their
    surrogate keys, and keys are never reused.
    """
    baseline_df = get_baseline_snapshot(lake, DIM_INDUSTRY)
    is_from_stream = col("industry_key") > INDUSTRY_DIMENSION.highest_key(baseline_df)

    def replay_loads(
        incoming_df: DataFrame, load_dates: list[str], batch_id: int
    ) -> None:
        replay_dates = (
            load_date
            for load_date in _CLASSIFICATION_STATE.slices(lake)
            if load_date >= load_dates[0]
        )
        entries = _CLASSIFICATION_STATE.entries(lake, batch_id, replay_dates)
        _CLASSIFICATION_STATE.file(lake, entries, batch_id, incoming_df)
        sub_verticals_df = incoming_df.select("sub_vertical")
        dim_df = lake.read_or_empty(DIM_INDUSTRY)
        used_keys_df = union_by_name(
            [lake.read_or_empty(_KEY_HIGH_WATER_MARK), dim_df.select("industry_key")]
        )
        max_key_df = lake.replace(
            _KEY_HIGH_WATER_MARK,
            used_keys_df.agg(F.max("industry_key").alias("industry_key")),
        )

        streamed_versions_df = dim_df.filter(is_from_stream).join(
            sub_verticals_df, "sub_vertical", "left_semi"
        )
        earlier_loads_df = streamed_versions_df.filter(
            col("load_date") < load_dates[0]
        ).select(_VERSION_KEY)
        recent_loads_df = incoming_df.unionByName(
            _CLASSIFICATION_STATE.read(lake, entries, sub_verticals_df)
        )
        loads_df = earlier_loads_df.unionByName(
            INDUSTRY_DIMENSION.split_conflicts(recent_loads_df)[0]
        )
        versions_df = (
            INDUSTRY_DIMENSION.apply_loads(
                baseline_df.join(sub_verticals_df, "sub_vertical", "left_semi"),
                loads_df,
            )
            .join(
                streamed_versions_df.select(
                    *_VERSION_KEY, col("industry_key").alias("issued")
                ),
                _VERSION_KEY,
                "left",
            )
            .withColumn("industry_key", coalesce("industry_key", "issued"))
            .drop("issued")
        )
        keyed_df = INDUSTRY_DIMENSION.fill_keys(
            versions_df, INDUSTRY_DIMENSION.highest_key(max_key_df)
        )
        unchanged_df = dim_df.join(sub_verticals_df, "sub_vertical", "left_anti")
        lake.replace(DIM_INDUSTRY, unchanged_df.unionByName(keyed_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.distinct().withColumn(
            "slice", col("load_date").cast("string")
        )
        with materialized(deduplicated_df) as incoming_df:
            if load_dates := list_slices(incoming_df):
                replay_loads(incoming_df, load_dates, batch_id)

    return [
        start(
            classifications.writeStream.foreachBatch(process_batch),
            lake,
            DIM_INDUSTRY,
            every,
        )
    ]
