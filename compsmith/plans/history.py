"""Change tracking for cells across batches.

``valid_cells`` holds valid staged cells, with at most one row per business key and batch. Window
partitions are therefore bounded by the number of batches.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    datediff,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from compsmith.domain import BUSINESS_KEY, MEASURES
from compsmith.operators.rows import union_by_name
from compsmith.operators.upsert import Upsert

# An upsert overwrites a cell's measures and date; its id and layout keep their original values.
CELL_UPSERT = Upsert(keys=BUSINESS_KEY, updated=MEASURES, batch="ingestion_date")


def build_merge_trace(
    canonical: DataFrame, valid_cells: DataFrame, max_valid_rows: int | None = None
) -> DataFrame:
    """Return the trace of merging ``valid_cells`` into the canonical cells in date order.

    Rows are counted to size the shuffle. Pass a known upper bound as ``max_valid_rows`` to skip
    counting ``valid_cells``.
    """
    row_count = canonical.count() + (
        valid_cells.count() if max_valid_rows is None else max_valid_rows
    )
    return CELL_UPSERT.trace(
        _fill_first_ingestion_date(canonical),
        _fill_first_ingestion_date(valid_cells),
        row_count,
    )


def upsert_latest(canonical: DataFrame, valid_cells: DataFrame) -> DataFrame:
    """Upsert into the canonical cells, keeping each key's latest row and adding its ``outcome``."""
    return CELL_UPSERT.apply_newer(
        _fill_first_ingestion_date(canonical),
        _fill_first_ingestion_date(valid_cells),
        lowest=["first_ingestion_date"],
    )


def get_cells_as_of(valid_cells: DataFrame, as_of_date: date) -> DataFrame:
    """Return the latest valid cell per business key on or before ``as_of_date``."""
    latest = max_by(
        struct(*MEASURES, "source_file", "ingestion_date"), "ingestion_date"
    )
    return (
        valid_cells.filter(col("ingestion_date") <= as_of_date)
        .groupBy(*BUSINESS_KEY)
        .agg(latest.alias("latest"))
        .select(*BUSINESS_KEY, "latest.*")
    )


def build_daily_snapshots(
    initial_cells: DataFrame, valid_cells: DataFrame, snapshot_dates: Column
) -> DataFrame:
    """Build a snapshot per date by replaying ``valid_cells`` onto ``initial_cells`` in date order.

    ``change_type`` indicates whether a cell was added, revised or unchanged on the ``as_of_date``
    itself.
    """
    merged_on = col("merged_on")
    as_of_date = col("as_of_date")
    measures = struct(*MEASURES)
    merge_window = Window.partitionBy(*BUSINESS_KEY).orderBy(
        merged_on.asc_nulls_first()
    )
    cell_columns = (*BUSINESS_KEY, *MEASURES, "ingestion_date")
    updates = valid_cells.select(
        *cell_columns, col("ingestion_date").alias("merged_on")
    )
    change_type = (
        when(
            ~merged_on.eqNullSafe(as_of_date) | measures.eqNullSafe(col("previous")),
            "unchanged",
        )
        .when(col("previous").isNull(), "added")
        .otherwise("revised")
    )
    return (
        union_by_name([initial_cells.select(*cell_columns), updates])
        .withColumn("previous", lag(measures).over(merge_window))
        .withColumn("replaced_on", lead(merged_on).over(merge_window))
        .withColumn("as_of_date", explode(snapshot_dates))
        .filter(
            ~((as_of_date < merged_on) | (as_of_date >= col("replaced_on"))).eqNullSafe(
                True
            )
        )
        .select(as_of_date, *cell_columns, change_type.alias("change_type"))
    )


def find_restatements(old_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Return the keys added, withdrawn, revised or only redated between two canonical tables."""
    old, new = col("old"), col("new")

    def pack_for_join(cells: DataFrame, alias: str) -> DataFrame:
        state = struct(struct(*MEASURES).alias("measures"), "ingestion_date")
        return cells.select(struct(*BUSINESS_KEY).alias("key"), state.alias(alias))

    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .when(old["measures"] != new["measures"], "revised")
        .otherwise("redated")
    )
    output_fields = {
        "median": "measures.median_multiple",
        "deal_count": "measures.deal_count",
        "ingestion_date": "ingestion_date",
    }
    comparison_columns = (
        col(f"{side}.{field}").alias(f"{side}_{name}")
        for name, field in output_fields.items()
        for side in ("old", "new")
    )
    return (
        pack_for_join(old_cells, "old")
        .join(pack_for_join(new_cells, "new"), "key", "full")
        .filter(~old.eqNullSafe(new))
        .select("key.*", change_type.alias("change_type"), *comparison_columns)
    )


def build_version_history(valid_cells: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of identical measures.

    A version is valid from its first batch until the next version starts. Batches in which the key
    is absent or invalid do not close it.
    """
    history_window = _key_history_window()
    unbounded_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = struct(*MEASURES)
    version_starts = valid_cells.withColumns(
        {
            "sighting": row_number().over(history_window),
            "after_last": count("*").over(unbounded_window) + 1,
            "unchanged": lag(measures).over(history_window).eqNullSafe(measures),
        }
    ).filter(~col("unchanged"))
    next_start = coalesce(lead("sighting").over(history_window), "after_last")
    return version_starts.select(
        *BUSINESS_KEY,
        row_number().over(history_window).alias("version"),
        *MEASURES,
        col("ingestion_date").alias("valid_from"),
        lead("ingestion_date").over(history_window).alias("valid_to"),
        (next_start - col("sighting")).cast("int").alias("sightings"),
    )


def diff_consecutive_batches(valid_cells: DataFrame, batch_dates: Column) -> DataFrame:
    """Return the cells added, removed or revised between consecutive batches.

    ``batch_dates`` is the sorted array of all batch dates, including those without a valid cell.
    """
    history_window = _key_history_window()
    ingestion_date = col("ingestion_date")
    measures = struct(*MEASURES)
    position = col("place")
    old = col("old")
    new = col("new")
    indexed_cells = valid_cells.withColumn(
        "place", array_position(batch_dates, ingestion_date).cast("int")
    ).withColumns(
        {
            "old": when(
                lag(position).over(history_window) == position - 1,
                lag(measures).over(history_window),
            ),
            "continues": lead(position).over(history_window).eqNullSafe(position + 1),
        }
    )

    def build_change(change_date: Column, before: Column, after: Column) -> Column:
        return struct(
            change_date.alias("ingestion_date"), before.alias("old"), after.alias("new")
        )

    # Emit an upsert for each cell after the first batch, and a delete if the next batch lacks it.
    upsert_event = build_change(when(position > 1, ingestion_date), old, measures)
    delete_event = build_change(
        when(~col("continues"), get(batch_dates, position)), measures, lit(None)
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    return (
        indexed_cells.select(*BUSINESS_KEY, inline(array(upsert_event, delete_event)))
        .filter(ingestion_date.isNotNull() & ~old.eqNullSafe(new))
        .select(
            ingestion_date,
            *BUSINESS_KEY,
            change_type.alias("change_type"),
            old["median_multiple"].alias("old_median"),
            new["median_multiple"].alias("new_median"),
            old["deal_count"].alias("old_deal_count"),
            new["deal_count"].alias("new_deal_count"),
        )
    )


def find_stale_cells(
    canonical: DataFrame, staged_counts: DataFrame, latest_batch_date: Column
) -> DataFrame:
    """Return cells still served after merging that have no valid row on ``latest_batch_date``."""
    ingestion_date = col("ingestion_date")
    median = col("median_multiple")
    stored_date = when(col("is_valid").isNull(), ingestion_date)
    staged_date = when(col("is_valid").isNotNull(), ingestion_date)
    valid_date = when(col("is_valid"), ingestion_date)
    served_median = coalesce(max_by(median, valid_date), max_by(median, stored_date))
    key_summary = (
        union_by_name([canonical, staged_counts])
        .groupBy(*BUSINESS_KEY)
        .agg(
            served_median.alias("median_multiple"),
            coalesce(F.max(valid_date), F.max(stored_date)).alias("last_confirmed"),
            F.max(valid_date).alias("last_valid"),
            F.max(staged_date).alias("last_staged"),
        )
    )
    is_stale = col("last_confirmed").isNotNull() & ~col("last_valid").eqNullSafe(
        latest_batch_date
    )
    return key_summary.filter(is_stale).select(
        *BUSINESS_KEY,
        median,
        "last_confirmed",
        greatest(datediff(latest_batch_date, "last_confirmed"), lit(0)).alias(
            "days_stale"
        ),
        when(col("last_staged") == latest_batch_date, "invalid")
        .otherwise("absent")
        .alias("reason"),
    )


def _key_history_window() -> WindowSpec:
    return Window.partitionBy(*BUSINESS_KEY).orderBy("ingestion_date")


def _fill_first_ingestion_date(cells: DataFrame) -> DataFrame:
    """Default a missing or null ``first_ingestion_date`` to ``ingestion_date``."""
    date_columns = [
        name
        for name in ("first_ingestion_date", "ingestion_date")
        if name in cells.columns
    ]
    return cells.withColumn("first_ingestion_date", coalesce(*date_columns))
