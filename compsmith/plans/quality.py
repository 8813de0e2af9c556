"""The six data quality rules for staged cells, and the quality scores derived from them.

Five are row-level rules. The sixth, uniqueness, rejects *every* row whose business key is duplicated
within a batch, since there is no way to tell which is correct. There are two ways to apply them:

* ``flag_cells`` keeps every row and adds a flag column per rule.
* ``aggregate_key_stats`` returns one row per batch and key. That is enough to compute scores and
  extract valid rows, needs no join, and pre-aggregates hot keys before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    bround,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from compsmith.domain import (
    BATCH_KEY,
    BRACKET_LAYOUT,
    EBITDA,
    FAILED,
    MEASURES,
    PASSED,
    QUARTILES,
    REVENUE,
    YEARLY_LAYOUT,
)
from compsmith.functions.predicates import (
    all_of,
    all_positive,
    has_required_columns,
    is_non_decreasing,
    within_bounds,
)
from compsmith.operators.joins import with_key_count
from compsmith.operators.rules import (
    apply_rules,
    failed_rules,
    filter_failed_rows,
    summarize_rule_results,
)
from compsmith.operators.spreading import aggregate_by_key
from compsmith.sources.tables import CELL_COLUMNS

# Maps each rule's name, as shown in reports, to its flag column.
RULE_FLAGS = {
    "required": "is_null_valid",
    "positive": "is_positive_valid",
    "percentile": "is_percentile_valid",
    "deal_count": "is_deal_count_valid",
    "unique": "is_unique_valid",
    "range": "is_range_valid",
}
_REQUIRED_COLUMNS_BY_LAYOUT = {
    BRACKET_LAYOUT: ("sub_vertical", "ev_bracket"),
    YEARLY_LAYOUT: ("sub_vertical", "source_year"),
}


@dataclass(frozen=True)
class QualityPolicy:
    """Quality thresholds: minimum deal count, median bounds per metric and passing batch score."""

    min_deals: int = 10
    median_bounds: Mapping[str, tuple[float, float]] = field(
        default_factory=lambda: {EBITDA: (0.5, 60.0), REVENUE: (0.05, 25.0)}
    )
    pass_score: float = 95.0

    def row_rules(self) -> dict[str, Column]:
        """Return the five row-level rules, keyed by name."""
        return {
            "required": has_required_columns(
                "source_file", _REQUIRED_COLUMNS_BY_LAYOUT
            ),
            "positive": all_positive(QUARTILES),
            "percentile": is_non_decreasing(QUARTILES),
            "deal_count": col("deal_count") >= self.min_deals,
            "range": within_bounds(
                "median_multiple", "metric_type", self.median_bounds
            ),
        }


DEFAULT_POLICY = QualityPolicy()


def flag_cells(
    staged_df: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return every staged row with its ``key_count``, six rule flags and ``is_valid``."""
    rules = {**policy.row_rules(), "unique": col("key_count") == 1}
    counted_df = with_key_count(staged_df.select(*CELL_COLUMNS), BATCH_KEY, "key_count")
    return apply_rules(
        counted_df, {flag: rules[name] for name, flag in RULE_FLAGS.items()}
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid cells from flagged rows or per-key stats."""
    return validated_df.filter("is_valid").select(*CELL_COLUMNS)


def filter_rejected(flagged_df: DataFrame) -> DataFrame:
    """Return the invalid flagged rows, each with the names of the rules it did not pass."""
    reasons = array_join(failed_rules(RULE_FLAGS), ",")
    return filter_failed_rows(flagged_df).select(
        *CELL_COLUMNS, reasons.alias("failed_rules")
    )


def summarize_rules_by_batch(flagged_df: DataFrame) -> DataFrame:
    """Summarize validation results by batch, layout and rule."""
    return summarize_rule_results(
        flagged_df, RULE_FLAGS, by=["ingestion_date", "source_file"]
    )


def aggregate_key_stats(
    staged_df: DataFrame,
    policy: QualityPolicy = DEFAULT_POLICY,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per batch and business key, also summing any ``sum_columns``.

    ``key_count`` is the key's row count and ``null_records`` counts rows missing a required column.
    ``is_valid`` is true if the key has exactly one row and it passes every rule; the cell columns
    are only meaningful in that case. The input is counted eagerly to size the shuffle.
    """
    rules = policy.row_rules()
    row_stats_df = staged_df.withColumns(
        {
            "key_count": lit(1),
            "null_records": (~rules["required"]).cast("int"),
            "is_valid": all_of(rules.values()),
        }
    )
    return aggregate_by_key(
        row_stats_df, BATCH_KEY, lambda df: merge_key_stats(df, sum_columns)
    )


def merge_key_stats(
    key_stats_df: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge partial per-key stats into one row per batch and business key."""
    # A valid row has one of two layouts. Aggregating a boolean, not the name, keeps this a hash aggregate.
    is_bracket_layout = bool_or(col("source_file") == BRACKET_LAYOUT)
    return key_stats_df.groupBy(*BATCH_KEY).agg(
        ((F.sum("key_count") == 1) & (count_if("is_valid") == 1)).alias("is_valid"),
        when(is_bracket_layout, BRACKET_LAYOUT)
        .otherwise(YEARLY_LAYOUT)
        .alias("source_file"),
        *(F.max(column).alias(column) for column in ("valuation_id", *MEASURES)),
        *(
            F.sum(column).alias(column)
            for column in ("key_count", "null_records", *sum_columns)
        ),
    )


def get_valid_cells(
    staged_df: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the staged rows that pass all six rules, at most one per batch and business key."""
    return filter_accepted(aggregate_key_stats(staged_df, policy))


def count_from_flags(flagged_df: DataFrame) -> DataFrame:
    """Count total, valid, duplicate and null records per batch from flagged rows."""
    return flagged_df.groupBy("ingestion_date").agg(
        count("*").alias("total_records"),
        count_if("is_valid").alias("valid_records"),
        count_if(~col("is_unique_valid")).alias("duplicate_records"),
        count_if(~col("is_null_valid")).alias("null_records"),
    )


def count_from_key_stats(
    key_stats_df: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the same counts as ``count_from_flags`` from per-key stats, and sum ``sum_columns``."""
    key_count = col("key_count")
    return key_stats_df.groupBy("ingestion_date").agg(
        F.sum(key_count).alias("total_records"),
        count_if("is_valid").alias("valid_records"),
        F.sum(when(key_count > 1, key_count).otherwise(0)).alias("duplicate_records"),
        *(F.sum(column).alias(column) for column in ("null_records", *sum_columns)),
    )


def with_quality_score(
    counts_df: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the invalid record count, the quality score (percent valid) and the pass/fail status.

    The score is rounded half-even to two decimal places; decimal arithmetic keeps ties exact.
    The status is based on the rounded score. An empty batch has a null score and fails.
    """
    total_count = col("total_records")
    valid_count = col("valid_records")
    percent_valid = try_divide(
        (valid_count * 100).cast("decimal(18,0)"), total_count.cast("decimal(16,0)")
    )
    score = bround(percent_valid, 2).cast("double")
    return counts_df.withColumns(
        {
            "invalid_records": total_count - valid_count,
            "quality_score": score,
            "quality_status": when(score >= policy.pass_score, PASSED).otherwise(
                FAILED
            ),
        }
    )


def get_latest_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest quality report for each ingestion date, which supersedes earlier ones."""
    latest_report = max_by(struct(*reports_df.columns), "execution_timestamp").alias(
        "latest"
    )
    dated_df = reports_df.filter(col("ingestion_date").isNotNull())
    return dated_df.groupBy("ingestion_date").agg(latest_report).select("latest.*")


def find_out_of_range_rows(
    staged_df: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return rows whose median fails the range rule, to distinguish unit errors from overly tight bounds.

    ``bound`` is the limit that the median violates, or null if its metric has no configured range.
    """
    median = col("median_multiple")
    violated_bounds = (
        when(col("metric_type") == metric, when(median < low, low).otherwise(high))
        for metric, (low, high) in policy.median_bounds.items()
    )
    return (
        staged_df.filter(median.isNotNull() & ~policy.row_rules()["range"])
        .select(
            *BATCH_KEY, median, coalesce(*violated_bounds).cast("double").alias("bound")
        )
        .withColumn("ratio_to_bound", try_divide(median, "bound"))
    )


def find_duplicate_keys(staged_df: DataFrame) -> DataFrame:
    """Return business keys duplicated within a batch; ``variants`` is 1 if their measures all match."""
    variants_df = staged_df.groupBy(*BATCH_KEY, *MEASURES).agg(
        count("*").alias("copies"),
        F.min("staged_at").alias("first_staged_at"),
        F.max("staged_at").alias("last_staged_at"),
    )
    keys_df = variants_df.groupBy(*BATCH_KEY).agg(
        F.sum("copies").alias("key_count"),
        count("*").alias("variants"),
        F.min("median_multiple").alias("min_median"),
        F.max("median_multiple").alias("max_median"),
        F.min("first_staged_at").alias("first_staged_at"),
        F.max("last_staged_at").alias("last_staged_at"),
    )
    return keys_df.filter(col("key_count") > 1)
