"""Validate rows against named rules and report the failures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, size, when

from compsmith.functions.predicates import all_of, is_false_or_null


def apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add one flag column per rule, plus ``is_valid``, their AND under three-valued logic."""
    return df.withColumns(dict(rules)).withColumn("is_valid", all_of(map(col, rules)))


def filter_failed_rows(flagged_df: DataFrame, flag: str = "is_valid") -> DataFrame:
    """Return the rows whose ``flag`` column is false or null."""
    return flagged_df.filter(is_false_or_null(col(flag)))


def failed_rules(flags: Mapping[str, str]) -> Column:
    """Return an array of the rules a row does not pass; ``flags`` maps names to flag columns."""
    return array_compact(
        array(
            *(when(is_false_or_null(col(flag)), name) for name, flag in flags.items())
        )
    )


def summarize_rule_results(
    flagged_df: DataFrame, flags: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Count passed, failed and undecided rows per group and rule, plus rows only it rejects."""
    # Aggregate first so that only the few distinct flag combinations are unpivoted.
    flag_counts_df = flagged_df.groupBy(*by, *flags.values()).agg(
        count("*").alias("_rows")
    )
    results_df = flag_counts_df.withColumn(
        "_failures", size(failed_rules(flags))
    ).unpivot(
        [*by, "_rows", "_failures"],
        [col(flag).alias(name) for name, flag in flags.items()],
        "rule_name",
        "_verdict",
    )
    rule_result = col("_verdict")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("_rows")).otherwise(0))

    return results_df.groupBy(*by, "rule_name").agg(
        count_rows_where(rule_result).alias("passed"),
        count_rows_where(~rule_result).alias("failed"),
        count_rows_where(rule_result.isNull()).alias("undecided"),
        count_rows_where(is_false_or_null(rule_result) & (col("_failures") == 1)).alias(
            "sole_cause"
        ),
    )
