"""Column profiles of catalog tables and views, used for post-load verification."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField

from compsmith.operators.rows import union_by_name


def profile_objects(
    spark: SparkSession, database: str, object_names: Iterable[str]
) -> DataFrame:
    """Profile each table or view in a single scan, returning one row per column even if it is empty.

    Every column gets a row count and a null count. String columns also get ``distinct_values``, and
    numeric columns get ``absolute_sum``.
    """

    def profile_object(name: str) -> DataFrame:
        qualified_name = f"`{database}`.`{name}`"
        column_exprs = ", ".join(
            map(_column_profile_sql, spark.table(qualified_name).schema)
        )
        stats_query = f"SELECT array({column_exprs}) AS columns FROM {qualified_name}"
        return spark.sql(
            f"SELECT '{name}' AS object_name, inline(columns) FROM ({stats_query})"
        )

    return union_by_name(map(profile_object, object_names))


def _column_profile_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    distinct_expr = (
        f"count(DISTINCT {column})"
        if isinstance(field.dataType, StringType)
        else "NULL"
    )
    abs_sum_expr = (
        f"sum(abs({column} + 0L))"
        if isinstance(field.dataType, NumericType)
        else "NULL"
    )
    return f"""named_struct(
        'column_name', '{field.name}', 'row_count', count(*),
        'null_count', count(*) - count({column}),
        'distinct_values', bigint({distinct_expr}), 'absolute_sum', double({abs_sum_expr})
    )"""
