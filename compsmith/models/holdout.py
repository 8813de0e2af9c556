"""Train/test splitting by industry, and model evaluation on the holdout set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, crc32, lit, when

TRAIN = "train"
TEST = "test"


def split_by_name(label_column: str, unlabelled: str) -> Column:
    """Assign an 80/20 ``train``/``test`` split by industry name; null labels get ``unlabelled``.

    The name is hashed, so an industry's labelled rows share a split that is stable as data grows.
    """
    is_test = crc32(col("sub_vertical").cast("binary")) % 5 == 0
    return (
        when(col(label_column).isNull(), unlabelled)
        .when(is_test, TEST)
        .otherwise(TRAIN)
    )


def compare_to_baseline(
    df: DataFrame, metric_name: str, model: Column, baseline: Column
) -> DataFrame:
    """Return one row with the split sizes and the mean model and baseline test scores."""
    is_test = col("split") == TEST
    return df.withColumns({"model_score": model, "baseline_score": baseline}).agg(
        lit(metric_name).alias("measure"),
        count_if(col("split") == TRAIN).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        *(
            avg(when(is_test, col(score_column).cast("double"))).alias(score_column)
            for score_column in ("model_score", "baseline_score")
        ),
    )
