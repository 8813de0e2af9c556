"""Estimate EV/EBITDA from EV/Revenue.

The ratio of the two multiples is the profit margin, which depends mostly on the type of business.
In log space this is a linear model with an intercept per industry group.
"""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from compsmith.domain import EBITDA, MEASURES, REVENUE
from compsmith.models.holdout import TRAIN, compare_to_baseline, split_by_name
from compsmith.plans.industry_groups import with_current_group
from compsmith.plans.quality import DEFAULT_POLICY
from compsmith.scratch import materialize

_SEGMENT_KEY = ("sub_vertical", "ev_bracket", "source_year")
_NUM_CATEGORY_FEATURES = 256
_RIDGE_PENALTY = 1e-4


def estimate_ebitda(cells: DataFrame, dim_industry: DataFrame) -> DataFrame:
    """Return one row per EV/Revenue cell with its estimated and, if available, actual EV/EBITDA.

    The model is fitted on ``train`` rows only. Estimates are clipped to the plausible range; with
    no training data they default to the geometric mean of its bounds.
    """
    low, high = DEFAULT_POLICY.median_bounds[EBITDA]
    examples = _with_features(materialize(_build_examples(cells, dim_industry)))
    train = examples.filter(col("split") == TRAIN).withColumn(
        "label", log("actual_ev_ebitda")
    )
    if train.isEmpty():
        predictions = examples.withColumn("prediction", log(lit(low * high)) / 2)
    else:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train)
        predictions = model.transform(examples)
    estimate = least(greatest(exp("prediction"), lit(low)), lit(high))
    return predictions.select(
        *_SEGMENT_KEY,
        col("median_multiple").alias("median_ev_revenue"),
        "actual_ev_ebitda",
        "split",
        estimate.alias("estimated_ev_ebitda"),
    )


def evaluate_estimates(estimates: DataFrame) -> DataFrame:
    """Compare test error against a baseline that predicts the training set's geometric mean."""
    log_actual = log("actual_ev_ebitda")
    train_mean = estimates.filter(col("split") == TRAIN).agg(avg(log_actual)).scalar()
    return compare_to_baseline(
        estimates,
        "mean_absolute_log_error",
        model=F.abs(log("estimated_ev_ebitda") - log_actual),
        baseline=F.abs(train_mean - log_actual),
    )


def _build_examples(cells: DataFrame, dim_industry: DataFrame) -> DataFrame:
    metric = col("metric_type")
    ebitda = F.max(when(metric == EBITDA, col("median_multiple")))
    return (
        with_current_group(cells, dim_industry, "left")
        .withColumn("actual_ev_ebitda", ebitda.over(Window.partitionBy(*_SEGMENT_KEY)))
        .filter(metric == REVENUE)
        .select(*_SEGMENT_KEY, *MEASURES, "industry_group", "actual_ev_ebitda")
        .withColumn("split", split_by_name("actual_ev_ebitda", unlabelled="missing"))
    )


def _with_features(examples: DataFrame) -> DataFrame:
    log_columns = {f"log_{name}": zeroifnull(log(name)) for name in MEASURES}
    hasher = FeatureHasher(
        inputCols=["industry_group", "ev_bracket"],
        outputCol="categories",
        numFeatures=_NUM_CATEGORY_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*log_columns, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(examples.withColumns(log_columns)))
