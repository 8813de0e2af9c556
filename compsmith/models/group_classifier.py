"""Predict an industry's group from the words in its name.

The model is complement naive Bayes (Rennie et al., 2003). It trains in one pass and, unlike
standard naive Bayes, is not biased towards majority classes when there are few examples.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, mode, regexp_extract_all

from compsmith.models.holdout import TRAIN, compare_to_baseline, split_by_name
from compsmith.plans.star import get_current_industries
from compsmith.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_NUM_WORD_FEATURES = 2**16


def predict_groups(cells: DataFrame, dim_industry: DataFrame) -> DataFrame:
    """Return the stored and predicted group for each industry in the cells or current dimension.

    The model is fitted on ``train`` rows only; if there are none, predictions are null.
    """
    industries = materialize(_names(cells, dim_industry))
    words = regexp_extract_all(lower("sub_vertical"), lit(_WORD_PATTERN), 0)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_WORD_FEATURES
    )
    examples = hashing_tf.transform(industries.withColumn("words", words))
    train = examples.filter(col("split") == TRAIN)
    if train.isEmpty():
        return industries.withColumn("predicted_group", lit(None).cast("string"))

    indexer = StringIndexer(inputCol="stored_group", outputCol="label").fit(train)
    model = NaiveBayes(modelType="complement").fit(indexer.transform(train))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_group", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(examples)).select(
        *industries.columns, "predicted_group"
    )


def prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """Compare test accuracy against a baseline that predicts the training set's majority class."""
    stored_group = col("stored_group")
    train = predictions.filter(col("split") == TRAIN)
    majority_group = train.agg(mode(stored_group, deterministic=True)).scalar()
    return compare_to_baseline(
        predictions,
        "accuracy",
        model=col("predicted_group") == stored_group,
        baseline=majority_group == stored_group,
    )


def _names(cells: DataFrame, dim_industry: DataFrame) -> DataFrame:
    return (
        cells.select("sub_vertical")
        .dropna()
        .distinct()
        .join(get_current_industries(dim_industry), "sub_vertical", "full")
        .select("sub_vertical", col("industry_group").alias("stored_group"))
        .withColumn("split", split_by_name("stored_group", unlabelled="new"))
    )
