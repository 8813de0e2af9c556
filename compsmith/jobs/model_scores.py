"""Reporting of model evaluation scores on held-out industries."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from compsmith.jobs.runs import Run
from compsmith.sources.lake import Lake
from compsmith.sources.tables import MODEL_SCORES

_log = logging.getLogger(__name__)


def report_scores(lake: Lake, run: Run, model_name: str, scores_df: DataFrame) -> None:
    """Append a model's test scores to the score table, register the table and log the scores."""
    lake.append(MODEL_SCORES, run.stamp(scores_df).withColumn("model", lit(model_name)))
    lake.register(MODEL_SCORES)
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "Held-out scores: %s", run.rows_in(lake, MODEL_SCORES).first().asDict()
        )
