"""Evaluation metrics as aggregate expressions, usable per group or globally."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when

from curbline.sources.tables import write_table

log = logging.getLogger(__name__)


def write_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Write a model's single row of metrics to ``output_dir/metrics`` and log it."""
    written_df = write_table(metrics, f"{output_dir}/metrics")
    if log.isEnabledFor(logging.INFO):
        log.info("Metrics in %s: %s.", output_dir, written_df.first().asDict())


def rmse(target: str, prediction: str = "prediction") -> Column:
    """Return the root mean squared error over rows with a prediction, or null if there are none."""
    return sqrt(_mean_squared_error(target, prediction))


def r_squared(target: str, prediction: str = "prediction") -> Column:
    """Return the fraction of target variance explained, or null if the target is constant."""
    variance = var_pop(when(col(prediction).isNotNull(), col(target)))
    return 1 - try_divide(_mean_squared_error(target, prediction), variance)


def log_loss(outcome: str, probability: str) -> Column:
    """Return the mean negative log of the probability predicted for the observed outcome."""
    positive_prob = col(probability)
    return -avg(F.log(when(col(outcome), positive_prob).otherwise(1 - positive_prob)))


def _mean_squared_error(target: str, prediction: str) -> Column:
    error = col(target) - col(prediction)
    return avg(error * error)
