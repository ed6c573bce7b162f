"""Regression metrics as aggregate expressions, so multiple metrics can be computed in a single pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt

from claimscope.functions.columns import ColumnOrName, as_column


def squared_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    error = as_column(prediction) - as_column(label)
    return error * error


def absolute_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    return F.abs(as_column(prediction) - as_column(label))


def rmse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the root mean squared error, the model selection metric. It weights shock losses heavily."""
    return sqrt(avg(squared_error(label, prediction)))


def mae(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the mean absolute error, in dollars."""
    return avg(absolute_error(label, prediction))
