"""Forecast error metrics, as aggregate expressions that work with any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mean squared error below this is treated as floating-point noise in a perfect forecast.
ZERO_MSE_TOLERANCE = 1e-18


def error_metrics(actual: str, predicted: str) -> list[Column]:
    """Return aggregate expressions for `mae`, `rmse`, `mape` and `r2`.

    `mape` is a percentage over positive actuals only. `r2` requires at least two rows; if the actuals are
    constant, it is 1 for a perfect forecast and 0 otherwise.
    """
    y_true = F.col(actual)
    abs_error = F.abs(y_true - F.col(predicted))
    mse = F.avg(abs_error * abs_error)
    r2 = F.when(
        F.min(y_true) == F.max(y_true), (mse < ZERO_MSE_TOLERANCE).cast("double")
    ).otherwise(1 - F.try_divide(mse, F.var_pop(y_true)))
    return [
        F.avg(abs_error).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        (F.avg(F.when(y_true > 0, abs_error / y_true)) * 100).alias("mape"),
        F.when(F.count(y_true) > 1, r2).alias("r2"),
    ]


def evaluation_metrics(actual: str, predicted: str) -> list[Column]:
    """Return the row count, the predicted and actual totals (to show forecast bias), and the `error_metrics`."""
    totals = [
        F.count("*").alias("num_rows"),
        F.sum(predicted).alias("predicted_kg"),
        F.sum(actual).alias("actual_kg"),
    ]
    return totals + error_metrics(actual, predicted)
