"""Ridge regression on standardised features, fitted from sufficient statistics aggregated in one Spark pass.

The statistics are grouped by month and are additive, so one pass can fit a model for any cut-off month. A fitted
model is a plain column expression, so scoring needs no feature vectors.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.domain import MONTH, PREDICTED, QUANTITY
from rationcast.errors import NoTrainingRowsError
from rationcast.functions.numbers import clip_at_zero
from rationcast.sources import files
from rationcast.sources.workspace import create_small_df

# A feature whose range is this small relative to its mean varies only by floating-point error and counts as constant.
ROUNDOFF_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Sufficient statistics for ridge regression. Arrays list the features in order, followed by the target."""

    rows: int
    sums: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def _band_to_symmetric(band: np.ndarray) -> np.ndarray:
    """Expand `band` into a symmetric matrix. Each band row starts at the diagonal and wraps past the last column."""
    row_indices, offsets = np.indices(band.shape)
    col_indices = (row_indices + offsets) % len(band)
    matrix = np.empty((len(band), len(band)))
    matrix[row_indices, col_indices] = matrix[col_indices, row_indices] = band
    return matrix


def compute_monthly_moments(
    df: DataFrame, features: Sequence[str]
) -> dict[date, Moments]:
    """Compute the moments for each month. The result size depends on months and features, not on the row count."""
    columns = [*features, QUANTITY]
    # Grouping by row of the cross-product matrix keeps the aggregate narrow enough for whole-stage codegen. The matrix
    # is symmetric, so only half of each row is computed.
    values_df = df.select(
        MONTH,
        F.array(*(F.col(f"`{name}`").cast("double") for name in columns)).alias("xs"),
    )
    products_sql = ", ".join(
        f"sum(x * xs[(line + {offset}) % {len(columns)}])"
        for offset in range(len(columns) // 2 + 1)
    )
    matrix_rows = (
        values_df.select("*", F.posexplode("xs").alias("line", "x"))
        .groupBy(MONTH, "line")
        .agg(
            F.count("*"),
            F.sum("x"),
            F.expr(f"array({products_sql})").alias("products"),
            F.min("x"),
            F.max("x"),
        )
        .collect()
    )
    stats_by_month = defaultdict(list)
    for month, _, *stats in sorted(matrix_rows):
        stats_by_month[month].append(stats)
    moments = {}
    for month, month_stats in stats_by_month.items():
        counts, sums, band, mins, maxs = map(np.array, zip(*month_stats))
        moments[month] = Moments(
            int(counts[0]), sums, _band_to_symmetric(band), mins, maxs
        )
    return moments


def linear_forecast(features: Sequence[str], terms: Sequence[str]) -> Column:
    """Build a linear prediction, clipped at 0, from a SQL expression for each term of `RidgeModel.unscaled`."""
    *slopes, intercept = terms
    products = (
        f"{slope} * `{name}`" for slope, name in zip(slopes, features, strict=True)
    )
    return clip_at_zero(F.expr(" + ".join([*products, intercept])))


@dataclass(frozen=True)
class RidgeModel:
    """A fitted ridge model: training means, population standard deviations and weights in kg per standard deviation."""

    features: tuple[str, ...]
    means: list[float]
    deviations: list[float]
    weights: list[float]
    intercept: float

    def unscaled(self) -> list[float]:
        """Return the coefficients for the raw features (kg per unit), followed by the intercept."""
        slopes = [
            weight / std if std else 0.0
            for weight, std in zip(self.weights, self.deviations)
        ]
        return [*slopes, self.intercept - math.sumprod(slopes, self.means)]

    def prediction(self) -> Column:
        """Return the prediction expression, clipped at 0. All features must be present."""
        return linear_forecast(
            self.features, [f"{term!r}D" for term in self.unscaled()]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `predicted_qty_kg` column."""
        return df.withColumn(PREDICTED, self.prediction())

    def importances(self) -> dict[str, float]:
        """Return an empty dict: correlated features share weight, so `coefficients` is not an importance ranking."""
        return {}

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its scaling parameters and weight, plus a row for the intercept."""
        columns = ("feature", "feature_mean", "feature_std", "weight")
        rows = list(zip(self.features, self.means, self.deviations, self.weights))
        rows.append(("intercept", None, None, self.intercept))
        schema = (
            "feature string, feature_mean double, feature_std double, weight double"
        )
        return create_small_df(spark, [dict(zip(columns, row)) for row in rows], schema)

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the parameters; see `save_model`."""
        files.write_json(spark, f"{path}/ridge.json", asdict(self))

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, features: tuple[str, ...]
    ) -> "RidgeModel":
        """Read the parameters; see `load_model`."""
        return cls(
            **files.read_json(spark, f"{path}/ridge.json") | {"features": features}
        )


@dataclass(frozen=True)
class Ridge:
    """Ridge estimator that minimises the sum of squared errors plus `alpha` times the sum of squared weights."""

    alpha: float = 1.0

    def fit(self, df: DataFrame, features: Sequence[str]) -> RidgeModel:
        """Fit a model to predict `total_qty`. Every row must have all features."""
        return self.solve(compute_monthly_moments(df, features).values(), features)

    def solve(
        self, monthly_moments: Collection[Moments], features: Sequence[str]
    ) -> RidgeModel:
        """Fit a model from precomputed monthly moments. Constant features get a weight of 0."""
        if not monthly_moments:
            raise NoTrainingRowsError()
        n_rows = sum(moments.rows for moments in monthly_moments)
        means = sum(moments.sums for moments in monthly_moments) / n_rows
        scatter = sum(
            moments.products for moments in monthly_moments
        ) - n_rows * np.outer(means, means)
        mins = np.min([moments.lowest for moments in monthly_moments], axis=0)
        maxs = np.max([moments.highest for moments in monthly_moments], axis=0)

        has_variance = (
            (maxs - mins > ROUNDOFF_TOLERANCE * np.abs(means))
            & (scatter.diagonal() > 0)
        )[:-1]
        stds = np.sqrt(np.where(has_variance, scatter.diagonal()[:-1], 0.0) / n_rows)
        scale = np.divide(1.0, stds, out=np.zeros_like(stds), where=has_variance)
        gram = scatter[:-1, :-1] * np.outer(scale, scale)
        weights = (
            np.linalg.solve(
                gram + self.alpha * np.eye(len(features)), scatter[:-1, -1] * scale
            )
            + 0.0
        )
        return RidgeModel(
            tuple(features),
            means[:-1].tolist(),
            stds.tolist(),
            weights.tolist(),
            float(means[-1]),
        )
