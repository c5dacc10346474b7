"""Standardization and principal component analysis (PCA) of numeric columns.

Spark aggregates the moments and applies the fitted transforms as plain column arithmetic. Only the covariance
matrix, whose size depends solely on the number of columns, is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.distributions import aggregate_per_column

# Variance ratios and differences between loadings below this tolerance are treated as rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Scaling:
    """Standard scaler holding each column's mean and sample standard deviation (0 for constant columns)."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        stddev_template = "IF(min({0}) < max({0}), stddev_samp({0}), 0)"
        stats = aggregate_per_column(
            df, columns, mean="avg({0})", deviation=stddev_template
        ).collect()
        return cls({row.feature: (row.mean, row.deviation) for row in stats})

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each column with its z-score. Nulls and columns that were constant during fitting map to 0."""
        return df.withColumns(
            {
                name: F.expr(
                    f"zeroifnull(({name} - {mean!r}D) / {stddev!r}D)"
                    if stddev
                    else "0D"
                )
                for name, (mean, stddev) in self.moments.items()
            }
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA model. Rows of ``axes`` are the covariance matrix's unit eigenvectors, by descending ``variances``."""

    columns: tuple[str, ...]
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, centred_df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
        """Fit PCA on zero-mean columns with no nulls. Each axis's largest-magnitude loading is made positive."""
        lower_indices = np.tril_indices(len(columns))
        product_exprs = [
            f"zeroifnull(sum({columns[i]} * {columns[j]}))"
            for i, j in zip(*lower_indices)
        ]
        row_count, *sums = centred_df.selectExpr("count(*)", *product_exprs).first()
        covariance = np.zeros((len(columns), len(columns)))
        covariance[lower_indices] = np.array(sums) / max(row_count - 1, 1)

        variances, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
        axes = eigenvectors.T[::-1]
        max_loading_indices = np.argmax(
            abs(axes) > abs(axes).max(axis=1, keepdims=True) - _EPSILON, axis=1
        )
        signs = np.sign(axes[np.arange(len(axes)), max_loading_indices])
        return cls(
            tuple(columns),
            np.maximum(variances[::-1], 0.0),
            axes * signs[:, np.newaxis],
        )

    def explained_variance(self) -> list[float]:
        """Return each component's explained variance ratio, or an empty list if the total variance is 0."""
        total = self.variances.sum()
        return (
            [
                ratio if ratio >= _EPSILON else 0.0
                for ratio in (self.variances / total).tolist()
            ]
            if total
            else []
        )

    def project(self, centred_df: DataFrame) -> DataFrame:
        """Replace the input columns with their projections ``pc1``, ``pc2`` and so on."""
        components = {
            f"pc{index}": F.expr(
                " + ".join(
                    f"{weight!r}D * {name}" for weight, name in zip(axis, self.columns)
                )
            )
            for index, axis in enumerate(self.axes.tolist(), start=1)
        }
        return centred_df.withColumns(components).drop(*self.columns)
