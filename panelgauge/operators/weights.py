"""PCA-based feature weights, fitted on a whole panel or per group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelgauge.errors import NoScorableDataError
from panelgauge.functions.text import quoted

LOADING_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PrincipalComponents:
    """All principal components by descending variance; row k of `loadings` is component k."""

    eigenvalues: np.ndarray
    loadings: np.ndarray

    @property
    def variance_ratios(self) -> np.ndarray:
        return self.eigenvalues / self.eigenvalues.sum()

    @property
    def raw_weights(self) -> np.ndarray:
        """Sum of each feature's absolute loadings, weighted by explained variance ratio."""
        return self.variance_ratios @ np.abs(self.loadings)

    @property
    def weights(self) -> np.ndarray:
        return self.raw_weights / self.raw_weights.sum()


def compute_principal_components(covariance: np.ndarray) -> PrincipalComponents:
    """Eigendecompose a covariance matrix, making each component's dominant loading positive.

    Constant features are excluded from the decomposition. Each gets its own zero-variance
    component, so its weight is exactly zero.
    """
    non_constant = np.flatnonzero(np.diag(covariance) > 0)
    if not len(non_constant):
        raise NoScorableDataError("no feature varies, so there is nothing to weight")
    block = np.ix_(non_constant, non_constant)
    variances, eigenvectors = np.linalg.eigh(covariance[block])
    eigenvalues = np.zeros(len(covariance))
    loadings = np.eye(len(covariance))
    eigenvalues[non_constant], loadings[block] = variances.clip(min=0), eigenvectors.T

    for component in loadings:
        magnitudes = np.abs(component)
        component *= np.sign(
            component[np.argmax(magnitudes >= magnitudes.max() - LOADING_TIE_TOLERANCE)]
        )
    order = np.argsort(-eigenvalues, kind="stable")
    return PrincipalComponents(eigenvalues[order], loadings[order] + 0.0)


def fit_weights_by_group(
    imputed: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Fit feature weights on an imputed panel, using each group's own ranges and components.

    Spark aggregates each group to one row of moments, so large groups do not cause task skew.
    Groups in which every feature is constant produce no rows.
    """
    cols = [quoted(name) for name in features]
    ranges = ", ".join(f"max({name}) - min({name})" for name in cols)
    covariances = ", ".join(
        f"covar_samp({a}, {b})" for i, a in enumerate(cols) for b in cols[: i + 1]
    )
    moments = imputed.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.expr(f"array({ranges})").alias("ranges"),
        F.expr(f"array({covariances})").alias("covariances"),
    )
    weights = F.pandas_udf(_compute_weights_from_moments, "array<double>")(
        "ranges", "covariances"
    )
    weights_by_feature = F.map_from_arrays(F.lit(list(features)), weights)
    return moments.where(F.array_max("ranges") > 0).select(
        *group_cols,
        "row_count",
        F.explode(weights_by_feature).alias("feature", "weight"),
    )


def _compute_weights_from_moments(
    ranges: pd.Series, covariances: pd.Series
) -> pd.Series:
    def compute_weights(
        group_ranges: np.ndarray, lower_triangle: np.ndarray
    ) -> np.ndarray:
        scale = np.divide(
            1.0, group_ranges, out=np.zeros(len(group_ranges)), where=group_ranges > 0
        )
        rows, columns = np.tril_indices(len(group_ranges))
        covariance = np.zeros((len(group_ranges), len(group_ranges)))
        covariance[rows, columns] = covariance[columns, rows] = lower_triangle
        return compute_principal_components(covariance * np.outer(scale, scale)).weights

    return pd.Series(list(map(compute_weights, ranges, covariances)))
