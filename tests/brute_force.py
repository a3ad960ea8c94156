"""Reference implementations in pandas and NumPy, for tables that fit in memory."""

import numpy as np
import pandas as pd


def fill_missing(
    panel_df: pd.DataFrame, entity_col: str, features: list[str]
) -> pd.DataFrame:
    valid_df = panel_df[panel_df[features].notna().any(axis=1)].copy()
    entity_imputed_df = valid_df[features].fillna(
        valid_df.groupby(entity_col)[features].transform("median")
    )
    valid_df[features] = entity_imputed_df.fillna(
        entity_imputed_df.dropna(axis=1, how="all").median()
    )
    return valid_df


def min_max_scale(values: np.ndarray) -> np.ndarray:
    ranges = np.ptp(values, axis=0)
    return (values - values.min(axis=0)) / np.where(ranges > 0, ranges, 1)


def weights(values: np.ndarray) -> np.ndarray:
    """Compute PCA weights by SVD of the data; the library decomposes the covariance instead."""
    scaled = min_max_scale(values)
    _, singular_values, components = np.linalg.svd(
        scaled - scaled.mean(axis=0), full_matrices=False
    )
    raw_weights = singular_values**2 @ np.abs(components)
    return raw_weights / raw_weights.sum()


def compute_scores(
    panel_df: pd.DataFrame, entity_col: str, features: list[str]
) -> pd.DataFrame:
    imputed_df = fill_missing(panel_df, entity_col, features)
    values = imputed_df[features].dropna(axis=1).to_numpy()
    return imputed_df.assign(
        score=np.round(min_max_scale(values) @ weights(values) * 100, 2)
    )


def movers(scores_df: pd.DataFrame) -> list[tuple]:
    """Return the expected rows of the movers table for the given country scores."""
    named_df = scores_df.dropna(subset="country_name")
    first_year_df, last_year_df = (
        named_df[named_df.year == year]
        for year in (named_df.year.min(), named_df.year.max())
    )
    rows = [
        (row.country_code, row.country_name_x, row.score_x, row.score_y)
        for row in first_year_df.merge(last_year_df, on="country_code").itertuples()
    ]
    score_changes = [(*row, round(row[3] - row[2], 2)) for row in rows]
    score_changes.sort(key=lambda row: (-row[4], row[0]))
    return [(rank, *row) for rank, row in enumerate(score_changes[:10], start=1)]


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)


def percentile_kmeans(
    points: np.ndarray, num_clusters: int, limit: int = 100
) -> np.ndarray:
    centroids = np.quantile(
        points, (np.arange(num_clusters) + 0.5) / num_clusters, axis=0
    )
    labels = None
    for _ in range(limit):
        previous_labels = labels
        labels = assign_clusters(points, centroids)
        if np.array_equal(labels, previous_labels):
            break
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return labels


def group_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each point's assigned cluster."""
    return pd.DataFrame(points).groupby(labels).transform("mean").to_numpy()


def cost(points: np.ndarray, labels: np.ndarray) -> float:
    return float(((points - group_means(points, labels)) ** 2).sum())


def baseline_cost(points: np.ndarray, num_clusters: int) -> float:
    return cost(points, percentile_kmeans(points, num_clusters))
