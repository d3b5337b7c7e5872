"""Cluster drivers by lap time consistency, which a mean gap does not capture."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.operators.laps import flying_blocks, flying_laps
from samecar.operators.trials import DEFAULT_SEED
from samecar.runtime import materialize_measured
from samecar.sources.tables import load_table

STYLES = 4
FEATURES = {"x": "clean_share", "y": "mean_ratio"}
# Grid cells are evenly spaced in asinh(z). Since |z| <= sqrt(row count), there are fewer than 500 per axis.
CELLS_PER_UNIT = 16
RESTARTS = 30
MOST_STEPS = 100
SETTLED_SHARE = 0.002


def driver_style_clusters(
    spark: SparkSession, root: str, styles: int = STYLES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster drivers into styles, ranging from consistent to highly variable lap times.

    Runs k-means on two standardised features. A single initialisation often converges to a poor local optimum,
    so multiple restarts run on a grid summary of bounded size, and the best result is refined on all drivers.

    Returns one row per driver with `clean_share` (the fraction of their laps within 107% of their fastest lap of
    the race), `mean_ratio` (the mean ratio of those laps to that fastest lap) and the cluster label `style_no`.
    """
    profiles = (
        flying_laps(flying_blocks(load_table(spark, root, "lap_times")))
        .groupBy("driver_id")
        .agg(
            F.expr("avg(int(clean)) AS clean_share"),
            F.expr(
                "round(avg(if(clean, milliseconds / fastest_ms, NULL)), 13) AS mean_ratio"
            ),
        )
    )
    points = _standardise_features(profiles)
    centroids = _refine_centroids(
        points,
        _initialise_centroids(points, styles, np.random.default_rng(seed)),
        styles,
    )
    return points.select(
        *profiles.columns, _nearest_centroid(centroids)["style_no"].alias("style_no")
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Materialize the profiles and add the `FEATURES` as z-scores. A constant feature is set to 0."""
    stat_exprs = {
        axis: f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
        for axis, name in FEATURES.items()
    }
    materialized, stats = materialize_measured(profiles, **stat_exprs)
    return materialized.withColumns(
        {
            axis: (F.col(FEATURES[axis]) - mean) / stddev if stddev else F.lit(0.0)
            for axis, (mean, stddev) in stats.items()
        }
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its `style_no`."""
    candidates = [
        F.struct(
            ((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2).alias("distance"),
            F.lit(label).alias("style_no"),
        )
        for label, (x, y) in enumerate(centroids.tolist())
    ]
    return F.array_min(F.array(*candidates))


def _initialise_centroids(
    points: DataFrame, styles: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ with restarts on the grid cells and return the lowest-cost centroids."""
    grid = points.groupBy(
        *(F.expr(f"floor(asinh({axis}) * {CELLS_PER_UNIT})") for axis in FEATURES)
    )
    summary = sorted(grid.agg(F.avg("x"), F.avg("y"), F.count("*")).collect())
    if not summary:
        return np.zeros((1, 2))
    cells = np.array(summary)[:, 2:4]
    weights = np.array(summary)[:, 4]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (cells[:, 0] - centroids[:, :1]) ** 2 + (
            cells[:, 1] - centroids[:, 1:]
        ) ** 2

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < styles and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=0)
        for _ in range(MOST_STEPS):
            labels = squared_distances(centroids).argmin(axis=0)
            previous = centroids
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(RESTARTS)),
        key=lambda c: weights @ squared_distances(c).min(axis=0),
    )


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, styles: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all drivers until almost none are reassigned. Reseed empty clusters at outliers."""
    previous = None
    for _ in range(MOST_STEPS):
        reassigned = (
            F.lit(True)
            if previous is None
            else _nearest_centroid(previous)["style_no"] != F.col("nearest.style_no")
        )
        clusters = sorted(
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.style_no")
            .agg(
                F.expr("array(avg(x), avg(y)) AS centre"),
                F.expr("count(*) AS drivers"),
                F.count_if(reassigned).alias("moved"),
                F.expr("max(x) - min(x) + max(y) - min(y) AS spread"),
                F.expr("max_by(array(x, y), nearest.distance) AS outlier"),
            )
            .collect()
        )
        new_centroids = [cluster.centre for cluster in clusters]
        if len(clusters) < styles and any(cluster.spread for cluster in clusters):
            new_centroids.append(
                max(clusters, key=lambda cluster: cluster.spread).outlier
            )
        elif sum(cluster.moved for cluster in clusters) <= SETTLED_SHARE * sum(
            cluster.drivers for cluster in clusters
        ):
            return centroids
        previous = centroids
        centroids = np.array(new_centroids)
    raise ArithmeticError(f"The styles did not settle in {MOST_STEPS} steps.")
