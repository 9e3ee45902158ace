"""Unsupervised spectral classification using k-means."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from cropweave.functions.common import aliased, double
from cropweave.functions.sampling import SEED
from cropweave.operators.materialize import checkpoint_frame

# Stop once moving the centres to their cluster means would reduce the SSE by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005
_CELLS_PER_COLUMN = 12
_SEEDING_TASKS = 4

Centre = tuple[float, ...]


class Cluster(NamedTuple):
    """A centre with the count, sum of squared errors (SSE) and mean of its assigned rows."""

    centre: Centre
    n_rows: int
    sse: float
    mean: Centre


def k_means(df: DataFrame, columns: Sequence[str], k: int) -> list[Cluster]:
    """Group all rows into k clusters, returned in ascending order of centre.

    Runs Lloyd iterations on the full dataset until the SSE converges and no cluster is empty. The
    initial centres are good enough that one or two iterations usually suffice. Returns fewer than k
    clusters only if there are fewer than k distinct rows.
    """
    centres = _initial_centres(df, columns, k)
    if not centres:
        return []
    while True:
        clusters = _assign_clusters(df, columns, sorted(centres))
        total_sse = sum(cluster.sse for cluster in clusters)
        if len(clusters) < k and total_sse > 0:
            centres = {cluster.centre for cluster in clusters}
            centres.add(_find_farthest_point(df, columns, sorted(centres)))
        elif sum(map(_sse_reduction, clusters)) > CONVERGENCE_TOLERANCE * total_sse:
            centres = {cluster.mean for cluster in clusters}
        else:
            return clusters


def _initial_centres(df: DataFrame, columns: Sequence[str], k: int) -> set[Centre]:
    """Find initial centres by running weighted k-means on the cell means of a coarse grid."""
    ranges = df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in columns)
    ).first()
    if None in ranges[0]:
        return set()
    buckets = [
        expr(
            f"width_bucket({name}, {double(low)}, {double(high + 1)}, {_CELLS_PER_COLUMN})"
        )
        for name, (low, high) in zip(columns, ranges, strict=True)
    ]
    cells_df = df.groupBy(*buckets).agg(
        expr("count(*) AS n"), expr(f"{_mean_vector_sql(columns)} AS mean")
    )
    # Fixed partitioning and sort order make the centres reproducible on any Spark cluster.
    sorted_df = cells_df.repartition(_SEEDING_TASKS, "mean").sortWithinPartitions(
        "mean"
    )
    features_df = checkpoint_frame(sorted_df).select(
        "n", array_to_vector("mean").alias("features")
    )
    # The default solver fails if it finds fewer than k centres.
    model = KMeans(k=k, seed=SEED, solver="row", weightCol="n").fit(features_df)
    return {tuple(centre.tolist()) for centre in model.clusterCenters()}


def _mean_vector_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(f'sum({name}) / count(*)' for name in columns)})"


def _sse_reduction(cluster: Cluster) -> float:
    return cluster.n_rows * float(
        np.square(np.subtract(cluster.mean, cluster.centre)).sum()
    )


def _with_nearest_centre(
    df: DataFrame, columns: Sequence[str], centres: list[Centre]
) -> DataFrame:
    def squared_distance_sql(centre: Centre) -> str:
        diffs = [f"({name} - {double(value)})" for name, value in zip(columns, centre)]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = {
        f"to_{i}": squared_distance_sql(centre) for i, centre in enumerate(centres)
    }
    cases = " ".join(f"WHEN {name} THEN {i}" for i, name in enumerate(distances))
    return (
        df.selectExpr(*columns, *aliased(distances))
        .selectExpr(
            "*", f"least(double('Infinity'), {', '.join(distances)}) AS distance"
        )
        .selectExpr(*columns, "distance", f"CASE distance {cases} END AS nearest")
    )


def _assign_clusters(
    df: DataFrame, columns: Sequence[str], centres: list[Centre]
) -> list[Cluster]:
    stats_df = (
        _with_nearest_centre(df, columns, centres)
        .groupBy("nearest")
        .agg(count("*"), F.sum("distance"), expr(_mean_vector_sql(columns)))
    )
    return [
        Cluster(centres[nearest], n_rows, sse, tuple(mean))
        for nearest, n_rows, sse, mean in sorted(stats_df.collect())
    ]


def _find_farthest_point(
    df: DataFrame, columns: Sequence[str], centres: list[Centre]
) -> Centre:
    farthest_df = _with_nearest_centre(df, columns, centres).agg(
        F.max(struct("distance", *columns))
    )
    return tuple(map(float, farthest_df.collect()[0][0][1:]))
