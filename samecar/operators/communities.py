"""Community detection on the teammate graph by greedy modularity optimisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.operators.components import (
    connected_components,
    contract_links,
    map_to_leaders,
)
from samecar.runtime import materialize


def modularity_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each `driver_id` with `leader`, the representative node of its community.

    At each level, every community merges with the neighbour that gives the largest modularity gain: shared laps
    minus the laps expected by chance given their sizes. Merges run in parallel, so few levels are needed. A level
    is kept only if it increases modularity. A higher `resolution` gives smaller communities.
    """
    links = edges.selectExpr("driver_id AS a", "rival_id AS b", "laps")
    members = (
        edges.select("driver_id")
        .distinct()
        .selectExpr("driver_id", "driver_id AS leader")
    )
    total_laps, modularity = _modularity(links, resolution)
    while total_laps:
        leaders = connected_components(
            _find_best_merges(links, resolution / total_laps)
        )
        contracted = materialize(
            contract_links(links, leaders)
            .groupBy("a", "b")
            .agg(F.expr("sum(laps) AS laps"))
        )
        _, new_modularity = _modularity(contracted, resolution)
        if new_modularity <= modularity:
            break
        links = contracted
        modularity = new_modularity
        members = map_to_leaders(members, "leader", leaders)
    return members


def _find_best_merges(links: DataFrame, null_model_scale: float) -> DataFrame:
    volumes = links.groupBy("a").agg(F.expr("sum(laps) AS a_laps"))
    return (
        links.filter("a != b")
        .join(volumes, "a")
        .join(volumes.toDF("b", "b_laps"), "b")
        .withColumn(
            "gain", F.col("laps") - null_model_scale * F.col("a_laps") * F.col("b_laps")
        )
        .filter("gain > 0")
        .groupBy("a")
        .agg(F.expr("min_by(b, struct(-gain, b)) AS b"))
    )


def _modularity(links: DataFrame, resolution: float) -> tuple[int, float]:
    """Return the total laps in `links` and the modularity, treating each node as a community."""
    total_laps, internal_laps, sum_squares = (
        links.groupBy("a")
        .agg(
            F.expr("CAST(sum(laps) AS decimal(19)) AS laps"),
            F.expr("sum(if(a = b, laps, 0)) AS inside"),
        )
        .selectExpr("bigint(sum(laps))", "sum(inside)", "sum(laps * laps)")
        .first()
    )
    return (
        (
            total_laps,
            internal_laps / total_laps - resolution * int(sum_squares) / total_laps**2,
        )
        if total_laps
        else (0, 0.0)
    )
