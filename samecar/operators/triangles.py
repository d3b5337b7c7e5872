"""Enumerate triangles: sets of three drivers who were all teammates of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.keys import PAIR_KEYS


def shared_teammates(edges: DataFrame) -> DataFrame:
    """Return one row per edge (with `driver_id` < `rival_id`) and shared teammate, `third_id`.

    `third_delta` is the gap via the third driver and `third_laps` is the smaller lap count of that path's two edges.
    Candidates come from the lower-degree endpoint, which avoids generating all pairs of a hub's teammates.
    """
    degrees = edges.groupBy("driver_id").agg(F.expr("count(*) AS degree"))
    weighted_edges = edges.select(*PAIR_KEYS, "laps", "delta_per_lap")
    first_hop = weighted_edges.toDF("near", "third_id", "laps_1", "gap_1")
    second_hop = weighted_edges.toDF("third_id", "far", "laps_2", "gap_2")
    return (
        edges.filter("driver_id < rival_id")
        .join(degrees, "driver_id")
        .join(
            degrees.selectExpr("driver_id AS rival_id", "degree AS rival_degree"),
            "rival_id",
        )
        .selectExpr(
            "*",
            "if(degree <= rival_degree, driver_id, rival_id) AS near",
            "if(degree <= rival_degree, rival_id, driver_id) AS far",
        )
        .join(first_hop, "near")
        .join(second_hop, ["third_id", "far"])
        .selectExpr(
            *edges.columns,
            "third_id",
            "least(laps_1, laps_2) AS third_laps",
            "if(near = driver_id, gap_1 + gap_2, 0 - (gap_1 + gap_2)) AS third_delta",
        )
    )
