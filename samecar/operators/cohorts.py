"""Cohorts: lists of drivers to rank against each other."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.operators.chains import DEFAULT_DEPTH, compare_pairs
from samecar.operators.components import driver_networks
from samecar.operators.pairing import pair_drivers
from samecar.runtime import materialize


def classify_members(edges: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Assign each distinct member a `verdict`: 'rankable', 'not_connected' or 'no_teammates'.

    Members are rankable if they are in the connected component with the most cohort members. Ties are broken
    by the lowest member id. `cohort_size` is the number of rankable members.
    """
    members = (
        cohorts.select("cohort_id", "driver_id")
        .distinct()
        .join(driver_networks(edges), "driver_id", "left")
    )
    largest_components = (
        members.filter("network IS NOT NULL")
        .groupBy("cohort_id", "network")
        .agg(F.expr("count(*) AS members"), F.expr("min(driver_id) AS lowest_id"))
        .groupBy("cohort_id")
        .agg(
            F.expr("min_by(network, struct(-members, lowest_id)) AS ranked_network"),
            F.expr("int(max(members)) AS cohort_size"),
        )
    )
    return members.join(largest_components, "cohort_id", "left").selectExpr(
        "cohort_id",
        "driver_id",
        """CASE WHEN network IS NULL THEN 'no_teammates'
                WHEN network = ranked_network THEN 'rankable'
                ELSE 'not_connected' END AS verdict""",
        "cohort_size",
    )


@dataclass(frozen=True)
class ClassifiedCohorts:
    """Cohorts whose members have been classified by their connectivity in an edge table."""

    edges: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(cls, edges: DataFrame, cohorts: DataFrame) -> ClassifiedCohorts:
        """Classify the members of `cohorts`. `edges` is read many times, so it should be materialized."""
        return cls(edges, materialize(classify_members(edges, cohorts)))

    def rankable(self) -> DataFrame:
        """Return the rankable members as (`cohort_id`, `driver_id`, `cohort_size`)."""
        return self.verdicts.filter("verdict = 'rankable'").drop("verdict")

    def unrankable(self) -> DataFrame:
        """Return the unrankable members as (`cohort_id`, `driver_id`, `verdict`)."""
        return self.verdicts.filter("verdict != 'rankable'").drop("cohort_size")

    def pairs(self, depth: int = DEFAULT_DEPTH) -> DataFrame:
        """Return (`cohort_id`, `from_id`, `to_id`, `depth`) for each ordered pair of a cohort's rankable members."""
        members = self.rankable().withColumnRenamed("cohort_size", "group_size")
        return pair_drivers(members, ["cohort_id"]).selectExpr(
            "cohort_id",
            "driver_id AS from_id",
            "rival_id AS to_id",
            f"{depth} AS depth",
        )

    def comparisons(self) -> DataFrame:
        """Return `delta` and `shortest_hops` for each pair. A pair in several cohorts is searched only once."""
        pairs = self.pairs()
        return pairs.join(
            compare_pairs(self.edges, pairs, group=["cohort_id"]),
            ["from_id", "to_id", "depth"],
        ).select("cohort_id", "from_id", "to_id", "delta", "shortest_hops")
