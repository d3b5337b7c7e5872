"""Single-hop path expansion over the teammate edge table, shared by all graph searches.

Each row aggregates `chains` distinct paths that end at `node` after `hops` hops and whose minimum edge weight is
`bottleneck` laps; `total` is the sum of their deltas. Aggregating paths keeps a search polynomial even though
the path count can double with every hop. That growth is also why `chains` is a double.

A row may also track one of two arrays. `trail` lists the preceding nodes, which prevents the row from being
merged. `steps` is the set of edges traversed by any of the row's paths, identified by their `HopTable` IDs; the
bitwise complement of an ID denotes the reversed edge. Paths with `steps` are weighted later from those edges, so
they accumulate no bottleneck or delta during traversal, and all that reach a node on the same hop share one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.runtime import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    materialize_bucketed,
    materialize_measured,
    new_temp_path,
    task_count,
)

LEAST_EDGES_PER_BUCKET = 10_000
MOST_EDGES_PER_BUCKET = 1_000_000
# When a search outgrows its buckets, over-allocate by this factor; shrink only once most capacity is unused.
ROOM_TO_GROW = 2
MOST_SPARE_ROOM = 8

_CHAIN_COLUMNS = ("hops", "bottleneck", "chains", "total", "trail", "steps")
# SQL expressions that update a row's columns after it traverses the joined edge.
AFTER_HOP = {
    "node": "next_node",
    "hops": "hops + 1",
    "bottleneck": "least(bottleneck, laps)",
    "total": "total + chains * delta_per_lap",
    "trail": "array_append(trail, node)",
    "steps": "array_append(steps, step)",
}


def empty_chain(tracking_col: str | None = None) -> list[str]:
    """Return SQL expressions that initialize a zero-hop path."""
    tracking_exprs = (
        [f"CAST(array() AS array<bigint>) AS {tracking_col}"] if tracking_col else []
    )
    return [
        "0 AS hops",
        "bigint(NULL) AS bottleneck",
        "1d AS chains",
        "0d AS total",
        *tracking_exprs,
    ]


def merge_equivalent_chains(df: DataFrame) -> DataFrame:
    """Merge rows that differ only in `chains`, `total` and `steps`."""
    aggs = {
        "chains": "sum(chains)",
        "total": "sum(total)",
        "steps": "array_distinct(flatten(collect_list(steps)))",
    }
    grouped = df.groupBy(*(name for name in df.columns if name not in aggs))
    return grouped.agg(
        *(
            F.expr(f"{sql} AS {name}")
            for name, sql in aggs.items()
            if name in df.columns
        )
    )


def keep_first_visits(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the shortest paths to each node and merge equal bottlenecks. `keys` identify the search and node."""
    if "steps" in df.columns:
        # Aggregate first: a window would copy the merged set into every contributing row.
        df = merge_equivalent_chains(df)
    order_by = (
        "hops, bottleneck, trail" if "trail" in df.columns else "hops, bottleneck"
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    return df.selectExpr(
        "* EXCEPT (chains, total)",
        f"sum(chains) OVER ({window_spec} RANGE CURRENT ROW) AS chains",
        f"sum(total) OVER ({window_spec} RANGE CURRENT ROW) AS total",
        f"hops = min(hops) OVER ({window_spec}) AS in_time",
        f"row_number() OVER ({window_spec}) = rank() OVER ({window_spec}) AS first_of_its_kind",
    ).filter("in_time AND first_of_its_kind")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread: bool, **aggs: str
) -> DataFrame:
    """Add the named SQL aggregates, grouped by `keys`. If `spread`, avoid shuffling a whole group to one task."""
    key_list = ", ".join(keys)
    if not spread:
        window_exprs = (
            f"{sql} OVER (PARTITION BY {key_list}) AS {name}"
            for name, sql in aggs.items()
        )
        return df.selectExpr("*", *window_exprs)
    # Wrap the join keys in a struct to make the join null-safe.
    keyed = materialize(df.selectExpr("*", f"struct({key_list}) AS group_key"))
    totals = keyed.groupBy("group_key").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )
    return keyed.join(totals, "group_key").drop("group_key")


def half_chain_struct(df: DataFrame) -> str:
    """Return a SQL expression that packs the path columns of `df` into a struct."""
    return f"struct({', '.join(name for name in _CHAIN_COLUMNS if name in df.columns)})"


def join_half_chains(met: DataFrame) -> DataFrame:
    """Combine each backward path from a target with the forward path (`half`) that ends at the same node.

    `met` must also contain `search` and the `shortest_hops` between its origin and target.
    """
    tracking_exprs = {
        "trail": "concat(slice(array_append(half.trail, node), 2, half.hops), reverse(trail)) AS path",
        "steps": "concat(half.steps, transform(steps, step -> ~step)) AS steps",
    }
    return met.selectExpr(
        "search",
        "half.hops + hops AS hops",
        "int(half.hops + hops - shortest_hops) AS extra_hops",
        "least(half.bottleneck, bottleneck) AS bottleneck",
        "half.chains * chains AS chains",
        "half.total * chains - total * half.chains AS total",
        *(sql for name, sql in tracking_exprs.items() if name in met.columns),
    )


class HopTable:
    """Edge table materialized once for `hop` joins. `by` lists the columns that identify independent graphs."""

    def __init__(self, edges: DataFrame, by: Sequence[str] = ()):
        self.by = list(by)
        degrees = edges.groupBy(*by, "rival_id").agg(F.expr("count(*) AS next_degree"))
        out_edges = edges.join(degrees, [*by, "rival_id"]).selectExpr(
            *by,
            "driver_id AS node",
            "rival_id AS next_node",
            "next_degree",
            "laps",
            "delta_per_lap",
        )
        # A sentinel row per driver (null `next_node`) preserves the input rows, so a hop scans its input only once.
        sentinels = degrees.withColumnRenamed("rival_id", "node")
        self._table, metrics = materialize_measured(
            out_edges.unionByName(sentinels, allowMissingColumns=True).selectExpr(
                "*", "monotonically_increasing_id() AS step"
            ),
            row_count="count(*)",
            most_teammates="coalesce(max(next_degree), 0)",
        )
        self.size = metrics["row_count"]
        self.most_teammates = metrics["most_teammates"]
        self._hops = broadcast_if_small(
            self._table.selectExpr("*", "true AS moving"), self.size
        )
        self.is_broadcast = fits_broadcast(self.size)
        self._hub_degree = hub_degree(self.size)
        self.has_hubs = self.most_teammates > self._hub_degree
        # Allocate the path now: the buckets are written lazily but must live as long as the table.
        self._path = new_temp_path(edges.sparkSession)

    def teammates(self) -> DataFrame:
        """Return (`node`, `next_node`) for every edge."""
        return self._table.filter("next_node IS NOT NULL").select(
            *self.by, "node", "next_node"
        )

    def steps(self) -> DataFrame:
        """Map each forward and reverse `step` ID to its edge (`node`, `next_node`, `laps`, `delta_per_lap`)."""
        stack_expr = "stack(2, step, node, next_node, delta_per_lap, ~step, next_node, node, 0 - delta_per_lap)"
        edges = self._table.filter("next_node IS NOT NULL")
        return edges.selectExpr(
            f"{stack_expr} AS (step, node, next_node, delta_per_lap)", "laps"
        )

    def with_hub_degree(self, df: DataFrame, driver_col: str) -> DataFrame:
        """Add `<driver_col>_hub_degree`: the driver's degree if too high to expand per search, otherwise null."""
        if not self.has_hubs:
            return df.selectExpr("*", f"bigint(NULL) AS {driver_col}_hub_degree")
        hubs = self._table.filter(
            f"next_node IS NULL AND next_degree > {self._hub_degree}"
        )
        degrees = hubs.selectExpr(
            *self.by, f"node AS {driver_col}", f"next_degree AS {driver_col}_hub_degree"
        )
        return df.join(degrees, [*self.by, driver_col], "left")

    def edges_to_hubs(self) -> DataFrame:
        """Return (`node`, `hub`, `laps`, `delta_per_lap`, `step`) for every edge that ends at a hub."""
        edges = self._table.filter(
            f"next_node IS NOT NULL AND next_degree > {self._hub_degree}"
        )
        return edges.selectExpr(
            *self.by, "node", "next_node AS hub", "laps", "delta_per_lap", "step"
        )

    def hop(self, df: DataFrame, **extra_exprs: str) -> DataFrame:
        """Return all input rows, plus one row per neighbor of `node` for each row flagged as `moving`.

        `extra_exprs` maps other columns to their SQL expressions for the new rows, which may reference
        `next_node` and `next_degree`. The `moving` column is dropped.
        """
        return _join_next_hop(df, self._hops, self.by, extra_exprs)

    def hop_stored(self, df: DataFrame, **extra_exprs: str) -> DataFrame:
        """Apply `hop` to a materialized `df`. Only `moving` rows are shuffled, never the edges."""
        if self.is_broadcast:
            return self.hop(df, **extra_exprs)
        existing = df.drop("moving")
        updates = _post_hop_expressions(df, extra_exprs)
        edges = self._by_node.filter("next_node IS NOT NULL")
        joined = df.filter("moving").join(
            edges.hint("shuffle_hash"), [*self.by, "node"]
        )
        return existing.union(
            joined.selectExpr(
                *(f"{updates.get(name, name)} AS {name}" for name in existing.columns)
            )
        )

    def buckets_for(self, num_tasks: int, current_buckets: int, spread: bool) -> int:
        """Return the bucket count for the search state after a step of `num_tasks` tasks, given `current_buckets`.

        Returns 0 if the edges are broadcast, or if the step shuffles by node because of hubs or `spread`.
        """
        if self.is_broadcast or self.has_hubs or spread:
            return 0
        if 0 < current_buckets < num_tasks:
            return ROOM_TO_GROW * num_tasks
        return (
            current_buckets
            if num_tasks <= current_buckets <= MOST_SPARE_ROOM * num_tasks
            else num_tasks
        )

    def hop_in_place(
        self,
        df: DataFrame,
        bucket_col: str,
        current_buckets: int,
        buckets: int,
        **extra_exprs: str,
    ) -> DataFrame:
        """Apply `hop` to a `df` bucketed by `bucket_col`, returning `buckets` partitions on the same column.

        Edges are fetched once per bucket key and node, however many paths end there, and are co-partitioned with `df`
        before the join fans out. Under `joins_within_buckets`, `df` is shuffled only if `current_buckets != buckets`.
        """
        if current_buckets != buckets:
            # Spark repartitions two freshly shuffled inputs by all join keys if they have fewer partitions than the
            # session setting. That would scatter a bucket key's rows, forcing each later window to shuffle them again.
            df = materialize_bucketed(
                df.repartition(buckets, bucket_col), [bucket_col], buckets
            )
        frontier = df.filter("moving").select(bucket_col, *self.by, "node").distinct()
        edges = frontier.join(
            self._by_node.hint("shuffle_hash"), [*self.by, "node"]
        ).repartition(buckets, bucket_col)
        hops = (
            edges.selectExpr("*", "true AS moving").drop(*self.by).hint("shuffle_hash")
        )
        return _join_next_hop(df, hops, [bucket_col], extra_exprs)

    @cached_property
    def _by_node(self) -> DataFrame:
        buckets = task_count(
            self._table.sparkSession,
            self.size,
            LEAST_EDGES_PER_BUCKET,
            MOST_EDGES_PER_BUCKET,
        )
        edges = self._table.repartition(buckets, *self.by, "node")
        return materialize_bucketed(edges, [*self.by, "node"], buckets, self._path)


def _post_hop_expressions(df: DataFrame, extra_exprs: dict[str, str]) -> dict[str, str]:
    skipped_cols = ("bottleneck", "total") if "steps" in df.columns else ()
    return {
        name: sql for name, sql in AFTER_HOP.items() if name not in skipped_cols
    } | extra_exprs


def _join_next_hop(
    df: DataFrame, hops: DataFrame, keys: Sequence[str], extra_exprs: dict[str, str]
) -> DataFrame:
    updates = _post_hop_expressions(df, extra_exprs)
    select_exprs = [
        (
            f"if(next_node IS NULL, {name}, {updates[name]}) AS {name}"
            if name in updates
            else name
        )
        for name in df.columns
        if name != "moving"
    ]
    return df.join(hops, [*keys, "node", "moving"], "left").selectExpr(*select_exprs)


def hub_degree(edge_count: int) -> int:
    """Return the hub degree threshold, sqrt(`edge_count`). Above it, neighbor lookups are cheaper than enumeration."""
    return math.isqrt(edge_count)
