"""Generate driver pairs within a team or cohort for pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRIVERS_PER_TILE = 128
MOST_TILES = 4096


def with_group_size(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `group_size`, the number of rows that share `keys`."""
    return members.join(
        members.groupBy(*keys).agg(F.expr("count(*) AS group_size")), list(keys)
    )


def pair_drivers(
    members: DataFrame, keys: Sequence[str], rival_columns: Sequence[str] = ()
) -> DataFrame:
    """Pair each member with every other driver in its group, identified by `rival_id`.

    `members` must have one row per group and `driver_id`, and a `group_size`, which can be an upper bound.
    Each of `rival_columns` is added as `rival_<name>`.

    To avoid skew, a large group is salted into buckets (*tiles*) and each pair of tiles gets its own window
    partition, so the work is spread across tasks and none holds the whole group. A typical team fits in one tile.
    Unlike a self-join, this reads and shuffles `members` only once.
    """
    num_tiles = f"least(ceil(group_size / {DRIVERS_PER_TILE}), {MOST_TILES})"
    partition_cols = ", ".join(
        [*keys, "least(tile, other_tile)", "greatest(tile, other_tile)"]
    )
    rival_fields = ", ".join(
        [
            "driver_id AS rival_id",
            *(f"{name} AS rival_{name}" for name in ("tile", *rival_columns)),
        ]
    )
    return (
        members.selectExpr(
            "* EXCEPT (group_size)",
            f"pmod(xxhash64(driver_id), {num_tiles}) AS tile",
            f"explode(sequence(0, {num_tiles} - 1)) AS other_tile",
        )
        .selectExpr(
            "*",
            f"collect_list(struct({rival_fields})) OVER (PARTITION BY {partition_cols}) AS rivals",
        )
        .selectExpr("* EXCEPT (rivals)", "inline(rivals)")
        .filter("rival_tile = other_tile AND rival_id != driver_id")
        .drop("tile", "other_tile", "rival_tile")
    )


def with_reversed_pairs(pairs: DataFrame, negated_columns: Sequence[str]) -> DataFrame:
    """Add the reverse of every (`driver_id`, `rival_id`) row, flipping the sign of its `negated_columns`."""
    reversed_exprs = {
        "driver_id": "rival_id",
        "rival_id": "driver_id",
        **{name: f"0 - {name}" for name in negated_columns},
    }
    return pairs.selectExpr("*", "explode(array(false, true)) AS mirror").selectExpr(
        *(
            (
                f"if(mirror, {reversed_exprs[name]}, {name}) AS {name}"
                if name in reversed_exprs
                else name
            )
            for name in pairs.columns
        )
    )
