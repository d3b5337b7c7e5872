from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from samecar.llm import sharding
from samecar.llm.kernels import feistel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    to_sorted_tuples,
    add_conflicting_columns,
)


def group_slots_by_shard(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return {shard: sorted(slots) for shard, slots in slots_by_shard.items()}


@given(size=st.integers(1, 700), seed=st.integers(-(2**63), 2**63))
def test_permutation_is_one_to_one_and_invertible(size, seed):
    shuffled = feistel.permute(np.arange(size), size, seed)
    assert sorted(shuffled) == list(range(size))
    assert feistel.permute(shuffled, size, seed, inverse=True).tolist() == list(
        range(size)
    )


def test_permutation_decorrelates_indices_and_handles_large_domains():
    shuffled = feistel.permute(np.arange(50_000), 50_000, seed=1)
    assert abs(np.corrcoef(shuffled, np.arange(50_000))[0, 1]) < 0.02
    assert abs(np.corrcoef(shuffled[1:], shuffled[:-1])[0, 1]) < 0.02
    size, indices = 2**62 + 5, [0, 17, 2**62 + 4]
    assert (
        feistel.permute(
            feistel.permute(indices, size, 3), size, 3, inverse=True
        ).tolist()
        == indices
    )
    with pytest.raises(ValueError):
        feistel.permute([5], 5, 0)


def test_shard_assignment_is_balanced_contiguous_and_invertible(spark):
    rows = sharding.assign_shards(
        documents(spark, [(7 * i, f"text {i}") for i in range(103)]), 4, seed=9
    ).collect()
    assert group_slots_by_shard(rows) == {
        shard: list(range(26 if shard < 3 else 25)) for shard in range(4)
    }
    assert all(
        sharding.row_number_at(row.shard, row.slot, 103, 4, seed=9) == row.row_number
        for row in rows
    )


def test_shuffle_depends_on_seed_but_not_partitioning(spark, settings):
    rows = [(i, f"text {i}") for i in range(80)]
    baseline = to_sorted_tuples(
        sharding.assign_shards(documents(spark, rows, 1), 3).collect()
    )
    settings({"spark.sql.shuffle.partitions": "13"})
    assert (
        to_sorted_tuples(
            sharding.assign_shards(documents(spark, rows[::-1], 5), 3).collect()
        )
        == baseline
    )
    assert (
        to_sorted_tuples(
            sharding.assign_shards(documents(spark, rows), 3, seed=1).collect()
        )
        != baseline
    )


def test_null_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(3, "same")] * 6,
        (None, "no id"),
        (None, None),
        (99, "long " * 200_000),
    ]
    sharded_rows = sharding.assign_shards(documents(spark, rows), 2).collect()
    assert to_sorted_tuples(row[:2] for row in sharded_rows) == to_sorted_tuples(rows)
    assert group_slots_by_shard(sharded_rows) == {0: list(range(8)), 1: list(range(8))}


def test_handles_empty_table_and_conflicting_columns(spark):
    assert sharding.assign_shards(documents(spark, []), 4).collect() == []
    docs_df = add_conflicting_columns(documents(spark, [(1, "a")])).selectExpr(
        "*", "'old' AS Shard"
    )
    sharded_df = sharding.assign_shards(docs_df, 4)
    assert (
        preserves_conflicting_columns(sharded_df)
        and sharded_df.select("shard").first()[0] == 0
    )


def test_written_shards_are_in_slot_order(spark, tmp_path, as_if_large):
    sharded_df = sharding.assign_shards(
        documents(spark, [(i, f"text {i}") for i in range(90)]), 2
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(2):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(part_files) > 1
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(45))
