"""Exact top-k inner product search for a given set of queries against all vectors.

Candidates and queries are hash-partitioned into blocks of bounded size. Each task searches one candidate block for
one query block using no-random-access aggregation (see `kernels.sorted_lists`), and the per-block results are merged.
Scores are integers, so the result does not depend on the partitioning or on the order of summation.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from samecar.llm.kernels.sorted_lists import MATCH_SCHEMA, search_block
from samecar.runtime import task_count

SCALE = 1024
COMPONENTS_PER_BLOCK = 1 << 20


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = SCALE,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return `query_id`, `rank` (one-based), `vec_id` and `score` for up to `k` top candidates per query.

    Both inputs have `vec_id` and `embedding`. Each component x is quantised to floor(`scale` * x). Ties go to the
    smaller id, and a candidate with the query's own id is skipped. Rows with a null id, a null vector or a null
    or non-finite component are dropped. Shorter vectors are zero-padded, and scores that overflow 64 bits are
    clamped to the long range. Duplicate candidates are ranked separately; queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    queries, candidates = _filter_valid_vectors(
        queries, scale
    ).distinct(), _filter_valid_vectors(candidates, scale)
    shape_aggs = F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))
    (query_count, candidate_count), max_dims = zip(
        *(df.select(*shape_aggs).first() for df in (queries, candidates))
    )
    rows_per_block = max(1, block_components // max(1, *max_dims))
    query_blocks = max(1, math.ceil(query_count / rows_per_block))
    candidate_blocks = task_count(
        spark, candidate_count, least=rows_per_block / 16, most=rows_per_block
    )

    def group_by_block_pair(
        df: DataFrame, num_blocks: int, num_replicas: int, cell_expr: str
    ):
        block_expr = f"pmod(xxhash64(vec_id), {num_blocks}) AS own"
        replicated_df = df.selectExpr(
            "*", block_expr, f"explode(sequence(1, {num_replicas})) AS other"
        )
        keyed_df = replicated_df.selectExpr(
            "vec_id", "embedding", f"bigint({cell_expr}) AS cell"
        )
        return keyed_df.repartition(query_blocks * candidate_blocks, "cell").groupBy(
            "cell"
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search_block(query_block, candidate_block, k, scale)

    block_matches = (
        group_by_block_pair(
            queries,
            query_blocks,
            candidate_blocks,
            f"own * {candidate_blocks} + other - 1",
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                candidate_blocks,
                query_blocks,
                f"bigint(other - 1) * {candidate_blocks} + own",
            )
        )
        .applyInArrow(search, from_arrow_schema(MATCH_SCHEMA))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & is_finite
    )
