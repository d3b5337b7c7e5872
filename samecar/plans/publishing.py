"""Jobs that publish laps and rankings after applying steward corrections and audit results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import LAP_KEYS, COHORT_MEMBER_KEYS, DRIVER_RACE_KEYS
from samecar.operators.cohorts import ClassifiedCohorts
from samecar.operators.corrections import rulings
from samecar.operators.laps import deduplicate_laps
from samecar.operators.lookup import resolve_refs
from samecar.operators.trials import (
    DEFAULT_SEED,
    DEFAULT_TRIALS,
    lineups,
    mean_positions,
)
from samecar.plans import audits, inputs
from samecar.plans.rankings import report_unranked
from samecar.runtime import materialize, materialize_counted, task_count
from samecar.sources import files
from samecar.sources.commits import KeyedTable
from samecar.sources.edges import load_edges
from samecar.sources.ranking_files import export_ranking
from samecar.sources.stores import LapStoreEdges
from samecar.sources.tables import load_tables, save_table

TRUSTED_LAPS = "trusted_laps"
QUARANTINED_LAPS = "quarantined_laps"
STANDING_RANKINGS = "standing_rankings"
CURRENT_RANKINGS = "current_rankings"
# Size tasks by row count: Spark would use shuffle bytes, but laps take far more memory in a hash table.
LEAST_LAPS_PER_TASK = 50_000
MOST_LAPS_PER_TASK = 500_000


def publish_trusted_laps(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Resolve each lap's duration from the highest-priority available source and quarantine the remaining laps.

    A lap is 'voided' if the stewards voided it, and 'unexpected' if it is outside the lap range declared in the
    results. Otherwise it is, in priority order, 'corrected' by the stewards, 'timed', restored 'from_text' (clock
    text audit) or 'from_total' (result time audit), or 'lost'. No values are imputed and no outliers are removed.

    Overwrites two tables under `out`: `trusted_laps`, which `build_teammate_deltas` accepts as its `lap_table`, and
    `quarantined_laps`. Returns their union: one row per lap, with `verdict` and, if trusted, `milliseconds`.
    """
    lap_times, corrections, results = load_tables(
        spark, root, "lap_times", "lap_corrections", "results"
    )
    restored_from_text = audits.clock_text_audit(spark, root).filter(
        "problem = 'restorable'"
    )
    restored_from_total = audits.result_time_audit(spark, root).filter(
        "problem = 'restorable'"
    )
    source_dfs = [
        deduplicate_laps(lap_times).selectExpr(*LAP_KEYS, "milliseconds AS timed"),
        rulings(corrections).selectExpr(
            *LAP_KEYS, "voided", "milliseconds AS corrected"
        ),
        restored_from_text.selectExpr(*LAP_KEYS, "text_ms AS from_text"),
        restored_from_total.selectExpr(
            *DRIVER_RACE_KEYS,
            "restorable_lap AS lap",
            "result_id",
            "unexplained_ms AS from_total",
        ),
    ]
    source_priority = ("corrected", "timed", "from_text", "from_total")
    verdict_sql = f"""CASE WHEN voided THEN 'voided'
                       WHEN lap < 1 OR entries IS NULL OR lap > declared_laps THEN 'unexpected'
                       {" ".join(f"WHEN {source} > 0 THEN '{source}'" for source in source_priority)}
                       ELSE 'lost' END AS verdict"""
    duration_cases_sql = " ".join(
        f"WHEN '{source}' THEN {source}" for source in source_priority
    )
    num_partitions = task_count(
        spark,
        lap_times.count() + corrections.count(),
        LEAST_LAPS_PER_TASK,
        MOST_LAPS_PER_TASK,
    )
    grouped_results = results.repartition(num_partitions, *DRIVER_RACE_KEYS).groupBy(
        *DRIVER_RACE_KEYS
    )
    declared_laps = grouped_results.agg(
        F.expr("count(*) AS entries"), F.expr("max(laps) AS declared_laps")
    )
    classified_laps = materialize(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
        )
        .repartition(num_partitions, *DRIVER_RACE_KEYS)
        .groupBy(*LAP_KEYS)
        .agg(
            *(
                F.max(col_name).alias(col_name)
                for col_name in ("voided", "corrected", "timed", "from_text")
            ),
            F.expr("min_by(from_total, result_id) AS from_total"),
        )
        .join(declared_laps, DRIVER_RACE_KEYS, "left")
        .selectExpr(
            *LAP_KEYS,
            verdict_sql,
            f"CASE verdict {duration_cases_sql} END AS milliseconds",
        )
    )
    out = inputs.resolve_output_root(spark, out)
    trusted_laps = save_table(
        classified_laps.filter("milliseconds IS NOT NULL"), out, TRUSTED_LAPS
    )
    return trusted_laps.union(
        save_table(
            classified_laps.filter("milliseconds IS NULL"), out, QUARANTINED_LAPS
        )
    )


def rerank_corrected_cohorts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trials: int = DEFAULT_TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Propagate steward corrections to the edges and rankings under `out`, and report position changes.

    The first run stores the edges and rankings of the uncorrected laps. Each run then refreshes the edges as
    `refresh_corrected_deltas` does, and reruns trials only for cohorts in which the membership or the direction
    of a comparison changed. The `current_rankings` directory contains one CSV file per cohort, and the
    `unranked_members` table lists the excluded members.

    Returns one row per previously or currently rankable member, with `driver_ref`, whether the cohort was
    `reranked`, `old_position` and `new_position`.
    """
    table_names = "results", "lap_times", "lap_corrections", "cohorts", "drivers"
    results, lap_times, corrections, cohorts, drivers = load_tables(
        spark, root, *table_names
    )
    out = inputs.resolve_output_root(spark, out)
    edge_store = LapStoreEdges(spark, out)
    rankings_table = KeyedTable(spark, out, STANDING_RANKINGS, COHORT_MEMBER_KEYS)
    edge_store.load(results, lap_times)
    if not rankings_table.exists():
        _update_rankings(
            rankings_table,
            ClassifiedCohorts.of(load_edges(spark, out), cohorts),
            trials,
            seed,
        )
    old_rankings = rankings_table.read().selectExpr(
        *COHORT_MEMBER_KEYS, "basis AS old_basis", "mean_position AS old_position"
    )

    edge_store.correct(results, corrections)
    classified_cohorts = ClassifiedCohorts.of(load_edges(spark, out), cohorts)
    report_unranked(classified_cohorts.unrankable(), out)
    _update_rankings(rankings_table, classified_cohorts, trials, seed)
    export_path = f"{out}/{CURRENT_RANKINGS}"
    if files.get_last_write_time(spark, export_path) <= files.get_last_write_time(
        spark, f"{out}/{STANDING_RANKINGS}"
    ):
        export_ranking(
            resolve_refs(rankings_table.read(), drivers),
            export_path,
            "cohort_id",
            file_per_group=True,
        )
    return resolve_refs(
        old_rankings.join(rankings_table.read(), COHORT_MEMBER_KEYS, "full"), drivers
    ).selectExpr(
        *COHORT_MEMBER_KEYS,
        "driver_ref",
        "NOT basis <=> old_basis AS reranked",
        "old_position",
        "mean_position AS new_position",
    )


def _update_rankings(
    rankings_table: KeyedTable, cohorts: ClassifiedCohorts, trials: int, seed: int
) -> None:
    """Upsert rankings for cohorts whose `basis` (a hash of all ranking inputs) changed, and delete stale members."""
    input_hash_sql = f"sha2(to_json(struct(lineup, {int(trials)}L AS trials, {int(seed)}L AS seed)), 256) AS basis"
    current_lineups = lineups(cohorts.rankable(), cohorts.comparisons()).selectExpr(
        "*", input_hash_sql
    )
    if not rankings_table.exists():
        rankings_table.upsert(mean_positions(current_lineups, trials, seed), "first")
        return
    upserts = mean_positions(
        current_lineups.join(
            rankings_table.read(), ["cohort_id", "basis"], "left_anti"
        ),
        trials,
        seed,
    )
    deletes = (
        rankings_table.read()
        .join(cohorts.rankable(), COHORT_MEMBER_KEYS, "left_anti")
        .select(*COHORT_MEMBER_KEYS)
    )
    changes, change_count = materialize_counted(
        upserts.unionByName(deletes, allowMissingColumns=True)
    )
    if change_count:
        rankings_table.upsert(
            changes, "corrections", delete_where="mean_position IS NULL"
        )
