"""Export rankings as human-readable, spreadsheet-friendly CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_ranking(
    ranking: DataFrame,
    path: str,
    group_col: str | None = None,
    file_per_group: bool = False,
) -> None:
    """Write `driverRef,meanPosition`, best first; ties go to the lowest id.

    Several rankings are told apart by `group`: a leading column, or with `file_per_group` a folder `<group>=<id>`.
    """
    group_cols = [group_col] if group_col else []
    output_df = (
        ranking.repartition(
            ranking.sparkSession.sparkContext.defaultParallelism if group_col else 1,
            *group_cols,
        )
        .sortWithinPartitions(*group_cols, "mean_position", "driver_id")
        .selectExpr(
            *group_cols, "driver_ref AS driverRef", "mean_position AS meanPosition"
        )
    )
    writer = (
        output_df.write.partitionBy(*group_cols) if file_per_group else output_df.write
    )
    writer.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
