"""Report model evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from samecar.plans.inputs import resolve_output_root
from samecar.sources.tables import save_table

log = logging.getLogger(__name__)


def report_metrics(
    test_df: DataFrame,
    model_name: str,
    metric_name: str,
    score_expr: str,
    baseline_expr: str,
    output_root: str | None,
) -> None:
    """Evaluate the score and baseline SQL aggregates on `test_df`, log them and save `<model_name>_scorecard`."""
    metrics_df = test_df.selectExpr(
        f"'{metric_name}' AS metric",
        "count(*) AS cases",
        f"{score_expr} AS model",
        f"{baseline_expr} AS baseline",
    )
    row = save_table(
        metrics_df,
        resolve_output_root(test_df.sparkSession, output_root),
        f"{model_name}_scorecard",
    ).first()
    log.info(
        "%s: %s is %s on %d test cases; the baseline has %s.",
        model_name,
        metric_name,
        row.model,
        row.cases,
        row.baseline,
    )
