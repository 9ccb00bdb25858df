"""Measuring what a piece of work shuffles."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _steps(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _steps(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _steps(plan.plan())
    for position in range(plan.children().size()):
        yield from _steps(plan.children().apply(position))


def sum_shuffle_metric(rows: DataFrame, metric: str) -> int:
    """Compute ``rows`` and add up a ``metric`` of their shuffles, such as 'dataSize' or 'shuffleRecordsWritten'."""
    rows.collect()
    steps = _steps(rows._jdf.queryExecution().executedPlan())
    return sum(
        step.metrics().apply(metric).value()
        for step in steps
        if step.nodeName() == "Exchange"
    )
