"""Helpers for reading shuffle metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from touchline.session import session_settings


def collect_shuffle_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute ``df`` with automatic broadcast joins disabled and return ``metric`` for each shuffle exchange."""
    with session_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
