"""Shuffle metrics for computing a DataFrame, excluding steps that are already materialized."""


def get_shuffle_records(df):
    return _sum_plan_metric(df, "shuffleRecordsWritten")


def get_shuffle_bytes(df):
    """Return the uncompressed shuffle size in bytes."""
    return _sum_plan_metric(df, "dataSize")


def _sum_plan_metric(df, metric):
    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_subtree(execution.executedPlan())
