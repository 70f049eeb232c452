"""How many rows an executed plan moved."""


def _iter_plan_nodes(node):
    kind = node.getClass().getSimpleName()
    yield kind, node
    if kind == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif kind.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [node.children().apply(n) for n in range(node.children().size())]
    for child in children:
        yield from _iter_plan_nodes(child)


def _sum_metric(collected, kind, metric):
    nodes = _iter_plan_nodes(collected._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value() for found, node in nodes if found == kind
    )


def count_broadcast_rows(collected):
    return _sum_metric(collected, "BroadcastExchangeExec", "numOutputRows")


def count_shuffled_rows(collected):
    return _sum_metric(collected, "ShuffleExchangeExec", "shuffleRecordsWritten")
