"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.keyed import lookup_join
from ratebook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node connected to another node in a two-column edge list.

    A component is labeled with the id of one of its nodes. In each iteration every node merges into the
    neighbour (or itself) with the lowest hash, which removes at least a quarter of the nodes on average.
    Even a long chain therefore takes a logarithmic number of iterations, each smaller than the last.
    Neighbours are aggregated rather than collected into lists, so nodes may have any degree.
    """
    remaining_edges = edges.toDF("node", "neighbour").filter("node != neighbour")
    mappings = []
    for seed in count():
        contracted = materialize(_contract_edges(remaining_edges, seed))
        mappings.append(contracted.filter("is_choice").select("node", "component"))
        remaining_edges = contracted.filter("component < neighbour_component").select(
            F.col("component").alias("node"),
            F.col("neighbour_component").alias("neighbour"),
        )
        if remaining_edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("component", "final"), ["component"])
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each edge in both directions with its endpoints' merge targets. `is_choice` flags one row per node."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    ).distinct()
    targets = (
        symmetric_edges.groupBy("node")
        .agg(
            F.expr(f"min_by(neighbour, xxhash64(neighbour, {seed})) AS lowest"),
            F.expr("count(*) = 1 AS is_leaf"),
        )
        .withColumn(
            "target",
            F.expr(
                f"if(xxhash64(node, {seed}) < xxhash64(lowest, {seed}), node, lowest)"
            ),
        )
        .selectExpr("node", "struct(lowest, is_leaf, target) AS own")
    )
    triplets = lookup_join(
        lookup_join(symmetric_edges, targets, ["node"]),
        targets.toDF("neighbour", "other"),
        ["neighbour"],
    )
    # A leaf takes the merge target of its only neighbour, which collapses a star graph in one iteration.
    return triplets.selectExpr(
        "node",
        "neighbour = own.lowest AS is_choice",
        "if(own.is_leaf, other.target, own.target) AS component",
        "if(other.is_leaf, own.target, other.target) AS neighbour_component",
    )
