"""Connected components, for grouping transitively linked nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from schoolrun.operators.groups import with_group_aggregates
from schoolrun.scratch import materialize

_EDGE_COLUMNS = ("node", "neighbour")


def linked_components(memberships: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares a ``link`` with another node.

    Each member of a link is connected only to the link's minimum node, so the edge count is
    linear in the number of members.
    """
    edges = with_group_aggregates(
        materialize(memberships), ["link"], neighbour=F.min("node")
    )
    return connected_components(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the ``(node, neighbour)`` edges with its ``component`` representative.

    Each iteration merges every node into a neighbour it points to, until no edges remain. The
    first iteration uses the input edge directions, which collapses a star into its centre in one
    step. After that, edges point to the endpoint with the smaller hash. This is randomised
    contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): each
    iteration removes a constant fraction of the nodes regardless of topology, so even a long chain
    converges quickly.
    """
    edges = _materialize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = _relabel(_relabel(edges, "node", mapping), "neighbour", mapping)
        priorities = [
            _priority(endpoint_col, seed=len(mappings))
            for endpoint_col in _EDGE_COLUMNS
        ]
        edges = _materialize_edges(
            contracted.select(greatest(*priorities).id, least(*priorities).id).toDF(
                *_EDGE_COLUMNS
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "component", labels))
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.select(*_EDGE_COLUMNS).filter(col("node") != col("neighbour")).distinct()
    )


def _priority(endpoint_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), endpoint_col).alias("hash"), col(endpoint_col).alias("id")
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its out-neighbour with the smallest hash, or to itself if it has none."""
    candidates = edges.select(
        posexplode(array(*_EDGE_COLUMNS)).alias("stays", "node"),
        _priority("neighbour", seed).alias("target"),
    )
    best_candidate = F.min(struct("stays", "target"))
    return candidates.groupBy("node").agg(best_candidate.target.id.alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)
