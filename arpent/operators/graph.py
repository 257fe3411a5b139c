"""Chain resolution and connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from arpent.frames import broadcast_if_small, aliased_exprs
from arpent.operators import joins
from arpent.sources.scratch import discard, materialise

_JUMPS_PER_PASS = 7


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Resolve each `node` to the final `target` of its chain and count the `hops`, using pointer jumping.

    Each input node must have a single target. Both results are null if the chain leads to a cycle. Every
    iteration multiplies the distance covered; once one resolves no further chains, only cycles remain.
    """
    paths_df = materialise(
        edges_df.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    previous_count = None
    unresolved_count = paths_df.count()
    while unresolved_count and unresolved_count != previous_count:
        previous_paths_df = paths_df
        next_hop_df = broadcast_if_small(
            paths_df.toDF("target", "next_target", "next_hops", "next_ended")
        )
        for _ in range(_JUMPS_PER_PASS):
            paths_df = paths_df.join(next_hop_df, "target", "left").selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        paths_df = materialise(paths_df)
        discard(previous_paths_df)
        previous_count = unresolved_count
        unresolved_count = paths_df.filter("NOT ended").count()
    return paths_df.select(
        "node",
        *aliased_exprs(target="if(ended, target, NULL)", hops="if(ended, hops, NULL)"),
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its connected `component`, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the minimum of itself
    and its neighbours under an ordering that changes every iteration, so the graph shrinks by a constant factor
    regardless of its shape. The ordering is hash-based, so recomputing a partition is deterministic. Only the
    first iteration orders by node value, which collapses a star of any size around its smallest node in one step.
    """
    edges_df = _distinct_edges(edges_df)
    mapping_dfs = []
    while not edges_df.isEmpty():
        mapping_df = _min_neighbours(edges_df, seed=len(mapping_dfs))
        mapping_dfs.append(mapping_df)
        contracted_df = _distinct_edges(
            _relabel(_relabel(edges_df, "a", mapping_df), "b", mapping_df)
        )
        discard(edges_df)
        edges_df = contracted_df

    labels_df = edges_df.toDF("node", "component")
    for mapping_df in reversed(mapping_dfs):
        labels_df = _relabel(mapping_df, "component", labels_df)
    return labels_df


def _min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the minimum of itself and its neighbours in the ordering for `seed`."""

    def sort_key(column: str) -> str:
        return f"xxhash64({seed}, {column})" if seed else column

    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({sort_key('a')} < {sort_key('b')}, a, b) AS offer",
    )
    return materialise(
        candidates_df.groupBy("node").agg(
            *aliased_exprs(component=f"min_by(offer, {sort_key('offer')})")
        )
    )


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    return materialise(
        edges_df.filter("a <> b")
        .select(*aliased_exprs(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    joined_df = joins.lookup_join(
        df, labels_df.toDF(column, "new_label"), [column], "left"
    )
    return joined_df.withColumn(column, coalesce("new_label", column)).select(
        *df.columns
    )
