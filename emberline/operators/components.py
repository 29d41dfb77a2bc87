"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-hash node among itself and its neighbours as its
leader, and nodes with the same leader are merged. The graph shrinks by a constant factor each time
regardless of topology, so long chains converge in a logarithmic number of iterations and the later
iterations are very cheap.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.skew import broadcast_if_small, with_group_totals
from emberline.sources.scratch import materialize


def build_group_edges(
    df: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build an edge from each node to its group's minimum node, avoiding all-pairs edges."""
    members_df = with_group_totals(
        df, group_cols, {"_least": (F.min, node_col), "_most": (F.max, node_col)}
    )
    # This filter drops the many singleton groups before they are joined back.
    return (
        members_df.filter("_least != _most")
        .select(node_col, "_least")
        .toDF("node", "other")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected `node` and its `component`, given undirected edges (`node`, `other`).

    A component ID is the ID of one of its nodes, so isolated nodes can safely use their own ID.
    """
    levels = []
    remaining_df = materialize(edges_df.filter("node != other"))
    while not remaining_df.isEmpty():
        levels.append(materialize(_choose_leaders(remaining_df, seed=len(levels))))
        remaining_df = materialize(_contract_edges(remaining_df, levels[-1]))
    empty_components_df = remaining_df.selectExpr("node", "other AS component")
    return reduce(_propagate_components, reversed(levels), empty_components_df)


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    ranks = (
        f"struct(xxhash64({seed}, {col}) AS rank, {col} AS id)"
        for col in ("node", "other")
    )
    return (
        edges_df.selectExpr(
            f"least({', '.join(ranks)}) AS lowest", "array(node, other) AS ends"
        )
        .selectExpr("explode(ends) AS node", "lowest")
        .groupBy("node")
        .agg(F.expr("min(lowest).id AS leader"))
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    return (
        edges_df.join(broadcast_if_small(leaders_df), "node")
        .join(broadcast_if_small(leaders_df.toDF("other", "rival")), "other")
        .filter("leader != rival")
        .selectExpr("least(leader, rival) AS node", "greatest(leader, rival) AS other")
        .distinct()
    )


def _propagate_components(components_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Assign each node the component of its leader from the next contraction level."""
    leader_components_df = components_df.withColumnRenamed("node", "leader")
    return leaders_df.join(leader_components_df, "leader", "left").selectExpr(
        "node", "coalesce(component, leader) AS component"
    )
