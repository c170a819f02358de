"""Graph algorithms. Finding components and roots takes a logarithmic number of iterations.

Each iteration runs a few joins and aggregations and is materialized to a temporary table, so query
plans stay short and a lost executor costs at most one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.operators.joins import semi_join, skew_join, union_by_name
from samefirm.sources.scratch import Materializer, materialize, temporary_tables

_EDGE_COLUMNS = ("a", "b")


def _elect_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` in `edges` a `leader` at most two hops away.

    Each node picks the neighbour with the lowest seeded hash. Its leader is whichever of its pick
    and that node's pick hashes lower, so a hub and its leaves get the same leader in one iteration.
    """

    def priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("lot"), F.col(node).alias("node")
        )

    neighbours = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    picks = neighbours.groupBy("node").agg(
        F.min(priority("neighbour"))["node"].alias("pick")
    )
    two_hops = skew_join(picks, picks.toDF("pick", "next_pick"), ["pick"])
    return two_hops.select(
        "node", F.least(priority("pick"), priority("next_pick"))["node"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in _EDGE_COLUMNS:
        joined = skew_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")
    normalized = edges.select(F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS)).toDF(
        *_EDGE_COLUMNS
    )
    return normalized.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component` and the component `size`.

    A component is identified by its smallest node. The algorithm follows randomised contraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): every iteration
    merges a constant fraction of the nodes into their neighbours, regardless of graph topology.
    """
    with temporary_tables(edges.sparkSession) as materializer:
        edges, leader_maps = materializer(edges.toDF(*_EDGE_COLUMNS)), []
        while not leader_maps or not edges.isEmpty():
            leader_maps.append(
                materializer(_elect_local_leaders(edges, seed=len(leader_maps)))
            )
            edges = materializer(_contract_edges(edges, leader_maps[-1]))

        labels = leader_maps.pop().toDF("node", "label")
        for leaders in reversed(leader_maps):
            joined = skew_join(
                leaders, labels.toDF("leader", "label"), ["leader"], "left"
            )
            labels = joined.select("node", F.coalesce("label", "leader").alias("label"))
        labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, ["label"]).drop("label")


def find_cycle_nodes(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return each `node` of a directed two-column edge list that is on a cycle or between cycles.

    Each iteration prunes the source and sink nodes from the edges left by the previous iteration.
    """
    edges = materializer(edges.toDF(*_EDGE_COLUMNS).distinct())
    previous_count = None
    while (edge_count := edges.count()) not in (0, previous_count):
        targets = edges.select("b").toDF("a")
        sources = edges.select("a").toDF("b")
        inner_edges = semi_join(
            semi_join(edges, targets.distinct(), ["a"]), sources.distinct(), ["b"]
        )
        edges = materializer(inner_edges)
        previous_count = edge_count
    return edges.select(F.col("a").alias("node")).distinct()


def _jump_pointers(ancestors: DataFrame) -> DataFrame:
    """Advance each node that is not yet `at_root` to its `ancestor`'s ancestor."""
    next_ancestors = ancestors.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "depth", "at_root").alias("next"),
    )
    advanced = skew_join(
        ancestors.filter(~F.col("at_root")), next_ancestors, ["ancestor"]
    ).select(
        "node",
        "parent",
        "next.ancestor",
        (F.col("depth") + F.col("next.depth")).alias("depth"),
        "next.at_root",
    )
    return union_by_name([advanced, ancestors.filter("at_root")])


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of each `node` by following its single `parent` pointer.

    Both are null if the path leads into a cycle. Cycles are detected when an iteration resolves no
    new node, since every unresolved acyclic path has a node within one jump of its root.
    """
    with temporary_tables(parents.sparkSession) as materializer:
        parents = materializer(parents)
        children = parents.select(
            F.col("node").alias("parent"), F.lit(True).alias("goes_on")
        )
        first_hop = skew_join(parents, children, ["parent"], "left").select(
            "node",
            "parent",
            F.col("parent").alias("ancestor"),
            F.lit(1).cast("bigint").alias("depth"),
            F.isnull("goes_on").alias("at_root"),
        )
        ancestors, previous_count = materializer(first_hop), None
        while (unresolved_count := ancestors.filter(~F.col("at_root")).count()) not in (
            0,
            previous_count,
        ):
            ancestors, previous_count = (
                materializer(_jump_pointers(ancestors)),
                unresolved_count,
            )
        ancestors = materialize(ancestors)
    return ancestors.select(
        "node",
        "parent",
        F.when(F.col("at_root"), F.col("ancestor")).alias("root"),
        F.when(F.col("at_root"), F.col("depth")).alias("depth"),
    )
