"""Connected components by union-find on an edge list, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.llm.staging import store, store_with_total
from halfstar.operators.reshape import explode_variants
from halfstar.sources.scratch import drop_materialized


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `id` and `component` (the minimum reachable ID) for each node linked to another in `edge_list` (`a`, `b`).

    Each iteration runs union and find for all nodes in parallel (Liu and Tarjan, 2019): a node takes its
    minimum smaller neighbour as its parent, that edge is shortcut to the grandparent, and its other edges move
    to the parents of their endpoints. This halves path lengths, and the loop converges when every tree is a star.
    Nodes are only aggregated and joined, so Spark can split the edges of a high-degree node across tasks.
    """
    edges = edge_list.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    # The edge count never grows. Size the output once so small graphs don't write a file per shuffle partition each iteration.
    n_files = 1 + edge_list.count() // settings.group_rows(edge_list.sparkSession)
    while True:
        both_directions = explode_variants(
            {"id": F.col(src), "other": F.col(dst)}
            for src, dst in (("high", "low"), ("low", "high"))
        )
        nodes = (
            edges.select(both_directions)
            .groupBy("id")
            .agg(F.min("other").alias("least"), F.max("other").alias("most"))
        )
        # In a star, every node is either the root or has a single neighbour.
        nodes = nodes.selectExpr(
            "id",
            "least(id, least) AS parent",
            "least < id AND least < most AS unsettled",
        )
        parents, n_unconverged = store_with_total(
            nodes.coalesce(n_files), F.col("unsettled")
        )
        if n_unconverged == 0:
            drop_materialized(edges)
            return parents.select("id", F.col("parent").alias("component"))

        next_edges = edges
        for endpoint in ("high", "low"):
            next_edges = next_edges.join(
                parents.selectExpr(f"id AS {endpoint}", f"parent AS above_{endpoint}"),
                endpoint,
            )
        next_edges = next_edges.selectExpr(
            "if(low = above_high, high, greatest(above_high, above_low)) AS high",
            "least(above_high, above_low) AS low",
        )
        previous_edges = edges
        edges = store(next_edges.filter("high != low").distinct().coalesce(n_files))
        drop_materialized(previous_edges, parents)
