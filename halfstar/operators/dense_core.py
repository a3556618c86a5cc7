"""The k-core of the bipartite user-movie graph: the subgraph in which every node has degree k or more."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Dimension, RepeatedLookup, attach
from halfstar.operators.reshape import explode_sides, union_all
from halfstar.sources.scratch import drop_materialized, materialize
from halfstar.sources.tables import USER_MOVIE_KEY

_NODE_KEY = ("side", "id")
_OTHER_SIDE = {"user": "movie", "movie": "user"}


def compute_k_core(ratings: DataFrame, min_degree: int = 10) -> DataFrame:
    """Find the largest set of users and movies that each have at least `min_degree` neighbours within the set.

    Returns each node's `side`, `id`, degree in the core (`n_core`) and degree in the full graph (`n_all`).

    Nodes below the threshold are removed iteratively until none remain. Each iteration writes only the nodes
    whose degree has changed. Once these writes exceed half the node count, the edges of removed nodes are
    dropped and the degrees recomputed, so the tables shrink with the core.
    """

    def compute_degrees(edges: DataFrame) -> Dimension:
        degrees = (
            edges.select(explode_sides())
            .groupBy(*_NODE_KEY)
            .agg(F.count("*").alias("n_core"))
        )
        return Dimension.store(
            degrees, *_NODE_KEY, n_doomed=F.count_if(F.col("n_core") < min_degree)
        )

    edges = materialize(ratings.select(*USER_MOVIE_KEY).distinct())
    nodes = all_nodes = compute_degrees(edges)
    while nodes.totals["n_doomed"]:
        with RepeatedLookup(edges) as edge_lookup:
            changed = _peel_low_degree_nodes(nodes, edge_lookup, min_degree)
        removed_ids = (
            _select_side_ids(side, changed, "doomed") for side in _OTHER_SIDE
        )
        previous_edges, edges = edges, materialize(
            attach(edges, *removed_ids, how="anti")
        )
        drop_materialized(previous_edges, changed.frame)
        if nodes is not all_nodes:
            drop_materialized(nodes.frame)
        nodes = compute_degrees(edges)
    drop_materialized(edges)
    return nodes.frame.join(
        all_nodes.frame.withColumnRenamed("n_core", "n_all"), list(_NODE_KEY)
    )


def _select_side_ids(
    side: str, nodes: Dimension, condition: str, n_rows: int | None = None
) -> Dimension:
    selected = nodes.subset(
        F.expr(condition) & (F.col("side") == side), "id", n_rows=n_rows
    )
    return selected.select().renamed(id=f"{side}_id")


def _peel_low_degree_nodes(
    nodes: Dimension, edges: RepeatedLookup, min_degree: int
) -> Dimension:
    """Run a batch of peeling iterations and return the affected nodes, flagging those to remove as `doomed`."""
    below_min_degree = F.expr(f"n_core - n_lost < {min_degree}")
    is_pending = "doomed AND NOT subtracted"
    pending_counts = {
        side: F.count_if(F.expr(is_pending) & (F.col("side") == side))
        for side in _OTHER_SIDE
    }
    affected_df = nodes.frame.withColumns(
        {"n_lost": F.lit(0), "subtracted": F.lit(False)}
    ).filter(below_min_degree)
    n_written, stale_dfs = 0, ()
    while True:
        changed = Dimension.store(
            affected_df.withColumn("doomed", below_min_degree),
            *_NODE_KEY,
            **pending_counts,
        )
        drop_materialized(*stale_dfs)
        n_written += changed.n_rows
        if not any(changed.totals.values()) or 2 * n_written > nodes.n_rows:
            return changed

        decrements = [
            changed.frame.selectExpr(*_NODE_KEY, "n_lost", "doomed AS subtracted")
        ]
        for side, other in _OTHER_SIDE.items():
            if changed.totals[side]:
                cut_edges = edges.attach(
                    _select_side_ids(side, changed, is_pending, changed.totals[side]),
                    how="inner",
                )
                decrements.append(
                    cut_edges.selectExpr(
                        f"'{other}' AS side", f"{other}_id AS id", "1 AS n_lost"
                    )
                )
        agg_exprs = F.expr("sum(n_lost) AS n_lost"), F.expr(
            "count_if(subtracted) > 0 AS subtracted"
        )
        totals = Dimension.store(
            union_all(decrements).groupBy(*_NODE_KEY).agg(*agg_exprs), *_NODE_KEY
        )
        affected_df = attach(nodes.frame, totals, how="inner")
        stale_dfs = (changed.frame, totals.frame)
