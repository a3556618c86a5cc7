"""Prune a very large family of candidates to the members that can still form a new link.

Uses the prefix and positional filters of Xiao et al. (2008). With tokens ordered from rarest to most common, two
similar sets must share a prefix token, and the later it appears, the smaller their maximum overlap. Each member is
therefore added to one group per prefix token. Comparing members with each group's centre then connects the
clusters within a family.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import connected_components
from halfstar.llm.staging import store
from halfstar.llm.tiles import Similarity, get_max_side_members
from halfstar.operators.ordering import top_k_per_group
from halfstar.operators.reshape import explode_variants
from halfstar.sources.scratch import drop_materialized


def prune_candidates(
    profiles: DataFrame, components: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return `components` updated with links found while pruning, and the remaining entries for `find_links_in_groups`."""
    entries = _still_open(_build_prefix_entries(profiles, similarity))
    links = store(_link_to_centres(entries, profiles, similarity))
    components = connected_components(links.union(components))
    relabelled = entries.drop("component", "centre", "inside").join(
        components, "id", "left"
    )
    relabelled = store(
        relabelled.withColumn("component", F.coalesce("component", "id"))
    )
    remaining_entries = _still_open(relabelled)
    merged_entries = _merge_overlapping_groups(remaining_entries)
    drop_materialized(entries, links, relabelled, remaining_entries)
    return components, merged_entries


def _build_prefix_entries(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one entry per text and prefix `group`, with the `slack` left if that is the rarest group a match shares."""
    min_overlap = similarity.least_common(
        F.col("size"), F.col("n_different"), F.col("hub.need")
    )
    prefix_length = F.greatest(F.col("n_tokens") + 1 - min_overlap, F.lit(0)).cast(
        "int"
    )
    return (
        profiles.select(
            "*",
            F.posexplode(F.slice("groups", 1, prefix_length)).alias("place", "group"),
        )
        .filter("NOT group <=> get(groups, place - 1)")
        .withColumn(
            "slack", similarity.worth(F.expr("n_tokens - place")) - F.col("need")
        )
        .selectExpr(
            "family",
            "group",
            "id",
            "n_tokens",
            "need",
            "slack",
            "if(inside, hub.id, id) AS component",
        )
    )


def _still_open(labelled: DataFrame) -> DataFrame:
    """Filter to the entries that can still link two components.

    Adds the group's `centre` and an `inside` flag for entries in the same component as that centre.
    """
    bounds = store(_compute_group_bounds(labelled))
    other_component_bounds = F.expr("""struct(
        if(component = centre.component, next_need, centre.need) AS need,
        if(component = widest.component, next_slack, widest.slack) AS slack)""")
    candidates = labelled.join(bounds, "group").filter(
        _may_match(other_component_bounds)
    )
    open_entries = store(
        candidates.selectExpr(
            *labelled.columns, "centre", "component = centre.component AS inside"
        )
    )
    drop_materialized(bounds)
    return open_entries


def _compute_group_bounds(labelled: DataFrame) -> DataFrame:
    """For each group with multiple components, find the two with the lowest `need` and the two with the highest `slack`."""
    centre = F.min(F.struct("need", "id", "slack", "component")).alias("centre")
    component_stats = labelled.groupBy("group", "component").agg(
        centre, F.max("slack").alias("slack")
    )
    sort_keys = explode_variants(
        [
            {"by": "need", "key": F.col("centre.need")},
            {"by": "slack", "key": -F.col("slack")},
        ]
    )
    top_two = top_k_per_group(
        component_stats.select("*", sort_keys), ["group", "by"], ["key", "component"], 2
    )

    def value_at_rank(order_by: str, rank: int, value: str) -> Column:
        return F.expr(
            f"max({value}) FILTER (WHERE by = '{order_by}' AND position = {rank})"
        )

    bounds = top_two.groupBy("group").agg(
        value_at_rank("need", 1, "centre").alias("centre"),
        value_at_rank("need", 2, "centre.need").alias("next_need"),
        value_at_rank("slack", 1, "struct(slack, component)").alias("widest"),
        value_at_rank("slack", 2, "slack").alias("next_slack"),
    )
    return bounds.filter("next_need IS NOT NULL")


def _may_match(other: Column) -> Column:
    return (F.col("slack") >= other.need) & (other.slack >= F.col("need"))


def _link_to_centres(
    entries: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    pairs = entries.filter(~F.col("inside") & _may_match(F.col("centre")))
    pairs = pairs.selectExpr(
        "id AS a", "centre.id AS b", "need + centre.need AS need"
    ).distinct()
    for side in "ab":
        pairs = pairs.join(
            profiles.selectExpr(f"id AS {side}", f"tokens AS tokens_{side}"), side
        )
    n_common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.filter(similarity.worth(n_common) >= F.col("need")).select("a", "b")


def _merge_overlapping_groups(entries: DataFrame) -> DataFrame:
    """Merge all groups in a family if they overlap so much that tiling the whole family would replicate fewer members."""
    n_members = F.count_distinct("id")
    should_merge = (
        n_members / get_max_side_members(entries.sparkSession) * n_members
        <= F.count("*")
    ).alias("overlap")
    families_to_merge = store(
        entries.groupBy("family")
        .agg(should_merge, F.min_by("component", "need").alias("main"))
        .filter("overlap")
    )
    regrouped = entries.join(families_to_merge, "family", "left").groupBy(
        F.expr("if(overlap, family, group) AS group"),
        F.expr("if(overlap, component = main, inside) AS inside"),
        "id",
        "component",
        "n_tokens",
        "need",
    )
    return store(regrouped.agg(F.max("slack").alias("slack")))
