"""Build connected components of similar texts from MinHash buckets, without materializing every candidate pair.

A *family* is a cluster of candidates connected by shared buckets. Each text is shuffled to its family once and
shingled there.

1. Small families are resolved directly, with a single comparison or the union-find in `tiles`.
2. In a larger family, each text is reduced to its symmetric difference from the family's centre, the shingles that
   most members have. This preserves pairwise distances. In a family of near-duplicates, most members are so close
   to the centre that their difference sizes alone are enough to link them to the most central member.
3. Any other link requires overlapping differences, which are compared in tiles of bounded size. Families that
   exceed one tile are pruned by `prefix_filter` first.

Every link meets the threshold on the exact Jaccard similarity of the full sets, and no link within a family is
missed. Only the last step can be superlinear in family size, when many pairs fall just below the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import connected_components
from halfstar.llm.prefix_filter import prune_candidates
from halfstar.llm.staging import Sieve, evaluate_once, store, store_with_total
from halfstar.llm.tiles import (
    Similarity,
    find_links_in_groups,
    find_links_in_rows,
    parity_bitmap,
    get_max_side_members,
)
from halfstar.sources.scratch import drop_materialized

_SMALL_FAMILY_SIZE = 12


def find_similar_components(
    buckets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `id` and `component` (the minimum reachable id) for each text that is similar to another in its family.

    `buckets` has distinct rows of `id` and `bucket`, both 64-bit hashes, and is read twice. `texts` has
    `id` and `text`, may contain duplicate rows, and is read once.
    """
    families = find_candidate_families(buckets)
    components = link_families(families, texts, similarity)
    drop_materialized(families)
    return components


def find_candidate_families(buckets: DataFrame) -> DataFrame:
    """Return `id` and `component` for texts that share a bucket, treating every such pair as an edge."""
    sizes = buckets.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.count("*").alias("n_members")
    )
    shared_buckets = store(sizes.filter("n_members > 1").drop("n_members"))
    members = (
        Sieve.of(shared_buckets, "bucket")
        .sift(buckets, "bucket")
        .join(shared_buckets, "bucket")
    )
    edges = store(
        members.filter("id != pivot").selectExpr("id AS a", "pivot AS b").distinct()
    )
    families = connected_components(edges)
    drop_materialized(shared_buckets, edges)
    return families


def link_families(
    families: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Split candidate families into components by exact similarity: the second stage of `find_similar_components`."""
    sizes = store(families.groupBy("component").agg(F.count("*").alias("n_members")))
    sized_families = families.join(sizes, "component").withColumnRenamed(
        "component", "family"
    )
    candidates = (
        Sieve.of(families, "id")
        .sift(texts.select("id", "text"), "id")
        .dropDuplicates(["id"])
    )
    is_large = F.col("n_members") > _SMALL_FAMILY_SIZE
    members, n_in_large = store_with_total(
        candidates.join(sized_families, "id"), is_large
    )

    small_families = _collect_shingle_sets(
        members.filter("n_members > 2").filter(~is_large), similarity
    )
    links = _link_pairs(members.filter("n_members = 2"), similarity).union(
        store(find_links_in_rows(small_families, similarity))
    )
    components = links.union(links.select("b", "b").distinct()).toDF("id", "component")
    if n_in_large:
        differences = _diff_from_centres(members.filter(is_large), similarity)
        components = components.union(_link_differences(differences, similarity))
        drop_materialized(differences)
    drop_materialized(sizes, members)
    return components


def _link_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    first_members = members.filter("id = family").selectExpr(
        "family", "text AS first_text"
    )
    pairs = members.filter("id != family").join(first_members, "family")
    shingled = pairs.withColumns(
        {"own": similarity.shingles("text"), "first": similarity.shingles("first_text")}
    )
    required_overlap = sum(
        similarity.need(F.size(name), F.size(name)) for name in ("own", "first")
    )
    # `array_except` builds one hash set, whereas `array_intersect` builds two.
    n_common = F.size("own") - F.size(F.array_except("own", "first"))
    is_similar = (similarity.worth(n_common) >= required_overlap).alias("similar")
    # Filter after materializing, so Catalyst cannot push the predicate down and shingle each text again.
    return (
        store(shingled.select("id", "family", is_similar))
        .filter("similar")
        .selectExpr("id AS a", "family AS b")
    )


def _collect_shingle_sets(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Collect a few members per `family` into `sets` (`id`, `shingles`). Shuffles the texts, not their shingles."""
    shingled = members.repartition("family").withColumn(
        "shingles", similarity.shingles("text")
    )
    return shingled.groupBy("family").agg(
        F.collect_list(F.struct("id", "shingles")).alias("sets")
    )


def _diff_from_centres(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace each member's text with its set `size`, its `difference` from the centre, and required overlap `need`.

    The centre is a majority vote over a small sample that always includes the first member. The choice of centre
    does not affect the resulting links.
    """

    def filter_majority(sorted_shingles: Column) -> Column:
        half = F.shiftright(F.size("sets"), 1)
        return F.filter(
            sorted_shingles,
            lambda shingle, index: F.get(sorted_shingles, index + half) == shingle,
        )

    sample = _collect_shingle_sets(
        members.filter(
            f"pmod(id ^ family, ceil(n_members / {_SMALL_FAMILY_SIZE})) = 0"
        ),
        similarity,
    )
    centre = F.array_distinct(
        evaluate_once(F.sort_array(F.flatten("sets.shingles")), filter_majority)
    )
    centres = store(sample.select("family", centre.alias("centre")))
    with_differences = (
        members.join(centres, "family")
        .withColumn("own", similarity.shingles("text"))
        .selectExpr(
            "*",
            "size(own) AS size",
            "array_except(own, centre) || array_except(centre, own) AS difference",
        )
        .withColumn("n_different", F.size("difference"))
        .withColumn("need", similarity.need(F.col("size"), F.col("n_different")))
    )
    differences = store(with_differences.drop("text", "own", "centre"))
    drop_materialized(centres)
    return differences


def _link_differences(differences: DataFrame, similarity: Similarity) -> DataFrame:
    hub = F.min(F.struct("need", "id")).alias("hub")
    max_required_overlap = F.max("need").alias("most_need")
    hubs = store(differences.groupBy("family").agg(hub, max_required_overlap))
    members = differences.join(hubs, "family").withColumn(
        "inside", F.expr("need + hub.need <= 0")
    )
    components = store(members.filter("inside").selectExpr("id", "hub.id AS component"))

    fits_tile = F.col("n_members") <= 2 * get_max_side_members(differences.sparkSession)
    profiles, n_in_oversized = store_with_total(
        _build_profiles(members.filter("most_need + hub.need > 0")), ~fits_tile
    )
    entries = profiles.filter(fits_tile).select(
        F.col("family").alias("group"),
        "id",
        F.expr("if(inside, hub.id, id) AS component"),
        "inside",
        "n_tokens",
        "need",
        (similarity.worth(F.col("n_tokens")) - F.col("need")).alias("slack"),
    )
    if n_in_oversized:
        components, pruned_entries = prune_candidates(
            profiles.filter(~fits_tile), components, similarity
        )
        entries = entries.unionByName(pruned_entries)
    links = find_links_in_groups(entries, profiles, similarity)
    components = connected_components(links.union(components))
    drop_materialized(hubs, profiles, links)
    return components


def _build_profiles(differences: DataFrame) -> DataFrame:
    """Add the `tokens` each difference shares with others, their `bitmap`, and their `groups` sorted rarest first.

    A group id hashes the set of texts that contain a token, so the shingles from a single edit form one group.
    """
    tokens = differences.withColumn("token", F.explode("difference")).selectExpr(
        "id", "token ^ family AS token"
    )
    # The top bits hold the log of the token frequency, so sorting group ids numerically puts the rarest first.
    group = F.expr(
        "shiftleft(floor(8 * log2(count(*))), 54) | shiftrightunsigned(bit_xor(xxhash64(id)), 10) AS group"
    )
    shared_tokens = store(
        tokens.groupBy("token")
        .agg(group, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    token_lists = tokens.join(shared_tokens, "token").repartition("id").groupBy("id")
    token_lists = token_lists.agg(
        F.collect_list("token").alias("tokens"),
        parity_bitmap("token").alias("bitmap"),
        F.sort_array(F.collect_list("group")).alias("groups"),
    )
    return token_lists.join(differences.drop("difference"), "id").withColumn(
        "n_tokens", F.size("tokens")
    )
