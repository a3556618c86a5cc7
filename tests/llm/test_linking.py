import random

import pytest
from pyspark.sql import functions as F

from halfstar.llm import prefix_filter, tiles
from halfstar.llm.components import connected_components
from halfstar.llm.linking import find_similar_components
from halfstar.llm.tiles import Similarity, find_links_in_rows
from tests.llm.support import (
    random_text,
    replace_random_words,
    reference_components,
    words,
)
from tests.support import force_large_table_plans, get_shuffle_write_bytes


def word_hashes(text):
    return F.array_distinct(
        F.transform(F.split(text, " "), lambda word: F.xxhash64(word))
    )


def make_word_similarity(threshold):
    return Similarity(word_hashes, float(threshold))


def components_in_one_bucket(spark, texts, threshold="0.8"):
    texts_df = spark.createDataFrame(list(enumerate(texts)), "id LONG, text STRING")
    buckets = texts_df.select("id", F.lit(2**40).alias("bucket"))
    return dict(
        find_similar_components(
            buckets, texts_df, make_word_similarity(threshold)
        ).collect()
    )


def brute_force_components(texts, threshold="0.8"):
    groups = reference_components(
        {text_id: set(text.split()) for text_id, text in enumerate(texts)}, threshold
    )
    return {text_id: min(group) for text_id, group in groups.items() if len(group) > 1}


def test_connected_components_handles_long_chain_star_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (-1, -2),
        (-2, -1),
        (7000, 7000),
    ]
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([*range(500, 600), 900], 500)
        | {-1: -2, -2: -2}
    )
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a LONG, b LONG")
            ).collect()
        )
        == expected
    )


def test_per_row_union_find_matches_brute_force(spark):
    rng = random.Random(0)
    candidate_groups = []
    expected = {}
    for start_id in range(0, 6000, 20):
        ids = rng.sample(range(start_id, start_id + 20), rng.randint(2, 20))
        shingle_sets = {
            set_id: set(rng.sample(range(10), rng.randint(4, 8))) for set_id in ids
        }
        candidate_groups.append(
            ([(set_id, list(shingles)) for set_id, shingles in shingle_sets.items()],)
        )
        expected |= {
            set_id: min(group)
            for set_id, group in reference_components(shingle_sets, "0.8").items()
            if set_id > min(group)
        }
    groups_df = spark.createDataFrame(
        candidate_groups, "sets ARRAY<STRUCT<id: LONG, shingles: ARRAY<LONG>>>"
    )
    assert len(expected) > 200 and sorted(
        find_links_in_rows(groups_df, make_word_similarity(0.8)).collect()
    ) == sorted(expected.items())


def test_matches_brute_force_for_bucket_of_singletons_clusters_and_chains(spark):
    texts = [random_text(40, seed=1)]
    for seed in range(90):
        texts.append(
            replace_random_words(
                random_text(30 + seed % 2 * 3, seed=2 + seed % 3), 1 + seed % 5, seed
            )
        )
    texts.append(random_text(40, seed=9))
    for seed in range(12):
        texts.append(replace_random_words(texts[-1], 4, 100 + seed))
    expected = brute_force_components(texts)
    assert 40 < len(expected) < len(texts) - 10
    with force_large_table_plans(spark, group_rows=3):
        assert components_in_one_bucket(spark, texts) == expected


@pytest.mark.parametrize(
    ("threshold", "n_common", "n_optional"), [("0.8", 6, 22), ("0.5", 0, 50)]
)
def test_matches_brute_force_for_overlapping_sets_of_varying_size(
    spark, threshold, n_common, n_optional
):
    rng = random.Random(0)
    common_words = words(n_common, seed=1)
    optional_words = words(n_optional, seed=2)
    texts = [
        " ".join(
            common_words[rng.randrange(2) :]
            + rng.sample(optional_words, rng.randint(1, 14))
        )
        for _ in range(500)
    ]
    expected = brute_force_components(texts, threshold)
    assert len(set(expected.values())) > 15
    with force_large_table_plans(spark, group_rows=8):
        assert components_in_one_bucket(spark, texts, threshold) == expected


def test_finds_pair_when_min_id_in_bucket_is_unrelated(spark):
    assert components_in_one_bucket(
        spark,
        [random_text(20, seed=1), random_text(20, seed=2), random_text(21, seed=2)],
    ) == {1: 1, 2: 1}


def test_links_large_cluster_with_few_comparisons_per_member(spark, monkeypatch):
    unresolved_entries = []
    original_still_open = prefix_filter._still_open

    def record_unresolved(labelled):
        entries = original_still_open(labelled)
        unresolved_entries.append(entries.select("group", "inside").toPandas())
        return entries

    monkeypatch.setattr(prefix_filter, "_still_open", record_unresolved)
    base_text = random_text(50, seed=2)
    texts = [
        random_text(50, seed=1),
        *(replace_random_words(base_text, 1 + seed % 8, seed) for seed in range(400)),
        base_text,
    ]
    with force_large_table_plans(spark):
        assert components_in_one_bucket(spark, texts) == brute_force_components(texts)
    centre_entries, tile_entries = unresolved_entries
    assert len(centre_entries) + (
        tile_entries.groupby("group").size() ** 2
    ).sum() < 3 * len(texts)


def test_tiles_are_shuffled_in_batches(spark, monkeypatch):
    similarity = make_word_similarity(0.8)
    shuffle_bytes = []
    original_store = tiles.store

    def record_shuffle_bytes(df):
        bytes_before = get_shuffle_write_bytes(spark)
        stored_df = original_store(df)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
        return stored_df

    tokens = spark.range(80 * 100).selectExpr(
        "id % 80 AS id", "xxhash64(id % 40, id DIV 80) AS token"
    )
    aggregations = F.collect_list("token").alias("tokens"), tiles.parity_bitmap(
        "token"
    ).alias("bitmap")
    profiles = original_store(
        tokens.groupBy("id").agg(*aggregations).withColumn("n_tokens", F.size("tokens"))
    )
    required_overlap = similarity.need(F.col("n_tokens"), F.col("n_tokens"))
    entries = profiles.selectExpr(
        "0L AS group", "id", "id AS component", "n_tokens", "false AS inside"
    )
    entries = entries.withColumns(
        {
            "need": required_overlap,
            "slack": similarity.worth(F.col("n_tokens")) - required_overlap,
        }
    )
    monkeypatch.setattr(tiles, "store", record_shuffle_bytes)
    monkeypatch.setattr(tiles, "_WAVE_WORDS", 1)
    with force_large_table_plans(spark, group_rows=8):
        links = tiles.find_links_in_groups(entries, profiles, similarity)
    assert set(links.collect()) == {(set_id + 40, set_id) for set_id in range(40)}
    assert max(shuffle_bytes) < 0.4 * sum(shuffle_bytes)
