"""Tests for the conversation prefix trie. All chat turns in this module are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from halfstar.llm import queries
from halfstar.llm.conversation_trie import build_prefix_trie
from halfstar.llm.digests import compute_id_digests
from halfstar.llm.documents import read
from halfstar.llm.turn_monoid import TurnMonoid
from tests.llm.plain_trie import reference_trie
from tests.llm.support import to_multiset, random_text, table
from tests.support import force_large_table_plans

TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
FORKS_SCHEMA = "conv_id LONG, base_id LONG, n_replaced LONG"
LONG_TEXT = random_text(100_000, seed=1)
EDGE_CASE_TURNS = [
    (None, 0, "user", "of no conversation"),
    (-101, 5, None, None),
    (-101, None, "user", "comes first"),
    (102, 7, "user", "comes first"),
    (102, 9, "", ""),
    (103, 1, "user", "b tied"),
    (103, 1, "user", "a\ttied "),
    (103, 1, "user", "b tied"),
    (104, 0, "user", "a\ttied "),
    (104, 1, "user", "b tied"),
    (105, 0, "us", "era\ttied "),
    (106, 0, "user", LONG_TEXT),
    (2**62, 0, "user", LONG_TEXT),
]


def make_conversations(n_conversations):
    rng = random.Random(0)
    return [
        (
            conv_id,
            3 * turn,
            rng.choice(["user", "user", "bot"]),
            rng.choice(["hi", "hi", "how are you"]),
        )
        for conv_id in range(n_conversations)
        for turn in range(rng.randint(1, 9))
    ]


def test_forks_and_edge_cases_match_reference_trie(spark):
    rng = random.Random(1)
    turns = make_conversations(80) + EDGE_CASE_TURNS
    forks = {
        conv_id: (rng.choice([0, 0, 1, 103, conv_id, 999, None]), rng.randrange(12))
        for conv_id in range(1, 60)
    }
    edge_case_forks = [
        (60, 0, None),
        (61, 0, -1),
        (59, 5000, 1),
        (None, 0, 1),
        (998, 0, 1),
    ]
    forks_df = table(
        spark,
        [*((conv_id, *fork) for conv_id, fork in forks.items()), *edge_case_forks],
        FORKS_SCHEMA,
    )
    with force_large_table_plans(spark, group_rows=2):
        assert to_multiset(
            build_prefix_trie(table(spark, turns, TURNS_SCHEMA), forks_df).report()
        ) == reference_trie(turns, forks)


def test_shared_prefixes_match_reference_trie(spark, medium_dir):
    turns = read(spark, medium_dir, "conversations").collect()
    assert to_multiset(queries.shared_prefixes(spark, medium_dir)) == reference_trie(
        turns, {}
    )


def test_detects_collisions_and_widens_fingerprints(spark):
    turns = [(conv_id, 0, "user", f"question {conv_id % 40}") for conv_id in range(100)]
    narrow_monoid = TurnMonoid(n_lanes=2, modulus=5)
    assert to_multiset(
        build_prefix_trie(
            table(spark, turns, TURNS_SCHEMA), monoid=narrow_monoid
        ).report()
    ) == reference_trie(turns, {})


def test_monoid_product_is_independent_of_split_point(spark):
    monoid = TurnMonoid()
    split_points = [0, 1, 1024, 2500, 4999]
    length = 5000
    turns_df = spark.range(length).selectExpr(
        "id % 7 AS said", "id", f"explode(array{tuple(split_points)}) AS cut"
    )
    segments_df = turns_df.selectExpr(
        "cut",
        "id >= cut AS is_suffix",
        "if(is_suffix, id - cut, id) AS index",
        "id",
        "said",
    )
    segments_df = monoid.with_products_before(
        segments_df.withColumn("turn", monoid.of_turn("said", "said")),
        "cut",
        "is_suffix",
    )
    last_turns_df = segments_df.filter(f"id IN (cut - 1, {length - 1})").withColumn(
        "product", monoid.combine("before", "turn")
    )
    segment_products_df = last_turns_df.groupBy("cut").agg(
        F.coalesce(
            F.max(F.when(~F.col("is_suffix"), F.col("product"))), monoid.identity()
        ).alias("head"),
        F.max(F.when(F.col("is_suffix"), F.col("product"))).alias("suffix"),
    )
    products = [
        row[0]
        for row in segment_products_df.select(
            monoid.combine("head", "suffix")
        ).collect()
    ]
    assert products == [products[0]] * len(split_points)
    assert products[0][:2] == (length, sum(i % 7 for i in range(length)))


def test_hashes_ids_in_numeric_order_across_chunks(spark):
    ids_df = spark.range(-50, 9000, numPartitions=4).selectExpr(
        "id % 10 = 0 AS is_round", "id"
    )
    serialized_ids = {
        key: ",".join(str(i) for i in range(-50, 9000) if (i % 10 == 0) == key)
        for key in (False, True)
    }
    expected = {
        key: hashlib.sha256(text.encode()).hexdigest()
        for key, text in serialized_ids.items()
    }
    assert dict(compute_id_digests(ids_df, ["is_round"], "id").collect()) == expected


def test_empty_input_returns_no_nodes(spark):
    assert build_prefix_trie(table(spark, [], TURNS_SCHEMA)).report().collect() == []
