import pytest
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.operators.lookup import (
    Dimension,
    RepeatedLookup,
    attach,
    find_skewed_keys,
    repartition_with_salt,
)
from halfstar.sources.scratch import materialize
from tests.support import (
    force_large_table_plans,
    assert_same_rows,
    get_max_partition_rows,
    get_physical_plan,
    session_options,
)

MANY_PARTITIONS_OPTIONS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return 4000 rows, half of which are duplicates of a single hot key."""
    return spark.range(4000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )


@pytest.fixture
def names(spark):
    return Dimension.store(
        spark.range(3000).selectExpr("id AS key", "string(id) AS name"), "key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_null_safe_join(spark, either_route, how):
    facts = spark.range(60, numPartitions=4).selectExpr(
        "id", "if(id < 20, NULL, if(id < 40, 1, id % 7)) AS key"
    )
    dim_df = spark.createDataFrame(
        [(None, "none"), (1, "one"), (2, None), (99, "unused")],
        "key BIGINT, name STRING",
    )
    expected = facts.join(dim_df, facts.key.eqNullSafe(dim_df.key), how).select(
        "id", facts.key, "name"
    )
    assert_same_rows(attach(facts, Dimension.store(dim_df, "key"), how=how), expected)


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', 5000)",
        "sequence(1, 1000)",
        "array(struct(array(repeat('x', 5000))))",
    ],
)
def test_strings_and_arrays_count_towards_broadcast_threshold(spark, value):
    with session_options(spark, {settings.BROADCAST_BYTES: 10_000}):
        assert Dimension.measure(spark.range(10), "id").fits_broadcast
        assert not Dimension.measure(
            spark.range(10).withColumn("value", F.expr(value)), "id"
        ).fits_broadcast


def test_broadcasts_only_dimensions_within_threshold(spark, names):
    facts = spark.range(100).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(attach(facts, names))
    with force_large_table_plans(spark):
        assert "Broadcast" not in get_physical_plan(attach(facts, names))


def test_salting_distributes_skewed_key_with_identical_rows(spark, skewed, names):
    with force_large_table_plans(spark, group_rows=100), session_options(
        spark, MANY_PARTITIONS_OPTIONS
    ):
        assert get_max_partition_rows(skewed.join(names.frame, "key", "left")) >= 2000
        assert get_max_partition_rows(attach(skewed, names)) < 600
        assert get_max_partition_rows(repartition_with_salt(skewed, "key")) < 600


def test_large_lookup_join_is_eliminated_when_columns_are_unused(spark, skewed, names):
    with force_large_table_plans(spark, group_rows=100):
        assert "Join" not in get_physical_plan(
            attach(skewed, names).groupBy("key").count()
        )


def test_repeated_lookup_shuffles_only_dimension_after_first_join(spark, names):
    facts = materialize(
        spark.range(4000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    )
    with force_large_table_plans(spark, group_rows=100), session_options(
        spark, MANY_PARTITIONS_OPTIONS
    ), RepeatedLookup(facts) as lookup:
        assert_same_rows(lookup.attach(names), attach(facts, names))
        assert get_max_partition_rows(lookup.attach(names)) < 600
        plan_above_cache, cache_scan, _ = get_physical_plan(
            lookup.attach(names)
        ).partition("InMemoryTableScan")
        assert cache_scan and "Exchange" not in plan_above_cache


def test_facts_are_repartitioned_once_for_all_broadcast_lookups(spark, names):
    facts = materialize(spark.range(4000).selectExpr("id AS key", "id % 50 AS owner"))
    with RepeatedLookup(facts) as lookup:
        partitioned_df = lookup.attach_and_gather(
            names, "owner", find_skewed_keys(facts, "owner")
        )
        max_names = partitioned_df.groupBy("owner").agg(F.max("name"))
        plan_above_cache, cache_scan, _ = get_physical_plan(max_names).partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in plan_above_cache
        assert_same_rows(
            max_names,
            attach(facts, names, how="inner").groupBy("owner").agg(F.max("name")),
        )
