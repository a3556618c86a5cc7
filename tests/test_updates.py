"""Tests for table upserts and incremental model updates with duplicate, out-of-order and interrupted batches."""

import pytest
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.models.effects import EffectModel, fit_effects
from halfstar.models.incremental import refresh_model, initialize_model
from halfstar.operators import upsert
from halfstar.operators.lookup import Dimension
from halfstar.operators.upsert import UpsertTable
from halfstar.plans.updates import iter_monthly_batches
from halfstar.sources.releases import get_current_release, list_published_releases
from halfstar.sources.tables import RATING_COLUMNS, read_valid_ratings
from tests.support import assert_same_rows, session_options


def create_versioned_df(spark, *rows):
    df = spark.createDataFrame(rows, "key INT, version INT, value STRING")
    return df.select("key", F.struct("version", "value").alias("latest"))


def values(table):
    return sorted((row.key, row.latest.value) for row in table.read().collect())


def test_upsert_keeps_latest_version_regardless_of_order_and_compaction(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ("key",))
    table.merge(
        create_versioned_df(spark, (1, 5, "base"), (2, 5, "base"), (3, 5, "base"))
    )
    newer_df = create_versioned_df(spark, (1, 9, "newer"), (4, 9, None))
    older_df = create_versioned_df(spark, (1, 7, "older"), (2, 1, "stale"))
    for batch_df in (newer_df, older_df, newer_df):
        table.merge(batch_df)
    expected = [(1, "newer"), (2, "base"), (3, "base"), (4, None)]
    assert values(table) == expected

    table.compact()
    assert values(table) == expected
    table.merge(older_df)
    assert values(table) == expected


def test_merge_compacts_only_at_change_set_count_or_size_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "_MAX_CHANGE_SETS", 3)
    table = UpsertTable(spark, str(tmp_path), ("key",))
    for version, n_keys in enumerate([5000, 1, 2, 3, 20_000]):
        table.merge(
            spark.range(n_keys).selectExpr(
                "id AS key", f"struct({version} AS version, id AS value) AS latest"
            )
        )

    layer_row_counts = [
        (layer, release.read(layer).count())
        for release in list_published_releases(spark, str(tmp_path))
        for layer in ("base", "changes")
        if release.has(layer)
    ]
    assert layer_row_counts[:5] == [
        ("base", 5000),
        ("changes", 1),
        ("changes", 2),
        ("changes", 3),
        ("base", 5000),
    ]
    assert layer_row_counts[5:] == [("changes", 20_000), ("base", 20_000)]


def test_key_lookup_prunes_partitions_of_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "_PART_BYTES", 4000)
    table = UpsertTable(spark, str(tmp_path), ("key",))
    table.merge(
        create_versioned_df(spark, *((key, 1, str(key)) for key in range(5000)))
    )
    table.merge(create_versioned_df(spark, (7, 2, "changed"), (8, 2, "changed")))
    filtered_df = table.read(
        only=Dimension.store(spark.createDataFrame([(7,), (9,)], "key INT"), "key")
    )
    assert sorted((row.key, row.latest.value) for row in filtered_df.collect()) == [
        (7, "changed"),
        (9, "9"),
    ]
    assert (
        sum("/base/" in path for path in filtered_df.inputFiles())
        <= 2
        < len(table.read().inputFiles()) / 4
    )
    assert len(values(table)) == 5000


def test_retention_removes_only_superseded_releases_of_its_own_application(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ("key",))
    table.merge(create_versioned_df(spark, *((key, 0, "first") for key in range(500))))
    with session_options(spark, {settings.RETAINED_RELEASES: 1}):
        for version in (1, 2):
            table.compact()
            table.merge(create_versioned_df(spark, (version, version, "changed")))
    assert [
        release.number for release in list_published_releases(spark, str(tmp_path))
    ] == [1, 4, 5]
    assert values(table)[:4] == [
        (0, "first"),
        (1, "changed"),
        (2, "changed"),
        (3, "first"),
    ]


def test_monthly_batches_split_at_utc_midnight(spark):
    boundary_timestamps = [
        "2024-12-31 23:59:59.999999Z",
        "2025-01-01 00:00:00Z",
        "2025-01-31 23:59:59Z",
        "2025-03-01 00:00:00Z",
    ]
    events_df = spark.range(1).select(
        F.explode(F.lit(boundary_timestamps).cast("array<timestamp>")).alias(
            "received_at"
        )
    )
    assert [batch_df.count() for batch_df in iter_monthly_batches(events_df)] == [
        1,
        2,
        1,
    ]


def test_refresh_deduplicates_events_across_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    model_dir = str(tmp_path)
    archive_df = read_valid_ratings(spark, awkward_dir)
    feed_df = read_valid_ratings(spark, awkward_dir, "rating_feed")
    initialize_model(archive_df, model_dir, lam=5)
    for batch_filter in ("event_id >= 80", "event_id < 120", "event_id < 50"):
        refresh_model(feed_df.filter(batch_filter), model_dir)

    assert len(list_published_releases(spark, model_dir)) == 3
    refit_model = fit_effects(
        archive_df.union(feed_df.distinct().select(*RATING_COLUMNS)), lam=5
    )
    assert_same_rows(
        EffectModel.load(get_current_release(spark, model_dir)).to_table(),
        refit_model.to_table(),
    )
    with pytest.raises(FileExistsError):
        initialize_model(archive_df, model_dir)
