from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.sources import files
from halfstar.sources.releases import (
    get_current_release,
    publish,
    list_published_releases,
)
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_observing,
    new_scratch_path,
    scratch_scope,
)
from tests.support import session_options


def test_failed_publish_keeps_previous_release_current(spark, tmp_path):
    output_dir = str(tmp_path)
    with publish(spark, output_dir) as release:
        release.write_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(RuntimeError), publish(spark, output_dir) as release:
        release.write("a", spark.range(2))
        raise RuntimeError("stopped")
    assert get_current_release(spark, output_dir).read("a").count() == 1

    with publish(spark, output_dir) as release:
        release.write("a", spark.range(3))
    assert get_current_release(spark, output_dir).read("a").count() == 3
    assert not get_current_release(spark, output_dir).has("b")
    assert [
        release.number for release in list_published_releases(spark, output_dir)
    ] == [1, 3]


def test_get_current_release_raises_when_nothing_is_published(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        get_current_release(spark, str(tmp_path / "nowhere"))


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with session_options(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": tmp_path,
        },
    ):
        materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(2)).inputFiles()
    after_df = materialize(spark.range(3))
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert (before_df.count(), after_df.count()) == (1, 3)


def test_drop_materialized_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    materialized_df = materialize(input_df)
    drop_materialized(input_df, materialized_df)
    assert input_df.count() == 3
    assert not any(files.exists(spark, path) for path in materialized_df.inputFiles())


def test_default_option_stays_set_until_last_overlapping_context_exits(spark):
    first, second = (
        settings.with_default_options(spark, {"spark.halfstar.example": "on"})
        for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.halfstar.example") == "on"
    assert spark.conf.get("spark.halfstar.example", None) is None


def test_new_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session)


@pytest.mark.parametrize("n", [0, 10])
def test_metrics_are_collected_during_write(spark, n):
    _, metrics = materialize_observing(
        spark.range(n), n=F.count("*"), highest=F.max("id")
    )
    assert metrics == {"n": n, "highest": n - 1 if n else None}
