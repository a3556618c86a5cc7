"""Tests that streaming output is independent of input batching, ordering, duplicates and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar import streaming
from halfstar.sources.tables import SCHEMAS
from tests.support import (
    add_table_file,
    build_arrow_table,
    write_tables,
)

STREAMED_TABLES = ("rating_feed", "score_requests", "rating_lines")


def write_stream_batch(
    source_dir: str, data_dir: Path, batch_index: int, n_batches: int
) -> None:
    """Write one of `n_batches` random splits of each streamed table to the data directory."""
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        batch = table.take(
            np.random.default_rng(0).permutation(table.num_rows)[batch_index::n_batches]
        )
        if name == "rating_lines":
            landing_dir = data_dir / "rating_lines.txt"
            landing_dir.mkdir(exist_ok=True)
            (landing_dir / f"{batch_index}.txt").write_text(
                "".join(f"{line}\n" for line in batch["line"].to_pylist()), "utf-8"
            )
        else:
            add_table_file(data_dir, name, batch)


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def running_job(spark, job, data_dir: str, output_dir: str):
    """Run a streaming job in the background, yielding its query and result future once available input is processed."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, data_dir, output_dir, "1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            yield query, future
        finally:
            query.stop()


@pytest.fixture
def data_dir(awkward_dir, tmp_path):
    """Return a data directory with the static tables and no streaming input yet."""
    for name in set(SCHEMAS) - set(STREAMED_TABLES):
        shutil.copytree(
            f"{awkward_dir}/{name}.parquet", tmp_path / "data" / f"{name}.parquet"
        )
    return tmp_path / "data"


def test_catalog_update_does_not_change_deployed_model_predictions(spark, tmp_path):
    job = streaming.stream_predictions
    output_dir = str(tmp_path / "out")
    ratings = [(1, 1, 5.0, 0), (2, 2, 1.0, 0)]
    movies = [(1, "Good (1990)", ""), (2, "Bad (2000)", "")]
    data_dir = write_tables(
        tmp_path, ratings=ratings, movies=movies, score_requests=[(1, 1, 3, 0)]
    )
    job(spark, data_dir, output_dir)
    add_table_file(
        data_dir,
        "movies",
        build_arrow_table("movies", [(3, "Newly listed (2000)", "")]),
    )
    add_table_file(
        data_dir, "score_requests", build_arrow_table("score_requests", [(2, 1, 3, 0)])
    )
    first, second = job(spark, data_dir, output_dir).collect()
    assert first.pred == second.pred


def test_every_line_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    for _ in range(2):
        accepted_df = streaming.stream_rating_log_ingest(
            spark, awkward_dir, str(tmp_path)
        )
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rejected_df.filter("reject_reason IS NULL").isEmpty()
    assert (
        accepted_df.count() + rejected_df.count()
        == pq.read_table(f"{awkward_dir}/rating_lines.parquet").num_rows
    )
