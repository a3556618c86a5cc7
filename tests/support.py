"""Test helpers for building small datasets and comparing results against DuckDB or pandas."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.sources.tables import SCHEMAS

RATING_SCHEMA = SCHEMAS["ratings"]
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_LTZ": pa.timestamp("us", "UTC"),
}


def build_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in the column order of the input table `table_name`."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_table_file(
    data_dir: Path | str,
    table_name: str,
    table: pa.Table,
    row_group_size: int | None = None,
) -> None:
    """Add a Parquet file to `table_name` atomically, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, table_dir / ".incoming", row_group_size)
    (table_dir / ".incoming").rename(final_path)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        add_table_file(data_dir, name, build_arrow_table(name, tables.get(name, [])))
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so rounding errors cannot reorder them."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    column_order = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )

    def sort_key(row: tuple) -> list[str]:
        return [
            repr(round(row[i], 6) + 0.0 if isinstance(row[i], float) else row[i])
            for i in column_order
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Set Spark session options for the duration of the block, then restore their previous values."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in reversed(previous_values.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_table_plans(spark: SparkSession, group_rows: int = 20):
    """Force large-table query plans on small inputs by disabling broadcast joins and salting skewed keys."""
    return session_options(
        spark,
        {
            settings.BROADCAST_BYTES: 0,
            settings.GROUP_ROWS: group_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )


def read_valid_ratings(data_dir: str, table_name: str = "ratings") -> pd.DataFrame:
    """Read a table into pandas, keeping only rows with a finite rating."""
    ratings = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return ratings[np.isfinite(ratings.rating)].reset_index(drop=True)


def predict_baseline(train: pd.DataFrame, pdf: pd.DataFrame) -> pd.Series:
    """Fit the movie and user baseline on `train` with pandas and return predictions for `pdf`."""
    residual = train.rating - train.rating.mean()
    prediction = train.rating.mean()
    for key in ("movie_id", "user_id"):
        groups = residual.groupby(train[key])
        effect = groups.sum() / (groups.size() + 3)
        residual = residual - train[key].map(effect)
        prediction = prediction + pdf[key].map(effect).fillna(0)
    return prediction


def build_residual_matrix(train: pd.DataFrame) -> pd.DataFrame:
    """Build the dense user-by-movie matrix of mean residuals, with NaN where there is no rating."""
    residuals = train.assign(cell=train.rating - predict_baseline(train, train))
    return residuals.pivot_table(index="user_id", columns="movie_id", values="cell")


def rmse(pdf: pd.DataFrame, prediction_col: str) -> float:
    """Return the root mean squared error of `prediction_col` against the ratings."""
    return float(np.sqrt(((pdf.rating - pdf[prediction_col]) ** 2).mean()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition in the DataFrame's final stage."""
    partition_ids = (
        df.withColumn("part", F.spark_partition_id()).toArrow()["part"].to_pylist()
    )
    return max(Counter(partition_ids).values())
