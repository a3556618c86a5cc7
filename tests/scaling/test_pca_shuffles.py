import numpy as np
from pyspark.sql import functions as F

from halfstar.functions.vectors import elementwise
from halfstar.models import pca
from halfstar.operators.lookup import RepeatedLookup
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_MOVIE_KEY
from tests.support import (
    force_large_table_plans,
    session_options,
    get_shuffle_write_bytes,
)


def test_pca_iteration_does_not_shuffle_vectors_per_id_and_partition(spark):
    n_cells = 40_000
    pairs = spark.range(n_cells).selectExpr(
        "id DIV 200 AS user_id", "id % 200 AS movie_id"
    )
    cells = materialize(pairs.withColumn("cell", F.xxhash64(*USER_MOVIE_KEY) / 1e19))
    initial_basis = (
        spark.range(200)
        .toDF("movie_id")
        .withColumn("vectors", elementwise("xxhash64(movie_id, {i}) / 1e19D", 12))
    )
    many_partitions = session_options(spark, {"spark.sql.shuffle.partitions": 32})
    with force_large_table_plans(
        spark, group_rows=n_cells
    ), many_partitions, RepeatedLookup(cells) as lookup:
        pca._extend_basis(initial_basis, lookup, 0, np.eye(12))
        bytes_before = get_shuffle_write_bytes(spark)
        assert pca._extend_basis(initial_basis, lookup, 0, np.eye(12)).count() == 200
        assert get_shuffle_write_bytes(spark) - bytes_before < 12 * n_cells
