from pyspark.sql import functions as F

from halfstar import plans
from halfstar.operators.enrich import release_years
from halfstar.plans import inputs
from tests.support import write_tables


def test_model_selection_parses_each_title_once(spark, tmp_path, monkeypatch):
    # Ratings depend only on the month, so all four effects are refitted.
    ratings = [
        (i % 23, i % 7, 1.0 + 3 * (i % 2), i % 2 * 40 * 86_400 + i) for i in range(600)
    ]
    movies = [(i, f"Movie ({1990 + i})", "Drama") for i in range(7)]
    n_udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def parse_year_and_count(title):
        n_udf_calls.add(1)
        return int(title[-5:-1])

    monkeypatch.setattr(
        inputs,
        "release_years",
        lambda catalog: release_years(catalog, parse_year_and_count("title")),
    )
    (best,) = plans.select_and_refit_best_model(
        spark, write_tables(tmp_path, ratings=ratings, movies=movies)
    ).collect()
    assert best.n_effects == 4
    assert n_udf_calls.value == len(movies)
