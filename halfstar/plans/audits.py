"""Data quality checks on the input tables, to run before fitting any model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.stars import classify_rating
from halfstar.functions.titles import release_year, suffix_year
from halfstar.operators.reshape import union_all
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS, read_table


def _compute_quality_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count quality issues, aggregating by user-movie pair and then by movie so the join sees one row per movie."""
    conditions = {
        "n_rows": F.lit(True),
        "n_missing_rating": classify_rating() == "missing",
        "n_off_scale": classify_rating() == "off_scale",
        "n_missing_time": F.coalesce("ts_epoch", F.lit(0)) <= 0,
    }
    per_pair = (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            *(
                F.sum(F.when(condition, F.col("copies"))).alias(name)
                for name, condition in conditions.items()
            ),
            F.sum(F.col("copies") - 1).alias("n_repeated_rows"),
        )
        .withColumn("n_repeated_pairs", (F.col("n_rows") > 1).cast("int"))
    )
    count_columns = per_pair.drop(*USER_MOVIE_KEY).columns
    return (
        per_pair.groupBy("movie_id")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .join(
            movies.select("movie_id", F.lit(True).alias("listed")), "movie_id", "left"
        )
        .withColumn("n_uncatalogued", F.when(F.col("listed").isNull(), F.col("n_rows")))
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in (*count_columns, "n_uncatalogued")
            )
        )
    )


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, off-scale ratings, duplicates and uncatalogued rows in the archive and holdout sets."""
    movies = read_table(spark, data_dir, "movies")
    return union_all(
        _compute_quality_counts(read_table(spark, data_dir, source), movies).select(
            F.lit(source).alias("source"), "*"
        )
        for source in ("ratings", "probe_ratings")
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies that are not in the catalog, have no ratings, or have a missing or conflicting release year."""
    catalog = read_table(spark, data_dir, "movies").select(
        "movie_id",
        F.lit(True).alias("listed"),
        release_year().alias("released"),
        suffix_year().alias("suffix_year"),
    )
    counts = (
        read_table(spark, data_dir, "ratings")
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_ratings"))
    )
    checks = {
        "not_listed": "listed IS NULL",
        "never_rated": "n_ratings = 0",
        "no_year": "listed AND released IS NULL",
        "year_conflict": "released != suffix_year",
    }
    issues = F.array_compact(
        F.array(
            *(F.when(F.expr(condition), issue) for issue, condition in checks.items())
        )
    )
    return (
        catalog.join(counts, "movie_id", "full")
        .fillna({"n_ratings": 0})
        .select(
            "movie_id",
            F.explode(issues).alias("issue"),
            "released",
            "suffix_year",
            "n_ratings",
        )
    )
