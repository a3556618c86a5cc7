"""Jobs that split the ratings into training and holdout sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.operators.holdout import (
    TEST_SHARE,
    Splits,
    label_splits,
    repair_cold_start,
    require_no_cold_rows,
    split_off_validation,
    three_way_split,
)
from halfstar.operators.reshape import (
    explode_sides,
    explode_variants,
    create_literal_table,
)
from halfstar.operators.sampling import stratified_draw
from halfstar.plans.inputs import read_train_and_probe
from halfstar.sources.releases import Release, publish
from halfstar.sources.tables import RATING_COLUMNS, read_valid_ratings


def write_split_sizes(sizes: DataFrame, release: Release) -> None:
    """Write `split_sizes` and raise if any split has missing ratings, which are unusable for training or evaluation."""
    invalid_splits = (
        release.write("split_sizes", sizes).filter("n_missing_rating > 0").collect()
    )
    if invalid_splits:
        raise ValueError(
            f"Ratings are missing in: {', '.join(row.split for row in invalid_splits)}"
        )


def write_splits(splits: Splits, release: Release) -> Splits:
    """Write the three splits, validate the written tables, and return DataFrames that read from them."""
    written_splits = Splits(**release.write_all(splits._asdict()))
    run_concurrently(
        release.spark,
        lambda: write_split_sizes(written_splits.sizes(), release),
        lambda: require_no_cold_rows(*written_splits),
    )
    return written_splits


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic holdout sample of exactly 20% of each rating stratum."""
    flagged_ratings = stratified_draw(
        read_valid_ratings(spark, data_dir), TEST_SHARE, "test:1"
    )
    return flagged_ratings.withColumnRenamed("drawn", "held_out")


def validation_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out a stratified 10% sample of the ratings for final validation.

    Sampled cold-start rows (unseen user or movie) are returned to the development set and flagged as `moved`.
    Publishes `development` and `validation` after checking that every validation user and movie
    also appears in the development set.
    """
    development, validation = (
        df.select(*RATING_COLUMNS, F.col("cold_reason").isNotNull().alias("moved"))
        for df in split_off_validation(read_valid_ratings(spark, data_dir))
    )
    with publish(spark, output_dir) as release:
        written_splits = release.write_all(
            {"development": development, "validation": validation}
        )
        require_no_cold_rows(
            written_splits["development"], written_splits["validation"]
        )
    return label_splits(**written_splits).select(*RATING_COLUMNS, "split", "moved")


def cold_start_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move cold-start holdout rows (unseen user or movie) into the training set."""
    train, holdout = repair_cold_start(
        *read_train_and_probe(spark, data_dir), repair="move"
    )
    return label_splits(train=train, holdout=holdout)


def cold_start_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy cold-start holdout rows into the training set. Both copies are flagged as `leaked`."""
    train, holdout = repair_cold_start(
        *read_train_and_probe(spark, data_dir), repair="copy"
    )
    leaked = F.col("cold_reason").isNotNull().alias("leaked")
    return label_splits(train=train, holdout=holdout).select(
        "split", *RATING_COLUMNS, leaked
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three-way split under both cold-start strategies: copy, which leaks rows, and move."""
    copy_splits = three_way_split(read_valid_ratings(spark, data_dir), "copy")
    # The move strategy yields the same rows as copy, minus the cold-start rows that copy leaves in the holdout sets.
    strategy_filters = {"copy": "true", "move": "NOT leaked OR split = 'train'"}
    strategy_aggs = explode_variants(
        {
            "repair": strategy,
            "n": F.expr(f"count_if({predicate})"),
            "total": F.expr(f"sum(rating) FILTER (WHERE {predicate})"),
            "n_leaked": F.count_if(F.col("leaked") & F.lit(strategy == "copy")),
        }
        for strategy, predicate in strategy_filters.items()
    )
    split_stats = (
        copy_splits.labelled()
        .select("split", "rating", "leaked", explode_sides())
        .groupBy("split", "side", "id")
        .agg(strategy_aggs)
        .filter("n > 0")
        .groupBy("repair", "split")
        .agg(
            F.expr("sum(n) FILTER (WHERE side = 'user') AS n_rows"),
            F.expr("count_if(side = 'user') AS n_users"),
            F.expr("count_if(side = 'movie') AS n_movies"),
            F.expr("sum(total) / sum(n) AS mean_rating"),
            F.expr("sum(n_leaked) FILTER (WHERE side = 'user') AS n_leaked"),
        )
    )
    all_combinations = create_literal_table(
        spark,
        (
            {"repair": strategy, "split": split}
            for strategy in ("copy", "move")
            for split in Splits._fields
        ),
    )
    report = all_combinations.join(split_stats, ["repair", "split"], "left")
    return report.fillna(0, ["n_rows", "n_users", "n_movies", "n_leaked"])
