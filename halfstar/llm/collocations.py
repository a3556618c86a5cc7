"""Collocation mining: find each language's most strongly associated phrases, such as names and fixed expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.llm.phrases import count_phrases
from halfstar.llm.staging import store
from halfstar.operators.ordering import top_k_per_group
from halfstar.sources.scratch import drop_materialized

_SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` collocations per `lang` among phrases of 2 to `max_words` words seen at least `min_count` times.

    The result has a 1-based `rank`, the columns of `score_phrases` and the language's word count `n`. Score ties
    are broken by higher frequency, then by byte order. See `count_phrases` for tokenization and edge cases.
    Languages without a frequent phrase produce no rows.
    """
    counts = count_phrases(docs, min_count, max_words)
    scored = score_phrases(counts.phrases, nested_percent)
    ranked = top_k_per_group(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top
    ).join(counts.totals, "lang")
    ranked = ranked.select(
        "lang",
        F.col("position").cast("long").alias("rank"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )
    # By default, Spark applies the window group limit before the shuffle only for limits of up to 1,000.
    with settings.with_default_options(
        docs.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(top)}
    ):
        ranked = store(ranked)
    drop_materialized(counts.phrases, counts.totals)
    return ranked


def score_phrases(phrases: DataFrame, nested_percent: int) -> DataFrame:
    """Return `lang`, `phrase`, its count `a`, and the part counts `l` and `r` and `score` of its lowest-scoring split.

    The score is the Dice coefficient 2a / (l + r) in integer millionths; ties go to the first split. A phrase
    is excluded if it is nested in a longer frequent phrase that has at least `nested_percent` percent of its count.
    """
    words = F.split("phrase", " ").alias("words")
    candidates = phrases.filter("n_words > 1").select(
        "lang", "phrase", "n_words", words, F.col("count").alias("a")
    )

    splits = candidates.withColumn("k", F.expr("explode(sequence(1, n_words - 1))"))
    splits = splits.withColumns(
        {"l_part": _part("1", "k"), "r_part": _part("k + 1", "n_words - k")}
    )
    for side in "lr":
        part_counts = phrases.selectExpr(
            "lang", f"phrase AS {side}_part", f"count AS {side}"
        )
        splits = splits.join(part_counts, ["lang", f"{side}_part"])
    score = F.call_function(
        "div", _widen_count("a") * 2 * _SCORE_SCALE, _widen_count("l") + F.col("r")
    ).alias("score")
    min_score_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut")
    )

    enclosing_counts = (
        candidates.filter("n_words > 2")
        .withColumn("length", F.expr("explode(sequence(2, n_words - 1))"))
        .withColumn("start", F.expr("explode(sequence(1, n_words - length + 1))"))
        .groupBy("lang", _part("start", "length").alias("phrase"))
        .agg(F.max("a").alias("enclosing"))
    )
    is_not_nested = F.isnull("enclosing") | (
        _widen_count("enclosing") * 100 < _widen_count("a") * nested_percent
    )
    non_nested = min_score_splits.join(
        enclosing_counts, ["lang", "phrase"], "left"
    ).filter(is_not_nested)
    return non_nested.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _part(start: str, length: str) -> Column:
    return F.expr(f"array_join(slice(words, {start}, {length}), ' ')")


def _widen_count(count_col: str) -> Column:
    """Cast a count to decimal so that its products stay exact beyond 64 bits."""
    return F.col(count_col).cast("decimal(19, 0)")
