"""Exact Jaccard verification, using union-find over the sets in each row to avoid exploding pairs into rows.

Only Spark built-in functions are used. Pairs that are already connected are skipped, and each row emits only
the edges of a spanning forest.
"""

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.llm.staging import store, store_with_total
from halfstar.operators.reshape import repartition_for_compute, union_all
from halfstar.sources.scratch import drop_materialized

_MAX_SIDE_MEMBERS = 512
_MAX_SIDE_TOKENS = 2**18
# A bitmap starts with a few coarse words, which cheaply reject dissimilar pairs, followed by the fine words.
_COARSE_WORDS, _FINE_WORDS = 4, 16
# Shuffle budget per wave of tiles: this many copies of the profiles or this many 64-bit words, whichever is larger.
_WAVE_COPIES, _WAVE_WORDS = 2, 2**25


@dataclass(frozen=True)
class Similarity:
    """Treats texts as similar when the Jaccard index of their shingles is at least `threshold`.

    `shingles` maps the name of a text column to a column of non-empty arrays of distinct hashes.

    The test uses integer arithmetic so that pairs exactly at the threshold pass. It operates on *tokens*: either
    a set's shingles or its difference from any shared centre set. Two sets are similar if and only if their overlap
    score (`worth`) is at least the sum of their required scores (`need`). A set's *slack* is its maximum possible
    overlap score minus its own required score.
    """

    shingles: Callable[[str], Column]
    threshold: float

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).limit_denominator().as_integer_ratio()

    def worth(self, n_common: Column) -> Column:
        """Return the overlap score for `n_common` shared tokens."""
        return n_common.cast("long") * (2 * sum(self._ratio))

    def need(self, size: Column, n_tokens: Column) -> Column:
        """Return the required score for a set of `size` shingles. It is negative for sets close to the centre."""
        numerator, denominator = self._ratio
        return n_tokens.cast("long") * (denominator + numerator) - size.cast("long") * (
            denominator - numerator
        )

    def least_common(
        self, size: Column, n_tokens: Column, min_required_score: Column
    ) -> Column:
        """Return the minimum token overlap with any similar set whose `need` is at least `min_required_score`."""
        numerator, denominator = self._ratio
        overlap_bound = F.floor(
            (self.need(size, n_tokens) + min_required_score) / self.worth(F.lit(1))
        )
        return F.greatest(
            overlap_bound,
            n_tokens
            - F.ceil(size.cast("long") * (denominator - numerator) / numerator),
        )


def get_max_side_members(spark: SparkSession) -> int:
    """Return the approximate maximum number of sets on one side of a tile."""
    return min(_MAX_SIDE_MEMBERS, settings.group_rows(spark))


def parity_bitmap(token_col: str) -> Column:
    """Aggregate tokens into a parity bitmap. Hamming distance is a lower bound on the number of differing tokens."""
    bit = F.expr(f"shiftleft(1L, int({token_col} & 63))")
    word = F.shiftright(token_col, 6).bitwiseAND(_FINE_WORDS - 1)
    fine = [F.bit_xor(F.when(word == i, bit).otherwise(0)) for i in range(_FINE_WORDS)]
    coarse = (
        functools.reduce(type(bit).bitwiseXOR, fine[i::_COARSE_WORDS])
        for i in range(_COARSE_WORDS)
    )
    return F.array(*coarse, *fine)


def find_links_in_rows(df: DataFrame, similarity: Similarity) -> DataFrame:
    """Link each id `a` to its component's minimum id `b`, within each row of two or more `sets` (`id`, `shingles`)."""

    def to_member(item: Column) -> Column:
        required_score = similarity.need(F.size(item.shingles), F.size(item.shingles))
        slack = similarity.worth(F.size(item.shingles)) - required_score
        return F.struct(
            item.id.alias("label"),
            required_score.alias("need"),
            slack.alias("slack"),
            item.shingles.alias("tokens"),
        )

    tiles = df.select(
        F.transform("sets", to_member).alias("members"),
        F.lit(None).cast("int").alias("n_left"),
    )
    return tiles.select(
        _spanning_links(
            lambda a, b: _passes_size_filter(a, b) & _is_similar(a, b, similarity)
        )
    )


def find_links_in_groups(
    entries: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize edges (`a`, `b`) connecting all components that have similar members in the same group.

    `entries` has `group`, `id`, `component`, `n_tokens`, `need`, `slack` and `inside`, which flags one component
    per group; `profiles` has each id's `tokens`, `n_tokens` and `bitmap`. Each group is split into blocks of bounded
    size (sides), and each pair of sides is compared in a tile unless both are `inside`. The tiles can be many times
    larger than the profiles, so they are shuffled in sequential batches (waves), with only one on disk at a time.
    """
    weight = F.expr(
        f"least(greatest(n_tokens / {_MAX_SIDE_TOKENS}, 1 / {get_max_side_members(entries.sparkSession)}), 1)"
    )
    n_outer, n_inner = (
        F.ceil(F.sum(weight * (F.col("inside") == inside).cast("int")))
        for inside in (False, True)
    )
    profile_size = F.col("n_tokens") + _COARSE_WORDS + _FINE_WORDS
    shuffle_size = n_outer * F.sum(profile_size) + n_inner * F.sum(
        F.when(F.col("inside"), 0).otherwise(profile_size)
    )
    groups = entries.groupBy("group").agg(
        n_outer.alias("n_outer"), n_inner.alias("n_inner"), shuffle_size.alias("copied")
    )
    groups, total_shuffle_size = store_with_total(groups, F.col("copied"))
    n_waves = 1
    if total_shuffle_size > _WAVE_WORDS:
        n_waves = math.ceil(
            total_shuffle_size
            / max(
                _WAVE_WORDS, _WAVE_COPIES * profiles.agg(F.sum(profile_size)).first()[0]
            )
        )

    assigned_df = entries.join(groups, "group").selectExpr(
        *entries.columns,
        "if(inside, n_outer + pmod(xxhash64(id), n_inner), pmod(xxhash64(id), n_outer)) AS side",
        "n_outer + if(inside, 0, n_inner) AS n_partners",
    )
    wave_links = [
        store(_find_links_in_wave(assigned_df, profiles, similarity, wave, n_waves))
        for wave in range(n_waves)
    ]
    drop_materialized(groups)
    if n_waves == 1:
        return wave_links[0]
    links = store(union_all(wave_links).distinct())
    drop_materialized(*wave_links)
    return links


def _find_links_in_wave(
    entries: DataFrame,
    profiles: DataFrame,
    similarity: Similarity,
    wave: int,
    n_waves: int,
) -> DataFrame:
    in_wave = f"pmod(xxhash64(group, least(side, partner), greatest(side, partner)), {n_waves}) = {wave}"
    member = F.struct(
        F.col("component").alias("label"), "need", "slack", "tokens", "bitmap"
    )
    sides = (
        entries.filter(f"exists(sequence(0, n_partners - 1), partner -> {in_wave})")
        .join(profiles.select("id", "tokens", "bitmap"), "id")
        .groupBy("group", "side", "n_partners")
        .agg(F.collect_list(member).alias("members"))
        .withColumn(
            "partner",
            F.expr(
                f"explode(filter(sequence(0, n_partners - 1), partner -> {in_wave}))"
            ),
        )
        .selectExpr(
            "group",
            "least(side, partner) AS low",
            "greatest(side, partner) AS high",
            "members",
        )
    )
    tiles = (
        repartition_for_compute(sides, "group", "low", "high")
        .groupBy("group", "low", "high")
        .agg(F.collect_list("members").alias("sides"))
        .filter("size(sides) = 2 OR low = high AND size(sides[0]) > 1")
        .selectExpr(
            "flatten(sides) AS members",
            "if(low = high, NULL, size(sides[0])) AS n_left",
        )
    )

    def is_match(a: Column, b: Column) -> Column:
        def passes_bitmap_filter(word_indices: range) -> Column:
            hamming_distance = sum(
                F.bit_count(a.bitmap[i].bitwiseXOR(b.bitmap[i])) for i in word_indices
            )
            return (
                similarity.worth(
                    F.shiftright(
                        F.size(a.tokens) + F.size(b.tokens) - hamming_distance, 1
                    )
                )
                >= a.need + b.need
            )

        coarse = passes_bitmap_filter(range(_COARSE_WORDS))
        fine = passes_bitmap_filter(range(_COARSE_WORDS, _COARSE_WORDS + _FINE_WORDS))
        return _passes_size_filter(a, b) & coarse & fine & _is_similar(a, b, similarity)

    return tiles.select(_spanning_links(is_match))


def _passes_size_filter(a: Column, b: Column) -> Column:
    return (a.slack >= b.need) & (b.slack >= a.need)


def _is_similar(a: Column, b: Column, similarity: Similarity) -> Column:
    n_common = (
        F.size(a.tokens) + F.size(b.tokens) - F.size(F.array_union(a.tokens, b.tokens))
    )
    return similarity.worth(n_common) >= a.need + b.need


def _spanning_links(is_match: Callable[[Column, Column], Column]) -> Column:
    """Return a generator expression linking each `label` in a row's `members` to its component's minimum label.

    Each member is compared with all earlier ones. If `n_left` is not null, only the members after the first
    `n_left` are compared, and only against those first `n_left`.
    """
    members = F.col("members")

    def add_member(labels: Column, i: Column) -> Column:
        def collect_matches(matched: Column, j: Column) -> Column:
            is_new_match = ~F.array_contains(matched, labels[j]) & is_match(
                members[i], members[j]
            )
            return F.when(is_new_match, F.array_append(matched, labels[j])).otherwise(
                matched
            )

        def merge_components(matched: Column) -> Column:
            return F.transform(
                labels,
                lambda label: F.when(
                    F.array_contains(matched, label), F.array_min(matched)
                ).otherwise(label),
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.least(i, "n_left") - 1),
            F.array(labels[i]),
            collect_matches,
            merge_components,
        )

    labels = F.aggregate(
        F.sequence(F.coalesce("n_left", F.lit(1)), F.size(members) - 1),
        members.label,
        add_member,
    )
    links = F.zip_with(
        members.label, labels, lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    return F.inline(F.filter(links, lambda link: link.a != link.b))
