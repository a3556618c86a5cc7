"""MinHash signatures and shingle sets for lines, using only Spark built-in functions.

Signatures use one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once into one slot,
and each slot keeps its minimum hash. Short lines are hashed in additional lower-priority passes to fill their
slots (Dahlgaard, Knudsen and Thorup, 2017).

The low bits of a band's bucket hold four bits from each of its slots. Concatenated across bands, these form the
line's *sketch*, which distinguishes likely matches from chance collisions in a single bucket.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.llm.staging import Sieve, evaluate_once, store
from halfstar.llm.tiles import Similarity
from halfstar.sources.scratch import drop_materialized

SLOT_BITS = 2
SKETCH_BITS = 4
BAND_SKETCH_BITS = SKETCH_BITS << SLOT_BITS

_CHARACTER_BYTES = 4
_PASS_BITS = 10
_HASHES_PER_SLOT = 3
# False negative rate of the sketch comparison for a pair exactly at the threshold.
_SKETCH_MISS_RATE = 1e-6
# Larger buckets skip the sketch comparison and keep all their lines as candidates.
_SKETCHED_MEMBERS = 4096
# At this sampling rate, a bucket of 20,000 lines is missed with probability below 1e-7.
_LINES_PER_PROBE = 1024
_BUCKETS_PER_TASK, _RANGES_PER_TASK = 2**20, 2
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Lists are aggregated in memory rather than by the sort-based fallback, so partitions must stay small.
_LIST_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


@dataclass(frozen=True)
class LineMinHash:
    """Match lines whose `shingle_chars`-character shingle sets have a Jaccard similarity of at least `threshold`.

    A line shorter than `shingle_chars` is a single shingle. With ten bands of four slots, a pair shares a band
    with probability 0.995 at similarity 0.8, and 0.99998 at 0.9.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    n_bands: int = 10

    @property
    def similarity(self) -> Similarity:
        """The exact similarity check used to verify candidate lines."""
        return Similarity(self.shingles, self.threshold)

    def shingles(self, line: str) -> Column:
        """Return an array of the line's distinct shingle hashes."""

        def hash_shingles(encoded: Column) -> Column:
            return F.transform(
                self._starts(encoded),
                lambda start: F.xxhash64(self._shingle(encoded, start)),
            )

        return F.array_distinct(evaluate_once(_encode_utf32(line), hash_shingles))

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Materialize `is_repeated` and the LSH `buckets` for each distinct line in `lines` (`id`, `text`).

        The top bits of a hash select its slot within the band, and the next bits hold its pass number. Each line is
        one group with a column per slot, so a shingle updates a single minimum and bands are never exploded into
        rows. Distinct lines are already partitioned by id, so their shingles are never shuffled.
        """
        encoded, n_slots = F.col("wide"), 2**SLOT_BITS
        n_shingles = F.greatest(
            F.length(encoded) / _CHARACTER_BYTES - self.shingle_chars + 1, F.lit(1)
        )
        n_passes = F.least(
            F.ceil(_HASHES_PER_SLOT * n_slots * self.n_bands / n_shingles),
            F.lit(2**_PASS_BITS),
        )
        hashed = (
            lines.groupBy("id")
            .agg(
                _encode_utf32(F.any_value("text")).alias("wide"),
                (F.count("*") > 1).alias("is_repeated"),
            )
            .withColumn("pass", F.explode(F.sequence(F.lit(0), n_passes - 1)))
            .withColumn("start", F.explode(self._starts(encoded)))
            .withColumn(
                "hash", F.xxhash64("pass", self._shingle(encoded, F.col("start")))
            )
        )
        pass_shift = 64 - SLOT_BITS - _PASS_BITS
        rank = (
            F.col("hash")
            .bitwiseAND(~(2**_PASS_BITS - 1 << pass_shift))
            .bitwiseOR(F.shiftleft("pass", pass_shift))
        )
        band = F.shiftright(F.col("hash").bitwiseAND(0xFFFF) * self.n_bands, 16)
        slot = (
            F.shiftleft(band, SLOT_BITS)
            .bitwiseOR(F.shiftrightunsigned("hash", 64 - SLOT_BITS))
            .cast("int")
        )
        slot_names = [f"slot_{index}" for index in range(n_slots * self.n_bands)]
        minima = (
            F.expr(f"min(rank) FILTER (WHERE slot = {index}) AS {name}")
            for index, name in enumerate(slot_names)
        )
        bands = list(itertools.batched(slot_names, n_slots))
        return store(
            hashed.withColumns({"slot": slot, "rank": rank})
            .groupBy("id", "is_repeated")
            .agg(*minima)
            .select(
                "id",
                "is_repeated",
                *itertools.chain.from_iterable(map(_densify_band, bands)),
            )
            # `explode` forces a separate codegen method. Fused with the previous step, it would be too large to JIT.
            .select(
                "id",
                "is_repeated",
                F.explode(F.array(F.array(*map(_hash_band, bands)))).alias("buckets"),
            )
        )

    def bucket_rows(self, signatures: DataFrame) -> DataFrame:
        """Return `id`, `sketch` and `bucket` rows covering at least the buckets shared by multiple lines."""
        buckets = F.col("buckets")
        words = (
            _pack_low_bits([buckets[band] for band in bands], BAND_SKETCH_BITS)
            for bands in self._sketch_words
        )
        sketched = signatures.withColumn("sketch", F.array(*words))
        return sketched.select("id", "sketch", F.explode("buckets").alias("bucket"))

    def candidates(self, signatures: DataFrame) -> DataFrame:
        """Materialize `id` and `bucket` for lines that share a bucket with another line that has a similar sketch.

        Chance collisions grow quadratically with corpus size. Unfiltered, they chain unrelated lines into one family.
        """
        rows = self.bucket_rows(signatures)
        shared_buckets = _find_shared_buckets(rows, signatures.count() * self.n_bands)
        members = store(
            Sieve.of(shared_buckets, "bucket")
            .sift(rows, "bucket")
            .join(shared_buckets, "bucket")
        )
        is_oversized = F.col("count") > _SKETCHED_MEMBERS
        left, right = (
            members.filter(~is_oversized).alias(name) for name in ("own", "other")
        )
        shares_bucket = F.expr("own.bucket = other.bucket AND own.id != other.id")
        matched = left.join(
            right,
            shares_bucket & self._are_close(F.col("own.sketch"), F.col("other.sketch")),
            "semi",
        )
        candidates = store(
            matched.union(members.filter(is_oversized)).select("id", "bucket")
        )
        drop_materialized(rows, shared_buckets, members)
        return candidates

    @property
    def _sketch_words(self) -> list[tuple[int, ...]]:
        """The band indices packed into each 64-bit word of a sketch."""
        return list(itertools.batched(range(self.n_bands), 64 // BAND_SKETCH_BITS))

    def _are_close(self, sketch: Column, other: Column) -> Column:
        """Check whether two lines that share a band differ in few enough other slots to plausibly be similar."""
        n_slots = self.n_bands - 1 << SLOT_BITS
        p_match = self.threshold
        binomial_pmf = (
            math.comb(n_slots, n) * (1 - p_match) ** n * p_match ** (n_slots - n)
            for n in range(n_slots)
        )
        max_mismatches = sum(
            cdf < 1 - _SKETCH_MISS_RATE for cdf in itertools.accumulate(binomial_pmf)
        )

        def count_mismatches(word: int) -> Column:
            diff_bits = sketch[word].bitwiseXOR(other[word])
            for shift in (1, 2):
                diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
            return F.bit_count(diff_bits.bitwiseAND(0x1111_1111_1111_1111))

        return (
            sum(count_mismatches(word) for word in range(len(self._sketch_words)))
            <= max_mismatches
        )

    def _starts(self, encoded: Column) -> Column:
        last_start = F.length(encoded) - self.shingle_chars * _CHARACTER_BYTES + 1
        return F.sequence(
            F.lit(1), F.greatest(last_start, F.lit(1)), F.lit(_CHARACTER_BYTES)
        )

    def _shingle(self, encoded: Column, start: Column) -> Column:
        return F.substring(encoded, start, self.shingle_chars * _CHARACTER_BYTES)


def _densify_band(band: Sequence[str]) -> Iterator[Column]:
    """Yield a band's slot columns, filling each empty slot from another slot in the band.

    XORing the top bits makes each slot sort first in turn, so the first non-empty slot holds the minimum hash.
    """
    for index, name in enumerate(band):
        xor_mask = index - len(band) // 2 << 64 - SLOT_BITS
        yield F.coalesce(*(band[index ^ step] for step in range(len(band)))).bitwiseXOR(
            xor_mask
        ).alias(name)


def _hash_band(band: Sequence[str]) -> Column:
    """Hash a band's slots, with their sketch in the low bits. An empty band falls back to the line's `id`."""
    sketch = _pack_low_bits([*map(F.col, band)], SKETCH_BITS)
    return F.coalesce(
        F.shiftleft(F.xxhash64(*band), BAND_SKETCH_BITS).bitwiseOR(sketch), "id"
    )


def _find_shared_buckets(rows: DataFrame, n_rows: int) -> DataFrame:
    """Materialize each repeated `bucket` and its exact `count`, given at most `n_rows` rows (`id`, `bucket`).

    Nearly all buckets are unique, so they are shuffled as one array per hash range and sorted to make duplicates
    adjacent. A hot bucket would skew its range, so buckets that repeat in a small sample are shuffled as counts.
    """
    spark = rows.sparkSession
    bucket = F.col("bucket")
    is_common = F.col("is_common")
    sample = rows.filter(f"pmod(xxhash64(id), {_LINES_PER_PROBE}) = 0")
    hot_bucket_filter = Sieve.of(
        sample.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    n_tasks = max(
        n_rows // _BUCKETS_PER_TASK, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    hash_range = F.pmod(
        F.shiftright(bucket, BAND_SKETCH_BITS), n_tasks * _RANGES_PER_TASK
    )
    groups = (
        hot_bucket_filter.flag(rows.select("bucket"), "bucket", "is_common")
        .groupBy(
            "is_common", F.when(is_common, bucket).otherwise(hash_range).alias("key")
        )
        .agg(
            F.sort_array(F.collect_list(F.when(~is_common, bucket))).alias("buckets"),
            F.count("*").alias("n"),
        )
        .selectExpr(
            "if(is_common, array(key, key), buckets) AS buckets",
            "if(is_common, n - 1, 1) AS n_repeats",
        )
    )
    duplicates = groups.selectExpr(
        "*", "posexplode(buckets) AS (place, bucket)"
    ).filter("bucket = get(buckets, place + 1)")
    with settings.with_default_options(
        spark, {**_LIST_AGGREGATION_CONF, _INITIAL_PARTITIONS_KEY: str(n_tasks)}
    ):
        return store(
            duplicates.groupBy("bucket")
            .agg((F.sum("n_repeats") + 1).alias("count"))
            .filter("count > 1")
        )


def _pack_low_bits(hashes: list[Column], n_bits: int) -> Column:
    """Pack the lowest `n_bits` of each hash into a single integer."""
    packed = F.lit(0)
    for index, value in enumerate(hashes):
        packed = packed.bitwiseOR(
            F.shiftleft(value.bitwiseAND(2**n_bits - 1), index * n_bits)
        )
    return packed


def _encode_utf32(line: Column | str) -> Column:
    """Encode the line as fixed-width UTF-32, so the cost of a substring does not depend on its offset."""
    return F.encode(line, "UTF-32")
