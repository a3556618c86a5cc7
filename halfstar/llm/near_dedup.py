"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each LSH table key is a pair of half-keys, one from each of two small collections. With m half-keys per collection,
m * m tables need only O(m) minhashes (Christiani, "Fast locality-sensitive hashing frameworks", 2019).
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.arrays import to_vectors
from halfstar.llm.batches import (
    apply_to_texts,
    to_list_array,
    map_texts,
    to_struct_array,
)
from halfstar.llm.components import connected_components
from halfstar.llm.documents import nest_rows, document_key, text_key
from halfstar.llm.linking import find_similar_components
from halfstar.llm.staging import Sieve, store
from halfstar.llm.tiles import Similarity
from halfstar.llm.words import NON_WHITESPACE, Words, splitmix64
from halfstar.operators.reshape import union_all
from halfstar.sources.scratch import drop_materialized


@dataclass(frozen=True)
class TensoredMinHash:
    """Match documents whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than `shingle_words` words is a
    single shingle, and a null or blank text has none. `miss_rate` is the probability that a pair exactly at the
    threshold collides in no table.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    hashes_per_half: int = 3

    @property
    def collection_size(self) -> int:
        """The number of half-keys per collection. A pair collides if it matches on a half-key in each collection."""
        p_mismatch = 1 - self.threshold**self.hashes_per_half
        return math.ceil(math.log(self.miss_rate / 2, p_mismatch)) if p_mismatch else 1

    @property
    def similarity(self) -> Similarity:
        """The exact similarity check used to verify candidate documents."""
        return Similarity(
            lambda text: apply_to_texts(text, self.shingle_sets, "ARRAY<LONG>"),
            self.threshold,
        )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingle hashes. A long text uses about 40 bytes per shingle in total."""
        chunks_per_text = [[] for _ in range(len(texts))]
        for words in Words.in_pieces(texts, NON_WHITESPACE, self.shingle_words - 1):
            is_shingle_start = (
                (words.remaining >= self.shingle_words) | (words.positions == 0)
            )[words.own]
            ngram_hashes = words.gram_hashes(range(self.shingle_words))[words.own][
                is_shingle_start
            ]
            bounds = np.searchsorted(
                words.owners[words.own][is_shingle_start], np.arange(len(texts) + 1)
            )
            for chunks, (start, end) in zip(
                chunks_per_text, itertools.pairwise(bounds.tolist())
            ):
                chunks.append(_deduplicate_hashes(ngram_hashes[start:end]))
        sets = [
            (
                chunks[0]
                if len(chunks) == 1
                else _deduplicate_hashes(np.concatenate(chunks))
            )
            for chunks in chunks_per_text
        ]
        return to_list_array(
            np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_shingles` and `halves`, the concatenated half-keys of both collections."""
        n_half_keys = 2 * self.collection_size
        sets = self.shingle_sets(texts)
        hashes = sets.values.to_numpy().view(np.uint64)
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        multipliers = splitmix64(
            np.arange(n_half_keys * self.hashes_per_half, dtype=np.uint64)
        ) | np.uint64(1)
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        minima = np.zeros((len(texts), len(multipliers)), np.uint64)
        minima[sizes > 0] = np.column_stack(
            [
                np.minimum.reduceat(hashes * multiplier, offsets)
                for multiplier in multipliers
            ]
        )
        half_keys = splitmix64(minima).reshape(len(texts), n_half_keys, -1).sum(2)
        return to_struct_array(
            n_shingles=sizes, halves=to_vectors(half_keys.view(np.int64))
        )


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.append(
        sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
    )


def _build_lsh_buckets(sketches: DataFrame, collection_size: int) -> DataFrame:
    """Return `id` and `bucket` for distinct texts, skipping half-keys found only in versions of a single document."""
    distinct_sketches = sketches.filter("n_shingles > 0").dropDuplicates(["text_key"])
    half_keys = distinct_sketches.select(
        F.col("text_key").alias("id"),
        "became",
        F.posexplode("halves").alias("number", "half"),
    )
    current_text_key = F.coalesce("became", "id")
    is_shared = (F.min(current_text_key) < F.max(current_text_key)).alias("is_shared")
    shared_half_keys = store(
        half_keys.groupBy("half").agg(is_shared).filter("is_shared").select("half")
    )
    in_first_collection = F.col("number") < collection_size
    collections = store(
        Sieve.of(shared_half_keys, "half")
        .sift(half_keys, "half")
        .join(shared_half_keys, "half", "semi")
        .groupBy("id")
        .agg(
            F.collect_list(F.when(in_first_collection, F.col("half"))).alias("firsts"),
            F.collect_list(F.when(~in_first_collection, F.col("half"))).alias(
                "seconds"
            ),
        )
    )
    drop_materialized(shared_half_keys)
    pairs = collections.withColumn("first", F.explode("firsts")).withColumn(
        "second", F.explode("seconds")
    )
    return pairs.select("id", F.xxhash64("first", "second").alias("bucket"))


def _assign_representatives(
    docs: DataFrame, method: TensoredMinHash, earlier: DataFrame | None = None
) -> DataFrame:
    """Return each row's `document` key, `n_shingles` and `leader`, the minimum document key in its component."""
    texts = docs.select("doc_id", "text", F.lit(None).cast("long").alias("became"))
    if earlier is not None:
        texts = union_all([texts, earlier.selectExpr("text", "text_key AS became")])
    sketch = map_texts(
        "text", lambda: method.sketches, "n_shingles LONG, halves ARRAY<LONG>"
    )
    sketches = store(
        texts.withColumn("sketch", sketch).select(
            "doc_id", text_key(), "became", "sketch.*"
        )
    )
    buckets = _build_lsh_buckets(sketches, method.collection_size)
    components = find_similar_components(
        buckets, texts.select(text_key().alias("id"), "text"), method.similarity
    )
    if earlier is not None:
        revision_edges = sketches.filter(
            "became IS NOT NULL AND n_shingles > 0"
        ).selectExpr("text_key AS a", "became AS b")
        components = connected_components(revision_edges.union(components))

    component = F.when(
        F.col("n_shingles") > 0, F.coalesce("component", "text_key")
    ).alias("component")
    labelled = sketches.filter("became IS NULL").join(
        components.withColumnRenamed("id", "text_key"), "text_key", "left"
    )
    labelled = store(
        labelled.select(document_key(F.col("text_key")), "n_shingles", component)
    )
    drop_materialized(sketches)
    representatives = labelled.groupBy("component").agg(
        F.min("document").alias("leader"), F.count("*").alias("n_rows")
    )
    assigned = labelled.join(
        store(representatives.filter("n_rows > 1")), "component", "left"
    )
    return assigned.select(
        "document", "n_shingles", F.coalesce("leader", "document").alias("leader")
    )


def find_near_duplicates(
    docs: DataFrame, method: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Exact duplicates are sketched and linked as one text, and all other links are verified on the full shingle sets.
    Texts without words are never linked, even to identical texts. Rows with the same id are linked only if their
    texts are. `component_id` is null if every id in the component is null.
    """
    return _assign_representatives(docs, method).selectExpr(
        "document.doc_id", "n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: TensoredMinHash = TensoredMinHash(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each component from `find_near_duplicates`.

    Ties on id are broken by text hash. Among rows with the same id and text, only one is kept.

    If cleaning has already removed the shared content from near-duplicates, pass their `earlier` versions: each
    row's current `text_key` and its previous `text`. Two rows are then linked if any of their versions are.
    """
    duplicate_keys = store(
        _assign_representatives(docs, method, earlier)
        .filter("document != leader")
        .select("document")
        .distinct()
    )
    return (
        nest_rows(docs)
        .dropDuplicates(["document"])
        .join(duplicate_keys, "document", "anti")
        .select("row.*")
    )
