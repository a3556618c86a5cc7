"""Incremental token counting, with a cost proportional to the edits rather than the corpus size.

Each text has a segment tree. A leaf covers a span of whole pre-tokens, and each node stores the character
and token counts of its subtree. An edit locates the affected leaves by character count, re-encodes only
those leaves, and updates their ancestors. The root holds the text's token count.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from halfstar.llm.batches import (
    Kernel,
    to_list_array,
    map_texts,
    sanitize_text,
    to_struct_array,
)
from halfstar.llm.documents import text_key
from halfstar.llm.staging import Sieve, store
from halfstar.llm.tokenizer import TokenCounter
from halfstar.sources import files

_SEGMENTS_PER_LEAF = 32
_TREE_SCHEMA = "STRUCT<chars: ARRAY<INT>, tokens: ARRAY<INT>>"
_ROOT_INDEX = 1
_CHARS, _TOKENS = 0, 1


def _compute_leaf_sizes(segment_sizes: np.ndarray, n_leaves: int) -> np.ndarray:
    """Split segments into `n_leaves` nearly equal, possibly empty groups and return the size of each."""
    prefix_sums = np.zeros((len(segment_sizes) + 1, 2), np.int64)
    np.cumsum(segment_sizes, axis=0, out=prefix_sums[1:])
    return np.diff(
        prefix_sums[np.arange(n_leaves + 1) * len(segment_sizes) // n_leaves], axis=0
    )


class TokenTree:
    """A segment tree in heap order: node `i` of `sums` is the sum of nodes `2i` and `2i + 1`; leaves come last."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> "TokenTree":
        """Build a tree from leaf sizes, padding with empty leaves to a power of two."""
        width = 1 << (len(leaves) - 1).bit_length()
        tree = cls(np.zeros((2 * width, 2), np.int32))
        tree._set_leaves(width, leaves)
        return tree

    @classmethod
    def of_segments(cls, segment_sizes: np.ndarray) -> "TokenTree":
        """Build a tree from the segment sizes of a text."""
        return cls.of_leaves(
            _compute_leaf_sizes(
                segment_sizes,
                1 << (len(segment_sizes) // _SEGMENTS_PER_LEAF).bit_length(),
            )
        )

    @property
    def n_tokens(self) -> int:
        """The token count of the whole text."""
        return int(self.sums[_ROOT_INDEX, _TOKENS])

    def edit(
        self, text: str, edits: Iterable[Mapping | None], counter: TokenCounter
    ) -> tuple[str, int]:
        """Apply `edits` to `text`, update the tree, and return the new text and the number of characters encoded.

        See `count_tokens_after_edits` for the edit semantics. Edits are applied in reverse order so that earlier
        positions stay valid. At each step, the text consists of `text[:prefix_end]`, the working `buffer`, and
        the completed `suffix_parts` in reverse order.
        """
        prefix_end = len(text)
        buffer = ""
        suffix_parts = []
        n_encoded = 0
        for start, end, replacement in reversed(_make_edits_disjoint(edits, len(text))):
            # A leaf boundary stays valid as long as the characters on both sides of it are unchanged.
            first, low, _ = self._leaf_at(start - 1)
            last, _, high = self._leaf_at(end)
            buffer = text[low:prefix_end] + buffer
            prefix_end = min(low, prefix_end)
            before = buffer[low - prefix_end : start - prefix_end]
            after = buffer[end - prefix_end : high - prefix_end]
            region = before + replacement + after
            self._replace_leaves(
                first, last, counter.segments(pa.array([region])).sizes
            )
            suffix_parts.append(buffer[high - prefix_end :])
            buffer = buffer[: low - prefix_end] + region
            n_encoded += len(region)
        return "".join([text[:prefix_end], buffer, *reversed(suffix_parts)]), n_encoded

    def _leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing the character nearest `position`."""
        chars = self.sums[:, _CHARS]
        node = _ROOT_INDEX
        start = 0
        position = max(0, min(position, chars[_ROOT_INDEX] - 1))
        while 2 * node < len(chars):
            node *= 2
            if position >= start + chars[node]:
                start, node = start + int(chars[node]), node + 1
        return node, start, start + int(chars[node])

    def _replace_leaves(self, first: int, last: int, segment_sizes: np.ndarray) -> None:
        """Distribute new segments over the given leaves, adding leaves on overflow without re-encoding the others."""
        n_leaves = last + 1 - first
        n_needed = math.ceil(len(segment_sizes) / _SEGMENTS_PER_LEAF)
        if n_needed <= 2 * n_leaves:
            self._set_leaves(first, _compute_leaf_sizes(segment_sizes, n_leaves))
        else:
            before = self.sums[len(self.sums) // 2 : first]
            after = self.sums[last + 1 :]
            leaves = np.vstack(
                [before, _compute_leaf_sizes(segment_sizes, n_needed), after]
            )
            self.sums = self.of_leaves(leaves[leaves[:, _CHARS] > 0]).sums

    def _set_leaves(self, first: int, leaves: np.ndarray) -> None:
        low, high = first, first + len(leaves)
        self.sums[low:high] = leaves
        while low > _ROOT_INDEX:
            low, high = low // 2, (high + 1) // 2
            self.sums[low:high] = (
                self.sums[2 * low : 2 * high : 2]
                + self.sums[2 * low + 1 : 2 * high : 2]
            )


def _make_edits_disjoint(
    edits: Iterable[Mapping | None], length: int
) -> list[tuple[int, int, str]]:
    valid_edits = [
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    disjoint_edits, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), length)
        end = min(max(edit["end"], start), length)
        disjoint_edits.append((start, end, edit["replacement"] or ""))
    return disjoint_edits


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """Read the trees saved by earlier runs, or return an empty DataFrame if `index_dir` does not exist yet."""
    paths = [index_dir] if files.exists(spark, index_dir) else []
    return spark.read.schema(f"text_key LONG, tree {_TREE_SCHEMA}").parquet(*paths)


def append_to_index(index_dir: str, trees: DataFrame) -> None:
    """Append the trees not yet in the index. An index supports a single vocabulary and one writer at a time.

    An interrupted run is safe: it only leaves some trees for the next run to add.
    """
    deduplicated_df = (
        trees.where("tree IS NOT NULL")
        .select("text_key", "tree")
        .dropDuplicates(["text_key"])
    )
    deduplicated_df.join(
        read_index(trees.sparkSession, index_dir), "text_key", "anti"
    ).write.parquet(index_dir, "append")


def index_texts(
    docs: DataFrame, vocabulary: Broadcast, known: DataFrame | None = None
) -> DataFrame:
    """Return only `text_key` and `tree` for each distinct text. Texts in the `known` index are not re-encoded."""

    def make_kernel() -> Kernel:
        counter = TokenCounter(vocabulary.value)

        def kernel(texts: pa.Array) -> pa.Array:
            bounds, sizes = counter.segments(texts)
            trees = [
                TokenTree.of_segments(sizes[low:high]).sums
                for low, high in itertools.pairwise(bounds)
            ]
            sums = np.vstack(trees)
            lengths = np.array([len(tree) for tree in trees])
            return to_struct_array(
                chars=to_list_array(sums[:, _CHARS], lengths),
                tokens=to_list_array(sums[:, _TOKENS], lengths),
            )

        return kernel

    def build_trees(texts: DataFrame) -> DataFrame:
        trees = texts.select(
            "text_key", map_texts("text", make_kernel, _TREE_SCHEMA).alias("tree")
        )
        return trees.dropDuplicates(["text_key"])

    texts = docs.select(text_key(), "text")
    if known is None:
        return store(build_trees(texts))
    missing_keys = store(
        texts.select("text_key").distinct().join(known, "text_key", "anti")
    )
    new_trees = build_trees(
        Sieve.of(missing_keys, "text_key").sift(texts, "text_key")
    ).join(missing_keys, "text_key", "semi")
    return store(new_trees).union(known.select("text_key", "tree"))


def count_tokens_after_edits(
    docs: DataFrame, index: DataFrame | None, vocabulary: Broadcast
) -> DataFrame:
    """Apply each row's `edits`, an array of (`start`, `end`, `replacement`), and count its tokens using `index`.

    Returns one row per input row: `doc_id`, `n_tokens_before`, `n_tokens`, `n_edits` and `n_chars_encoded`.
    Edited rows also include their new `text`, `text_key` and `tree`, which can be appended to the index.

    Positions are code point offsets into the original text, clipped to its bounds; `end` is exclusive. Edits
    apply in position order, with ties in input order. An edit that overlaps an earlier one starts where that
    one ends. An edit with a null position is ignored, a null replacement deletes the range, and a null text is
    treated as empty. Texts missing from the index (all texts if `index` is None) are indexed first.
    """
    result_type = DataType.fromDDL(
        f"text STRING, tree {_TREE_SCHEMA}, n_chars_encoded LONG"
    )

    @F.arrow_udf(result_type)
    def apply_edits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary.value)

        def edit_row(row: Mapping) -> dict:
            tree = TokenTree(
                np.column_stack([row["tree"]["chars"], row["tree"]["tokens"]])
            )
            text, n_encoded = tree.edit(row["text"], row["edits"], counter)
            return {
                "text": text,
                "tree": tuple(tree.sums.T.tolist()),
                "n_chars_encoded": n_encoded,
            }

        for batch in batches:
            yield pa.array(
                [edit_row(row.as_py()) if row.is_valid else None for row in batch],
                to_arrow_type(result_type),
            )

    n_edits = F.coalesce(F.array_size("edits"), F.lit(0)).cast("long")
    keyed_df = docs.select(
        "doc_id",
        text_key(),
        "edits",
        F.when(n_edits > 0, sanitize_text("text")).alias("text"),
    )
    udf_input = F.when(
        (n_edits > 0) & F.col("tree").isNotNull(), F.struct("text", "edits", "tree")
    )
    n_tokens_before = F.col("tree.tokens")[_ROOT_INDEX].cast("long")
    return (
        keyed_df.join(index_texts(docs, vocabulary, index), "text_key", "left")
        .withColumn("new", apply_edits(udf_input))
        .select(
            "doc_id",
            n_tokens_before.alias("n_tokens_before"),
            F.coalesce(F.col("new.tree.tokens")[_ROOT_INDEX], n_tokens_before).alias(
                "n_tokens"
            ),
            n_edits.alias("n_edits"),
            F.coalesce("new.n_chars_encoded", F.lit(0)).alias("n_chars_encoded"),
            "new.text",
            "new.tree",
        )
        .withColumn("text_key", F.when(F.col("text").isNotNull(), text_key()))
    )
