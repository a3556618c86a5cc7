import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import queries
from halfstar.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from tests.llm.support import to_multiset, table, load_reference_encoding
from tests.support import get_max_partition_rows

COUNTS_SCHEMA = "doc_id LONG, size LONG"
COSTS = {4: 6.0, 10: 11.0, 16: 20.0}


def make_token_counts(spark, rows):
    counts = table(spark, rows, COUNTS_SCHEMA)
    return counts.withColumn("n_tokens", counts["size"])


def assert_valid_packing(chunks: pd.DataFrame, sequence_lengths):
    """Assert chunks are contiguous per document and per sequence, and each sequence has the smallest capacity that fits."""
    for group_cols, position_col in (
        (["sequence_id"], "offset"),
        (["doc_id", "copy"], "start"),
    ):
        ordered = chunks.sort_values(position_col)
        assert (
            ordered.groupby(group_cols, dropna=False).n_tokens.cumsum()
            == ordered[position_col] + ordered.n_tokens
        ).all()
    sequence_tokens = chunks.groupby("sequence_id").n_tokens.transform("sum")
    assert (
        chunks.capacity
        == np.take(
            sorted(sequence_lengths),
            np.searchsorted(sorted(sequence_lengths), sequence_tokens),
        )
    ).all()


def test_opens_sequence_with_lowest_cost_per_token_then_shrinks_to_fit():
    placements = pack_best_fit([12, 7, 6, 4, 4, 3, 2], COSTS)
    assert placements.sequences.tolist() == [0, 1, 2, 2, 0, 1, 3]
    assert placements.offsets.tolist() == [0, 0, 0, 6, 12, 7, 0]
    assert placements.capacities.tolist() == [16, 10, 10, 10, 16, 10, 4]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=40))
def test_assigns_each_chunk_to_best_fitting_sequence(sizes):
    remaining_capacities = []
    for size, sequence in zip(sizes, pack_best_fit(sizes, COSTS).sequences):
        if candidates := [
            capacity for capacity in remaining_capacities if capacity >= size
        ]:
            assert remaining_capacities[sequence] == min(candidates)
        else:
            assert sequence == len(remaining_capacities)
            remaining_capacities.append(10 if size <= 10 else 16)
        remaining_capacities[sequence] -= size


def test_packs_all_corpus_tokens_with_little_padding(spark, medium_dir):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    encoding = load_reference_encoding()
    chunks = queries.packed_sequences(spark, medium_dir).toPandas()
    assert_valid_packing(chunks, SEQUENCE_COSTS)
    expected = {
        doc.doc_id: len(encoding.encode_ordinary(doc.text)) for doc in docs.itertuples()
    }
    assert chunks.groupby("doc_id").n_tokens.sum().to_dict() == expected
    assert (
        chunks.n_tokens.sum()
        > 0.99 * chunks.groupby("sequence_id").capacity.first().sum()
    )


def test_packs_edge_cases_and_many_duplicates_without_skew(spark):
    counts = make_token_counts(
        spark,
        [(1, None), (2, 0), (3, -5), (None, 7), (4, 32), (5, 16_001), *[(6, 3)] * 6000],
    )
    packed = pack_sequences(counts, COSTS, pieces_per_shard=300)
    chunks = packed.toPandas()
    assert_valid_packing(chunks, COSTS)
    assert chunks.fillna(-1).groupby("doc_id").n_tokens.sum().to_dict() == {
        -1: 7,
        4: 32,
        5: 16_001,
        6: 18_000,
    }
    assert get_max_partition_rows(packed) < 4500
    assert to_multiset(
        pack_sequences(counts.repartition(5), COSTS, pieces_per_shard=300)
    ) == to_multiset(packed)


def test_empty_input_returns_no_chunks(spark):
    assert pack_sequences(make_token_counts(spark, [])).collect() == []
