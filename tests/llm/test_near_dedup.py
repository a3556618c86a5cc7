import math

import pandas as pd

from halfstar.llm import queries
from halfstar.llm.near_dedup import (
    TensoredMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from halfstar.llm.near_dedup_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    parametrize_huge_text,
    to_multiset,
    make_templated_texts,
    make_huge_text,
    random_text,
    replace_random_words,
    run_sql,
    reference_components,
    collect_retained_docs,
    table,
    run_with_memory_check,
    words,
)
from tests.support import assert_same_rows, get_shuffle_write_bytes

LONG = random_text(60_000, seed=1)
PLAIN = random_text(60, seed=2)
NAMELESS = random_text(60, seed=3)
EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, " \n"),
    (5, "Two\twords"),
    (6, "two WORDS "),
    (7, LONG),
    (8, replace_random_words(LONG, 300, seed=0)),
    (9, PLAIN),
    (9, PLAIN),
    (9, "the same id with another text"),
    (None, f"{PLAIN} more"),
    (None, NAMELESS),
]


def test_groups_match_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.near_duplicate_groups(spark, medium_dir),
        run_sql(medium_dir, NEAR_DUPLICATE_GROUPS),
    )


def test_groups_match_brute_force_near_threshold(spark):
    texts = [
        replace_random_words(random_text(120, seed % 4), seed % 5, seed)
        for seed in range(160)
    ]
    # Jaccard similarities of 40/50 (exactly at the threshold) and 39/50 (just below it).
    texts += [
        " ".join(words(54, seed)[:n])
        for seed, n in ((10, 54), (10, 44), (11, 54), (11, 43))
    ]
    shingle_sets = {
        i: set(zip(*(text.split()[offset:] for offset in range(5))))
        for i, text in enumerate(texts)
    }
    groups = reference_components(shingle_sets, "0.8")
    assert [len(groups[i]) for i in (160, 162)] == [2, 1]
    assert to_multiset(
        find_near_duplicates(table(spark, enumerate(texts)))
    ) == to_multiset((i, len(shingle_sets[i]), min(groups[i])) for i in shingle_sets)


def test_templated_texts_match_brute_force_without_shuffling_all_pairs(spark, tmp_path):
    texts = make_templated_texts(3000, n_gaps=20, phrase_words=12)
    shingle_sets = {
        i: set(zip(*(text.split()[offset:] for offset in range(3))))
        for i, text in enumerate(texts)
    }
    group_ids = {
        i: min(group) for i, group in reference_components(shingle_sets, "0.85").items()
    }
    assert 10 < len(set(group_ids.values())) < 1000

    pd.DataFrame({"doc_id": range(len(texts)), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    actual = to_multiset(queries.near_duplicate_groups(spark, str(tmp_path)))
    assert actual == to_multiset(
        (i, len(shingle_sets[i]), group_ids[i], i == group_ids[i]) for i in shingle_sets
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 8 * math.comb(len(texts), 2)


@parametrize_huge_text
def test_sketches_entire_huge_text_in_bounded_memory(kind):
    (n_shingles,) = (
        run_with_memory_check(TensoredMinHash().sketches, make_huge_text(kind))
        .field("n_shingles")
        .to_pylist()
    )
    # The prose text repeats every 200,001 words and is truncated mid-word.
    assert n_shingles == {"prose": 200_002, "words": 2, "hex": 1}[kind]


def test_handles_edge_case_rows(spark):
    singletons = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (9, 2, 9),
        (None, 56, None),
    ]
    duplicates = [
        (5, 1, 5),
        (6, 1, 5),
        (7, 59_996, 7),
        (8, 59_996, 7),
        (9, 56, 9),
        (9, 56, 9),
        (None, 57, 9),
    ]
    assert to_multiset(
        find_near_duplicates(table(spark, EDGE_CASE_ROWS))
    ) == to_multiset(singletons + duplicates)


def test_keeps_one_row_per_group(spark):
    docs = table(spark, EDGE_CASE_ROWS)
    assert collect_retained_docs(drop_near_duplicates(docs), docs) == to_multiset(
        EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 4, 6, 8, 10, 12)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_collection_size_is_smallest_that_meets_miss_rate():
    method = TensoredMinHash(threshold=0.85)
    miss_rates = [
        1 - (1 - (1 - 0.85**3) ** size) ** 2
        for size in (method.collection_size, method.collection_size - 1)
    ]
    assert miss_rates[0] <= method.miss_rate < miss_rates[1]
    assert TensoredMinHash(threshold=1).collection_size == 1
