import functools
import hashlib
import random
import re

import pandas as pd
import pyarrow as pa
import pytest

from halfstar.llm import queries
from halfstar.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    winnow,
    winnow_texts,
)
from halfstar.llm.decontamination_sql import BENCHMARK_OVERLAP
from halfstar.llm.words import LETTERS_AND_DIGITS, Words
from tests.llm.support import (
    parametrize_huge_text,
    to_multiset,
    make_huge_text,
    random_text,
    run_sql,
    collect_retained_docs,
    table,
    run_with_memory_check,
    words,
)
from tests.support import force_large_table_plans, assert_same_rows

ITEMS_SCHEMA = "item_id LONG, text STRING"
QUESTION = words(14, seed=1)
EDGE_CASE_ITEMS = [(10, " ".join(QUESTION))] * 2 + [
    (9, "Été, 2 x"),
    (None, "unnamed"),
    (3, None),
    (4, "?"),
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " ".join(QUESTION[:9])),
    (3, f"{random_text(50_000, seed=2)} {'--'.join(QUESTION[2:]).upper()}"),
    (5, f"Été 2\nX! {' '.join(QUESTION)}"),
    (5, f"Été 2\nX! {' '.join(QUESTION)}"),
    (None, "été 2 x unnamed"),
]


def collect_overlaps(docs, benchmark):
    rows = benchmark_overlap(docs, benchmark).collect()
    return to_multiset(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids)) for row in rows
    )


def test_contamination_report_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.contamination_report(spark, medium_dir),
        run_sql(medium_dir, BENCHMARK_OVERLAP),
    )


def test_finds_all_matching_ngrams_with_small_vocabulary(spark):
    rng = random.Random(0)
    texts = [rng.choices("abc", (5, 3, 1), k=rng.randrange(80)) for _ in range(150)] + [
        ["a"] * 40
    ]
    items = [
        rng.choices("abc", (5, 3, 1), k=n) for n in (5, 6, 7, 8, 9, 10, 11, 30, 60)
    ] + [["a"] * 12, ["c"] * 2]
    expected = {}
    for doc_id, text in enumerate(texts):
        hit_positions, item_ids = set(), set()
        for item_id, item in enumerate(items):
            width = min(len(item), 10)
            ngrams = [
                item[start : start + width] for start in range(len(item) - width + 1)
            ]
            for start in (
                start
                for start in range(len(text))
                if text[start : start + width] in ngrams
            ):
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
        expected[doc_id] = (
            len(text),
            len(hit_positions),
            sorted(hit_positions),
            sorted(item_ids),
        )

    with force_large_table_plans(spark):
        docs = table(spark, enumerate(map(" ".join, texts)))
        benchmark = enumerate(map(" ".join, items))
        overlaps = benchmark_overlap(
            docs, table(spark, benchmark, ITEMS_SCHEMA)
        ).collect()
    covered = {
        row.doc_id: [position for span in row.spans for position in range(*span)]
        for row in overlaps
    }
    assert {
        row.doc_id: (row.n_words, row.n_hit, covered[row.doc_id], row.item_ids)
        for row in overlaps
    } == expected


def test_winnowing_keeps_about_a_third_of_hashes():
    fingerprints, first_windows, last_windows = winnow(
        Words.split(pa.array([random_text(3000, seed=1)]), LETTERS_AND_DIGITS), 10
    )
    assert len(fingerprints) == pytest.approx(1000, rel=0.1)
    assert [*first_windows, 2991] == [0, *(last_windows + 1)]


def test_handles_edge_case_docs_and_items(spark):
    clean = [(1, 0, 0, (), ()), (2, 0, 0, (), ()), (3, 9, 0, (), ())]
    contaminated = [
        (3, 50_012, 12, ((50_000, 50_012),), (10,)),
        (None, 4, 1, ((3, 4),), ()),
    ]
    duplicates = [(5, 17, 17, ((0, 17),), (9, 10))] * 2
    assert collect_overlaps(
        table(spark, EDGE_CASE_ROWS), table(spark, EDGE_CASE_ITEMS, ITEMS_SCHEMA)
    ) == to_multiset(clean + contaminated + duplicates)


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark):
    docs = table(spark, EDGE_CASE_ROWS)
    assert collect_retained_docs(
        drop_contaminated(docs, table(spark, EDGE_CASE_ITEMS, ITEMS_SCHEMA)), docs
    ) == to_multiset(EDGE_CASE_ROWS[:3])


def test_handles_empty_docs_or_benchmark(spark):
    assert collect_overlaps(
        table(spark, []), table(spark, EDGE_CASE_ITEMS, ITEMS_SCHEMA)
    ) == to_multiset([])
    assert collect_overlaps(
        table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    ) == to_multiset([(1, 2, 0, (), ())])


def test_item_digest_matches_brute_force_search(spark, small_dir):
    def load_tokens(table_name, id_col):
        texts = (
            pd.read_parquet(f"{small_dir}/{table_name}.parquet").set_index(id_col).text
        )
        return {
            row_id: re.findall(rb"[0-9a-z\x80-\xFF]+", text.encode().lower())
            for row_id, text in texts.items()
        }

    def get_ngrams(tokens, width):
        return set(zip(*(tokens[offset:] for offset in range(width))))

    docs, items = load_tokens("documents", "doc_id"), load_tokens(
        "benchmark", "item_id"
    )
    items = {
        str(item_id): (min(10, len(item)), get_ngrams(item, min(10, len(item))))
        for item_id, item in items.items()
    }
    report = queries.contamination_report(spark, small_dir).collect()
    assert len(report) == len(docs) and any(row.n_items for row in report)
    for row in report:
        get_doc_ngrams = functools.cache(
            functools.partial(get_ngrams, docs[row.doc_id])
        )
        matched_ids = sorted(
            item_id
            for item_id, (width, item_ngrams) in items.items()
            if item_ngrams & get_doc_ngrams(width)
        )
        assert (row.n_items, row.items_sha256) == (
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
        )


def test_merges_match_across_chunks_into_one_span(spark):
    item = random_text(7, seed=1)
    docs = table(spark, [(1, f"own {f'{item} ' * 25_000}own")])
    benchmark = table(spark, [(1, f"{item} " * 3)], ITEMS_SCHEMA)
    assert collect_overlaps(docs, benchmark) == to_multiset(
        [(1, 175_002, 175_000, ((1, 175_001),), (1,))]
    )


@parametrize_huge_text
def test_winnows_entire_huge_text_in_bounded_memory(kind):
    kernel = functools.partial(
        winnow_texts, [3, 10], lambda fingerprints, *_: fingerprints % 1009 == 0
    )
    assert run_with_memory_check(kernel, make_huge_text(kind)).field(
        "n_words"
    ).to_pylist() == [len(make_huge_text(kind).split())]
