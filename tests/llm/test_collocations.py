import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from halfstar.llm import queries
from halfstar.llm.collocations import mine_collocations, score_phrases
from halfstar.llm.collocations_sql import TOP_COLLOCATIONS
from halfstar.llm.phrases import (
    count_phrases,
    compute_ngram_fingerprints,
    split_words_with_max_length,
)
from tests.llm.support import (
    parametrize_huge_text,
    to_multiset,
    make_huge_text,
    run_sql,
    table,
    run_with_memory_check,
)
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id LONG, text STRING, lang STRING"
FRAGMENTS = [
    "a",
    "B",
    "b",
    "c",
    "É",
    "é",
    "😀",
    "～",
    "new york",
    "new york city",
    "a-b",
    ".",
    ",",
    "\r",
    "\t",
]


def make_synthetic_rows(n_rows):
    rng = random.Random(0)
    texts = (
        " ".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(n_rows)
    )
    rows = [
        (rng.choice([1, None]), text, rng.choice(["en", "fr", "und", None]))
        for text in texts
    ]
    return [
        *rows,
        *rows[:20],
        (2, None, "en"),
        (3, "", None),
        (4, "?!", "mute"),
        (5, "too rare", "xx"),
    ]


def reference_counts(rows):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for ngram_size in range(1, 5):
                counts[lang or "und"].update(
                    zip(*(words[offset:] for offset in range(ngram_size)))
                )
    return counts


def reference_collocations(rows, min_count, top):
    for lang, counts in reference_counts(rows).items():
        candidates = {
            " ".join(words): words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        scored = []
        for phrase, words in candidates.items():
            phrase_count = counts[words]
            containing_ngrams = [
                ngram
                for text, ngram in candidates.items()
                if text != phrase and f" {phrase} " in f" {text} "
            ]
            if all(
                100 * counts[ngram] < 80 * phrase_count for ngram in containing_ngrams
            ):
                split_counts = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                weakest_split = min(
                    split_counts,
                    key=lambda part_counts: 2_000_000
                    * phrase_count
                    // sum(part_counts),
                )
                scored.append(
                    (
                        -(2_000_000 * phrase_count // sum(weakest_split)),
                        -phrase_count,
                        phrase.encode(),
                        weakest_split,
                    )
                )
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        for rank, (neg_score, neg_count, phrase, weakest_split) in enumerate(
            sorted(scored)[:top], 1
        ):
            yield lang, rank, phrase.decode(), -neg_count, *weakest_split, total_words, -neg_score


def test_top_collocations_match_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, TOP_COLLOCATIONS)
    assert expected.num_rows > 100
    assert_same_rows(queries.top_collocations(spark, medium_dir), expected)


def test_edge_cases_and_ties_match_reference(spark):
    rows = make_synthetic_rows(400)
    expected = to_multiset(reference_collocations(rows, min_count=3, top=250))
    assert (
        Counter(row[0] for row in expected)["und"] == 250
        and max(row[2].count(" ") for row in expected) == 3
    )
    assert (
        to_multiset(
            mine_collocations(table(spark, rows, DOCS_SCHEMA), min_count=3, top=250)
        )
        == expected
    )


@pytest.mark.parametrize("bits", [1, 7])
def test_counts_stay_exact_when_fingerprints_collide(spark, bits):
    rows = make_synthetic_rows(200)
    ngram_counts = (
        (lang, words, n)
        for lang, counts in reference_counts(rows).items()
        for words, n in counts.items()
    )
    expected = to_multiset(
        (lang, " ".join(words), len(words), n)
        for lang, words, n in ngram_counts
        if n >= 4
    )
    assert (
        to_multiset(
            count_phrases(
                table(spark, rows, DOCS_SCHEMA), 4, 4, fingerprint_bits=bits
            ).phrases
        )
        == expected
    )


def test_counts_phrases_across_block_boundaries(spark):
    result = count_phrases(
        table(spark, [(1, "a a b " * 800_000, "en")], DOCS_SCHEMA), 800_000 - 1, 4
    )
    within_repeat_phrases = ["b", "a a", "a b", "a a b"]
    cross_repeat_phrases = ["b a", "a b a", "b a a", "a a b a", "a b a a", "b a a b"]
    expected = (
        {"a": 1_600_000}
        | dict.fromkeys(within_repeat_phrases, 800_000)
        | dict.fromkeys(cross_repeat_phrases, 799_999)
    )
    assert dict(result.phrases.select("phrase", "count").collect()) == expected
    assert result.totals.collect() == [("en", 2_400_000)]


def test_scores_and_nesting_are_exact_beyond_64_bits(spark):
    scale = 10**17
    counts = {"a": 90, "b": 90, "c": 30, "a b": 25, "b c": 26, "a b c": 20}
    rows = [
        ("en", phrase, len(phrase.split()), count * scale)
        for phrase, count in counts.items()
    ]
    scored_df = score_phrases(
        spark.createDataFrame(
            rows, "lang STRING, phrase STRING, n_words INT, count LONG"
        ),
        80,
    )
    expected = [("b c", 26, 90, 30, 433_333), ("a b c", 20, 90, 26, 344_827)]
    assert to_multiset(scored_df) == to_multiset(
        ("en", row[0], *(count * scale for count in row[1:4]), row[4])
        for row in expected
    )


def test_fingerprint_depends_on_words_not_position():
    word_ids = np.random.default_rng(0).integers(0, 3, 500)
    (fingerprints,) = compute_ngram_fingerprints(
        np.random.default_rng(1).integers(0, 2**64, 3, np.uint64)[word_ids], [3]
    )
    trigrams = list(zip(word_ids, word_ids[1:], word_ids[2:]))
    assert (
        len(set(trigrams))
        == len(set(fingerprints))
        == len(set(zip(trigrams, fingerprints, strict=True)))
        == 27
    )


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(table(spark, [], DOCS_SCHEMA)).collect() == []


@parametrize_huge_text
def test_splits_huge_text_in_bounded_memory(kind):
    def count_words(texts):
        return sum(
            np.count_nonzero(chunk["room"])
            for chunk in split_words_with_max_length(texts, 4)
        )

    assert run_with_memory_check(count_words, make_huge_text(kind)) == len(
        make_huge_text(kind).split()
    )
