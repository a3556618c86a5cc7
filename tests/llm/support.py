"""Synthetic text generators and slow but simple reference implementations of the operators."""

import random
import string
import tracemalloc
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.tokenizer import PRE_TOKENIZER_PATTERN, read_ranks

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id row document text_key found score label component bucket removed sketch shard n_tokens item_id tree a.b"
).split()


def words(n: int, seed: int) -> list[str]:
    """Return `n` random words. Different seeds are very unlikely to share a word."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 8)))
        for _ in range(n)
    ]


def random_text(n: int, seed: int) -> str:
    """Return `n` random words separated by spaces."""
    return " ".join(words(n, seed))


def replace_random_words(text: str, n_changes: int, seed: int) -> str:
    """Replace the words at `n_changes` random positions with new ones."""
    text_words = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(text_words)), n_changes),
        words(n_changes, 10**6 + seed),
    ):
        text_words[index] = word
    return " ".join(text_words)


def make_templated_texts(n_texts: int, n_gaps: int, phrase_words: int) -> list[str]:
    """Generate texts from a shared template in which each fixed phrase is followed by one of three words."""
    rng = random.Random(0)
    template = [
        (random_text(phrase_words, seed), words(3, 1000 + seed))
        for seed in range(n_gaps)
    ]
    return [
        " ".join(
            f"{phrase} {rng.choice(slot_values)}" for phrase, slot_values in template
        )
        for _ in range(n_texts)
    ]


def make_huge_text(kind: str) -> str:
    """Generate 20 MB of `prose`, one-letter `words`, or `hex` digits with no whitespace."""
    chunk = {
        "prose": f"Über {random_text(200_000, seed=0)}.\n",
        "words": "a b ",
        "hex": "0123456789abcdef",
    }[kind]
    return (chunk * (1 + 20_000_000 // len(chunk)))[:20_000_000]


parametrize_huge_text = pytest.mark.parametrize("kind", ["prose", "words", "hex"])


def run_with_memory_check[Result](
    kernel: Callable[[pa.Array], Result], text: str
) -> Result:
    """Return the kernel's result for one text, asserting that peak Python, NumPy and Arrow memory is under 300 MB."""
    texts = pa.array([text])
    arrow_peak_before = pa.default_memory_pool().max_memory()
    tracemalloc.start()
    try:
        result = kernel(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak + pa.default_memory_pool().max_memory() - arrow_peak_before < 300e6
    return result


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id LONG, text STRING"
) -> DataFrame:
    """Create a DataFrame from `rows`, adding columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(list(rows), schema)
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_retained_docs(filtered_df: DataFrame, docs_df: DataFrame) -> Counter:
    """Return the IDs and texts retained by a filter, asserting that the schema and extra columns are unchanged."""
    assert filtered_df.dtypes == docs_df.dtypes
    rows = filtered_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return Counter((row.doc_id, row.text) for row in rows)


def reference_components(
    sets: Mapping[Hashable, set], threshold: str
) -> dict[Hashable, frozenset]:
    """Return each key's connected component, using brute-force pairwise Jaccard similarity."""
    keys = list(sets)
    column_by_item = {
        item: index for index, item in enumerate(set().union(*sets.values()))
    }
    membership = np.zeros((len(keys), len(column_by_item)), np.float32)
    for row, key in enumerate(keys):
        membership[row, [column_by_item[item] for item in sets[key]]] = 1
    (numerator, denominator), n_common = (
        Fraction(threshold).as_integer_ratio(),
        membership @ membership.T,
    )
    is_similar = (n_common > 0) & (
        denominator * n_common
        >= numerator * (membership.sum(1) + membership.sum(1)[:, None] - n_common)
    )
    components = {key: frozenset([key]) for key in keys}
    for i, j in np.argwhere(np.triu(is_similar, 1)).tolist():
        if keys[j] not in components[keys[i]]:
            merged = components[keys[i]] | components[keys[j]]
            components.update(dict.fromkeys(merged, merged))
    return components


def load_reference_encoding() -> tiktoken.Encoding:
    """Load the default vocabulary as a tiktoken encoding."""
    return tiktoken.Encoding(
        "whole_text",
        pat_str=PRE_TOKENIZER_PATTERN,
        mergeable_ranks=read_ranks(),
        special_tokens={},
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(query))
