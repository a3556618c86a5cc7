import itertools
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm import line_dedup, line_minhash, line_minhash_numpy, queries, staging
from halfstar.llm.documents import text_key
from halfstar.llm.line_dedup import dedup_lines, drop_repeated_lines, get_original_texts
from halfstar.llm.line_minhash import LineMinHash
from halfstar.llm.line_minhash_numpy import (
    NumpyLineMinHash,
    compute_band_hashes,
    find_duplicate_hashes,
)
from tests.llm.support import (
    to_multiset,
    make_templated_texts,
    make_huge_text,
    random_text,
    replace_random_words,
    reference_components,
    collect_retained_docs,
    table,
    run_with_memory_check,
)
from tests.support import get_physical_plan, session_options, get_shuffle_write_bytes

LONG = random_text(40_000, seed=1)
FOOTER = f"Über {random_text(30, seed=2)} 😀"
# Each row is (doc_id, input text, expected text, expected removed line numbers).
EDGE_CASE_ROWS = [
    (None, f"{FOOTER}\nno id", "no id", (0,)),
    (1, None, None, ()),
    (2, "", "", ()),
    (3, f"ok\n\n  \n{FOOTER}\n\nok\n", f"ok\n\n  \n{FOOTER}\n\n", (5,)),
    (4, f" ok \n{FOOTER}!", "", (0, 1)),
    (5, LONG, LONG, ()),
    (6, f"OK\n{replace_random_words(LONG, 500, seed=0)}", "OK", (1,)),
    (7, "twice\nok", "twice", (1,)),
    (7, "twice\nok", "", (0, 1)),
    (7, "ok\nthe same id", "the same id", (0,)),
    (8, "\n".join(["again"] * 30_000), "again", tuple(range(1, 30_000))),
    (9, "\t\n\t\n \r\n \r\nok", "\t\n\t\n \r\n \r", (4,)),
    *[(10, None, None, ())] * 2,
]

parametrize_minhash_method = pytest.mark.parametrize(
    "method", [NumpyLineMinHash(), LineMinHash()], ids=["numpy", "native"]
)


def get_shingles(line):
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def collect_results(deduplicated):
    return to_multiset(
        (row.doc_id, row.text, tuple(row.removed_lines))
        for row in deduplicated.collect()
    )


@parametrize_minhash_method
def test_keeps_first_line_per_brute_force_group_and_native_plan_has_no_python(
    spark, monkeypatch, tmp_path, method
):
    texts = [
        replace_random_words(random_text(25, seed=i % 9), i % 4, seed=i)
        for i in range(200)
    ] + make_templated_texts(250, 12, 4)
    lines = {divmod(i, 5): text for i, text in enumerate(texts)}
    groups = reference_components(
        {position: get_shingles(line) for position, line in lines.items()}, "0.8"
    )
    removed = {
        doc_id: tuple(
            line_no
            for line_no in range(5)
            if min(groups[doc_id, line_no]) != (doc_id, line_no)
        )
        for doc_id in range(90)
    }
    assert 80 < sum(len(removed[doc_id]) for doc_id in range(40)) < 160
    assert 30 < sum(len(removed[doc_id]) for doc_id in range(40, 90)) < 220

    plans = []
    for name in ("materialize", "materialize_observing"):

        def record_plan(df, original_fn=getattr(staging, name), **metrics):
            plans.append(get_physical_plan(df))
            return original_fn(df, **metrics)

        monkeypatch.setattr(staging, name, record_plan)

    def build_text(doc_id, excluded_lines=()):
        return "\n".join(
            lines[doc_id, line_no]
            for line_no in range(5)
            if line_no not in excluded_lines
        )

    table(spark, ((doc_id, build_text(doc_id)) for doc_id in removed)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    deduplicated = queries.deduplicated_lines(spark, str(tmp_path), method)
    assert collect_results(deduplicated) == to_multiset(
        (doc_id, build_text(doc_id, line_nos), line_nos)
        for doc_id, line_nos in removed.items()
    )
    python_operators = (
        "BatchEvalPython"
        if isinstance(method, NumpyLineMinHash)
        else "Python|Arrow|Pandas"
    )
    assert plans and not re.search(
        f"{python_operators}|RDD|Cartesian|NestedLoop",
        get_physical_plan(deduplicated).join(plans),
    )


@parametrize_minhash_method
def test_handles_edge_case_rows(spark, method):
    docs = table(spark, (row[:2] for row in EDGE_CASE_ROWS))
    assert collect_results(dedup_lines(docs, method)) == to_multiset(
        (doc_id, text, removed) for doc_id, _, text, removed in EDGE_CASE_ROWS
    )


def test_filter_drops_only_emptied_docs_and_original_texts_are_recoverable(spark):
    rows = [*EDGE_CASE_ROWS[:5], *EDGE_CASE_ROWS[7:10]]
    docs = table(spark, (row[:2] for row in rows))
    retained_df = staging.store(drop_repeated_lines(docs))
    assert collect_retained_docs(retained_df, docs) == to_multiset(
        (doc_id, text) for doc_id, _, text, removed in rows if text or not removed
    )

    current_df = retained_df.union(table(spark, [(3, "a text from elsewhere")]))
    originals_df = get_original_texts(current_df, docs).join(
        current_df.select(text_key(), F.col("text").alias("now")), "text_key"
    )
    assert to_multiset(originals_df.drop("text_key")) == to_multiset(
        (original, text) for _, original, text, removed in rows if text and removed
    )


@parametrize_minhash_method
def test_empty_input_returns_no_rows(spark, method):
    assert dedup_lines(table(spark, []), method).collect() == []


@parametrize_minhash_method
def test_shingle_overlaps_match_python_sets(spark, method):
    lines = [
        "a",
        "ab",
        "12345678",
        "123456789",
        "ab" * 500,
        "ba" * 9,
        "😀" * 7,
        "😀" * 9,
        FOOTER,
        FOOTER[5:],
    ]
    shingle_sets = [
        row[0]
        for row in table(spark, enumerate(lines))
        .select(method.shingles("text"))
        .collect()
    ]
    assert [*map(len, shingle_sets)] == [len(get_shingles(line)) for line in lines]
    for (line, hashes), (other_line, other_hashes) in itertools.combinations(
        zip(lines, shingle_sets), 2
    ):
        assert len({*hashes} & {*other_hashes}) == len(
            get_shingles(line) & get_shingles(other_line)
        )


def test_finds_duplicate_hashes_within_and_across_partitions(spark):
    hash_lists = spark.range(3000, numPartitions=3).select(
        F.array(F.xxhash64(F.col("id") % 2900), F.lit(-(2**63)))
    )
    expected = to_multiset(spark.range(100).select(F.xxhash64("id"))) + to_multiset(
        [(-(2**63),)]
    )
    assert (
        to_multiset(find_duplicate_hashes(hash_lists, n_lists=10**7, length=2))
        == expected
    )


def test_chunking_bounds_memory_without_changing_signatures(monkeypatch):
    run_with_memory_check(
        lambda lines: compute_band_hashes(lines, 8, 10), make_huge_text("hex")
    )
    batches = [
        pa.array(["short", FOOTER[:length]]) for length in (1, 8, 9, 13, 14, 60, 500)
    ]
    unchunked = [compute_band_hashes(lines, 8, 10) for lines in batches]
    monkeypatch.setattr(line_minhash_numpy, "_PIECE_CHARACTERS", 5)
    assert [compute_band_hashes(lines, 8, 10) for lines in batches] == unchunked


@parametrize_minhash_method
def test_short_and_long_pairs_at_threshold_share_a_bucket_and_unrelated_lines_do_not(
    spark, method
):
    lines = []
    for pair_id in range(2000):
        n_shingles = (20, 60, 400)[pair_id % 3]
        line = random_text(80, pair_id).replace("a", "a😀é"[pair_id // 3 % 3])[
            : n_shingles + 7
        ]
        lines += [(2 * pair_id, line), (2 * pair_id + 1, line[n_shingles // 5 :])]
    signatures = method.signatures(spark.createDataFrame(lines, "id LONG, text STRING"))
    buckets = method.bucket_rows(signatures)
    shared_buckets = {
        frozenset(row[1])
        for row in buckets.groupBy("bucket").agg(F.collect_set("id")).collect()
        if row[1][1:]
    }
    assert all(
        len({member // 2 for member in members}) == 1 for members in shared_buckets
    )
    assert len(shared_buckets) >= 0.99 * 2000


@parametrize_minhash_method
def test_lines_sharing_only_boilerplate_do_not_form_candidate_groups(
    spark, monkeypatch, method
):
    lines = [
        f"{random_text(6, seed % 20)} {random_text(14, seed)}"
        for seed in range(20, 4020)
    ]
    docs = table(spark, enumerate([*lines, *(f"{line}!" for line in lines[:10])]))
    candidate_counts = []
    original_link_families = line_dedup.link_families

    def record_candidate_count(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_link_families(candidates, *args)

    monkeypatch.setattr(line_dedup, "link_families", record_candidate_count)
    emptied_docs = dedup_lines(docs, method).where("text = ''")
    assert sorted(row.doc_id for row in emptied_docs.collect()) == list(
        range(4000, 4010)
    )
    assert candidate_counts[0] < 40


def test_all_lines_in_oversized_bucket_remain_candidates(spark, monkeypatch):
    buckets = F.array(
        F.lit(7).cast("long"), *(F.xxhash64("id", F.lit(band)) for band in range(9))
    )
    signatures = spark.range(20).withColumn("buckets", buckets)
    assert LineMinHash().candidates(signatures).isEmpty()
    monkeypatch.setattr(line_minhash, "_SKETCHED_MEMBERS", 19)
    assert to_multiset(LineMinHash().candidates(signatures)) == to_multiset(
        (line_id, 7) for line_id in range(20)
    )


def test_job_defaults_to_native_minhash(spark, tmp_path, monkeypatch):
    def fake_dedup_lines(docs, method):
        return docs.select(F.array(F.lit(type(method).__name__)).alias("removed_lines"))

    monkeypatch.setattr(queries, "dedup_lines", fake_dedup_lines)
    spark.range(1).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.deduplicated_lines(spark, str(tmp_path)).first().removed_lines == [
        "LineMinHash"
    ]


def test_each_signature_slot_holds_its_min_hash_or_is_densified(spark):
    texts = [
        "a",
        "ab" * 200,
        "😀" * 9,
        FOOTER,
        FOOTER,
        *(random_text(n_words, n_words) for n_words in range(2, 60, 3)),
    ]
    lines = table(spark, enumerate(texts)).select(text_key().alias("id"), "text")
    slots = [f"min(rank ^ shiftleft({high_bits}L, 62))" for high_bits in range(-2, 2)]
    sketch = " | ".join(
        f"shiftleft({slot} & 15, {4 * index})" for index, slot in enumerate(slots)
    )
    bands = (
        lines.selectExpr("*", "greatest(length(text) - 7, 1) AS n")
        .selectExpr("*", "explode(sequence(0, ceil(120 / n) - 1)) AS pass")
        .selectExpr("*", "explode(sequence(1, n)) AS start")
        .selectExpr(
            "id",
            "pass",
            "xxhash64(pass, encode(substring(text, start, 8), 'UTF-32')) AS hash",
        )
        .selectExpr("*", "hash & ~shiftleft(1023L, 52) | shiftleft(pass, 52) AS rank")
        .groupBy("id", F.expr("(hash & 65535) * 10 DIV 65536"))
        .agg(F.expr(f"shiftleft(xxhash64({', '.join(slots)}), 16) | {sketch}"))
    )
    buckets = {(line_id, band): bucket for line_id, band, bucket in bands.collect()}
    expected = {
        line_id: (n > 1, [buckets.get((line_id, band), line_id) for band in range(10)])
        for (line_id, _), n in to_multiset(lines).items()
    }
    assert len(buckets) < 10 * len(expected)
    assert {
        row.id: (row.is_repeated, row.buckets)
        for row in LineMinHash().signatures(lines).collect()
    } == expected


def test_signature_uses_one_group_per_line_and_codegen_fits_jit_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(line_minhash, "store", lambda df: df)
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        signatures = LineMinHash().signatures(
            spark.range(100).selectExpr("xxhash64(id) AS id", "string(id) AS text")
        )
        codegen = spark._jvm.PythonSQLUtils.explainString(
            signatures._jdf.queryExecution(), "codegen"
        )
    assert {
        *re.findall(r"HashAggregate\(keys=\[(.*?)]", re.sub(r"#\w+", "", codegen))
    } == {"id, is_repeated"}
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 8000


def test_singleton_buckets_shuffle_only_their_hashes(spark):
    buckets = F.array(*(F.xxhash64("id", F.lit(band)) for band in range(10)))
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        LineMinHash()
        .candidates(spark.range(30_000).withColumn("buckets", buckets))
        .isEmpty()
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 9 * 300_000


@pytest.mark.parametrize("lines_per_probe", [1, 1024, 2**40])
def test_shared_bucket_counts_are_exact_at_any_probe_rate(
    spark, monkeypatch, lines_per_probe
):
    monkeypatch.setattr(line_minhash, "_LINES_PER_PROBE", lines_per_probe)
    # Buckets that differ only in their high bits collide on the same bit of the bitmap filter.
    hot_bucket = "if(id < 3, shiftleft(1 + id % 2, 40) + 5, 5)"
    buckets = f"array({hot_bucket}, xxhash64(id % 9000), xxhash64(id % 300, 1), shiftleft(id % 2, 63))"
    bucket_rows = spark.range(10_000).selectExpr("id", f"explode({buckets}) AS bucket")
    expected = bucket_rows.groupBy("bucket").count().where("count > 1")
    assert to_multiset(
        line_minhash._find_shared_buckets(bucket_rows, 40_000)
    ) == to_multiset(expected)
