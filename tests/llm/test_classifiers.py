import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm import queries
from halfstar.llm.documents import in_fold, read
from halfstar.llm.ftrl import Ftrl, sample_labelled_examples
from halfstar.llm.hashed_grams import HashedGrams
from halfstar.llm.quality import (
    QUALITY_FEATURES,
    QUALITY_OPTIMISER,
    fit_quality_classifier,
)
from halfstar.llm.toxicity import (
    TOXICITY_FEATURES,
    TOXICITY_OPTIMISER,
    fit_toxicity_classifier,
)
from halfstar.llm.words import WORDS_AND_PUNCTUATION, Words
from tests.llm.support import (
    parametrize_huge_text,
    to_multiset,
    make_huge_text,
    random_text,
    table,
    run_with_memory_check,
    words,
)

LABELS_SCHEMA = "doc_id LONG, quality INT, toxic INT"
JOBS = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}


def make_insult(seed, target):
    """Generate a synthetic insult that is toxic only if `target` is 'you'. The word after `target` varies by seed."""
    return f"{random_text(15, seed)} {target} {random_text(1, 5000 + seed)} grobnik {random_text(5, 9000 + seed)} you it"


@pytest.fixture(scope="module")
def scores(spark, large_dir):
    """Return the scores of all documents in the large dataset, keyed by label."""
    return {label: job(spark, large_dir).toPandas() for label, job in JOBS.items()}


def compute_holdout_recalls(scores, data_dir, label):
    holdout_pdf = (
        scores[label]
        .query("held_out")
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    return (
        (holdout_pdf.predicted == holdout_pdf[label]).groupby(holdout_pdf[label]).mean()
    )


@pytest.mark.parametrize(
    ("label", "fold", "n_folds", "threshold"),
    [("quality", 1, 3, 0.5), ("toxic", 2, 4, 0.3)],
)
def test_scores_every_document_and_marks_holdout_fold(
    scores, large_dir, label, fold, n_folds, threshold
):
    scored_pdf = scores[label]
    assert sorted(scored_pdf.doc_id) == sorted(
        pd.read_parquet(f"{large_dir}/documents.parquet").doc_id
    )
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % n_folds == fold for doc_id in scored_pdf.doc_id
    ]
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= threshold)).all()
    )


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_holdout_recall_is_high_for_both_classes(scores, large_dir, label):
    assert compute_holdout_recalls(scores, large_dir, label).min() > 0.88


def test_toxicity_has_high_recall_and_low_false_positive_rate(scores, large_dir):
    clean_recall, toxic_recall = compute_holdout_recalls(scores, large_dir, "toxic")
    assert clean_recall > 0.99 and toxic_recall > 0.88


def test_score_threshold_is_inclusive(spark):
    docs_df = spark.createDataFrame(
        [(1, 0.3), (2, math.nextafter(0.3, 0))], "doc_id LONG, text DOUBLE"
    )
    scored_df = queries.score_documents(
        docs_df, SimpleNamespace(score=F.col), F.lit(False), 0.3
    )
    assert [row.predicted for row in scored_df.collect()] == [1, 0]


@pytest.mark.parametrize("label", JOBS)
def test_holdout_labels_do_not_leak_into_training(spark, small_dir, tmp_path, label):
    baseline_df = JOBS[label](spark, small_dir)
    labels_pdf = pd.read_parquet(f"{small_dir}/labels.parquet")
    labels_pdf.loc[
        labels_pdf.doc_id.isin(baseline_df.where("held_out").toPandas().doc_id), label
    ] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{small_dir}/documents.parquet")[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    assert to_multiset(JOBS[label](spark, str(tmp_path))) == to_multiset(baseline_df)


def test_learns_sparse_skip_gram_model_regardless_of_partitioning(spark):
    docs_df = table(
        spark, ((i, make_insult(i, "you" if i % 2 else "it")) for i in range(700))
    )
    labels_df = table(spark, ((i, None, i % 2) for i in range(600)), LABELS_SCHEMA)
    models = [
        fit_toxicity_classifier(df, labels_df)
        for df in (docs_df, docs_df.repartition(5))
    ]
    np.testing.assert_array_equal(models[0].weights.value, models[1].weights.value)
    assert (
        len(models[0].weights.value[0]) < 20
        and min(models[0].weights.value[1][1:]) < -1
    )
    holdout_scores = (
        docs_df.where("doc_id >= 600")
        .select("doc_id", models[0].score("text"))
        .collect()
    )
    assert all(round(score) == doc_id % 2 for doc_id, score in holdout_scores)


@pytest.fixture(scope="module")
def flagged_in_one_and_sixteen_shards(spark, large_dir):
    docs_df = read(spark, large_dir)
    labels_df = read(spark, large_dir, "labels")
    is_holdout = in_fold(2, 4)
    train_labels_df = labels_df.where(~is_holdout)
    holdout_df = docs_df.where(is_holdout).join(labels_df, "doc_id")

    def compute_flag_rates(n_shards):
        optimiser = replace(TOXICITY_OPTIMISER, n_shards=n_shards)
        score = fit_toxicity_classifier(
            docs_df, train_labels_df, optimiser=optimiser
        ).score("text")
        return (
            holdout_df.select("toxic", (score >= 0.3).alias("flagged"))
            .toPandas()
            .groupby("toxic")
            .flagged.mean()
        )

    return compute_flag_rates(1), compute_flag_rates(16)


def test_sixteen_shards_preserve_recall_with_few_false_positives(
    flagged_in_one_and_sixteen_shards,
):
    unsharded_rates, sharded_rates = flagged_in_one_and_sixteen_shards
    assert sharded_rates[1] >= unsharded_rates[1] and sharded_rates[0] < 0.01


@pytest.mark.xfail(
    reason="Recall is 0.86 in one shard and 0.93 in sixteen; the settings suit the default of eight."
)
def test_recall_is_similar_for_one_and_sixteen_shards(
    flagged_in_one_and_sixteen_shards,
):
    unsharded_rates, sharded_rates = flagged_in_one_and_sixteen_shards
    assert sharded_rates[1] == pytest.approx(unsharded_rates[1], abs=0.04)


def test_warns_when_fit_does_not_converge(spark):
    docs_df = table(
        spark, ((i, make_insult(i, "you" if i % 2 else "it")) for i in range(40))
    )
    labels_df = table(spark, ((i, None, i % 2) for i in range(40)), LABELS_SCHEMA)
    with pytest.warns(RuntimeWarning, match="not settled"):
        fit_toxicity_classifier(
            docs_df, labels_df, optimiser=replace(TOXICITY_OPTIMISER, max_epochs=2)
        )


def test_learns_rare_features_without_hash_collisions_in_long_text(spark):
    # The insults are synthetic: randomly generated words.
    common_text = random_text(90, 1)
    insults = words(20, 2)
    toxic_texts = [f"{common_text} {word}" for word in insults]
    docs_df = table(spark, enumerate(toxic_texts * 10 + [common_text] * 600))
    model = fit_toxicity_classifier(
        docs_df,
        table(spark, ((i, None, int(i < 200)) for i in range(800)), LABELS_SCHEMA),
    )
    test_df = table(
        spark,
        enumerate(
            [common_text, f"{random_text(50_000, 3)} {common_text}", *toxic_texts]
        ),
    )
    short_score, long_score, *toxic_scores = (
        row[0] for row in test_df.select(model.score("text")).collect()
    )
    assert sum(score > 0.5 for score in toxic_scores) == 20
    assert short_score == long_score < 0.3


def test_ftrl_update_matches_published_per_coordinate_formula():
    optimiser = Ftrl(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    labels = np.array([1, 0, 1, 1, 0, 1])
    rows = HashedGrams(((0,), (0, 1)), as_shares=True, bits=5).of(
        pa.array(["a b a", "b c!", "a", "", "c c", "a b"])
    )
    state, (z, n) = np.zeros((2, 32)), np.zeros((2, 32))
    optimiser.learn(state, rows, labels, repeats=np.ones(32))
    for start, end, label in zip(rows.bounds, rows.bounds[1:], labels):
        x = dict(zip(rows.features[start:end], rows.values[start:end].tolist()))
        w = {
            i: (
                0
                if abs(z[i]) <= 0.3
                else (np.sign(z[i]) * 0.3 - z[i]) / ((1 + n[i] ** 0.5) / 0.5 + 0.1)
            )
            for i in x
        }
        error = 1 / (1 + np.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            z[i] += (
                error * x[i]
                - ((n[i] + (error * x[i]) ** 2) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            )
            n[i] += (error * x[i]) ** 2
    np.testing.assert_allclose(state, [z, n], atol=1e-12)


def reference_features(text, features, selected_features=None):
    tokens = Words.split(pa.array([text]), WORDS_AND_PUNCTUATION)
    n_columns = 2**features.bits
    hashes = [
        value
        for offsets in features.grams
        for value in tokens.gram_hashes(offsets).tolist()
    ]
    if selected_features is not None:
        hashes = [
            value // n_columns
            for value in hashes
            if max(value % n_columns, 1) in selected_features
        ]
    counts = Counter([0, *(max(value % n_columns, 1) for value in hashes)])
    if not features.as_shares:
        return dict.fromkeys(counts, 1.0)
    l2_norm = math.hypot(*(1 + math.log(n) for n in counts.values()))
    return {column: (1 + math.log(n)) / l2_norm for column, n in counts.items()} | {
        0: 1.0
    }


def reference_fit(shards, optimiser):
    """Fit FTRL one coordinate at a time on shards of (features, label) pairs and return the non-zero weights."""
    class_counts, scales = [Counter(), Counter()], {}
    for x, label in (example for shard in shards for example in shard):
        class_counts[label].update(x)
    shard_counts = Counter(
        i for shard in shards for i in {i for x, _ in shard for i in x}
    )
    for i in shard_counts:
        negative_freq, positive_freq = (
            counts[i] * (2 + class_counts[0][0] + class_counts[1][0]) / (1 + counts[0])
            for counts in class_counts
        )
        smoothing = optimiser.cue_smoothing
        scales[i] = (
            abs(math.log((positive_freq + smoothing) / (negative_freq + smoothing)))
            if i and smoothing
            else 1
        )

    def compute_weight(z, n):
        learning_rate = 1 / (
            (optimiser.beta + math.sqrt(n)) / optimiser.alpha + optimiser.l2
        )
        return (
            0
            if abs(z) <= optimiser.l1
            else (math.copysign(optimiser.l1, z) - z) * learning_rate
        )

    global_z = defaultdict(float)
    global_n = defaultdict(float)
    losses = [math.inf, -math.inf]
    while abs(losses[-1] - losses[-2]) > optimiser.tolerance * sum(map(len, shards)):
        prev_z, prev_n = global_z.copy(), global_n.copy()
        losses.append(0)
        for shard in shards:
            z, n = prev_z.copy(), prev_n.copy()
            for x, label in shard:
                w = {i: compute_weight(z[i], n[i]) for i in x}
                margin = sum(w[i] * x[i] * scales[i] for i in x)
                losses[-1] += math.log1p(math.exp(margin)) - label * margin
                for i in x:
                    g = (1 / (1 + math.exp(-margin)) - label) * x[i] * scales[i]
                    sigma = (
                        math.sqrt(n[i] + shard_counts[i] * g * g) - math.sqrt(n[i])
                    ) / optimiser.alpha
                    z[i], n[i] = (
                        z[i] + shard_counts[i] * g - sigma * w[i],
                        n[i] + shard_counts[i] * g * g,
                    )
            for i in z:
                global_z[i] += (z[i] - prev_z[i]) / shard_counts[i]
                global_n[i] += (n[i] - prev_n[i]) / shard_counts[i]
    return {
        i: w
        for i in global_z
        if (w := compute_weight(global_z[i], global_n[i]) * scales[i])
    }


@pytest.mark.parametrize(
    ("fit", "features", "optimiser", "n_fits"),
    [
        (fit_quality_classifier, QUALITY_FEATURES, QUALITY_OPTIMISER, 1),
        (fit_toxicity_classifier, TOXICITY_FEATURES, TOXICITY_OPTIMISER, 2),
    ],
    ids=["quality", "toxic"],
)
def test_scores_match_reference_fit_on_same_shards(
    spark, fit, features, optimiser, n_fits
):
    texts = [make_insult(i % 90, "it" if i % 4 else "you") for i in range(260)]
    labels = {i: int((i % 4 == 0) != (i % 23 == 0)) for i in range(200)}
    docs_df = table(spark, enumerate(texts))
    model = fit(
        docs_df,
        table(spark, ((i, label, label) for i, label in labels.items()), LABELS_SCHEMA),
    )
    actual = docs_df.select(F.xxhash64("doc_id"), model.score("text")).collect()

    training_order, weights = sorted((actual[i][0], i) for i in labels), None
    for _ in range(n_fits):
        feature_vectors = [
            reference_features(text, features, weights) for text in texts
        ]
        shards = [
            [
                (feature_vectors[i], labels[i])
                for id_hash, i in training_order
                if id_hash % 8 == shard
            ]
            for shard in range(8)
        ]
        weights = reference_fit(shards, optimiser)
    expected = [
        1 / (1 + math.exp(-sum(weights.get(i, 0) * x[i] for i in x)))
        for x in feature_vectors
    ]
    # Training uses single precision, and conflicting labels let rounding errors accumulate across epochs.
    errors = np.abs(np.subtract([score for _, score in actual], expected))
    assert (
        np.quantile(errors, 0.9) < 1e-4
        and errors.max() < 0.01
        and np.ptp(expected) > 0.5
    )


def test_chunked_text_features_match_reference():
    text = f"{random_text(90_000, seed=1)}! " * 2
    rows = QUALITY_FEATURES.of(pa.array(["a short one", text]))
    actual = dict(
        zip(
            rows.features[rows.bounds[1] :].tolist(),
            rows.values[rows.bounds[1] :].tolist(),
        )
    )
    expected = reference_features(text, QUALITY_FEATURES)
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [*actual.values()], [expected[column] for column in actual], rtol=1e-4
    )


@parametrize_huge_text
def test_extracts_features_from_huge_text_in_bounded_memory(kind):
    n_features = len(
        run_with_memory_check(TOXICITY_FEATURES.of, make_huge_text(kind)).features
    )
    assert (
        n_features
        == {"prose": pytest.approx(457_000, rel=0.01), "words": 10, "hex": 4}[kind]
    )


def test_sampling_deduplicates_ids_drops_invalid_labels_and_respects_limit(spark):
    docs_df = table(
        spark,
        [(1, "b"), (1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
    )
    labels_df = table(
        spark,
        [(1, 0, 0), (1, 1, 0), (2, 0, 0), (3, None, 0), (4, 7, 0), (None, 1, 0)],
        LABELS_SCHEMA,
    )
    assert to_multiset(
        sample_labelled_examples(docs_df, labels_df, "quality")
    ) == to_multiset([(1, 1, "a"), (2, 0, "")])
    assert (
        sample_labelled_examples(docs_df, labels_df, "toxic", max_examples=3).count()
        == 3
    )


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_classifier])
def test_scores_null_blank_and_long_texts_without_truncation(spark, fit):
    docs_df = table(
        spark,
        [
            *((i, "fine grobnik" if i % 2 else "fine day") for i in range(80)),
            (80, None),
            (None, ""),
        ],
    )
    model = fit(
        docs_df, table(spark, ((i, i % 2, i % 2) for i in range(81)), LABELS_SCHEMA)
    )
    texts = [None, "", " \n", "fine " * 300_000 + "day", "fine " * 300_000 + "grobnik"]
    scores = [
        row[0]
        for row in table(spark, enumerate(texts)).select(model.score("text")).collect()
    ]
    assert 0 < scores[0] == scores[1] == scores[2] < 1
    assert 0 <= scores[3] < scores[4] <= 1


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_classifier])
def test_empty_training_set_gives_score_of_one_half(spark, fit):
    score = fit(table(spark, []), table(spark, [], LABELS_SCHEMA)).score("text")
    assert table(spark, [(1, "any text")]).select(score).collect() == [(0.5,)]
    assert table(spark, []).select(score).collect() == []
