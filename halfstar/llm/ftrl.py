"""Logistic regression over hashed word n-grams, trained with follow-the-regularised-leader (FTRL) updates.

The update is FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
A fixed number of shards train in parallel, and Spark sums their state updates after each epoch.
To keep the sum from overshooting, each shard steps as if every shard containing a feature saw the same gradients
(following Ma et al., "Adding vs. averaging in distributed primal-dual optimization", 2015).
"""

import functools
import itertools
import math
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    Kernel,
    to_list_array,
    map_texts,
    sanitize_text,
    warm_up_allocator,
    slice_batch,
)
from halfstar.llm.hashed_grams import BIAS, HashedGrams, SparseRows
from halfstar.llm.staging import store
from halfstar.sources.scratch import drop_materialized

MAX_EXAMPLES = 20_000

LabelledBatches = Iterator[tuple[SparseRows, np.ndarray]]


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with a per-feature learning rate of `alpha / (beta + sqrt(sum of squared gradients))`.

    The state has two rows: the adjusted gradient sums and the sums of squared gradients. In each epoch, each of the
    `n_shards` tasks makes one streaming pass over its examples. Training stops when an epoch changes the mean log loss
    by at most `tolerance`, and warns if it has not converged within `max_epochs`.

    Set `cue_smoothing` when the label is signalled by rare features. Each column is then scaled by its absolute
    log-count ratio between the two labels (Wang and Manning, 2012), with `cue_smoothing` as the additive smoothing
    pseudo-count. This lets a rare but predictive feature cross the L1 threshold before noise does.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    cue_smoothing: float | None = None
    n_shards: int = 8
    max_epochs: int = 100
    tolerance: float = 0.005

    def weights(self, grad_sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        """Compute the weights from the state. A weight is exactly zero if its absolute gradient sum is at most `l1`."""
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        )

    def scales(self, counts: np.ndarray) -> np.ndarray:
        """Compute each column's scale factor from its sums for labels 0 and 1."""
        if self.cue_smoothing is None:
            return np.ones_like(counts[0])
        n_examples = 1 + counts[:, [BIAS]]
        negative_counts, positive_counts = (
            counts * (n_examples.sum() / n_examples) + self.cue_smoothing
        )
        scales = np.abs(np.log(positive_counts / negative_counts))
        scales[BIAS] = 1
        return scales

    def learn(
        self,
        state: np.ndarray,
        rows: SparseRows,
        labels: np.ndarray,
        repeats: np.ndarray,
    ) -> float:
        """Update `state` in place, one example at a time, and return the total loss.

        Each feature's gradient is weighted by its entry in `repeats`.
        """
        loss = 0.0
        for (start, end), label in zip(
            itertools.pairwise(rows.bounds), labels.tolist(), strict=True
        ):
            features = rows.features[start:end]
            values = rows.values[start:end]
            grad_sums = state[0][features]
            sq_sums = state[1][features]
            weights = self.weights(grad_sums, sq_sums)
            margin = float((weights * values).sum())
            gradient = float(_sigmoid(margin) - label) * values
            weighted_grad = gradient * repeats[features]
            new_sq_sums = sq_sums + weighted_grad * gradient
            state[0][features] = (
                grad_sums
                + weighted_grad
                - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights
            )
            state[1][features] = new_sq_sums
            loss += np.logaddexp(0, -margin if label else margin)
        return loss


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model. Only its non-zero `weights` are broadcast, as a pair of column indexes and values."""

    features: HashedGrams
    weights: Broadcast

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the whole text. Null and empty texts are scored by the bias alone."""
        features = self.features
        broadcast_weights = self.weights

        def make_kernel() -> Kernel:
            weights = np.zeros(2**features.bits, np.float32)
            weights.put(*broadcast_weights.value)
            return lambda texts: _sigmoid(features.of(texts).times(weights))

        return map_texts(text, make_kernel, "DOUBLE")


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the `text` and `label` of up to `max_examples` labelled ids, sampled by a hash of the id.

    Labels other than 0 and 1 are ignored, and an id with both gets label 1. Rows with the same id are deduplicated
    to the lexicographically smallest text. Null texts are treated as empty, and null ids as unlabelled.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    sampled = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = sampled.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    matched = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return matched.groupBy("doc_id", "label").agg(
        sanitize_text(F.min("text")).alias("text")
    )


def fit_classifier(
    examples: DataFrame, features: HashedGrams, optimiser: Ftrl, refit: bool = False
) -> TextClassifier:
    """Fit a classifier on the output of `sample_labelled_examples`. With no examples, every text scores 0.5.

    Long texts hit some weighted columns through hash collisions. To prevent this, `refit` retrains on only the
    n-grams whose columns have a non-zero weight after L1, rehashed across all columns using other hash bits.

    Sharding and example order are determined by the ids, so the weights do not depend on file layout or text size.
    """
    examples = store(
        examples.select(F.xxhash64("doc_id").alias("turn"), "label", "text")
    )
    weights = _fit_weights(examples, features, optimiser)
    if refit:
        features = replace(features, within=np.flatnonzero(weights))
        weights = _fit_weights(examples, features, optimiser)
    drop_materialized(examples)
    columns = np.flatnonzero(weights).astype(np.int32)
    return TextClassifier(
        features,
        examples.sparkSession.sparkContext.broadcast((columns, weights[columns])),
    )


def _fit_weights(
    examples: DataFrame, features: HashedGrams, optimiser: Ftrl
) -> np.ndarray:
    n_columns = 2**features.bits
    sum_over_shards = functools.partial(
        _sum_over_shards, examples, features, optimiser.n_shards
    )
    counts = sum_over_shards(
        functools.partial(_count_shard, n_columns), 3 * n_columns
    ).reshape(3, -1)
    scales = optimiser.scales(counts[:2])
    shard_counts = counts[2].clip(min=1)

    state = np.zeros((2, n_columns), np.float32)
    prev_loss = math.inf
    for _ in range(optimiser.max_epochs):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(
            (state, scales, shard_counts)
        )
        sums = sum_over_shards(
            functools.partial(_train_shard, optimiser, broadcast_state), state.size + 2
        )
        broadcast_state.destroy()
        state, (loss, n_examples) = state + sums[:-2].reshape(state.shape), sums[-2:]
        if abs(prev_loss - loss) <= optimiser.tolerance * n_examples:
            break
        prev_loss = loss
    else:
        warnings.warn(
            f"The loss has not settled in {optimiser.max_epochs} epochs.",
            RuntimeWarning,
            stacklevel=3,
        )
    return optimiser.weights(*state) * scales


def _count_shard(n_columns: int, runs: LabelledBatches) -> np.ndarray:
    """Return the per-column sums for labels 0 and 1, followed by flags for the columns present in the shard."""
    counts = np.zeros((2, n_columns), np.float32)
    for rows, labels in runs:
        np.add.at(
            counts.ravel(),
            rows.features + n_columns * np.repeat(labels, np.diff(rows.bounds)),
            rows.values,
        )
    return np.append(counts, counts.any(0))


def _train_shard(
    optimiser: Ftrl, start: Broadcast, runs: LabelledBatches
) -> np.ndarray:
    """Train for one epoch and return the shard's share of the state update, its total loss and its example count."""
    initial_state, scales, shard_counts = start.value
    state = initial_state.copy()
    loss = 0.0
    n_examples = 0
    for rows, labels in runs:
        loss += optimiser.learn(
            state,
            rows._replace(values=rows.values * scales[rows.features]),
            labels,
            shard_counts,
        )
        n_examples += len(labels)
    return np.append(
        (state - initial_state) / shard_counts, np.float32([loss, n_examples])
    )


def _sum_over_shards(
    examples: DataFrame,
    features: HashedGrams,
    n_shards: int,
    work: Callable[[LabelledBatches], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the length-`size` vectors that `work` returns per shard. Only non-zero entries are shuffled, in blocks."""
    n_blocks = 4 * int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_length = math.ceil(size / n_blocks)
    sparse_schema = "places ARRAY<INT>, numbers ARRAY<FLOAT>"

    def map_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_batch(batch["text"])
        )
        values = work(
            (features.of(sub_batch["text"]), sub_batch["label"].to_numpy())
            for sub_batch in sub_batches
        )
        indexes = np.flatnonzero(values).astype(np.int32)
        blocks, sizes = np.unique(indexes // block_length, return_counts=True)
        list_columns = {
            "places": to_list_array(indexes, sizes),
            "numbers": to_list_array(values[indexes], sizes),
        }
        yield pa.record_batch({"block": blocks, **list_columns})

    def reduce_block(partials: pa.Table) -> pa.Table:
        partials, offset = (
            partials.sort_by("shard"),
            partials["block"][0].as_py() * block_length,
        )
        indexes, values = (
            partials[name].combine_chunks().flatten().to_numpy()
            for name in ("places", "numbers")
        )
        sums = np.bincount(indexes - offset, values).astype(np.float32)
        nonzero = np.flatnonzero(sums).astype(np.int32)
        return pa.table({"places": [offset + nonzero], "numbers": [sums[nonzero]]})

    shards = examples.repartitionById(
        n_shards, F.pmod("turn", F.lit(n_shards)).cast("int")
    )
    partials = shards.sortWithinPartitions("turn").mapInArrow(
        map_shard, f"block INT, {sparse_schema}"
    )
    reduced = store(
        partials.withColumn("shard", F.spark_partition_id())
        .groupBy("block")
        .applyInArrow(reduce_block, sparse_schema)
    )
    result = np.zeros(size, np.float32)
    result.put(
        *(
            column.combine_chunks().flatten().to_numpy()
            for column in reduced.toArrow().columns
        )
    )
    drop_materialized(reduced)
    return result
