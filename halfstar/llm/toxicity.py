"""A toxic text classifier with sparse, interpretable weights."""

from pyspark.sql import DataFrame

from halfstar.llm.ftrl import (
    MAX_EXAMPLES,
    Ftrl,
    TextClassifier,
    fit_classifier,
    sample_labelled_examples,
)
from halfstar.llm.hashed_grams import HashedGrams

# A single insult makes even a long text toxic, so n-gram features are binary. Skip-grams match across an inserted word.
TOXICITY_FEATURES = HashedGrams(grams=((0,), (0, 1), (0, 2)), as_shares=False)
# Most insults occur in only a few examples, so features are scaled by the strength of their association with a label.
TOXICITY_OPTIMISER = Ftrl(alpha=2.0, beta=0.02, l1=3.0, l2=0.0, cue_smoothing=10.0)


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    optimiser: Ftrl = TOXICITY_OPTIMISER,
) -> TextClassifier:
    """Fit a `labels.toxic` classifier on all unigrams, bigrams and skip-grams of up to `max_examples` labelled docs.

    See `sample_labelled_examples` for the handling of missing, duplicate and conflicting labels, and
    `TextClassifier.score` for the handling of null and empty texts.
    """
    examples = sample_labelled_examples(docs, labels, "toxic", max_examples)
    return fit_classifier(examples, TOXICITY_FEATURES, optimiser, refit=True)
