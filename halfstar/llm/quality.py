"""Text quality classifier that separates well-formed prose from low-quality text."""

from pyspark.sql import DataFrame

from halfstar.llm.ftrl import (
    MAX_EXAMPLES,
    Ftrl,
    TextClassifier,
    fit_classifier,
    sample_labelled_examples,
)
from halfstar.llm.hashed_grams import HashedGrams

# Use relative frequencies: signals such as too many symbols or too few function words are independent of length.
QUALITY_FEATURES = HashedGrams(grams=((0,), (0, 1)), as_shares=True)
QUALITY_OPTIMISER = Ftrl(alpha=6.0, beta=0.1, l1=0.1, l2=0.001)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    optimiser: Ftrl = QUALITY_OPTIMISER,
) -> TextClassifier:
    """Fit a classifier for `labels.quality` on the unigrams and bigrams of at most `max_examples` labelled documents.

    See `sample_labelled_examples` for the handling of missing, duplicate and conflicting labels, and
    `TextClassifier.score` for the handling of null and empty texts.
    """
    return fit_classifier(
        sample_labelled_examples(docs, labels, "quality", max_examples),
        QUALITY_FEATURES,
        optimiser,
    )
