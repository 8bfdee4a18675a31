"""A text quality classifier trained on trusted documents and the unlabelled corpus.

Scores depend only on the text, using character, word and repetition features that need no
dictionary. Null text is treated as empty, and identical texts get the same score. Duplicate rows
all count as unlabelled examples, and rows with a null id are never trusted. If no document is
trusted, every score is 0.5. Empty input gives an empty result.
"""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.names import exact_column
from tillwatch.llm.arrays import to_lists
from tillwatch.llm.frames import temp_column_names, text_or_empty
from tillwatch.llm.joins import with_bloom_flag
from tillwatch.llm.pu_learning import PuModel, fit_positive_unlabelled
from tillwatch.session import materialize

# Character classes whose relative frequencies are used as features.
_PROSE_MARKS = ".,;:?'\"()-"
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_MARKS,
    "symbols": "".join(char for char in string.punctuation if char not in _PROSE_MARKS),
    "line_breaks": "\n",
}
FEATURES = (
    *CHARACTER_CLASSES,
    "stuttered_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    "log_word_length",
)

# Added to ratio denominators so that short texts do not produce extreme feature values.
SMOOTHING_WORDS = 4
SMOOTHING_BYTES = 24

_CHARACTER_CLASS_MASK = np.array(
    [
        [chr(byte) in chars for chars in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PuModel:
    """Fit a PU model with ``trusted`` documents as positives and all of ``docs`` as unlabelled.

    Args:
        trusted: The ids of a representative sample of high-quality documents.
        prior: The fraction of high-quality documents in ``docs``. Estimated by default.
    """
    training_df = _build_training_df(docs, trusted, id_column, text_column)
    return fit_positive_unlabelled(training_df, len(FEATURES), prior)


def score_corpus(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Fit the quality model and return each row's id and ``score``, scanning the text only once."""
    training_df = _build_training_df(docs, trusted, id_column, text_column)
    score = fit_positive_unlabelled(training_df, len(FEATURES), prior).score(
        F.col("features")
    )
    return training_df.select(F.col("id").alias(id_column), score.alias("score"))


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    min_score: float,
    *,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Fit the quality model and return the rows that score at least ``min_score``, unchanged.

    Rejected ids are identified from the materialized training features. Only rows that match a
    Bloom filter of those ids are rescored, so rows with a null or duplicate id are each filtered on
    their own text, and no text is shuffled.
    """
    training_df = _build_training_df(docs, trusted, id_column, text_column)
    model = fit_positive_unlabelled(training_df, len(FEATURES), prior)
    rejected = training_df.filter(model.score(F.col("features")) < min_score)
    rejected = materialize(rejected.select(F.col("id").alias("key")))
    [flag_col] = temp_column_names(docs, "flag")
    flagged = with_bloom_flag(docs, exact_column(id_column), rejected, flag_col)
    score = model.score(
        text_features(F.when(F.col(flag_col), text_or_empty(text_column)))
    )
    return flagged.filter(~F.col(flag_col) | (score >= min_score)).drop(flag_col)


def quality_score(model: PuModel, text_column: str = "text") -> Column:
    """Return the probability that a text is high quality.

    Scoring needs no shuffle, so it can also filter a streaming DataFrame.
    """
    return model.score(text_features(text_or_empty(text_column)))


def text_features(text: Column) -> Column:
    """Compute the feature vector of the full text, in ``FEATURES`` order."""

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return to_lists(
            [_extract_features(text.as_py() or b"") for text in texts], np.float32
        )

    return features(text.cast("binary"))


def _build_training_df(
    docs: DataFrame, trusted: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Materialize ``id``, ``features`` and ``is_trusted`` for reuse across training passes."""
    doc_id = exact_column(id_column).alias("id")
    features_df = docs.select(
        doc_id, text_features(text_or_empty(text_column)).alias("features")
    )
    labels_df = trusted.select(doc_id, F.lit(True).alias("is_trusted")).distinct()
    return materialize(
        features_df.join(labels_df, "id", "left").fillna({"is_trusted": False})
    )


def _extract_features(text: bytes) -> np.ndarray:
    words = text.split()
    lines = list(filter(None, text.splitlines()))
    n_bytes = len(text) + SMOOTHING_BYTES
    n_words = len(words) + SMOOTHING_WORDS
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _CHARACTER_CLASS_MASK
    )
    trigrams = set(zip(words, words[1:], words[2:]))
    repetition_ratios = [
        sum(map(operator.eq, words, words[1:])) / n_words,
        (max(Counter(words).values(), default=1) - 1) / n_words,
        (max(len(words) - 2, 0) - len(trigrams)) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
    ]
    return np.array(
        [*(class_counts / n_bytes), *repetition_ratios, math.log(n_bytes / n_words)]
    )
