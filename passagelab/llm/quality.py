"""An NBSVM quality classifier: an SVM over naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented by binary n-gram features. Each feature is scaled by the n-gram's log-count ratio
between good and bad texts, and a linear hinge-loss model is fitted on the scaled vectors. The model has a
fixed size, so scoring is a single narrow transformation with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.llm.batches import (
    TextBytes,
    combine_hashes,
    map_texts,
    iter_padded_windows,
)
from passagelab.llm.documents import text_or_empty, with_derived_columns
from passagelab.llm.linear_models import (
    Hyperplane,
    Sigmoid,
    SparseRows,
    count_features,
    featurise,
    fit_sigmoid,
    fit_svm,
)
from passagelab.llm.sampling import SampleBound, draw_sample
from passagelab.llm.surface_tokens import SurfaceTokens, extract_surface_tokens

# Favour recall: dropping a good document costs more than keeping a borderline one.
MIN_SCORE = 0.3

_FEATURE_BITS = 20
_N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_SHAPE_NGRAM = 4
_CALIBRATION_FOLDS = 4


class _NbSvmClassifier(NamedTuple):
    ratios: np.ndarray
    plane: Hyperplane

    def margins(self, ngrams: SparseRows) -> np.ndarray:
        return self.plane.margins(_scale_features(ngrams, self.ratios))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; see :func:`train_quality_model`."""

    machine: _NbSvmClassifier
    sigmoid: Sigmoid

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is of good quality."""
        return pa.array(self.sigmoid(self.machine.margins(ngrams_of(texts))))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bound: SampleBound = SampleBound(5000, 16 << 20),
    cost: float = 1.0,
) -> QualityModel:
    """Fit the classifier on a bounded sample of the documents whose ``quality`` in ``labels`` is 0 or 1.

    Labels with any other value, a null id or no matching document are ignored. Multiple labels for a document
    are resolved by majority vote, with ties counted as good. With fewer than two classes, every text gets the
    same score: the smoothed fraction of good examples. Scores are calibrated on out-of-fold margins.
    """
    majority_labels = (
        labels.where(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).alias("is_good"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_bound.rows)
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(majority_labels), "doc_id"
    )
    examples = draw_sample(labelled.select("text", "is_good"), sample_bound)
    return fit_quality_model(
        examples["text"], examples["is_good"].to_numpy().astype(bool), cost
    )


def fit_quality_model(
    texts: pa.ChunkedArray, is_good: np.ndarray, cost: float = 1.0
) -> QualityModel:
    """Fit the classifier on in-memory texts given in random order."""
    n_good = int(is_good.sum())
    n_bad = int((~is_good).sum())
    if not n_good or not n_bad:
        zeros = np.zeros(_N_FEATURES, np.float32)
        return QualityModel(
            _NbSvmClassifier(zeros, Hyperplane(zeros, 0.0)),
            Sigmoid(0.0, np.log((n_good + 1) / (n_bad + 1))),
        )

    ngrams = featurise(texts, ngrams_of)
    classifier = _fit_classifier(ngrams, is_good, cost)
    margins = classifier.margins(ngrams)
    # Skip cross-validation if a class has only one example, since it cannot be held out.
    if min(n_good, n_bad) > 1:
        folds = (
            np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good))
            % _CALIBRATION_FOLDS
        )
        for is_held_out in (folds == fold for fold in np.unique(folds)):
            fold_classifier = _fit_classifier(
                ngrams.where(~is_held_out), is_good[~is_held_out], cost
            )
            margins[is_held_out] = fold_classifier.margins(ngrams.where(is_held_out))
    return QualityModel(classifier, fit_sigmoid(margins, is_good))


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``min_score``, otherwise 0).

    The score depends only on the full text, so duplicate rows get the same score. Null text is treated as
    empty. Other columns pass through unless they have one of these two names. Memory per task is about 20 times
    the size of the longest text.
    """
    score = map_texts(model.probabilities, "double")
    return with_derived_columns(
        docs,
        score,
        lambda value: {"score": value, "predicted": (value >= min_score).cast("int")},
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.where(map_texts(model.probabilities, "double") >= min_score)


def ngrams_of(texts: pa.Array) -> SparseRows:
    """Extract each text's unigrams, bigrams and token shape n-grams. Shapes reveal junk text in any language.

    Binary features carry no counts, so a token's shape also encodes whether its bigram occurred earlier in the text.
    """
    tokens = extract_surface_tokens(TextBytes.of(texts))
    is_repeat = np.ones(len(tokens.hashes), bool)
    is_repeat[
        np.unique(
            combine_hashes(_bigram_hashes(tokens), tokens.texts), return_index=True
        )[1]
    ] = False

    def iter_window_ngrams(
        padded: slice, unpadded: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        chunk = tokens.part(padded)
        shapes = combine_hashes(
            chunk.shapes,
            is_repeat[padded],
            chunk.hashes == chunk.neighbours(chunk.hashes, -1),
        )
        ngrams = [chunk.hashes, _bigram_hashes(chunk)]
        shape_ngrams = shapes
        for offset in range(1, _LONGEST_SHAPE_NGRAM):
            shape_ngrams = combine_hashes(
                shape_ngrams, chunk.neighbours(shapes, offset)
            )
            ngrams.append(shape_ngrams)
        return ((chunk.texts[unpadded], hashes[unpadded]) for hashes in ngrams)

    window_ngrams = (
        iter_window_ngrams(*window)
        for window in iter_padded_windows(len(is_repeat), _LONGEST_SHAPE_NGRAM)
    )
    return count_features(window_ngrams, len(texts), _FEATURE_BITS)


def _bigram_hashes(tokens: SurfaceTokens) -> np.ndarray:
    return combine_hashes(tokens.hashes, tokens.neighbours(tokens.hashes, 1))


def log_count_ratios(ngrams: SparseRows, is_good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each n-gram's relative frequency in good versus bad texts, using binary counts.

    Smoothing counts are proportional to the class totals, so an unseen n-gram has a log ratio of 0.
    """
    good_mask = np.repeat(is_good, ngrams.sizes)
    good_counts, bad_counts = (
        np.bincount(ngrams.columns[mask], minlength=_N_FEATURES)
        for mask in (good_mask, ~good_mask)
    )
    smoothing = 1 / min(good_counts.sum(), bad_counts.sum())
    return np.log(
        (good_counts / good_counts.sum() + smoothing)
        / (bad_counts / bad_counts.sum() + smoothing)
    ).astype(np.float32)


def _fit_classifier(
    ngrams: SparseRows, is_good: np.ndarray, cost: float
) -> _NbSvmClassifier:
    ratios = log_count_ratios(ngrams, is_good)
    return _NbSvmClassifier(
        ratios, fit_svm(_scale_features(ngrams, ratios), is_good, _N_FEATURES, cost)
    )


def _scale_features(ngrams: SparseRows, ratios: np.ndarray) -> SparseRows:
    return ngrams._replace(values=ratios.take(ngrams.columns)).normalised()
