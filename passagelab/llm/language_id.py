"""Hierarchical language identification: predict the family, then the language within it.

Families are easy to separate, so each has a single one-vs-rest linear SVM. Closely related languages are harder,
so every pair within a family has a one-vs-one SVM, trained on only those two languages to focus on their
differences. A text is scored only by the pairwise classifiers of its predicted family. Inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.llm.batches import TextBytes, map_texts, iter_padded_windows
from passagelab.llm.documents import with_derived_columns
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

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

_LETTER = r"\p{L}"
_FEATURE_BITS = 16
_NGRAM_BYTES = (2, 3, 4)
# Each classifier takes 256 KB, so this caps the model size at 128 MB.
_MAX_MACHINES = 512
_SPACE_BYTE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)
)
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)


class _BinaryClassifier(NamedTuple):
    plane: Hyperplane
    sigmoid: Sigmoid


@dataclass(frozen=True)
class LanguageFamily:
    """Related languages with their one-vs-rest family classifier (``gate``) and pairwise classifiers (``duels``)."""

    languages: list[str]
    gate: _BinaryClassifier
    duels: dict[tuple[int, int], _BinaryClassifier]

    def vote(self, ngrams: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language by one-vs-one voting, and its probability, which also breaks ties."""
        shape = len(ngrams.sizes), len(self.languages)
        votes = np.zeros(shape)
        odds_against = np.zeros(shape)
        for (first, second), classifier in self.duels.items():
            margins = classifier.plane.margins(ngrams)
            probs = classifier.sigmoid(margins).clip(1e-9, 1 - 1e-9)
            votes[:, first] += margins >= 0
            votes[:, second] += margins < 0
            odds_against[:, first] += (1 - probs) / probs
            odds_against[:, second] += probs / (1 - probs)
        probs = 1 / (1 + odds_against)
        predicted = (votes + probs / 2).argmax(axis=1)
        return (
            np.array(self.languages, object)[predicted],
            probs[np.arange(len(predicted)), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier; see :func:`train_language_model`."""

    families: list[LanguageFamily]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.families:
            ngrams = ngrams_of(texts)
            margins = np.array(
                [family.gate.plane.margins(ngrams) for family in self.families]
            )
            for family_idx, family in enumerate(self.families):
                is_member = has_letter & (margins.argmax(axis=0) == family_idx)
                languages[is_member], conditional_probs = family.vote(
                    ngrams.where(is_member)
                )
                scores[is_member] = (
                    family.gate.sigmoid(margins[family_idx, is_member])
                    * conditional_probs
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    sample: SampleBound = SampleBound(4000, 8 << 20),
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    """Train the identifier on a bounded ``sample`` of ``text`` and ``lang``, balanced across languages.

    Rows with a null language or no letters are ignored, and duplicate rows count once. If no rows remain,
    the model predicts ``und`` for every text.
    """
    labelled = docs.select("text", "lang").where(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER)
    )
    examples = draw_sample(labelled, sample, balance="lang")
    return fit_language_model(
        examples["text"], examples["lang"].to_numpy(), families, cost
    )


def fit_language_model(
    texts: pa.ChunkedArray,
    labels: np.ndarray,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    """Fit the identifier on in-memory texts and labels."""
    groups = _group_by_family(set(labels), families)
    if not groups:
        return LanguageModel([])
    if sum(1 + len(group) * (len(group) - 1) // 2 for group in groups) > _MAX_MACHINES:
        raise ValueError(
            f"{len(set(labels))} languages need more than {_MAX_MACHINES} machines; use smaller families"
        )
    ngrams = featurise(texts, ngrams_of)

    def fit_classifier(positive: np.ndarray, negative: np.ndarray) -> _BinaryClassifier:
        rows = ngrams.where(positive | negative)
        is_positive = positive[positive | negative]
        plane = fit_svm(rows, is_positive, 1 << _FEATURE_BITS, cost)
        return _BinaryClassifier(plane, fit_sigmoid(plane.margins(rows), is_positive))

    def fit_family(languages: list[str]) -> LanguageFamily:
        masks = [labels == language for language in languages]
        is_member = np.any(masks, axis=0)
        pairwise = {
            (a, b): fit_classifier(masks[a], masks[b])
            for a, b in combinations(range(len(languages)), 2)
        }
        return LanguageFamily(
            languages, fit_classifier(is_member, ~is_member), pairwise
        )

    return LanguageModel([fit_family(group) for group in groups])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``. Texts with no letters get ``und`` and 0.

    Predictions depend only on the full text, so duplicate rows get the same result. Null and empty texts count
    as having no letters. Existing columns with either name are overwritten; all others pass through. A task
    needs memory of about 10 times the size of the longest text.
    """
    prediction = map_texts(model.predict, "lang_pred string, score double")
    return with_derived_columns(
        docs,
        prediction,
        lambda value: {name: value[name] for name in ("lang_pred", "score")},
    )


def ngrams_of(texts: pa.Array) -> SparseRows:
    """Return square-root relative frequencies of hashed byte n-grams over lowercased, single-spaced words."""
    encoded = TextBytes.of(pc.utf8_lower(texts))
    letters = np.frombuffer(encoded.data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    keep_mask = (letters != _SPACE_BYTE) | (np.roll(letters, 1) != _SPACE_BYTE)
    row_ids = np.arange(len(texts), dtype=np.min_scalar_type(len(texts)))
    byte_row_ids, letters = (
        np.repeat(row_ids, np.diff(encoded.offsets))[keep_mask],
        letters[keep_mask],
    )

    def hash_ngrams(
        padded: slice, unpadded: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = byte_row_ids[padded]
        current = letters[padded].astype(np.uint32)
        ngram = current
        for lag in range(1, max(_NGRAM_BYTES)):
            lagged = np.full_like(current, _SPACE_BYTE)
            np.copyto(lagged[lag:], current[:-lag], where=rows[lag:] == rows[:-lag])
            ngram = ngram | lagged << np.uint32(8 * lag)
            if lag + 1 in _NGRAM_BYTES:
                yield rows[unpadded], ngram[unpadded] * _HASH_FACTOR

    batches = (
        hash_ngrams(*window)
        for window in iter_padded_windows(len(letters), max(_NGRAM_BYTES))
    )
    counts = count_features(batches, len(texts), _FEATURE_BITS)
    return counts._replace(values=np.sqrt(counts.values)).normalised()


def _group_by_family(
    languages: set[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    related = [sorted(languages.intersection(members)) for members in families.values()]
    singletons = [[language] for language in languages.difference(*families.values())]
    return sorted(group for group in [*related, *singletons] if group)
