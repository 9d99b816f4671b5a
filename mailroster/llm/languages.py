"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed character n-grams, so the SVM for two related languages
learns only the features that distinguish them. Each SVM is trained in its own task, and prediction
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from mailroster.llm.batches import clean_text, map_values
from mailroster.llm.corpus import sample_per_label
from mailroster.llm.svm import balanced_costs, fit_svm, logistic
from mailroster.operators.ordering import top_n_per_key
from mailroster.session import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. Any unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_LETTER = r"\p{L}"
_FEATURE_BITS = 13
# One odd multiplier per n-gram length.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_TEXTS_PER_BATCH = 256
# Gives a score of 0.98 to a text on an SVM's margin boundary.
_SCORE_SLOPE = 4.0
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of classes in ``names``, in ``combinations`` order. A positive margin favours the first class."""

    names: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class and its confidence for each row.

        The class with the most votes is chosen, with ties broken by confidence. A class's confidence is
        derived from its minimum pairwise margin.
        """
        votes = np.zeros((len(self.names), len(features)))
        min_margins = np.full(votes.shape, np.inf)
        margins = self.weights @ features.T + self.biases[:, None]
        for pair, margin in zip(
            combinations(range(len(self.names)), 2), margins, strict=True
        ):
            for class_index, class_margin in zip(pair, (margin, -margin), strict=True):
                votes[class_index] += class_margin > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margin
                )
        confidence = logistic(_SCORE_SLOPE * min_margins)
        predicted = (2 * votes + confidence).argmax(axis=0)
        return (
            np.array(self.names, object)[predicted],
            confidence[predicted, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    between: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_class: int = 1000,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Uses at most ``texts_per_class`` full texts per language and per family. Rows with a null language or
    no letters are ignored, and texts are deduplicated.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("label"), clean_text().alias("text")
    )
    valid_rows = labelled.filter(isnotnull("label") & col("text").rlike(_LETTER))
    sample = materialize(sample_per_label(valid_rows, "text", texts_per_class))
    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    langs_by_family: dict[str, list[str]] = {}
    for lang in sorted(
        row.label for row in sample.select("label").distinct().collect()
    ):
        langs_by_family.setdefault(family_by_lang.get(lang, f"only {lang}"), []).append(
            lang
        )

    class_groups = [
        langs_by_family,
        *({lang: [lang] for lang in langs} for langs in langs_by_family.values()),
    ]
    class_pairs = [
        pair for classes in class_groups for pair in combinations(classes.values(), 2)
    ]
    svms = iter(_train_pairwise_svms(sample, class_pairs, texts_per_class, cost))

    def build_classifier(class_names: list[str]) -> OneVsOneClassifier:
        params = np.array(
            [next(svms) for _ in combinations(class_names, 2)], np.float32
        ).reshape(-1, 2**_FEATURE_BITS + 1)
        return OneVsOneClassifier(class_names, params[:, :-1].copy(), params[:, -1])

    family_classifier, *lang_classifiers = (
        build_classifier(list(classes)) for classes in class_groups
    )
    return LanguageModel(
        family_classifier, dict(zip(langs_by_family, lang_classifiers, strict=True))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict ``lang_pred``, a ``score`` from 0 to 1 and ``family``, using only each row's full ``text``.

    Returns one row per input row, including duplicates and rows with a null id. Texts that are null or have
    no letters get ``und``, a score of 0 and a null family, as do all texts if the model had no training data.
    Ties on both votes and confidence resolve to the language that sorts first.
    """

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        families = np.full(len(texts), None, object)
        valid_indices = (
            np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
            if model.within
            else []
        )
        for start in range(0, len(valid_indices), _TEXTS_PER_BATCH):
            indices = valid_indices[start : start + _TEXTS_PER_BATCH]
            features = _extract_ngram_features(texts.take(indices))
            families[indices], scores[indices] = model.between.decide(features)
            for family in set(families[indices]):
                in_family = families[indices] == family
                langs[indices[in_family]], confidence = model.within[family].decide(
                    features[in_family]
                )
                scores[indices[in_family]] *= confidence
        return [
            pa.array(langs, pa.string()),
            pa.array(scores),
            pa.array(families, pa.string()),
        ]

    return map_values(
        docs,
        clean_text(),
        predict_batch,
        "lang_pred string, score double, family string",
        keep,
    )


def _train_pairwise_svms(
    sample: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    texts_per_class: int,
    cost: float,
) -> list[np.ndarray]:
    """Train one SVM per pair of language sets, returning each as its weights followed by its bias."""
    if not class_pairs:
        return []
    pair_labels = [
        {"duel": pair_id, "first": class_index == 0, "label": lang}
        for pair_id, pair in enumerate(class_pairs)
        for class_index, langs in enumerate(pair)
        for lang in langs
    ]
    candidates = sample.join(
        sample.sparkSession.createDataFrame(pa.Table.from_pylist(pair_labels)), "label"
    )
    training_rows = top_n_per_key(
        candidates, ["duel", "first"], ["rank", "label"], texts_per_class, "turn"
    )

    def train_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("first", "ascending"), ("turn", "ascending")])
        is_positive = rows["first"].to_numpy()
        weights, bias = fit_svm(
            _extract_ngram_features(rows["text"]),
            is_positive,
            balanced_costs(is_positive, cost),
        )
        return pa.table(
            {
                "duel": rows["duel"][:1],
                "machine": [np.append(weights, bias).astype(np.float32).tobytes()],
            }
        )

    trained = (
        training_rows.groupBy("duel")
        .applyInArrow(train_pair, "duel bigint, machine binary")
        .collect()
    )
    return [np.frombuffer(row.machine, np.float32) for row in sorted(trained)]


def _extract_ngram_features(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return square roots of hashed n-gram relative frequencies, giving unit vectors regardless of text length."""
    features = np.zeros((len(texts), 2**_FEATURE_BITS), np.float32)
    for counts, text in zip(features, pc.utf8_lower(texts), strict=True):
        letters = text.as_buffer().to_pybytes().translate(_LETTERS_ONLY).decode()
        code_points = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset, multiplier in enumerate(_HASH_MULTIPLIERS):
            hashes = (hashes[:-1] + (code_points[offset:] ^ ord(" "))) * np.uint32(
                multiplier
            )
            counts += np.bincount(hashes >> (32 - _FEATURE_BITS), minlength=len(counts))
    # Space-only n-grams hash to 0 and carry no information about the language.
    features[:, 0] = 0
    features /= np.maximum(1, features.sum(axis=1, keepdims=True))
    return np.sqrt(features, out=features)
