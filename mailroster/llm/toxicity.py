"""Toxicity scoring using a support vector machine (SVM) with a subsequence kernel.

An insult is usually only a word or two, and a sentence-level kernel would dilute that signal. Each labelled
sentence or document is therefore treated as a bag of words: all words in a clean text are negative examples,
and the likely toxic words in a toxic text are positive examples. A text is scored by its most toxic words.

Word counting and example mining run in Spark. Only a bounded number of words is collected to the driver for fitting.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    nvl,
    xxhash64,
)

from mailroster.llm.batches import (
    clean_text,
    to_list_array,
    map_values,
    lengths_to_offsets,
    get_offsets,
    memoize_by_word,
)
from mailroster.llm.corpus import sample_per_label, sparse_join, text_or_empty
from mailroster.llm.subsequences import WordSvm, fit_word_svm
from mailroster.llm.svm import logistic
from mailroster.operators.joins import lookup
from mailroster.operators.ordering import top_n_per_key
from mailroster.session import materialize

_NOT_LETTERS = (string.punctuation + string.digits).encode()
_SPELLED_OUT_LETTERS = 3
_STEM_LENGTHS = (3, 12)
_HIGH_TOXICITY_LOG_ODDS = 2
_TOP_K_WORDS = 3
_LONGEST_WHOLE_WORD = 40
_WINDOW_LETTERS = 12
_WINDOW_STEP = 3
_MINING_ROUNDS = 3
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters and size limits for training.

    The SVM is trained on at most ``words_per_round`` positive words, and each of three rounds adds up to that many
    negative words. Words longer than ``longest_word`` are excluded. Scores are calibrated on at most
    ``calibration_texts`` texts per class.
    """

    landmarks: int = 640
    words_per_round: int = 1500
    longest_word: int = 40
    calibration_texts: int = 10_000
    cost: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and logistic calibration coefficients for a text's top margins, its length and an intercept."""

    machine: WordSvm
    calibration: np.ndarray


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, texts_per_class: int = 3000
) -> DataFrame:
    """Sample up to ``texts_per_class`` labelled ids per class, returning ``text``, ``toxic`` and sampling ``weight``.

    Labels with a null id or value are ignored. An id with multiple labels is toxic if any of them is toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("label")
        )
    )
    weights = valid_labels.groupBy("label").agg(
        greatest(F.count("*") / texts_per_class, lit(1.0)).alias("weight")
    )
    sampled = materialize(
        sample_per_label(valid_labels, "doc_id", texts_per_class).join(weights, "label")
    )
    return sparse_join(docs.select("doc_id", "text"), sampled, "doc_id").selectExpr(
        "text", "label AS toxic", "weight"
    )


def train_toxicity_model(
    labelled: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Train on sentences or documents with ``text``, ``toxic`` and an optional sampling ``weight``.

    Unlabelled rows are ignored and repeated texts are deduplicated. If either class has no words, the SVM
    cannot be fitted and every text scores approximately the fraction of toxic labels.
    """
    weight = col("weight") if "weight" in labelled.columns else lit(None)
    normalized = labelled.select(
        text_or_empty(),
        col("toxic").cast("boolean"),
        nvl(weight.try_cast("double"), lit(1)),
    )
    texts = (
        normalized.toDF("text", "toxic", "weight")
        .filter("toxic IS NOT NULL")
        .distinct()
    )
    texts = texts.withColumn("bag", xxhash64("text", "toxic"))
    bags = map_values(
        texts,
        clean_text(),
        lambda batch: [_tokenize(batch)],
        "words array<string>",
        texts.columns[1:],
    )
    bags = materialize(bags)

    bag_words = bags.select(
        "bag", "toxic", explode(array_distinct("words")).alias("word")
    )
    bag_words = bag_words.filter(length("word").between(1, config.longest_word))
    by_word = bag_words.groupBy("word")
    word_counts = materialize(
        by_word.agg(
            expr("count_if(toxic) AS toxic"), expr("count_if(NOT toxic) AS clean")
        )
    )
    svm = _fit_with_hard_negatives(
        _select_toxic_words(bag_words, word_counts, config.words_per_round),
        word_counts,
        config,
    )
    return ToxicityModel(svm, _calibrate(svm, bags, config.calibration_texts))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each full ``text``, returning ``score`` (0 to 1), ``predicted`` and ``worst_word``.

    ``predicted`` is 1 if the score is at least ``threshold``. ``worst_word`` is the most toxic word (the first
    on ties), or null if no word is toxic. Null and empty texts score the same as a single non-toxic word.

    Returns one row per input row, including duplicates and rows with a null id. Requires no shuffle.
    """
    extract_features = _make_feature_extractor(model.machine)

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        features, top_words = extract_features(_tokenize(texts))
        scores = logistic(features @ model.calibration)
        return [
            pa.array(scores),
            pa.array((scores >= threshold).astype(np.int32)),
            top_words,
        ]

    output_schema = "score double, predicted int, worst_word string"
    return map_values(
        docs, clean_text(), score_batch, output_schema, keep, _BYTES_PER_BATCH
    )


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split each text into lowercase words, stripping ASCII digits and punctuation.

    Spelled-out words such as 'f o o l' are also added in joined form. A blank text yields one empty word.
    """
    text_bytes = pc.utf8_lower(texts).view(pa.binary()).to_numpy(zero_copy_only=False)
    stripped = pa.array(
        [text.translate(None, _NOT_LETTERS).strip() for text in text_bytes], pa.string()
    )
    word_lists = pc.ascii_split_whitespace(stripped)
    words = word_lists.flatten()
    offsets = get_offsets(word_lists)
    letter_indices = np.flatnonzero(pc.utf8_length(words).to_numpy() == 1)
    is_run_boundary = (
        np.diff(
            letter_indices + offsets.searchsorted(letter_indices, "right"),
            prepend=-1,
            append=-1,
        )
        != 1
    )
    bounds = np.flatnonzero(is_run_boundary)
    runs = [
        letter_indices[bounds[i] : bounds[i + 1]]
        for i in np.flatnonzero(np.diff(bounds) >= _SPELLED_OUT_LETTERS)
    ]
    joined_words = pa.array(
        ["".join(words.take(run).to_pylist()) for run in runs], pa.string()
    )
    run_starts = np.array([run[0] for run in runs], np.int64)
    order = np.insert(
        np.arange(len(words)), run_starts, len(words) + np.arange(len(runs))
    )
    return to_list_array(
        pa.concat_arrays([words, joined_words]).take(order),
        offsets + run_starts.searchsorted(offsets),
    )


def _make_feature_extractor(
    machine: WordSvm,
) -> Callable[[pa.Array], tuple[np.ndarray, pa.Array]]:
    """Return a function that maps word lists to calibration features and each list's most toxic word."""
    get_margins = memoize_by_word(partial(_compute_margins, machine))

    def extract_features(bags: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words, offsets = bags.flatten(), get_offsets(bags)
        offsets -= offsets[0]
        # Clip because distance beyond the margin on either side adds no information.
        word_scores = np.clip(get_margins(words).to_numpy(), -1, 1) + 1
        candidate_indices = np.flatnonzero(word_scores)
        features = np.zeros((len(bags), _TOP_K_WORDS + 2))
        top_indices = offsets[:-1].copy()
        for row, (start, stop) in enumerate(
            pairwise(candidate_indices.searchsorted(offsets))
        ):
            if stop > start:
                indices = candidate_indices[start:stop]
                indices = indices[
                    np.argsort(-word_scores[indices], kind="stable")[:_TOP_K_WORDS]
                ]
                features[row, : len(indices)], top_indices[row] = (
                    word_scores[indices],
                    indices[0],
                )
        features[:, -2], features[:, -1] = np.log(np.diff(offsets)), 1
        return features, words.take(pa.array(top_indices, mask=features[:, 0] <= 1))

    return extract_features


def _compute_margins(machine: WordSvm, words: pa.Array) -> pa.Array:
    """Compute each word's SVM margin. Long words use the maximum over sliding windows to avoid diluting an insult."""
    is_long = pc.utf8_length(words).to_numpy() > _LONGEST_WHOLE_WORD
    long_words = words.filter(is_long).to_pylist()
    window_starts = [
        range(0, len(word) - _WINDOW_LETTERS + _WINDOW_STEP, _WINDOW_STEP)
        for word in long_words
    ]
    windows = [
        word[i : i + _WINDOW_LETTERS]
        for word, starts in zip(long_words, window_starts, strict=True)
        for i in starts
    ]
    margins = np.empty(len(words))
    margins[~is_long] = machine.margins(
        words.filter(~is_long).to_numpy(zero_copy_only=False)
    )
    if windows:
        margins[is_long] = np.maximum.reduceat(
            machine.margins(windows),
            lengths_to_offsets([*map(len, window_starts)])[:-1],
        )
    return pa.array(margins)


def _select_toxic_words(
    bag_words: DataFrame, word_counts: DataFrame, limit: int
) -> dict[str, int]:
    """Return positive examples with their text counts: each toxic text's top-scoring word and all highly toxic words.

    The score is a lower confidence bound on the log odds ratio of appearing in a toxic text. A word takes the
    maximum score of itself and its stems, so variants of an insult share evidence. A stem's toxic count excludes
    its most frequent word; otherwise a clean word would inherit the score of a single insult with the same prefix.
    """
    min_length, max_length = _STEM_LENGTHS
    stems_sql = f"array_distinct(transform(sequence({min_length}, {max_length}), n -> left(word, n)))"
    word_stems = word_counts.selectExpr(
        "*", f"explode(array_append({stems_sql}, word || ' ')) AS stem"
    )
    toxic_count = expr(
        "sum(toxic) - IF(endswith(stem, ' '), 0, max(toxic)) + 0.5D AS toxic"
    )
    stem_stats = (
        word_stems.groupBy("stem")
        .agg(toxic_count, expr("sum(clean) + 0.5D AS clean"))
        .filter("toxic > 1")
    )
    prior_odds = word_counts.selectExpr(
        "(nvl(sum(toxic), 0) + 1) / (nvl(sum(clean), 0) + 1)"
    ).first()[0]
    stem_stats = stem_stats.selectExpr(
        "stem",
        f"ln(toxic / clean / {prior_odds}D) - 2 * sqrt(1 / toxic + 1 / clean) AS suspicion",
    )
    scored_stems = lookup(word_stems.filter("toxic > 0"), stem_stats, "stem", "inner")
    word_scores = scored_stems.groupBy("word").agg(
        F.max("suspicion").alias("suspicion")
    )
    min_score = expr(
        f"least(max(suspicion) OVER (PARTITION BY bag), {_HIGH_TOXICITY_LOG_ODDS})"
    )
    candidates = lookup(
        bag_words.filter("toxic"), word_scores, "word", "inner"
    ).withColumn("needed", min_score)
    positive_counts = candidates.filter("suspicion >= needed").groupBy("word").count()
    return dict(positive_counts.orderBy(desc("count"), "word").take(limit))


def _fit_with_hard_negatives(
    positives: dict[str, int], word_counts: DataFrame, config: ToxicityTrainingConfig
) -> WordSvm:
    """Fit with the most frequent clean words as negatives, then refit adding the highest-margin clean words."""
    clean_words = word_counts.filter("clean > 0").select("word", "clean")
    negatives = dict(
        clean_words.orderBy(desc("clean"), "word").take(config.words_per_round)
    )
    if not positives or not negatives:
        return WordSvm(np.zeros(0, np.int64), np.zeros(0), -1.0)
    svm = _fit_word_classifier(positives, negatives, config)
    for _ in range(_MINING_ROUNDS - 1):
        hard_negatives = (
            _rank_by_margin(clean_words, svm)
            .select("word", "clean")
            .take(config.words_per_round)
        )
        negatives = dict(hard_negatives) | negatives
        svm = _fit_word_classifier(positives, negatives, config)
    return svm


def _rank_by_margin(words: DataFrame, machine: WordSvm) -> DataFrame:
    scored = map_values(
        words,
        col("word"),
        lambda batch: [_compute_margins(machine, batch)],
        "margin double",
        words.columns,
    )
    return scored.orderBy(desc("margin"), "word")


def _fit_word_classifier(
    positives: dict[str, int], negatives: dict[str, int], config: ToxicityTrainingConfig
) -> WordSvm:
    """Fit the word SVM, augmenting positives with single-letter insertions to mimic obfuscated spellings.

    Both classes must be ordered with the most informative words first.
    """
    augmented = [
        (variant, count / 4)
        for word, count in positives.items()
        for variant in _augment_with_insertions(word)
    ]
    words, counts = zip(*positives.items(), *augmented, *negatives.items(), strict=True)
    is_positive = np.arange(len(words)) < len(positives) + len(augmented)
    landmarks = list(
        dict.fromkeys([*list(positives)[: config.landmarks // 2], *negatives])
    )[: config.landmarks]
    return fit_word_svm(words, is_positive, config.cost * np.sqrt(counts), landmarks)


def _augment_with_insertions(word: str) -> list[str]:
    rng = random.Random(word)
    repeat_index = rng.randrange(len(word))
    insert_index = rng.randrange(len(word) + 1)
    letter = rng.choice(string.ascii_lowercase)
    return [
        word[: repeat_index + 1] + word[repeat_index:],
        word[:insert_index] + letter + word[insert_index:],
    ]


def _calibrate(machine: WordSvm, bags: DataFrame, texts_per_class: int) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method. A synthetic empty, clean text keeps it well defined."""
    extract_features = _make_feature_extractor(machine)

    def featurize_batch(words: pa.Array) -> list[pa.Array]:
        return [pa.array(list(extract_features(words)[0]))]

    featurized = map_values(
        bags,
        col("words"),
        featurize_batch,
        "features array<double>",
        ["bag", "toxic", "weight"],
    )
    sampled = top_n_per_key(
        featurized, ["toxic"], ["bag"], texts_per_class, "rank"
    ).select("features", "toxic", "weight")
    synthetic_row = ([0.0] * (_TOP_K_WORDS + 1) + [1.0], False, 1.0)
    features, labels, weights = map(
        np.array, zip(synthetic_row, *sorted(sampled.collect()), strict=True)
    )
    ridge = np.diag([0.1] * _TOP_K_WORDS + [1.0, 0.01])
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probs = logistic(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge @ coefficients
        step = np.linalg.solve(
            features.T * (weights * probs * (1 - probs)) @ features + ridge, gradient
        )
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients
