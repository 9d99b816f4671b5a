"""Tests for the subsequence kernel and toxicity model. The sentences and insults are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from mailroster.llm import queries
from mailroster.llm.corpus import read_corpus
from mailroster.llm.subsequences import (
    DECAY,
    LONGEST,
    MOST_SKIPPED,
    SHORTEST,
    subsequence_kernel,
)
from mailroster.llm.toxicity import (
    ToxicityTrainingConfig,
    sample_labelled_texts,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, collect_sorted

# In the training data, "wretch" only occurs next to the more frequent "nitwit".
INSULTS = ["nitwit", "blockhead", "scoundrel", "nitwit wretch"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_sentence(seed, word=""):
    words = generate_text(seed, 12).split()
    words.insert(random.Random(seed).randrange(12), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_sentence(n, INSULTS[n % 4] if n < 120 else "")) for n in range(520)
    ]
    labels = [(n, int(n < 120)) for n in range(520)] + [
        (0, 1),
        (1, 0),
        (None, 1),
        (2, None),
        (9001, 0),
        (9005, 0),
    ]
    labelled_texts = sample_labelled_texts(
        documents(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, LABEL_SCHEMA, labels),
        texts_per_class=350,
    )
    return train_toxicity_model(
        labelled_texts, ToxicityTrainingConfig(landmarks=100, words_per_round=300)
    )


def test_kernel_sums_over_all_shared_subsequences():
    def extract_features(word):
        weights, sum_of_squares = Counter(), 0
        for length in range(SHORTEST, LONGEST + 1):
            for indices in combinations(range(len(word) + 2), length):
                if (
                    num_skipped := indices[-1] - indices[0] + 1 - length
                ) <= MOST_SKIPPED:
                    weights["".join(f" {word} "[index] for index in indices)] += (
                        DECAY**num_skipped
                    )
                    sum_of_squares += DECAY ** (2 * num_skipped)
        return Counter(
            {
                subsequence: weight / sum_of_squares**0.5
                for subsequence, weight in weights.items()
            }
        )

    words = ["nitwit", "nitxwit", "a", "", "banana", "tröte"]
    expected = [
        [
            sum(
                value * extract_features(b)[key]
                for key, value in extract_features(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    assert subsequence_kernel(words, words) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_flags_obfuscated_insults_but_not_unseen_clean_sentences(spark, model):
    obfuscated = ["NITWIT!", "n.i.t.w.i.t", "n i t w i t", "nit-wit"]
    obfuscated += [
        "nitxwit",
        "blockkhead",
        "bloc\N{ZERO WIDTH SPACE}khead",
        "sc0oundrels",
        "wretch",
    ]
    rows = [(-n, make_sentence(-n - 500, word)) for n, word in enumerate(obfuscated, 1)]
    rows += [
        (-20, generate_text(1, 5000) + " blockhead"),
        *((n, make_sentence(n)) for n in range(1000, 1200)),
        *EDGE_CASE_ROWS,
    ]
    predictions = score_toxicity(
        documents(spark, rows), model, keep=["doc_id", "score"]
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.predicted} == {
        *range(-len(obfuscated), 0),
        -20,
    }
    assert {row.worst_word for row in predictions if row.doc_id in (-1, -2, -3)} == {
        "nitwit"
    }


def test_handles_empty_input(spark):
    model = train_toxicity_model(
        sample_labelled_texts(documents(spark, []), create_df(spark, LABEL_SCHEMA, []))
    )
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert collect_sorted(
        score_toxicity(documents(spark, [(1, "nitwit")]), model).select("predicted")
    ) == [(0,)]


def test_job_meets_f1_threshold_on_held_out_split(spark, sample):
    held_out_df = (
        queries.toxicity_scores(spark, sample)
        .filter("held_out")
        .join(read_corpus(spark, sample, "labels"), "doc_id")
    )
    assert (
        held_out_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        >= 0.8
    )
