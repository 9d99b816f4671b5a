"""Tests for quality metrics against plain Python and robust estimates against NumPy. Low-quality text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from mailroster.llm.quality import COUNT_COLUMNS, evaluate_quality
from mailroster.llm.robust import chi_square_quantile, fit_mcd
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, sort_rows


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\t", "\n", "🫠|", "\xa0", "\r\n", "\v", "<"]
    noise_rows = [
        (n, "".join(rng.choices(fragments, k=n % 90)), "xx", "noise")
        for n in range(1000, 1200)
    ]
    clean_rows = [
        (n, generate_text(n, rng.randrange(30, 400)), "en", "src1") for n in range(100)
    ]
    low_quality_rows = [
        (n, generate_text(n, 80).replace(" ", " | "), "en", "src1")
        for n in range(100, 120)
    ]
    tabular_rows = [
        (n, generate_text(n, 80).replace(" ", " | "), "de", "tables")
        for n in range(200, 260)
    ]
    rare_source_rows = [
        (300, generate_text(300, 80), "en", "rare"),
        (301, generate_text(301, 80).upper(), "en", "rare"),
    ]
    low_quality_rows.append(
        (
            120,
            "".join(f"{word} " * 7 for word in generate_text(120, 7).split()),
            "en",
            "src1",
        )
    )
    return [
        *noise_rows,
        *clean_rows,
        *low_quality_rows,
        *tabular_rows,
        *rare_source_rows,
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def verdicts(spark, rows):
    return evaluate_quality(
        documents(spark, rows), keep=["doc_id", "x", "kept"]
    ).collect()


def test_metrics_match_python_reference(rows, verdicts):
    actual = sort_rows(
        tuple(row[name] for name in ("doc_id", *COUNT_COLUMNS, "base_failed"))
        for row in verdicts
    )
    assert actual == sort_rows(
        (row[0], *compute_expected_metrics(row[1] or "")) for row in rows
    )
    assert all(
        row.kept is False and row.distance is None
        for row in verdicts
        if row.base_failed
    )
    assert all(row.x == "extra" and row.kept is not None for row in verdicts)


def test_detects_outliers_per_source_with_language_fallback(verdicts):
    rejected_ids = {
        row.doc_id for row in verdicts if row.doc_id in range(1000) and not row.kept
    }
    assert rejected_ids == {*range(100, 121), 301}


def test_per_group_mcd_estimates_are_robust_to_twenty_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.6, 0], [1.6, 1, 0], [0, 0, 2]])
    outliers = rng.normal([-4, 4, 0], 0.3, (1000, 3))
    points = np.vstack([rng.multivariate_normal([0, 0, 0], covariance, 4000), outliers])
    rows = [(0, point) for point in points[:4000]] + [
        (1, point + 50) for point in points
    ]
    clean_fit, contaminated_fit = (
        fit_mcd(create_df(spark, "group int, x array<double>", rows), [0.1] * 3, 0.75)
        .orderBy("group")
        .collect()
    )
    assert np.linalg.inv(np.reshape(clean_fit.precision, (3, 3))) == pytest.approx(
        covariance, abs=0.3
    )
    assert clean_fit.log_determinant == pytest.approx(
        -np.linalg.slogdet(np.reshape(clean_fit.precision, (3, 3)))[1]
    )
    assert (clean_fit.centre, contaminated_fit.centre) == (
        pytest.approx([0] * 3, abs=0.15),
        pytest.approx([50] * 3, abs=0.15),
    )


def test_chi_square_quantiles():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 6)] == pytest.approx(
        [5.0239, 14.4494], abs=1e-4
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
