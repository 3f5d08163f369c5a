"""Test text statistics against a Python reference, and the robust estimator on injected outliers."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pytest

from lapsewise.llm import chi_squared
from lapsewise.llm.mcd import RobustEstimator
from lapsewise.llm.quality import STATISTIC_COLUMNS, with_statistics, with_verdicts
from lapsewise.session import create_small_dataframe
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_nested_row_counts,
)


def compute_expected_text_stats(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(unicodedata.category(character)[0] in "LM" for character in text),
    )


def test_statistics_match_python_reference(spark):
    texts = ["a " * 8, "a " * 9, "x\n\n \nx\nx \nx\r\nx", "<b>#1</b> 100% * $5 & |"]
    texts += [
        f"{generate_text(2, 8)} gap {generate_text(2, 11)}",
        *(generate_text(n, 10 * n, 2) for n in range(12)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = collect_nested_row_counts(
        with_statistics(make_documents_df(spark, rows)), "doc_id", *STATISTIC_COLUMNS
    )
    assert actual == Counter(
        (row[0], *compute_expected_text_stats(row[1])) for row in rows
    )


@pytest.mark.parametrize(
    ("freedom", "value"), [(1, 3.841459), (2, 5.991465), (15, 24.99579)]
)
def test_chi_squared_matches_published_critical_values(freedom, value):
    assert chi_squared.survival_function(value, freedom) == pytest.approx(
        0.05, rel=1e-5
    )
    assert chi_squared.critical_value(0.05, freedom) == pytest.approx(value)


def squared_mahalanobis_distances(points, centre, covariance):
    return np.einsum(
        "ni,ij,nj->n", points - centre, np.linalg.inv(covariance), points - centre
    )


def fit_reference_mcd(points, support_fraction, rng):
    """Return the reweighted MCD estimate from the best random start, using full-sort C-steps."""

    def compute_moments(subset, fraction):
        cutoff = chi_squared.critical_value(1 - fraction, 3)
        consistency_factor = fraction / (1 - chi_squared.survival_function(cutoff, 5))
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + np.eye(3)

    trials = []
    for _ in range(20):
        estimate = compute_moments(rng.choice(points, 4), support_fraction)
        for _ in range(30):
            nearest = np.argsort(squared_mahalanobis_distances(points, *estimate))[
                : int(support_fraction * len(points))
            ]
            estimate = compute_moments(points[nearest], support_fraction)
        trials.append(estimate)
    best = min(trials, key=lambda estimate: np.linalg.det(estimate[1]))
    inlier_mask = squared_mahalanobis_distances(
        points, *best
    ) <= chi_squared.critical_value(0.025, 3)
    return compute_moments(points[inlier_mask], 0.975)


def test_estimate_matches_reference_mcd_and_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100, 90, 0], [90, 100, 20], [0, 20, 400]])
    inliers = rng.multivariate_normal([5, -5, 50], covariance, 4000)
    # These points are in range on each axis but violate the correlation between the first two.
    outliers = rng.multivariate_normal([25, -25, 50], np.eye(3) * 16, 1000)
    points = np.round(np.vstack([inliers, outliers]) * 8) / 8
    rows = [(1, *point) for point in points.tolist()]
    rows += [(2, 7.0, 7.0, 7.0)] * 30 + [(3, 0.0, 0.0, 0.0)]
    points_df = create_small_dataframe(
        spark, rows, "stratum long, x0 double, x1 double, x2 double"
    )
    estimates = {
        row.stratum: row
        for row in RobustEstimator(3, 0.75, 30).fit(points_df).collect()
    }

    def get_precision_matrix(row):
        return np.array(
            [[row[f"p{min(i, j)}_{max(i, j)}"] for j in range(3)] for i in range(3)]
        )

    assert sorted(estimates) == [1, 2]
    assert get_precision_matrix(estimates[2]) == pytest.approx(np.eye(3))
    centre = np.array([estimates[1][f"m{axis}"] for axis in range(3)])
    fitted_covariance = np.linalg.inv(get_precision_matrix(estimates[1]))
    expected_centre, expected_covariance = fit_reference_mcd(points, 0.75, rng)
    assert centre == pytest.approx(expected_centre, abs=0.05)
    assert fitted_covariance == pytest.approx(expected_covariance, rel=0.005, abs=0.5)
    assert centre == pytest.approx(inliers.mean(axis=0), abs=0.5)
    outlier_threshold = chi_squared.critical_value(0.001, 3)
    assert (
        squared_mahalanobis_distances(inliers, centre, fitted_covariance)
        > outlier_threshold
    ).sum() <= 8
    assert (
        squared_mahalanobis_distances(outliers, centre, fitted_covariance)
        > outlier_threshold
    ).all()


def test_outlier_detection_is_stratified_by_language_and_source(spark):
    rng = random.Random(1)

    def make_text(seed, separator=" "):
        return generate_text(seed, rng.randrange(60, 600)).replace(" ", separator)

    inliers = [(n, make_text(n), "en", "web") for n in range(80)]
    inliers += [(100 + n, make_text(n, " | "), "en", "tables") for n in range(60)]
    inliers += [(200 + n, make_text(n), None, f"small {n % 9}") for n in range(60)]
    inliers += [
        (300, make_text(1, "### "), "lonely", "web"),
        (301, f"{make_text(2)} 5% off", "en", "web"),
    ]
    outliers = [
        (400, make_text(3, " | "), "en", "web"),
        (401, make_text(4, "$$$ "), None, None),
    ]
    outliers += [
        (402, make_text(5), "en", "tables"),
        *[(403, make_text(6, "x" * 20 + " "), "en", "web")] * 2,
    ]
    failing = [
        (500, generate_text(7, 19)),
        (501, f"{generate_text(8, 8)} " * 2 + generate_text(9, 37)),
        (502, None),
    ]
    passing = [
        (600, generate_text(7, 20)),
        (601, f"{generate_text(8, 9)} " * 2 + generate_text(9, 42)),
    ]
    docs = make_documents_df(spark, inliers + outliers + failing + passing)
    quality_results = with_verdicts(with_statistics(docs)).collect()

    assert sorted(row.doc_id for row in quality_results if row.base_failed) == [
        500,
        501,
        502,
    ]
    rejected_ids = sorted(row.doc_id for row in quality_results if not row.kept)
    assert rejected_ids == [row[0] for row in outliers + failing]
    assert {row.doc_id for row in quality_results if row.distance is None} == {
        300,
        500,
        501,
        502,
    }
