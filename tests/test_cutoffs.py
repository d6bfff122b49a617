"""Tests for the segment cutoff search, validated against a brute-force reference."""

from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from shelfscore import Settings
from shelfscore.operators.analysis import SEGMENT_TARGETS
from shelfscore.operators.cutoffs import review_cutoffs
from shelfscore.operators.segmentation import PENETRATION_WEIGHTED_RULES
from tests.support import make_df

SCHEMA = "time_period string, importance_score double, productivity_score double"


def reference_cutoffs(scores, current_cutoffs):
    importance, productivity = np.array(scores, float).T

    def assign_segments(cutoffs):
        return 2 * ~(importance > cutoffs[0]) + ~(productivity >= cutoffs[1])

    def compute_gaps(cutoffs):
        sizes = np.bincount(assign_segments(cutoffs), minlength=4)
        shares = (Fraction(100 * int(size), len(scores)) for size in sizes)
        return [
            abs(share - Fraction(target))
            for share, target in zip(shares, SEGMENT_TARGETS.values())
        ]

    def sort_key(cutoffs):
        gaps = compute_gaps(cutoffs)
        return (
            max(gaps),
            sum(gaps),
            abs(cutoffs[0] - current_cutoffs[0]) + abs(cutoffs[1] - current_cutoffs[1]),
            cutoffs,
        )

    best_cutoffs = min(product(range(101), repeat=2), key=sort_key)
    current_gap = max(compute_gaps(current_cutoffs))
    best_gap = max(compute_gaps(best_cutoffs))
    shares = 100 * np.bincount(assign_segments(best_cutoffs), minlength=4) / len(scores)
    moved_count = (
        assign_segments(best_cutoffs) != assign_segments(current_cutoffs)
    ).sum()
    return (
        len(scores),
        float(current_gap),
        current_gap > 5,
        *best_cutoffs,
        float(best_gap),
        best_gap <= 5,
        *shares,
        moved_count,
    )


@pytest.mark.parametrize("today", [(15, 40), (0, 100)])
def test_best_cutoffs_match_brute_force_search(spark, today):
    rng = np.random.default_rng(5)
    scores_by_month = {
        "spread": (100 * rng.random((300, 2)) ** 2).tolist(),
        "on the cut-offs": rng.choice([0.0, 15, 16, 39, 40, 100], (90, 2)).tolist(),
        "alone": [(15.0, 40.0)],
        "all equal": [(100.0, 0.0)] * 7,
        "unscored": [(None, 50.0), (50.0, None), (None, None), (101.0, -2.0)],
        "exactly five off": [(99.0, 100.0)] * 47
        + [(99.0, 0.0)] * 46
        + [(0.0, 100.0)] * 14,
    }
    scores_by_month["exactly five off"] += [(0.0, 0.0)] * 93
    rows = [
        (month, *pair) for month, scores in scores_by_month.items() for pair in scores
    ]
    settings = Settings(importance_cutoff=today[0], productivity_cutoff=today[1])
    actual = review_cutoffs(make_df(spark, SCHEMA, rows), settings).collect()
    expected = {
        month: pytest.approx(reference_cutoffs(scores, today))
        for month, scores in scores_by_month.items()
    }
    assert {row[0]: row[1:] for row in actual} == expected


def test_applying_proposed_cutoffs_yields_predicted_segments(spark):
    scores = 100 * np.random.default_rng(6).random((400, 2))
    suppliers_df = make_df(
        spark, SCHEMA, [("month", *pair) for pair in scores.tolist()]
    )
    proposal = review_cutoffs(suppliers_df, Settings()).first()
    updated_settings = Settings(
        importance_cutoff=proposal.importance_cutoff,
        productivity_cutoff=proposal.productivity_cutoff,
    )
    is_niche = f"{PENETRATION_WEIGHTED_RULES.segment_of('productivity_score', updated_settings)} = 'Niche'"
    assert suppliers_df.filter(is_niche).count() / 4 == proposal.niche_pct
    second_review = review_cutoffs(suppliers_df, updated_settings).first()
    assert (second_review.moved_count, second_review.current_gap) == (
        0,
        proposal.best_gap,
    ) and proposal.moved_count > 0
