import numpy as np
import pytest

from shelfscore.operators import quantiles
from tests.support import make_df

RNG = np.random.default_rng(3)
GROUPS = {
    "spread": [*RNG.normal(0, 1e6, 300), 0.0, -0.0, 1e-20, -1e-20, 1e15],
    "one band": list(1 + RNG.random(101) * 1e-7),
    "ties": list(RNG.integers(0, 4, 200).astype(float)),
    "constant": [0.1] * 7,
    "four": [1.0, 2.0, 3.0, 4.0],
    None: [5.0],
}
PERCENTILES = [0, 15, 25, 50, 95, 100]


@pytest.fixture(params=["in one task", "in bands"])
def values(request, spark, monkeypatch):
    if request.param == "in bands":
        monkeypatch.setattr(quantiles, "SMALL_GROUP", 10)
    rows = [(name, value) for name, group in GROUPS.items() for value in (*group, None)]
    return make_df(spark, "name string, value double", [*rows, ("no values", None)])


@pytest.mark.parametrize(
    ("interpolated", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_percentiles_are_exact(values, interpolated, method):
    df = values.selectExpr("name", "value AS x", "-value AS y")
    result = quantiles.compute_percentiles(
        df, ["name"], ["x", "y"], PERCENTILES, interpolated
    ).collect()
    assert {row.name for row in result} == set(GROUPS)
    for name, *actual in result:
        group = np.array(GROUPS[name])
        expected = np.percentile(
            [group, -group], PERCENTILES, axis=1, method=method
        ).T.ravel()
        assert actual == pytest.approx(expected, rel=1e-12)


def test_rank_distinct_values_counts_tied_lower_and_total_rows(values):
    result = quantiles.rank_distinct_values(values, ["name"]).collect()
    assert {
        (row.name, row.value): (row.ties, row.below, row.total) for row in result
    } == {
        (name, value): (
            group.count(value),
            sum(other < value for other in group),
            len(group),
        )
        for name, group in GROUPS.items()
        for value in group
    }
