import numpy as np

from tests.helpers import evaluate, to_decimal
from tillbook.functions.numbers import round_binary, round_scaled, to_money, to_units

NEAR_TIES = [step / 200 for step in range(-2000, 2001)] + [
    1e13 + 0.125,
    1e13 + 0.375,
    1e15 + 0.5,
    1.5e22,
    1e-9,
]


def test_round_scaled_matches_numpy_round(spark):
    assert (
        evaluate(spark, "double", NEAR_TIES, round_scaled)
        == np.round(NEAR_TIES, 2).tolist()
    )


def test_round_binary_matches_python_round(spark):
    assert evaluate(spark, "double", NEAR_TIES, round_binary) == [
        round(value, 2) for value in NEAR_TIES
    ]


def test_to_money_rounds_shortest_decimal_representation(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        0.004: 0,
        1e16: None,
        float("nan"): None,
        float("-inf"): None,
    }
    assert evaluate(spark, "double", cases, to_money) == [
        to_decimal(amount) for amount in cases.values()
    ]


def test_to_units_truncates_toward_zero(spark):
    cases = {
        2.9: 2,
        -2.9: -2,
        1e19: None,
        float("nan"): None,
        float("inf"): None,
        None: None,
    }
    assert evaluate(spark, "double", cases, to_units) == list(cases.values())
