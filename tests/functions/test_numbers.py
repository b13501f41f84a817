import math
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from martspark.functions import numbers


def test_parse_integer_accepts_only_ascii_integers_in_range(outcomes):
    expected = {
        " 2 ": 2,
        " +3\n": 3,
        "-0": 0,
        "1.0": None,
        "2147483648": None,
        "٣": None,
        "": None,
        None: None,
    }
    assert outcomes(numbers.parse_integer("x"), expected) == expected


def test_parse_number_accepts_only_finite_decimal_strings(outcomes):
    expected = {"1.0": 1.0, " .5e1 ": 5.0, "2.": 2.0} | dict.fromkeys(
        ["1,0", "NaN", "1e999", "1d", "0x1p1", ".", ""]
    )
    assert outcomes(numbers.parse_number("x"), expected) == expected


def test_doubles_are_rounded_by_their_decimal_representation(outcomes):
    expected = {
        2.675: Decimal("2.68"),
        -1.005: Decimal("-1.01"),
        0.004: 0,
        1e20: 10**20,
        math.inf: None,
        math.nan: None,
    }
    assert outcomes(numbers.round_to_two_decimals("x"), expected, "double") == expected


def test_bucketize_upper_bounds_are_exclusive(outcomes):
    expected = {
        -1.0: "short",
        1.0: "medium",
        4.99: "medium",
        5.0: "long",
        math.inf: "long",
        math.nan: None,
        None: None,
    }
    assert (
        outcomes(
            numbers.bucketize("x", [1, 5], ["short", "medium", "long"]),
            expected,
            "double",
        )
        == expected
    )


def test_bucketize_requires_ascending_boundaries(spark):
    with pytest.raises(ValueError, match="ascending"):
        numbers.bucketize("x", [5, 1], ["a", "b", "c"])


@pytest.mark.parametrize("scale", [0, 1, 2])
def test_rounded_ratio_matches_exact_arithmetic(frame, scale):
    rng = random.Random(scale)
    pairs = [
        (
            Decimal(rng.randint(-(10**6), 10**6)) / 100,
            rng.choice([-8, 2, 3, 8, 40, 200]),
        )
        for _ in range(300)
    ]
    # The first ratio is just under half a cent: rounding to six decimal places first would make it round up.
    pairs += [
        (Decimal("49999999.99"), 10**10),
        (Decimal("5.00"), 0),
        (Decimal("9" * 24), 7),
    ]
    result_df = frame(pairs, "a decimal(38,2), b bigint").select(
        numbers.rounded_ratio("a", "b", 28, scale)
    )
    with localcontext(prec=60):
        expected = [
            (a / b).quantize(Decimal(10) ** -scale, ROUND_HALF_UP) if b else None
            for a, b in pairs
        ]
    assert [ratio for (ratio,) in result_df.collect()] == expected
