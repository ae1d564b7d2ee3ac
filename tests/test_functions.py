"""Test column expressions against known examples and plain Python equivalents."""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from orderloom.functions import billing, money, text
from orderloom.functions.fields import parse_day_first, parse_field
from orderloom.functions.pricing import CURRENT_TARIFF, DiscountBand, Tariff
from orderloom.schemas import record
from tests.support import make_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def apply(spark, column_fn, values, data_type=DoubleType()):
    df = make_df(spark, record(x=data_type), [{"x": value} for value in values])
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


@pytest.mark.parametrize(
    ("price", "band", "rate", "bill"),
    [
        (-100.0, "under_20", 0.0, -118.0),
        (19.99, "under_20", 0.0, 23.0),
        (19.996, "under_20", 0.0, 23.0),
        (20.0, "20_to_200", 0.07, 22.0),
        (200.0, "20_to_200", 0.07, 221.0),
        (200.01, "200_to_600", 0.05, 225.0),
        (599.99, "200_to_600", 0.05, 675.0),
        (600.0, "from_600", 0.07, 663.0),
        (None, "unpriced", 0.07, None),
    ],
)
def test_pricing_rules_at_band_boundaries(spark, price, band, rate, bill):
    rules = (CURRENT_TARIFF.band_name, CURRENT_TARIFF.promo_rate, CURRENT_TARIFF.bill)
    assert [apply(spark, rule, [price])[0] for rule in rules] == [band, rate, bill]


def test_tariff_parses_from_string(spark):
    assert apply(spark, Tariff.parse("rising:0.2").bill, [100.0, 1000.0]) == [
        115.0,
        1130.0,
    ]
    with pytest.raises(ValueError, match="scheme"):
        Tariff.parse("unknown:0.2")


@pytest.mark.parametrize("limits", [[], [10], [None, None], [20, 10, None]])
def test_bands_must_cover_all_prices_in_order(limits):
    with pytest.raises(ValueError, match="ascending"):
        Tariff(bands=tuple(DiscountBand("band", 0.1, limit) for limit in limits))


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False)
        | st.integers(-99, 99).map(lambda n: n / 2)
    )
)
def test_integer_rounding_is_exact(spark, values):
    values = [*values, 2.5, -2.5, 0.49999999999999994, -0.5, 2.0**52 - 0.5]
    half = Fraction(1, 2)
    expected_half_away = [
        math.copysign(math.floor(abs(Fraction(value)) + half), value)
        for value in values
    ]
    expected_half_ceiling = [math.floor(Fraction(value) + half) for value in values]
    assert apply(spark, money.round_half_away, values) == expected_half_away
    assert apply(spark, money.round_half_ceiling, values) == expected_half_ceiling


def test_rounding_never_returns_negative_zero(spark):
    for round_fn in (
        money.round_half_away,
        money.round_half_ceiling,
        money.round_to_cents,
    ):
        assert repr(apply(spark, round_fn, [-0.001])) == "[0.0]"


def test_round_to_cents_uses_decimal_representation(spark):
    assert apply(spark, money.round_to_cents, [1.005, -1.005, 2.675, None]) == [
        1.01,
        -1.01,
        2.68,
        None,
    ]


@few_examples
@given(st.lists(st.decimals(-(10**6), 10**6, places=3), min_size=1), st.integers(1, 7))
def test_totals_are_exact_regardless_of_partitioning(spark, amounts, num_partitions):
    half_cent_tie_amounts = [
        *amounts,
        Decimal("0.005") - sum(amounts) % Decimal("0.01"),
    ]
    df = make_df(
        spark,
        record(x=DoubleType()),
        [{"x": float(amount)} for amount in half_cent_tie_amounts],
    )
    total = (
        df.repartition(num_partitions)
        .agg(money.rounded_total(money.sum_ticks(F.col("x"))))
        .first()[0]
    )
    assert total == float(
        sum(half_cent_tie_amounts).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def test_tick_round_trip_preserves_high_precision_and_large_amounts(spark):
    amounts = [1e-9, 0.123456789, 1e40]
    assert apply(
        spark, lambda x: money.from_ticks(money.to_ticks(x)), amounts
    ) == pytest.approx(amounts, rel=1e-15)


def test_tax_rate_is_multiplier_not_percentage(spark):
    assert apply(spark, lambda amount: billing.taxes(amount, 17.5), [10.0]) == [175.0]
    assert apply(spark, billing.taxes, [100.0, -100.0, None]) == [18.0, -17.0, None]


def test_tokenization_drops_only_trailing_empty_tokens(spark):
    lines = [" a  b  ", "", "  ", "a\tb\xa0c"]
    assert apply(spark, text.tokens, lines, StringType()) == [
        ["", "a", "", "b"],
        [""],
        [],
        ["a\tb\xa0c"],
    ]


@few_examples
@given(st.lists(st.text(" a\t\xa0é📦"), min_size=10))
def test_count_tokens_matches_token_array_length(spark, lines):
    tokenized_lines = apply(spark, text.tokens, lines, StringType())
    assert apply(spark, text.count_tokens, lines, StringType()) == [
        len(tokens) for tokens in tokenized_lines
    ]


@pytest.mark.parametrize("start", [0, 3, 99])
def test_suffix_counts_code_points(spark, start):
    names = ["good morning", "📦📦📦📦", "Zoë V", ""]
    assert apply(spark, lambda x: text.suffix(x, start), names, StringType()) == [
        name[start:] for name in names
    ]


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            IntegerType(),
            {"7": 7, "+7": 7, "-007": -7, "99": 99},
            ["", "-", "1.0", "12x", " 7", "7 ", "٣"],
        ),
        (IntegerType(), {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            LongType(),
            {"3000000000": 3_000_000_000},
            ["9223372036854775808", "1e3", "7L"],
        ),
        (
            DoubleType(),
            {"12.50": 12.5, "-3": -3.0, ".5": 0.5, "7.": 7.0},
            ["", ".", "NaN", "Infinity", "12d", "$1"],
        ),
        (DateType(), {"2024-02-29": date(2024, 2, 29)}, ["2023-02-29", "0000-01-01"]),
        (
            DateType(),
            {"2023-01-05": date(2023, 1, 5)},
            ["2023", "2023-1-5", "2023-01-05T"],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, kind, good, bad):
    parsed = apply(
        spark, lambda field: parse_field(field, kind), [*good, *bad], StringType()
    )
    assert parsed == [*good.values(), *[None] * len(bad)]


def test_parse_field_rejects_unsupported_types(spark):
    with pytest.raises(ValueError, match="boolean"):
        parse_field(F.col("x"), BooleanType())


def test_parse_day_first_requires_valid_zero_padded_dates(spark):
    date_strings = [
        "29/02/2024",
        "29/02/2023",
        "12/31/2023",
        "1/2/2024",
        "2024-02-01",
        "01-02-2024",
        "",
        None,
    ]
    assert apply(spark, parse_day_first, date_strings, StringType()) == [
        date(2024, 2, 29),
        *[None] * 7,
    ]
