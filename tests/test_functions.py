"""Tests for column expressions against known values."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from locusmill.functions import identifiers, probability, text
from locusmill.runtime.sizing import create_literal_df
from tests.dense_study import cauchy, chi2_log10p


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_literal_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_chi2_log10p_is_accurate_from_zero_to_extreme_values(spark):
    values = [0.0, 1e-3, 3.841459, 50.0, 1500.0, 1e7]
    *actual, null_result = evaluate(
        spark, probability.chi2_log10p("x"), [*values, None], "double"
    )
    assert actual == pytest.approx([chi2_log10p(value) for value in values], rel=1e-10)
    assert null_result is None
    assert probability.chi2_critical_value(0.05) == pytest.approx(3.841459)


def test_normal_quantile(spark):
    values = [1e-15, 1e-7, 0.025, 0.4999, 0.5, 0.8, 1 - 1e-9]
    actual = evaluate(spark, probability.normal_quantile("x"), values, "double")
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(value) for value in values], rel=1e-11, abs=0
    )


def test_cauchy_combination(spark):
    log10p_arrays = [
        [2.0, math.log10(2)],
        [0.3] * 3,
        [14.0, 16.0],
        [900.0, 0.01],
        [1e-9, 8.0],
        [1e-9, 0.1],
        [0.0, 500.0],
    ]
    actual = evaluate(
        spark,
        probability.cauchy_combination("x"),
        [*log10p_arrays, [1e6, 1.0]],
        "array<double>",
    )
    assert actual == pytest.approx(
        [*map(cauchy, log10p_arrays), 1e6 - math.log10(2)], rel=1e-8, abs=0
    )
    assert 10 ** -actual[0] == pytest.approx(0.019980, abs=1e-6)


def test_parses_numbers_strictly(spark):
    values = ["0.", "-2e-5", "+.5", "nan", "inf", "1 ", "1\n", "1d", ".", "", None]
    numbers = evaluate(
        spark, text.parse_strict("x", text.NUMBER_PATTERN, "double"), values
    )
    assert numbers == [0, -2e-5, 0.5] + [None] * 8


def test_quoted_fields_round_trip_through_whitespace_delimited_line(spark):
    values = ["plain", "two words", "tab\there", '"', 'say "x"', '""', "", " "]
    line = F.concat(F.lit(" a\t"), text.quote_field("x"), F.lit("  z"))
    assert evaluate(spark, text.split_quoted_fields(line), values) == [
        ["a", value, "z"] for value in values
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (identifiers.strip_chr, {"chr1": "1", "chrchrX": "chrX", "2": "2", None: None}),
        (identifiers.add_chr, {"23": "chr23", None: None}),
        (
            identifiers.is_autosome,
            {"1": True, "22": True, "23": False, "01": False, "X": False},
        ),
        (
            identifiers.strip_version,
            {"T1.4": "T1", "T.1.22": "T.1", "T1.": "T1.", "T1.4_Y": "T1.4_Y"},
        ),
        (identifiers.primary_symbol, {"GA GB": "GA", "GA;": "GA;", " GA": ""}),
        (identifiers.file_stem, {"/v2.1/c1.v3.pvar": "c1", "c2": "c2"}),
        (identifiers.id_pos, {"P:chr1:0123:A:G": 123}),
        (
            identifiers.is_variant_id,
            {
                "P:1:5:A:G": True,
                "chr1-5-A-G": False,
                "P:1:5:A:": False,
                "P:1:5:A:G:x": False,
            },
        ),
    ],
)
def test_identifiers(spark, function, cases):
    assert evaluate(spark, function("x"), cases) == list(cases.values())
