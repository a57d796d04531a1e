"""Test column functions against hand-picked cases and Python's own behaviour."""

import ast
import math
import re
import warnings

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, regexp_extract_all

from loanlens.functions import formats, values
from loanlens.functions.customer_ids import (
    decode_cp866,
    is_bytes_literal,
    literal_bytes,
)
from loanlens.functions.loans import approval_class, risk_class
from loanlens.functions.names import normal_header, normal_name
from loanlens.functions.patterns import is_valid_pattern, to_java_regex
from loanlens.operators.frames import create_local_df
from loanlens.plans.cleaning.tables import decode_customer_ids
from tests.support import evaluate

# Fragments of synthetic customer IDs, chosen to produce adjacent escape sequences.
_LITERAL_FRAGMENTS = [
    *"Az09-_ x478",
    *r"\\ \' \n \q \x41 \xa3 \x2D \7 \60 \101 \501 \777".split(),
]
_BYTES_LITERALS = st.lists(st.sampled_from(_LITERAL_FRAGMENTS), max_size=8).map(
    lambda p: f"b'{''.join(p)}'"
)


def _batches_of(elements):
    return st.lists(elements, min_size=40, max_size=80)


def _apply(spark, column_fn, inputs, data_type="string"):
    return evaluate(spark, column_fn(col("value")), inputs, data_type)


def _assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, _apply(spark, column_fn, cases, data_type))) == cases


def _parse_bytes_literal(literal: str) -> bytes:
    with warnings.catch_warnings(action="ignore"):
        return ast.literal_eval(literal)


@given(_batches_of(st.one_of(st.binary(max_size=20).map(repr), _BYTES_LITERALS)))
def test_bytes_literal_decoding_matches_python(spark, literals):
    expected_bytes = [_parse_bytes_literal(literal) for literal in literals]
    assert all(_apply(spark, is_bytes_literal, literals))
    assert _apply(spark, literal_bytes, literals) == expected_bytes
    decoded_df = decode_customer_ids(
        create_local_df(spark, zip(literals), "customer_id string")
    )
    expected_ids = [
        re.sub(rb"[^A-Za-z0-9]", b"", data).decode() or None for data in expected_bytes
    ]
    assert [row.customer_id for row in decoded_df.collect()] == expected_ids


def test_rejects_malformed_bytes_literals(spark):
    texts = [
        "",
        "b",
        "b'",
        "b'''",
        r"b'a\'",
        r"b'\xg1'",
        "b'a\nb'",
        "b'a\\\nb'",
        "b'\0'",
        "b'é'",
    ]
    texts += ["b'a' ", "b'a'\n", "'a'", "rb'a'", "b'a\"", "b'a' b'b'"]
    assert not any(_apply(spark, is_bytes_literal, texts))


def test_long_bytes_literal_does_not_overflow_stack(spark):
    data = bytes(range(256)) * 400
    assert _apply(spark, is_bytes_literal, [repr(data), repr(data)[:-1]]) == [
        True,
        False,
    ]
    assert _apply(spark, literal_bytes, [repr(data)]) == [data]


def test_decode_cp866_handles_all_byte_values(spark):
    data = bytes(range(256))
    assert _apply(spark, decode_cp866, [data], "binary") == [data.decode("cp866")]


def test_to_number_parses_only_numeric_strings(spark):
    valid_cases = {
        "0.13": 0.13,
        ".5": 0.5,
        "7.": 7.0,
        "\t1E3\n": 1000.0,
        " -iNf ": -math.inf,
    }
    invalid_inputs = [
        "12%",
        "1,000",
        "$5",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        ".",
        "1e",
        "",
        "٣",
        "\xa01",
        None,
    ]
    _assert_maps(
        spark,
        values.to_number,
        valid_cases | {"1e999": math.inf} | dict.fromkeys(invalid_inputs),
    )


def test_to_integer_parses_only_64_bit_integers(spark):
    cases = {
        " +7 ": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "7.0": None,
        "1e3": None,
    }
    _assert_maps(spark, values.to_integer, cases)


def test_boolean_parsing_does_not_trim_whitespace(spark):
    _assert_maps(
        spark, values.to_truth, {"TRUE": 1, "fAlse": 0, " true": None, "y": None}
    )


def test_first_digits_ignore_signs_and_decimals(spark):
    _assert_maps(
        spark, values.first_digits, {" 36 months": 36.0, "-1.5y": 1.0, "none": None}
    )


@given(
    _batches_of(
        st.one_of(
            st.floats(-1e12, 1e12), st.integers(-9999, 9999).map(lambda n: n / 1000)
        )
    )
)
def test_number_formatting_matches_python(spark, numbers):
    numbers = [
        *numbers,
        1234.125,
        2.675,
        0.125,
        0.375,
        0.005,
        0.5,
        -0.001,
        math.inf,
        math.nan,
    ]
    for column_fn, python_formatter in (
        (formats.format_amount, "{:,.2f}".format),
        (formats.format_currency, "${:,.2f}".format),
        (formats.format_whole_amount, "{:,.0f}".format),
        (formats.format_percent, lambda number: f"{number * 100:.2f}%"),
        (
            lambda fraction: formats.format_percent(fraction, 0),
            lambda number: f"{number * 100:.0f}%",
        ),
    ):
        expected = [*map(python_formatter, numbers), "Unknown"]
        assert _apply(spark, column_fn, [*numbers, None], "double") == expected


def test_large_amounts_are_rounded_from_their_exact_value(spark):
    numbers = [
        70368744177763.59,
        -70368744177763.59,
        1e12 + 0.125,
        2.0**51 + 0.5,
        2.0**62,
    ]
    for column_fn, python_formatter in (
        (formats.format_amount, "{:,.2f}".format),
        (formats.format_whole_amount, "{:,.0f}".format),
    ):
        assert _apply(spark, column_fn, numbers, "double") == [
            *map(python_formatter, numbers)
        ]


def test_loan_terms_are_zero_padded_to_two_digits(spark):
    cases = {
        6.0: "06",
        9.5: "10",
        42.5: "42",
        120.0: "120",
        1200.0: "1200",
        None: "Unknown",
    }
    _assert_maps(spark, formats.format_two_digits, cases, "double")


def test_status_classification_requires_exact_match(spark):
    statuses = ["Current", "Charged Off", "Late (16-30 days)", "current", None]
    expected_classes = ["Approved", "Defaulted", "Late", "Other", "Other"]
    assert _apply(spark, approval_class, statuses) == expected_classes
    assert _apply(spark, risk_class, statuses) == ["Low", "High", "High", None, None]


def test_header_normalisation_matches_in_python_and_spark(spark):
    cases = {
        " Emp  Title ": "emp__title",
        "\xa0ÉTAT　\n": "état",
        "a\tb": "a\tb",
        "": "",
    }
    assert {header: normal_name(header) for header in cases} == cases
    _assert_maps(spark, normal_header, cases)


@pytest.mark.parametrize(
    "pattern",
    [
        *(
            r"^[A-Za-z0-9_\s]*$",
            r"\S\s\S",
            r"^[^\s]+$",
            r"^\d+$",
            r"^\w+\Z",
            r"[\W\d]",
            "^a.b$",
        ),
        *(
            r"\\s",
            "[]a]",
            "[a[]",
            "[a&&b]",
            "^a{,2}$",
            "(?i)É",
            r"(?P<x>a)\1",
            r"[\b]",
            r"\v",
        ),
        *(
            r"\bb",
            r"a\B",
            r"(?P<first_one>a)(?P=first_one)",
            "{a}",
            "a(?#note)a",
            r"[\s-]x",
        ),
        *(
            r"^\141$",
            r"[\10\142]",
            r"\013",
            r"(?a)^\w+$",
            "(?ai)É|A",
            r"[\U000000e9]|\U0001F642",
        ),
        r"\N{LATIN SMALL LETTER E WITH ACUTE}b",
    ],
)
def test_java_regex_translation_matches_python(spark, pattern):
    texts = [
        "",
        "a",
        "aa",
        "aaa",
        "a b",
        "a\xa0b",
        "a\x1cb",
        "a\rb",
        "a\nb",
        "12\n",
        "12\r",
        "٣",
    ]
    texts += [
        "é",
        "éb",
        "aé",
        "\\s",
        "]",
        "[",
        "&",
        "\b",
        "\v",
        "{a}",
        "-x",
        "10+ years",
    ]
    with warnings.catch_warnings(action="ignore"):
        expected = {text: re.search(pattern, text) is not None for text in texts}
    assert is_valid_pattern(spark, pattern)
    _assert_maps(spark, lambda text: text.rlike(to_java_regex(pattern)), expected)


def test_regex_whitespace_class_matches_python(spark):
    chars = "".join(map(chr, range(0x3100)))
    matches = regexp_extract_all("value", lit(to_java_regex(r"\s")), 0)
    assert evaluate(spark, matches, [chars], "string") == [re.findall(r"\s", chars)]


@pytest.mark.parametrize("pattern", ["(", "[a", "*a", "a\\", "(a)(?(1)b|c)"])
def test_rejects_malformed_or_unsupported_patterns(spark, pattern):
    assert not is_valid_pattern(spark, pattern)
