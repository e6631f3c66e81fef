import html
from datetime import datetime

import numpy as np
import pytest

from emberline.functions import numbers, payloads, text, times, vectors


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on a list of values loaded as column ``x``."""

    def evaluate_expression(expression, values, data_type="string"):
        return [
            row[0]
            for row in spark.createDataFrame(
                [(value,) for value in values], f"x {data_type}"
            )
            .select(expression)
            .collect()
        ]

    return evaluate_expression


@pytest.mark.parametrize(
    ("closed", "expected"), [("left", "abbcc"), ("right", "aabbc")]
)
def test_bucketize(evaluate, closed, expected):
    assert evaluate(
        numbers.bucketize("x", [5, 10], "abc", closed), [4, 5, 6, 10, 11, None], "int"
    ) == [*expected, None]


def test_decimal_arithmetic_rounds_half_away_from_zero(evaluate):
    minus_one = numbers.eval_as_decimal(lambda value: value - 1, "x", places=2)
    assert evaluate(minus_one, [2.005, -0.005, 1e20, None], "double") == [
        1.01,
        -1.01,
        1e20,
        None,
    ]


def test_order_of_magnitude(evaluate):
    assert evaluate(
        numbers.order_of_magnitude("x"), [-5, 0, 1, 999, 1000, 10**9, None], "bigint"
    ) == [0, 0, 0, 2, 3, 9, None]


def test_entities_are_decoded_once(evaluate):
    samples = [
        "&amp;lt;",
        "&apos;&copy x",
        "&#x1F642;&#150;&#0;",
        "&#00000000065;",
        "a & b &nosuch;",
        "plain",
        "",
    ]
    decoded = evaluate(text.decode_entities("x"), [*samples, "&#" + "9" * 5000, None])
    assert decoded == [*map(html.unescape, samples), "�", None]


def test_keywords_match_literally_unless_regex_is_enabled(evaluate):
    values = ["A.C", "abc", None]
    assert evaluate(text.matches_keyword(["x"], "a.c"), values) == [True, False, False]
    assert evaluate(text.matches_keyword(["x"], "a.c", regex=True), values) == [
        True,
        True,
        False,
    ]
    assert evaluate(text.matches_keyword(["x"], ""), values) == [True, True, True]


def test_timestamps_ignore_session_time_zone(evaluate):
    timestamps = [
        "2024-03-10T02:30:00Z",
        "2024-03-10T08:00+0530",
        "2024-03-09 21:30:00.0-05",
        "2024-03-10T02:30:00",
        "2024-13-01T00:00Z",
        "",
    ]
    assert (
        evaluate(times.parse_iso("x"), timestamps)
        == [datetime(2024, 3, 10, 2, 30)] * 3 + [None] * 3
    )
    formatted = times.format_iso(times.from_epoch_seconds("x"))
    assert evaluate(formatted, [1710037800, -1, 2**62], "bigint") == [
        "2024-03-10T02:30:00+00:00",
        "1969-12-31T23:59:59+00:00",
        None,
    ]


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            payloads.INTEGER,
            {
                "12": 12,
                '"-2.9"': -2,
                "1e3": 1000,
                '"2.99999999999999999999"': 2,
                '"-.99999999999999999999"': 0,
                '"29999999999999999999999E-22"': 2,
                '"9007199254740993.5"': 9007199254740993,
                '"1e999999"': None,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "true": None,
                "[1]": None,
            },
        ),
        (
            payloads.DOUBLE,
            {
                "1": 1.0,
                '" .5"': 0.5,
                '"NaN"': None,
                "1e999": None,
                '"1d"': None,
                "null": None,
            },
        ),
        (
            payloads.BOOLEAN,
            {
                "true": True,
                '"TRUE"': True,
                "1": True,
                '"1"': True,
                '"yes"': False,
                "2": False,
                "null": None,
            },
        ),
        (
            payloads.TEXT,
            {'"12"': "12", "12": None, '"a", "f": "last"': "last", '{"a": "b"}': None},
        ),
    ],
)
def test_field_readers(evaluate, reader, cases):
    field = payloads.json_decode("x", {"f": reader})["f"]
    assert evaluate(field, [f'{{"f": {value}}}' for value in cases]) == list(
        cases.values()
    )


def test_json_decode_accepts_only_a_single_complete_object(evaluate):
    # These payloads are intentionally malformed.
    malformed = [
        '{"f":"x"},null] junk',
        '{"f":"x"},{}] junk',
        '{"f":"x"}]',
        '{"f":"x"},{"f":"y"}',
        '{"f":"x"} junk',
    ]
    decoded = evaluate(
        payloads.json_decode("x", {"f": payloads.TEXT}), [' {"f":"x"} ', *malformed]
    )
    assert decoded == [("x",), *[None] * len(malformed)]


def test_top_labels_and_probability_from_logits(evaluate):
    logits = [1000.0, 0.0, 1000.0, -0.0, 999.0]
    assert evaluate(vectors.top_labels("x", "abcde", 4), [logits], "array<double>") == [
        list("aceb")
    ]
    assert evaluate(vectors.argmax_label("x", "abcde"), [logits], "array<double>") == [
        "a"
    ]
    assert evaluate(vectors.top_probability("x"), [logits], "array<double>") == [
        pytest.approx(1 / (2 + np.exp(-1)))
    ]
