import math
from datetime import date

import pytest

from tillcast.functions.dates import sale_day
from tillcast.functions.measures import (
    clip_value,
    clip_elements,
    units_or_zero,
    has_valid_price,
)
from tillcast.functions.names import (
    extract_big_category,
    city_of,
    normalize_spelling,
    extract_sub_category,
)

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.5, 20.0, 21.0]


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate


def test_null_and_non_finite_units_default_to_zero(apply):
    assert apply(units_or_zero("x"), EDGE_CASE_NUMBERS, "double") == [
        0,
        0,
        0,
        0,
        -1,
        0,
        2.5,
        20,
        21,
    ]


def test_valid_price_is_finite_and_positive(apply):
    assert (
        apply(has_valid_price("x"), EDGE_CASE_NUMBERS, "double")
        == [False] * 6 + [True] * 3
    )


def test_clipping_returns_null_for_null_and_nan(apply):
    expected = [None, None, 20, 0, 0, 0, 2.5, 20, 20]
    assert apply(clip_value("x"), EDGE_CASE_NUMBERS, "double") == expected
    arrays = [EDGE_CASE_NUMBERS, [1.0, None], [1.0, math.nan], [None], None]
    assert apply(clip_elements("x"), arrays, "array<double>") == [
        expected,
        [1, None],
        [1, None],
        [None],
        None,
    ]


def test_clip_bounds_are_configurable(apply):
    assert apply(clip_value("x", (-0.5, math.inf)), [-1.0, 99.0], "double") == [
        -0.5,
        99,
    ]


def test_category_names_are_split_on_ascii_hyphens_and_trimmed(apply):
    names = [
        "A - B-C",
        "\tA\u00a0-\u2003B\u00a0",
        "A – B",
        "- B",
        "A -",
        "A\n",
        "",
        None,
    ]
    assert apply(extract_big_category("x"), names) == [
        "A",
        "A",
        "A – B",
        "",
        "A",
        "A",
        "",
        None,
    ]
    assert apply(extract_sub_category("x"), names) == [
        "B",
        "B",
        "A – B",
        "B",
        "",
        "A",
        "",
        None,
    ]


def test_city_is_prefix_before_first_ascii_space(apply):
    names = ["Сергиев Посад 1", " Тверь", "Тверь\u00a0Юг 2", "Автолавка", None]
    assert apply(city_of("x"), names) == [
        "Сергиев",
        "",
        "Тверь\u00a0Юг",
        "Автолавка",
        None,
    ]


def test_normalize_spelling_replaces_only_known_misspellings_without_chaining(apply):
    assert apply(normalize_spelling("x"), ["!Якутск", "!Омск", "!Якутск2", None]) == [
        "Якутск",
        "!Омск",
        "!Якутск2",
        None,
    ]
    assert apply(normalize_spelling("x", {"a": "b", "b": "c"}), ["a", "b"]) == [
        "b",
        "c",
    ]


def test_sale_day_requires_valid_date_in_exact_format(apply):
    assert apply(sale_day("x"), ["29.02.2024", "01.01.0001"]) == [
        date(2024, 2, 29),
        date(1, 1, 1),
    ]
    invalid_dates = [
        "29.02.2023",
        "1.2.2023",
        "2023-02-01",
        "01.02.2023 ",
        "01.02.2023\n",
        "01.01.0000",
        "٠١.٠١.٢٠٢١",
    ]
    invalid_dates += ["", None]
    assert apply(sale_day("x"), invalid_dates) == [None] * len(invalid_dates)
