"""Test the strict CSV parser. All input lines, including the malformed ones, are synthetic."""

import csv
import io
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_input_df
from tillcast.operators.lines import ITEMS_FILE_LAYOUT, SALES_FILE_LAYOUT, parse_lines


def parse_and_collect(spark, texts, layout=ITEMS_FILE_LAYOUT):
    lines_df = make_input_df(
        spark,
        "item_csv_lines",
        [(index, "f.csv", index + 1, text) for index, text in enumerate(texts)],
    )
    result = (
        parse_lines(lines_df, layout)
        .select("line_id", "status", *layout.fields.names)
        .collect()
    )
    return [tuple(row)[1:] for row in sorted(result, key=lambda row: row.line_id)]


def scan_fields(line):
    """Split a CSV line into fields with a state machine, returning None if its quoting is malformed."""
    transitions = {
        "start": {'"': "quoted", ",": "start", "other": "bare"},
        "bare": {",": "start", "other": "bare"},
        "quoted": {'"': "closed", ",": "quoted", "other": "quoted"},
        "closed": {'"': "quoted", ",": "start"},
    }
    state, fields = "start", [""]
    for character in line:
        previous_state = state
        state = transitions[state].get(character if character in '",' else "other")
        if state is None:
            return None
        if state == "start":
            fields.append("")
        elif character != '"' or previous_state == "closed":
            fields[-1] += character
    return None if state == "quoted" else fields


def test_parser_matches_reference_on_all_short_lines(spark):
    texts = [
        "".join(line)
        for length in range(1, 9)
        for line in itertools.product('",1', repeat=length)
    ]

    def get_expected_row(text):
        fields = scan_fields(text)
        if fields is None or len(fields) != 3:
            return ("bad_shape", None, None, None)
        if any(field and not field.isdigit() for field in fields[1:]):
            return ("bad_value", None, None, None)
        return (
            "ok",
            fields[0] or None,
            *[int(field) if field else None for field in fields[1:]],
        )

    assert parse_and_collect(spark, texts) == [get_expected_row(text) for text in texts]


ID_STRATEGY = st.none() | st.integers(-(2**63), 2**63 - 1)
RECORDS_STRATEGY = st.lists(
    st.tuples(st.text(min_size=1), ID_STRATEGY, ID_STRATEGY), min_size=20
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(RECORDS_STRATEGY, st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
def test_records_round_trip_through_csv(spark, records, quoting):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        return buffer.getvalue()

    assert parse_and_collect(spark, [to_csv_line(record) for record in records]) == [
        ("ok", *record) for record in records
    ]


def test_long_name_is_not_truncated(spark):
    name = 'я, "и" \\' * 40_000
    assert parse_and_collect(spark, ['"' + name.replace('"', '""') + '",1,2']) == [
        ("ok", name, 1, 2)
    ]


@pytest.mark.parametrize(
    "template, good, bad",
    [
        (
            "d,{},1,1,1,1",
            ["-0", "007", "2147483647", "-2147483648"],
            ["2147483648", "1.0", "+1", " 1", "1\n", "١"],
        ),
        (
            "d,1,1,1,{},1",
            ["1", "-1.50", '"2.5"', ""],
            ["1.", ".5", "1e3", "NaN", '"1,5"', "1d", "9" * 400],
        ),
    ],
)
def test_numeric_fields_must_be_plain_decimals_within_type_range(
    spark, template, good, bad
):
    results = parse_and_collect(
        spark, [template.format(text) for text in good + bad], SALES_FILE_LAYOUT
    )
    assert [result[0] for result in results] == ["ok"] * len(good) + [
        "bad_value"
    ] * len(bad)


def test_only_empty_lines_and_exact_headers_are_skipped(spark):
    results = parse_and_collect(
        spark, [None, "", ITEMS_FILE_LAYOUT.header, ITEMS_FILE_LAYOUT.header + " ", " "]
    )
    assert [result[0] for result in results] == ["skipped"] * 3 + [
        "bad_value",
        "bad_shape",
    ]
