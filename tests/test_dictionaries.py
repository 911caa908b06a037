import json

from tests.support import make_input_df, rows
from tillcast.operators.dimensions import translate
from tillcast.sources.dictionaries import parse_dictionary_entries


def entries(spark, texts):
    return rows(
        parse_dictionary_entries(
            make_input_df(
                spark,
                "name_dictionaries",
                [(str(n), text) for n, text in enumerate(texts)],
            )
        )
    )


def test_parsing_valid_objects_matches_json_module(spark):
    texts = [
        "{}",
        '\n{\r\n\t"a.b": "1",\n "A.b": "2", " a": "#", "": "", "end": "x"\n}\n',
        '{"a": "first", "\\u0061": "last", "b": "text", "b": 5, "c": 5, "c": "text"}',
        '{"n": null, "t": true, "l": ["x"], "o": {"k": "v", "k": "w"}, "big": 1e999, "s": "5"}',
        r'{"q\"": "\\", "\\\"": "\n\/", "😀": "{\"inner\": \"x\"}"}',
        json.dumps({"long": 'я "" \\' * 30_000}),
    ]
    expected = [
        (str(n), term, value)
        for n, text in enumerate(texts)
        for term, value in json.loads(text).items()
        if isinstance(value, str)
    ]
    assert entries(spark, texts) == sorted(expected)


def test_malformed_or_non_object_json_yields_no_entries(spark):
    # The malformed inputs are synthetic.
    valid = '{"a": "b"}'
    texts = [
        *[
            "",
            "null",
            '"a"',
            f"[{valid}]",
            valid[:-1],
            "{'a': 'b'}",
            '{"a": "b",}',
            '{a: "b"}',
            '{"a": "b", "n": NaN}',
        ],
        *[
            valid + " x",
            valid + valid,
            f"{valid},{valid}",
            valid + ',{"end":null}]',
            '{"a": "b\n"}',
            '{"a": "\\x"}',
        ],
    ]
    assert entries(spark, texts) == []


def test_translate_replaces_exact_matches_without_chaining(spark):
    dictionaries_df = make_input_df(
        spark,
        "name_dictionaries",
        [("city", '{"a": "b", "b": "c"}'), ("big_category", '{"ab": "x"}')],
    )
    cities_df = spark.createDataFrame(
        list(enumerate(["a", "b", "ab", "A", None])), "n int, city string"
    )
    assert rows(
        translate(cities_df, parse_dictionary_entries(dictionaries_df), "city")
    ) == list(enumerate(["b", "c", "ab", "A", None]))
