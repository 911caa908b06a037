from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    query_documents,
    table,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    get_data_dir,
    get_physical_plan,
    rows,
    make_isolated_session,
)
from tillcast.llm import jobs
from tillcast.llm.line_dedup import drop_boilerplate_lines
from tillcast.llm.statements import LINE_DEDUP_SQL

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_job_matches_reference_sql_without_python_udfs(spark):
    result = jobs.line_dedup(spark, get_data_dir("sf0.01"))
    expected = query_documents(get_data_dir("sf0.01"), LINE_DEDUP_SQL)
    assert sum(expected["lines_removed"].to_pylist()) > 100
    assert_same_table(result.toArrow(), expected)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_line_frequency_is_fraction_of_pages_per_host(spark):
    records = [
        (1, "a", "menu\nfirst\n\nhalf"),
        (2, "a", " menu\r\nsecond\n\nhalf\nmenu"),
        (3, "a", "menu"),
        (4, "a", "echo\necho\necho\n"),
        (5, "b", "menu\nown"),
        (6, "b", "menu"),
        (7, "b", None),
        (8, "b", ""),
        (9, "c", "alone"),
        (None, None, "nameless\nx"),
        (10, None, "nameless"),
        (10, None, "nameless"),
    ]
    docs = with_conflicting_columns(
        table(make_isolated_session(spark, LARGE_DATA_CONF), PAGES_SCHEMA, records)
    )
    result = drop_boilerplate_lines(docs, ratio=0.5, min_pages=2)
    assert rows(result.select("doc_id", "text", "n_lines", "lines_removed")) == [
        (None, "x", 2, 1),
        (1, "first\n\nhalf", 4, 1),
        (2, "second\n\nhalf", 5, 2),
        (3, "", 1, 1),
        (4, "echo\necho\necho\n", 4, 0),
        (5, "menu\nown", 2, 0),
        (6, "menu", 1, 0),
        (7, None, 0, 0),
        (8, "", 1, 0),
        (9, "alone", 1, 0),
        (10, "", 1, 1),
        (10, "", 1, 1),
    ]
    assert set(rows(result.select(*CONFLICTING_COLUMNS))) == {
        tuple(CONFLICTING_COLUMNS)
    }


def test_handles_skewed_host_and_very_long_pages(spark):
    boilerplate = "\n".join(f"shared {i}" for i in range(30_001))
    records = [(doc_id, "long", f"own {doc_id}\n{boilerplate}") for doc_id in range(3)]
    records += [(doc_id, "hot", f"own {doc_id}\nfooter") for doc_id in range(3, 300)]
    result = drop_boilerplate_lines(
        table(make_isolated_session(spark, LARGE_DATA_CONF), PAGES_SCHEMA, records)
    )
    assert rows(result.select("doc_id", "text")) == [
        (doc_id, f"own {doc_id}") for doc_id in range(300)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate_lines(table(spark, PAGES_SCHEMA, [])).collect() == []
