import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import read_sample_records, table, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, get_data_dir, rows, make_isolated_session
from tillcast.llm import jobs
from tillcast.llm.alignment import longest_common_subsequence
from tillcast.llm.html_extraction import extract_main_text
from tillcast.llm.html_lines import (
    ARTICLE_PROSE,
    FURNITURE,
    IN_ARTICLE,
    UNMARKED,
    extract_text_lines,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a synthetic page with no semantic markup to distinguish the template from the content."""
    blocks = [
        f"Welcome to the {section} desk",
        "Call us on weekdays",
        *paragraphs,
        f"More from the {section} desk",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def story(story_id: int) -> list[str]:
    return [
        f"Headline {story_id}",
        f"The body of story {story_id} is on no other page.",
    ]


@pytest.mark.parametrize("strip", [1, 4, 4096])
@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_lcs_is_common_subsequence_of_maximum_length(strip, left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1][j + 1] = (
                lengths[i][j] + 1
                if a == b
                else max(lengths[i][j + 1], lengths[i + 1][j])
            )
    indices = longest_common_subsequence(left, right, strip)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1][-1]
    assert all(left[index] in remaining for index in indices)


def test_very_long_pages_are_fully_aligned():
    lines = list(range(30_000))
    assert (
        longest_common_subsequence(lines, lines[9_000:] + lines[:9_000])
        == lines[9_000:]
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a &amp;lt; b&nbsp;\n <b>c</b>d<br>e &#x1F600; 1 < 2",
            [("a &lt; b cd e 😀 1 < 2", UNMARKED)],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</script><!-- <p>c --><p title="a>b">seen<style>p{}',
            [("seen", UNMARKED)],
        ),
        (
            "<p class=ad>buy<p>text<p hidden>h<p><a href=/>home</a>",
            [("buy", 0), ("text", 1), ("home", 0)],
        ),
        (
            '<p>one <span class="ad">buy</span> two <a href="/">link</a>',
            [("one two link", UNMARKED)],
        ),
        (
            '<body class="sidebar"><header>site</header><article><header><h1>title</h1></header><div>box</div>'
            '<section id="comments"><p>first!</section></article>',
            [
                ("site", FURNITURE),
                ("title", ARTICLE_PROSE),
                ("box", IN_ARTICLE),
                ("first!", FURNITURE),
            ],
        ),
        (
            "<form><main><p>wrapped</main><label>name</form>",
            [("wrapped", ARTICLE_PROSE), ("name", FURNITURE)],
        ),
        (
            "<form>search<article><p>story</article><aside><form><article>teaser</aside></form>",
            [("search", FURNITURE), ("story", ARTICLE_PROSE), ("teaser", FURNITURE)],
        ),
        ("</div></p><svg/>&#" + "9" * 5000 + ";<div a='", [("�", UNMARKED)]),
    ],
    ids=["text", "raw", "implied ends", "inline", "article", "main", "form", "broken"],
)
def test_extracts_and_classifies_text_lines(page, expected):
    assert extract_text_lines(page) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "p",
                "/",
                "<p>",
                "</p>",
                "<a ",
                "=",
                '"',
                "<!--",
                "&",
                "#",
                " ",
                "<li>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_normalized_lines(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text, _ in extract_text_lines("".join(fragments))
    )


@pytest.mark.parametrize("settings, run_pages", [({}, 256), (LARGE_DATA_CONF, 8)])
def test_page_diff_removes_section_templates_without_markup_hints(
    spark, settings, run_pages
):
    sections = ["sports" if page_id % 2 else "weather" for page_id in range(60)]
    records = [
        (
            page_id,
            f"https://News.example:80/{section}/{page_id}#top",
            make_non_semantic_page(section, *story(page_id)),
        )
        for page_id, section in enumerate(sections)
    ]
    expected = [(page_id, "\n\n".join(story(page_id)), 3) for page_id in range(60)]
    for page_id in range(60, 100):
        records.append(
            (page_id, f"http://news.example/sports/1?copy={page_id}", records[1][2])
        )
        expected.append((page_id, *expected[1][1:]))
    for page_id in range(100, 103):
        edited = [*story(1), f"v{page_id}"]
        records.append(
            (
                page_id,
                f"http://news.example/sports/1?v={page_id}",
                make_non_semantic_page("sports", *edited),
            )
        )
        expected.append((page_id, "\n\n".join(edited), 3))
    pages = table(make_isolated_session(spark, settings), PAGES_SCHEMA, records)
    result = extract_main_text(pages, use_markup=False, run_pages=run_pages)
    assert rows(result.select("page_id", "text", "shared_lines")) == expected


@pytest.mark.parametrize("settings, run_pages", [({}, 256), (LARGE_DATA_CONF, 8)])
def test_removes_template_and_keeps_article_with_many_near_duplicates(
    spark, settings, run_pages
):
    cases = [
        (
            f"news.example/sports/{n}",
            make_non_semantic_page("sports", *story(n)),
            story(n),
        )
        for n in (0, 3)
    ]
    for version in range(300):
        edited = [*story(1), f"v{version}"]
        page = make_non_semantic_page("sports", *edited)
        cases.append((f"news.example/sports/1?v={version}", page, edited))
        cases.append(
            (
                f"copies.example/1?v={version}",
                page,
                [text for text, _ in extract_text_lines(page)],
            )
        )
        page_with_menu = (
            f"<nav>Menu {version}</nav>{make_non_semantic_page('sports', *story(2))}"
        )
        cases.append((f"news.example/sports/2?v={version}", page_with_menu, story(2)))
    records = [
        (page_id, f"http://{url}", page) for page_id, (url, page, _) in enumerate(cases)
    ]
    result = extract_main_text(
        table(make_isolated_session(spark, settings), PAGES_SCHEMA, records),
        run_pages=run_pages,
    )
    assert rows(result.select("page_id", "text")) == [
        (n, "\n\n".join(case[2])) for n, case in enumerate(cases)
    ]


def test_markup_overrides_page_diff_and_edge_case_pages_are_kept(spark):
    def make_semantic_page(story_id: int) -> str:
        body = f"<h1>Story {story_id} of the week</h1><p>By our staff</p><div>Print this page</div>"
        return f'<div class="ad">Offer {story_id}</div><article>{body}</article><div>Tip {story_id}</div>'

    long_lines = [f"line {i}" for i in range(20_000)]
    records = [
        (1, "http://a.example/1", make_semantic_page(1)),
        (2, "http://a.example/2", make_semantic_page(2)),
        (2, "http://a.example/2", make_semantic_page(2)),
        (3, "http://a.example/3", None),
        (4, "http://a.example/3", ""),
        (5, None, "<p>same"),
        (6, "no url", "<p>same<p>other"),
        (None, "http://alone.example", "<nav>menu</nav>😀"),
        (7, "http://long.example/a", make_non_semantic_page("long", *long_lines)),
        (8, "http://long.example/b", make_non_semantic_page("long", "A short story")),
    ]
    expected = [(None, "😀"), (1, "Story 1 of the week\n\nBy our staff")]
    expected += [(2, "Story 2 of the week\n\nBy our staff")] * 2 + [
        (3, ""),
        (4, ""),
        (5, "same"),
        (6, "same\n\nother"),
    ]
    expected += [(7, "\n\n".join(long_lines)), (8, "A short story")]
    result = extract_main_text(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, records))
    )
    assert rows(result.select("page_id", "text", "n_chars")) == [
        (page_id, text, len(text)) for page_id, text in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_job_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    result = jobs.html_extraction(spark, get_data_dir("sf0.01"))
    assert result.dtypes[:4] == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    expected = sorted(
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_sample_records("pages")
    )
    assert rows(result.select("page_id", "url", "text")) == expected
