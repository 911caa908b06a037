"""Extract the visible text of an HTML page as one line per block, classified by its markup."""

import re
from collections import Counter
from html import unescape

# Line kinds: marked as boilerplate; unmarked; inside the declared article; prose inside that article.
FURNITURE, UNMARKED, IN_ARTICLE, ARTICLE_PROSE = range(4)

# Every alternative can end at the end of the input, so malformed markup causes no backtracking.
_MARKUP_PATTERN = re.compile(
    r"""  <!--(?:-?>|.*?(?:-->|\Z))
        | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
        | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")

# HTML tags grouped by role.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hr main menu nav ol "
    "section summary table tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Common class names, ids and ARIA roles of boilerplate elements.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?:(?:bottom|left|main|page|post|reader|right|side|site|top|user)[-_])?"
    r"(?:ads?|advert|advertisement|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share|sidebar"
    r"|social|sponsor|sponsored|subscribe|widget)(?![a-z])|(?:^|\s)(?:site[-_])?header(?![a-z])"
)

# Context bit flags, which child elements inherit from their parent.
_HIDDEN, _ASIDE, _ARTICLE, _MAIN, _LINK, _RUNNING_TEXT, _ONLY_FORM = (
    1 << bit for bit in range(7)
)


def _get_element_context(tag: str, attribute_text: str, context: int) -> int:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    names = (
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        if attributes
        else ""
    )
    if tag in ("html", "body"):
        return context
    if tag == "main" or attributes.get("role") == "main":
        return context & ~_ASIDE | _MAIN
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    ):
        return context | _HIDDEN
    # A header inside an article holds its title, so only page-level headers count as boilerplate.
    if (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" and not context & _ARTICLE)
        or _BOILERPLATE_NAME_PATTERN.search(names)
    ):
        return context & ~_ONLY_FORM | _ASIDE
    # Some frameworks wrap the whole page in a form, so keep a nested article unless otherwise marked as boilerplate.
    if tag == "form":
        return context if context & _ASIDE else context | _ASIDE | _ONLY_FORM
    if tag == "article" and context & _ONLY_FORM:
        context &= ~(_ASIDE | _ONLY_FORM)
    return (
        context
        | _ARTICLE * (tag == "article")
        | _LINK * ("href" in attributes)
        | _RUNNING_TEXT * (tag in _PROSE_TAGS)
    )


class _PageParser:
    """Track open elements and accumulate text lines. Unclosed elements are closed with their parent."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, int]] = []
        self._stack = [("", 0)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._line_context = -1

    def add_text(self, text: str) -> None:
        context = self._stack[-1][1]
        if not text or context & _HIDDEN:
            return
        if not text.isspace():
            if self._line_context >= 0 and (context ^ self._line_context) & _ASIDE:
                # Drop boilerplate within a line, such as an inline advert, and keep the surrounding text.
                if context & _ASIDE:
                    return
                self.end_line()
            self._line_context &= context
        self._parts.append(unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append((text, self._line_context))
        self._parts, self._line_context = [], -1

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            self.close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._stack[-1][0] == tag:
            self.close(tag)
        if tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._stack.append(
                (tag, _get_element_context(tag, attributes, self._stack[-1][1]))
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            self._open[self._stack.pop()[0]] -= 1


def extract_text_lines(html: str) -> list[tuple[str, int]]:
    """Return ``(text, kind)`` for each block, in document order.

    Character references are decoded, and whitespace and ``<br>`` collapse to a single space. The declared article
    consists of the page's ``<article>`` elements, falling back to ``<main>`` if there are none. Link-only lines
    outside it are classified as boilerplate.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(html[position:])
    parser.end_line()
    has_article = any(
        context & (_ARTICLE | _ASIDE) == _ARTICLE for _, context in parser.lines
    )
    return [
        (text, _classify_line(context, _ARTICLE if has_article else _MAIN))
        for text, context in parser.lines
    ]


def _classify_line(context: int, article_flag: int) -> int:
    if context & _ASIDE:
        return FURNITURE
    if context & article_flag:
        return ARTICLE_PROSE if context & _RUNNING_TEXT else IN_ARTICLE
    return FURNITURE if context & _LINK else UNMARKED
