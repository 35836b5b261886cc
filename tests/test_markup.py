"""Tests for CSS selector matching and link resolution. All HTML is synthetic and often deliberately malformed."""

import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.functions.markup import SelectorMatcher
from quotelake.functions.urls import resolve_link


def extract_field_values(row_selector, field_selector, html):
    return [
        row[0] for row in SelectorMatcher(row_selector, [field_selector]).match(html)[0]
    ]


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ("<div>2.51<!-- -->%</div>", "2.51"),
        ("<div><i>up</i>3</div>", "3"),
        ("<div> <div>4</div></div>", " "),
        ("<div><div>inner</div>outer</div>", "inner"),
        ("<div></div><DIV>second</DIV>", "second"),
        ("<div><b>bold</b></div>", None),
        ("<div>a &amp; b &#x20AC;&nbsp;&lt</div>", "a & b €\xa0<"),
        ("<div><0.01 < 2</div>", "<0.01 < 2"),
        ('<div title="a > b" data-x=it\'s>5</div>', "5"),
        ("<div>one</span> node</div>", "one node"),
        ("<div>one<br>two</div>", "one"),
        ("<div>a\r\nb</div>", "a\nb"),
        ("<div/>not void", "not void"),
        (
            "<script>'<div>no</div>'</script><!-- <div>no</div> --><style><div>no</style><div>yes</div>",
            "yes",
        ),
        ("<div>cut off", "cut off"),
        ("<div>cut off</", "cut off</"),
        ("<div>cut off</di", "cut off"),
        ('<div class="cut > off', None),
        ("<div><td>next cell", None),
        ("<div><svg class=i />Home</div>", "Home"),
        ("<div><svg><g/><path d='M0'/></svg>Home</div>", "Home"),
        ("<div><svg class=i/>inside</div>", None),
        ("<div><h2>Title</h3>Home</div>", "Home"),
        ("<div><h1>One<h2>Two</h2>Home</div>", "Home"),
        pytest.param(
            f"<div title='&#{'1' * 5_000};'>&#{'9' * 5_000};&#{'0' * 5_000}65;</div>",
            "\ufffdA",
            id="digits",
        ),
    ],
)
def test_text_selector_returns_first_direct_text_node(cell, expected):
    assert extract_field_values(
        "tr.row", "td.a div::text", f"<table><tr class=row><td class='b a'>{cell}"
    ) == [expected]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<nav><li><a>1</a><li>none<li><p><a>3</a></nav><li><a>outside</a>",
            ["1", None, "3"],
        ),
        (
            "<nav><ul><li><ul><li><a>inner</a></ul><a>outer</a><li><a>next</a></ul>",
            ["inner", "inner", "next"],
        ),
        (
            "<nav><li><a>left open<li>reopened</a><li>plain",
            ["left open", "reopened", None],
        ),
        ("<nav><li><a><a>second</a></li><li>plain", ["second", None]),
        ("<nav><li><table><td></li><a>still inside</a>", ["still inside"]),
        ("<nav><li><table><td><a></td></table>plain", [None]),
        ("", []),
        (None, []),
    ],
)
def test_row_boundaries_match_browser_parsing(html, expected):
    assert extract_field_values("nav li", "a::text", html) == expected


def test_classes_match_as_whole_case_sensitive_tokens():
    classes = ["a b", "b\tx\na", "a", "a-b", "A b", "a\xa0b"]
    html = "".join(
        f'<p class="{value}"><i>{index}</i>' for index, value in enumerate(classes)
    )
    assert extract_field_values(".a.b", "*::text", html) == ["0", "1"]


def test_nested_tables_get_implicit_tbody():
    html = "<table><tr><td><table><tr><td><b>inner</b></table><td><b>late</b><tr><td><b>next</b>"
    assert extract_field_values("tbody tr", "b::text", html) == [
        "inner",
        "inner",
        "next",
    ]


def test_attr_selector_returns_first_present_value_even_if_empty():
    html = "<li><a>x</a><a HREF='?a=1&amp;b=2&copy=3&region' href=no></a><li><a href></a><a href=later></a><li><a>"
    assert extract_field_values("li", "a::attr(href)", html) == [
        "?a=1&b=2&copy=3&region",
        "",
        None,
    ]


def test_page_fields_do_not_require_row_selector():
    assert SelectorMatcher(None, page_fields=["title::text"]).match(
        "<title>a <b> &amp; c</title>"
    ) == ([], ["a <b> & c"])


@pytest.mark.parametrize(
    ("rows", "field"),
    [("li > a", "a::text"), ("li::text", "a::text"), ("li", "a"), ("li", "")],
)
def test_rejects_unsupported_selectors(rows, field):
    with pytest.raises(ValueError, match="selector"):
        SelectorMatcher(rows, [field])


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<span></i>",
        "<a ",
        "<!--",
        '<a b="',
        "<script",
        "<b><p>x",
        "<div><li></li>",
    ],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    actual = extract_field_values(
        "li", "a::text", f"<li><a>first</a></li>{piece * 30_000}"
    )
    assert time.process_time() - start_time < 10
    assert actual == ["first", *[None] * (30_000 * ("<li>" in piece))]


def test_extracts_fields_from_deeply_nested_row():
    html = (
        "<div>" * 5_000
        + "<table><tr class=row><td class=a><div>1</div><td class=b><p><span>$2</span>"
    )
    assert SelectorMatcher("tr.row", ["td.a div::text", "td.b span::text"]).match(html)[
        0
    ] == [["1", "$2"]]


def test_deeply_nested_rows_parse_in_linear_time():
    start_time = time.process_time()
    html = "<div><b>" * 15_000 + "<i>deep</i><div><i>not below its own b</i>"
    assert extract_field_values("div", "b i::text", html) == [*["deep"] * 15_000, None]
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "one_off",
    [
        "<script>var state='{}" + "x" * 900 + "'</script>",
        "<img id={} alt='" + "x" * 900 + "'>",
    ],
    ids=["scripts", "attributes"],
)
def test_link_extraction_memory_does_not_grow_with_page_count(one_off):
    def measure_peak_bytes(pages):
        matcher = SelectorMatcher(None, page_fields=["li.next a::attr(href)"])
        tracemalloc.start()
        try:
            for page in range(pages):
                html = "".join(one_off.format(10 * page + index) for index in range(10))
                assert matcher.match(
                    f"{html}<li class=next><a href='?page={page}'>"
                ) == ([], [f"?page={page}"])
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(pages=1_000) < 1.2 * measure_peak_bytes(pages=100)


TAG_NAMES = "a b p li ul h1 h2 svg td tr table tbody select option script title br template body".split()
MARKUP_FRAGMENTS = [*"<>/=\"' &#;!-", "<!--", "&#x", "9" * 5_000, " href=", " class=x"]
MARKUP_FRAGMENTS += [
    template.format(name)
    for name in TAG_NAMES
    for template in ("<{}>", "</{}>", "<{}/>", "<{}")
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=2), max_size=40).map(
        "".join
    )
)
def test_matcher_handles_arbitrary_input(html):
    rows, page_fields = SelectorMatcher(
        "*", ["a::text", "p .x::attr(href)"], ["title::text"]
    ).match(html)
    assert all(
        field is None or field.encode() is not None
        for record in (*rows, page_fields)
        for field in record
    )


# Examples from RFC 3986, section 5.4, plus cases that must not be normalised.
@pytest.mark.parametrize(
    ("link", "expected"),
    [
        ("g:h", "g:h"),
        ("./g", "http://a/b/c/g"),
        ("g/", "http://a/b/c/g/"),
        ("/g", "http://a/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../g", "http://a/g"),
        ("..g", "http://a/b/c/..g"),
        ("g?y/../x#s/./x", "http://a/b/c/g?y/../x#s/./x"),
        ("?", "http://a/b/c/d;p?"),
        ("g//h%2f é", "http://a/b/c/g//h%2f é"),
        ("HTTP://X/y/../z", "HTTP://X/z"),
    ],
)
def test_link_resolution_follows_rfc_3986(link, expected):
    assert resolve_link("http://a/b/c/d;p?q#old", link) == expected


def test_resolves_relative_link_when_base_url_has_no_path():
    assert resolve_link("http://a", "g") == "http://a/g"
