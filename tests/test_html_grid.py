"""Tests for the HTML table parser, using small synthetic pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force.basics import parse_html_tables
from tickerloom.sources.html_grid import PageTooLargeError, read_tables


def cells(page, **options):
    return [[row for _, _, row in rows] for _, _, rows in read_tables(page, **options)]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>no table</p>", []),
        (
            "<table><tr><td>&nbsp;</td></tr></table><table><tr><td>a</td></tr></table>",
            [[["a"]]],
        ),
        ("<TABLE><TR><TD>a<TD>b<TR></TR><TR><TD>c</TABLE>", [[["a", "b"], ["c", ""]]]),
        ("<table><td>　<b>x</b> y&amp;&#35023;&nbsp;</td>", [[["x y&裏"]]]),
        (
            "<table><tr><td>&amp;lt;</td><td>1 < 2</td></tr></table>",
            [[["&lt;", "1 < 2"]]],
        ),
        ("<table><tr><td title='a>b'>x<!-- <td>y --></td></tr></table>", [[["x"]]]),
        ("<script>w('<table><td>x')</script><table><td>y</table>", [[["y"]]]),
        ("<table><tr><td>cut off <b", [[["cut off"]]]),
        (
            "<table><tr><td>a</td></tr><table><tr><td>b</table><tr><td>c",
            [[["a"]], [["b"]]],
        ),
        (
            "<table><tr><td>a<table><tr><td>b</td><td>c</td></table>d<td>e</table>",
            [[["abcd", "e"]], [["b", "c"]]],
        ),
        (
            "<table><tr><td rowspan=2>a<td colspan=2>b<td rowspan=5>c<tr><td>d</table>",
            [[["a", "b", "b", "c"], ["a", "d", "", "c"]]],
        ),
        (
            "<table><tr><td colspan=0>a<td colspan=x>b<td data-colspan=3>c",
            [[["a", "b", "c"]]],
        ),
        (
            '<table><td title="set colspan=3">a<td COLSPAN="02" colspan=3>b',
            [[["a", "b", "b"]]],
        ),
        (
            "<table><td colspan=0000000001500 rowspan=99999999999999999999>a",
            [[["a"] * 1500]],
        ),
        ("<table><td><style-box>a</style-box><td>b", [[["a", "b"]]]),
        (
            "<table><td>a<script x='>'>&lt;<td></SCRIPT><style>b</style>",
            [[["a&lt;<td>b"]]],
        ),
    ],
)
def test_parses_cells(page, expected):
    assert cells(page) == expected


@pytest.mark.parametrize(("width", "more_rows"), [(12345678901, 0), (99999, 999)])
def test_oversized_page_raises_instead_of_truncating(width, more_rows):
    with pytest.raises(PageTooLargeError):
        read_tables(f"<table><td colspan={width}>a" + "<tr><td>" * more_rows)


def test_span_expansion_can_be_disabled():
    assert cells("<table><tr><td colspan=3>a<tr><td>b<td>c", expand_spans=False) == [
        [["a", ""], ["b", "c"]]
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ("<tr><th>a<tr><th>b<tr><th>c<td>d<tr><th>e", [True, True, False, False]),
        ("<thead><tr><td>a<tbody><tr><th>b", [True, False]),
        ("<tr><th>a<thead><tr><td>b</thead><tr><td>c", [False, True, False]),
    ],
)
def test_detects_header_rows(rows, expected):
    [(_, _, parsed_rows)] = read_tables(f"<table>{rows}</table>")
    assert [is_header for _, is_header, _ in parsed_rows] == expected


FRAGMENTS = (
    "<td><table>|</table>|<tr>|</TR>|<td>|</td>|<th>|</th>|<thead>|</thead>|<tbody>|"
    "<td colspan=2>|<TH rowspan='3'>|<td>a</td><td> b</td>|<b>|<!-- c -->|x|&amp;| |　"
).split("|")


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_matches_reference_parser_on_malformed_html(fragments):
    page = "<table>" + "".join(fragments)
    expected = [
        [(row.idx, row.is_header, row.cells) for row in rows]
        for rows in parse_html_tables(page)
    ]
    assert [rows for _, _, rows in read_tables(page)] == expected
