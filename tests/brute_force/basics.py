"""Row loading and parsing helpers shared by the reference implementations."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from html.parser import HTMLParser
from types import SimpleNamespace

import pyarrow.parquet as pq


@cache
def load(folder, name):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sort_by_version(pages):
    return sorted(pages, key=lambda page: (page.fetched_at, page.page_id))


def year_of(row):
    return row.report_year + (1911 if row.report_year <= 1911 else 0)


def decimal(text, max_integer_digits):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text.strip(" ")):
        return None
    value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=200))
    return value if value.copy_abs() < 10**max_integer_digits else None


def parse_integer(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text.strip(" ")):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def parse_amount(text):
    return decimal(text and text.replace(",", ""), 20)


def cell(cells, position):
    return (
        cells[position]
        if cells and position is not None and position < len(cells)
        else None
    )


def apply_if_not_null(function, *values):
    """Return `function(*values)`, or None if any value is None."""
    return None if any(value is None for value in values) else function(*values)


def safe_divide(numerator, denominator):
    return apply_if_not_null(
        lambda a, b: float(a) / float(b) if b else None, numerator, denominator
    )


def try_decode(raw_bytes, charset):
    try:
        return None if raw_bytes is None else raw_bytes.decode(charset)
    except UnicodeDecodeError:
        return None


@cache
def daily_closes(folder):
    """Return each symbol's `(date, close)` pairs in chronological order."""
    closes = defaultdict(dict)
    for bar in sorted(
        load(folder, "daily_bars"), key=lambda b: (b.trade_date, b.close_price)
    ):
        if bar.close_price > 0:
            closes[bar.symbol][bar.trade_date] = bar.close_price
    return {
        symbol: list(close_by_date.items()) for symbol, close_by_date in closes.items()
    }


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self.stack = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(
                SimpleNamespace(rows=[], row=None, cell=None, head=False)
            )
            self.stack.append(self.tables[-1])
        elif self.stack:
            table = self.stack[-1]
            if tag in ("thead", "tbody", "tfoot"):
                table.row, table.cell, table.head = None, None, tag == "thead"
            if tag == "tr" or (tag in ("td", "th") and table.row is None):
                table.row, table.cell = SimpleNamespace(head=table.head, cells=[]), None
                table.rows.append(table.row)
            if tag in ("td", "th"):
                span_attrs = [
                    dict(attrs).get(name) or "" for name in ("colspan", "rowspan")
                ]
                colspan, rowspan = (
                    max(1, int(span)) if span.isdigit() else 1 for span in span_attrs
                )
                table.cell = SimpleNamespace(
                    tag=tag, text="", wide=colspan, high=rowspan
                )
                table.row.cells.append(table.cell)

    def handle_endtag(self, tag):
        if self.stack and tag in ("td", "th", "tr", "thead", "tbody", "tfoot", "table"):
            table = self.stack.pop() if tag == "table" else self.stack[-1]
            table.cell = None
            table.row = table.row if tag in ("td", "th") else None
            table.head = table.head and tag in ("td", "th", "tr")

    def handle_data(self, data):
        for table in self.stack:
            if table.cell:
                table.cell.text += data


def parse_html_tables(text, spans=True):
    """Parse each table that contains text into a list of rows with `idx`, `is_header` and `cells`."""
    parser = _TableParser()
    parser.feed(text or "")
    parser.close()
    tables = ([row for row in table.rows if row.cells] for table in parser.tables)
    non_empty_tables = (
        rows for rows in tables if any(c.text.strip() for r in rows for c in r.cells)
    )
    return [_build_grid(rows, spans) for rows in non_empty_tables]


def _build_grid(rows, spans):
    grid = {}
    for y, row in enumerate(rows):
        x = 0
        for html_cell in row.cells:
            for _ in range(html_cell.wide if spans else 1):
                while (y, x) in grid:
                    x += 1
                for row_offset in range(html_cell.high if spans else 1):
                    grid[y + row_offset, x] = html_cell.text.strip()
    width = max(x for _, x in grid) + 1

    def is_header(y):
        if any(row.head for row in rows):
            return rows[y].head
        return all(
            html_cell.tag == "th" for row in rows[: y + 1] for html_cell in row.cells
        )

    return [
        SimpleNamespace(
            idx=y,
            is_header=is_header(y),
            cells=[grid.get((y, x), "") for x in range(width)],
        )
        for y in range(len(rows))
    ]


def market_tables(page):
    charset = "big5" if page.kind in ("revenue", "dividend") else "utf-8"
    return parse_html_tables(try_decode(page.raw_bytes, charset))
