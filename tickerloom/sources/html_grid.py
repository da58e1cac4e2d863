"""Extract the cell text of every table in a single HTML page. Used by `sources.pages`."""

import re
from html import unescape

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_RE = re.compile(
    # Fast path: most of a page is runs of plain cells, so match each run and its row tags at once.
    r"<(?:(tr><)?(t[dh])>([^<]*(?:</\2><\2>[^<]*)*)</\2>(</tr>)?"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|(?i:(script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}>?(.*?)(?:</\5\s*>|\Z))"
    rf"|(/?[A-Za-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SPAN_SIZE_RE = re.compile(r"""["']?\s*0*([0-9]*)""")

# A few large colspan/rowspan values can exhaust memory, so pages over this limit are rejected.
MAX_CELLS = 10_000_000

_SECTION_TAGS = {"thead", "/thead", "tbody", "/tbody", "tfoot", "/tfoot"}
_ROW_END_TAGS = {"tr", "/tr", "/table"} | _SECTION_TAGS
_CELL_END_TAGS = {"td", "/td", "th", "/th"} | _ROW_END_TAGS


class PageTooLargeError(Exception):
    """Raised when a page's tables exceed `MAX_CELLS` cells after span expansion and row padding."""


def _check_size(n_cells: float) -> None:
    if n_cells > MAX_CELLS:
        raise PageTooLargeError


def _parse_span(attributes: str) -> tuple[int, int]:
    """Return a cell's colspan and rowspan. For duplicate attributes, the first value is used."""
    values = dict(reversed(_ATTRIBUTE_RE.findall(attributes.lower())))
    colspan, rowspan = (
        float(_SPAN_SIZE_RE.match(values.get(name, ""))[1] or 1)
        for name in ("colspan", "rowspan")
    )
    _check_size(colspan)
    # Safe to clamp: a rowspan stops at the end of its table, which has at most MAX_CELLS rows.
    return int(colspan), int(min(rowspan, MAX_CELLS))


class _TableBuilder:
    """Builds a table during parsing. Each row is a list of cell texts, created at its first cell."""

    def __init__(self) -> None:
        self.rows: list[list[str]] = []
        self.spans: dict[int, dict[int, tuple[int, int]]] = {}
        self.head_rows: set[int] = set()
        self.first_data_row: int | None = None
        self.in_head = self.in_row = False
        self.cell_start: int | None = None

    def row_for(self, tag: str) -> list[str]:
        if not self.in_row:
            if self.in_head:
                self.head_rows.add(len(self.rows))
            self.rows.append([])
            self.in_row = True
        if self.first_data_row is None and tag == "td":
            self.first_data_row = len(self.rows) - 1
        return self.rows[-1]

    def open_cell(self, tag: str, attributes: str, text_buffer: list[str]) -> None:
        cell_idx, self.cell_start = len(self.row_for(tag)), len(text_buffer)
        if "span" in attributes.lower():
            self.spans.setdefault(len(self.rows) - 1, {})[cell_idx] = _parse_span(
                attributes
            )

    def close_cell(self, text_buffer: list[str]) -> None:
        if self.cell_start is not None:
            self.rows[-1].append("".join(text_buffer[self.cell_start :]).strip())
            self.cell_start = None

    def expand_spans(self) -> None:
        """Repeat the text of a spanning cell in every position that it covers."""
        rowspan_cells: dict[int, dict[int, str]] = {}
        for row_idx, cells in enumerate(self.rows):
            if row_idx not in rowspan_cells and row_idx not in self.spans:
                continue
            expanded, spans, col_idx = (
                rowspan_cells.get(row_idx, {}),
                self.spans.get(row_idx, {}),
                0,
            )
            for cell_idx, text in enumerate(cells):
                colspan, rowspan = spans.get(cell_idx, (1, 1))
                _check_size((col_idx + colspan) * len(self.rows))
                while colspan:
                    if col_idx not in expanded:
                        expanded[col_idx] = text
                        colspan -= 1
                        if rowspan > 1:
                            for spanned_row in range(
                                row_idx + 1, min(row_idx + rowspan, len(self.rows))
                            ):
                                rowspan_cells.setdefault(spanned_row, {})[
                                    col_idx
                                ] = text
                    col_idx += 1
            cells[:] = [
                expanded.get(col_idx, "") for col_idx in range(max(expanded) + 1)
            ]

    def header_rows(self) -> set[int] | range:
        """Return the indices of the `thead` rows, falling back to the leading `th`-only rows."""
        n_header_rows = (
            len(self.rows) if self.first_data_row is None else self.first_data_row
        )
        return self.head_rows or range(n_header_rows)


def read_tables(page: str, expand_spans: bool = True) -> list[tuple]:
    """Return `(table_idx, n_cols, [(row_idx, is_header, cells)])` for each table containing text."""
    tables, n_cells = [], 0
    for table in _scan(page):
        if not any(map(any, table.rows)):
            continue
        if expand_spans and table.spans:
            table.expand_spans()
        n_cols, header_indices = max(map(len, table.rows)), table.header_rows()
        n_cells += n_cols * len(table.rows)
        _check_size(n_cells)
        rows = [
            (row_idx, row_idx in header_indices, cells + [""] * (n_cols - len(cells)))
            for row_idx, cells in enumerate(table.rows)
        ]
        tables.append((len(tables), n_cols, rows))
    return tables


def _scan(page: str) -> list[_TableBuilder]:
    """Parse the page's tables in order of their opening tags, inferring any omitted end tags."""
    tables, parent_stack, table = [], [], None
    # All text seen so far. An open cell covers everything from `cell_start`, including nested tables.
    text_buffer: list[str] = []
    tokens = iter(_MARKUP_RE.split(page)[1:])
    for (
        opens_row,
        cell_tag,
        cell_run,
        closes_row,
        _,
        raw_text,
        tag,
        attributes,
        text,
    ) in zip(*[tokens] * 9):
        if cell_tag and table:
            table.close_cell(text_buffer)
            cells = cell_run.split(f"</{cell_tag}><{cell_tag}>")
            if "&" in cell_run:
                cells = [unescape(cell) for cell in cells]
            table.in_row = table.in_row and not opens_row
            table.row_for(cell_tag).extend(map(str.strip, cells))
            table.in_row = not closes_row
            text_buffer += cells
        elif raw_text:
            text_buffer.append(raw_text)
        elif tag and (tag := tag.lower()) == "table":
            if table is None or table.cell_start is not None:
                parent_stack.append(table)
            tables.append(table := _TableBuilder())
        elif table and tag in _CELL_END_TAGS:
            table.close_cell(text_buffer)
            table.in_row = table.in_row and tag not in _ROW_END_TAGS
            if tag in ("td", "th"):
                table.open_cell(tag, attributes, text_buffer)
            elif tag in _SECTION_TAGS:
                table.in_head = tag == "thead"
            elif tag == "/table":
                table = parent_stack.pop()
        if text:
            text_buffer.append(unescape(text))
    for builder in tables:
        builder.close_cell(text_buffer)
    return tables
