"""Brute-force reference implementations of the queries over board-wide summary pages."""

from collections import Counter
from functools import cache
from operator import add, sub

from tests.brute_force.basics import (
    parse_amount,
    sort_by_version,
    cell,
    safe_divide,
    apply_if_not_null,
    load,
    market_tables,
    year_of,
)

# Header labels for each column, in order of preference.
COMPANY = {"symbol": "公司代號", "name": "公司名稱"}
LABELS = {
    "revenue": COMPANY | {"revenue": "當月營收"},
    "balance": COMPANY
    | {
        "assets": "資產總計 資產總額",
        "liabilities": "負債總計 負債總額",
        "equity": "權益總計 權益總額",
        "capital": "股本",
        "book_value_per_share": "每股參考淨值",
    },
    "income": COMPANY
    | {
        "net_income": "本期淨利（淨損） 本期稅後淨利（淨損）",
        "other_comprehensive": "其他綜合損益 其他綜合損益（稅後） 其他綜合損益（淨額） "
        "其他綜合損益（稅後淨額） 本期其他綜合損益（稅後淨額）",
        "total_comprehensive": "本期綜合損益總額 本期綜合損益總額（稅後）",
    },
}


def _parse_fields(kind, header, cells):
    fields = {}
    for name, labels in LABELS[kind].items():
        positions = [header.index(label) for label in labels.split() if label in header]
        text = cell(cells, cell(positions, 0))
        fields[name] = (text or None) if name in COMPANY else parse_amount(text)
    return fields


def _parse_revenue_rows(page):
    revenue_tables = [
        (i, t) for i, t in enumerate(market_tables(page)) if 6 <= len(t[0].cells) <= 11
    ]
    label_rows = [
        r.cells[:10]
        for _, t in revenue_tables
        for r in t
        if r.cells[0] == COMPANY["symbol"]
    ]
    for table_idx, table in revenue_tables:
        header = (
            cell([row.cells for row in table if row.is_header], 1)
            or cell(label_rows, 0)
            or []
        )
        for row in table:
            fields = _parse_fields("revenue", header, row.cells)
            if (
                not row.is_header
                and fields["revenue"] is not None
                and fields["symbol"] != "合計"
            ):
                yield table_idx, row.idx, fields


def _parse_season_rows(page):
    for table_idx, table in enumerate(market_tables(page)):
        header = cell([row.cells for row in reversed(table) if row.is_header], 0) or []
        if len(header) >= 11 and COMPANY["symbol"] in header:
            for row in table:
                if not row.is_header:
                    yield table_idx, row.idx, _parse_fields(
                        page.kind, header, row.cells
                    )


def _parse_dividend_cells(page):
    for table_idx, table in enumerate(market_tables(page)):
        header = cell([row.cells for row in reversed(table) if row.is_header], 0)
        for row in table:
            if not row.is_header and 6 <= len(row.cells) <= 20:
                for col_idx, text in enumerate(row.cells):
                    yield table_idx, row.idx, col_idx, cell(header, col_idx), text


def parse_page_rows(page):
    parsers = {"revenue": _parse_revenue_rows, "dividend": _parse_dividend_cells}
    return list(parsers.get(page.kind, _parse_season_rows)(page))


def _pages(folder, kind):
    periods = range(1, 13 if kind == "revenue" else 5)
    pages = sort_by_version(load(folder, "market_pages"))
    return [page for page in pages if page.kind == kind and page.period_no in periods]


@cache
def _get_latest_rows(folder, kind):
    latest_by_key = {}
    for page in _pages(folder, kind):
        key = page.board, year_of(page), page.period_no
        rows = [
            (page.page_id, t, r, *key, *fields.values())
            for t, r, fields in parse_page_rows(page)
        ]
        latest_by_key[key] = rows or latest_by_key.get(key, [])
    return [row for rows in latest_by_key.values() for row in rows]


def per_company(folder, kind):
    deduplicated = {}
    for row in sorted(
        _get_latest_rows(folder, kind), key=lambda row: (row[3], row[1], row[2])
    ):
        if row[6] is not None:
            deduplicated.setdefault(
                (row[6], row[4], row[5]), dict(zip(LABELS[kind], row[6:]))
            )
    return deduplicated


def _get_field_by_company(folder, kind, name):
    return {key: fields[name] for key, fields in per_company(folder, kind).items()}


def _sum_or_null(values):
    return apply_if_not_null(lambda *args: sum(args), *values)


def monthly_revenue(folder):
    return _get_latest_rows(folder, "revenue")


def market_balance_sheet(folder):
    return _get_latest_rows(folder, "balance")


def market_income_statement(folder):
    return _get_latest_rows(folder, "income")


def market_dividends(folder):
    latest_by_key = {}
    for page in sort_by_version(load(folder, "market_pages")):
        if page.kind == "dividend":
            key = page.board, year_of(page)
            cells = [
                (page.page_id, *parsed[:3], *key, *parsed[3:])
                for parsed in parse_page_rows(page)
            ]
            latest_by_key[key] = cells or latest_by_key.get(key, [])
    return [row for cells in latest_by_key.values() for row in cells]


def revenue_growth(folder):
    revenues = _get_field_by_company(folder, "revenue", "revenue")
    rows = []
    for (symbol, year, month), revenue in revenues.items():
        lagged_months = (divmod(year * 12 + month - 1 - lag, 12) for lag in range(13))
        history = [revenues.get((symbol, y, m + 1)) for y, m in lagged_months]
        growth_rates = [
            safe_divide(revenue, prior) - 1 if prior and prior > 0 else None
            for prior in history[1::11]
        ]
        rows.append(
            (symbol, year, month, revenue, *growth_rates, _sum_or_null(history[:12]))
        )
    return rows


def trailing_income(folder):
    incomes = _get_field_by_company(folder, "income", "net_income")
    rows = []
    for (symbol, year, season), income in incomes.items():
        prev_ytd = 0 if season == 1 else incomes.get((symbol, year, season - 1))
        prior_year = [incomes.get((symbol, year - 1, s)) for s in (4, season)]
        remainder = 0 if season == 4 else apply_if_not_null(sub, *prior_year)
        rows.append(
            (
                symbol,
                year,
                season,
                income,
                apply_if_not_null(sub, income, prev_ytd),
                apply_if_not_null(add, income, remainder),
            )
        )
    return rows


def market_fundamentals(folder):
    balances = per_company(folder, "balance")
    incomes = _get_field_by_company(folder, "income", "net_income")
    revenues = _get_field_by_company(folder, "revenue", "revenue")
    rows = []
    for key in balances.keys() | incomes.keys():
        symbol, year, season = key
        names = "assets", "liabilities", "equity", "capital"
        assets, liabilities, equity, capital = map(balances.get(key, {}).get, names)
        prior_equity = balances.get((symbol, year - 1, season), {}).get("equity")
        income = incomes.get(key)
        revenue = _sum_or_null(
            revenues.get((symbol, year, m + 1)) for m in range(3 * season)
        )
        ratios = (
            safe_divide(liabilities, assets),
            safe_divide(income, revenue),
            safe_divide(
                income, safe_divide(apply_if_not_null(add, equity, prior_equity), 2)
            ),
            safe_divide(
                apply_if_not_null(sub, assets, liabilities), safe_divide(capital, 10)
            ),
        )
        rows.append((*key, assets, equity, income, revenue, *ratios))
    return rows


def missing_revenue_months(folder):
    fetch_counts = Counter(
        (p.board, year_of(p), p.period_no) for p in _pages(folder, "revenue")
    )
    loaded = {row[3:6] for row in monthly_revenue(folder)}
    missing = []
    for board in {key[0] for key in fetch_counts}:
        first = min(key[1:] for key in fetch_counts if key[0] == board)
        last = max(key[1:] for key in fetch_counts)
        for year in range(first[0], last[0] + 1):
            for month in range(1, 13):
                if (
                    first <= (year, month) <= last
                    and (board, year, month) not in loaded
                ):
                    page_key = f"{year - 1911}_{month}" + ("_0" if year > 2009 else "")
                    missing.append(
                        (board, year, month, page_key, fetch_counts[board, year, month])
                    )
    return missing
