"""Brute-force reference implementations of the company statement and ratio queries."""

from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from itertools import pairwise
from operator import add, sub
from statistics import mean, median
from types import SimpleNamespace

from tests.brute_force import summaries
from tests.brute_force.basics import (
    parse_amount,
    sort_by_version,
    cell,
    daily_closes,
    try_decode,
    safe_divide,
    group_by,
    parse_html_tables,
    apply_if_not_null,
    load,
    market_tables,
    year_of,
)
from tests.support import run_sql
from tickerloom.plans.screening_sql import BREAKOUT_SCREEN

# Line item labels, in order of preference.
BALANCE = {
    "equity": ["權益總額", "權益總計"],
    "assets": ["資產總額", "資產總計"],
    "liabilities": ["負債總額", "負債總計"],
    "capital": ["股本合計", "股本"],
}
NET_INCOME = ["本期淨利（淨損）", "本期稅後淨利（淨損）"]
EPS = "基本每股盈餘"
INSIDERS = "全體董監持股合計"

RATIO_NAMES = [
    "return_on_equity",
    "payout_ratio",
    "dividend_yield",
    "price_earnings",
    "debt_ratio",
    "insider_holding_ratio",
    "net_worth_per_share",
]
NO_PAGE = SimpleNamespace(page_id=None, rows=[])


def extract_html_tables(folder):
    parsers = {
        "listing": lambda page: parse_html_tables(try_decode(page.raw_bytes, "cp950")),
        "market": market_tables,
        "statement": lambda page: parse_html_tables(page.html),
    }
    return [
        (
            source,
            page.page_id,
            table_idx,
            row.idx,
            len(row.cells),
            row.is_header,
            row.cells,
        )
        for source, parse in parsers.items()
        for page in load(folder, f"{source}_pages")
        for table_idx, table in enumerate(parse(page))
        for row in table
    ]


def _page_key(page):
    return page.symbol, page.kind, year_of(page), page.period_no


@cache
def _load_valid_pages(folder):
    valid_pages = []
    for page in sort_by_version(load(folder, "statement_pages")):
        table = (
            cell(parse_html_tables(page.html), 4 if page.kind == "holdings" else 1)
            or []
        )
        rows = [row for row in table if not row.is_header]
        if rows:
            valid_pages.append(SimpleNamespace(**vars(page), rows=rows))
    return valid_pages


@cache
def _get_latest_pages(folder):
    return {_page_key(page): page for page in _load_valid_pages(folder)}


def _find_value(page, labels, col_idx=1, occurrence=0):
    for label in labels:
        matches = [row.cells for row in page.rows if row.cells[0] == label]
        if matches:
            return parse_amount(cell(cell(matches, occurrence), col_idx))
    return None


def _extract_items(page, kind):
    if kind == "balance":
        return {item: _find_value(page, labels) for item, labels in BALANCE.items()}
    return {
        "net_income": _find_value(page, NET_INCOME),
        "eps": _find_value(page, [EPS], occurrence=1),
    }


def _get_financials(folder, symbol, year, season):
    balance, income = (
        _get_latest_pages(folder).get((symbol, kind, year, season), NO_PAGE)
        for kind in ("balance", "income")
    )
    financials = SimpleNamespace(
        **_extract_items(balance, "balance"), **_extract_items(income, "income")
    )
    financials.prior_equity = _find_value(balance, BALANCE["equity"], 3)
    financials.average_equity = safe_divide(
        apply_if_not_null(add, financials.equity, financials.prior_equity), 2
    )
    financials.shares = safe_divide(financials.capital, 10)
    financials.page_ids = balance.page_id, income.page_id
    return financials


def _get_reported_seasons(folder):
    return {
        (s, y, p)
        for s, kind, y, p in _get_latest_pages(folder)
        if kind in ("balance", "income")
    }


def _extract_dividend(page):
    return parse_amount(cell(page.rows[0].cells, 7)) if page.rows else None


def _compute_ratios(folder, symbol, year, season=4, n_months=12):
    """Return the average closing price followed by the seven ratios in RATIO_NAMES order."""
    financials = _get_financials(folder, symbol, year, season)
    pages = _get_latest_pages(folder)
    if season < 1:
        financials = _get_financials(folder, None, None, None)
    dividend = _extract_dividend(
        pages.get((symbol, "dividend", year, max(season, 0) or None), NO_PAGE)
    )
    holdings = pages.get((symbol, "holdings", year, max(n_months, 0) or None), NO_PAGE)
    closes = [
        close
        for day, close in daily_closes(folder).get(symbol, [])
        if day.year == year and day.month <= n_months
    ]
    avg_close = safe_divide(sum(closes), len(closes))
    return (
        avg_close,
        safe_divide(financials.net_income, financials.average_equity),
        safe_divide(dividend, financials.eps),
        safe_divide(dividend, avg_close),
        safe_divide(avg_close, financials.eps),
        safe_divide(financials.liabilities, financials.assets),
        safe_divide(
            safe_divide(_find_value(holdings, [INSIDERS]), 10), financials.shares
        ),
        safe_divide(
            apply_if_not_null(sub, financials.assets, financials.liabilities),
            financials.shares,
        ),
    )


def company_statements(folder):
    return [
        (*key, row.idx, row.cells, page.page_id)
        for key, page in _get_latest_pages(folder).items()
        for row in page.rows
    ]


def statement_line_items(folder):
    names = "equity prior_equity assets liabilities capital net_income eps average_equity shares"
    return [
        (*key, *map(vars(_get_financials(folder, *key)).get, names.split()))
        for key in _get_reported_seasons(folder)
    ]


def company_dividends(folder):
    return [
        (symbol, year, season, _extract_dividend(page), len(page.rows), page.page_id)
        for (symbol, kind, year, season), page in _get_latest_pages(folder).items()
        if kind == "dividend"
    ]


def insider_holdings(folder):
    return [
        (
            symbol,
            year,
            month,
            holdings := _find_value(page, [INSIDERS]),
            safe_divide(holdings, 10),
            page.page_id,
        )
        for (symbol, kind, year, month), page in _get_latest_pages(folder).items()
        if kind == "holdings"
    ]


def reporting_periods(folder):
    periods = []
    for request in load(folder, "ratio_requests"):
        year, as_of = year_of(request), request.as_of
        if year == as_of.year:
            n_months = as_of.month - 1 - (as_of.day <= 15)
            period = "current", n_months, n_months // 4
        else:
            period = ("past", 12, 4) if year < as_of.year else ("future", None, None)
        periods.append((request.request_id, request.symbol, year, year - 1911, *period))
    return periods


def _get_accepted_requests(folder):
    return [
        (request_id, symbol, year, season, n_months)
        for request_id, symbol, year, _, timing, n_months, season in reporting_periods(
            folder
        )
        if timing != "future"
    ]


def fundamental_ratios(folder):
    return [
        (*request, *_compute_ratios(folder, *request[1:]))
        for request in _get_accepted_requests(folder)
    ]


def annual_ratio_ranks(folder):
    groups = defaultdict(dict)
    for symbol, year, season in _get_reported_seasons(folder):
        for name, value in zip(RATIO_NAMES, _compute_ratios(folder, symbol, year)[1:]):
            if season == 4 and value is not None:
                groups[year, name][symbol] = value
    ranks = []
    for key, values in groups.items():
        rounded = {
            symbol: Decimal(repr(value)).quantize(
                Decimal("1e-6"), ROUND_HALF_UP, Context(prec=60)
            )
            for symbol, value in values.items()
        }
        for symbol, value in values.items():
            n_below = sum(other < rounded[symbol] for other in rounded.values())
            ranks.append(
                (
                    symbol,
                    *key,
                    value,
                    len(values),
                    n_below,
                    n_below / (len(values) - 1 or 1),
                )
            )
    return ranks


def ratio_quintile_returns(folder):
    quintiles = group_by(
        annual_ratio_ranks(folder), lambda row: (*row[1:3], 1 + 5 * row[5] // row[4])
    )
    rows = []
    for (year, name, quintile), members in quintiles.items():
        start_date, end_date = date(year + 1, 4, 1), date(year + 2, 3, 31)
        histories = (daily_closes(folder).get(member[0], []) for member in members)
        period_closes = (
            [close for day, close in history if start_date <= day <= end_date]
            for history in histories
        )
        returns = [
            float(closes[-1] / closes[0] - 1)
            for closes in period_closes
            if len(closes) > 1
        ]
        return_stats = (mean(returns), median(returns)) if returns else (None, None)
        rows.append((year, name, quintile, len(members), len(returns), *return_stats))
    return rows


def breakouts_with_fundamentals(folder):
    rows = []
    for symbol, day, close, *_ in run_sql(folder, BREAKOUT_SCREEN).rows:
        years = [
            y
            for s, y, season in _get_reported_seasons(folder)
            if (s, season) == (symbol, 4)
        ]
        year = max((year for year in years if year < day.year), default=None)
        rows.append(
            (symbol, day, close, year, *_compute_ratios(folder, symbol, year)[1:])
        )
    return rows


def daily_price_earnings(folder):
    annual_pages = [
        page
        for page in _load_valid_pages(folder)
        if (page.kind, page.period_no) == ("income", 4)
    ]
    pages_by_symbol = group_by(annual_pages, lambda page: page.symbol)
    rows = []
    for symbol, closes in daily_closes(folder).items():
        eps_reports = [
            (
                year_of(page),
                page.fetched_at,
                page.page_id,
                _extract_items(page, "income")["eps"],
            )
            for page in pages_by_symbol[symbol]
        ]
        for day, close in closes:
            available = [
                report
                for report in eps_reports
                if report[1].date() < day and report[3] is not None
            ]
            year, _, _, eps = max(available, default=[None] * 4)
            rows.append((symbol, day, close, year, eps, safe_divide(close, eps)))
    return rows


def missing_statement_pages(folder):
    request_counts = Counter(
        (symbol, kind, year, n_months if kind == "holdings" else season)
        for _, symbol, year, season, n_months in _get_accepted_requests(folder)
        for kind in ("balance", "income", "cash_flow", "dividend", "holdings")
    )
    fetch_counts = Counter(map(_page_key, load(folder, "statement_pages")))
    missing = []
    for key, n_requests in request_counts.items():
        symbol, kind, year, period = key
        if period >= 1 and key not in _get_latest_pages(folder):
            period_key = f"{period:02}" if kind == "holdings" else str(period)
            missing.append(
                (symbol, kind, year - 1911, period_key, n_requests, fetch_counts[key])
            )
    return missing


def statement_label_census(folder):
    known_labels = {"balance": sum(BALANCE.values(), []), "income": [*NET_INCOME, EPS]}
    pages_by_label = defaultdict(list)
    for page in _get_latest_pages(folder).values():
        for row in page.rows:
            if page.kind in known_labels and row.cells[0]:
                pages_by_label[page.kind, row.cells[0]].append(page)
    return [
        (
            kind,
            label,
            len(pages),
            len({page.page_id for page in pages}),
            len({page.symbol for page in pages}),
            min(map(year_of, pages)),
            max(map(year_of, pages)),
            label in known_labels[kind],
        )
        for (kind, label), pages in pages_by_label.items()
    ]


def statement_restatements(folder):
    return [
        (
            new.page_id,
            item,
            symbol,
            year,
            season,
            new.fetched_at,
            _extract_items(old, kind)[item],
            value,
        )
        for (symbol, kind, year, season), pages in group_by(
            _load_valid_pages(folder), _page_key
        ).items()
        if kind in ("balance", "income")
        for old, new in pairwise(pages)
        for item, value in _extract_items(new, kind).items()
        if value != _extract_items(old, kind)[item]
    ]


def statement_reconciliation(folder):
    differences = []
    for kind, items in (("balance", BALANCE), ("income", ["net_income"])):
        for key, row in summaries.per_company(folder, kind).items():
            financials = _get_financials(folder, *key)
            for item in items:
                company_value = getattr(financials, item)
                market_value = row[item]
                if apply_if_not_null(sub, company_value, market_value):
                    differences.append(
                        (
                            *key,
                            item,
                            company_value,
                            market_value,
                            company_value - market_value,
                        )
                    )
    return differences


def stream_statement_ratios(folder):
    rows = []
    for key in _get_reported_seasons(folder):
        fin = _get_financials(folder, *key)
        net_worth = safe_divide(
            apply_if_not_null(sub, fin.assets, fin.liabilities), fin.shares
        )
        ratios = (
            safe_divide(fin.net_income, fin.average_equity),
            safe_divide(fin.liabilities, fin.assets),
            net_worth,
        )
        rows.append((*key, *fin.page_ids, *ratios))
    return rows
