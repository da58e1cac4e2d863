"""Reference implementations of queries that span multiple archives and stores."""

from datetime import UTC, datetime
from functools import cache
from types import SimpleNamespace

from tests.brute_force import brokers, listings, summaries
from tests.brute_force.basics import (
    sort_by_version,
    cell,
    try_decode,
    group_by,
    parse_html_tables,
    load,
    year_of,
)
from tests.support import run_sql
from tickerloom.plans.quotes_sql import LOAD_DAILY_QUOTES

PERIODS = {"revenue": range(1, 13), "balance": range(1, 5), "income": range(1, 5)}


@cache
def _pages(folder):
    """Load all pages, oldest first per source, adding `key`, `content`, `text` and `n_rows`."""
    pages = []

    def add_page(page, source, key, content, text, n_rows):
        key = key and (source, *key)
        derived_fields = {
            "source": source,
            "key": key,
            "content": content,
            "text": text,
            "n_rows": n_rows,
        }
        pages.append(SimpleNamespace(**vars(page), **derived_fields))

    for page in sort_by_version(load(folder, "listing_pages")):
        text = try_decode(page.raw_bytes, "cp950")
        add_page(
            page,
            "listing",
            (page.board,),
            page.raw_bytes,
            text,
            len(listings.parse_listed_shares(page)),
        )
    for page in sort_by_version(load(folder, "market_pages")):
        has_valid_key = page.kind == "dividend" or page.period_no in PERIODS.get(
            page.kind, ()
        )
        key = (
            page.board,
            page.kind,
            year_of(page),
            page.period_no if page.kind in PERIODS else None,
        )
        text = try_decode(
            page.raw_bytes, "big5" if page.kind in ("revenue", "dividend") else "utf-8"
        )
        n_rows = len(summaries.parse_page_rows(page)) if has_valid_key else 0
        add_page(
            page, "market", key if has_valid_key else None, page.raw_bytes, text, n_rows
        )
    for page in sort_by_version(load(folder, "statement_pages")):
        table = (
            cell(parse_html_tables(page.html), 4 if page.kind == "holdings" else 1)
            or []
        )
        key = page.symbol, page.kind, year_of(page), page.period_no
        add_page(
            page,
            "statement",
            key,
            page.html,
            page.html,
            sum(not row.is_header for row in table),
        )
    return pages


def _get_current_page_ids(pages):
    return {page.key: page.page_id for page in pages if page.n_rows}


def page_archive_audit(folder):
    current_ids = _get_current_page_ids(_pages(folder))
    rows = []
    for page in _pages(folder):
        outcomes = {
            "bad_key": page.key is None,
            "no_content": page.content is None,
            "undecodable": page.text is None,
            "no_table": not parse_html_tables(page.text),
            "no_rows": not page.n_rows,
            "superseded": current_ids.get(page.key) != page.page_id,
            "standing": True,
        }
        outcome = next(name for name, applies in outcomes.items() if applies)
        rows.append(
            (page.source, page.page_id, outcome, page.n_rows, current_ids.get(page.key))
        )
    return rows


def load_financial_pages(folder):
    pages = [page for page in _pages(folder) if page.source != "listing"]
    previous_ids = _get_current_page_ids(
        page for page in pages if page.fetched_at < datetime(2024, 7, 3, tzinfo=UTC)
    )
    current_ids = _get_current_page_ids(pages)
    rows = []
    for page in pages:
        if current_ids.get(page.key) == page.page_id:
            previous_id = previous_ids.get(page.key)
            outcome = {None: "added", page.page_id: "kept"}.get(previous_id, "replaced")
            rows.append(
                (
                    page.source,
                    page.page_id,
                    *page.key[1:],
                    page.n_rows,
                    previous_id,
                    outcome,
                )
            )
    return rows


def export_stores(folder):
    bars = [
        (bar[0], bar[1], bar[5], bar[6])
        for bar in run_sql(folder, LOAD_DAILY_QUOTES).rows
    ]
    existing_trades = load(folder, "broker_trades")
    trades = [
        (t.symbol, t.trade_date, t.price, t.buy + t.sell) for t in existing_trades
    ]
    trades += [
        (t[0], t[1], t[4], t[5] + t[6]) for t in brokers.load_broker_reports(folder)
    ]
    manifest = []
    for symbol, rows in group_by(
        listings.build_symbol_list(folder), lambda row: row[0]
    ).items():
        name = min((name for _, name in rows if name), default=None)
        manifest.append(("symbols", symbol, len(rows), name, None, None, None, None))
    for dataset, dataset_rows in (("prices", bars), ("brokers", trades)):
        for symbol, rows in group_by(dataset_rows, lambda row: row[0]).items():
            _, days, prices, shares = zip(*rows)
            aggregates = min(days), max(days), sum(prices), sum(shares)
            manifest.append((dataset, symbol, len(rows), None, *aggregates))
    return manifest
