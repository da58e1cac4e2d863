"""Reference implementations of the security listing queries and price queries that use them."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise
from statistics import correlation, mean, median

from tests.brute_force.basics import (
    sort_by_version,
    cell,
    daily_closes,
    try_decode,
    group_by,
    parse_html_tables,
    load,
)
from tests.support import run_sql
from tickerloom.plans.screening_sql import BREAKOUT_HISTORY


def parse_listed_shares(page):
    tables = parse_html_tables(try_decode(page.raw_bytes, "cp950"), spans=False)
    rows = [row.cells for table in tables for row in table][1:]
    return [(c[0][:4], c[0][5:], c[4]) for c in rows if cell(c, 5) == "ESVUFR"]


def _load_valid_pages(folder):
    """Return each board's `(page, shares)` pairs, oldest first, skipping pages with no shares."""
    pages_by_board = defaultdict(list)
    for page in sort_by_version(load(folder, "listing_pages")):
        if shares := parse_listed_shares(page):
            pages_by_board[page.board].append((page, shares))
    return pages_by_board


def build_symbol_list(folder):
    return [
        share[:2]
        for pages in _load_valid_pages(folder).values()
        for share in pages[-1][1]
    ]


def symbol_history(folder):
    history = []
    for board, pages in _load_valid_pages(folder).items():
        versions, previous = defaultdict(list), {}
        for page, shares in pages:
            current = {symbol: attributes for symbol, *attributes in reversed(shares)}
            for symbol in previous:
                if previous[symbol] != current.get(symbol):
                    versions[symbol][-1][6] = page.fetched_at
            for symbol in current:
                if current[symbol] != previous.get(symbol):
                    version_no = len(versions[symbol]) + 1
                    change_type = (
                        "listed"
                        if version_no == 1
                        else "changed" if symbol in previous else "relisted"
                    )
                    version = [
                        board,
                        symbol,
                        version_no,
                        *current[symbol],
                        page.fetched_at,
                        None,
                        change_type,
                    ]
                    versions[symbol].append(version)
            previous = current
        history += [
            tuple(version)
            for symbol_versions in versions.values()
            for version in symbol_versions
        ]
    return history


def listed_breakouts(folder):
    versions = group_by(sorted(symbol_history(folder)), lambda v: v[1])
    rows = []
    for breakout in run_sql(folder, BREAKOUT_HISTORY).rows:
        symbol, _, day, *_ = breakout
        for board, _, _, name, industry, valid_from, valid_to, _ in versions[symbol]:
            if valid_from.date() <= day and (valid_to is None or day < valid_to.date()):
                rows.append((*breakout, board, name, industry))
                break
    return rows


def industry_returns(folder):
    returns = defaultdict(list)
    for symbol, versions in group_by(symbol_history(folder), lambda v: v[1]).items():
        industry = max(sorted(versions), key=lambda v: (v[5], v[2]))[4]
        month_end_closes = {
            day.replace(day=1): close
            for day, close in daily_closes(folder).get(symbol, [])
        }
        for month, close in month_end_closes.items():
            previous_close = month_end_closes.get((month - timedelta(1)).replace(day=1))
            if previous_close:
                returns[industry, month].append(float(close / previous_close - 1))
    return [
        (
            *key,
            len(values),
            sum(value > 0 for value in values),
            mean(values),
            median(values),
        )
        for key, values in returns.items()
    ]


def daily_returns(folder):
    return {
        symbol: {
            day: float(Fraction(b) / Fraction(a)) - 1
            for (_, a), (day, b) in pairwise(closes)
        }
        for symbol, closes in daily_closes(folder).items()
    }


def compute_peer_correlations(folder):
    """Return `(n_days, correlation)` for every comparable peer, keyed by board and symbol."""
    returns = daily_returns(folder)
    peers = defaultdict(dict)
    for board, pages in _load_valid_pages(folder).items():
        board_symbols = {share[0] for share in pages[-1][1]} & returns.keys()
        for symbol in board_symbols:
            for peer in board_symbols - {symbol}:
                common_days = returns[symbol].keys() & returns[peer].keys()
                xs, ys = (
                    [returns[name][day] for day in common_days]
                    for name in (symbol, peer)
                )
                if len(common_days) >= 63 and len(set(xs)) > 1 and len(set(ys)) > 1:
                    peers[board, symbol][peer] = len(common_days), correlation(xs, ys)
    return peers
