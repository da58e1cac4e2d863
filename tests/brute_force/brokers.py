"""Reference implementations of the broker report queries and money-flow PageRank."""

import csv
import io
import re
from collections import Counter
from datetime import date, timedelta
from functools import cache
from types import SimpleNamespace

from tests.brute_force.basics import (
    cell,
    decimal,
    try_decode,
    group_by,
    parse_integer,
    load,
)
from tests.support import run_sql
from tickerloom.plans.quotes_sql import NORMALIZE_QUOTES


def _parse_date(text):
    try:
        matches_format = re.fullmatch("[0-9]{4}/[0-9]{2}/[0-9]{2}", text or "")
        return date(*map(int, text.split("/"))) if matches_format else None
    except ValueError:
        return None


def _parse_records(text):
    """Return `(branch_code, broker, price, buy, sell)` per record, or None if any is malformed."""
    lines = io.StringIO(text).readlines()[3:]
    records = []
    try:
        for cells in csv.reader(lines):
            for fields in (cells[1:5], cells[7:11]):
                if cell(fields, 0):
                    price, buy, sell = (
                        cell(fields, position) for position in (1, 2, 3)
                    )
                    numbers = (
                        decimal(price, 14),
                        parse_integer(buy),
                        parse_integer(sell),
                    )
                    records.append((fields[0][:4], fields[0][4:], *numbers))
    except csv.Error:
        return None
    return None if any(None in record for record in records) else records


@cache
def _load_reports(folder):
    """Load all reports in arrival order, adding `day`, `records` and `problem`."""
    reports = []
    for report in sorted(
        load(folder, "broker_reports"), key=lambda r: (r.fetched_at, r.report_id)
    ):
        trade_date = _parse_date(report.report_date)
        text = try_decode(report.raw_bytes, "big5hkscs")
        records = _parse_records(text or "")
        checks = {
            "bad_date": trade_date is None,
            "bad_bytes": text is None,
            "bad_record": records is None,
            "no_data": not records,
        }
        problem = next((name for name, applies in checks.items() if applies), None)
        reports.append(
            SimpleNamespace(
                **vars(report),
                day=(report.symbol, trade_date),
                records=[] if problem else records,
                problem=problem,
            )
        )
    return reports


def _compute_totals(records):
    return len(records), sum(r[-2] for r in records), sum(r[-1] for r in records)


def _stored(folder):
    trades_by_key = group_by(
        load(folder, "broker_trades"), lambda row: (row.symbol, row.trade_date)
    )
    return {
        key: _compute_totals([(row.buy, row.sell) for row in rows])
        for key, rows in trades_by_key.items()
    }


def _load_watchlist_symbols(folder):
    return {row.symbol for row in load(folder, "watchlist")} - {None}


def _classify_reports(folder):
    watchlist = _load_watchlist_symbols(folder)
    stored_totals = _stored(folder)
    loaded_keys = set()
    for report in _load_reports(folder):
        if report.problem:
            yield report, report.problem
        elif report.symbol not in watchlist:
            yield report, "not_watched"
        elif report.day in stored_totals:
            yield report, "already_stored"
        else:
            yield report, "duplicate" if report.day in loaded_keys else "loaded"
            loaded_keys.add(report.day)


def _get_loaded_reports(folder):
    return [
        report for report, outcome in _classify_reports(folder) if outcome == "loaded"
    ]


def parse_broker_reports(folder):
    return [
        (report.report_id, record_no, *report.day, *record)
        for report in _load_reports(folder)
        for record_no, record in enumerate(report.records, 1)
    ]


def broker_report_audit(folder):
    return [
        (r.report_id, *r.day, outcome, len(r.records))
        for r, outcome in _classify_reports(folder)
    ]


def load_broker_reports(folder):
    return [
        (*report.day, record_no, *record[1:], report.report_id)
        for report in _get_loaded_reports(folder)
        for record_no, record in enumerate(report.records, 1)
    ]


def ingest_broker_stream(folder):
    new_rows = [
        (*r.day, *_compute_totals(r.records), r.report_id)
        for r in _get_loaded_reports(folder)
    ]
    return new_rows + [(*key, *totals, None) for key, totals in _stored(folder).items()]


def repair_broker_days(folder):
    stored_totals, repairs = _stored(folder), []
    for key, reports in group_by(
        _load_reports(folder), lambda report: report.day
    ).items():
        largest_report = max(reports, key=lambda report: len(report.records))
        if key in stored_totals and len(largest_report.records) > stored_totals[key][0]:
            repairs.append(
                (
                    *key,
                    largest_report.report_id,
                    *stored_totals[key],
                    *_compute_totals(largest_report.records),
                )
            )
    return repairs


def stream_report_coverage(folder):
    watchlist = _load_watchlist_symbols(folder)
    rows = []
    dated_reports = [
        report
        for report in _load_reports(folder)
        if report.symbol in watchlist and report.day[1]
    ]
    for day, reports in group_by(dated_reports, lambda report: report.day[1]).items():
        n_late = sum(report.fetched_at.date() > day for report in reports)
        n_covered = len({report.symbol for report in reports if report.records})
        rows.append((day, len(reports), n_late, n_covered, n_covered / len(watchlist)))
    return rows


def stream_quote_broker_match(folder):
    landed_at_by_file = {
        file.file_id: file.landed_at for file in load(folder, "quote_files")
    }
    reports_by_key = group_by(
        (r for r in _load_reports(folder) if r.records), lambda report: report.day
    )
    matches = []
    for quote in run_sql(folder, NORMALIZE_QUOTES).rows:
        file_id, record_no, day, is_weekend, symbol, *_, volume, rejected = quote
        for report in [] if is_weekend or rejected else reports_by_key[symbol, day]:
            if abs(report.fetched_at - landed_at_by_file[file_id]) <= timedelta(
                hours=24
            ):
                _, buy, sell = _compute_totals(report.records)
                match_key = report.report_id, file_id, record_no, symbol, day
                matches.append((*match_key, volume, buy, sell, volume == buy == sell))
    return matches


def money_flow_rank(folder):
    net_flows = Counter()
    for row in load(folder, "broker_trades"):
        net_flows[("broker", row.broker), ("symbol", row.symbol)] += row.price * (
            row.buy - row.sell
        )
    nodes = {node for pair in net_flows for node in pair}
    edges = [
        (*pair[:: 1 if value > 0 else -1], float(abs(value)))
        for pair, value in net_flows.items()
    ]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight

    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_share = sum(
            scores[node] / len(nodes) for node in nodes if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_share)
        for source, target, weight in edges:
            if weight:
                contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(*node, score) for node, score in scores.items()]
