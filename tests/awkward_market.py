"""Generate a small market dataset of edge cases: ties, duplicates, blanks, hot keys and bad input.

All names, figures and corrupted documents are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.brute_force.statements import BALANCE, EPS, INSIDERS, NET_INCOME
from tests.brute_force.summaries import LABELS

HOT_SYMBOL = "0007"
SYMBOLS = [
    HOT_SYMBOL,
    "0073",
    "1101",
    "1102",
    "2330",
    "2331",
    "3008",
    "4100",
    "5200",
    "6300",
]
BROKERS = ["甲證券", "甲證券 ", "乙　證券", "Ab, Ltd", "ab", "", "邨豐", "𠀀", "￥"] + [
    f"券商{number:02}" for number in range(36)
]
DAYS = [
    day for n in range(330) if (day := date(2023, 6, 1) + timedelta(n)).weekday() < 5
]
NEW_DAYS = [DAYS[-1] + timedelta(n) for n in range(-2, 8)]

BAD_NUMBERS = [
    "--",
    "NaN",
    "1,200",
    "1e3",
    "+5",
    ".5",
    "5.",
    " ",
    "１２",
    "5\t",
    "9" * 25,
]
BAD_BODIES = [
    None,
    "",
    "null",
    '{"Code": "1101"}',
    '[{"Code": "1',
    "[1]",
    "[{}, null]",
    "[{}] x",
]
BAD_PAGES = [None, "", "<h3>busy</h3>", "<table><tr><td>only a title</td></tr></table>"]


def generate_tables(seed):
    """Return the rows of each standard table as tuples, keyed by table name."""
    rng = random.Random(seed)
    bars = _generate_bars(rng)
    tables = {
        "daily_bars": bars,
        "broker_trades": _generate_trades(rng, bars),
        "watchlist": _generate_watchlist(),
    }
    tables_needing_ids = {
        "ratio_requests": _generate_requests(rng),
        "quote_responses": _generate_responses(rng, bars),
        "quote_files": _generate_quote_files(rng, bars),
        "broker_reports": _generate_reports(rng),
        "listing_pages": _generate_listing_pages(rng),
        "market_pages": _generate_market_pages(rng),
        "statement_pages": _generate_statement_pages(rng),
    }
    for name, rows in tables_needing_ids.items():
        rng.shuffle(rows)
        tables[name] = [(row_id, *row) for row_id, row in enumerate(rows, 1)]
    tables["quote_files"] += _generate_replays(rng, tables["quote_files"])
    return tables


def _random_timestamp(rng, day):
    """Pick from a small set of timestamps, so that ties and exact 24-hour gaps are common."""
    midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return midnight + timedelta(
        hours=rng.choice([0, 0, 12, 24, 36]), microseconds=-rng.randrange(2)
    )


def _random_symbol(rng):
    return HOT_SYMBOL if rng.random() < 0.3 else rng.choice([*SYMBOLS, "9999", ""])


def _random_roc_or_gregorian_year(rng, year):
    return year - rng.choice([0, 1911])


def _generate_bars(rng):
    bars = {}

    def add_bar(symbol, day, close):
        prices = [
            close + rng.randint(-40, 40),
            close + 41 + rng.randrange(900),
            close - 41,
            close,
        ]
        if rng.random() < 0.03:
            prices[rng.randrange(3)] = rng.choice([0, -5, 1, close * 3])
        prices = tuple(Decimal(price) / 100 for price in prices)
        volume = rng.choice([0, -1] + [1000 * rng.randint(1, 9)] * 30)
        bars.setdefault((symbol, prices), (symbol, day, *prices, volume))

    for symbol in SYMBOLS[:-2] + ["", "73", "87113L"]:
        phase = rng.random() * 7
        n_days = rng.choice([70, 130, len(DAYS), len(DAYS)])
        for step, day in enumerate(DAYS if symbol == HOT_SYMBOL else DAYS[-n_days:]):
            for _ in range(
                rng.randint(1, 6)
                if symbol == HOT_SYMBOL
                else rng.choice([0, 2] + [1] * 25)
            ):
                close = round(
                    2000
                    + 2 * step
                    + 150 * math.sin(step / 6 + phase)
                    + rng.gauss(0, 40)
                )
                add_bar(
                    symbol,
                    day,
                    rng.choice([0, -100, close * 2] + [close // 10 * 10] * 200),
                )
    for day in DAYS[-90:]:
        add_bar("5200", day, 1010)
        add_bar("6300", day, 1100 if day >= DAYS[-2] else 1000)
    for step, day in enumerate(DAYS[-100:]):
        split_factor = 1 if step < 30 else 1.5 if step < 60 else 3
        add_bar("split", day, int((6000 + step + 600 * (step > 97)) / split_factor))
    for day in DAYS[:4]:
        add_bar("tiny", day, 500)
        add_bar("blank", day, 0)
    return rng.sample(list(bars.values()), len(bars))


def _generate_trades(rng, bars):
    trades = []
    for day in DAYS[-28:]:
        for _ in range(150):
            shares = [
                rng.choice([0, 0, 1000, 1000, 2000, 37, 50_000]) for _ in range(2)
            ]
            shares[0] = -1000 if rng.random() < 0.01 else shares[0]
            price = Decimal(rng.choice([0, -100] + [2300, 2400, 2405, 2500] * 20)) / 100
            broker = rng.choice(BROKERS[:6] if rng.random() < 0.3 else BROKERS)
            trades += [(_random_symbol(rng), day, broker, price, *shares)] * rng.choice(
                [1, 1, 1, 2]
            )
    for symbol, day, *_, close, volume in bars:
        if symbol == "73" and day in DAYS[-20::2]:
            trades += [
                (symbol, day, "甲證券", close, volume, 0),
                (symbol, day, "ab", close, 0, volume),
            ]
    return trades + [("1101", DAYS[-3], "idle", Decimal(20), 0, 0)]


def _generate_watchlist():
    edge_cases = [
        (None, "無"),
        ("", None),
        (" 1101", "padded"),
        ("9999", None),
        ("tiny", "小"),
    ]
    duplicates = [
        (HOT_SYMBOL, "𠀀"),
        (HOT_SYMBOL, "￥"),
        (HOT_SYMBOL, None),
        ("6300", "六"),
        ("split", "分"),
    ]
    return (
        [(symbol, f"名{symbol}") for symbol in SYMBOLS[1:] if symbol != "2330"]
        + edge_cases
        + duplicates
    )


def _generate_requests(rng):
    days = [
        date(y, m, d) for y in (2023, 2024) for m in (1, 2, 5, 9, 12) for d in (15, 16)
    ]
    return [
        (
            _random_symbol(rng),
            _random_roc_or_gregorian_year(rng, rng.randint(2022, 2025)),
            rng.choice(days),
        )
        for _ in range(200)
    ]


def _generate_quote_body(rng, bars):
    if rng.random() < 0.2:
        return rng.choice([*BAD_BODIES, "[]", " [ {} ] "])
    keys = [
        "Code",
        "OpeningPrice",
        "HighestPrice",
        "LowestPrice",
        "ClosingPrice",
        "TradeVolume",
    ]
    recent_bars = [bar for bar in bars if bar[1] >= NEW_DAYS[0]]
    records = []
    for _ in range(rng.randint(1, 12)):
        close = rng.choice(["24", "24.0", " 24.00004 ", "24.00005", "030", "31", "-1"])
        values = [
            _random_symbol(rng),
            "24",
            "32",
            "20",
            close,
            rng.choice(["1000", "2000"]),
        ]
        if rng.random() < 0.3:
            symbol, _, *ohlcv = rng.choice(recent_bars)
            values = [symbol, *map(str, ohlcv)]
        record = dict(zip(keys, values), Name="名", code="ignored")
        if rng.random() < 0.3:
            record[rng.choice(keys)] = rng.choice(
                [*BAD_NUMBERS, "", "", None, None, "10.5"]
            )
        if rng.random() < 0.05:
            del record[rng.choice(keys)]
        records.append(record)
    return json.dumps(records, indent=rng.choice([None, 1]))


def _generate_quote_files(rng, bars):
    bad_names = [
        "trading_2024-02-30",
        "trading_2024-4-1",
        "Trading_{}",
        "trading_{}.tmp",
    ]
    names = [*bad_names, "trading_{}\n", "trading_0000-01-03"] + ["trading_{}"] * 30
    return [
        (
            rng.choice("AB"),
            rng.choice(names).format(day),
            _random_timestamp(rng, landed_date),
            _generate_quote_body(rng, bars),
        )
        for day in NEW_DAYS
        for landed_date in [day] * 6 + [NEW_DAYS[-1]]
    ]


def _generate_replays(rng, files):
    """Generate duplicate snapshots that land at the same time or later, mostly under other dates."""
    days = [DAYS[20], DAYS[-10], *NEW_DAYS]
    return [
        (
            file_id,
            board,
            f"trading_{rng.choice(days)}",
            landed_at + timedelta(rng.randrange(2)),
            body,
        )
        for file_id, (_, board, _, landed_at, body) in enumerate(
            files[:10] * 2, len(files) + 1
        )
    ]


def _generate_responses(rng, bars):
    valid_format = "{:%a, %d %b %Y} 21:00:00 GMT"
    invalid_formats = [
        "",
        "{}",
        "Fri, 31 Apr 2024 21:00:00 GMT",
        "{:%a, %d %b %Y} 25:00:00 GMT",
        valid_format + " ",
    ]
    header_formats = (
        invalid_formats + ["Mon, {:%d %b %Y} 00:00:00 GMT"] * 3 + [valid_format] * 20
    )
    return [
        (
            rng.choice(["A", "A", "B", ""]),
            _random_timestamp(rng, day),
            rng.choice([None, 503] + [200] * 12),
            rng.choice(header_formats).format(day) if rng.random() < 0.95 else None,
            _generate_quote_body(rng, bars),
        )
        for day in NEW_DAYS[4:] * 8
    ]


def _generate_report_bytes(rng):
    if rng.random() < 0.15:
        return rng.choice(
            [None, b"", "查無資料".encode("big5"), b"a\nb\nc\n1,\xff,1,1,1", b"a\nb\nc"]
        )

    def make_record():
        broker = rng.choice(
            ["1020甲證券", '"9A00Ab, ""X"""', "5E22邨豐  ", "12", " ", "1020功", ""]
        )
        numbers = [
            rng.choice(["24.5", " 24.55555 ", "-1"]),
            "1000",
            rng.choice(["1000", " 0"]),
        ]
        if rng.random() < 0.03:
            numbers[rng.randrange(3)] = f'"{rng.choice([*BAD_NUMBERS, ""])}"'
        return ",".join(["1", broker, *numbers])

    lines = [
        rng.choice([f"{make_record()},,{make_record()}", make_record(), ""])
        for _ in range(rng.choice([1, 3, 25]))
    ]
    text = rng.choice(["\r\n", "\n"]).join(
        ["券商", '代號,="1101"', rng.choice(["序", ""]), *lines]
    )
    return text.encode("big5hkscs")[: rng.choice([None] * 15 + [-3])]


def _generate_reports(rng):
    date_formats = ["", "2024/04/31", "113/04/25", "0113/04/25", "2024/4/25", "{}"] + [
        "{:%Y/%m/%d}"
    ] * 50
    return [
        (
            _random_symbol(rng),
            rng.choice(date_formats).format(day) if rng.random() < 0.98 else None,
            _random_timestamp(rng, day),
            _generate_report_bytes(rng),
        )
        for day in NEW_DAYS[:6] * 30
    ]


def _render_html_table(rng, body, headers=()):
    """Render rows of text as an HTML table in a randomly chosen markup style."""
    cell_template = rng.choice(
        [
            "<{tag}>{text}</{tag}>",
            "<{tag}>{text}</{tag}>",
            "<{upper} class='a>b' align=right>\n{text}&nbsp;</{upper}> ",
            "<{tag}>　<b>{text}</b><!-- <td>no</td> -->",
        ]
    )
    row_template = rng.choice(["<tr>{}</tr>\n", "<TR>{}", "<tr></tr><tr>{}</tr>"])

    def render_rows(rows, tag):
        return "".join(
            row_template.format(
                "".join(
                    cell_template.format(tag=tag, upper=tag.upper(), text=text)
                    for text in row
                )
            )
            for row in rows
        )

    header_html = render_rows(headers, "th")
    if headers and rng.random() < 0.3:
        header_html = (
            f"<thead>{render_rows(headers, 'td')}{rng.choice(['</thead>', '<tbody>'])}"
        )
    empty_table = rng.choice(
        ["", "", "<table><tr><td>&nbsp;</td></tr></table>", "<table></table>"]
    )
    return f"{empty_table}<table>{header_html}{render_rows(body, 'td')}</table>\n"


def _encode_html(rng, html, charset):
    if rng.random() < 0.15:
        html = rng.choice(BAD_PAGES)
    if html is None:
        return None
    return html.encode(charset, "xmlcharrefreplace") + (
        b"\xff" if rng.random() < 0.03 else b""
    )


def _random_amount(rng):
    typical_amounts = [f"{rng.choice([5, 10, 10, 1234, -40]) * 1000:,}"] * 25
    return rng.choice(
        [*typical_amounts, "0", "0", "", "--", "(5)", "1.23455", "9" * 21]
    )


def _generate_listing_pages(rng):
    pages = []
    for page_idx in range(30):
        rows = [
            [rng.choice(["代號", "1234　title"]), "", "", "", "", "ESVUFR"],
            ["普通股"],
        ]
        for symbol in rng.choices([*SYMBOLS, "9999"], k=25):
            name = rng.choice(
                [f"名{symbol}"] * 8
                + ["A &amp; B, &quot;C&quot;", "恒\\裏", "&#131072;"]
            )
            industry = rng.choice([["電子", "食品"][int(symbol) % 2]] * 9 + [""])
            cfi_code = rng.choice(["ESVUFR"] * 9 + ["esvufr", "RWSCCA"])
            rows.append(
                [
                    f"{symbol}　{name}",
                    "ZZ",
                    "2022/01/03",
                    "主板",
                    industry,
                    cfi_code,
                    "",
                ]
            )
        html = _render_html_table(rng, rows).replace(
            "</table>\n", "<tr><td colspan=7>ESVUFR</table>"
        )
        fetched_at = _random_timestamp(rng, DAYS[page_idx // 3 * 20])
        pages.append((rng.choice("AAAB"), fetched_at, _encode_html(rng, html, "cp950")))
    return pages + [("C", _random_timestamp(rng, DAYS[0]), None)]


def _generate_company_rows(rng, header):
    def make_cell(label, symbol):
        if label in ("公司代號", "代號"):
            return symbol
        return (
            rng.choice(["名", "", "恒"]) if label == "公司名稱" else _random_amount(rng)
        )

    symbols = rng.choices([*SYMBOLS[:3], HOT_SYMBOL, "", "合計"], k=6)
    return [[make_cell(label, symbol) for label in header] for symbol in symbols]


def _generate_revenue_table(rng):
    extra_labels = [f"欄{i % 3}" for i in range(rng.choice([2, 3, 7, 8, 8, 9]))]
    header = [
        "公司代號",
        *rng.sample(["公司名稱", "當月營收", *extra_labels], len(extra_labels) + 2),
    ]
    body = _generate_company_rows(rng, header)
    titles = ["單月"] * len(header)
    layouts = [([titles, header], body)] * 4 + [
        ([], [header, *body]),
        ([header], body),
        ([], body),
    ]
    headers, body = rng.choice(layouts + [([titles, header, titles], body)])
    table = _render_html_table(rng, body, headers)
    return rng.choice(
        [table, f"<table><tr><th>產業<th>千元<tr><td colspan=2>{table}</table>"]
    )


def _generate_season_table(rng, kind):
    header = [
        label
        for labels in LABELS[kind].values()
        for label in rng.choices(labels.split(), k=rng.choice([0, 2, 2] + [1] * 9))
    ]
    header += ["其他"] * (rng.choice([10, 11, 11, 14]) - len(header))
    rng.shuffle(header)
    headers = rng.choice([[header]] * 5 + [[["題"], header], [header, ["題"]], []])
    return _render_html_table(rng, _generate_company_rows(rng, header), headers)


def _generate_dividend_table(rng):
    header = (["公司代號", "公司名稱"] + ["現金", "股票", ""] * 7)[
        : rng.choice([5, 6, 8, 20, 21])
    ]
    headers = rng.choice([[], [header], [["期間"], header]])
    merged_cells_html = (
        "<tr><td rowspan=2>甲<td colspan='2' ROWSPAN=\"9\">乙<td>丙<tr><td>丁</table>"
    )
    return _render_html_table(
        rng, _generate_company_rows(rng, header)[:2], headers
    ).replace("</table>\n", merged_cells_html)


def _generate_market_pages(rng):
    table_specs = {
        "revenue": (_generate_revenue_table, 13),
        "balance": (lambda rng: _generate_season_table(rng, "balance"), 5),
        "income": (lambda rng: _generate_season_table(rng, "income"), 5),
        "dividend": (_generate_dividend_table, 0),
    }
    pages = [("C", "revenue", 98, 11, _random_timestamp(rng, DAYS[0]), None)]
    for kind, (make_table, out_of_range_period) in table_specs.items():
        charset = "big5" if kind in ("revenue", "dividend") else "utf-8"
        for year in (2022, 2023):
            for period in [None, *range(out_of_range_period + 1)]:
                for board in rng.choices("AAB", k=3):
                    raw_bytes = _encode_html(
                        rng, "".join(make_table(rng) for _ in range(3)), charset
                    )
                    report_year = _random_roc_or_gregorian_year(rng, year)
                    pages.append(
                        (
                            board,
                            kind,
                            report_year,
                            period,
                            _random_timestamp(rng, DAYS[0]),
                            raw_bytes,
                        )
                    )
    return pages


def _generate_statement(rng, kind):
    if rng.random() < 0.12:
        return rng.choice(BAD_PAGES)
    labels = {
        "balance": sum(BALANCE.values(), []),
        "income": [*NET_INCOME, EPS, EPS, EPS],
        "holdings": [INSIDERS],
    }.get(kind, ["決議"])
    widths = [1, 2] + [9 if kind == "dividend" else 5] * 20
    body = [
        [label, *(_random_amount(rng) for _ in range(rng.choice(widths) - 1))]
        for label in rng.choices(
            [*labels, "", "本期淨利(淨損)"], k=rng.choice([0, 2] + [12] * 9)
        )
    ]
    title_tables = _render_html_table(rng, [["公司"]]) * (
        4 if kind == "holdings" else 1
    )
    return title_tables + _render_html_table(
        rng, body, rng.choice([[], [["項目"], ["金額"]]])
    )


def _generate_statement_pages(rng):
    pages = []
    for kind in (
        ["balance", "income"] * 130 + ["dividend", "holdings"] * 80 + ["cash_flow"] * 20
    ):
        period = rng.choice(
            [0, 3, 4, 8] + [12] * 6 if kind == "holdings" else [0, 1, 2] + [4] * 6
        )
        report_year = _random_roc_or_gregorian_year(rng, rng.randint(2022, 2024))
        fetched_at = _random_timestamp(rng, rng.choice(DAYS[::40]))
        pages.append(
            (
                _random_symbol(rng),
                kind,
                report_year,
                period,
                fetched_at,
                _generate_statement(rng, kind),
            )
        )
    return pages
