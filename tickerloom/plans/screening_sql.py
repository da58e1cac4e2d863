"""DuckDB SQL reference queries for `plans.screening`, written for clarity rather than scale."""

from tickerloom.plans.prices_sql import SPLIT_ADJUSTED_BARS

BAR_ORDER = "trade_date, open_price, high_price, low_price, close_price"


def build_screen_sql(bars: str = "daily_bars", short: int = 5, long: int = 63) -> str:
    """Build a subquery that adds moving averages and the three screen conditions to `bars`."""
    return f"""(
    WITH summed AS (
        SELECT *, CAST(row_number() OVER w AS INT) AS bar_no,
            CASE WHEN row_number() OVER w >= {short}
                THEN sum(ticks) OVER (w ROWS {short - 1} PRECEDING) END AS short_sum,
            CASE WHEN row_number() OVER w >= {long}
                THEN sum(ticks) OVER (w ROWS {long - 1} PRECEDING) END AS long_sum
        FROM (SELECT *, CAST(CAST(close_price AS DECIMAL(30, 4)) * 10000 AS HUGEINT) AS ticks
              FROM {bars})
        WINDOW w AS (PARTITION BY symbol ORDER BY {BAR_ORDER})
    ), fitted AS (
        SELECT *, min(short_sum) OVER (w ROWS 4 PRECEDING) AS lowest,
            count(x) OVER w * sum(x * short_sum) OVER w
                - sum(x) OVER w * sum(short_sum) OVER w AS rise,
            count(x) OVER w * sum(x * x) OVER w - sum(x) OVER w * sum(x) OVER w AS spread,
            bar_no = count(*) OVER (PARTITION BY symbol) AS is_last
        FROM (SELECT *, CASE WHEN bar_no >= {short} THEN CAST(bar_no AS HUGEINT) END AS x
              FROM summed)
        WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)
    )
    SELECT *, is_above AND is_rising AND has_dip AS passes
    FROM (
        SELECT *, short_sum / {short * 10000} AS short_mean, long_sum / {long * 10000} AS long_mean,
            rise / nullif(spread, 0) / {short * 10000} AS slope,
            coalesce(short_sum * {long} > long_sum * {short}, false) AS is_above,
            coalesce(rise > 0, false) AS is_rising,
            coalesce(lowest * {long} < long_sum * {short}, false) AS has_dip
        FROM fitted))"""


_SCREENED = f"WITH screened AS {build_screen_sql()}"
_WATCHED = "symbol IN (SELECT symbol FROM watchlist)"
_MEANS = "short_mean AS ma5, long_mean AS ma63"

MOVING_AVERAGES = f"""{_SCREENED}
SELECT symbol, bar_no, trade_date, close_price, {_MEANS} FROM screened"""

BREAKOUT_HISTORY = f"{MOVING_AVERAGES} WHERE passes"

BREAKOUT_SCREEN = f"""{_SCREENED}
SELECT symbol, trade_date, close_price, {_MEANS}, slope
FROM screened WHERE is_last AND passes AND {_WATCHED}"""

SCREEN_DIAGNOSTICS = f"""{_SCREENED}
SELECT symbol, CAST(bar_no AS BIGINT) AS n_bars, trade_date, {_MEANS}, slope,
    is_above, is_rising, has_dip, passes
FROM screened WHERE is_last"""

SPLIT_ADJUSTED_SCREEN = f"""WITH adjusted AS ({SPLIT_ADJUSTED_BARS})
SELECT * FROM (
    SELECT symbol, passes AS passes_stored,
        symbol IN (SELECT symbol FROM {build_screen_sql("adjusted")} WHERE is_last AND passes)
            AS passes_adjusted
    FROM {build_screen_sql()} WHERE is_last AND {_WATCHED})
WHERE passes_stored OR passes_adjusted"""

BREAKOUT_CANDLES = f"""{_SCREENED}
SELECT symbol, bar_no, {BAR_ORDER}, volume,
    CASE WHEN bar_no >= 5 THEN avg(close_price) OVER (w ROWS 4 PRECEDING) END AS ma5,
    CASE WHEN bar_no >= 20 THEN avg(close_price) OVER (w ROWS 19 PRECEDING) END AS ma20,
    CASE WHEN bar_no >= 60 THEN avg(close_price) OVER (w ROWS 59 PRECEDING) END AS ma60,
    CASE WHEN close_price > open_price THEN 'up' ELSE 'down' END AS direction
FROM screened
WHERE symbol IN (SELECT symbol FROM screened WHERE is_last AND passes AND {_WATCHED})
WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)"""

WATCHLIST_HISTORY = f"""
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY {BAR_ORDER}) AS INT) AS bar_no,
    (SELECT min(name) FROM watchlist w WHERE w.symbol = b.symbol) AS name, {BAR_ORDER}, volume
FROM daily_bars b WHERE {_WATCHED}"""

WATCHLIST_COVERAGE = """
SELECT *, CASE WHEN n_bars = 0 THEN 'no_bars' WHEN n_bars < 63 THEN 'too_short'
               ELSE 'ready' END AS readiness
FROM (
    SELECT symbol, n_entries,
        (SELECT count(*) FROM daily_bars b WHERE b.symbol = w.symbol) AS n_bars,
        (SELECT max(trade_date) FROM daily_bars b WHERE b.symbol = w.symbol) AS last_bar_date,
        (SELECT count(DISTINCT trade_date) FROM broker_trades t WHERE t.symbol = w.symbol)
            AS n_broker_days,
        (SELECT max(trade_date) FROM broker_trades t WHERE t.symbol = w.symbol) AS last_broker_date
    FROM (SELECT symbol, count(*) AS n_entries FROM watchlist WHERE symbol IS NOT NULL
          GROUP BY symbol) w)"""

_GAIN = "CAST(later.close_price AS DOUBLE) / CAST(s.close_price AS DOUBLE) - 1"

BREAKOUT_FORWARD_RETURNS = f"""{_SCREENED}
SELECT CAST(date_trunc('month', s.trade_date) AS DATE) AS month_start, horizon,
    s.passes AS is_breakout, count(*) AS n_bars,
    count(*) FILTER (later.close_price > s.close_price) AS n_gains, avg({_GAIN}) AS mean_return
FROM (SELECT *, unnest([5, 20, 60]) AS horizon FROM screened) s
JOIN screened later ON later.symbol = s.symbol AND later.bar_no = s.bar_no + horizon
WHERE s.bar_no >= 63 AND s.close_price > 0 AND later.close_price > 0
GROUP BY ALL"""

SCREEN_PARAMETER_SWEEP = " UNION ALL ".join(
    f"""(WITH screened AS {build_screen_sql(short=short, long=long)}
    SELECT {short} AS short_len, {long} AS long_len, count(*) AS n_signals,
        count(DISTINCT s.symbol) AS n_symbols, count(later.symbol) AS n_scored,
        avg({_GAIN}) AS mean_return
    FROM (SELECT * FROM screened WHERE passes) s
    LEFT JOIN (SELECT * FROM screened WHERE close_price > 0) later ON later.symbol = s.symbol
        AND later.bar_no = CASE WHEN s.close_price > 0 THEN s.bar_no + 20 END)"""
    for short in (3, 5, 10, 20)
    for long in (21, 42, 63, 126)
)

BREAKOUT_HOLDING_PERIODS = f"""{_SCREENED},
followed AS (
    SELECT *, min(CASE WHEN short_sum * 63 < long_sum * 5 THEN bar_no END)
        OVER (PARTITION BY symbol ORDER BY bar_no DESC) AS exit_bar
    FROM screened
), entries AS (
    SELECT * FROM followed WHERE passes
    QUALIFY row_number() OVER (PARTITION BY symbol, exit_bar ORDER BY bar_no) = 1
)
SELECT s.symbol, s.bar_no AS entry_bar, s.trade_date AS entry_date, s.close_price AS entry_close,
    exit_bar, later.trade_date AS exit_date, later.close_price AS exit_close,
    CASE WHEN s.close_price > 0 AND later.close_price > 0 THEN {_GAIN} END AS gain
FROM entries s LEFT JOIN screened later ON later.symbol = s.symbol AND later.bar_no = exit_bar"""

PORTFOLIO_BACKTEST = f"""WITH holdings AS MATERIALIZED ({BREAKOUT_HOLDING_PERIODS}),
growths AS (
    SELECT trade_date, price / lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS growth,
        EXISTS (FROM holdings h WHERE h.symbol = c.symbol AND entry_date < trade_date
                    AND coalesce(exit_date, trade_date) >= trade_date) AS is_held
    FROM (SELECT symbol, trade_date, CAST(max(close_price) AS DOUBLE) AS price
          FROM daily_bars WHERE close_price > 0 GROUP BY ALL) c
), days AS (
    SELECT trade_date, count(growth) FILTER (is_held) AS n_held,
        coalesce(avg(growth) FILTER (is_held), 1) AS portfolio_growth,
        coalesce(avg(growth), 1) AS market_growth
    FROM growths GROUP BY trade_date
)
SELECT *, portfolio_value / max(portfolio_value) OVER (ORDER BY trade_date) AS share_of_peak
FROM (SELECT *, product(portfolio_growth) OVER (ORDER BY trade_date) AS portfolio_value,
          product(market_growth) OVER (ORDER BY trade_date) AS market_value
      FROM days)"""

BROKER_FLOW_BEFORE_BREAKOUTS = f"""{_SCREENED},
nets AS (
    SELECT b.symbol, b.trade_date, broker, CAST(sum(buy - sell) AS BIGINT) AS net,
        count(DISTINCT t.trade_date) AS n_days
    FROM (SELECT DISTINCT symbol, trade_date FROM screened WHERE passes) b
    JOIN broker_trades t ON t.symbol = b.symbol AND b.trade_date - t.trade_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT symbol, trade_date,
    CAST(row_number() OVER (PARTITION BY symbol, trade_date ORDER BY net DESC, broker) AS INT)
        AS place,
    broker, net, n_days
FROM nets WHERE net > 0 QUALIFY place <= 3"""

STREAM_BREAKOUT_ALERTS = f"""{MOVING_AVERAGES} WHERE {_WATCHED}
QUALIFY passes AND NOT lag(passes) OVER (PARTITION BY symbol ORDER BY bar_no)"""
