"""DuckDB reference queries for `plans.prices`, written for clarity rather than scale."""

_CLOSES = """closes AS MATERIALIZED (
    SELECT *, lag(close_price) OVER w AS previous, row_number() OVER w AS day_no
    FROM (SELECT symbol, trade_date, max(close_price) AS close_price
          FROM daily_bars WHERE close_price > 0 GROUP BY ALL)
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)"""

ALL_PRICES_POSITIVE = (
    "open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0"
)
ONE_BAR_PER_DAY = """QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
    ORDER BY close_price DESC, open_price DESC, high_price DESC, low_price DESC) = 1"""

AVERAGE_CLOSE = f"""WITH {_CLOSES}
SELECT DISTINCT symbol, CAST(year(trade_date) AS INT) AS fiscal_year,
    CAST(month(trade_date) AS INT) AS month_no,
    count(*) OVER w AS n_days, avg(close_price) OVER w AS average_close
FROM closes WINDOW w AS (PARTITION BY symbol, year(trade_date) ORDER BY month(trade_date))"""

EXPONENTIAL_AVERAGES = f"""WITH RECURSIVE {_CLOSES},
smoothed AS (
    SELECT symbol, day_no, trade_date, close_price,
        CAST(close_price AS DOUBLE) AS ema5, CAST(close_price AS DOUBLE) AS ema63
    FROM closes WHERE day_no = 1
    UNION ALL
    SELECT c.symbol, c.day_no, c.trade_date, c.close_price,
        ema5 + 2 / 6 * (c.close_price - ema5), ema63 + 2 / 64 * (c.close_price - ema63)
    FROM smoothed s JOIN closes c ON c.symbol = s.symbol AND c.day_no = s.day_no + 1
)
SELECT symbol, trade_date, close_price, ema5, ema63 FROM smoothed"""

PERIOD_CANDLES = f"""
WITH kept AS (SELECT * FROM daily_bars WHERE {ALL_PRICES_POSITIVE} {ONE_BAR_PER_DAY})
SELECT *, CASE WHEN close_price > open_price THEN 'up' ELSE 'down' END AS direction
FROM (
    SELECT symbol, grain, CAST(date_trunc(grain, trade_date) AS DATE) AS period_start,
        first(open_price ORDER BY trade_date) AS open_price, max(high_price) AS high_price,
        min(low_price) AS low_price, last(close_price ORDER BY trade_date) AS close_price,
        CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_days
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM kept) GROUP BY ALL)"""

BAR_QUALITY_AUDIT = f"""WITH {_CLOSES}
SELECT *, 'blank' AS flaw FROM daily_bars WHERE NOT ({ALL_PRICES_POSITIVE})
UNION ALL
SELECT *, 'range' FROM daily_bars
WHERE {ALL_PRICES_POSITIVE} AND NOT (open_price BETWEEN low_price AND high_price
                                     AND close_price BETWEEN low_price AND high_price)
UNION ALL
SELECT *, 'no_volume' FROM daily_bars WHERE close_price > 0 AND volume <= 0
UNION ALL
SELECT *, 'repeated_date' FROM daily_bars
QUALIFY count(*) OVER (PARTITION BY symbol, trade_date) > 1
UNION ALL
SELECT b.*, 'jump' FROM daily_bars b
ASOF JOIN closes c ON c.symbol = b.symbol AND c.trade_date < b.trade_date
WHERE b.close_price > 0
    AND 10 * abs(CAST(b.close_price AS DECIMAL(30, 4)) - c.close_price) > c.close_price"""

MISSING_TRADING_DAYS = f"""WITH {_CLOSES},
steps AS (
    SELECT symbol, trade_date AS resumed,
        lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS stopped
    FROM closes
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_days
FROM steps JOIN (SELECT DISTINCT trade_date FROM daily_bars)
    ON trade_date > stopped AND trade_date < resumed
GROUP BY symbol, resumed"""

_TRADED = f"traded AS (SELECT * FROM daily_bars WHERE {ALL_PRICES_POSITIVE} {ONE_BAR_PER_DAY})"

LIKELY_SPLITS = f"""WITH {_TRADED},
terms(a, b) AS (VALUES (3, 2), (2, 1), (3, 1), (4, 1), (5, 1), (10, 1)),
steps AS (
    SELECT symbol, trade_date, lag(close_price) OVER w AS previous_close, close_price
    FROM traded WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY trade_date - lag(trade_date) OVER w <= 14
        AND lag(close_price, 2) OVER w BETWEEN previous_close * 0.75 AND previous_close * 1.25
        AND lead(close_price) OVER w BETWEEN close_price * 0.75 AND close_price * 1.25
)
SELECT * FROM steps
JOIN (SELECT a AS new_shares, b AS old_shares FROM terms UNION ALL SELECT b, a FROM terms)
    ON close_price * new_shares
        BETWEEN previous_close * old_shares * 0.9 AND previous_close * old_shares * 1.1"""

_RESTATED = ", ".join(
    f"""CAST(floor(CAST({price} * 10000 AS DOUBLE) * shrunk / grown + 0.5) / 10000
        AS DECIMAL(18, 4)) AS {price}"""
    for price in ("open_price", "high_price", "low_price", "close_price")
)

SPLIT_ADJUSTED_BARS = f"""WITH {_TRADED}
SELECT symbol, trade_date, {_RESTATED},
    CAST(floor(volume * grown / shrunk + 0.5) AS BIGINT) AS volume, grown / shrunk AS share_factor
FROM (
    SELECT t.*, coalesce(product(new_shares), 1) AS grown,
        coalesce(product(old_shares), 1) AS shrunk
    FROM traded t
    LEFT JOIN ({LIKELY_SPLITS}) s ON s.symbol = t.symbol AND s.trade_date > t.trade_date
    GROUP BY ALL)"""

MARKET_BREADTH = f"""WITH {_CLOSES}
SELECT *, CAST(sum(n_up - n_down) OVER (ORDER BY trade_date) AS BIGINT) AS advance_decline
FROM (
    SELECT trade_date, count(*) AS n_symbols,
        count(*) FILTER (close_price > previous) AS n_up,
        count(*) FILTER (close_price < previous) AS n_down,
        count(*) FILTER (close_price = previous) AS n_flat,
        count(*) FILTER (day_no >= 63 AND CAST(close_price AS DECIMAL(30, 4)) * 63 > recent)
            AS n_above_average
    FROM (SELECT *, sum(close_price)
              OVER (PARTITION BY symbol ORDER BY trade_date ROWS 62 PRECEDING) AS recent
          FROM closes)
    GROUP BY trade_date)"""

MARKET_BETA = f"""WITH {_CLOSES},
returns AS (
    SELECT *, avg(own) OVER (PARTITION BY trade_date) AS market
    FROM (SELECT *, CAST(close_price AS DOUBLE) / CAST(previous AS DOUBLE) - 1 AS own
          FROM closes WHERE previous IS NOT NULL)
)
SELECT symbol, count(*) AS n_returns, stddev_samp(own) AS volatility,
    CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
    CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END
        AS correlation
FROM returns GROUP BY symbol HAVING count(*) >= 63"""
