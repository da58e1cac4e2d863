"""DuckDB reference queries for `plans.brokers`, written for clarity rather than scale."""

from tickerloom.plans.prices_sql import ONE_BAR_PER_DAY

_NETS = """nets AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date) AS day_no,
        max(trade_date) OVER (PARTITION BY symbol) AS last_date
    FROM (SELECT symbol, trade_date, broker, CAST(sum(buy - sell) AS BIGINT) AS net,
              CAST(sum(buy) AS BIGINT) AS buy
          FROM broker_trades GROUP BY ALL)
)"""

BROKER_POSITIONS = """
SELECT *, CAST(sum(net) OVER (PARTITION BY symbol, broker ORDER BY trade_date) AS BIGINT)
    AS running_net
FROM (
    SELECT symbol, broker, trade_date,
        CAST(sum(t.buy) AS BIGINT) AS buy, CAST(sum(t.sell) AS BIGINT) AS sell,
        CAST(sum(t.buy - t.sell) AS BIGINT) AS net,
        CASE WHEN sum(t.buy) > 0 THEN sum(price * t.buy) / sum(t.buy) END AS buy_price,
        CASE WHEN sum(t.sell) > 0 THEN sum(price * t.sell) / sum(t.sell) END AS sell_price
    FROM broker_trades t GROUP BY ALL)"""

TOP_BROKERS = f"""WITH {_NETS}
SELECT symbol, trade_date, CASE WHEN net > 0 THEN 'buy' ELSE 'sell' END AS side,
    CAST(row_number() OVER (w ORDER BY abs(net) DESC, broker) AS INT) AS place,
    broker, net, net / sum(net) OVER w AS side_share
FROM nets WHERE net <> 0
WINDOW w AS (PARTITION BY symbol, trade_date, net > 0)
QUALIFY place <= 5"""

BROKER_CONCENTRATION = f"""WITH {_NETS},
spans AS (
    SELECT *, unnest(range(day_no - window_days + 1, day_no + 1)) AS member
    FROM (SELECT *, unnest([1, 5, 20]) AS window_days
          FROM (SELECT DISTINCT symbol, trade_date, day_no FROM nets))
    WHERE day_no >= window_days
), summed AS (
    SELECT s.symbol, s.trade_date, window_days, broker, sum(net) AS net, sum(buy) AS buy
    FROM spans s JOIN nets n ON n.symbol = s.symbol AND n.day_no = member
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, trade_date, window_days, sign(net) ORDER BY abs(net) DESC) AS place
    FROM summed
)
SELECT *, CASE WHEN volume > 0 THEN (top_bought - top_sold) / volume END AS concentration
FROM (
    SELECT symbol, trade_date, window_days, count(*) AS n_brokers,
        CAST(sum(buy) AS BIGINT) AS volume,
        CAST(sum(CASE WHEN place <= 15 AND net > 0 THEN net ELSE 0 END) AS BIGINT) AS top_bought,
        CAST(sum(CASE WHEN place <= 15 AND net < 0 THEN -net ELSE 0 END) AS BIGINT) AS top_sold
    FROM ranked GROUP BY ALL)"""

BROKER_BUYING_STREAKS = f"""WITH {_NETS},
marked AS (
    SELECT *, CASE WHEN lag(day_no) OVER w IS DISTINCT FROM day_no - 1 THEN trade_date END AS start
    FROM nets WHERE net > 0 WINDOW w AS (PARTITION BY symbol, broker ORDER BY day_no)
)
SELECT symbol, broker, start_date, max(trade_date) AS end_date, count(*) AS n_days,
    CAST(sum(net) AS BIGINT) AS net, bool_or(trade_date = last_date) AS is_open
FROM (SELECT *, max(start) OVER (PARTITION BY symbol, broker ORDER BY day_no) AS start_date
      FROM marked)
GROUP BY ALL HAVING count(*) >= 3"""

BROKER_OVERNIGHT_FLIPS = f"""WITH {_NETS},
purchases AS (
    SELECT p.broker, p.net, least(p.net, greatest(-coalesce(n.net, 0), 0)) AS sold
    FROM nets p
    LEFT JOIN nets n ON n.symbol = p.symbol AND n.broker = p.broker AND n.day_no = p.day_no + 1
    WHERE p.net > 0 AND p.trade_date < p.last_date
)
SELECT broker, count(*) AS n_purchases, count(*) FILTER (sold > 0) AS n_flips,
    CAST(sum(net) AS BIGINT) AS bought, CAST(sum(sold) AS BIGINT) AS flipped,
    sum(sold) / sum(net) AS flip_rate
FROM purchases GROUP BY broker"""

BROKER_COST_BASIS = """WITH RECURSIVE days AS MATERIALIZED (
    SELECT symbol, broker, sum(buy) AS buy, sum(sell) AS sell, sum(price * buy) AS paid,
        row_number() OVER (PARTITION BY symbol, broker ORDER BY trade_date) AS day_no
    FROM broker_trades WHERE price > 0 AND buy >= 0 AND sell >= 0
    GROUP BY symbol, broker, trade_date
), books AS (
    SELECT symbol, broker, CAST(0 AS BIGINT) AS day_no, CAST(0 AS BIGINT) AS held,
        CAST(0 AS BIGINT) AS oversold, CAST(0 AS DOUBLE) AS cost
    FROM days WHERE day_no = 1
    UNION ALL
    SELECT d.symbol, d.broker, d.day_no, held + buy - least(sell, held + buy),
        oversold + sell - least(sell, held + buy),
        CASE WHEN buy > 0 THEN (held * cost + paid) / (held + buy) ELSE cost END
    FROM books b
    JOIN days d ON d.symbol = b.symbol AND d.broker = b.broker AND d.day_no = b.day_no + 1
)
SELECT symbol, broker, held, oversold, CASE WHEN held > 0 THEN cost END AS average_cost
FROM books QUALIFY day_no = max(day_no) OVER (PARTITION BY symbol, broker)"""

VOLUME_AT_PRICE = """
SELECT *, sum(volume) OVER (w ORDER BY price) / sum(volume) OVER w AS cumulative_share,
    row_number() OVER (w ORDER BY volume DESC, price) = 1 AS is_peak
FROM (SELECT symbol, price, CAST(sum(buy) AS BIGINT) AS volume, count(DISTINCT broker) AS n_brokers
      FROM broker_trades WHERE buy > 0 GROUP BY ALL)
WINDOW w AS (PARTITION BY symbol)"""

BROKER_MARKET_SHARE = """
SELECT *, turnover / nullif(sum(turnover) OVER w, 0) AS market_share,
    CAST(rank() OVER (w ORDER BY turnover DESC) AS INT) AS place
FROM (SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month_start, broker,
          sum(price * (buy + sell)) AS turnover, count(*) AS n_records,
          count(DISTINCT symbol) AS n_symbols
      FROM broker_trades GROUP BY ALL)
WINDOW w AS (PARTITION BY month_start)"""

BROKER_PROFIT_RANKING = """WITH marks AS (
    SELECT symbol, last(close_price ORDER BY trade_date, close_price) AS mark
    FROM daily_bars WHERE close_price > 0 GROUP BY symbol
), earned AS (
    SELECT broker, symbol, sum((mark - price) * (buy - sell)) AS gain
    FROM broker_trades JOIN marks USING (symbol) GROUP BY ALL
)
SELECT broker, count(*) AS n_symbols, count(*) FILTER (gain > 0) AS n_winning,
    sum(gain) AS profit, first(symbol ORDER BY gain DESC, symbol) AS best_symbol,
    CAST(rank() OVER (ORDER BY sum(gain) DESC) AS INT) AS place
FROM earned GROUP BY broker"""

BROKER_VOLUME_RECONCILIATION = f"""
WITH bars AS (
    SELECT * FROM daily_bars
    WHERE close_price > 0 AND trade_date BETWEEN (SELECT min(trade_date) FROM broker_trades)
                                             AND (SELECT max(trade_date) FROM broker_trades)
    {ONE_BAR_PER_DAY}
)
SELECT *, CASE WHEN buy IS NULL THEN 'no_report' WHEN bar_volume IS NULL THEN 'no_bar'
               WHEN buy <> sell THEN 'unbalanced' WHEN buy <> bar_volume THEN 'volume_differs'
               ELSE 'ok' END AS outcome
FROM (
    SELECT symbol, trade_date, CAST(sum(buy) AS BIGINT) AS buy, CAST(sum(sell) AS BIGINT) AS sell,
        volume AS bar_volume, count(*) FILTER (price < low_price OR price > high_price) AS n_outside
    FROM broker_trades FULL JOIN bars USING (symbol, trade_date) GROUP BY ALL)"""

BROKER_CO_BUYING = f"""WITH {_NETS},
leaders AS (
    SELECT *, count(*) OVER (PARTITION BY broker) AS n_led
    FROM (SELECT * FROM nets WHERE net > 0
          QUALIFY row_number() OVER (
              PARTITION BY symbol, trade_date ORDER BY net DESC, broker) <= 5)
)
SELECT a.broker AS broker_a, b.broker AS broker_b, count(*) AS n_together,
    a.n_led AS n_a, b.n_led AS n_b, count(*) / (a.n_led + b.n_led - count(*)) AS jaccard
FROM leaders a JOIN leaders b USING (symbol, trade_date)
WHERE a.broker < b.broker
GROUP BY a.broker, b.broker, a.n_led, b.n_led HAVING count(*) >= 2"""

BROKER_GROUPS = f"""WITH RECURSIVE pairs AS MATERIALIZED ({BROKER_CO_BUYING}),
choices AS MATERIALIZED (
    SELECT broker, first(other ORDER BY jaccard DESC, other) AS partner
    FROM (SELECT broker_a AS broker, broker_b AS other, jaccard FROM pairs
          UNION ALL SELECT broker_b, broker_a, jaccard FROM pairs)
    GROUP BY broker
), links AS (SELECT broker, partner FROM choices UNION SELECT partner, broker FROM choices),
reach AS (
    SELECT DISTINCT broker, broker AS member FROM broker_trades
    UNION
    SELECT r.broker, l.partner FROM reach r JOIN links l ON l.broker = r.member
)
SELECT broker, partner, min(member) AS group_name, count(*) AS group_size
FROM reach LEFT JOIN choices USING (broker) GROUP BY ALL"""

HEAVY_BROKER_SYMBOL_PAIRS = """
SELECT broker, symbol, count(*) AS n_records FROM broker_trades
GROUP BY ALL HAVING count(*) * 10000 >= (SELECT count(*) FROM broker_trades)"""

STREAM_BROKER_WEEKLY_FLOWS = """
SELECT broker, CAST(date_trunc('week', trade_date) AS DATE) AS week_start, count(*) AS n_records,
    CAST(sum(t.buy) AS BIGINT) AS buy, CAST(sum(t.sell) AS BIGINT) AS sell,
    sum(price * (t.buy - t.sell)) AS net_value
FROM broker_trades t GROUP BY ALL"""
