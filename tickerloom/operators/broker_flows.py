"""Daily broker buy and sell flows for each symbol.

Records are first aggregated by symbol, broker and date, which Spark does map-side before the
shuffle. Each (symbol, broker) series then has at most one row per date, regardless of data skew.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.operators.closes import symbol_date_window
from tickerloom.operators.joins import prefilter_by_keys
from tickerloom.operators.ordered import cumulative_frame
from tickerloom.operators.picks import top_n_per_key
from tickerloom.schemas import SYMBOL_DATE_KEY
from tickerloom.workspace import materialize

ACCOUNT_KEY = ["symbol", "broker"]


def account_window() -> WindowSpec:
    """Return a window partitioned by symbol and broker and ordered by trade date."""
    return Window.partitionBy(*ACCOUNT_KEY).orderBy("trade_date")


def daily_net_shares(trades: DataFrame) -> DataFrame:
    """Compute `net` shares (bought minus sold) per symbol, date and broker."""
    return trades.groupBy(*SYMBOL_DATE_KEY, "broker").agg(
        F.expr("sum(buy - sell) as net")
    )


def trading_days(trades: DataFrame) -> DataFrame:
    """Return each symbol's distinct trade dates, numbered in `day_no` from 1 to `last_day_no`."""
    day_number_cols = {
        "day_no": F.row_number().over(symbol_date_window()),
        "last_day_no": F.count("*").over(Window.partitionBy("symbol")).cast("int"),
    }
    return trades.select(*SYMBOL_DATE_KEY).distinct().withColumns(day_number_cols)


def broker_positions(trades: DataFrame) -> DataFrame:
    """Compute daily shares, average prices and the running net position per symbol and broker."""
    return (
        trades.groupBy(*ACCOUNT_KEY, "trade_date")
        .agg(
            F.expr("sum(buy) as buy"),
            F.expr("sum(sell) as sell"),
            F.expr("sum(buy) - sum(sell) as net"),
            F.expr(
                "if(sum(buy) > 0, double(sum(price * buy)) / sum(buy), null) as buy_price"
            ),
            F.expr(
                "if(sum(sell) > 0, double(sum(price * sell)) / sum(sell), null) as sell_price"
            ),
        )
        .withColumn(
            "running_net", F.sum("net").over(cumulative_frame(account_window()))
        )
    )


def top_brokers(trades: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` net buyers and sellers per symbol and day, with their share of the side."""
    keys = [*SYMBOL_DATE_KEY, "side"]
    net_flows = (
        daily_net_shares(trades)
        .filter("net <> 0")
        .selectExpr("*", "if(net > 0, 'buy', 'sell') as side")
    )
    with_totals = net_flows.withColumn(
        "side_net", F.sum("net").over(Window.partitionBy(*keys))
    )
    return top_n_per_key(
        with_totals, keys, [F.abs("net").desc(), "broker"], n
    ).selectExpr(*keys, "place", "broker", "net", "net / side_net as side_share")


def buying_streaks(trades: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of a symbol's consecutive trading days on which a broker was a net buyer."""
    # Gaps and islands: the day number minus the row number is constant within a streak.
    streak_id = F.col("day_no") - F.row_number().over(account_window())
    return (
        daily_net_shares(trades)
        .filter("net > 0")
        .join(trading_days(trades), SYMBOL_DATE_KEY)
        .withColumn("run", streak_id)
        .groupBy(*ACCOUNT_KEY, "run")
        .agg(
            F.expr("min(trade_date) as start_date"),
            F.expr("max(trade_date) as end_date"),
            F.expr("count(*) as n_days"),
            F.expr("sum(net) as net"),
            F.expr("max(day_no = last_day_no) as is_open"),
        )
        .filter(f"n_days >= {min_days}")
        .drop("run")
    )


def overnight_flips(trades: DataFrame) -> DataFrame:
    """Compute how much of each broker's net buying was sold on the symbol's next trading day."""
    window = account_window()
    flipped_sql = (
        "if(next_day_no = day_no + 1 and next_net < 0, least(net, -next_net), 0)"
    )
    return (
        daily_net_shares(trades)
        .join(trading_days(trades), SYMBOL_DATE_KEY)
        .withColumns(
            {
                "next_day_no": F.lead("day_no").over(window),
                "next_net": F.lead("net").over(window),
            }
        )
        .filter("net > 0 and day_no < last_day_no")
        .withColumn("flipped", F.expr(flipped_sql))
        .groupBy("broker")
        .agg(
            F.expr("count(*) as n_purchases"),
            F.expr("count_if(flipped > 0) as n_flips"),
            F.expr("sum(net) as bought"),
            F.expr("sum(flipped) as flipped"),
        )
        .withColumn("flip_rate", F.expr("flipped / bought"))
    )


def cost_basis(trades: DataFrame) -> DataFrame:
    """Compute the shares held and their moving-average cost per symbol and broker.

    Each day's buys are applied before its sells. Sales beyond the position count as `oversold`.
    """
    position_sql = """aggregate(
        array_sort(collect_list(struct(trade_date, buy, sell, paid))),
        struct(0L as held, 0L as oversold, 0D as cost),
        (book, day) -> struct(
            greatest(book.held + day.buy - day.sell, 0) as held,
            book.oversold + greatest(day.sell - day.buy - book.held, 0) as oversold,
            if(day.buy > 0, (book.held * book.cost + day.paid) / (book.held + day.buy), book.cost)
                as cost))"""
    return (
        trades.filter("price > 0 and buy >= 0 and sell >= 0")
        .groupBy(*ACCOUNT_KEY, "trade_date")
        .agg(
            F.expr("sum(buy) as buy"),
            F.expr("sum(sell) as sell"),
            F.expr("double(sum(price * buy)) as paid"),
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(F.expr(position_sql).alias("book"))
        .selectExpr(
            *ACCOUNT_KEY,
            "book.held",
            "book.oversold",
            "if(book.held > 0, book.cost, null) as average_cost",
        )
    )


def top_buyers_before_events(
    events: DataFrame, trades: DataFrame, lookback_days: int = 7, n: int = 3
) -> DataFrame:
    """Return the top `n` net buyers in the `lookback_days` calendar days before each event."""
    min_date = trades.selectExpr("min(trade_date)").scalar()
    lookback_dates = materialize(
        events.filter(F.col("trade_date") > min_date)
        .select(*SYMBOL_DATE_KEY)
        .distinct()
        .selectExpr("*", f"explode(sequence(1, {lookback_days})) as days_before")
        .selectExpr(
            "symbol",
            "trade_date as event_date",
            "trade_date - days_before as trade_date",
        )
    )
    buyers = (
        daily_net_shares(prefilter_by_keys(lookback_dates, trades, SYMBOL_DATE_KEY))
        .join(lookback_dates, SYMBOL_DATE_KEY)
        .groupBy("symbol", F.col("event_date").alias("trade_date"), "broker")
        .agg(F.expr("sum(net) as net"), F.expr("count(*) as n_days"))
        .filter("net > 0")
    )
    return top_n_per_key(buyers, SYMBOL_DATE_KEY, [F.desc("net"), "broker"], n).select(
        *SYMBOL_DATE_KEY, "place", "broker", "net", "n_days"
    )
