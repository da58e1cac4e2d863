"""Broker network analysis: co-buying pairs, broker groups and money-flow PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.broker_flows import daily_net_shares
from tickerloom.operators.graphs import find_roots, page_rank
from tickerloom.operators.picks import first_per_key, top_n_per_key
from tickerloom.schemas import SYMBOL_DATE_KEY
from tickerloom.workspace import materialize


def find_co_buying_pairs(
    trades: DataFrame, top_n: int = 5, min_cooccurrences: int = 2
) -> DataFrame:
    """Find pairs of brokers that are among the `top_n` net buyers of the same symbol and date.

    `top_n` bounds the number of pairs per symbol-day. Each top buyer is also paired with itself,
    which yields the per-broker counts for the Jaccard index in the same pass.
    """
    top_buyers = top_n_per_key(
        daily_net_shares(trades).filter("net > 0"),
        SYMBOL_DATE_KEY,
        [F.desc("net"), "broker"],
        top_n,
    )
    pair_counts = materialize(
        top_buyers.groupBy(*SYMBOL_DATE_KEY)
        .agg(F.expr("sort_array(collect_list(broker)) as leaders"))
        .selectExpr("leaders", "posexplode(leaders) as (position, broker_a)")
        .selectExpr(
            "broker_a", f"explode(slice(leaders, position + 1, {top_n})) as broker_b"
        )
        .groupBy("broker_a", "broker_b")
        .agg(F.expr("count(*) as n_together"))
    )
    broker_counts = pair_counts.filter("broker_a = broker_b").select(
        "broker_a", "n_together"
    )
    return (
        pair_counts.filter(
            f"broker_a <> broker_b and n_together >= {min_cooccurrences}"
        )
        .join(broker_counts.toDF("broker_a", "n_a"), "broker_a")
        .join(broker_counts.toDF("broker_b", "n_b"), "broker_b")
        .selectExpr(
            *pair_counts.columns,
            "n_a",
            "n_b",
            "n_together / (n_a + n_b - n_together) as jaccard",
        )
    )


def broker_groups(trades: DataFrame) -> DataFrame:
    """Cluster brokers by linking each one to its most similar co-buying partner.

    Similarity is symmetric and ties are broken by ascending name, so every chain of partners ends
    in a mutual pair. The broker of that pair whose name sorts first is the root of the group.
    """
    partners = materialize(find_closest_partners(find_co_buying_pairs(trades)))
    parents = partners.join(
        partners.toDF("partner", "chosen_back"), "partner"
    ).selectExpr(
        "broker as node",
        "if(chosen_back = broker, least(broker, partner), partner) as parent",
    )
    roots = find_roots(parents).toDF("broker", "root")
    groups = roots.groupBy("root").agg(
        F.expr("min(broker) as name"), F.expr("count(*) as size")
    )
    return (
        trades.select("broker")
        .distinct()
        .join(partners.join(roots.join(groups, "root"), "broker"), "broker", "left")
        .selectExpr(
            "broker",
            "partner",
            "coalesce(name, broker) as group_name",
            "coalesce(size, 1) as group_size",
        )
    )


def find_closest_partners(pairs: DataFrame) -> DataFrame:
    """Return the `partner` with the highest Jaccard index for each `broker` in `pairs`."""
    directed_pairs = pairs.selectExpr(
        "stack(2, broker_a, broker_b, broker_b, broker_a) as (broker, partner)",
        "n_together",
        "n_a + n_b - n_together as n_either",
    )
    order_by = [
        sort_key.desc() for sort_key in _fraction_sort_keys("n_together", "n_either")
    ]
    return first_per_key(directed_pairs, ["broker"], [*order_by, "partner"]).select(
        "broker", "partner"
    )


def _fraction_sort_keys(numerator: str, denominator: str) -> list[Column]:
    """Encode a fraction to 36 decimals as two integers, so that count ratios sort exactly."""
    scale = f"{10**18}BD"
    return [
        F.expr(f"({numerator} * {scale}) div {denominator}"),
        F.expr(
            f"(bigint(({numerator} * {scale}) % {denominator}) * {scale}) div {denominator}"
        ),
    ]


def money_flow_pagerank(
    trades: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on net money flow, with edges from net buyers to symbols to net sellers."""
    broker_node = "concat('broker:', broker)"
    symbol_node = "concat('symbol:', symbol)"
    edges = (
        trades.groupBy("broker", "symbol")
        .agg(F.expr("sum(price * (buy - sell)) as paid"))
        .selectExpr(
            f"if(paid > 0, {broker_node}, {symbol_node}) as source",
            f"if(paid > 0, {symbol_node}, {broker_node}) as target",
            "double(abs(paid)) as weight",
        )
    )
    return page_rank(edges, iterations, damping).selectExpr(
        "substring_index(node, ':', 1) as node_kind",
        "substr(node, instr(node, ':') + 1) as node",
        "score",
    )
