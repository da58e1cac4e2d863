"""Check the physical plan properties that determine how queries scale."""

import re

import pytest

from tests.support import assert_same_rows, settings
from tickerloom.operators import broker_loads, fundamentals, joins, statement_audits
from tickerloom.operators.quote_loads import select_new_bars
from tickerloom.plans.catalog import QUERIES
from tickerloom.settings import MAX_BROADCAST_BYTES
from tickerloom.sources.broker_reports import parse_reports
from tickerloom.sources.quote_snapshots import filter_accepted_quotes, snapshot_lines
from tickerloom.sources.tables import read_table, table_path


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Yield a function returning the plan of a DataFrame or named query, with auto-broadcast off."""

    def explain(query):
        (
            QUERIES[query](spark, awkward_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    explain_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, explain_conf):
        yield explain


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("normalize_quotes", 0),
        ("parse_broker_reports", 0),
        ("reporting_periods", 0),
        ("statement_line_items", 1),
        ("moving_averages", 1),
        ("screen_diagnostics", 1),
        ("breakout_history", 1),
        ("breakout_holding_periods", 1),
        ("screen_parameter_sweep", 2),
        ("revenue_growth", 3),
        ("broker_positions", 2),
        ("top_brokers", 2),
        ("broker_concentration", 2),
    ],
)
def test_shuffle_count(plan_of, name, n_shuffles):
    plan = plan_of(name)
    n_small_input_repartitions = plan.count("REPARTITION_BY_NUM")
    assert plan.count("Exchange ") - n_small_input_repartitions == n_shuffles


@pytest.mark.parametrize(
    "name", ["breakout_history", "normalize_quotes", "broker_cost_basis"]
)
def test_plan_has_no_python_udfs(plan_of, name):
    assert not re.search("Python|Arrow|Pandas", plan_of(name))


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("normalize_quotes", "from_json"),
        ("parse_broker_reports", "ArrowEvalPython"),
        ("statement_line_items", "ArrowEvalPython"),
        ("revenue_growth", "ArrowEvalPython"),
    ],
)
def test_documents_are_parsed_once(plan_of, name, parser):
    assert plan_of(name).count(parser) == 1


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(kind,holdings)" in plan_of("insider_holdings")
    average_close_plan = plan_of("average_close")
    assert "GreaterThan(close_price,0.0000)" in average_close_plan
    assert (
        "struct<symbol:string,trade_date:date,close_price:decimal(18,4)>"
        in average_close_plan
    )


@pytest.mark.parametrize(("limit", "bloom"), [("1000000", False), ("600", True)])
def test_load_prefilters_store_before_any_shuffle(
    spark, awkward_dir, plan_of, limit, bloom
):
    quotes_df = filter_accepted_quotes(
        snapshot_lines(read_table(spark, awkward_dir, "quote_files"))
    )
    stored_df = read_table(spark, awkward_dir, "daily_bars")
    with settings(spark, {MAX_BROADCAST_BYTES.name: limit}):
        new_bars_df = select_new_bars(quotes_df, stored_df)
    plan = plan_of(new_bars_df)
    plan_above_store_scan = plan[
        plan.index("BroadcastHashJoin") : plan.index("daily_bars.parquet")
    ]
    assert "Exchange" not in plan_above_store_scan
    assert ("bit_or" in plan) == bloom
    assert_same_rows(new_bars_df, select_new_bars(quotes_df, stored_df))


def count_shuffles_with_columns(df, *columns):
    """Count the shuffles in the physical plan whose schema includes any of `columns`."""

    def count_shuffles(node):
        shuffled_columns = (
            node.schema().fieldNames() if node.nodeName() == "Exchange" else []
        )
        children = (node.children().apply(i) for i in range(node.children().size()))
        return any(name in columns for name in shuffled_columns) + sum(
            map(count_shuffles, children)
        )

    return count_shuffles(df._jdf.queryExecution().executedPlan().initialPlan())


@pytest.fixture
def huge_table(spark, awkward_dir):
    """Yield a function that reads a table by name, with all broadcasts disabled."""
    no_broadcast_conf = {
        MAX_BROADCAST_BYTES.name: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf):
        yield lambda name: spark.read.parquet(table_path(awkward_dir, name))


def test_statement_pages_are_never_shuffled(huge_table, monkeypatch):
    # Disable the join's checkpoint so the plan keeps its full lineage back to the page scan.
    monkeypatch.setattr(joins, "materialize", lambda df: df)
    requests_df, pages_df, bars_df = map(
        huge_table, ["ratio_requests", "statement_pages", "daily_bars"]
    )
    periods_df = fundamentals.reporting_periods(requests_df)
    for result_df in (
        fundamentals.compute_requested_ratios(periods_df, pages_df, bars_df),
        statement_audits.find_missing_pages(periods_df, pages_df),
    ):
        assert count_shuffles_with_columns(result_df, "symbol") > 0
        assert (
            count_shuffles_with_columns(result_df, "html", "content", "tables", "rows")
            == 0
        )


def test_broker_reports_are_shuffled_once(huge_table):
    reports_df, watchlist_df, stored_df = map(
        huge_table, ["broker_reports", "watchlist", "broker_trades"]
    )
    pending_days_df = broker_loads.find_pending_days(
        reports_df, watchlist_df, stored_df
    )
    parsed_df = parse_reports(
        broker_loads.prefilter_reports(pending_days_df, reports_df)
    )
    for result_df in (
        broker_loads.get_first_valid_records(parsed_df, pending_days_df),
        broker_loads.find_more_complete_reports(reports_df, stored_df),
    ):
        assert (
            count_shuffles_with_columns(result_df, "raw_bytes", "content", "records")
            == 1
        )
