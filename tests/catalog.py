"""Map each query, by name, to the reference SQL or brute-force function for its expected result."""

from tests.brute_force import archives, brokers, listings, statements, summaries
from tests.support import assert_same_rows, run_sql
from tickerloom.plans import brokers_sql, prices_sql, quotes_sql, screening_sql
from tickerloom.plans.catalog import QUERIES

SQL = {
    name: getattr(module, name.upper())
    for module in (brokers_sql, prices_sql, quotes_sql, screening_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (archives, brokers, listings, statements, summaries)
    for name in QUERIES
    if hasattr(module, name)
}
EXACT_QUERIES = sorted(SQL.keys() | BRUTE_FORCE.keys())


def expected_rows(name, folder):
    """Return the expected rows of a query over the tables in `folder`."""
    return run_sql(folder, SQL[name]).rows if name in SQL else BRUTE_FORCE[name](folder)


def assert_matches_expected(spark, name, folder):
    """Assert that a query matches its expected result and return the expected row count."""
    result_df = QUERIES[name](spark, folder)
    if name in SQL:
        columns, expected = run_sql(folder, SQL[name])
        assert result_df.columns == columns
    else:
        expected = BRUTE_FORCE[name](folder)
    assert_same_rows(result_df, expected)
    return len(expected)
