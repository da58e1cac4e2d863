"""General-purpose helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so it is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines an aliased expression into each filter, which would re-parse a
    document for every predicate on it. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(expr))


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (first_label, first_condition), *remaining_cases = cases.items()
    case_expr = F.when(first_condition, first_label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)
