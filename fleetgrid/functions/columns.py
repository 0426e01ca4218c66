"""General helpers for column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit


def evaluate_once(**expressions: str) -> Column:
    """Wrap named SQL expressions so that a ``select`` evaluates them only once per row.

    Spark inlines an ordinary column's expression into every downstream filter and lambda that references it.
    It cannot inline generator output, so the expressions are wrapped in a single-row ``stack``.
    """
    return expr(f"stack(1, {', '.join(expressions.values())})").alias(*expressions)


def double(value: float) -> str:
    """Format a finite number as a SQL double literal; without the suffix it would be parsed as a decimal."""
    return f"{float(value)!r}D"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative numbers using integer division, which stays exact beyond 2**53."""
    return call_function("div", dividend, lit(divisor))
