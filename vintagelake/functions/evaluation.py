"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row, however many downstream filters and joins use it.

    Predicate pushdown inlines a projected expression into every pushed filter. A single-element
    generator prevents that for this column only and stays inside whole-stage codegen.
    """
    return F.explode(F.array(expression))
