"""Row-level data quality rules: filter rows and report, count or fail on violations.

A rule is a named SQL condition. A row passes only if the condition is true, so null is a violation.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vintagelake.functions.text import literal

logger = logging.getLogger(__name__)

Rules = Mapping[str, str]


class RuleViolation(Exception):
    """Raised when a strict update finds invalid rows or files. Nothing is published.

    ``offending`` holds all of them, each with its ``source_file`` and ``broken_rules``.
    """

    def __init__(
        self,
        table: str,
        rules: Sequence[str],
        detail: str = "",
        offending: DataFrame | None = None,
    ):
        self.table = table
        self.offending = offending
        self.rules = sorted(rules)
        super().__init__(
            f"update of {table} stopped, broken rules: {', '.join(self.rules)}. {detail}".strip()
        )


def not_null_rules(*columns: str) -> dict[str, str]:
    """Build a ``<column>_not_null`` rule for each column."""
    return {f"{column}_not_null": f"{column} IS NOT NULL" for column in columns}


def passes_rules(rules: Rules) -> Column:
    """Return a ``filter`` predicate that is true if a row passes every rule, otherwise false or null."""
    return F.expr(
        " AND ".join(f"({condition})" for condition in rules.values()) or "true"
    )


def violates_rules(rules: Rules) -> Column:
    """Return a predicate that is true if a row violates any rule, otherwise false."""
    return ~passes_rules(rules).eqNullSafe(True)


def rule_bits(rules: Rules) -> dict[str, int]:
    """Map each rule to its bit in :func:`violation_bits`, assigned in ascending name order."""
    if len(rules) > 63:
        raise ValueError("at most 63 rules can be checked together")
    return {name: 1 << position for position, name in enumerate(sorted(rules))}


def violation_bits(rules: Rules) -> Column:
    """Encode a row's violations as a bitmask, which ``bit_or`` can aggregate in constant space."""
    return F.expr(
        " | ".join(
            f"if({rules[name]}, 0L, {bit}L)" for name, bit in rule_bits(rules).items()
        )
        or "0L"
    )


def decode_rule_names(bitmask_col: str, rules: Rules) -> Column:
    """Decode a :func:`violation_bits` column into a sorted array of rule names."""
    name_exprs = (
        f"if({bitmask_col} & {bit}L != 0, {literal(name)}, NULL)"
        for name, bit in rule_bits(rules).items()
    )
    return F.expr(f"array_compact(array({', '.join(name_exprs)}))")


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(passes_rules(rules))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, listing all violated rules in ``broken_rules``."""
    invalid_df = df.filter(violates_rules(rules)).withColumn(
        "_bits", violation_bits(rules)
    )
    return invalid_df.withColumn(
        "broken_rules", decode_rule_names("_bits", rules)
    ).drop("_bits")


def observe_row_counts(
    df: DataFrame, observation: Observation | None, valid: Column, weight: str = "1"
) -> DataFrame:
    """Record ``input_rows`` and ``valid_rows`` in ``observation``, if given, counting each row ``weight`` (SQL) times.

    Rows are unchanged. Call this after the last shuffle of a write: only there does Spark count retried tasks once.
    """
    if observation is None:
        return df
    metrics = {
        "input_rows": F.expr(weight),
        "valid_rows": F.when(valid, F.expr(weight)),
    }
    return df.observe(
        observation,
        *(
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in metrics.items()
        ),
    )


def enforce_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Pass rows through unchanged, failing the batch or stream with the rule name on any violation.

    The check is a filter rather than a column so that column pruning cannot remove it. It references the
    partition ID to prevent the optimizer from reordering it with other filters.
    """
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN raise_error({literal(f'broken rule: {name}')})"
        for name, condition in rules.items()
    )
    return df.filter(f"CASE {when_clauses} ELSE spark_partition_id() >= 0 END")


def report_violations(
    table: str, rejected: DataFrame, strict: bool = False, example: str = "source_file"
) -> None:
    """Log a warning for the ``broken_rules`` of ``rejected`` rows, or raise :class:`RuleViolation` in strict mode.

    The message includes one count and one ``example`` (SQL) per rule, regardless of the number of rows.
    """
    rule_stats = (
        rejected.selectExpr("explode(broken_rules) AS rule", f"{example} AS example")
        .groupBy("rule")
        .agg(F.expr("count(*) AS cases"), F.expr("min(example) AS example"))
        .collect()
    )
    detail = "; ".join(
        f"{row.cases} with {row.rule} broken, as in {row.example}"
        for row in sorted(rule_stats)
    )
    if rule_stats and strict:
        raise RuleViolation(table, [row.rule for row in rule_stats], detail, rejected)
    if rule_stats:
        logger.warning("kept out of %s: %s", table, detail)


def get_violations_by_file(validated_df: DataFrame) -> DataFrame:
    """Return the distinct ``broken_rules`` for each ``source_file`` that has violations."""
    violations_df = validated_df.select(
        "source_file", F.explode("broken_rules").alias("rule")
    )
    return violations_df.groupBy("source_file").agg(
        F.sort_array(F.collect_set("rule")).alias("broken_rules")
    )


def validate_groups(df: DataFrame, rules: Rules, group_col: str) -> DataFrame:
    """Return ``row_count``, ``bad_rows`` and ``broken_rules`` for each value of ``group_col``."""
    return (
        df.select(group_col, violation_bits(rules).alias("_bits"))
        .groupBy(group_col)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("_bits") != 0).alias("bad_rows"),
            F.bit_or("_bits").alias("_bits"),
        )
        .select(
            group_col,
            "row_count",
            "bad_rows",
            decode_rule_names("_bits", rules).alias("broken_rules"),
        )
    )


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return ``checked_rows``, ``violations`` and ``failing_files`` for each ``rule``, even for empty input."""
    file_counts_df = df.groupBy("source_file").agg(
        F.count("*").alias("checked"),
        *(
            F.expr(f"count_if(({condition}) IS NOT TRUE) AS bad_{i}")
            for i, condition in enumerate(rules.values())
        ),
    )
    rule_structs_sql = ", ".join(
        f"""struct({literal(name)} AS rule, coalesce(sum(checked), 0) AS checked_rows,
                   coalesce(sum(bad_{i}), 0) AS violations, count_if(bad_{i} > 0) AS failing_files)"""
        for i, name in enumerate(rules)
    )
    return file_counts_df.selectExpr(f"array({rule_structs_sql}) AS counts").select(
        F.inline("counts")
    )
