"""Data-quality operators.

Every row rule is a boolean Column that is true on a violating row, so a whole
rule set is counted in one aggregation pass (``count_if`` per rule) instead of
one job per rule, and nothing is collected beyond the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RuleSet = Sequence[tuple[str, Column]]


class ContractViolation(Exception):
    """Raised when a table breaks its row contract."""


def count_rules(df: DataFrame, rules: RuleSet, name_col: str = "rule", count_col: str = "violations") -> DataFrame:
    """One row per rule with the number of violating rows (zeros included)."""
    if not rules:
        return df.sparkSession.createDataFrame([], f"{name_col} string, {count_col} bigint")
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    pairs = F.array(
        *[F.struct(F.lit(name).alias(name_col), F.col(f"r{i}").cast("bigint").alias(count_col)) for i, (name, _) in enumerate(rules)]
    )
    return counts.select(F.inline(pairs))


def not_null(cols: Sequence[str], prefix: str = "required:") -> list[tuple[str, Column]]:
    return [(f"{prefix}{c}", F.col(c).isNull()) for c in cols]


def accepted_values(col: str, values: Sequence[str]) -> Column:
    """Violation: a non-null value outside ``values`` (exact text)."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(values))


def non_negative(col: str) -> Column:
    """Violation: a value below zero (NULL passes)."""
    return F.coalesce(F.col(col) < 0, F.lit(False))


def schema_mismatches(df: DataFrame, expected: T.StructType) -> int:
    """Expected columns missing from ``df`` or present with another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    return sum(1 for f in expected.fields if actual.get(f.name) != f.dataType)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: key values held by two or more rows, and rows beyond the first.

    Rows with a NULL in any key column are ignored.  The group-by combines
    map-side, so the shuffle carries one count per key and task.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    non_null = df.where(complete)
    per_key = non_null.groupBy(*keys).count().where(F.col("count") > 1)
    return per_key.agg(
        F.count(F.lit(1)).cast("bigint").alias("duplicated_keys"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("excess_rows"),
    )


def failed_rules(rules: RuleSet) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )


def violation_sample(df: DataFrame, rules: RuleSet, order: Sequence[str], limit: int = 5) -> DataFrame:
    """The first ``limit`` violating rows by ``order`` (ascending, NULLs first).

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its own n best
    rows and only those are merged, so the sort never gathers the table.
    """
    flagged = df.select(*order, failed_rules(rules).alias("failed_rules"))
    flagged = flagged.where(F.size("failed_rules") > 0)
    return flagged.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(limit)


def raise_if_any(sample: DataFrame, what: str) -> None:
    """Stop the calling run when a violation sample is not empty."""
    rows = sample.collect()
    if rows:
        lines = "\n".join(str(r.asDict()) for r in rows)
        raise ContractViolation(f"{what}: {len(rows)} sampled violating rows\n{lines}")
