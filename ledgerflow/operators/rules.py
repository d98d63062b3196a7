"""Table rules as distributed validation.

A rule is a SQL boolean expression over one row. Like a SQL ``CHECK``, a row breaks a rule
only when the expression is false; null passes. Not-null and length limits are rules of the
same form, so every row rule of a table is judged in one narrow pass. Key uniqueness and
foreign keys need a shuffle each and are separate operators here.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named row rule: ``expr`` must not be false."""

    name: str
    expr: str
    columns: tuple[str, ...] = field(default=())

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.expr), F.lit(True))

    def to_json(self) -> dict:
        return {"name": self.name, "expr": self.expr, "columns": list(self.columns)}

    @staticmethod
    def from_json(d: Mapping) -> "Rule":
        return Rule(d["name"], d["expr"], tuple(d.get("columns", ())))


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def not_null_rule(columns: Sequence[str], name: str = "not_null") -> Rule:
    expr = " AND ".join(f"{quote(c)} IS NOT NULL" for c in columns)
    return Rule(name, expr, tuple(columns))


def max_length_rule(limits: Mapping[str, int], name: str = "max_length") -> Rule:
    expr = " AND ".join(f"char_length({quote(c)}) <= {n}" for c, n in limits.items())
    return Rule(name, expr, tuple(limits))


def check_rule(name: str, expr: str, columns: Sequence[str]) -> Rule:
    return Rule(name, expr, tuple(columns))


def broken_rules(rules: Iterable[Rule]) -> Column:
    """An array of the names of the rules a row breaks, in rule order; empty when none."""
    flags = [F.when(~r.holds(), F.lit(r.name)) for r in rules]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def predicate_violations(df: DataFrame, rules: Sequence[Rule], key: str) -> DataFrame:
    """One row per (rule_name, key) with at least one breaking row; ``n_rows`` counts such rows.

    All rules share one scan; the explode yields at most ``len(rules)`` rows per input row and
    the aggregate combines map-side before its shuffle.
    """
    return (df.select(F.col(quote(key)).alias(key), F.explode(broken_rules(rules)).alias("rule_name"))
              .groupBy("rule_name", key).agg(F.count(F.lit(1)).alias("n_rows")))


def null_violations(df: DataFrame, columns: Sequence[str], row_key: Column) -> DataFrame:
    """One row per (column_name, row_key) where that column is null; ``n_rows`` counts rows."""
    nulls = F.array_compact(F.array(*[F.when(F.col(quote(c)).isNull(), F.lit(c)) for c in columns]))
    return (df.select(row_key.alias("row_key"), F.explode(nulls).alias("column_name"))
              .groupBy("column_name", "row_key").agg(F.count(F.lit(1)).alias("n_rows")))


def length_violations(df: DataFrame, limits: Mapping[str, int], row_key: Column) -> DataFrame:
    """One row per (column_name, row_key, value_length) of over-long text; ``n_rows`` counts rows."""
    found = F.array_compact(F.array(*[
        F.when(F.char_length(F.col(quote(c))) > n,
               F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(quote(c))).alias("value_length")))
        for c, n in limits.items()]))
    return (df.select(row_key.alias("row_key"), F.explode(found).alias("v"))
              .select("v.column_name", "row_key", "v.value_length")
              .groupBy("column_name", "row_key", "value_length").agg(F.count(F.lit(1)).alias("n_rows")))


def key_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Non-null keys carried by two or more rows.

    ``n_rows`` counts the rows, ``n_distinct_rows`` the distinct rows (nulls equal). Both
    aggregates combine map-side, so a key holding a large share of the rows costs no more
    than any other.
    """
    key = list(key)
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(quote(k)).isNotNull()
    copies = (df.filter(not_null).groupBy(*[quote(c) for c in df.columns])
                .agg(F.count(F.lit(1)).alias("_copies")))
    return (copies.groupBy(*[quote(k) for k in key])
                  .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
                  .filter(F.col("n_rows") > 1))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null child keys with no exactly equal parent key, with the child row count.

    The child is counted per key before the join, so a hot key reaches the join as one row
    per map partition rather than as all of its rows.
    """
    counted = (child.filter(F.col(quote(column)).isNotNull())
                    .groupBy(quote(column)).agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col(quote(parent_column)).alias("_parent_key"))
    return counted.join(parents, F.col(quote(column)) == F.col("_parent_key"), "left_anti")
