"""Declared-constraint checks for star tables.

Spark's Parquet tables accept NOT NULL, width and key declarations without
enforcing them, so the engine enforces the row rules itself:

* ``violation_counts``: one aggregation pass counting rows that break each
  not-null and byte-width rule.
* ``guard``: wraps the rows about to be written so the write job fails on the
  first bad row; a failed job commits no files.
* ``split_rejects``: separates rule-breaking rows, labelled with the rule.
* ``duplicate_keys`` and ``orphan_keys``: key reports, since declared keys
  are informational only.
"""
from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import TableSpec


class ConstraintError(RuntimeError):
    """A write was refused because a row broke a declared rule."""


def rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, violation test) for every row rule of a table, not-null rules first."""
    out = [(c, "not_null", F.col(c).isNull()) for c in spec.required]
    for c, n in spec.max_bytes.items():
        out.append((c, f"max_bytes_{n}", F.coalesce(F.octet_length(F.col(c)) > n, F.lit(False))))
    return out


def first_broken_rule(spec: TableSpec) -> Column:
    """Name of the first rule a row breaks, as ``column:rule``, or NULL when it passes."""
    expr = F.lit(None).cast("string")
    for c, rule, test in reversed(rules(spec)):
        expr = F.when(test, F.lit(f"{c}:{rule}")).otherwise(expr)
    return expr


def violation_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per rule: table_name, column_name, rule, violations (zero counts included)."""
    rs = rules(spec)
    sums = df.agg(*[F.count_if(test).alias(f"v{i}") for i, (_, _, test) in enumerate(rs)])
    stack = ", ".join(f"'{c}', '{r}', v{i}" for i, (c, r, _) in enumerate(rs))
    return sums.selectExpr(
        f"stack({len(rs)}, {stack}) as (column_name, rule, violations)"
    ).select(F.lit(spec.name).alias("table_name"), "column_name", "rule",
             F.col("violations").cast("long").alias("violations"))


def guard(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The same rows, guarded so that evaluating a row that breaks a rule fails the job.

    The guard is a filter, so it runs on every row even when a later step
    reads only some columns; a write of the guarded rows commits nothing.
    """
    broken = first_broken_rule(spec)
    msg = F.concat(F.lit(f"refused write to {spec.name}: rule "), broken)
    return df.where(F.when(broken.isNotNull(), F.raise_error(msg)).otherwise(F.lit(True)))


def split_rejects(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, rule-breaking rows with a ``rule`` column)."""
    tagged = df.withColumn("__rule", first_broken_rule(spec))
    good = tagged.where(F.col("__rule").isNull()).drop("__rule")
    bad = tagged.where(F.col("__rule").isNotNull()).withColumnRenamed("__rule", "rule")
    return good, bad


def key_text(c: Column, dtype: str) -> Column:
    """A key value as text: timestamps as ``yyyy-MM-dd HH:mm:ss``, numbers in decimal."""
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by two or more rows: table_name, key_value, rows (NULL keys included)."""
    dtype = dict(df.dtypes)[key]
    counts = df.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return counts.select(F.lit(table).alias("table_name"),
                         key_text(F.col(key), dtype).alias("key_value"), "rows")


def orphan_keys(child: DataFrame, table: str, keys: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-NULL child key values with no parent row: table_name, column_name, key_value, rows.

    ``keys`` holds (column, parent rows, parent column) for each foreign key.
    All of them are counted in one pass over the child rows.
    """
    def values(rows: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
        texts = [F.struct(F.lit(name).alias("column_name"), F.col(c).cast("string").alias("value")) for name, c in pairs]
        return rows.select(F.explode(F.array(*texts)).alias("k")).select("k.*").where(F.col("value").isNotNull())

    counts = (values(child, [(column, column) for column, _, _ in keys])
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    parents = reduce(DataFrame.union, [values(parent, [(column, c)]) for column, parent, c in keys]).distinct()
    text = F.col("value")
    for column, dtype in child.dtypes:
        if dtype.startswith("timestamp"):
            text = F.when(F.col("column_name") == column, key_text(F.col("value").try_cast(dtype), dtype)).otherwise(text)
    return counts.join(parents, ["column_name", "value"], "left_anti").select(
        F.lit(table).alias("table_name"), "column_name", text.alias("key_value"), "rows")
