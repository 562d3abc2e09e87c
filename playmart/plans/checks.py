"""Key and rule reports over star rows.

Parquet tables do not enforce declared keys, so these reports find what a
constrained warehouse would have refused: rows breaking not-null and width
rules, primary-key values held by several rows, and foreign-key values with
no parent among the rows a validated write would store.  Each report counts
per key value on the map side before any join.
"""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from playmart.operators.constraints import duplicate_keys, orphan_keys, split_rejects, violation_counts
from playmart.schemas import STAR_TABLES, SPECS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def constraint_violations(star: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule of the five star tables, zero counts included."""
    return _union([violation_counts(star[s.name], s) for s in STAR_TABLES])


def duplicate_key_report(star: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(star[s.name], s.name, s.primary_key) for s in STAR_TABLES])


def orphan_key_report(star: dict[str, DataFrame]) -> DataFrame:
    """Child key values with no parent among the rule-passing dimension rows."""
    valid = {name: split_rejects(df, SPECS[name])[0] for name, df in star.items() if name != "songplays"}
    return _union([orphan_keys(star[child], child, [(column, valid[parent], parent_column)
                                                    for column, parent, parent_column in SPECS[child].foreign_keys])
                   for child in ("songplays", "songs")])


# Expected-result SQL (DuckDB); built from the star transforms' SQL.
def _star_ctes() -> str:
    from playmart.plans.star import (DIM_ARTISTS_SQL, DIM_SONGS_SQL, DIM_TIME_SQL, DIM_USERS_SQL,
                                     FACT_SONGPLAYS_SQL)
    return (f"songplays AS ({FACT_SONGPLAYS_SQL}), users AS ({DIM_USERS_SQL}), "
            f"songs AS ({DIM_SONGS_SQL}), artists AS ({DIM_ARTISTS_SQL}), time AS ({DIM_TIME_SQL})")


def _violations_sql() -> str:
    parts = []
    for spec in STAR_TABLES:
        for c in spec.required:
            parts.append(f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {spec.name}")
        for c, n in spec.max_bytes.items():
            parts.append(f"SELECT '{spec.name}', '{c}', 'max_bytes_{n}', "
                         f"count(*) FILTER (WHERE octet_length(encode({c})) > {n}) FROM {spec.name}")
    return f"WITH {_star_ctes()}\n" + "\nUNION ALL\n".join(parts)


def _duplicates_sql() -> str:
    parts = []
    for spec in STAR_TABLES:
        k = spec.primary_key
        text = f"strftime({k}, '%Y-%m-%d %H:%M:%S')" if k == "start_time" else f"CAST({k} AS VARCHAR)"
        parts.append(f"SELECT '{spec.name}' AS table_name, {text} AS key_value, count(*) AS rows "
                     f"FROM {spec.name} GROUP BY {k} HAVING count(*) > 1")
    return f"WITH {_star_ctes()}\n" + "\nUNION ALL\n".join(parts)


def _orphans_sql() -> str:
    def valid(name: str) -> str:
        spec = SPECS[name]
        conds = [f"{c} IS NOT NULL" for c in spec.required]
        conds += [f"octet_length(encode({c})) <= {n}" for c, n in spec.max_bytes.items()]
        return f"(SELECT * FROM {name} WHERE {' AND '.join(conds)})"
    parts = []
    for child in ("songplays", "songs"):
        for column, parent, pc in SPECS[child].foreign_keys:
            text = (f"strftime(c.{column}, '%Y-%m-%d %H:%M:%S')" if column == "start_time"
                    else f"CAST(c.{column} AS VARCHAR)")
            parts.append(
                f"SELECT '{child}' AS table_name, '{column}' AS column_name, {text} AS key_value, "
                f"count(*) AS rows FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {valid(parent)} p WHERE p.{pc} = c.{column}) GROUP BY c.{column}")
    return f"WITH {_star_ctes()}\n" + "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _violations_sql()
DUPLICATE_KEY_REPORT_SQL = _duplicates_sql()
ORPHAN_KEY_REPORT_SQL = _orphans_sql()
