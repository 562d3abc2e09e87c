"""A folder of Parquet tables with create, drop, append and reset.

Layout under the warehouse root::

    _generations/                 pointer rows (seq, generation); the highest seq is current
    <generation>/<table>/batch=<id>/accepted=<true|false>/part-*.parquet

Every append writes its own ``batch=<id>`` folder in one Spark job, so a
failed or refused write commits no files and the rows an append added can be
counted from Parquet footers alone.  Rows a quarantining append diverts (bad
records, rows breaking a rule) are written by the same job under
``accepted=false``; they are read as the side tables ``<table>_quarantine``
and ``<table>_rejects``.  Resetting starts a new, empty
generation and points at it; the data of earlier generations is left in
place for the storage's retention policy; only ``remove_superseded`` deletes
files, and only those that the same run has made.  A run that stops midway and is restarted from a reset therefore leaves the
same current tables as one clean run.

One writer at a time is assumed; Parquet on object stores gives no atomic
multi-file commit.
"""
from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.operators.constraints import guard
from playmart.schemas import CREATE_ORDER, SPECS, TableSpec
from playmart.sources.tables import read_if_stored

_POINTER_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                                T.StructField("generation", T.StringType())])

# Lineage columns kept beside the staging columns.
LINEAGE = {
    "staging_events": T.StructType([T.StructField("file_path", T.StringType()),
                                    T.StructField("line_no", T.IntegerType())]),
    "staging_songs": T.StructType([T.StructField("file_path", T.StringType())]),
}

# Side tables for rows that could not load or broke a rule.
QUARANTINE = {
    "staging_events": T.StructType([T.StructField("file_path", T.StringType()),
                                    T.StructField("line_no", T.IntegerType()),
                                    T.StructField("line", T.StringType()),
                                    T.StructField("reason", T.StringType())]),
    "staging_songs": T.StructType([T.StructField("file_path", T.StringType()),
                                   T.StructField("body", T.StringType()),
                                   T.StructField("reason", T.StringType())]),
}


# Columns only diverted rows carry: the raw text and why it could not load, or the broken rule.
_SIDE = {
    "staging_events": T.StructType([T.StructField("line", T.StringType()),
                                    T.StructField("reason", T.StringType())]),
    "staging_songs": T.StructType([T.StructField("body", T.StringType()),
                                   T.StructField("reason", T.StringType())]),
}
_RULE = T.StructType([T.StructField("rule", T.StringType())])
_PARTITIONS = T.StructType([T.StructField("accepted", T.BooleanType()),
                            T.StructField("batch", T.StringType())])
# Ledger of song-play id batches: a row with max_id NULL before a batch is written, one with
# its largest id after.
_ID_LEDGER = T.StructType([T.StructField("batch", T.StringType()), T.StructField("max_id", T.LongType())])


def _table_of(name: str) -> tuple[str, bool]:
    """(stored table, accepted flag) behind a table or side-table name."""
    for suffix in ("_quarantine", "_rejects"):
        if name.endswith(suffix) and name[: -len(suffix)] in SPECS:
            return name[: -len(suffix)], False
    if name in SPECS:
        return name, True
    raise KeyError(f"unknown table {name!r}")


def stored_schema(name: str) -> T.StructType:
    """Columns of a table (spec plus lineage) or of a side table."""
    base, accepted = _table_of(name)
    if accepted:
        extra = LINEAGE.get(base, T.StructType([]))
        return T.StructType(SPECS[base].schema.fields + extra.fields)
    if base in QUARANTINE:
        return QUARANTINE[base]
    return T.StructType(SPECS[base].schema.fields + _RULE.fields)


def written_schema(base: str) -> T.StructType:
    """Data columns written for a table: its columns plus the diverted rows' columns."""
    side = _SIDE.get(base, _RULE)
    return T.StructType(stored_schema(base).fields + side.fields)


def _reason_column(base: str) -> str:
    return "reason" if base in _SIDE else "rule"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._generation: str | None = None
        self._known = False
        self._made: set[str] = set()  # generations that this run has begun

    # -- generations -------------------------------------------------------
    def _pointers(self) -> DataFrame | None:
        return read_if_stored(self.spark, f"{self.root}/_generations", _POINTER_SCHEMA)

    def current(self) -> str | None:
        """The current generation, or None when there are no tables (read once, then tracked)."""
        if not self._known:
            p = self._pointers()
            row = None if p is None else p.orderBy(F.col("seq").desc()).select("generation").first()
            self._generation = None if row is None else row["generation"]
            self._known = True
        return self._generation

    def _point_to(self, generation: str | None) -> None:
        p = self._pointers()
        seq = 0 if p is None else (p.agg(F.max("seq")).first()[0] or 0) + 1
        row = self.spark.createDataFrame([(seq, generation)], _POINTER_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_generations")
        self._generation, self._known = generation, True

    # -- lifecycle ------------------------------------------------------------
    def create_tables(self) -> str:
        """Create the seven tables, empty, in a new generation.

        A generation's tables are defined by their specs: a table folder
        appears with its first append, and a table without one reads as empty.
        """
        generation = self._begin()
        self._point_to(generation)
        return generation

    def _begin(self) -> str:
        generation = uuid.uuid4().hex[:16]
        self._made.add(generation)
        return generation

    def tables(self) -> list[str]:
        """Names of the tables in the current generation (none after a drop)."""
        return [] if self.current() is None else [s.name for s in CREATE_ORDER]

    def drop_tables(self) -> None:
        """Forget every table; dropping when nothing exists is not an error."""
        if self.current() is not None:
            self._point_to(None)

    def reset(self) -> str:
        """Drop and recreate everything, leaving seven empty tables."""
        self.drop_tables()
        return self.create_tables()

    def require(self) -> str:
        g = self.current()
        return g if g is not None else self.create_tables()

    # -- reads and writes -----------------------------------------------------
    def path(self, name: str, generation: str | None = None) -> str:
        g = generation or self.current()
        if g is None:
            raise RuntimeError("the warehouse has no tables; create or reset it first")
        return f"{self.root}/{g}/{_table_of(name)[0]}"

    def _read_written(self, base: str, path: str) -> DataFrame | None:
        return read_if_stored(self.spark, path, T.StructType(written_schema(base).fields + _PARTITIONS.fields))

    def read(self, name: str) -> DataFrame:
        """All rows of a table or side table."""
        base, accepted = _table_of(name)
        df = self._read_written(base, self.path(base))
        if df is None:
            return self.spark.createDataFrame([], stored_schema(name))
        return df.where(F.col("accepted") == F.lit(accepted)).select(*stored_schema(name).names)

    def read_batch(self, name: str, batch: str) -> DataFrame:
        base, accepted = _table_of(name)
        df = self._read_written(base, f"{self.path(base)}/batch={batch}")
        return df.where(F.col("accepted") == F.lit(accepted)).select(*stored_schema(name).names)

    def _write_batch(self, generation: str, name: str, df: DataFrame, batch: str, mode: str = "errorifexists") -> None:
        df.write.mode(mode).partitionBy("accepted").parquet(f"{self.root}/{generation}/{name}/batch={batch}")

    def rewrite(self, keep: Callable[[str, DataFrame], DataFrame]) -> None:
        """Replace every table by what ``keep(table, rows)`` leaves of its rows, diverted ones included.

        The rows go to a new generation, which becomes the current one when all
        are written, so a stopped call changes nothing.  Song-play ids continue
        where they were.
        """
        old, new, next_id = self.require(), self._begin(), self.next_songplay_id()
        for spec in CREATE_ORDER:
            rows = self._read_written(spec.name, self.path(spec.name, old))
            if rows is not None:
                self._write_batch(new, spec.name, keep(spec.name, rows.drop("batch")), uuid.uuid4().hex[:16])
        self.spark.createDataFrame([("before", next_id - 1)], _ID_LEDGER).coalesce(1).write.parquet(f"{self.root}/{new}/_songplay_ids")
        self._point_to(new)

    def remove_superseded(self) -> list[str]:
        """Remove the files of generations that are no longer current, as far as this run has made them.

        Returns the folders that earlier runs have left, which are for the
        owner of the storage to remove.
        """
        self._known = False  # another writer may have gone on since
        pointers = self._pointers()
        known = set() if pointers is None else {r[0] for r in pointers.select("generation").distinct().collect() if r[0]}
        old = (known | self._made) - {self.current()}
        path_of = self.spark._jvm.org.apache.hadoop.fs.Path
        for generation in old & self._made:
            folder = path_of(f"{self.root}/{generation}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._made.discard(generation)
            known.discard(generation)
        return sorted(f"{self.root}/{g}" for g in known - {self.current()})

    # -- song-play ids ----------------------------------------------------------
    def _ledger_path(self) -> str:
        return f"{self.root}/{self.require()}/_songplay_ids"

    def _ledger_note(self, batch: str, max_id) -> None:
        row = self.spark.createDataFrame([(batch, max_id)], _ID_LEDGER)
        row.coalesce(1).write.mode("append").parquet(self._ledger_path())

    def next_songplay_id(self) -> int:
        """One above the largest stored song-play id, without scanning the whole table.

        The ledger holds each batch's largest id.  A batch noted as pending but
        never completed (a stop between the data commit and the ledger note)
        is scanned on its own; a batch whose write failed has no folder.
        """
        ledger = read_if_stored(self.spark, self._ledger_path(), _ID_LEDGER)
        if ledger is None:
            return 0
        per_batch = ledger.groupBy("batch").agg(F.max("max_id").alias("top"))
        known, pending = per_batch.agg(F.max("top"), F.collect_list(F.when(F.col("top").isNull(), F.col("batch")))).first()
        tops = [known]
        for batch in pending:
            rows = self._read_written("songplays", f"{self.path('songplays')}/batch={batch}")
            tops.append(None if rows is None else rows.agg(F.max("songplay_id")).first()[0])
        return max((top + 1 for top in tops if top is not None), default=0)

    def _write_ids_batch(self, rows: DataFrame, batch: str) -> None:
        self._ledger_note(batch, None)
        self._write_batch(self.require(), "songplays", rows, batch)
        top = self._read_written("songplays", f"{self.path('songplays')}/batch={batch}").agg(
            F.max("songplay_id")).first()[0]
        self._ledger_note(batch, top)

    def _batch_counts(self, base: str, batch: str) -> tuple[int, int]:
        """(accepted, diverted) rows of one batch, from partition values and Parquet footers."""
        counts = dict(self._read_written(base, f"{self.path(base)}/batch={batch}")
                      .groupBy("accepted").count().collect())
        return int(counts.get(True, 0)), int(counts.get(False, 0))

    def append(self, name: str, df: DataFrame, validate: bool = True) -> tuple[str, int]:
        """Append rows bound by position to the table's columns; returns (batch id, rows added).

        With ``validate``, a row breaking a not-null or width rule fails the
        write job and nothing is added.
        """
        base, _ = _table_of(name)
        schema = stored_schema(base)
        if len(df.columns) != len(schema.names):
            raise ValueError(f"{name} takes {len(schema.names)} columns, got {len(df.columns)}")
        bound = df.toDF(*schema.names).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if validate:
            bound = guard(bound, _spec_with_lineage(SPECS[base], schema))
        side = _SIDE.get(base, _RULE)
        rows = bound.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in side.fields],
                            F.lit(True).alias("accepted"))
        batch = uuid.uuid4().hex[:16]
        self._write(base, rows, batch)
        return batch, self._batch_counts(base, batch)[0]

    def append_split(self, name: str, df: DataFrame) -> tuple[str, int, int]:
        """Append rows in one job, diverting those whose reason (or rule) column is set.

        ``df`` has the table's columns followed by the diverted rows' columns
        (``line``/``body`` and ``reason`` for staging tables, ``rule`` for star
        tables).  Returns (batch id, rows appended, rows diverted).
        """
        base, _ = _table_of(name)
        schema = written_schema(base)
        bound = df.toDF(*schema.names).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        rows = bound.withColumn("accepted", F.col(_reason_column(base)).isNull())
        batch = uuid.uuid4().hex[:16]
        self._write(base, rows, batch)
        good, bad = self._batch_counts(base, batch)
        return batch, good, bad

    def _write(self, base: str, rows: DataFrame, batch: str) -> None:
        if base == "songplays":
            self._write_ids_batch(rows, batch)
        else:
            self._write_batch(self.require(), base, rows, batch)

    def count(self, name: str) -> int:
        return self.read(name).count()


def _spec_with_lineage(spec: TableSpec, schema: T.StructType) -> TableSpec:
    return TableSpec(spec.name, schema, spec.required, spec.max_bytes, spec.primary_key, spec.foreign_keys)
