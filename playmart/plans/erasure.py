"""Erasing listeners from every stored table."""
from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans.etl import WAREHOUSE_TABLES
from playmart.warehouse import Warehouse

log = logging.getLogger(__name__)

CANCELLED = "Cancellation Confirmation"
#: The column of each table that names a listener.
LISTENER = {"staging_events": "userId", "users": "user_id", "songplays": "user_id"}


def cancelled_listeners(events: DataFrame) -> DataFrame:
    """``listener``: every id with a confirmed cancellation."""
    return events.where((F.col("page") == CANCELLED) & (F.col("userId") != "")).select(F.col("userId").alias("listener")).distinct()


def erase_cancelled_listeners(wh: Warehouse) -> DataFrame:
    """Erase all rows of listeners who cancelled, whatever their time, rejected ones included.

    The tables are written anew without these rows and only then take the old
    ones' place.  A stopped call therefore leaves the old tables, from which the
    next one finds the same listeners.  The old files are removed; those that
    an earlier run has written are named in the log instead.

    One row for each table: ``table_name``, ``rows_before``, ``rows_erased``, ``rows_after``.
    """
    def counts() -> dict[str, int]:
        return {name: wh.count(name) for name in WAREHOUSE_TABLES}

    before, gone = counts(), cancelled_listeners(wh.read("staging_events"))

    def keep(name: str, rows: DataFrame) -> DataFrame:
        return rows.join(gone, F.col(LISTENER[name]) == F.col("listener"), "left_anti") if name in LISTENER else rows

    wh.rewrite(keep)
    for folder in wh.remove_superseded():
        log.warning("files of an earlier run still hold erased listeners: %s", folder)
    after = counts()
    return wh.spark.createDataFrame([(n, before[n], before[n] - after[n], after[n]) for n in WAREHOUSE_TABLES],
                                    "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
