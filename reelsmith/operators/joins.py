"""Intermediate tables and join conditions.

Joins are left to Spark: it broadcasts a side below ``spark.sql.autoBroadcastJoinThreshold``
bytes and splits the partitions of hot keys otherwise.  For that it must know a side's size,
which ``stored`` gives it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and cut its lineage.

    The result survives the loss of executors, and counting it does not rerun the
    plan that produced it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the session's shared folder and read back, with a known size."""
    path = f"{checkpoint_root(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    """Join condition that treats null as equal to null for each column pair."""
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else (cond & c)
    return cond
