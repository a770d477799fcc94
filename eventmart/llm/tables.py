"""Reading corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eventmart.plans.runtime import checkpoint_root

# What separates words: the ASCII space and the control characters from tab to
# carriage return. Java and Python regular expressions read it alike.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``source``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later steps then read files that outlive any executor, at their true size,
    instead of computing ``df`` again. The folder is the cluster's scratch
    space; its files stay until the cluster clears it, because the returned
    table is read lazily.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``size`` bytes of text in ``column``, or with one row.

    What a Python worker makes of a text is often many times as large, so a
    whole batch at a time could fill an executor's memory.
    """
    ends = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0)), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
