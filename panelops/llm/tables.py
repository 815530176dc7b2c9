"""Small shared pieces: written intermediate tables and byte buffers for Arrow batches."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelops.session import fresh_folder

# Bytes of texts that a worker turns into Python objects at a time, where rows are independent.
PART = 4 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOADED: dict[Hashable, Any] = {}


def loaded(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives for ``key``, made once per worker process and kept until another key is asked for.

    Workers outlive a job, so those of a later one would otherwise still hold all earlier vocabularies.
    """
    if key not in _LOADED:
        _LOADED.clear()
        gc.collect()  # a vocabulary and what is remembered of it refer to each other
        _LOADED[key] = make()
    return _LOADED[key]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared store and read it back.

    This cuts the lineage: a lost executor costs one stage, not the whole job, and values drawn
    while writing (such as generated row numbers) stay as they were written.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def slices(texts: list[str], size: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that together hold about ``size`` characters, one text at least."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text)
    if texts:
        yield start, len(texts)


def binary_column(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def int_lists(buffers: list[bytes]) -> pa.Array:
    """Lists of int32 from the little-endian bytes of each list, without a Python int per value."""
    sizes = np.fromiter((len(b) // 4 for b in buffers), np.int64, len(buffers))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    flat = np.frombuffer(b"".join(buffers), np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send workers about ``PART`` bytes at a time, unless the session has a limit of its own.

    By default a batch has up to 64 MB, which the executor and the worker both hold.
    """
    if BATCH_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_CONF, str(PART))


def map_batches(df: DataFrame, f: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType, size: int | None = None) -> DataFrame:
    """Apply ``f`` to each Arrow batch; batches for which it returns None vanish.

    With ``size``, batches of more bytes are cut into parts of about that size, so that a worker
    holds the Python objects of one part at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = -(-batch.num_rows // (1 + batch.nbytes // size)) if size else batch.num_rows
            for start in range(0, batch.num_rows, rows or 1):
                if (out := f(batch.slice(start, rows))) is not None:
                    yield out

    bound_batches(df.sparkSession)
    return df.mapInArrow(run, schema)
