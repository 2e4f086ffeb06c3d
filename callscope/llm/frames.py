"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Functions that run in Python workers are shipped by value, so workers need
# the libraries these modules import but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def whole_texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` (null: empty) with the columns ``more``; any
    other column is dropped, so its name cannot clash with a result's."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *more)


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``size`` bytes of ``text``, or one longer text."""
    part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], ddl: str, size: int | None = None) -> DataFrame:
    """Applies ``function`` to each Arrow batch, or to its ``slices`` of ``size``;
    it returns the columns of ``ddl``."""
    schema = to_arrow_schema(T.DataType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for part in slices(batch, size) if size else [batch]:
                    yield pa.RecordBatch.from_pydict(function(part), schema=schema)

    return df.mapInArrow(run, ddl)


def sorted_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of equal ``keys`` in a partition sorted by them, each whole
    even where it crosses a batch.  Holds one batch and one group at a time."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        values = [frame[k].to_numpy() for k in keys]
        change = np.zeros(len(frame), dtype=bool)
        for v in values:
            change[1:] |= v[1:] != v[:-1]
        change[0] = bool(rest) and any(rest[-1][k].iloc[-1] != v[0] for k, v in zip(keys, values))
        cuts = np.flatnonzero(change)
        at = 0
        for cut in cuts:
            if cut > at:
                rest.append(frame.iloc[at:cut])
            if rest:
                yield pd.concat(rest) if len(rest) > 1 else rest[0]
            rest, at = [], cut
        rest.append(frame.iloc[at:])
    if rest:
        yield pd.concat(rest) if len(rest) > 1 else rest[0]
