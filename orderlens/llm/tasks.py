"""Running Arrow code in Spark tasks, and tables kept in the shared folder."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import new_job_folder
from .text import chunks

# Task code travels with the job, so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BatchFunction = Callable[[pa.RecordBatch], Sequence[pa.Array]]


def add_columns(
    df: DataFrame,
    fields: str,
    start: Callable[[], BatchFunction],
    drop: Sequence[str] = (),
    cut: tuple[int, int] | None = None,
) -> DataFrame:
    """``df`` with columns computed from its Arrow batches.

    ``start`` is called once per task and returns the function from a batch
    to the new arrays. ``fields`` declares these, as in ``"n long, label
    string"``. A column of ``df`` that has one of these names is replaced;
    ``drop`` names input columns that are read but not passed on. With ``cut``,
    a column's place and a number of bytes, batches are computed in pieces of
    about this size of the column, for results much larger than their texts.
    """
    added = T.StructType.fromDDL(fields)
    gone = {*added.names, *drop}
    places = [i for i, name in enumerate(df.columns) if name not in gone]
    schema = T.StructType([df.schema[i] for i in places] + added.fields)
    names = schema.names

    def pieces(batch):
        if cut is None:
            return [batch]
        return [batch.slice(row, len(ends) - 1) for row, _, ends in chunks(batch.column(cut[0]), cut[1])]

    def run(batches):
        compute = start()
        for batch in chain.from_iterable(map(pieces, batches)):
            if batch.num_rows:
                arrays = [batch.column(i) for i in places] + list(compute(batch))
                yield pa.RecordBatch.from_arrays(arrays, names)

    return df.mapInArrow(run, schema)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage: later steps survive lost executors without
    computing ``df`` again.
    """
    path = new_job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
