"""Adding columns computed in Python to every row of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Rows are handed to Python functions in slices of about this many characters,
# so a run of very long texts does not multiply a worker's memory.
SLICE_CHARS = 1_000_000


def add_columns(
    df: DataFrame, source: str, fields: str, start: Callable[[], Callable[[list], dict[str, list]]]
) -> DataFrame:
    """``df`` with new columns computed from the column ``source``.

    ``fields`` is a schema string of the new columns.  ``start`` runs once per
    task and returns a function that turns a list of source values (nulls
    included) into one list per new column.  A column of ``df`` that has a new
    column's name, in any case, is replaced; all others pass through unread.
    """
    added = StructType.fromDDL(fields)
    new_names = {f.name.lower() for f in added}
    keep = [i for i, f in enumerate(df.schema) if f.name.lower() not in new_names]
    at = df.columns.index(source)
    schema = StructType([df.schema[i] for i in keep] + added.fields)
    names = schema.names
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in _slices(batch, at):
                columns = compute(part.column(at).to_pylist())
                made = [pa.array(columns[f.name], t) for f, t in zip(added, types)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] + made, names=names)

    return df.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, batch.num_rows * SLICE_CHARS // max(1, batch.column(at).nbytes))
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)
