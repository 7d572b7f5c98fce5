"""Adding columns computed by Python code, one bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from estatelab.llm.words import text_chunks


def add_columns(
    df: DataFrame,
    source: str,
    new: Sequence[tuple[str, DataType]],
    make: Callable[..., Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
    slice_bytes: int = 4 << 20,
    beside: Sequence[str] = (),
) -> DataFrame:
    """``df`` with the columns ``new``, which ``make`` derives from the column ``source``.

    ``make`` gets the source values of some rows, nulls as empty values, and
    returns one array per new column; the columns ``beside``, nulls kept, are
    its further arguments.  Rows reach it in slices of about
    ``slice_bytes`` of source data, so memory does not depend on how many
    long texts follow each other.  Columns of ``df`` that carry a new name
    are replaced; ``keep`` limits the old columns that stay.
    """
    names = [name for name, _ in new]
    stay = [f for f in df.schema.fields if f.name not in names and (keep is None or f.name in keep)]
    schema = StructType([*stay, *[StructField(name, kind) for name, kind in new]])
    kept = [f.name for f in stay]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(source)
            if values.null_count:
                values = values.fill_null(b"" if pa.types.is_binary(values.type) else "")
            for low, high in text_chunks(values, slice_bytes):
                part = batch.slice(low, high - low)
                made = make(values.slice(low, high - low), *[part.column(c) for c in beside])
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], *made], names=[*kept, *names])

    columns = list(dict.fromkeys([*kept, source, *beside]))
    return df.select(*columns).mapInArrow(run, schema)
