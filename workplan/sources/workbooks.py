"""Workbook objects decoded into sheet rows on the executors.

``decode_workbooks`` takes a DataFrame of ``(file_id, path)`` and returns one
row per non-empty sheet row with typed cells, the same shape as the
``sheet_rows`` table. Paths are partitioned across executors and each object
is read straight from its filesystem, so listing, globbing and hidden-name
rules of directory scans never apply: a name with ``[`` or a leading ``_``
is read like any other. A file that cannot be decoded gives one row with
``decode_error`` set instead of failing the job. ``decode_binary`` does the
same for a ``binaryFile`` scan.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workplan.sinks.files import filesystem
from workplan.sinks.xlsx import read_sheet
from workplan.sources.tables import CELL

DECODED = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(CELL)),
    T.StructField("decode_error", T.StringType()),
])

_CELL_ARROW = pa.struct([("kind", pa.string()), ("text", pa.string()), ("number", pa.float64()), ("ts", pa.timestamp("us"))])
_ARROW = pa.schema([("file_id", pa.int64()), ("row_idx", pa.int32()), ("cells", pa.list_(_CELL_ARROW)), ("decode_error", pa.string())])


def _decode(file_id: int, data: bytes | None, problem: str | None):
    if problem is not None:
        return [(file_id, None, [], problem)]
    try:
        return [(file_id, r, cells, None) for r, cells in read_sheet(data)]
    except Exception as exc:  # a corrupt object must not fail the task
        return [(file_id, None, [], f"{type(exc).__name__}: {exc}")]


def _batch(rows) -> pa.RecordBatch:
    cols = list(zip(*rows)) if rows else [[], [], [], []]
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, _ARROW)], schema=_ARROW)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Sheet rows of the workbooks at ``files.path`` (one row group per file id)."""

    def read(batches):
        for batch in batches:
            out = []
            for file_id, path in zip(batch.column("file_id").to_pylist(), batch.column("path").to_pylist()):
                try:
                    fs, p = filesystem(path)
                    with fs.open_input_file(p) as f:
                        data, problem = f.read(), None
                except Exception as exc:
                    data, problem = None, f"unreadable: {type(exc).__name__}: {exc}"
                out.extend(_decode(file_id, data, problem))
            yield _batch(out)

    return files.select(F.col("file_id").cast("long"), "path").mapInArrow(read, DECODED)


def decode_binary(files: DataFrame) -> DataFrame:
    """Sheet rows of a ``binaryFile`` scan joined to ids: columns ``file_id, content``."""

    def read(batches):
        for batch in batches:
            out = []
            for file_id, data in zip(batch.column("file_id").to_pylist(), batch.column("content").to_pylist()):
                out.extend(_decode(file_id, data, None))
            yield _batch(out)

    return files.select(F.col("file_id").cast("long"), "content").mapInArrow(read, DECODED)
