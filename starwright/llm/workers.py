"""Run vectorised Python on the executors in size-bounded batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starwright.sources.files import Folder
from starwright.sources.scratch import new_scratch_path

SLICE_BYTES = 2**20
_PACKAGE_DIR = Path(__file__).parents[1]
_SHIPPED_TO: set[str] = set()
_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId not in _SHIPPED_TO and _PACKAGE_DIR.is_dir():
            scratch_dir = new_scratch_path(spark, "code")
            zip_name = f"{_PACKAGE_DIR.name}-modules.zip"
            Folder(spark, scratch_dir).create(zip_name, _zip_modules())
            sc.addPyFile(f"{scratch_dir}/{zip_name}")
            _SHIPPED_TO.add(sc.applicationId)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def slice_batch(
    columns: Sequence[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split a batch into slices with about ``max_bytes`` of text each. Rows are never split, even if oversized."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // max_bytes, prepend=-1))
    for start, end in pairwise([*starts, len(row_sizes)]):
        yield [column[start:end] for column in columns]
    # Python workers are reused across tasks and would otherwise hold this memory while the JVM needs it.
    pa.default_memory_pool().release_unused()


def make_batch_udf(
    function: Callable[..., Mapping[str, Sequence]],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function that maps Arrow arrays to named arrays as a UDF returning a struct matching ``schema_ddl``."""
    ship_library(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(result: Mapping[str, Sequence]) -> pa.Array:
        arrays = [pa.array(result[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(function(*chunk))
                for chunk in slice_batch(columns, max_bytes)
            ]
        )

    # The UDF is deterministic, but is marked otherwise so the optimizer does not re-evaluate it for every filter.
    return F.arrow_udf(apply, schema).asNondeterministic()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array whose i-th list is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
