"""Helpers for running this package's Python code on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballotlink.llm.arrays import iter_slices
from ballotlink.sources.folders import create_scratch_folder

_PACKAGE_NAME = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so it need not be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_modules(archive, resources.files(_PACKAGE_NAME), _PACKAGE_NAME)
    zip_path = create_scratch_folder(spark, "code") / f"{_PACKAGE_NAME}-tasks.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(column: str | Column) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def _release_memory() -> None:
    """Return unused memory to the OS at the end of a task, since Spark keeps idle workers alive."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_batched_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a few megabytes of non-null values at a time.

    ``func`` is broadcast, so its state, such as a vocabulary or a model, must be bounded in size.
    Each Python worker reuses its copy, including anything it has cached, across the job's tasks.
    """
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for batch_slice in iter_slices(values):
                yield broadcast_func.value(values[batch_slice])
        _release_memory()

    # Mark as nondeterministic so Catalyst does not duplicate the expensive call in a filter on it.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's batches through ``func``, which yields dictionaries of columns."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(map_batches, spark_schema)


def to_struct_array(**columns) -> pa.StructArray:
    """Combine equal-length columns into a struct array, as a :func:`make_batched_udf` result."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
