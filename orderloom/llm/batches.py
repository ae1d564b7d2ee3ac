"""Running numpy and Arrow code inside Spark tasks, on a bounded amount of text at a time."""

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

import orderloom
from orderloom.llm.words import find_run_starts
from orderloom.workspace import resolve_hadoop_path, new_scratch_path

# Spark hands Python this much at a time. Its default of 64 MB is held several times over, outside the heap.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20

# Work arrays take some tens of bytes per byte of text.
SLICE_BYTES = 2**20

# What a row counts for besides its text, so that masses of empty texts are sliced too.
_ROW_OVERHEAD_BYTES = 64

_contexts_with_library = weakref.WeakSet()


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Cut rows into even slices that exceed ``limit`` bytes by at most one text. A text is never cut."""
    if not len(texts):
        return []
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(int)
        + _ROW_OVERHEAD_BYTES
    )
    even = sizes.sum() / math.ceil(sizes.sum() / limit)
    cuts = find_run_starts((np.cumsum(sizes) - sizes) // even).tolist()
    return [slice(start, stop) for start, stop in pairwise([*cuts, len(texts)])]


def compute_text_columns(
    spark: SparkSession,
    compute: Callable[..., Sequence],
    schema: pa.Schema,
    *inputs: Column | str,
) -> dict[str, Column]:
    """The columns of ``schema``, all computed in one pass over the ``inputs``, of which the first is text or bytes.

    ``compute`` takes a slice of each input as an Arrow array, and returns the values of each new column.
    """
    prepare_session(spark)

    @F.arrow_udf(from_arrow_schema(schema))
    def by_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_nonempty_batches(batches):
            for rows in slice_by_bytes(batch.field(0)):
                yield pa.record_batch(
                    list(compute(*batch[rows].flatten())), schema
                ).to_struct_array()

    computed = by_slices(F.struct(*inputs))
    return {name: computed[name] for name in schema.names}


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: pa.Schema,
) -> DataFrame:
    """Turn each partition into any number of rows. ``compute`` yields the values of the columns of ``schema``."""
    prepare_session(rows.sparkSession)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(_iter_nonempty_batches(batches)):
            yield pa.record_batch(list(columns), schema)

    mapped.__name__ = compute.__name__
    return rows.mapInArrow(mapped, from_arrow_schema(schema))


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def prepare_session(spark: SparkSession) -> None:
    """Bound the session's Arrow batches unless the user has, and see to it that executors have this library."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_library:
        _distribute_library(spark)
        _contexts_with_library.add(spark.sparkContext)


def _distribute_library(spark: SparkSession) -> None:
    package = Path(orderloom.__file__).parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    system, path = resolve_hadoop_path(
        spark, new_scratch_path(spark, "library") + ".zip"
    )
    stream = system.create(path)
    try:
        stream.write(content.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path.toString())


def _iter_nonempty_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """The non-empty batches. Workers outlive their tasks, so what Arrow has freed goes back to the system each time."""
    for batch in batches:
        if len(batch):
            yield batch
        pa.default_memory_pool().release_unused()
