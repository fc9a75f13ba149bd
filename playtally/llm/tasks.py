"""Run NumPy code on Arrow batches inside Spark tasks."""

import ctypes
import io
import itertools
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from playtally.llm.arrays import run_offsets
from playtally.session import create_scratch_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: intermediate arrays are many times larger than the input text.
BATCH_BYTES = 2 << 20

ReturnType = str | DataType | pa.DataType

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_applications: set[str] = set()


def _prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and ship this package to the executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc.applicationId in _prepared_applications:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    folder = create_scratch_folder(spark, "code")
    archive_name = f"{folder.name}.zip"
    folder.write_note(archive_name, archive.getvalue())
    sc.addPyFile((folder / archive_name).uri)
    _prepared_applications.add(sc.applicationId)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _to_spark_type(return_type: ReturnType) -> str | DataType:
    return (
        from_arrow_type(return_type)
        if isinstance(return_type, pa.DataType)
        else return_type
    )


def _arrow_udf_column(
    df: DataFrame, func: Callable, return_type: ReturnType, inputs: Sequence
) -> Column:
    _prepare_session(df.sparkSession)
    # Marked nondeterministic only to stop the optimizer from copying the UDF into filters and running it twice.
    return F.arrow_udf(func, _to_spark_type(return_type)).asNondeterministic()(*inputs)


def apply_arrow_udf(
    df: DataFrame, func: Callable[..., pa.Array], return_type: ReturnType, *inputs
) -> Column:
    """Return a column for ``df`` that applies ``func`` as an Arrow UDF, passing one array per input."""

    def evaluate(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return _arrow_udf_column(df, evaluate, return_type, inputs)


def apply_buffered_arrow_udf(
    df: DataFrame, func: Callable, return_type: ReturnType, column: Column, size: int
) -> Column:
    """Like :func:`apply_arrow_udf`, but buffer batches so that work can be shared across them.

    ``func`` receives a list of arrays totaling about ``size`` bytes and yields one result per array.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(array.nbytes for array in buffer) >= size:
                yield from func(buffer)
                buffer = []
        if buffer:
            yield from func(buffer)
            buffer.clear()
        _release_memory()

    return _arrow_udf_column(df, evaluate, return_type, [column])


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the group offsets of a batch sorted by numeric ``keys``."""
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def map_batches(df: DataFrame, func: Callable, schema: ReturnType) -> DataFrame:
    """Stream the record batches of each partition through ``func``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, _to_spark_type(schema))


def _repartition_and_sort(
    df: DataFrame, keys: Sequence[str], order: Sequence
) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: ReturnType,
    order: Sequence = (),
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to sorted batches of about ``size`` bytes, each containing many complete groups.

    The caller must bound the size of a group.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(chunk.nbytes for chunk in buffer) >= size:
                combined = pa.concat_batches(buffer)
                last_group_start = group_offsets(combined, keys)[-2]
                buffer = [combined[last_group_start:]]
                if last_group_start:
                    yield func(combined[:last_group_start])
        if buffer:
            yield func(pa.concat_batches(buffer))

    return map_batches(
        _repartition_and_sort(df, keys, order), process_partition, schema
    )


def map_large_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: ReturnType,
    order: Sequence = (),
) -> DataFrame:
    """Stream the sorted batches of each group through ``func``, so a group need not fit in memory."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start:end]
            for batch in batches
            for start, end in itertools.pairwise(group_offsets(batch, [key]))
        )
        for _, group in itertools.groupby(slices, lambda chunk: chunk[key][0].as_py()):
            yield from func(group)

    return map_batches(
        _repartition_and_sort(df, [key], order), process_partition, schema
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input in batches of exactly ``batch_rows`` rows. The last batch may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > batch_rows:
            combined = pa.concat_batches(buffer)
            buffer = [combined[batch_rows:]]
            yield combined[:batch_rows]
    if buffer:
        buffer = [pa.concat_batches(buffer)]
        yield buffer[0]
