"""DataFrame utilities shared by the operators."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.session import create_scratch_folder, staged

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NUMBERS_PER_ROW = 1 << 16


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, used in place of the full text in shuffles."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_digest(docs: DataFrame) -> Column:
    """Return a digest over all columns, shared only by exact duplicate rows."""
    other_cols = (
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    )
    return digest(F.to_json(F.struct(F.sha2("text", 256).alias("text"), *other_cols)))


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class Workspace(ExitStack):
    """Context manager for staging tables in the shared folder. They survive executor loss and are deleted on exit."""

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a staging table and read it back."""
        with _eager_shuffle_cleanup(df.sparkSession):
            return self.enter_context(staged(df))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back. Without a path, it lasts until the application ends."""
    spark = df.sparkSession
    path = path or (create_scratch_folder(spark, "table") / "rows").path
    with _eager_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hint_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the corpus is never broadcast.

    The join can spill to disk. If the side is a materialized table, adaptive query execution splits skewed keys.
    """
    return df.hint("merge")


def join_on_text_digest(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join a materialized lookup table whose ``key`` is the text digest. Unmatched rows get nulls."""
    key_col = temp_column_name()
    struct_col = temp_column_name()
    packed_lookup = lookup.select(
        F.col("key").alias(key_col),
        F.struct(*lookup.drop("key").columns).alias(struct_col),
    )
    joined = docs.withColumn(key_col, digest(sanitize_text())).join(
        hint_merge_join(packed_lookup), key_col, "left"
    )
    return with_struct_fields(joined, F.col(struct_col)).drop(key_col, struct_col)


def bounded_sample(df: DataFrame, total_rows: int, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``limit`` rows out of ``total_rows``."""
    normalized_hash = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= 2 * limit / max(total_rows, 1))
        .orderBy(normalized_hash)
        .limit(limit)
    )


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 0 in ``index_col``. Large counts are split across tasks."""
    last_index = F.col(count_col).cast("long") - 1
    chunk_start = F.col(index_col)
    chunk_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(_NUMBERS_PER_ROW)))
    chunks = df.filter(last_index >= 0).withColumn(index_col, chunk_starts)
    indices = F.sequence(
        chunk_start, F.least(chunk_start + _NUMBERS_PER_ROW - 1, last_index)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(num_partitions, *chunks.columns).withColumn(
        index_col, F.explode(indices)
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group of ``keys``. Keys must not be null.

    ``bucket`` must be non-decreasing when sorted by ``order_cols``. For any key, a task then processes
    at most one bucket's rows, or one total per bucket.
    """
    df = df.withColumn("bucket", bucket)
    bucket_totals = df.groupBy(*keys, "bucket").agg(F.sum(value).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("bucket")
    ) - F.col("total")
    running_window = (
        Window.partitionBy(*keys, "bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(output_col, F.sum(value).over(running_window) - value)
        .join(
            bucket_totals.select(*keys, "bucket", bucket_offset.alias("carried")),
            [*keys, "bucket"],
        )
        .withColumn(output_col, F.col(output_col) + F.col("carried"))
        .drop("bucket", "carried")
    )
