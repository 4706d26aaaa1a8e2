"""How the operators read documents, run Python over them and bring findings back to them.

A table of documents has an integer ``doc_id`` and a ``text``. Since ids may be null or repeated,
findings travel under :data:`KEY`, the id together with a hash of the text. Only rows that agree
in both share their findings, and no join multiplies or loses rows.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone.llm.arrays import split_by_size
from tillstone.session import prepare, ship_package
from tillstone.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
    new_scratch_path,
    scratch_scope,
)

KEY_COLUMNS = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id long, text_hash long"
SPANS_TYPE = "array<struct<start: long, end: long>>"

# A task works on this much text at a time, so that its arrays stay within the processor's caches.
SLICE_BYTES = 1 << 19
SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

Columns = Mapping[str, object]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def configure_session(spark: SparkSession) -> SparkSession:
    """Let a session's Python workers import this package, and feed them batches of bounded size."""
    ship_package(spark)
    return prepare(spark, SETTINGS)


def store(rows: DataFrame) -> DataFrame:
    """Write rows to shared storage and free the shuffle files that it took to compute them."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """:func:`store`, with the number of rows."""
    with releasing_shuffles(rows.sparkSession):
        stored, seen = materialize_with_metrics(rows, n="count(*)")
    return stored, seen["n"]


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Run a step and :func:`store` its result, removing all that it stored on the way."""
    path = new_scratch_path(spark, "step")
    with scratch_scope(spark), releasing_shuffles(spark):
        rows = step()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def optional_column(rows: DataFrame, name: str) -> Column:
    """A column as text, or nulls if the table lacks it."""
    present = name in (column.lower() for column in rows.columns)
    return (col(name) if present else lit(None)).cast("string").alias(name)


def document_key() -> Column:
    """:data:`KEY` as one value, which equals itself even if the id is null."""
    text_hash = xxhash64(col("text").cast("string"))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def select_keyed_text(docs: DataFrame, *others: str) -> DataFrame:
    """The key and text of each document, and the named optional columns."""
    key = (document_key()[name].alias(name) for name in KEY_COLUMNS)
    return docs.select(
        *key, col("text").cast("string"), *(optional_column(docs, n) for n in others)
    )


def unique_column_name(rows: DataFrame) -> str:
    """A column name that cannot clash, as it is longer than all that the table has."""
    return "_" * (1 + max(map(len, rows.columns)))


def drop_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents, with all their columns, but for those that a result marks as not ``kept``.

    Those are stored first. If they measure small, as they often do, the texts are not shuffled.
    """
    name = unique_column_name(docs)
    rejected = store(
        verdicts.where("NOT kept").select(struct(*KEY_COLUMNS).alias(name))
    )
    return docs.join(rejected, document_key() == col(name), "left_anti")


def join_findings(
    docs: DataFrame, findings: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Add to each document its row of ``findings``, one per key, as a struct column."""
    packed = findings.select(struct("*").alias(name))
    key = struct(*(col(name)[part].alias(part) for part in KEY_COLUMNS))
    return docs.join(packed, document_key() == key, how)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Arrow arrays, numpy arrays or lists as a batch of the given types."""

    def convert(values, kind):
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    return pa.record_batch(
        [convert(columns[f.name], f.type) for f in schema], schema=schema
    )


def iter_slices(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Whole rows, in portions of about ``budget`` bytes of text."""
    for batch in batches:
        sizes = pa.repeat(64, len(batch)).to_numpy()
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                sizes = sizes + pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in split_by_size(sizes, budget):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Give freed memory back to the system, which Arrow's and glibc's allocators are slow to do."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """Run a function over the :func:`slices` of each partition. It yields columns by name.

    Spark keeps its Python workers between tasks, so each gives back what it no longer needs.
    """
    configure_session(rows.sparkSession)
    types = arrow_schema(schema)

    def run(batches):
        yield from (
            to_record_batch(columns, types)
            for columns in function(iter_slices(batches, budget))
        )
        release_memory()

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """Run a function on each slice. Columns of ``schema`` that it leaves out are the input's."""

    def each(batches):
        for batch in batches:
            yield {**dict(zip(batch.schema.names, batch.columns)), **function(batch)}

    each.__name__ = function.__name__
    return map_partitions(rows, each, schema, budget)


def annotate(
    rows: DataFrame,
    function: Callable[..., Columns],
    schema: str,
    *,
    column: str = "text",
    findings: DataFrame | None = None,
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that a function computes from one column and, if given, from findings.

    Columns of the same names are replaced, and all others pass through.
    """
    added = StructType.fromDDL(schema)
    inputs = [column.lower()]
    if findings is not None:
        inputs.append(unique_column_name(rows))
        rows = join_findings(rows, findings, inputs[1])
    names = [name.lower() for name in rows.columns]
    if inputs[0] not in names:
        raise ValueError(f"the table has no column {column!r}")
    arguments = [f"_{names.index(name)}" for name in inputs]
    staying = [
        i for i, name in enumerate(names) if name not in (*added.names, *inputs[1:])
    ]
    numbered = rows.toDF(*(f"_{i}" for i in range(len(names))))

    def apply(batch):
        return function(*(batch[name] for name in arguments))

    apply.__name__ = function.__name__
    result = StructType([*(numbered.schema[i] for i in staying), *added])
    computed = map_slices(numbered, apply, result, budget)
    return computed.toDF(*(rows.columns[i] for i in staying), *added.names)


def take_keys(batch: pa.RecordBatch, rows) -> Columns:
    """The key columns of a slice, at the given row numbers."""
    return {name: batch[name].take(rows) for name in KEY_COLUMNS}
