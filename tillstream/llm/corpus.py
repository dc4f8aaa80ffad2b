"""Shared utilities for corpus operators: word patterns, row keys and size-bounded batching."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.operators.skew import broadcast_if_small
from tillstream.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text that a task processes per batch. Intermediate arrays use about 20x as much memory.
BATCH_BYTES = 2**20

# Non-null composite key that distinguishes documents even when ids are null or duplicated.
ROW_KEY = ["key_id", "key_hash"]


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which sort in ``doc_id`` order with null ids last."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("key_id"),
        F.xxhash64(doc_id.isNull(), "text").alias("key_hash"),
    ]


def sanitized_text() -> Column:
    """Return ``text`` made safe for Python workers: non-null, with invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*row_key_columns(), F.struct("*").alias("row"))


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``excluded`` on ``ROW_KEY``."""
    excluded_keys = broadcast_if_small(materialize(excluded.select(ROW_KEY)))
    return (
        to_keyed_rows(documents)
        .join(excluded_keys, ROW_KEY, "left_anti")
        .select("row.*")
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that the optimiser cannot inline it into filters or lambdas."""
    return df.withColumn(name, F.explode(F.array(expr)))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            offset = end_offsets[start - 1] if start else 0
            stop = max(
                start + 1,
                int(np.searchsorted(end_offsets, offset + max_bytes, "right")),
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Mapping[str, object]],
    added_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns that ``func`` computes from it.

    ``added_schema`` declares the new columns as DDL, and ``func`` returns their arrays by name.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(added_schema)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            columns = {field.name: batch[field.name] for field in passthrough_fields}
            yield pa.RecordBatch.from_pydict(
                {**columns, **func(batch["text"])}, arrow_schema
            )

    return df.mapInArrow(map_batches, schema)
