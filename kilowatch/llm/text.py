"""Shared steps of the corpus operators: whole texts as bytes, with the row they belong to."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: ASCII capitals to small letters; every other byte stays.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def with_text(docs: DataFrame, text_col: str, columns: list[str] | None = None) -> DataFrame:
    """Two columns: ``doc``, the named columns (all by default) as one struct, and ``text``, the UTF-8 bytes.

    Inside the struct, columns keep their names whatever an operator calls its own. A null text is empty.
    """
    names = docs.columns if columns is None else columns
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), text.alias("text"))


def doc_schema(prepared: DataFrame, fields: str) -> StructType:
    """The ``doc`` struct of ``prepared`` followed by the fields of a DDL string."""
    return StructType([StructField("doc", prepared.schema["doc"].dataType), *StructType.fromDDL(fields).fields])


def release_memory() -> None:
    """Give back what a Python worker has freed: it lives on between tasks, beside those of other operators."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):  # only some C libraries offer it
        ctypes.CDLL(None).malloc_trim(0)


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one slice take about ``most_bytes``, or are a single text."""
    for batch in batches:
        sizes = batch.column("text").nbytes // max(batch.num_rows, 1)
        step = max(1, most_bytes // max(sizes, 1))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
    release_memory()
