"""Run a function over whole texts in Arrow batches of bounded size.

``add_text_columns`` is the one way the operators here run Python over documents. Spark splits
the rows; each task receives Arrow batches and hands the function a list of texts of at most
``SLICE_BYTES`` together (a longer text comes alone, and whole).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def pack(docs: DataFrame, *beside: str) -> DataFrame:
    """``text``, the columns ``beside``, and all others of ``docs`` as one column ``doc``.

    Columns that an operator adds then can't clash with those of its input.
    """
    others = [name for name in docs.columns if name != "text"]
    return docs.select(F.struct(*others).alias("doc"), "text", *beside)


def unpack(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``pack`` was given, in their order."""
    return packed.select(*[F.col("text") if name == "text" else F.col("doc")[name].alias(name) for name in columns])


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's ``column`` holds at most ``SLICE_BYTES``, one row at least."""
    start, held = 0, 0
    for i, text in enumerate(batch.column(column)):
        size = text.as_buffer().size if text.is_valid else 0
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def add_text_columns(
    docs: DataFrame, text: str, columns: str, compute: Callable[[list[str | None]], list], keep_text: bool = False
) -> DataFrame:
    """``docs`` with the ``columns`` (DDL) that ``compute`` returns, and without ``text`` unless kept.

    ``compute`` gets a list of texts (None for null) and returns one list or array per column.
    """
    added = StructType.fromDDL(columns)
    kept = docs if keep_text else docs.drop(text)
    schema = StructType(kept.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(field.dataType) for field in added.fields]
        for batch in batches:
            for part in slices(batch, "_text"):
                values = compute(part.column("_text").to_pylist())
                rest = [part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(
                    rest + [pa.array(v, type=t) for v, t in zip(values, types)], names=[f.name for f in schema.fields]
                )

    names = kept.columns
    return docs.select(*names, F.col(text).cast("string").alias("_text")).mapInArrow(run, schema)
