"""Shared steps of the text operators: saved intermediate tables and bounded Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.session import checkpoint_dir

#: Texts are handed to numpy in slices of about this many bytes, or one text if it is longer.
SLICE_BYTES = 4 << 20


def work_folder(spark) -> str:
    """A new folder name in the shared folder that the session's checkpoint setting names."""
    return f"{checkpoint_dir(spark).rstrip('/')}/waypost-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write df as Parquet in the shared folder and read it from there.

    Steps after it neither repeat the work before it nor depend on the
    executors that did it.
    """
    folder = work_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused(df: DataFrame, name: str) -> str:
    """`name`, lengthened until df has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """A saved copy of df in which each row has a number of its own, and that column's name."""
    row = unused(df, "row_number")
    return saved(df.withColumn(row, F.monotonically_increasing_id())), row


def identified(df: DataFrame) -> tuple[DataFrame, str]:
    """df with a number of its own for each row, and that column's name.

    A whole doc_id that is never null and never repeats serves as it is.  Else a
    numbered copy is saved.
    """
    row = unused(df, "row_number")
    if df.schema["doc_id"].dataType.typeName() in ("long", "integer", "short", "byte"):
        unclear = F.col("doc_id").isNull() | (F.col("count") > 1)
        if df.groupBy("doc_id").count().where(unclear).isEmpty():
            return df.withColumn(row, F.col("doc_id").cast("bigint")), row
    return numbered(df)


def without_rows(df: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """df less the rows whose number stands in `dropped` (row), and less the numbers.

    Joined in the same way at every size, so time and disk keep to the size of df.
    """
    return df.join(saved(dropped.select(F.col("row").alias(row))).hint("merge"), row, "left_anti").drop(row)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in `column` come to about `most` bytes."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        first, held = 0, 0
        for i, n in enumerate(lengths):
            if i > first and held + n > most:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += int(n)
        if len(lengths) > first:
            yield batch.slice(first)


def map_texts(df: DataFrame, column: str, schema: str, make: Callable[[pa.RecordBatch], dict | Iterable[dict]]) -> DataFrame:
    """Run `make` on bounded slices of df; it returns the columns of `schema`, once or several times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            made = make(batch)
            for columns in [made] if isinstance(made, dict) else made:
                yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)
