"""Running a function over the texts of a table, in small slices of each Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts in one Arrow batch. Fewer than Spark's default of 10,000, as whole documents are long.
BATCH_ROWS = 1000


def batch_rows(table: DataFrame, rows: int = BATCH_ROWS) -> None:
    """Set how many rows the session sends to Python at once; holds for queries that run from now on."""
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


#: Characters of text handed to a function at once; one longer text makes a slice of its own.
SLICE_CHARS = 4_000_000


def slices(texts: list, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``limit`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    table: DataFrame,
    make: Callable[[], Callable[[list], Iterable[Iterable]]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    as_bytes: bool = False,
    slice_chars: int = SLICE_CHARS,
    rows_at_once: int = BATCH_ROWS,
) -> DataFrame:
    """One output row per input row: the id column as it is, then the columns of ``schema``.

    ``make`` runs once in each task and returns a function from a list of texts to
    columns of results, in ``schema``'s order. A null text is passed as an empty
    one. Only the two named columns are read, so other columns may have any name.
    With ``as_bytes`` the texts are passed as UTF-8 bytes.
    """
    batch_rows(table, rows_at_once)
    kind = dict(table.dtypes)[id_col]
    rows = table.select(
        F.col(f"`{id_col}`").alias("row_id"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("row_text"),
    )
    out_schema = f"`{id_col}` {kind}, {schema}"
    fields = table.sparkSession.createDataFrame([], out_schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(fields)
        work = make()
        for batch in batches:
            column = batch.column(1)
            if as_bytes:
                column = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
            sizes = column.to_pylist()
            for a, b in slices(sizes, slice_chars):
                columns = work(sizes[a:b])
                arrays = [batch.column(0).slice(a, b - a).cast(arrow.field(0).type)]
                arrays += [pa.array(c, type=arrow.field(i + 1).type) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return rows.mapInArrow(run, out_schema)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send ``rows`` rows at once to Python in the jobs that run inside this block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, old)
