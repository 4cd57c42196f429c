"""Helpers for applying Python functions to text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from raincheck.operators.projection import unused_column_name

MAX_BATCH_LENGTH = 2**19


def iter_batch_slices(
    values: pa.Array, max_length: int = MAX_BATCH_LENGTH
) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each with at most ``max_length`` bytes or elements.

    A value that exceeds the limit gets its own slice.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = np.concatenate(
        [[0], np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def with_computed_columns(
    df: DataFrame,
    fields_ddl: str,
    batch_fn: Callable[..., Iterable[tuple]],
    *input_cols: Column,
    max_length: int = MAX_BATCH_LENGTH,
) -> DataFrame:
    """Add the columns declared in ``fields_ddl`` using an Arrow UDF. Only ``input_cols`` leave the JVM.

    ``batch_fn`` receives one list of values per input column and returns one tuple per row. The first
    input must be a string or array column, and its value lengths determine the batch size.
    """
    result_type = StructType.fromDDL(fields_ddl)
    arrow_type = to_arrow_type(result_type)

    def compute_columns(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for batch_slice in iter_batch_slices(columns[0], max_length):
            results.append(
                pa.array(
                    list(
                        batch_fn(
                            *(column[batch_slice].to_pylist() for column in columns)
                        )
                    ),
                    arrow_type,
                )
            )
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not inline it into later filters and run it twice.
    compute_udf = F.arrow_udf(compute_columns, result_type).asNondeterministic()
    result_col = unused_column_name(df, "result")
    computed_df = df.withColumn(result_col, compute_udf(*input_cols))
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def flat_map_texts(
    df: DataFrame, fields_ddl: str, batch_fn: Callable[[list[str]], tuple]
) -> DataFrame:
    """Flat-map each row's ``text`` to zero or more rows with the columns declared in ``fields_ddl``.

    ``batch_fn`` receives a list of texts. It returns the index of the source text for each output row,
    followed by one array per field. All other input columns are passed through to the output rows.
    """
    passthrough_schema = df.drop("text").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(fields_ddl)])
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(output_schema)

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                source_indices, *columns = batch_fn(
                    batch["text"][batch_slice].to_pylist()
                )
                yield pa.record_batch(
                    [
                        *batch[batch_slice]
                        .select(passthrough_cols)
                        .take(source_indices)
                        .columns,
                        *columns,
                    ],
                    schema=arrow_schema,
                )

    return df.mapInArrow(flat_map_partition, output_schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each record batch as tuples. The batches must have a ``text`` column."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            yield from zip(
                *(column.to_pylist() for column in batch[batch_slice].columns)
            )
