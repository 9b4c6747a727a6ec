"""Decode file contents that require a Python decoder, such as gzip, tar and XML."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from zonelake.schemas import Schema, to_ddl


def decode_column(
    files_df: DataFrame,
    column: str,
    decoder: Callable[..., tuple],
    fields: Schema,
    hint: str | None = None,
) -> DataFrame:
    """Replace a non-null column of file contents with the `fields` returned by `decoder`.

    Files are decoded in the tasks that read them, in Arrow batches of bounded size, so their
    contents are never shuffled. The optional `hint` column is passed to the decoder as a second
    argument and dropped from the output.
    """
    decoded_type = StructType.fromDDL(to_ddl(fields))
    arrow_type = to_arrow_type(decoded_type)
    input_columns = [column, hint] if hint else [column]
    schema = StructType([*files_df.drop(*input_columns).schema, *decoded_type])
    field_names = schema.fieldNames()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = (
                memoryview(value.as_buffer()).cast("B") for value in batch[column]
            )
            decoded = list(
                map(
                    decoder,
                    payloads,
                    *(batch[name].to_pylist() for name in input_columns[1:])
                )
            )
            columns = (
                batch.drop_columns(input_columns).columns
                + pa.array(decoded, arrow_type).flatten()
            )
            yield pa.RecordBatch.from_arrays(columns, field_names)

    return files_df.mapInArrow(decode_batches, schema)
