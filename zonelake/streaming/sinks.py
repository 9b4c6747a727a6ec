"""Streaming sinks with exactly-once output across restarts.

Every job takes `every`: a trigger interval such as "5 seconds" to run continuously, or None to
process the available data and stop. Each checkpoint is stored inside its table's directory, so the
two are always moved or reset together.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonelake.storage.folders import Folder
from zonelake.storage.tables import Table
from zonelake.storage.versioned import VersionedTable


def start(
    writer: DataStreamWriter, base_folder: Folder, every: str | None
) -> StreamingQuery:
    """Start a stream, or resume it from the checkpoint in `base_folder`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=(base_folder / "_checkpoint").uri
    )


def start_append_sink(table: Table, df: DataFrame, every: str | None) -> StreamingQuery:
    """Append each row exactly once. Readers see only files from committed batches."""
    spec = table.spec
    writer = df.select(*spec.columns).writeStream.format(spec.format)
    writer = writer.partitionBy(*spec.partition_by).option("path", table.folder.uri)
    return start(writer, table.folder, every)


def start_versioned_sink(
    table: VersionedTable,
    df: DataFrame,
    output_mode: str,
    write_version: Callable[[DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Write one table version per micro-batch using `write_version`.

    Batch n produces version n, so a batch replayed after a restart can be detected by its ID.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_version():
            write_version(batch)
        else:
            # The output is already committed, but streaming state is saved only if the batch runs.
            batch.write.format("noop").mode("overwrite").save()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return start(writer, table.folder, every)
