"""Watch a folder and load each result file once, as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.filesystem import SharedFolder, escape_glob
from gridloom.operators.offers import build_file_input
from gridloom.operators.options import DEFAULT_OPTIONS, ReadOptions
from gridloom.operators.scan import scan_folder
from gridloom.plans.ingest import FILE_LOG
from gridloom.plans.load import WriteSet
from gridloom.scaling.scratch import materialize, scratch_scope
from gridloom.schemas import FACT_TABLES
from gridloom.sources.folder import discover_files
from gridloom.sources.manifest import filter_result_files
from gridloom.storage.warehouse import Warehouse
from gridloom.streaming.delivery import start_exactly_once_stream
from gridloom.streaming.revisions import append_all, keep_latest_revision


def watch_folder(
    folder: str,
    warehouse: Warehouse,
    newest_wins: bool = False,
    catalog: DataFrame | None = None,
    options: ReadOptions = DEFAULT_OPTIONS,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load new files as they arrive in ``folder``. Each file must be placed there atomically.

    Every file gets a row in the warehouse's file log, including its error, if any. File names in that log
    are never reprocessed, so a revised file needs a new name, such as ``1y_high_v2_...``.

    The folder is listed once per start or trigger, and new file names are kept in tables. Spark's file source
    would list it again for every micro-batch, with one task per file, and hold all names on the driver.

    Args:
        folder: The folder to watch.
        warehouse: The warehouse to load into.
        newest_wins: Keep only the latest file per kind and run key, instead of appending all of them.
        catalog: A lookup by ``file_name`` with the original ``modified_at`` of files whose timestamp was
            lost in copying, and a ``file_id`` that breaks ties between equal timestamps.
        options: How files are read and pruned.
        every: The polling interval; by default the stream processes all available files and stops.
        files_per_batch: The maximum number of files per micro-batch; by default all pending files.
    """

    def build_write_set(manifest: DataFrame) -> WriteSet | None:
        manifest = materialize(manifest, "arrivals")
        if manifest.isEmpty():
            return None
        scan = scan_folder(folder, manifest, options)
        load_inputs = [build_file_input(scan, table) for table in FACT_TABLES]
        if newest_wins:
            changes, side_tables = keep_latest_revision(
                warehouse, load_inputs, _resolve_revisions(scan.files, catalog)
            )
        else:
            changes, side_tables = append_all(warehouse, load_inputs)
        return changes, {**side_tables, FILE_LOG: scan.outcomes()}

    def poll_folder(_: DataFrame) -> WriteSet | None:
        new_files = _find_pending_files(folder, warehouse)
        return build_write_set(
            new_files.limit(files_per_batch) if files_per_batch else new_files
        )

    if every:
        return start_exactly_once_stream(
            warehouse.spark.readStream.format("rate").load(),
            warehouse,
            "folder_polls",
            poll_folder,
            every,
        )

    pending_files = materialize(_find_pending_files(folder, warehouse), "waiting")

    def process_queued_files(batch: DataFrame) -> WriteSet | None:
        # After a crash, a file name may be enqueued twice, or the file may no longer exist.
        return build_write_set(
            _exclude_logged_files(
                pending_files.join(batch, "file_name", "left_semi"), warehouse
            )
        )

    queue_stream = _enqueue_files(
        pending_files, f"{warehouse.root}/streams/announced_files", files_per_batch
    )
    return start_exactly_once_stream(
        queue_stream, warehouse, "folder_arrivals", process_queued_files
    )


def _enqueue_files(
    files: DataFrame, queue_path: str, files_per_batch: int | None
) -> DataFrame:
    """Append the ``file_name`` of all ``files`` to the table at ``queue_path``, and return that table as a stream."""
    spark = files.sparkSession
    file_names = files.select("file_name")
    SharedFolder(spark, queue_path).create()
    if not file_names.isEmpty():
        file_names.write.option("maxRecordsPerFile", files_per_batch or 0).parquet(
            queue_path, mode="append"
        )
    reader = spark.readStream.schema(file_names.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", 1)
    return reader.parquet(escape_glob(queue_path))


def _find_pending_files(folder: str, warehouse: Warehouse) -> DataFrame:
    """Return the manifest of the result files that are not in the file log yet."""
    return _exclude_logged_files(
        filter_result_files(discover_files(warehouse.spark, folder)), warehouse
    )


def _exclude_logged_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    file_log = warehouse.side_table(FILE_LOG)
    return files if file_log is None else files.join(file_log, "file_name", "left_anti")


def _resolve_revisions(files: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Return each file's revision timestamp and id from the catalog, falling back to the folder listing."""
    revision = F.struct(
        F.col("modified_at").alias("revised_at"), F.col("file_id").alias("revision_id")
    )
    revisions = files.select(
        "file_name", F.col("file_id").alias("source_id"), revision.alias("revision")
    )
    if catalog is not None:
        revisions = revisions.join(
            catalog.select("file_name", revision.alias("catalogued")),
            "file_name",
            "left",
        )
        revisions = revisions.withColumn(
            "revision", F.coalesce("catalogued", "revision")
        )
    return revisions.select("source_id", "revision.*")
