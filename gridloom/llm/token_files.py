"""Write a corpus as entropy-coded files of token ids and read them back in parallel.

The output folder contains ``.rans`` files (see ``token_format`` for the layout) and a ``manifest`` Parquet table
with one row per file. Each task attempt writes uniquely named files, and Spark commits the manifest rows of
only one attempt, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.filesystem import SharedFolder, escape_glob
from gridloom.llm.rans import WORD_DTYPE
from gridloom.llm.texts import slice_by_bytes
from gridloom.llm.token_format import DOCUMENT_DTYPE, TokenFile, serialize_token_file
from gridloom.llm.tokenizing import TextEncoder, WordEncoder
from gridloom.scaling.joins import estimate_task_count
from gridloom.scaling.windows import BLOCK, with_preceding_total
from gridloom.sources.direct_io import open_folder

_MANIFEST_SCHEMA = "part long, file_no long, name string, n_documents long, n_tokens long, n_bytes long"

_INPUT_BYTES_PER_TASK = 48 << 20
_FILES_PER_READ_TASK = 8


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    by_word: bool = False,
    text_bytes_per_file: int = 8 << 20,
) -> None:
    """Tokenize each full ``text``, append ``eos_token_id``, and write the ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty, on storage that pyarrow can access from all executors. ``tokenizer_file``
    is in the ``tokenizers`` library's format; it is read on the driver and broadcast. ``by_word`` is
    much faster, but is only valid for tokenizers that drop whitespace. The blocks of a file share one
    frequency table, built from all its ids, so the texts are shuffled once and tokenized once.

    Null or empty text is stored as ``eos_token_id`` alone. Documents are never split: one larger than
    ``text_bytes_per_file`` gets its own file. Null ``doc_id`` values sort first. Rows with a duplicate ``doc_id``
    are all stored, ordered by text hash. Other columns are ignored. Empty input produces no token files.
    """
    spark = docs.sparkSession
    target = SharedFolder(spark, folder)
    if target.names():
        raise FileExistsError(folder)
    target.create()
    uri = target.uri()
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_broadcast = spark.sparkContext.broadcast(file.read())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoder = None
        chunks = (
            batch[bounds]
            for batch in batches
            for bounds in slice_by_bytes(batch["text"], text_bytes_per_file)
        )
        for file_no, chunk in enumerate(chunks):
            encoder = encoder or (WordEncoder if by_word else TextEncoder)(
                tokenizer_broadcast.value
            )
            name = f"{partition_id:06}-{file_no:05}-{uuid.uuid4().hex[:12]}.rans"
            file_stats = _write_file(
                uri, name, chunk["doc_id"], encoder.encode(chunk["text"]), eos_token_id
            )
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "file_no": file_no, "name": name, **file_stats}]
            )

    text = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    df = docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    # The source partition id acts as a salt, so a heavily duplicated row can be spread across tasks.
    sort_keys = "doc_id", F.xxhash64("text"), "origin"
    sorted_df = df.repartitionByRange(
        estimate_task_count(docs, _INPUT_BYTES_PER_TASK), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.drop("origin").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{target.path}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its ``name``, size statistics, and global token offset ``start``."""
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob(f"{folder}/manifest")
    )
    return with_preceding_total(
        files, [], ["file_no"], F.col("part"), start=F.col("n_tokens")
    ).drop(BLOCK)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are packed as little-endian unsigned 32-bit integers. A missing or corrupt file raises an error.
    """
    uri = SharedFolder(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _read_file(uri, **entry) for batch in batches for entry in batch.to_pylist()
        )

    files = read_manifest(spark, folder).select("name", "start")
    n_tasks = max(
        spark.sparkContext.defaultParallelism, files.count() // _FILES_PER_READ_TASK
    )
    return files.repartition(n_tasks).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_file(
    uri: str, name: str, doc_ids: pa.Array, token_ids: pa.ListArray, eos_token_id: int
) -> dict[str, int]:
    offsets = token_ids.offsets.to_numpy()
    documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
    documents["doc_id"], documents["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
    documents["n_tokens"] = np.diff(offsets) + 1
    ids_with_eos = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_token_id)
    content = serialize_token_file(documents, ids_with_eos)
    filesystem, path = open_folder(uri)
    with filesystem.open_output_stream(f"{path}/{name}") as stream:
        stream.write(content)
    return {
        "n_documents": len(documents),
        "n_tokens": len(ids_with_eos),
        "n_bytes": len(content),
    }


def _read_file(uri: str, name: str, start: int) -> pa.RecordBatch:
    filesystem, path = open_folder(uri)
    with filesystem.open_input_file(f"{path}/{name}") as stream:
        file = TokenFile(stream)
        token_ids = file.read(0, file.n_tokens)
    token_counts = file.documents["n_tokens"].astype(np.int64)
    offsets = np.append(0, np.cumsum(token_counts))
    buffers = [
        None,
        pa.py_buffer((offsets * WORD_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                file.documents["doc_id"].copy(), mask=file.documents["is_null"].copy()
            ),
            "start": start + offsets[:-1],
            "n_tokens": token_counts,
            "ids": pa.Array.from_buffers(pa.binary(), len(token_counts), buffers),
        }
    )
