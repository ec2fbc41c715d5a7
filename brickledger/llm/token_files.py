"""Store token ids in Arrow IPC files for zero-copy random access during training.

A folder contains one file per shard and ``manifest``, a Parquet table listing them. Each file is a
stream of fixed-size record batches with a footer that indexes them. Each row is one sequence:

``input_ids``
    A fixed-size list of token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Documents
    are packed across sequence boundaries, each terminated by ``end_id``.
``attention_mask``
    A fixed-size list of booleans, false for the padding in a file's last sequence.
``doc_ids``, ``doc_ends``
    The documents that end in the sequence, and their end offsets in tokens from the file's start.

Each task attempt writes to a unique file name, and only the attempt that Spark accepts is recorded
in the manifest. A lost executor therefore leaves at most an orphaned file that is never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickledger.llm.arrays import to_list_array
from brickledger.llm.corpus import text_or_empty
from brickledger.llm.encoding import Encoder
from brickledger.llm.words import chunk_slices
from brickledger.operators.layout import shuffle_partitions
from brickledger.operators.running import sum_before, with_running_aggregates
from brickledger.sources.storage import StoragePath
from brickledger.workspace import staged

_ENCODING_CHUNK_BYTES = 4 << 20
_WRITTEN_SHARD_SCHEMA = "shard int, file string, n_documents long, n_tokens long"


@dataclass(frozen=True)
class TokenLayout:
    """Token file layout. If ``shards`` is unset, Spark sizes shards like shuffle partitions."""

    end_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256
    shards: int | None = None


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Tokenize all texts into ``folder`` in ascending ``doc_id`` order and return the manifest.

    The manifest lists each ``shard`` with its ``file``, ``n_documents``, ``n_tokens`` and ``start``
    (the token count of all earlier shards). The folder must be new or empty, and accessible to
    pyarrow on every executor. The tokenizer's JSON file is only needed on the driver.

    Null or empty texts encode to just ``end_id``, and long texts are never truncated. Every row is
    written: null ids sort last, and duplicate ids are ordered by text hash. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = StoragePath(spark, folder)
    if target.names():
        raise FileExistsError(f"The folder {folder} is not empty")
    target.make_folder()
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    location = str(target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield _write_shard(
                chain([first], batches), location, Encoder(tokenizer_json.value), layout
            )

    # Including the source partition id lets a heavily duplicated row span multiple shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    shards = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(
            *([layout.shards] if layout.shards else []), *sort_keys, "origin"
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_partition, _WRITTEN_SHARD_SCHEMA)
    )
    offsets = {"start": sum_before(F.col("n_tokens"))}
    with_running_aggregates(staged(shards), [], ["shard"], offsets).write.parquet(
        f"{location}/manifest"
    )
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard manifest of a completed ``write_token_files`` run."""
    return spark.read.schema(f"{_WRITTEN_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token count of all earlier documents. ``ids`` holds little-endian unsigned
    32-bit integers, including the trailing ``end_id``.
    """
    location = str(StoragePath(spark, folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            with TokenFile(f"{location}/{shard['file']}") as file:
                yield from file.documents(shard["start"])

    shards = read_manifest(spark, location).repartitionById(
        shuffle_partitions(spark), "shard"
    )
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Reader exposing a shard as a sequence of ``(input_ids, attention_mask)`` Arrow arrays.

    Accepts a path or URI. Local files are memory-mapped, so their arrays are zero-copy views.
    """

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
        self._source = pa.memory_map(path) if is_local else fs.open_input_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return (
            last_index * self._batch_sequences
            + self._reader.get_batch(last_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        batch_index, row = divmod(index, self._batch_sequences)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(index)
        batch = self._reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield ``read_documents`` batches, given this file's global token offset ``start``."""
        remainder, n_consumed = np.zeros(0, "<u4"), 0
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([remainder, unpadded_ids.to_numpy()], dtype="<u4")
            offsets = np.append(0, batch["doc_ends"].flatten().to_numpy() - n_consumed)
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + n_consumed + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(offsets) - 1, buffers
                    ),
                }
            )
            remainder = ids[offsets[-1] :]
            n_consumed = n_consumed + offsets[-1]


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a pyarrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    scheme, rest = uri.split("://", 1)
    host, _, path = rest.partition("/")
    fs, root = pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{host}/"
    )
    return fs, f"{root.rstrip('/')}/{path}"


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Encoder,
    layout: TokenLayout,
) -> pa.RecordBatch:
    shard = TaskContext.get().partitionId()
    file_name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.arrow"
    fits_uint16 = max(encoder.id_count, layout.end_id + 1) <= 1 << 16
    packer = _SequencePacker(np.uint16 if fits_uint16 else np.uint32, layout)
    fs, path = _resolve_filesystem(f"{folder}/{file_name}")
    with fs.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, packer.schema
    ) as writer:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _ENCODING_CHUNK_BYTES):
                packer.add(
                    batch["doc_id"][chunk], *encoder.encode(batch["text"][chunk])
                )
                while packer.waiting >= layout.batch_sequences * layout.sequence_length:
                    writer.write_batch(packer.next_batch())
        if packer.waiting:
            writer.write_batch(packer.next_batch())
    counts = {"n_documents": [packer.n_documents], "n_tokens": [packer.n_written]}
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "file": [file_name]} | counts
    )


class _SequencePacker:
    """Buffer tokenized documents and emit record batches of fixed-length sequences."""

    def __init__(self, id_dtype: type, layout: TokenLayout):
        self._layout = layout
        self._ids = np.zeros(0, id_dtype)
        self._ends = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.n_documents = self.n_written = 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(id_dtype), layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int64()),
            },
            {
                "batch_sequences": str(layout.batch_sequences),
                "end_id": str(layout.end_id),
            },
        )

    @property
    def waiting(self) -> int:
        return len(self._ids)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        ends = self.n_written + self.waiting + offsets[1:] + np.arange(1, len(offsets))
        terminated_ids = np.insert(
            ids.astype(self._ids.dtype), offsets[1:], self._layout.end_id
        )
        self._ids, self._ends = np.append(self._ids, terminated_ids), np.append(
            self._ends, ends
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.n_documents += len(doc_ids)

    def next_batch(self) -> pa.RecordBatch:
        seq_len = self._layout.sequence_length
        n_tokens = min(self.waiting, self._layout.batch_sequences * seq_len)
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % seq_len),
            constant_values=self._layout.end_id,
        )
        boundaries = self.n_written + np.arange(0, len(ids) + 1, seq_len)
        doc_offsets = np.searchsorted(self._ends, boundaries, side="right")
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), seq_len),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(ids)) < n_tokens), seq_len
            ),
            to_list_array(self._doc_ids[: doc_offsets[-1]], doc_offsets),
            to_list_array(self._ends[: doc_offsets[-1]], doc_offsets),
        ]
        self._ids, self.n_written = self._ids[n_tokens:], self.n_written + n_tokens
        self._doc_ids, self._ends = (
            self._doc_ids[doc_offsets[-1] :],
            self._ends[doc_offsets[-1] :],
        )
        return pa.record_batch(columns, self.schema)
