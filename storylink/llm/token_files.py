"""Store token ids in Arrow stream files for zero-copy random access during training.

Documents are encoded, terminated with an EOS token and packed into fixed-length sequences::

    <target>/sequences/<unique name>.arrows    one Arrow IPC stream per range of documents
    <target>/manifest/                         Parquet, one row per file

Each stream row is a sequence: ``input_ids`` and ``attention_mask`` as fixed-size lists, plus the
``doc_ids`` and ``doc_starts`` of the documents that start in it. Only the last sequence of a file
is padded. The manifest stores the byte offset of every record batch to support random access.

Each task attempt writes to a unique file name, and readers use only files listed in the manifest.
Spark commits the manifest once, so failed or duplicate attempts do not affect the result.
"""

import bisect
import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storylink.llm.arrays import blocks, groups, to_binary
from storylink.llm.columns import doc_id
from storylink.llm.encoding import Encoder, encodes_word_by_word
from storylink.session import shuffle_partitions
from storylink.sources.files import Folder

SEQUENCE_LENGTH = 2_048
SEQUENCES_PER_BATCH = 256
# sort_key defines the order of the files.
MANIFEST_SCHEMA = (
    "sort_key string, file string, n_documents bigint, n_tokens bigint, n_sequences bigint,"
    " sequences_per_batch bigint, batch_offsets array<bigint>"
)
_ENCODING_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class _Layout:
    id_type: type
    end_id: int
    sequence_length: int
    sequences_per_batch: int

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self.id_type), self.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )


def write_token_files(
    docs: DataFrame,
    target: str,
    tokenizer_file: str,
    end_id: int,
    keep_order: bool = False,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
) -> None:
    """Encode each text in full, append ``end_id``, and write the ids to the new folder ``target``.

    Documents are sorted by id, nulls last, with ties broken by text hash. With ``keep_order``, the
    input file or partition order is preserved and no shuffle occurs. A null or empty text yields
    only ``end_id``, and duplicate rows are preserved. Other columns are ignored. Empty input
    produces an empty manifest. Token ids are stored as uint16 if they fit.

    ``tokenizer_file`` is read on the driver. Executors access ``target`` through PyArrow.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_type = (
        np.uint16
        if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16
        else np.uint32
    )
    layout = _Layout(id_type, end_id, sequence_length, sequences_per_batch)
    # Workers reuse broadcast values, so the cache of encoded words persists across tasks.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (tokenizer, [] if encodes_word_by_word(tokenizer) else None)
    )
    folder = Folder(spark, f"{target}/sequences")
    folder.create()
    folder_uri = folder.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_tokenizer, word_cache = tokenizer_broadcast.value
        encoder = Encoder(worker_tokenizer, layout.id_type, word_cache)
        fs, folder_path = FileSystem.from_uri(folder_uri)
        for sort_key, group_batches in groups(batches, "sort_key"):
            file_name = f"{uuid.uuid4().hex}.arrows"
            with fs.open_output_stream(f"{folder_path}/{file_name}") as sink:
                packer = _SequencePacker(sink, layout)
                for block in blocks(group_batches, _ENCODING_BLOCK_BYTES):
                    packer.add(block["doc_id"], *encoder.encode(block["text"]))
                entry = {"sort_key": sort_key, "file": file_name, **packer.finish()}
            yield pa.RecordBatch.from_pylist([entry])

    ordered_docs = _preserve_input_order(docs) if keep_order else _order_by_id(docs)
    ordered_docs.mapInArrow(write_files, MANIFEST_SCHEMA).write.parquet(
        f"{target}/manifest"
    )


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds its token
    ids, including the EOS token, as little-endian unsigned 32-bit integers.
    """
    folder_uri = Folder(spark, f"{target}/sequences").uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder_path = FileSystem.from_uri(folder_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{folder_path}/{entry['file']}") as source:
                yield from _unpack_documents(pa.ipc.open_stream(source), entry["start"])

    # The manifest has one row per writer task, so it is small enough for an unpartitioned window.
    token_offset = F.sum("n_tokens").over(Window.orderBy("sort_key")) - F.col(
        "n_tokens"
    )
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{target}/manifest")
        .select("file", token_offset.alias("start"))
        .repartition(shuffle_partitions(spark))
        .mapInArrow(
            read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


class TokenSequences:
    """A random-access dataset of training sequences, read from a local or mounted disk."""

    def __init__(self, target: str):
        self._folder = Path(target, "sequences")
        self._entries = (
            pq.read_table(Path(target, "manifest")).sort_by("sort_key").to_pylist()
        )
        self._firsts = [
            0,
            *itertools.accumulate(entry["n_sequences"] for entry in self._entries),
        ]

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as views into the memory-mapped file."""
        index = range(len(self))[index]
        file_idx = bisect.bisect_right(self._firsts, index) - 1
        entry = self._entries[file_idx]
        batch_idx, row_idx = divmod(
            index - self._firsts[file_idx], entry["sequences_per_batch"]
        )
        with pa.memory_map(str(self._folder / entry["file"])) as source:
            buffer = source.read_buffer()
        message = pa.ipc.read_message(buffer.slice(entry["batch_offsets"][batch_idx]))
        batch = pa.ipc.read_record_batch(message, pa.ipc.read_schema(buffer))
        return (
            batch["input_ids"][row_idx].values,
            batch["attention_mask"][row_idx].values,
        )


def _order_by_id(docs: DataFrame) -> DataFrame:
    # Include the source partition id so that even exact duplicates spread across range partitions.
    sort_columns = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    keyed_docs = docs.select(
        doc_id(),
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    sort_key = F.format_string("%010d", F.spark_partition_id())
    sorted_docs = keyed_docs.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_docs.select("doc_id", "text", sort_key.alias("sort_key"))


def _preserve_input_order(docs: DataFrame) -> DataFrame:
    # Spark part file numbers have five or more digits, so zero-pad them to sort numerically.
    padded_path = F.regexp_replace(F.input_file_name(), r"/part-(\d{5})-", "/part-0$1-")
    sort_key = F.format_string(
        "%s %020d %010d",
        padded_path,
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    return docs.select(doc_id(), "text", sort_key.alias("sort_key"))


class _SequencePacker:
    """Writes one stream file, buffering tokens only until they fill a record batch."""

    def __init__(self, sink: pa.NativeFile, layout: _Layout):
        self._sink = sink
        self._layout = layout
        self._writer = pa.ipc.new_stream(sink, layout.schema)
        # The schema is written lazily, immediately before the first batch.
        self._offsets = [layout.schema.serialize().size]
        self._ids = np.zeros(0, layout.id_type)
        self._starts = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._n_documents = self._n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        starts = len(self._ids) + offsets[:-1] + np.arange(len(doc_ids))
        ids_with_eos = np.insert(token_ids, offsets[1:], self._layout.end_id)
        self._ids = np.concatenate([self._ids, ids_with_eos])
        self._starts = np.concatenate([self._starts, starts])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._n_documents += len(doc_ids)
        self._n_tokens += len(ids_with_eos)
        tokens_per_batch = (
            self._layout.sequence_length * self._layout.sequences_per_batch
        )
        while len(self._ids) >= tokens_per_batch:
            self._write_batch(tokens_per_batch)

    def finish(self) -> dict:
        """Flush the buffer, close the writer and return the file's statistics for the manifest."""
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._writer.close()
        return {
            "n_documents": self._n_documents,
            "n_tokens": self._n_tokens,
            "n_sequences": -(-self._n_tokens // self._layout.sequence_length),
            "sequences_per_batch": self._layout.sequences_per_batch,
            "batch_offsets": self._offsets[:-1],
        }

    def _write_batch(self, n_tokens: int) -> None:
        length = self._layout.sequence_length
        token_ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % length),
            constant_values=self._layout.end_id,
        )
        doc_offsets = np.searchsorted(
            self._starts, np.arange(0, len(token_ids) + 1, length)
        )
        n_docs = int(doc_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(token_ids, length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(token_ids)) < n_tokens, length
            ),
            pa.ListArray.from_arrays(doc_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                doc_offsets, (self._starts[:n_docs] % length).astype(np.int32)
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._layout.schema))
        self._offsets.append(self._sink.tell())
        self._ids = self._ids[n_tokens:]
        self._starts = self._starts[n_docs:] - n_tokens
        self._doc_ids = self._doc_ids[n_docs:]


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents, buffering the last of each batch as it may continue in the next."""
    token_ids, starts, doc_ids = (
        np.zeros(0, "<u4"),
        np.zeros(0, np.int64),
        pa.array([], pa.int64()),
    )

    def build_document_batch(offsets: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": doc_ids[: len(offsets) - 1],
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(token_ids, offsets),
            }
        )

    for batch in batches:
        row_idx = pc.list_parent_indices(batch["doc_starts"]).to_numpy()
        starts_in_batch = (
            row_idx * batch["input_ids"].type.list_size
            + batch["doc_starts"].flatten().to_numpy()
        )
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        starts = np.concatenate([starts, len(token_ids) + starts_in_batch])
        token_ids = np.concatenate([token_ids, unpadded_ids.to_numpy()], dtype="<u4")
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        yield build_document_batch(starts)
        last_start = starts[-1]
        token_ids, starts, doc_ids, start = (
            token_ids[last_start:],
            starts[-1:] - last_start,
            doc_ids[-1:],
            start + last_start,
        )
    yield build_document_batch(np.array([0, len(token_ids)]))
