"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A record set is a folder with record files in ``records/`` and a Parquet ``index/``. All numbers are
little-endian. The record layout is::

    uint64 payload length, uint32 checksum of the length, payload, uint32 checksum of the payload
    payload: int64 doc_id, uint8 has-id flag, uint8 bytes per token id (2 or 4), token ids

Checksums are masked (rotated and offset) CRC-32 values, so they stay reliable for data with embedded checksums.
The index has ``doc_id, part, offset, length, start, n_tokens``. It is written last, so it marks the set as complete.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.llm.dataflow import (
    sort_by_document,
    get_shuffle_partitions,
    store,
    with_partition_offsets,
)
from vintagelake.llm.documents import iter_arrow_values, to_keyed_texts
from vintagelake.llm.tokenizing import encode, load_encoder
from vintagelake.sources.landing import open_filesystem
from vintagelake.storage.folder import Folder

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_PAYLOAD_HEADER_FORMAT = "<q?B"
# The conventional CRC masking constant, added to the rotated checksum.
_MASK_OFFSET = 0xA282EAD8

_READ_BYTES = 4 << 20


class CorruptRecord(ValueError):
    """Raised when a record does not match its checksums or its index entry."""


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    keep_order: bool = False,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write one record per row to the new folder ``path``.

    Records are sorted by ascending ``doc_id`` within and across files. With ``keep_order`` they are written in input
    order, which preserves a randomized order and avoids a Spark shuffle of the texts. ``docs`` should then be read
    from files, so that a retried task sees its rows in the same order.

    ``tokenizer_file`` is a local file in the ``tokenizers`` library's format. ``by_word`` is for tokenizers that
    drop whitespace and encode words independently: it produces the same ids several times faster by encoding each
    distinct word once per worker.

    A null or empty text produces a record with only ``end_id``. Null ids sort first, ties are broken by text hash,
    and duplicate rows produce duplicate records. Other columns are ignored. Empty input writes an empty record set.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    encoder = load_encoder(tokenizer_file, end_id, by_word)
    width = encoder.width
    end_bytes = end_id.to_bytes(encoder.width, "little")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    records_dir = (folder / "records").create().path
    columns = ["doc_id", "part", "offset", "length", "n_before", "n_tokens"]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), partition_id = (
            open_filesystem(records_dir),
            TaskContext.get().partitionId(),
        )
        temp_path = f"{base_path}/.{uuid.uuid4().hex}"
        byte_offset = 0
        token_offset = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for batch in batches:
                entries = []
                for doc_id, encoded in zip(
                    iter_arrow_values(batch["doc_id"]),
                    encode(broadcast_encoder.value, batch["text"]),
                ):
                    ids = encoded + end_bytes
                    header = struct.pack(
                        _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, width
                    )
                    length = stream.write(frame_record(header + ids))
                    entries.append(
                        (
                            partition_id,
                            byte_offset,
                            length,
                            token_offset,
                            len(ids) // width,
                        )
                    )
                    byte_offset, token_offset = (
                        byte_offset + length,
                        token_offset + len(ids) // width,
                    )
                yield pa.record_batch(
                    [batch["doc_id"], *map(pa.array, zip(*entries))], names=columns
                )
        # Retried tasks write identical bytes, so it does not matter which attempt commits the file.
        fs.move(temp_path, _part_file_path(base_path, partition_id))
        _release_memory()

    texts = to_keyed_texts(docs)
    ordered = (texts if keep_order else sort_by_document(texts)).select(
        "doc.doc_id", "text"
    )
    index_entries = store(
        ordered.mapInArrow(
            write_partition, ", ".join(f"{column} bigint" for column in columns)
        )
    )
    broadcast_encoder.unpersist()
    index = with_partition_offsets(index_entries, "n_tokens").withColumn(
        "start", F.col("part_amount") + F.col("n_before")
    )
    index.select(
        "doc_id", "part", "offset", "length", "start", "n_tokens"
    ).write.parquet((folder / "index").path)


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read a record set in file order, or in a random order determined by ``shuffle_seed``.

    Returns ``doc_id``, ``start`` (the token count of all earlier records), ``n_tokens``, and ``ids`` packed as
    little-endian unsigned 32-bit integers. Only the index is shuffled. Raises :class:`CorruptRecord` on corrupt data.
    """
    folder = Folder(spark, path)
    records_dir = (folder / "records").path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_filesystem(records_dir)
        schema = pa.schema(
            {
                "doc_id": pa.int64(),
                "start": pa.int64(),
                "n_tokens": pa.int64(),
                "ids": pa.binary(),
            }
        )
        for group in _group_adjacent_entries(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            with fs.open_input_file(
                _part_file_path(base_path, group[0]["part"])
            ) as file:
                reader = pa.BufferReader(
                    file.read_at(
                        sum(entry["length"] for entry in group), group[0]["offset"]
                    )
                )
            rows = [
                {
                    "start": entry["start"],
                    **_decode_payload(unframe_record(reader.read(entry["length"]))),
                }
                for entry in group
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)
        _release_memory()

    index = spark.read.parquet((folder / "index").pattern)
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )
    ordered = index.repartitionByRange(
        get_shuffle_partitions(index), sort_key
    ).sortWithinPartitions(sort_key)
    return ordered.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def frame_record(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def unframe_record(record: bytes) -> bytes:
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if frame_record(payload) != record:
        raise CorruptRecord("a record's length or checksum does not match its content")
    return payload


def _masked_checksum(content: bytes) -> bytes:
    checksum = zlib.crc32(content)
    return (((checksum >> 15 | checksum << 17) + _MASK_OFFSET) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def _decode_payload(payload: bytes) -> dict:
    doc_id, has_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return {
        "doc_id": doc_id if has_id else None,
        "n_tokens": len(ids),
        "ids": ids.astype("<u4").tobytes(),
    }


def _release_memory() -> None:
    """Release unused Arrow memory. Workers outlive tasks and would otherwise hold their peak memory in later stages."""
    pa.default_memory_pool().release_unused()


def _part_file_path(base_path: str, partition_id: int) -> str:
    return f"{base_path}/part-{partition_id:07d}.rec"


def _group_adjacent_entries(entries: Iterator[dict]) -> Iterator[list[dict]]:
    """Group index entries that are contiguous in the same file, so that each group needs a single read request."""
    group: list[dict] = []
    for entry in entries:
        is_adjacent = group and (entry["part"], entry["offset"]) == (
            group[-1]["part"],
            group[-1]["offset"] + group[-1]["length"],
        )
        if group and not (
            is_adjacent and entry["offset"] - group[0]["offset"] < _READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group
