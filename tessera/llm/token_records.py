"""Token ids in binary record files, with an offset index for reading them in any order.

A file is a series of records, each framed by lengths and masked checksums::

    length of the payload      unsigned 64-bit
    masked CRC-32 of those 8 bytes      unsigned 32-bit
    payload: the token ids, 2 bytes each if every id of the vocabulary fits, else 4
    masked CRC-32 of the payload        unsigned 32-bit

All integers are little-endian. Masking (rotate right by 15 bits, add a
constant) keeps checksums of data that itself holds checksums apart. Records
follow each other in ascending document order, within a file and from file to
file. The index is a Parquet table written by Spark; it names only files of
tasks that succeeded, so what a lost or repeated task leaves is never read.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import runs, text_bytes
from tessera.llm.pieces import PieceCache

MASK = 0xA282EAD8
INDEX = "doc_id long, shard int, file string, position long, n_tokens long, first_in_shard long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join((head, struct.pack("<I", masked_crc(head)), payload, struct.pack("<I", masked_crc(payload))))


def read_frame(file) -> bytes:
    """The next record's payload; raises if a length or checksum does not fit."""
    head = file.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    payload, crc = file.read(size), file.read(4)
    if len(payload) < size or len(crc) < 4 or struct.unpack("<I", crc)[0] != masked_crc(payload):
        raise ValueError("damaged record")
    return payload


@functools.lru_cache(maxsize=2)
def _cache(tokenizer_json: bytes) -> tuple[PieceCache, str]:
    """The library's ids of new pieces, and the type that holds every id."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def encode(pieces: list[bytes]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]

    return PieceCache(encode), "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def write_records(docs: DataFrame, tokenizer: str | Path, folder: str, end_id: int, shards: int | None = None) -> DataFrame:
    """Encode ``text``, append ``end_id`` to each document and write record files to ``folder``; returns the index.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library, which must
    split text as ``tessera.llm.pieces`` does. ``folder`` is a new folder that
    every executor can write to by the same path or URI. Null texts are empty
    documents: only the end id. Rows with equal ids each get a record, a null id
    sorts first, and further columns are left out. An empty table has no files.
    """
    model = Path(tokenizer).read_bytes()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    placed = rows.repartitionByRange(shards, "doc_id") if shards else rows.repartitionByRange("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out, position, written = TaskContext.get().partitionId(), None, 0, 0
        filesystem, root = pa.fs.FileSystem.from_uri(folder)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}.records"
        for batch in batches:
            if out is None and batch.num_rows:
                filesystem.create_dir(root, recursive=True)
                out = filesystem.open_output_stream(f"{root}/{name}", compression=None, buffer_size=1 << 20)
            data, offsets = text_bytes(batch.column(1))
            for low, high in runs(offsets):
                cache, kind = _cache(model)
                start = offsets[low]
                ids, bounds = cache.tokens(data[start : offsets[high]], offsets[low : high + 1] - start)
                ids, places, counts = ids.astype(kind), [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    record = frame(np.append(ids[a:b], np.asarray(end_id, kind)).tobytes())
                    out.write(record)
                    places.append(position)
                    counts.append(b - a + 1)
                    position += len(record)
                n = high - low
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, n), pa.array([shard] * n, pa.int32()), pa.array([name] * n), pa.array(places, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(written + np.cumsum(counts) - counts, pa.int64())],
                    names=["doc_id", "shard", "file", "position", "n_tokens", "first_in_shard"])
                written += sum(counts)
        if out is not None:
            out.close()

    index = f"{folder}/index"
    placed.sortWithinPartitions("doc_id").mapInArrow(write, INDEX).write.parquet(index)
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its file, position, number of ids and ``start``, the number of ids of all documents before it.

    The sum over files runs over one row a file.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = sizes.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    return index.join(before, "shard").withColumn("start", F.col("before") + F.col("first_in_shard")).drop("before", "first_in_shard")


def read_records(index: DataFrame, folder: str, tokenizer: str | Path) -> DataFrame:
    """The rows of ``index``, in any order or number, with ``token_ids``: little-endian unsigned 32-bit integers in a binary.

    Both checksums of every record are verified; a damaged file fails the job.
    """
    kind = _cache(Path(tokenizer).read_bytes())[1]
    rows = index.drop("token_ids")
    schema = f"{rows._jdf.schema().toDDL()}, token_ids binary"
    file_at, position_at = rows.columns.index("file"), rows.columns.index("position")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pa.fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            files, places = batch.column(file_at).to_pylist(), batch.column(position_at).to_pylist()
            for low in range(0, batch.num_rows, 256):
                found = []
                for wanted, place in zip(files[low : low + 256], places[low : low + 256]):
                    if wanted != name:
                        name, file = wanted, pa.BufferedInputStream(filesystem.open_input_file(f"{root}/{wanted}"), 1 << 20)
                        at = 0
                    if place != at:
                        file = filesystem.open_input_file(f"{root}/{wanted}")
                        file.seek(place)
                    payload = read_frame(file)
                    at = place + len(payload) + 16
                    found.append(np.frombuffer(payload, kind).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*batch.slice(low, 256).columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "token_ids"])

    return rows.mapInArrow(read, schema)
