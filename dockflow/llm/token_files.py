"""Binary files of token ids, bit-packed to the minimum width the vocabulary needs.

A target holds ``data/*.tokens`` and an ``index`` table with one row per block. A file is a sequence
of blocks of whole documents, and everything in a block is little-endian:

====================  ======================================================================
header                magic ``DFT1``, bits per id (uint32), document and id counts (uint64 each)
per document          document id (int64), token count (uint32), then 1 if its id is null
packed ids            id ``i`` at bits ``i * bits`` to ``(i + 1) * bits``, lowest bit first
====================  ======================================================================

The index stores each block's byte offset and global token offset, so any id can be read with one
seek. Each task attempt writes a uniquely named file and readers use only the committed index, so
lost executors and interrupted runs never expose partial writes.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockflow.llm.arrays import (
    from_byte_buffer,
    split_batches_by_size,
    read_uint64_windows,
    lengths_to_offsets,
)
from dockflow.llm.documents import id_sort_key, select_keyed_documents
from dockflow.llm.steps import store
from dockflow.llm.tokenizing import BatchEncoder
from dockflow.operators.ordered import with_running_aggregates
from dockflow.session import get_shuffle_parallelism
from dockflow.storage.files import Folder
from dockflow.storage.tables import Table, read_stored_table

# Target bytes of input text per block and per file.
BLOCK_BYTES = 4 << 20
FILE_BYTES = 128 << 20

_MAGIC_BYTES = b"DFT1"
_HEADER_FORMAT = "<4sIQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("is_null", "?")])


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids at a width of ``bits`` (at most 32); 64 ids fill exactly ``bits`` words."""
    groups = np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64)
    words = np.zeros((bits + 1, len(groups)), "<u8")
    for position, column in enumerate(groups.T):
        (word, shift), values = divmod(position * bits, 64), column.astype(np.uint64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> 64 - shift
    return words[:bits].T.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(packed: bytes, bits: int, count: int, first_bit: int = 0) -> np.ndarray:
    """Unpack ``count`` ids starting at bit offset ``first_bit``."""
    bit_offsets = np.arange(first_bit, first_bit + count * bits, bits)
    words = read_uint64_windows(np.frombuffer(packed, np.uint8))[bit_offsets >> 3]
    words >>= bit_offsets.astype(np.uint8) & 7
    return words.astype("<u4") & (1 << bits) - 1


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_file(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    bits: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    blocks = split_batches_by_size(batches, block_bytes)
    if (first_block := next(blocks, None)) is None:
        return
    encoder, index = BatchEncoder(tokenizer.value), []
    (filesystem, folder), name = (
        _resolve_filesystem(uri),
        f"data/{uuid.uuid4().hex}.tokens",
    )
    filesystem.create_dir(f"{folder}/data")
    with filesystem.open_output_stream(f"{folder}/{name}") as file:
        for batch in chain([first_block], blocks):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_ids = batch["doc_id"]
            columns = [doc_ids.fill_null(0), np.diff(offsets) + 1, doc_ids.is_null()]
            index.append({"file": name, "offset": file.tell(), "n_tokens": len(ids)})
            file.write(
                struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, bits, len(batch), len(ids))
            )
            file.write(np.rec.fromarrays(columns, _DOCUMENT_DTYPE).tobytes())
            file.write(pack_ids(ids, bits))
    yield pa.RecordBatch.from_pylist(index)


def write_token_files(
    docs: DataFrame,
    target: str,
    tokenizer_file: str,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
    file_bytes: int = FILE_BYTES,
    order_by: str = "doc_id",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the ids by ascending ``order_by``.

    Returns the index: each block's ``file``, byte ``offset``, ``n_tokens`` and token ``start``.
    A null or empty text yields only the end id. Nulls sort last, ties are broken by id and then by
    text hash, and duplicate rows are kept. Other columns are ignored. Empty input gives an empty
    index. Each text is encoded all at once, which takes tens of times its size in memory.
    """
    spark = docs.sparkSession
    texts = select_keyed_documents(docs, F.col(order_by).alias("turn"))
    sort_keys = [F.asc_nulls_last("turn"), id_sort_key(), "text_hash"]
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must fit into 32 bits")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = max(
        1, end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    ).bit_length()
    write_partition = partial(
        _write_file,
        uri=Folder(spark, target).uri,
        tokenizer=spark.sparkContext.broadcast(tokenizer_json),
        end_id=end_id,
        bits=bits,
        block_bytes=block_bytes,
    )
    # Small corpora get one file per core, unless the files would be smaller than a block.
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = spark.sparkContext.defaultParallelism
    n_files = min(
        total_bytes // block_bytes + 1, max(total_bytes // file_bytes, n_cores)
    )
    blocks = store(
        texts.repartitionByRange(n_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "file string, offset bigint, n_tokens bigint")
        .withColumn("part", F.spark_partition_id())
    )
    index = with_running_aggregates(
        blocks, [], ["part", "offset"], sums={"start": F.col("n_tokens")}
    )
    return Table(spark, f"{target}/index").replace(index.drop("part")).read()


class _TokenBlock:
    """Lazy reader for a stored block. Only the header is read up front."""

    def __init__(self, file: pa.NativeFile, offset: int, start: int) -> None:
        self.start, self._file = start, file
        header = self._read(struct.calcsize(_HEADER_FORMAT), offset)
        magic, self.bits, n_docs, self.n_tokens = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC_BYTES:
            raise ValueError(f"No block of token ids starts at byte {offset}")
        self._documents_at = offset + len(header)
        self._ids_at = self._documents_at + n_docs * _DOCUMENT_DTYPE.itemsize

    def _read(self, size: int, offset: int) -> bytes:
        data = self._file.read_at(size, offset)
        if len(data) < size:
            raise EOFError("A file of token ids is cut short")
        return data

    def documents(self) -> np.ndarray:
        size = self._ids_at - self._documents_at
        return np.frombuffer(self._read(size, self._documents_at), _DOCUMENT_DTYPE)

    def ids(self, first: int, count: int) -> np.ndarray:
        byte_offset, bit_offset = divmod(first * self.bits, 8)
        packed = self._read(
            (bit_offset + count * self.bits + 7) // 8, self._ids_at + byte_offset
        )
        return unpack_ids(packed, self.bits, count, bit_offset)


def _open_blocks(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[_TokenBlock]:
    filesystem, folder = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{folder}/{entry['file']}") as file:
            yield _TokenBlock(file, entry["offset"], entry["start"])


def _read_documents(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for block in _open_blocks(batches, uri):
        documents = block.documents()
        offsets = lengths_to_offsets(documents["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["is_null"].copy()
                ),
                "start": block.start + offsets[:-1],
                "ids": from_byte_buffer(block.ids(0, block.n_tokens), 4 * offsets),
            }
        )


def _read_range(
    batches: Iterator[pa.RecordBatch], uri: str, start: int, stop: int
) -> Iterator:
    for block in _open_blocks(batches, uri):
        local_start = max(start - block.start, 0)
        local_stop = min(stop - block.start, block.n_tokens)
        ids = block.ids(local_start, local_stop - local_start)
        yield pa.record_batch(
            {"start": [block.start + local_start], "ids": [ids.tobytes()]}
        )


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """Read one row per document: ``doc_id``, token offset ``start`` and ``ids`` as uint32 bytes."""
    index = read_stored_table(spark, f"{target}/index")
    return index.repartition(get_shuffle_parallelism(spark), "start").mapInArrow(
        partial(_read_documents, uri=Folder(spark, target).uri),
        "doc_id bigint, start bigint, ids binary",
    )


def read_token_range(
    spark: SparkSession, target: str, start: int, stop: int
) -> DataFrame:
    """Return the ``ids`` in ``[start, stop)``, one row per block, reading only the needed bytes."""
    index = read_stored_table(spark, f"{target}/index")
    overlapping_blocks = index.filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return overlapping_blocks.repartition(
        get_shuffle_parallelism(spark), "start"
    ).mapInArrow(
        partial(_read_range, uri=Folder(spark, target).uri, start=start, stop=stop),
        "start bigint, ids binary",
    )
