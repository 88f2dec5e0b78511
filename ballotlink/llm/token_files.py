"""Store token ids on disk in range-coded blocks that are validated and decoded independently.

A folder holds ``part-*.tok`` files, whose names sort in document order, and a Parquet index table
``blocks`` that lists every block with its global token offset. The index is written last, so the
output of an interrupted job is never mistaken for complete. Each file is a sequence of blocks:

=================  =====================================================================
header             ``TOK1``; documents (u32), ids (u64), body bytes (u64), CRC-32 of the ids
body               per document its id (i64), length (u32) and null flag (u8); encoded ids
trailer            CRC-32 of header and body
=================  =====================================================================

Numbers are little-endian. See :mod:`ballotlink.llm.range_coder` for the encoding.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, xxhash64

from ballotlink.errors import MissingInputError
from ballotlink.llm import range_coder
from ballotlink.llm.arrays import (
    ID,
    SLICE_BYTES,
    to_binary_array,
    sizes_to_offsets,
    rebatch,
    unpack_token_ids,
)
from ballotlink.llm.files import (
    CorruptFileError,
    create_output_dir,
    creating,
    open_input_file,
    get_part_filename,
)
from ballotlink.llm.tasks import map_arrow_partitions, sanitize_text
from ballotlink.llm.tokenizing import DocumentEncoder
from ballotlink.session import get_shuffle_partitions
from ballotlink.sources.folders import Location, materialize

IDS_PER_BLOCK = 2**22

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIQQI")
_TRAILER = struct.Struct("<I")
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<u4"), ("is_null", "?")])
_BLOCK_INDEX_SCHEMA = (
    "file string, position long, size long, n_tokens long, first_id long, last_id long"
)


def encode_block(doc_ids: pa.Array, packed_ids: pa.Array) -> bytes:
    """Serialize document ids and their packed token ids as one block."""
    token_ids, offsets = unpack_token_ids(packed_ids)
    entries = np.zeros(len(doc_ids), _ENTRY_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    entries["length"] = np.diff(offsets)
    body = entries.tobytes() + range_coder.compress(token_ids)
    block = (
        _HEADER.pack(
            _MAGIC, len(entries), len(token_ids), len(body), zlib.crc32(token_ids)
        )
        + body
    )
    return block + _TRAILER.pack(zlib.crc32(block))


def decode_block(block: bytes) -> tuple[pa.Array, pa.Array]:
    """Return a block's document ids and packed token ids.

    Checksums are verified both before and after decoding.
    """
    content = block[: -_TRAILER.size]
    trailer = block[-_TRAILER.size :]
    if not content.startswith(_MAGIC) or _TRAILER.pack(zlib.crc32(content)) != trailer:
        raise CorruptFileError("the block's bytes do not match their checksum")
    _, n_documents, n_tokens, _, ids_checksum = _HEADER.unpack_from(content)
    entries = np.frombuffer(content, _ENTRY_DTYPE, n_documents, _HEADER.size)
    token_ids = range_coder.decompress(
        content[_HEADER.size + entries.nbytes :], n_tokens
    )
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptFileError("the decoded ids do not match their checksum")
    doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["is_null"].copy())
    return doc_ids, to_binary_array(token_ids, sizes_to_offsets(entries["length"]))


def _write_part(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    folder_uri: str,
    block_ids: int,
) -> Iterator[dict]:
    encoded_batches = (
        pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder.value(batch["text"])}
        )
        for batch in rebatch(batches, "text", SLICE_BYTES)
    )
    blocks = rebatch(encoded_batches, "ids", block_ids * ID.itemsize)
    if (first_block := next(blocks, None)) is None:
        return
    filename = get_part_filename(".tok")
    index_rows = []
    with creating(folder_uri, filename) as file:
        for block in chain([first_block], blocks):
            position = file.tell()
            size = file.write(encode_block(block["doc_id"], block["ids"]))
            n_tokens, doc_ids = len(unpack_token_ids(block["ids"])[0]), block["doc_id"]
            index_rows.append(
                (
                    filename,
                    position,
                    size,
                    n_tokens,
                    doc_ids[0].as_py(),
                    doc_ids[-1].as_py(),
                )
            )
    yield dict(
        zip(
            ("file", "position", "size", "n_tokens", "first_id", "last_id"),
            zip(*index_rows),
        )
    )


def _with_start_offsets(blocks_df: DataFrame) -> DataFrame:
    """Add ``start``, the global token offset of each block.

    It is the running total within a band of 1,000 files plus the total of all earlier bands.
    """
    banded_df = blocks_df.withColumn("band", regexp_replace("file", r"\d{3}\.tok$", ""))
    band_start = F.sum("n_tokens").over(Window.orderBy("band")) - col("n_tokens")
    band_totals_df = banded_df.groupBy("band").agg(F.sum("n_tokens").alias("n_tokens"))
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("band").orderBy("file", "position")
    )
    return (
        banded_df.join(band_totals_df.select("band", band_start.alias("start")), "band")
        .withColumn("start", col("start") + running_total - col("n_tokens"))
        .drop("band")
    )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to a new folder in ``doc_id`` order.

    A block holds about ``block_ids`` token ids from whole documents, or a single longer document.
    A null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort first, ties are
    broken by a hash of the text, and duplicate rows are kept. Other columns are ignored. An empty
    DataFrame produces a folder that reads back as empty.
    """
    spark = docs_df.sparkSession
    encoder = spark.sparkContext.broadcast(DocumentEncoder(tokenizer_path, end_id))
    output_dir = create_output_dir(spark, folder)
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_df = (
        docs_df.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", sanitize_text("text"))
    )
    write_fn = partial(
        _write_part, encoder=encoder, folder_uri=output_dir.uri(), block_ids=block_ids
    )
    blocks_df = materialize(
        map_arrow_partitions(sorted_df, write_fn, _BLOCK_INDEX_SCHEMA)
    )
    _with_start_offsets(blocks_df).write.parquet((output_dir / "_unfinished").path)
    (output_dir / "_unfinished").move_to(output_dir / "blocks")


def _read_blocks(batches: Iterator[pa.RecordBatch], folder_uri: str) -> Iterator[dict]:
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_input_file(f"{folder_uri}/{block['file']}") as file:
            content = file.read_at(block["size"], block["position"])
        try:
            doc_ids, packed_ids = decode_block(content)
        except CorruptFileError as error:
            raise CorruptFileError(
                f"{block['file']} at {block['position']}: {error}"
            ) from error
        yield {
            "doc_id": doc_ids,
            "start": block["start"] + unpack_token_ids(packed_ids)[1][:-1],
            "ids": packed_ids,
        }


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset) and packed ``ids``.

    Blocks are distributed across all tasks. A corrupt block fails the job with an error that
    reports its file and byte offset.
    """
    input_dir = Location(spark, folder)
    if not (input_dir / "blocks").exists():
        raise MissingInputError(f"{folder} holds no finished token files")
    blocks_df = spark.read.parquet((input_dir / "blocks").path)
    partitioned_df = blocks_df.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    read_fn = partial(_read_blocks, folder_uri=input_dir.uri())
    return map_arrow_partitions(
        partitioned_df, read_fn, "doc_id long, start long, ids binary"
    )
