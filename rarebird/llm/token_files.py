"""Token ids in binary files from which single documents can be read.

A file follows the seekable zstandard format: one independent frame per
document (its ids as little-endian unsigned 32-bit integers), then a skippable
frame with the doc_ids (64-bit integers; the smallest one stands for null), and
at the end a seek table with the sizes of every frame and a checksum of its
content.  Any zstandard tool can decompress the file; ``read_documents``
decompresses only the frames asked for.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarebird.llm.batches import record_batch
from rarebird.llm.staging import written
from rarebird.llm.tokenizing import encoder
from rarebird.session import work_dir

#: Magic numbers of the format: of a skippable frame with our ids, of the seek table's frame, of its footer.
IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NULL_ID = -(2**63)


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def write_file(path: str, documents: Iterable[tuple[int | None, int, int, bytes]]) -> tuple[int, int]:
    """Write (doc_id, content bytes, checksum, frame) in order; returns documents and ids written.

    The file appears under its name only when complete, so a repeated or
    parallel attempt of a task leaves one whole file.
    """
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    draft = f"{place}.{uuid.uuid4().hex}"
    ids, table, size = [], bytearray(), 0
    with store.open_output_stream(draft) as out:
        for doc_id, content, check, frame in documents:
            out.write(frame)
            table += struct.pack("<III", len(frame), content, check)
            ids.append(NULL_ID if doc_id is None else doc_id)
            size += content
        index = np.array(ids, dtype="<i8").tobytes()
        out.write(struct.pack("<II", IDS_MAGIC, len(index)) + index)
        table += struct.pack("<III", len(index) + 8, 0, checksum(b""))
        out.write(struct.pack("<II", TABLE_MAGIC, len(table) + 9) + bytes(table))
        out.write(struct.pack("<IBI", len(table) // 12, HAS_CHECKSUMS, FOOTER_MAGIC))
    if store.get_file_info(place).type == fs.FileType.NotFound:
        store.move(draft, place)
    else:
        store.delete_file(draft)
    return len(ids), size // 4


def read_documents(path: str, wanted: set[int | None] | None = None) -> Iterator[tuple[int | None, int, np.ndarray | None]]:
    """(doc_id, number of ids, ids) of each document of a file, in order.

    With ``wanted``, only these documents are read and decompressed; the others
    come with None for their ids.  A frame that does not match its checksum
    raises ValueError.
    """
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        size = file.size()
        frames, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        table = np.frombuffer(file.read_at(12 * frames, size - 9 - 12 * frames), dtype="<u4").reshape(-1, 3)
        begins = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        ids = np.frombuffer(file.read_at(int(table[-1, 0]) - 8, int(begins[-2]) + 8), dtype="<i8")
        reader = zstandard.ZstdDecompressor()
        for k, doc_id in enumerate(ids.tolist()):
            doc_id = None if doc_id == NULL_ID else doc_id
            packed, content, check = (int(x) for x in table[k])
            if wanted is not None and doc_id not in wanted:
                yield doc_id, content // 4, None
                continue
            data = reader.decompress(file.read_at(packed, int(begins[k])), max_output_size=content)
            if checksum(data) != check:
                raise ValueError(f"{path}: document {doc_id} does not match its checksum")
            yield doc_id, content // 4, np.frombuffer(data, dtype="<u4")


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, path: str, documents_per_file: int = 20_000
) -> DataFrame:
    """Write the ids of every document's text, each followed by ``end_id``, below ``path``.

    Files and the documents in them are in ascending order of doc_id, null
    first; equal doc_ids stand together.  A null text counts as empty.  Returns
    one row per file: file (its place in the order), path, n_docs, n_tokens.
    """
    columns = docs.select(F.col("doc_id").cast("long"), "text")
    files = -(-columns.count() // documents_per_file)
    cuts: list[int] = []
    if files > 1:
        shares = [k / files for k in range(1, files)]
        cuts = columns.agg(F.percentile_approx("doc_id", shares, 100 * files)).first()[0]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            press = zstandard.ZstdCompressor(level=1)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode_text(text.as_py()), np.uint32(end_id)).astype("<u4").tobytes()
                file = 0 if doc_id is None else int(np.searchsorted(cuts, doc_id, side="right"))
                rows.append((file, doc_id, len(ids), checksum(ids), press.compress(ids)))
            yield record_batch(
                rows, file=pa.int32(), doc_id=pa.int64(), content=pa.int64(), check=pa.int64(), frame=pa.binary()
            )

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(rows, None)
        while row is not None:
            file = row[0]

            def same_file() -> Iterator[tuple]:
                nonlocal row
                while row is not None and row[0] == file:
                    yield row[1:]
                    row = next(rows, None)

            target = f"{path}/tokens-{file:07d}.zst"
            n_docs, n_tokens = write_file(target, same_file())
            yield record_batch(
                [(file, target, n_docs, n_tokens)], file=pa.int32(), path=pa.string(), n_docs=pa.int64(), n_tokens=pa.int64()
            )

    frames = columns.mapInArrow(encode, "file int, doc_id long, content long, check long, frame binary")
    ordered = frames.repartition(max(files, 1), "file").sortWithinPartitions("file", "doc_id", "content", "check")
    return written(ordered.mapInArrow(store, "file int, path string, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from its files.

    start counts the ids of all documents before it; ids_crc32 is the unsigned
    CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc_id, n, ids in read_documents(path):
                    rows.append((doc_id, start, n, zlib.crc32(ids.tobytes())))
                    start += n
                yield record_batch(rows, doc_id=pa.int64(), start=pa.int64(), n_tokens=pa.int64(), ids_crc32=pa.int64())

    return placed.repartition(max(1, files.count()), "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_index(docs: DataFrame, tokenizer: str, end_id: int = 2, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files (in the shared work folder unless ``path`` is given) and read them back."""
    return read_token_files(write_token_files(docs, tokenizer, end_id, path or work_dir(docs.sparkSession, "tokens")))
