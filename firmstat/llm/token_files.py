"""Token-id files: documents tokenized, ordered, entropy-coded and written in parallel.

Documents are dealt out by ranges of their id, so the files in order hold all
ids in order.  Each task tokenizes its documents, appends the end id to each,
and writes files of about ``FILE_IDS`` ids.  A file is laid out as

    magic | for each block: ids, checksum, starting states, words | directory | its length and checksum

where the directory (Arrow IPC) holds the blocks' offsets, the frequency table
and the documents' ids and lengths.  Blocks decode independently from their
own states, and each one's checksum covers its decoded ids.

Null texts count as empty and hold just the end id; very long texts are
written whole, in a file of their own if need be; rows that repeat an id are
kept, in either order; rows without an id come first.  Files appear under
their names only when complete, with a part that is unique to the attempt, and
the returned manifest names exactly the files that count, so a task that runs
twice does no harm.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmstat.llm.pretokens import WordCache
from firmstat.llm.rans import BLOCK_IDS, LANES, decode_blocks, encode_blocks, frequency_table
from firmstat.llm.tables import running_total
from firmstat.session import new_warehouse, stored
from firmstat.sources.files import filesystem, new_file

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
FILE_IDS = 1 << 22
# Blocks coded or decoded as one vector.
BLOCKS_AT_ONCE = 32
MAGIC = b"TOKRANS1"
MANIFEST = "part int, file int, path string, n_ids long"


def default_tokenizer_file() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> np.ndarray:
    """The letter by which byte-level vocabularies write each byte, as UTF-16."""
    letters = np.arange(256, dtype="<u2")
    printing = np.isin(letters, [*range(33, 127), *range(161, 173), *range(174, 256)])
    letters[~printing] = 256 + np.arange(256 - printing.sum())
    return letters


@lru_cache(1)
def _words(tokenizer: str) -> WordCache:
    """Ids by the tokenizer's own model, pre-token by pre-token; names of special tokens are ordinary text."""
    from tokenizers import Tokenizer

    model, letters = Tokenizer.from_str(tokenizer).model, _byte_letters()

    def packed_ids(pieces: list[str]) -> Iterator[bytes]:
        # All pieces are rewritten at once; no UTF-8 text holds the byte 255 between them.
        data = np.frombuffer(b"\xff".join([piece.encode() for piece in pieces]), np.uint8)
        written = letters[data].tobytes().decode("utf-16-le").split("\xff") if pieces else []
        return (array("i", [token.id for token in model.tokenize(piece)]).tobytes() for piece in written)

    return WordCache(packed_ids)


def write_file(stream, ids: np.ndarray, doc_ids: pa.Array, lengths: np.ndarray) -> None:
    """Write one file of ``ids``, the documents' ids one after the other."""
    table = frequency_table(np.bincount(ids))
    used = np.flatnonzero(table)
    stream.write(MAGIC)
    at, offsets = len(MAGIC), []
    for start in range(0, len(ids), BLOCKS_AT_ONCE * BLOCK_IDS):
        part = ids[start : start + BLOCKS_AT_ONCE * BLOCK_IDS]
        for b, (states, words) in enumerate(encode_blocks(part, table)):
            block = part[b * BLOCK_IDS : (b + 1) * BLOCK_IDS].astype("<u4")
            data = struct.pack("<II", len(block), crc32(block)) + states.astype("<u8").tobytes() + words.astype("<u4").tobytes()
            stream.write(data)
            offsets.append(at)
            at += len(data)
    columns = {
        "blocks": pa.array([[*offsets, at]], pa.list_(pa.int64())),
        "used": pa.array([used], pa.list_(pa.int32())),
        "table": pa.array([table[used]], pa.list_(pa.int32())),
        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        "lengths": pa.array([lengths], pa.list_(pa.int64())),
    }
    sink = pa.BufferOutputStream()
    batch = pa.record_batch(columns)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    directory = sink.getvalue().to_pybytes()
    stream.write(directory + struct.pack("<QI", len(directory), crc32(directory)))


class TokenFile:
    """Reader of one file; fetches only the directory and the blocks asked for."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        length, checksum = struct.unpack("<QI", source.read_at(12, size - 12))
        directory = source.read_at(length, size - 12 - length)
        if source.read_at(len(MAGIC), 0) != MAGIC or crc32(directory) != checksum:
            raise ValueError("not a token-id file, or a damaged one")
        columns = pa.ipc.open_stream(directory).read_next_batch()
        self.doc_ids = columns["doc_ids"].flatten()
        self.lengths = columns["lengths"].flatten().to_numpy()
        self._blocks = columns["blocks"].flatten().to_pylist()
        used = columns["used"].flatten().to_numpy()
        self._table = np.zeros(int(used.max(initial=-1)) + 1, np.int64)
        self._table[used] = columns["table"].flatten().to_numpy()

    @property
    def blocks(self) -> int:
        return len(self._blocks) - 1

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids of blocks ``first`` to ``last``, the latter excluded."""
        at = self._blocks[first : last + 1]
        data = self._source.read_at(at[-1] - at[0], at[0])
        heads, coded = [], []
        for start, end in zip(at, at[1:]):
            block = data[start - at[0] : end - at[0]]
            heads.append(struct.unpack_from("<II", block))
            coded.append((np.frombuffer(block, "<u8", LANES, 8), np.frombuffer(block, "<u4", offset=8 + 8 * LANES)))
        ids = decode_blocks(coded, self._table).reshape(-1, BLOCK_IDS).astype("<u4", copy=False)
        parts = [row[:count] for row, (count, _) in zip(ids, heads)]
        if any(crc32(part) != checksum for part, (_, checksum) in zip(parts, heads)):
            raise ValueError("a block's ids differ from its checksum")
        return np.concatenate(parts) if parts else np.empty(0, "<u4")

    def documents(self) -> Iterator[tuple[object, list[np.ndarray]]]:
        """Each document's id and its token ids, in pieces, reading ahead by a few blocks."""
        block, rest = 0, np.empty(0, "<u4")
        for doc_id, length in zip(self.doc_ids.to_pylist(), self.lengths.tolist()):
            pieces = []
            while length > len(rest):
                pieces.append(rest)
                length -= len(rest)
                rest = self.read(block, min(block + BLOCKS_AT_ONCE, self.blocks))
                block += BLOCKS_AT_ONCE
            pieces.append(rest[:length])
            rest = rest[length:]
            yield doc_id, pieces


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str | None = None, id_column: str = "doc_id", text: str = "text",
    end_id: int = END_ID, file_ids: int = FILE_IDS,
) -> DataFrame:
    """Write all documents' token ids in id order; returns the manifest: part, file, path, n_ids."""
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as source:
        tokenizer = docs.sparkSession.sparkContext.broadcast(source.read())
    end = np.array([end_id], "<i4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, files = _words(tokenizer.value), TaskContext.get().partitionId(), 0
        packed: list[bytes] = []
        keys: list[pa.Array] = []
        size = 0

        def close() -> pa.RecordBatch:
            nonlocal packed, keys, size, files
            lengths = np.array([len(p) // 4 for p in packed], np.int64)
            ids = np.frombuffer(b"".join(packed), "<i4")
            packed, size = [], 0
            with new_file(folder, f"ids-{part:05d}-{files:05d}-{{}}.rans") as (path, stream):
                write_file(stream, ids, pa.concat_arrays(keys), lengths)
            keys, files = [], files + 1
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "file": pa.array([files - 1], pa.int32()), "path": [path], "n_ids": [len(ids)]}
            )

        for batch in batches:
            done = 0
            for row, ids in enumerate(words.ids(text.as_py() for text in batch.column(1))):
                packed.append(ids + end)
                size += len(packed[-1]) // 4
                if size >= file_ids:
                    keys.append(batch.column(0)[done : row + 1])
                    done = row + 1
                    yield close()
            keys.append(batch.column(0)[done:])
        if packed:
            yield close()

    columns = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    ordered = columns.repartitionByRange("id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(write, MANIFEST), "manifest")


def read_token_digests(manifest: DataFrame, id_type: str) -> DataFrame:
    """Per document, from the files: id, start, n_tokens and ids_crc32."""
    placed = running_total(manifest, [F.col("part"), F.col("file")], "n_ids", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, local = filesystem(path)
                with store.open_input_file(local) as source:
                    tokens = TokenFile(source)
                    sums = []
                    for _, pieces in tokens.documents():
                        value = 0
                        for piece in pieces:
                            value = crc32(np.ascontiguousarray(piece), value)
                        sums.append(value)
                starts = start + np.cumsum(tokens.lengths) - tokens.lengths
                yield pa.RecordBatch.from_arrays(
                    [tokens.doc_ids, pa.array(starts), pa.array(tokens.lengths), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )

    # One file at a time per task, dealt out evenly.
    files = placed.select("path", "start").repartition(max(1, placed.count()))
    return files.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids to files and return what the files hold, as positions and checksums."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    manifest = write_token_files(docs, new_warehouse(spark, "token-files"), tokenizer_file)
    return read_token_digests(manifest, docs.schema["doc_id"].dataType.simpleString()).withColumnRenamed("id", "doc_id")
