"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A pre-token starts as a linked list of single bytes.  Every neighbouring pair
that the vocabulary knows waits in the bucket of its merge rank, and a
two-level bitmap marks the buckets that hold something, so the next merge
is found by two find-first-set steps however many pairs wait.  Merging a
pair leaves its neighbours' old entries behind; they are recognised as stale
when they come out.  The cost of a pre-token of n bytes is O(n log n) at most,
so one of a million letters is no worse than many short ones.

Pre-tokens don't touch each other, so those that are new in a group of texts
lie in one linked list and share one queue: a bucket then holds the positions
of a rank in all of them, and numpy merges them in one step.

Results equal those of ``tiktoken``'s ``encode_ordinary`` with the same ranks
and pattern.  Texts: null counts as empty and gives no ids; very long texts
are encoded whole; repeated rows each get their own result; an empty table
gives an empty table.  Other columns pass through, except one that has the
name of the output column, which is replaced.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmstat.llm.pretokens import GROUP_CHARS, WordCache

RANK_FILE = "byte_bpe_50k.tiktoken"


def default_rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    after = list(range(1, n + 2))  # start of the next token; n ends the list
    before = list(range(-1, n))
    waiting = [-1] * (n + 1)  # the rank under which each position's pair waits now
    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    top = 0
    known = ranks.get
    fresh = range(n - 1)
    while True:
        for i in fresh:
            if i < 0 or after[i] == n:
                continue
            rank = waiting[i] = known(piece[i : after[after[i]]], -1)
            if rank in buckets:
                heappush(buckets[rank], i)
            elif rank >= 0:
                buckets[rank] = [i]
                leaf = rank >> 8
                if leaf in leaves:
                    leaves[leaf] |= 1 << (rank & 255)
                else:
                    leaves[leaf] = 1 << (rank & 255)
                    top |= 1 << leaf
        while top:
            leaf = (top & -top).bit_length() - 1
            word = leaves[leaf]
            low = word & -word
            rank = leaf << 8 | low.bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                if word == low:
                    del leaves[leaf]
                    top ^= 1 << leaf
                else:
                    leaves[leaf] = word ^ low
            if waiting[i] == rank:
                break
        else:
            break
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        waiting[gone] = waiting[i] = -1
        fresh = (before[i], i)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class RankQueue:
    """Positions waiting in buckets by merge rank, under a two-level bitmap of the ranks in use."""

    def __init__(self):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._leaves: dict[int, int] = {}
        self._top = 0

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        if not len(positions):
            return
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:end])
            else:
                self._buckets[rank] = [positions[start:end]]
                self._leaves[rank >> 8] = self._leaves.get(rank >> 8, 0) | 1 << (rank & 255)
                self._top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank in use with its positions in order, stale ones included; None if none waits."""
        if not self._top:
            return None
        leaf = (self._top & -self._top).bit_length() - 1
        word = self._leaves[leaf]
        rank = leaf << 8 | (word & -word).bit_length() - 1
        self._leaves[leaf] = word & (word - 1)
        if not self._leaves[leaf]:
            self._top ^= 1 << leaf
        bucket = self._buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.sort(np.concatenate(bucket))


class PieceEncoder:
    """Encodes many pre-tokens at once by the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) + right] = rank
        pairs[1 << 62] = -1  # so that every search ends inside the table
        self._pairs = np.array(sorted(pairs))
        self._pair_ranks = np.array([pairs[pair] for pair in self._pairs.tolist()])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens together, -1 if the vocabulary lacks it; -1 as a token fits none."""
        pairs = (left << 32) + right
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, self._pair_ranks[at], -1)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The packed little-endian int32 ids of each pre-token."""
        whole = [self._ranks.get(piece) for piece in pieces]
        rest = [piece for piece, rank in zip(pieces, whole) if rank is None]
        merged = iter(self._merge(rest) if rest else ())
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(piece) for piece in pieces])
        # A gap before each piece and after the last keeps them apart.
        gaps = np.concatenate(([0], np.cumsum(lengths + 1)))
        tokens = np.full(gaps[-1] + 1, -1)
        is_byte = np.ones(len(tokens), bool)
        is_byte[gaps] = False
        tokens[is_byte] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        if (tokens[is_byte] < 0).any():
            raise KeyError("the vocabulary lacks a byte of the text")
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        waiting = np.append(self._rank(tokens[:-1], tokens[1:]), -1)
        alive, odd = is_byte, []
        queue = RankQueue()
        first = np.flatnonzero(waiting >= 0)
        queue.push(first, waiting[first])
        while found := queue.pop():
            rank, at = found
            at = at[waiting[at] == rank]
            if not len(at):
                continue
            chained = after[at[:-1]] == at[1:]
            if chained.any():  # as in "aaaa": every other pair of a chain, from its left end
                place = np.arange(len(at))
                start = np.maximum.accumulate(np.where(np.append(False, chained), 0, place))
                at = at[(place - start) % 2 == 0]
            gone = after[at]
            end = after[gone]
            joint = end[:-1][end[:-1] == at[1:]]  # merges side by side: the left one meets a token not merged yet
            if len(joint):
                met = self._rank(np.full(len(joint), rank), tokens[joint])
                odd.append(joint[(met >= 0) & (met < rank)])
            after[at], before[end], tokens[at] = end, at, rank
            alive[gone], waiting[gone] = False, -1
            left = before[at]
            left = left[tokens[left] != rank]  # two merged neighbours make one pair, not two
            fresh = np.concatenate((at, left))
            new = waiting[fresh] = self._rank(tokens[fresh], tokens[after[fresh]])
            known = new >= 0
            fresh, new = fresh[known], new[known]
            if len(new) and new.min() < rank:
                odd.append(fresh[new < rank])
            queue.push(fresh, new)
        ids = tokens[alive].astype("<i4").tobytes()
        ends = (4 * np.cumsum(alive)[gaps]).tolist()
        packed = [ids[start:end] for start, end in zip(ends, ends[1:])]
        # Where a merge makes a pair of lower rank, which no trained vocabulary does,
        # the piece's other merges of the bucket had to wait: it is encoded by itself.
        if odd:
            for i in np.unique(np.searchsorted(gaps, np.concatenate(odd)) - 1).tolist():
                packed[i] = np.array(encode_piece(pieces[i], self._ranks), "<i4").tobytes()
        return packed


class _Codec:
    """Per-worker state of one vocabulary: remembered words and the bytes of every id."""

    def __init__(self, content: bytes):
        ranks = parse_ranks(content)
        encoder = PieceEncoder(ranks)
        self.words = WordCache(lambda pieces: encoder.encode([piece.encode() for piece in pieces]))
        tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())


_codecs: dict[bytes, _Codec] = {}


def _codec(content: bytes) -> _Codec:
    if content not in _codecs:
        _codecs.clear()
        _codecs[content] = _Codec(content)
    return _codecs[content]


def _encode_batch(texts: pa.Array, content: bytes) -> pa.Array:
    packed = list(_codec(content).words.ids(text.as_py() for text in texts))
    offsets = [0]
    for p in packed:
        offsets.append(offsets[-1] + len(p) // 4)
    joined = b"".join(packed)
    values = pa.Array.from_buffers(pa.int32(), len(joined) // 4, [None, pa.py_buffer(joined)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _decode_batch(ids: pa.Array, content: bytes) -> pa.Array:
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    tokens = _codec(content).tokens.take(ids.flatten())
    lengths = pc.fill_null(pc.list_value_length(ids), 0)
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(lengths)])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``GROUP_CHARS`` characters, at least one."""
    chars = pc.cumulative_sum(pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64())).to_numpy()
    cuts = np.flatnonzero(np.diff(chars // GROUP_CHARS)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts.slice(start, end - start)


class ByteBpe:
    """Encoder and decoder of one vocabulary, usable on any text or id column."""

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        with open(rank_file or default_rank_file(), "rb") as source:
            self._content = spark.sparkContext.broadcast(source.read())

    def encode(self, text: Column) -> Column:
        """Token ids (array of int) of each text."""
        shared = self._content

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return _encode_batch(texts, shared.value)

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """The bytes (binary) that each list of ids stands for; null ids count as none."""
        shared = self._content

        @F.arrow_udf("binary")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return _decode_batch(ids, shared.value)

        return decode_ids(ids)


    def round_trip(self, text: Column) -> Column:
        """Each text's ids and the bytes they decode to, as a struct of ids and decoded."""
        shared = self._content

        @F.arrow_udf("ids array<int>, decoded binary")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            coded = []
            # Decoding takes many times a text's size, so only a slice is decoded at once.
            for part in _slices(texts):
                ids = _encode_batch(part, shared.value)
                coded.append(pa.StructArray.from_arrays([ids, _decode_batch(ids, shared.value)], ["ids", "decoded"]))
            return pa.concat_arrays(coded)

        return encode_and_decode(text)


def encode_documents(docs: DataFrame, rank_file: str | None = None, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of its text column in column ``into``."""
    return docs.withColumn(into, ByteBpe(docs.sparkSession, rank_file).encode(F.col(f"`{text}`")))


def byte_bpe_round_trip(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return both as digests.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a
    blank) and decoded_sha256 (of the decoded bytes).
    """
    codec = ByteBpe(spark, rank_file)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    coded = docs.select("doc_id", codec.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
