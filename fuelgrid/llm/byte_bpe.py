"""Byte-level BPE encoding and decoding with a rank queue.

Each match of the split pattern is encoded on its own. Its bytes form a linked list, and every
neighbouring pair whose joint bytes are in the vocabulary waits in the bucket of its merge rank. A
two-level bitmap marks the buckets in use, so the lowest rank is found by two find-first-set steps.
Each merge queues at most two new pairs; entries made stale by an earlier merge are skipped when
they surface. That is O(n log n) for a piece of n bytes, which keeps a text without any white space
as cheap per byte as prose. Within a bucket the leftmost position comes first, as in the usual
rescan of the whole piece.

Prose has many short pieces instead. Those that are new in a batch of rows share one such queue, where
a bucket is merged for all of them at once with numpy.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces that a Python worker remembers, in about 250 bytes each. With more it forgets them all, and
#: encodes them again.
REMEMBERED_PIECES = 600_000
#: Bytes up to which a piece shares a queue with others.
SHORT_PIECE = 64
#: Bytes of rows that a worker converts at once, about.
BYTES_AT_ONCE = 1 << 20


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The token ids of one piece.

    `buckets` holds the positions by rank. `top` has a bit for every 256 ranks and `leaves` one for
    every rank of these. The queue is written out here, as a call per step would double the time.
    """
    get = ranks.get
    whole = get(piece)
    if whole is not None:
        return (whole,)
    n = len(piece)
    end = list(range(1, n + 1))  # end[i]: where the part that starts at i ends; 0 once it is merged away
    before = list(range(-1, n))  # before[i]: where the part to the left of the one at i starts
    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    top = 0
    fresh = range(n - 1)
    while True:
        for i in fresh:
            rank = get(piece[i : end[end[i]]])
            if rank is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                leaf = rank >> 8
                leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & 255)
                top |= 1 << leaf
        fresh = ()
        if not top:
            break
        leaf = (top & -top).bit_length() - 1
        bits = leaves[leaf]
        low = bits & -bits
        rank = leaf << 8 | low.bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            leaves[leaf] = bits ^ low
            if bits == low:
                top ^= 1 << leaf
        middle = end[i]
        if not middle or middle == n:
            continue
        stop = end[middle]
        if get(piece[i:stop]) != rank:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            fresh = (before[i], i) if i else (i,)
        elif i:
            fresh = (before[i],)
    return tuple([ranks[piece[i : end[i]]] for i in range(n) if end[i]])


class SharedQueue:
    """Encodes many short pieces with one rank queue.

    No pair reaches over the end of a piece, and each pass over a bucket merges only the leftmost
    position of every piece. Each piece thus sees its merges in the same order as by itself.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted(
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        )
        self.pairs, self.joint = np.array([*pairs, (np.iinfo(np.int64).max, -1)], dtype=np.int64).T.copy()

    def _joint_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbouring parts; -1 for those that aren't in the vocabulary."""
        wanted = left << 32 | right
        at = self.pairs.searchsorted(wanted)
        return np.where(self.pairs[at] == wanted, self.joint[at], -1)

    def encode(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """The token ids of each piece; none may be empty."""
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        ends = np.cumsum(sizes)
        n = int(ends[-1]) if len(ends) else 0
        owner = np.repeat(np.arange(len(pieces)), sizes)
        # Position n stands for the border of a piece; its part is in no pair.
        part = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)], (1 << 31) - 1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[ends - sizes] = n
        rank_at = np.append(self._joint_ranks(part[:n], part[after[:n]]), -1)

        order = np.argsort(rank_at, kind="stable")
        order = order[np.searchsorted(rank_at[order], 0) :]
        used, starts = np.unique(rank_at[order], return_index=True)
        buckets = {r: p.tolist() for r, p in zip(used.tolist(), np.split(order, starts[1:]))}
        leaves: dict[int, int] = {}
        for rank in buckets:
            leaves[rank >> 8] = leaves.get(rank >> 8, 0) | 1 << (rank & 255)
        top = sum(1 << leaf for leaf in leaves)
        while top:
            leaf = (top & -top).bit_length() - 1
            bits = leaves[leaf]
            low = bits & -bits
            rank = leaf << 8 | low.bit_length() - 1
            leaves[leaf] = bits ^ low
            if bits == low:
                top ^= 1 << leaf
            here = np.array(buckets.pop(rank))
            here = here[rank_at[here] == rank]
            if not len(here):
                continue
            later = here[:0]
            if len(here) > 1:
                here.sort()
                again = np.append(False, owner[here[1:]] == owner[here[:-1]])
                here, later = here[~again], here[again]
            middle = after[here]
            stop = after[middle]
            part[here] = rank
            part[middle] = rank_at[middle] = -1
            after[here] = stop
            before[stop] = here
            left = before[here]
            fresh = np.concatenate((here, left[left < n]))
            rank_at[fresh] = found = self._joint_ranks(part[fresh], part[after[fresh]])
            known = found >= 0
            for r, i in chain(zip(found[known].tolist(), fresh[known].tolist()), ((rank, i) for i in later.tolist())):
                if r in buckets:
                    buckets[r].append(i)
                else:
                    buckets[r] = [i]
                    leaves[r >> 8] = leaves.get(r >> 8, 0) | 1 << (r & 255)
                    top |= 1 << (r >> 8)
        kept = part[:n] >= 0
        ids = part[:n][kept].tolist()
        stops = np.cumsum(kept)[ends - 1].tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *stops], stops)]


class Codec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ranks = ranks
        self.queue = SharedQueue(ranks)
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.bytes_of = {i: token for token, i in ranks.items()}

    def encode(self, texts: Iterable[str]) -> list[list[int]]:
        """The token ids of each text. Short pieces stay remembered for the next call."""
        texts = [self.split(text) for text in texts]
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        short, long = [], []
        for piece in set().union(*texts) - self.pieces.keys():
            data = piece.encode()
            if data in self.ranks:
                self.pieces[piece] = (self.ranks[data],)
            elif len(data) <= SHORT_PIECE:
                short.append((piece, data))
            else:
                long.append(piece)
                self.pieces[piece] = encode_piece(data, self.ranks)
        self.pieces.update(zip([piece for piece, _ in short], self.queue.encode([data for _, data in short])))
        found = [list(chain.from_iterable(map(self.pieces.__getitem__, pieces))) for pieces in texts]
        for piece in long:
            del self.pieces[piece]
        return found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


#: One codec per vocabulary and Python worker, so that pieces stay known from task to task.
_CODECS: dict[str, Codec] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a vocabulary file: a line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _with_codec(df: DataFrame, ranks: dict[bytes, int], schema: StructType | str, work: Callable) -> DataFrame:
    """Runs `work(codec, batch)` over batches of bounded size; a worker keeps its codec."""
    digest = hashlib.sha1()
    for token, rank in ranks.items():
        digest.update(token + b"%d " % rank)
    shared, key = df.sparkSession.sparkContext.broadcast(ranks), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _CODECS:
            _CODECS[key] = Codec(shared.value)
        for batch in batches:
            rows = max(1, batch.num_rows * BYTES_AT_ONCE // max(batch.nbytes, 1))
            for start in range(0, batch.num_rows, rows):
                yield work(_CODECS[key], batch.slice(start, rows))

    return df.mapInArrow(run, schema)


def _with_column(df: DataFrame, source: str, name: str, kind: DataType, ranks: dict[bytes, int], convert: Callable) -> DataFrame:
    """Adds a column worked out from another, in place of one of that name."""
    df = df.drop(name)

    def add(codec: Codec, batch: pa.RecordBatch) -> pa.RecordBatch:
        column = convert(codec, batch.column(batch.schema.get_field_index(source)).to_pylist())
        return pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    return _with_codec(df, ranks, StructType([*df.schema.fields, StructField(name, kind)]), add)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """Adds `token_ids` (array of int) to every row, in place of a column of that name.

    A null text counts as empty: it has no ids. Ids are those of the text without special tokens.
    """

    def encode(codec: Codec, texts: list) -> pa.Array:
        return pa.array(codec.encode(x or "" for x in texts), pa.list_(pa.int32()))

    return _with_column(docs, text_col, "token_ids", ArrayType(IntegerType()), ranks, encode)


def decode_documents(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """Adds `decoded` (binary), the bytes that the ids stand for; null ids give no bytes."""

    def decode(codec: Codec, ids: list) -> pa.Array:
        return pa.array([codec.decode(x or []) for x in ids], pa.binary())

    return _with_column(docs, ids_col, "decoded", BinaryType(), ranks, decode)


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count and digests per document: of its ids, written in decimal, and of the decoded bytes.

    Texts are encoded and their ids decoded in one pass, so the ids never leave the worker.
    """

    def digest(codec: Codec, batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, of_ids, of_bytes = [], [], []
        for ids in codec.encode(x or "" for x in batch.column(1).to_pylist()):
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
            of_bytes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
        columns = [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_codec(
        docs.select("doc_id", "text"), ranks, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", digest
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes and decodes the `documents` table with the vocabulary in the folder TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return round_trip(spark.read.parquet(f"{source_dir}/documents.parquet"), ranks)
