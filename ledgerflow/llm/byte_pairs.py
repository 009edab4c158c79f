"""Byte-level BPE encoding and decoding of whole document tables.

A text is cut by the vocabulary's split pattern, and each piece is merged by
itself.  The distinct pieces of a slice are encoded together: they are grouped by
length and laid out as padded matrices of token ids.  In every round each row
merges its leftmost pair of least rank, found through a hashed table of pairs, and
loses one column; rows with nothing left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from ledgerflow.llm.tasks import schema_with, shared, slices, texts
from ledgerflow.udf import ship_by_value

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int32(2**31 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Open-addressed table from a pair of token ids to the merged token's id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(max(1, len(left)) * 4))))
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, _NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots, todo, self.probes = self._slots(keys), np.arange(len(keys)), 0
        while len(todo):
            self.probes += 1
            at = slots[todo]
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[todo[free]]
            placed = self.keys[at] == keys[todo]
            self.values[at[placed]] = merged[todo[placed]]
            todo = todo[~placed]
            slots[todo] = (slots[todo] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, or the largest int32 where the pair has none."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slots(keys)
        out = np.where(self.keys[slots] == keys, self.values[slots], _NONE)
        for _ in range(self.probes - 1):
            slots = (slots + 1) & self.mask
            out = np.where(self.keys[slots] == keys, self.values[slots], out)
        return out


class BytePairEncoder:
    """Encodes texts to ids and ids back to bytes by a table of token ranks."""

    #: Distinct pieces whose ids are remembered; beyond it the memory starts anew.
    REMEMBERED = 200_000

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self.known: dict[str, bytes] = {}

    def _merge(self, ids: np.ndarray, lengths: np.ndarray, out: list, rows: np.ndarray) -> None:
        """Merges one matrix; row i's ids go to ``out[rows[i]]``."""
        columns = np.arange(ids.shape[1])
        pad = columns[None, 1:] >= lengths[:, None]
        ranks = np.where(pad, _NONE, self.pairs.find(ids[:, :-1], ids[:, 1:]))
        while True:
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            least = (ranks[np.arange(len(ids)), best] if ranks.shape[1]
                     else np.full(len(ids), _NONE))
            done = least == _NONE
            if done.any():
                for i in np.flatnonzero(done):
                    out[rows[i]] = ids[i, :lengths[i]].tobytes()
                left = ~done
                if not left.any():
                    return
                ids, ranks, lengths = ids[left], ranks[left], lengths[left]
                rows, best, least = rows[left], best[left], least[left]
            n, width = ids.shape
            at = np.arange(n)
            ids[at, best] = least
            stays = np.ones((n, width), bool)
            stays[at, best + 1] = False
            ids = ids[stays].reshape(n, width - 1)
            # The merged pair's own rank goes; its neighbours' ranks are looked up again.
            stays = np.ones((n, width - 1), bool)
            stays[at, best] = False
            ranks = ranks[stays].reshape(n, width - 2)
            lengths = lengths - 1
            before = np.flatnonzero(best > 0)
            ranks[before, best[before] - 1] = self.pairs.find(
                ids[before, best[before] - 1], ids[before, best[before]])
            after = np.flatnonzero(best + 1 < lengths)
            ranks[after, best[after]] = self.pairs.find(
                ids[after, best[after]], ids[after, best[after] + 1])
            widest = int(lengths.max())
            ids, ranks = ids[:, :widest], ranks[:, :max(0, widest - 1)]

    def _learn(self, pieces: list[str]) -> None:
        data = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        # Lengths up to 16 have a bucket each; longer ones share one up to the next power of two.
        bucket = np.where(sizes <= 16, sizes, 2 ** np.ceil(np.log2(np.maximum(sizes, 1))))
        out: list = [b""] * len(data)
        for size in np.unique(bucket):
            members = np.flatnonzero(bucket == size)
            step = max(1, (1 << 20) // int(size))
            for rows in (members[i:i + step] for i in range(0, len(members), step)):
                lengths = sizes[rows]
                width = int(lengths.max())
                raw = b"".join(data[i].ljust(width, b"\0") for i in rows)
                ids = self.single[np.frombuffer(raw, np.uint8)].reshape(len(rows), width)
                self._merge(ids, lengths, out, rows)
        self.known.update(zip(pieces, out, strict=True))

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = regex.compile(self.pattern).findall
        pieces = [split(text) for text in batch]
        if len(self.known) > self.REMEMBERED:
            self.known = {}
        new = set().union(*pieces).difference(self.known)
        if new:
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32)
                for p in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds ``token_ids`` (array of int), replacing a column of that name.

    Every row and whole text is encoded, without special tokens; null and empty
    texts get an empty array.  Repeated rows stay repeated.  An empty table gives
    an empty table.
    """
    encoder = shared(docs.sparkSession, BytePairEncoder(ranks, pattern))
    kept = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder()
        for part in (part for batch in batches for part in slices(batch, text)):
            ids = pa.array(coder.encode(texts(part, text)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, ids],
                                             [*part.schema.names, "token_ids"])

    return kept.mapInArrow(run, schema_with(kept, "token_ids", ArrayType(IntegerType())))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded`` (binary): the bytes of each row's ``token_ids``; null ids give none."""
    encoder = shared(encoded.sparkSession, BytePairEncoder(ranks))
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder()
        for batch in batches:
            data = [coder.decode(np.array(ids or [], np.int64))
                    for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, schema_with(kept, "decoded", BinaryType()))


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encodes each text, decodes the ids again and returns digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes), one row per input row; null texts count as
    empty.  The ids never leave the task, so nothing but digests is moved.
    """
    encoder = shared(docs.sparkSession, BytePairEncoder(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder()
        names = {i: str(i) for i in coder.tokens}
        for part in (part for batch in batches for part in slices(batch, "text")):
            encoded = coder.encode(texts(part, "text"))
            listed = (",".join(map(names.__getitem__, ids.tolist())) for ids in encoded)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"],
                "n_tokens": pa.array(map(len, encoded), pa.int64()),
                "ids_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in listed],
                "decoded_sha256": [hashlib.sha256(coder.decode(ids)).hexdigest()
                                   for ids in encoded]})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


ship_by_value(__name__)
