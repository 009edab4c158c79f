"""Token ids in binary files with Elias-Fano document boundaries.

A file holds the ids of consecutive documents in one array of 2- or 4-byte numbers.
Where each document starts is kept as an Elias-Fano sequence, about two bits and the
logarithm of the mean length for each document, with samples that make a single
boundary quick to find.
"""

from __future__ import annotations

import json
import string
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ledgerflow.llm.shared_files import opened, writable
from ledgerflow.llm.tasks import slices, texts
from ledgerflow.session import work_dir
from ledgerflow.udf import ship_by_value

MAGIC = b"TOKENS01"
#: Every so many boundaries the place of its upper part is kept.
SAMPLED = 256
#: Stands between ids that are joined.
NOTHING = pa.scalar(b"", pa.large_binary())


class EliasFano:
    """A rising sequence of numbers in near-minimal space, with random access."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray,
                 samples: np.ndarray):
        self.count, self.low_bits, self.low = count, low_bits, low
        self.high, self.samples = high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        bits = int(np.log2(max(1, int(values[-1]) // n))) if n else 0
        low = (values[:, None] >> np.arange(bits)) & 1
        at = (values >> bits) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        high[at] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel()), np.packbits(high),
                   at[::SAMPLED].astype(np.uint32))

    def select(self, i: int) -> int:
        """The i-th value, from 0."""
        start = int(self.samples[i // SAMPLED])
        skip, step = i % SAMPLED, 512
        while True:
            bits = np.unpackbits(self.high[start // 8:(start + step) // 8 + 1])[start % 8:]
            ones = np.flatnonzero(bits)
            if len(ones) > skip:
                break
            step *= 4
        first = i * self.low_bits
        raw = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8 + 1])
        low = raw[first % 8:first % 8 + self.low_bits].astype(np.int64)
        return (start + int(ones[skip]) - i << self.low_bits) + int((low << np.arange(
            self.low_bits)).sum())

    def values(self) -> np.ndarray:
        """All values at once."""
        high = np.flatnonzero(np.unpackbits(self.high))[:self.count] - np.arange(self.count)
        low = np.unpackbits(self.low, count=self.count * self.low_bits)
        low = low.reshape(self.count, self.low_bits).astype(np.int64) << np.arange(self.low_bits)
        return (high << self.low_bits) + low.sum(1)


def write_tokens(stream, doc_ids: np.ndarray, known: np.ndarray, starts: np.ndarray,
                 ids: list[bytes], width: int) -> None:
    """Writes one file; ``starts`` has one more entry than there are documents."""
    bounds = EliasFano.of(starts)
    head = np.array([width, len(doc_ids), starts[-1], bounds.low_bits, len(bounds.low),
                     len(bounds.high), len(bounds.samples)], "<i8")
    stream.write(MAGIC + head.tobytes())
    for part in (bounds.low, bounds.high, bounds.samples.astype("<u4"),
                 doc_ids.astype("<i8"), np.packbits(known)):
        stream.write(part.tobytes())
    for part in ids:
        stream.write(part)


class TokenFile:
    """Reads single documents, or all, from a file without loading its ids."""

    def __init__(self, file):
        self.file = file
        file.seek(0)
        head = file.read(64)
        if head[:8] != MAGIC:
            raise ValueError("not a token file")
        self.width, self.count, self.total, bits, low, high, samples = np.frombuffer(
            head[8:], "<i8").tolist()
        self.bounds = EliasFano(self.count + 1, bits, np.frombuffer(file.read(low), np.uint8),
                                np.frombuffer(file.read(high), np.uint8),
                                np.frombuffer(file.read(samples * 4), "<u4"))
        self.doc_ids = np.frombuffer(file.read(self.count * 8), "<i8")
        self.known = np.unpackbits(np.frombuffer(file.read((self.count + 7) // 8), np.uint8),
                                   count=self.count).astype(bool)
        self.start = file.tell()

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids from position ``first`` up to, not including, ``last``."""
        self.file.seek(self.start + first * self.width)
        return np.frombuffer(self.file.read((last - first) * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        return self.read(self.bounds.select(i), self.bounds.select(i + 1))


def word_rules(tokenizer_json: str) -> str:
    """A tokenizer's definition without the step that evens out white space.

    Words hold next to none, and what they hold is dropped anyway; the step costs a
    regular expression search over every word.
    """
    rules = json.loads(tokenizer_json)
    steps = (rules.get("normalizer") or {}).get("normalizers", [])
    steps[:] = [s for s in steps if s.get("pattern") != {"Regex": "\\s+"}]
    return json.dumps(rules)


class WordCache:
    """Encodes texts with the tokenizers library, each distinct word once.

    Text is cut at ASCII white space.  The tokenizer must ignore case, drop white space, keep
    letters apart from the signs behind them and treat each by itself, as word-end vocabularies
    do; the joined ids are then those of the whole text.  ASCII words are learned in lower case,
    once for all their forms, and apart from signs at their end; others are left as written,
    since an accent may belong to a capital.  Plain letters go straight to the library's model,
    as there is nothing to even out or cut.  Other new words go through all its steps as short
    texts with a mark between them, which costs less than a call for each and less than long texts.
    """

    REMEMBERED = 600_000
    TOGETHER = 32

    def __init__(self, rules: str, width: int):
        self.kind, self.width = f"<u{width}", width
        self.tokenizer = Tokenizer.from_str(rules)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        #: A character that is a token of its own wherever it stands alone.
        self.mark = next(c for c in "|~^`" if len(self._ids(c)) == 1)
        self.mark_id = int(self._ids(self.mark)[0])

    def _ids(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, self.kind)

    def _learn(self, words: list[str]) -> None:
        others = []
        for word in words:
            if word.isascii() and word.isalpha():
                self.known[word] = b"".join([token.id.to_bytes(self.width, "little")
                                             for token in self.model.tokenize(word)])
            elif self.mark in word:
                self.known[word] = self._ids(word).tobytes()
            else:
                others.append(word)
        between = f" {self.mark} "
        for start in range(0, len(others), self.TOGETHER):
            some = others[start:start + self.TOGETHER]
            ids = self._ids(between.join(some) + between)
            ends = (np.flatnonzero(ids == self.mark_id) * self.width).tolist()
            begins = [0, *[end + self.width for end in ends]]
            raw = ids.tobytes()
            self.known.update(zip(some, [raw[a:b] for a, b in zip(begins, ends, strict=False)],
                                  strict=True))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        letters = pc.ascii_rtrim(words, characters=string.punctuation)
        plain = pc.ascii_is_alpha(letters)
        signs = pc.if_else(plain, pc.ascii_ltrim(words, characters=string.ascii_lowercase), "")
        parts = pa.concat_arrays([pc.if_else(plain, letters, words), signs]).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self.known) > self.REMEMBERED:
            self.known = {}
        self._learn([part for part in distinct if part not in self.known])
        ids = pa.array([self.known[part] for part in distinct], pa.large_binary())
        ids = ids.take(parts.indices)
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], NOTHING)

    def encode(self, batch: list[str]) -> list[bytes]:
        words = pc.ascii_split_whitespace(pa.array(batch, pa.string()))
        found = words.values.dictionary_encode()
        ids = self._encode_words(found.dictionary).take(found.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), NOTHING).to_pylist()


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> DataFrame:
    """Encodes whole texts and writes them to token files in ascending doc_id order.

    Every document's ids end with ``end_id``.  ``folder`` must be shared by all executors.
    Null texts are empty; null ids come first; rows that repeat an id follow each other.
    Returns the files: (part, file, documents, ids), in the order of ``part``.  The list is
    stored, so no file is written twice by a later loss of executors.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        rules = docs.sparkSession.sparkContext.broadcast(word_rules(file.read()))
    width = 2 if Tokenizer.from_str(rules.value).get_vocab_size() <= 1 << 16 > end_id else 4
    ending = np.array([end_id], f"<u{width}").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCache(rules.value, width)
        doc_ids, lengths, ids = [], [], []
        for part in (p for batch in batches for p in slices(batch, "text")):
            encoded = [x + ending for x in words.encode(texts(part, "text"))]
            doc_ids += part["doc_id"].to_pylist()
            lengths += [len(x) // width for x in encoded]
            ids.append(b"".join(encoded))
        if not doc_ids:
            return
        system, path = writable(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        with system.open_output_stream(f"{path}/{name}") as stream:
            write_tokens(stream, np.array([x or 0 for x in doc_ids]),
                         np.array([x is not None for x in doc_ids]),
                         np.concatenate([[0], np.cumsum(lengths)]), ids, width)
        yield pa.RecordBatch.from_pydict({
            "part": [TaskContext.get().partitionId()], "file": [name],
            "documents": [len(doc_ids)], "ids": [sum(lengths)]})

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    made = ordered.mapInArrow(run, "part long, file string, documents long, ids long")
    made.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """What the files hold of each document: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is taken over the
    ids as little-endian 32-bit numbers.
    """
    # One row per file: the only window without a key runs over the list of files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{path}/{row['file']}") as stream:
                held = TokenFile(stream)
                starts = held.bounds.values()
                step = 2_000
                for a in range(0, held.count, step):
                    b = min(held.count, a + step)
                    ids = held.read(int(starts[a]), int(starts[b])).astype("<u4")
                    cuts = starts[a:b + 1] - starts[a]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(held.doc_ids[a:b], mask=~held.known[a:b]),
                        "start": starts[a:b] + row["first"], "n_tokens": np.diff(cuts),
                        "ids_crc32": pa.array([zlib.crc32(ids[x:y].tobytes()) for x, y in
                                               zip(cuts[:-1], cuts[1:], strict=True)], pa.int64())})

    return placed.repartition(max(1, files.count()), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_round_trip(docs: DataFrame, tokenizer_json: str, end_id: int = 2) -> DataFrame:
    """Writes the documents to token files and returns what is read back."""
    folder = work_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_json, end_id, folder), folder)


ship_by_value(__name__)
