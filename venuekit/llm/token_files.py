"""Token files: the ids of a corpus in document order, packed for training.

``write_token_files`` orders the documents by id, encodes them and writes
blocks of about ``BLOCK_TOKENS`` ids. In a block, ids are replaced by their
rank of frequency there, so that common ids take one byte; ``data`` holds the
ranks in one to four bytes each, ``controls`` the number of bytes, two bits an
id, and ``ranked`` the ids from the most frequent on. Controls apart from the
data let numpy decode a whole block with one table lookup instead of a walk
over its bytes. A token file is a Parquet part file with a block a row: Spark
commits it as a whole or not at all, whatever executors are lost, on any
store. ``read_documents`` gives the documents back with their place in the
corpus.

Null and empty texts hold the end id only. Rows with equal or null ids are all
kept, nulls first; an empty table gives files without blocks.
"""

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuekit.llm.bpe import byte_letters

BLOCK_TOKENS = 1 << 21
BLOCK_DOCUMENTS = 1 << 16
CACHED_WORDS = 500_000
LONG_WORD = 64

BLOCKS = ("part int, block int, n_tokens long, ranked binary, controls binary, data binary, "
          "doc_ids array<long>, doc_tokens array<long>")
DOCUMENTS = "doc_id long, part int, block int, offset long, n_tokens long, ids_crc32 long"

#: Bytes of the four ids whose two-bit lengths a control byte holds.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1

#: How the byte-level vocabulary splits a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII texts, in half the time.
ASCII_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
#: The vocabulary's letter for each byte.
LETTERS = dict(enumerate(byte_letters()))


class WordIds(dict):
    """Ids of words, with the space before them, as packed integers. The
    tokenizers library merges a word when it is first seen; as words are split
    here, only its model is called for them."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(LETTERS))
        packed = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(word) <= LONG_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Tokens never span two words, so the words' ids are those of the text."""
        if not text:
            return b""
        if "<|" in text:  # it may hold a special token
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, (ASCII_WORDS if text.isascii() else WORDS).findall(text)))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordIds:
    return WordIds(definition)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranked, controls, data) of a block of ids."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[ranked] = np.arange(len(ranked))
    ranks = rank_of[ids]
    lengths = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[: len(ids)] = lengths - 1
    quads = padded.reshape(-1, 4)
    controls = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return ranked.tobytes(), controls.tobytes(), data.tobytes()


def unpack(ranked: bytes, controls: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids of a block."""
    lengths = LENGTHS[np.frombuffer(controls, np.uint8)].reshape(-1)[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    starts, raw = ends - lengths, np.frombuffer(data, np.uint8)
    ranks = raw[starts].astype(np.uint32)
    for byte in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= raw[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.frombuffer(ranked, "<u4")[ranks]


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Broadcast, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode ``docs`` and write them to the new folder ``path``, ``end_id``
    after each document. ``vocabulary`` holds a tokenizer definition."""
    arrow = {"part": pa.int32(), "block": pa.int32(), "n_tokens": pa.int64(), "ranked": pa.binary(),
             "controls": pa.binary(), "data": pa.binary(), "doc_ids": pa.list_(pa.int64()),
             "doc_tokens": pa.list_(pa.int64())}
    end = np.uint32(end_id).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        ids, packed, size = [], [], 0

        def block() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(packed), "<u4")
            row = [part, number, len(tokens), *pack(tokens), ids, [len(p) // 4 for p in packed]]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, arrow.values())], names=list(arrow))

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(key)
                packed.append(encoder.encode(value.as_py()) + end)
                size += len(packed[-1]) // 4
                if size >= BLOCK_TOKENS or len(ids) >= BLOCK_DOCUMENTS:
                    yield block()
                    ids, packed, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id", F.crc32(F.col("text").cast("binary")))
        .sortWithinPartitions("doc_id", F.crc32(F.col("text").cast("binary")))
    )
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens (with the end
    id) and ids_crc32 (of the ids as little-endian 32-bit integers)."""
    files = spark.read.schema(BLOCKS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, count, ranked, controls, data, keys, sizes = (c[row].as_py() for c in batch.columns)
                ids = memoryview(unpack(ranked, controls, data, count).astype("<u4", copy=False)).cast("B")
                ends = np.cumsum(sizes)
                starts = ends - sizes
                sums = [crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([part] * len(keys), pa.int32()),
                     pa.array([block] * len(keys), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "part", "block", "offset", "n_tokens", "ids_crc32"])

    # one short row per block of two million ids, so this order is cheap at any size
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return (
        files.mapInArrow(documents, DOCUMENTS)
        .join(starts, ["part", "block"])
        .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
    )
