"""Byte-pair encoding and decoding of documents with a word-end vocabulary.

``encode`` and ``decode`` are column functions. A text is lower-cased, split
into words at white space and by the tokenizer file's pattern, and each word
is merged on a contiguous rank array: the parts of the word and the rank of
every adjacent pair lie side by side; the smallest rank is found by a scan,
its boundary is deleted and only the two neighbouring ranks are looked up
again. Scans are quadratic, so words above ``SHORT_WORD`` parts merge through
a heap, in the same order.

Words repeat, so each Python worker keeps the ids of the words it has seen in
a dictionary that is emptied when it reaches ``CACHED_BYTES``. Work is
one map over the rows: nothing is shuffled and a lost task is simply rerun.

Null or empty text encodes to no ids; no ids decode to the empty string.
Characters that a newer Unicode version has added may be classed otherwise
than by a library that was built with an older one.
"""

import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORT_WORD = 64
#: Memory for words already encoded, in each Python worker.
CACHED_BYTES = 50_000_000
NO_MERGE = 1 << 30


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on in ascending order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder(dict):
    """Maps a normalised word to its ids as packed little-endian 32-bit
    integers; a word is merged when it is first seen."""

    def __init__(self, definition: str):
        super().__init__()
        self.held = 0
        spec = json.loads(definition)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + suffix] for c in letters]
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}

    def __missing__(self, word: str) -> bytes:
        raw = word.encode("utf-8", "surrogatepass")
        parts = [self.inner[b] for b in raw[:-1]] + [self.final[raw[-1]]]
        short = len(parts) <= SHORT_WORD
        packed = np.array(self.merge_short(parts) if short else self.merge_long(parts), "<u4").tobytes()
        if short:
            self.held += sys.getsizeof(word) + sys.getsizeof(packed) + 50  # and its place in the dictionary
            if self.held > CACHED_BYTES:
                self.clear()
                self.held = 0
            self[word] = packed
        return packed

    def _pair(self, left: int, right: int) -> tuple[int, int]:
        return self.merges.get(left << 32 | right, (NO_MERGE, -1))

    def merge_short(self, parts: list[int]) -> list[int]:
        """Merge by scanning the rank array for its minimum."""
        pairs = [self._pair(a, b) for a, b in zip(parts, parts[1:])]
        while pairs:
            best = min(pairs)
            if best[0] == NO_MERGE:
                break
            at = pairs.index(best)
            parts[at] = best[1]
            del parts[at + 1], pairs[at]
            if at:
                pairs[at - 1] = self._pair(parts[at - 1], parts[at])
            if at < len(pairs):
                pairs[at] = self._pair(parts[at], parts[at + 1])
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges through a heap of (rank, position)."""
        size = len(parts)
        after, before = [*range(1, size), -1], [-1, *range(size - 1)]
        heap = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                rank, made = self._pair(parts[at], parts[after[at]])
                if made >= 0:
                    heapq.heappush(heap, (rank, at, made, parts[at], parts[after[at]]))

        for at in range(size):
            offer(at)
        while heap:
            _, at, made, left, right = heapq.heappop(heap)
            nxt = after[at]
            if nxt < 0 or parts[at] != left or parts[nxt] != right:
                continue
            parts[at], parts[nxt] = made, -1
            after[at] = after[nxt]
            if after[at] >= 0:
                before[after[at]] = at
            after[nxt] = -1
            offer(before[at])
            offer(at)
        return [p for p in parts if p >= 0]

    def encode(self, text: str | None) -> bytes:
        """Special tokens written in the text get their own ids."""
        if not text:
            return b""
        return b"".join(
            np.uint32(self.special[part]).tobytes() if part in self.special else self._plain(part)
            for part in self.special_pattern.split(text)
        )

    def _plain(self, text: str) -> bytes:
        # letter by letter, so that a final sigma is not treated apart
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, self.word_pattern.findall(lowered)))

    def decode(self, ids: bytes | None) -> str:
        if not ids:
            return ""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer definition (a JSON file of at most a few MB) on the
    driver and share it with the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(vocabulary.value)
        for batch in texts:
            yield pd.Series([encoder.encode(t) for t in batch], dtype=object)

    return encoded(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The text that ids stand for, tokens joined by spaces, special ones kept."""

    @F.pandas_udf("string")
    def decoded(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(vocabulary.value)
        for batch in packed:
            yield pd.Series([encoder.decode(i) for i in batch], dtype=object)

    return decoded(ids)


def round_trip(text: Column, vocabulary: Broadcast) -> Column:
    """``ids`` of each text and ``decoded``, the text that they stand for, by one
    Python worker where ``encode`` and ``decode`` together take two."""

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary.value)
        for batch in texts:
            ids = [encoder.encode(t) for t in batch]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    return both(text)


def encode_documents(docs: DataFrame, vocabulary: Broadcast, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` plus ``token_ids`` and ``n_tokens``,
    which replace columns of those names."""
    return docs.withColumn("token_ids", encode(F.col(text), vocabulary)).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(docs: DataFrame, vocabulary: Broadcast, ids: str = "token_ids") -> DataFrame:
    """All rows and columns of ``docs`` plus ``decoded``, the text of ``ids``."""
    return docs.withColumn("decoded", decode(F.col(ids), vocabulary))
