"""Phrases that occur more often than their parts suggest, for each language.

Phrases grow level by level. A phrase of k words can only be frequent if its
first k - 1 words are frequent together and its last word is frequent by
itself. So the frequent phrases of the last level go to the executors as
double-array tries. In each task numpy moves the states of all text positions
through the trie at once, one word after the other; the positions that end in
an accepting state are the candidates, which the task counts and Spark sums
over all tasks. A trie holds at most ``TRIE_PHRASES`` phrases: more are dealt
over several tries, each with its own pass over the texts.

Nulls: a null text is empty and a null language is the language ``und``. Words
are compared by 64-bit keys; should two words of the corpus share a key, the
words are counted again with other keys. Columns other than text and language
aren't read.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuekit.llm.hashed_words import Words, byte_kinds, chunks, find_words, mixed
from venuekit.llm.key_filter import make_filter, may_hold
from venuekit.sources.scratch import fresh_folder

KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
#: Phrases of one trie, at most.
TRIE_PHRASES = 2_000_000
#: Characters whose phrases are counted before Spark sums them.
CHUNK = 2_000_000
#: Bits of the fixed-size filter of frequent words.
FILTER_BITS = 24
#: Children of a state are told apart by six bits of a word's number at a time.
DIGIT = 6
ROW = 1 << DIGIT
#: Parts of a language's phrases that are ranked apart first.
SUBGROUPS = 64


class PhraseTrie:
    """Double-array trie of phrases, given as rows of word keys with an id.

    State s has the child state ``base[s] ^ digit`` if ``check`` of that state
    is s. The first word of a phrase leads to the state of its number; each
    further word is a few digits."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray):
        self.words = np.unique(keys)
        self.depth = keys.shape[1]
        self.shifts = range(0, max(1, int(len(self.words) - 1).bit_length()), DIGIT)
        number = np.searchsorted(self.words, keys)
        first = -(-len(self.words) // ROW) * ROW
        self.base, self.check = np.full(first, -1, np.int32), np.full(first, -1, np.int32)
        state = number[:, 0]
        for level in range(1, self.depth):
            for shift in self.shifts:
                state = self._extend(state, number[:, level] >> shift & ROW - 1)
        self.ids = np.zeros(len(self.base), np.int64)
        self.accepts = np.zeros(len(self.base), bool)
        self.ids[state], self.accepts[state] = ids, True

    def _extend(self, state: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Add a child for each (state, digit) and return the child states."""
        edge, which = np.unique(state * ROW + digit, return_inverse=True)
        parent, digit = edge // ROW, edge % ROW
        starts = np.flatnonzero(np.diff(parent, prepend=-1))
        sizes = np.diff(starts, append=len(edge))
        rows = np.bitwise_or.reduceat(np.uint64(1) << digit.astype(np.uint64), starts)
        blocks, base = [], np.zeros(len(starts), np.int64)
        for at in np.flatnonzero(sizes > 1).tolist():  # first fit among the newest blocks
            row = int(rows[at])
            for block in range(max(0, len(blocks) - 4), len(blocks)):
                if not blocks[block] & row:
                    break
            else:
                block = len(blocks)
                blocks.append(0)
            blocks[block] |= row
            base[at] = block * ROW
        # a single child fits into any free place
        single = np.flatnonzero(sizes == 1)
        taken = np.array(blocks, np.uint64)[:, None] >> np.arange(ROW, dtype=np.uint64) & np.uint64(1)
        free = np.flatnonzero(taken.ravel() == 0)
        free = np.concatenate([free, np.arange(len(single)) + len(blocks) * ROW])[: len(single)]
        base[single] = free ^ digit[starts[single]]
        base += len(self.base)
        child = np.repeat(base, sizes) ^ digit
        more = -(-(int(child.max()) + 1) // ROW) * ROW - len(self.base)
        self.base, self.check = (np.concatenate([a, np.full(more, -1, np.int32)]) for a in (self.base, self.check))
        self.base[parent[starts]] = base
        self.check[child] = parent
        return child[which]

    def matches(self, key: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a phrase begins that another word of the same piece
        follows, and the phrases' states."""
        at = np.flatnonzero(piece[: len(piece) - self.depth] == piece[self.depth:])
        if not len(at) or not len(self.words):
            return at[:0], at[:0]
        number = np.minimum(np.searchsorted(self.words, key), len(self.words) - 1)
        number[self.words[number] != key] = -1
        state = number[at]
        for level in range(self.depth):
            word = number[at + level]
            at, state, word = (a[word >= 0] for a in (at, state, word))
            for shift in self.shifts if level else ():
                after = self.base[state] ^ (word >> shift & ROW - 1)
                known = (self.base[state] >= 0) & (self.check[after] == state)
                at, state, word = at[known], after[known], word[known]
        found = self.accepts[state]
        return at[found], state[found]


def words_of(batch: pd.DataFrame, seed: int) -> Iterator[tuple[Words, np.ndarray, pd.Series]]:
    """Chunks of words with keys that also tell languages apart."""
    texts = batch["text"].tolist()
    names, codes = np.unique(batch["lang"].to_numpy(str), return_inverse=True)
    lang_key = pd.util.hash_array(names.astype(object))[codes]
    for part in chunks(texts, CHUNK):
        words = find_words(texts[part], KINDS, seed)
        key = mixed(words.key.view(np.uint64) + mixed(lang_key[part][words.row])).view(np.int64)
        yield words, key, batch["lang"].iloc[part]


def count_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """The table (key, lang, word, n) of all words, and the seed of its keys."""
    spark = docs.sparkSession
    for seed in range(100):

        def count(batches: Iterator[pd.DataFrame], seed=seed) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for words, key, lang in words_of(batch, seed):
                    held, first, n = np.unique(key, return_index=True, return_counts=True)
                    yield pd.DataFrame({"key": held, "lang": lang.to_numpy()[words.row[first]],
                                        "word": words.texts(first), "n": n})

        path = fresh_folder(spark, "phrase-words")
        docs.mapInPandas(count, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(
            F.sum("n").alias("n")).write.parquet(path)
        table = spark.read.parquet(path)
        if table.groupBy("key").count().where("count > 1").isEmpty():
            return table, seed
    raise RuntimeError("words share keys whatever the seed")


def phrase_keys(phrases: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word keys and ids of phrases of ``size`` words. They are fetched as plain columns of
    numbers, a tenth of what a list for each phrase takes."""
    table = phrases.select("id", *(F.col("keys")[k].alias(f"key{k}") for k in range(size))).toArrow()
    keys = np.empty((len(table), size), np.int64)
    for k in range(size):
        keys[:, k] = table[f"key{k}"].to_numpy()
    return keys, table["id"].to_numpy()


def _longer(docs: DataFrame, phrases: DataFrame, size: int, marks: bytes, seed: int, least: int) -> DataFrame:
    """(id, key, n): how often the word ``key`` follows the phrase ``id`` of ``size`` words."""
    spark = docs.sparkSession
    tries = -(-phrases.count() // TRIE_PHRASES)
    found = []
    for part in range(tries):
        keys, ids = phrase_keys(phrases.where(F.pmod(F.xxhash64("id"), F.lit(tries)) == part), size)
        if not len(ids):
            continue
        shared = spark.sparkContext.broadcast((PhraseTrie(keys, ids), marks))

        def count(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            trie, frequent = shared.value
            for batch in batches:
                for words, key, _ in words_of(batch, seed):
                    at, state = trie.matches(key, words.piece)
                    after = key[at + trie.depth]
                    known = may_hold(frequent, after)
                    state, after = state[known], after[known]
                    distinct, number = np.unique(after, return_inverse=True)
                    pair, n = np.unique(state.astype(np.int64) << 32 | number, return_counts=True)
                    yield pd.DataFrame({"id": trie.ids[pair >> 32], "key": distinct[pair & 0xFFFFFFFF], "n": n})

        path = fresh_folder(spark, "phrase-counts")
        docs.mapInPandas(count, "id long, key long, n long").groupBy("id", "key").agg(F.sum("n").alias("n")).where(
            F.col("n") >= least).write.parquet(path)
        shared.destroy()  # the next trie takes its place
        found.append(spark.read.parquet(path))
    return reduce(DataFrame.union, found)


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, text: str = "text",
                     lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) of all phrases of up to ``longest`` words that
    occur ``least`` times or more in a language, and (lang, n) with all its
    word occurrences."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    table, seed = count_words(docs)
    words = table.where(F.col("n") >= least)
    marks = make_filter(words.select("key"), FILTER_BITS)
    level = words.select("lang", F.col("word").alias("phrase"), "n", F.col("key").alias("id"), F.array("key").alias("keys"))
    levels = [level]
    for size in range(1, longest):
        if level.isEmpty():
            break
        counts = _longer(docs, level, size, marks, seed, least)
        path = fresh_folder(spark, "phrases")
        level.drop("n").join(counts, "id").join(words.select("key", "word"), "key").select(
            "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "n",
            F.monotonically_increasing_id().alias("id"), F.concat("keys", F.array("key")).alias("keys"),
        ).write.parquet(path)
        level = spark.read.parquet(path)
        levels.append(level)
    phrases = reduce(DataFrame.union, levels).select("lang", "phrase", F.size("keys").alias("size"), "n")
    return phrases, table.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, absorbed: int = 80,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The first ``top`` phrases of each language: lang, rank, phrase, a, l, r,
    n and score.

    ``a`` counts the phrase and ``n`` all words of the language. The score of a
    phrase is 2,000,000 a / (l + r), rounded down, for the cut into two parts,
    found ``l`` and ``r`` times, where this is lowest. Phrases that stand inside a
    longer one at least ``absorbed`` percent of the time are left out."""
    phrases, totals = frequent_phrases(docs, least, longest, text, lang)
    words = F.split("phrase", " ")
    found = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    def part(first: str, size: str) -> F.Column:
        return F.expr(f"array_join(slice(words, {first}, {size}), ' ')")

    counts = phrases.select("lang", "phrase", "n")
    cuts = (
        found.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
        .select("lang", "phrase", "a", "cut", part("1", "cut").alias("head"), part("cut + 1", "size - cut").alias("tail"))
        .join(counts.toDF("lang", "head", "l"), ["lang", "head"]).join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
        .withColumn("score", F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    inner = (
        found.where("size > 2").select("lang", "words", "size", F.col("a").alias("longer"), F.explode(
            F.expr("sequence(2, size - 1)")).alias("length"))
        .withColumn("first", F.explode(F.expr("sequence(1, size - length + 1)")))
        .select("lang", part("first", "length").alias("phrase"), "longer")
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    kept = cuts.join(inner, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * cast(longer as decimal(20, 0)) < {absorbed} * cast(a as decimal(20, 0))")
    order = [F.desc("best.score"), F.desc("a"), "phrase"]
    # a language's best are among the best of its parts, so no task sorts them all
    share = F.pmod(F.xxhash64("phrase"), F.lit(SUBGROUPS))
    short = kept.withColumn("share", share).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    return (
        short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
    )
