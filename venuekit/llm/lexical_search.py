"""Ranked search for words with hashed max-sketches.

``index`` folds each document into a sketch of its own: every term's impact on
a score (``impact``) goes to two cells, and a cell keeps the largest impact
that meets in it. The smaller one of a term's two cells is then never below its true
impact, so the weighted sum over a query's terms is an upper bound of the
document's score. ``search`` looks up all queries at once:

1. it scores the documents with the highest bounds exactly, which gives each
   query a threshold: the score of the last document that would be returned;
2. it goes on down the bounds to that threshold and scores these documents too.
   No document below it can be among the best.

Sketches have a width in proportion to the document's distinct terms, so bounds
are about equally tight for short and long texts. Only documents that a bound
names are read again.

Documents without terms are neither counted nor found, and null ids are ids like
others. Rows that repeat an id are documents of their own. Terms are compared by
64-bit keys. Queries are looked up in blocks of about ``QUERY_TERMS`` words; one
without any known term finds nothing.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuekit.llm.hashed_words import byte_kinds, chunks, find_words, mixed
from venuekit.sources.scratch import fresh_folder

#: Letters and digits, and everything beyond ASCII, form terms.
KINDS = byte_kinds(bytes(c for c in range(128) if not chr(c).isalnum()))
#: Cells of a sketch for each distinct term, and of any sketch at least, as two.
#: A short text with few cells would seem to hold too many of a query's terms.
CELLS, LEAST_CELLS = 16, 1024
#: Impacts are rounded up to multiples of this.
UNIT = 4096
#: Documents that give a query its threshold, for each one to return.
FIRST = 10
#: Documents whose bounds are held at once.
BLOCK = 512
#: Words of the queries looked up together, about.
QUERY_TERMS = 20_000
#: Stands for a null id.
NO_ID = -(1 << 63)


class Corpus(NamedTuple):
    """Documents with a term, and all their terms with repeats."""

    documents: int
    terms: int

    def impact(self, n: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """What ``tf`` occurrences in a document of ``n`` terms add to a score,
        for a weight of 1."""
        return 1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * n * self.documents // self.terms))


class Queries(NamedTuple):
    """Queries as rows of a table of distinct terms."""

    ids: np.ndarray
    keys: np.ndarray  # distinct terms, ascending
    starts: np.ndarray  # each query's first entry in ``term`` and ``weight``, and their end
    term: np.ndarray  # number of a distinct term
    weight: np.ndarray  # its weight, times its repeats in the query

    def scores(self, impacts: np.ndarray, row: np.ndarray, query: np.ndarray) -> np.ndarray:
        """The score of each (row of ``impacts``, query)."""
        size = np.diff(self.starts)[query]
        entry = np.arange(size.sum()) + np.repeat(self.starts[query] - np.cumsum(size) + size, size)
        parts = impacts[np.repeat(row, size), self.term[entry]] * self.weight[entry]
        return np.add.reduceat(parts, np.cumsum(size) - size) if len(parts) else np.zeros(0, np.int64)


def cells_of(key: np.ndarray, bits: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each term in a sketch of 2^bits cells."""
    shift = np.uint64(64) - np.asarray(bits).astype(np.uint64)
    key = key.view(np.uint64)
    return (key >> shift).astype(np.int64), (mixed(key) >> shift).astype(np.int64)


def count_terms(docs: DataFrame, keys: np.ndarray) -> tuple[Corpus, np.ndarray]:
    """The size of the corpus, and the number of documents with each key."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        documents = terms = 0
        held = np.zeros(len(known), np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                words = find_words(texts[part], KINDS)
                documents += len(np.unique(words.row))
                terms += len(words.row)
                row, term = known_terms(words.row, words.key, known)
                held += np.bincount(np.unique(row * len(known) + term) % max(1, len(known)), minlength=len(known))
        found = np.flatnonzero(held)
        yield pd.DataFrame({"term": [-2, -1, *found], "n": [documents, terms, *held[found]]})

    rows = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = dict(zip(rows["term"], rows["n"]))
    return Corpus(int(n.get(-2, 0)), int(n.get(-1, 0))), np.array([n.get(i, 0) for i in range(len(keys))], np.int64)


def known_terms(row: np.ndarray, key: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of the occurrences of ``keys``."""
    if not len(keys):
        return row[:0], row[:0]
    term = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    known = keys[term] == key
    return row[known], term[known]


def index(docs: DataFrame, corpus: Corpus) -> DataFrame:
    """(doc_id, sketch) of every document with a term; the length of a sketch,
    a power of two, is its number of cells."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                words = find_words(texts[part], KINDS)
                order = np.lexsort((words.key, words.row))
                row, key = words.row[order], words.key[order]
                first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(key, prepend=0) != 0))
                tf = np.diff(first, append=len(row))
                row, key = row[first], key[first]
                rows, starts, distinct = np.unique(row, return_index=True, return_counts=True)
                which = np.repeat(np.arange(len(rows)), distinct)
                n = np.add.reduceat(tf, starts)[which] if len(rows) else tf
                bits = np.ceil(np.log2(np.maximum(distinct * CELLS, LEAST_CELLS))).astype(np.int64)
                end = np.cumsum(1 << bits)
                sketches = np.zeros(int(end[-1]) if len(end) else 0, np.uint8)
                impact = (-(-corpus.impact(n, tf) // UNIT)).astype(np.uint8)
                for cell in cells_of(key, bits[which]):
                    np.maximum.at(sketches, (end - (1 << bits))[which] + cell, impact)
                held = sketches.tobytes()
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].iloc[rows].array, "sketch": [
                    held[e - (1 << b):e] for e, b in zip(end.tolist(), bits.tolist())]})

    return docs.select("doc_id", "text").mapInPandas(fold, "doc_id long, sketch binary")


def bounds(sketches: DataFrame, queries: Queries, k: int, threshold: np.ndarray | None = None) -> DataFrame:
    """(query, doc_id, bound): the pairs whose bound reaches the query's
    ``threshold``, or without one each task's ``k`` highest bounds of each query."""
    shared = sketches.sparkSession.sparkContext.broadcast((queries, threshold))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, threshold = shared.value
        size = len(queries.ids)
        weights = np.zeros((len(queries.keys), size), np.float32)
        weights[queries.term, np.repeat(np.arange(size), np.diff(queries.starts))] = queries.weight
        weights *= UNIT * 1.0001  # above any rounding of the sums
        best, best_ids = np.zeros((0, size), np.float32), np.zeros((0, size), np.int64)
        for batch in batches:
            width = batch["sketch"].map(len).to_numpy()
            for cells in np.unique(width):
                rows = np.flatnonzero(width == cells)
                one, two = cells_of(queries.keys, int(cells).bit_length() - 1)
                for start in range(0, len(rows), BLOCK):
                    some = batch.iloc[rows[start:start + BLOCK]]
                    ids = some["doc_id"].to_numpy()
                    held = np.frombuffer(b"".join(some["sketch"]), np.uint8).reshape(len(some), cells)
                    bound = np.minimum(held[:, one], held[:, two]).astype(np.float32) @ weights
                    if threshold is None:
                        best = np.concatenate([best, bound])
                        best_ids = np.concatenate([best_ids, np.broadcast_to(ids[:, None], bound.shape)])
                        if len(best) > k:
                            highest = np.argpartition(-best, k - 1, axis=0)[:k]
                            best, best_ids = (np.take_along_axis(x, highest, 0) for x in (best, best_ids))
                    else:
                        row, query = np.nonzero(bound >= threshold)
                        yield pd.DataFrame({"query": query, "doc_id": ids[row], "bound": bound[row, query]})
        row, query = np.nonzero(best)
        yield pd.DataFrame({"query": query, "doc_id": best_ids[row, query], "bound": best[row, query]})

    return sketches.mapInPandas(look_up, "query int, doc_id long, bound double")


def rescore(docs: DataFrame, pairs: DataFrame, queries: Queries, corpus: Corpus, k: int) -> DataFrame:
    """The ``k`` best (query, doc_id, score, rank) among ``pairs``, scored on the texts."""
    spark = docs.sparkSession
    path = fresh_folder(spark, "search-candidates")
    # as a table, its size is known to Spark: a small one meets the documents without a shuffle
    pairs.groupBy(F.col("doc_id").alias("wanted")).agg(F.collect_set("query").alias("queries")).write.parquet(path)
    texts = docs.select("doc_id", "text").join(spark.read.parquet(path), F.expr("doc_id = wanted")).drop("wanted")
    shared = spark.sparkContext.broadcast(queries)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = shared.value
        size = len(queries.keys)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                some = batch.iloc[start:start + BLOCK]
                texts = some["text"].tolist()
                impacts = np.zeros((len(some), size), np.int64)
                for part in chunks(texts):
                    words = find_words(texts[part], KINDS)
                    n = np.bincount(words.row, minlength=len(texts[part]))
                    row, term = known_terms(words.row, words.key, queries.keys)
                    place, tf = np.unique(row * size + term, return_counts=True)
                    impacts[part.start + place // size, place % size] = corpus.impact(n[place // size], tf)
                row = np.repeat(np.arange(len(some)), some["queries"].map(len))
                query = np.concatenate(some["queries"].to_list())
                yield pd.DataFrame({"query": query, "doc_id": some["doc_id"].iloc[row].array,
                                    "score": queries.scores(impacts, row, query)})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return texts.mapInPandas(score, "query int, doc_id long, score long").where("score > 0").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k)


def weigh(asked: pd.DataFrame, docs: DataFrame) -> tuple[Queries, Corpus]:
    """The queries' terms with their weights in the corpus."""
    words = find_words(asked["text"].tolist(), KINDS)
    keys = np.unique(words.key)
    corpus, held = count_terms(docs, keys)
    weight = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    place, repeats = np.unique(words.row * len(keys) + np.searchsorted(keys, words.key), return_counts=True)
    query, term = (place // len(keys), place % len(keys)) if len(keys) else (place, place)
    kept = held[term] > 0
    query, term, repeats = query[kept], term[kept], repeats[kept]
    starts = np.searchsorted(query, np.arange(len(asked) + 1))
    return Queries(asked["item_id"].to_numpy(), keys, starts, term, weight[term] * repeats), corpus


def search(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score) of each query's ``k`` best documents,
    equal scores by ascending id."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).cast("long").alias("item_id"), F.col(query_text).alias("text"))
    sketches = None
    found = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for block in query_blocks(asked):
        weighed, corpus = weigh(block, docs)
        if not corpus.terms:
            break
        if sketches is None:
            path = fresh_folder(spark, "search-index")
            index(docs, corpus).write.parquet(path)
            sketches = spark.read.parquet(path)
        highest = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
        first = bounds(sketches, weighed, FIRST * k).withColumn("place", F.row_number().over(highest)).where(
            F.col("place") <= FIRST * k)
        threshold = np.ones(len(block))
        for row in rescore(docs, first, weighed, corpus, k).where(F.col("rank") == k).select("query", "score").collect():
            threshold[row["query"]] = row["score"]
        names = spark.createDataFrame(
            [(i, None if pd.isna(name) else int(name)) for i, name in enumerate(weighed.ids)], "query int, item_id long")
        best = rescore(docs, bounds(sketches, weighed, k, threshold), weighed, corpus, k)
        found.append(best.join(names, "query").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    return reduce(DataFrame.union, found)


def query_blocks(asked: DataFrame) -> Iterator[pd.DataFrame]:
    """The queries in blocks with about ``QUERY_TERMS`` words each."""
    held, words = [], 0
    for row in asked.toLocalIterator():
        held.append((row["item_id"], row["text"]))
        words += len((row["text"] or "").split())
        if words >= QUERY_TERMS:
            yield pd.DataFrame(held, columns=["item_id", "text"], dtype=object)
            held, words = [], 0
    if held:
        yield pd.DataFrame(held, columns=["item_id", "text"], dtype=object)
