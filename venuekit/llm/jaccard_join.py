"""Exact join of documents on the Jaccard similarity of their word shingles,
with a token-group matrix.

1. Similar documents are partitioned into groups: documents share a group if
   the smallest shingle hash of their sets is the same and their sets have
   about the same size. Groups that share tokens (see 2) with a larger one are
   merged with it, so that many changed copies of a text don't make many groups.
2. Each set is dealt into blocks by the hashes of its shingles, and every block
   that isn't empty becomes one token. Two sets above the threshold differ in so
   few shingles that some blocks, and so some tokens, are the same, while unlike
   texts hardly ever share one, however common their words are. The matrix
   holds, for each token, the groups in whose token union it is.
3. The overlap of two groups' unions bounds the overlap of any of their
   documents. Only pairs of groups that reach the least overlap, and whose
   sizes allow a match, are opened.
4. Opened groups are compared exactly: the shingle sets become a 0/1 matrix
   whose product with itself gives all intersections. The smaller groups that
   are opened with a group are compared with it together, and large groups in
   blocks of bounded size, each pair of blocks in a task of its own.

Documents with equal sets are one row until the end. Shingles that much
repeated texts consist of are learnt from a bounded sample; they only keep the
copies of such a text in few groups, the result is right without them.

Null texts and texts without words have an empty set and link with nothing.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuekit.llm.components import component_ids, smallest_linked
from venuekit.llm.hashed_words import byte_kinds, chunks, find_words, mixed
from venuekit.llm.key_filter import make_filter, may_hold
from venuekit.sources.scratch import fresh_folder

KINDS = byte_kinds(b" \t\x0b\x0c\r")
#: Documents in which frequent shingles are counted, at most, and how many of
#: them a frequent shingle must occur in.
SAMPLE = 10_000
FREQUENT = 3
#: Frequent shingles shared with the executors, at most.
FREQUENT_KEPT = 400_000
#: Blocks of a set beyond the number of shingles that similar sets may differ
#: in: a share of that number, and some more.
SPARE_SHARE, SPARE = 0.15, 4
#: Tokens that a group shares with a larger one to become part of it, at least.
MERGED = 2
#: Shingles and documents of one side of a comparison, about.
BLOCK, BLOCK_DOCUMENTS = 400_000, 2_000
#: Bits of the fixed-size filter of documents to compare.
FILTER_BITS = 27
#: Columns of the 0/1 matrix that are multiplied at once, and rows of the product that are compared at once.
COLUMNS, ROWS = 4_096, 256
#: Ones of a column that is multiplied pair by pair, at most.
FEW = 64


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """For each text the hashes of its distinct runs of ``size`` words, ascending;
    a shorter text is one run. Only the letters A-Z are lower-cased."""
    row, key, count = _shingles(texts, size)
    return np.split(key, np.cumsum(count)[:-1])


def _shingles(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of every distinct shingle, in order, and each text's number of them."""
    words = find_words(texts, KINDS)
    length = np.bincount(words.row, minlength=len(texts))
    first = np.cumsum(length) - length
    key = words.key.view(np.uint64)
    rows, keys = [], []
    for run in range(1, size + 1):
        if run == size:
            at = np.flatnonzero(words.row[: max(0, len(key) - size + 1)] == words.row[size - 1:])
        else:
            at = first[length == run]
        held = np.full(len(at), run, np.uint64)
        for k in range(run):
            held = mixed(held + key[at + k])
        rows.append(words.row[at])
        keys.append(held.view(np.int64))
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[new], key[new], np.bincount(row[new], minlength=len(texts))


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes found in ``FREQUENT`` or more of a sample of the documents."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                yield pd.DataFrame({"shingle": _shingles(texts[part], size)[1]})

    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    counts = (
        docs.join(F.broadcast(drawn), "doc_id").select("text").mapInPandas(explode, "shingle long")
        .groupBy("shingle").count().where(F.col("count") >= FREQUENT).orderBy(F.desc("count"), "shingle").limit(FREQUENT_KEPT)
    )
    return np.sort(counts.select("shingle").toPandas()["shingle"].to_numpy(np.int64))


class Blocks:
    """How sets are dealt into blocks for a threshold.

    Sets fall into classes by size. Similar sets are in one class or in
    neighbouring ones; in the latter case the smaller set is dealt like the larger one too."""

    def __init__(self, threshold: float):
        self.threshold = threshold
        self.width = -np.log(min(threshold, 0.99))

    def size_class(self, n: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(n, 1)) / self.width + 1e-9).astype(np.int64)

    def tokens(self, row: np.ndarray, key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and token, in text order, and how many tokens each set shares with
        any similar one, at least."""
        rows, tokens, least = [], [], np.full(len(n), 1 << 30)
        starts = np.cumsum(n) - n
        for step in (0, 1):
            kind = self.size_class(n) + step
            largest = np.exp((kind + 1) * self.width)
            differ = np.floor(2 * largest * (1 - self.threshold) / (1 + self.threshold) + 1e-6).astype(np.int64)
            # only sets that may be similar to one of the next class are dealt like it
            used = (n > 0) & ((step == 0) | (n / self.threshold >= np.exp(kind * self.width) * (1 - 1e-6)))
            blocks = np.where(used, np.ceil(differ * (1 + SPARE_SHARE)).astype(np.int64) + SPARE, 0)
            offset = np.cumsum(blocks) - blocks
            mine = used[row]
            at, hashes = row[mine], key[mine].view(np.uint64)
            place = offset[at] + ((hashes >> np.uint64(32)) * blocks[at].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            total, filled = np.zeros(blocks.sum(), np.uint64), np.zeros(blocks.sum(), bool)
            np.add.at(total, place, mixed(hashes))
            filled[place] = True
            owner = np.repeat(np.arange(len(n)), blocks)
            number = np.arange(len(owner)) - offset[owner]
            named = mixed(total + mixed((kind[owner] << 32) + number)).view(np.int64)
            rows.append(owner[filled])
            tokens.append(named[filled])
            shared = np.bincount(owner[filled], minlength=len(n)) - differ
            least = np.where(used, np.minimum(least, shared), least)
        # a set with too many empty blocks also has its first shingles as tokens: similar sets share one of these
        for i in np.flatnonzero((least < 1) & (n > 0)):
            first = key[starts[i]:starts[i] + n[i] - int(np.ceil(np.round(n[i] * self.threshold, 6))) + 1]
            rows.append(np.full(len(first), i))
            tokens.append(first)
        row, token = np.concatenate(rows), np.concatenate(tokens)
        order = np.argsort(row, kind="stable")
        return row[order], token[order], np.maximum(least, 1)


def links_within(ids: np.ndarray, held: np.ndarray, threshold: float) -> np.ndarray:
    """Rows (id, smallest linked id) for documents linked with one another; ids
    ascend, ``held`` has their shingles."""
    sizes = np.array([len(s) for s in held])
    _, every, count = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(held)), sizes)

    def columns(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of the wanted columns' ones, by column."""
        mine = wanted[every]
        row, column = owner[mine], (np.cumsum(wanted) - 1)[every[mine]]
        order = np.argsort(column, kind="stable")
        return row[order], column[order]

    common = np.zeros((len(held), len(held)), np.float32)
    # the product of a column with few ones is a few pairs
    few = min(FEW, len(held) // 16 + 1)
    row, column = columns((count > 1) & (count <= few))
    for step in range(1, few):
        same = column[step:] == column[:-step]
        np.add.at(common, (row[:-step][same], row[step:][same]), np.float32(1))
    common += common.T.copy()
    row, column = columns(count > few)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(held), min(COLUMNS, width - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = np.empty(common.shape, bool)
    for start in range(0, len(held), ROWS):
        part = common[start:start + ROWS]
        linked[start:start + ROWS] = part >= np.round((sizes[start:start + ROWS, None] + sizes - part) * threshold, 6)
    np.fill_diagonal(linked, False)
    root = smallest_linked(linked, ids)
    return np.stack([ids, root], axis=1)[root != ids]


def merged_groups(sizes: DataFrame, matrix: DataFrame) -> DataFrame:
    """(node, component): groups that are to be one, from their ``sizes`` (grp,
    docs) and their tokens.

    Copies of one text with many changes fall into many groups, each of which
    shares tokens with every other. Of all groups with a token, only the largest
    is looked at, and each group joins the one that it shares most tokens with
    this way. So the work grows with the tokens, not with pairs of groups."""
    sized = matrix.join(sizes, "grp").select("token", F.struct("docs", "grp").alias("held"))
    largest = sized.groupBy("token").agg(F.max("held").alias("largest"))
    nearest = (
        sized.join(largest, "token").where("held != largest")
        .groupBy(F.col("held.grp").alias("a"), F.col("largest.grp").alias("b")).count().where(F.col("count") >= MERGED)
        .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    )
    return component_ids(nearest)


def jaccard_components(
    docs: DataFrame, threshold: float = 0.8, size: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, n_shingles (of ``size`` words) and component_id: the smallest
    doc_id that a document is linked with, through any number of documents,
    where two documents are linked if their Jaccard similarity is ``threshold``
    or more. Ids should be unique and not null; repeated rows are kept."""
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, size))
    blocks = Blocks(threshold)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Size, identity, group and tokens of each set."""
        common = frequent.value
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                row, key, n = _shingles(texts[part], size)
                held = np.flatnonzero(n)
                starts = (np.cumsum(n) - n)[held]
                known = np.zeros(len(key), bool)
                if len(common):
                    known = common[np.minimum(np.searchsorted(common, key), len(common) - 1)] == key
                identity = np.zeros((2, len(n)), np.uint64)
                group = np.zeros(len(n), np.int64)
                if len(held):
                    once = mixed(key)
                    for i, hashes in enumerate((once, mixed(once + np.uint64(1)))):
                        identity[i, held] = np.add.reduceat(hashes, starts)
                    # copies of a much repeated text differ in rare shingles, so these don't choose its group
                    repeated = 2 * np.add.reduceat(known.astype(np.int64), starts) >= n[held]
                    least = np.where(repeated, np.minimum.reduceat(np.where(known, key, key.max()), starts), key[starts])
                    group[held] = mixed(least.view(np.uint64) + blocks.size_class(n[held]).astype(np.uint64)).view(np.int64)
                # equal sets add nothing to their group's union, so one of them in a chunk gives its tokens
                rows = pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].array, "n": n, "a": identity[0].view(np.int64),
                    "b": identity[1].view(np.int64), "grp": group})
                fresh = ~rows.duplicated(["a", "b"]).to_numpy()
                mine = fresh[row]
                owner, token, least = blocks.tokens(row[mine], key[mine], np.where(fresh, n, 0))
                rows["least_shared"] = np.where(fresh, least, 1 << 30)
                rows["tokens"] = np.split(token, np.cumsum(np.bincount(owner, minlength=len(n)))[:-1])
                yield rows

    path = fresh_folder(spark, "shingle-groups")
    docs.mapInPandas(
        describe, "doc_id long, n long, a long, b long, grp long, least_shared long, tokens array<long>").write.parquet(path)
    sets = spark.read.parquet(path)

    # a set below this size has no other set above the threshold
    least = int(np.ceil(threshold / (1 - threshold) - 1e-9)) if threshold < 1 else 1 << 40
    distinct = sets.where("n > 0").groupBy("a", "b").agg(F.min("doc_id").alias("doc_id")).select("a", "b", "doc_id")
    distinct = distinct.checkpoint()
    members = sets.where(f"n >= {least}").join(distinct.select("doc_id"), "doc_id").select("doc_id", "n", "grp")
    # placed by token before it is reduced, the matrix is shuffled once; tokens that only one group holds open nothing
    matrix = (
        sets.where(f"n >= {least}").select("grp", F.explode("tokens").alias("token")).repartition("token").distinct()
        .withColumn("holders", F.count("*").over(Window.partitionBy("token"))).where("holders > 1").select("grp", "token")
        .checkpoint()
    )
    merged = merged_groups(members.groupBy("grp").agg(F.count("*").alias("docs")), matrix)

    def regrouped(rows: DataFrame) -> DataFrame:
        return rows.join(merged, F.col("grp") == F.col("node"), "left").withColumn(
            "grp", F.coalesce("component", "grp")).drop("node", "component")

    members, matrix = regrouped(members), regrouped(matrix).distinct()
    groups = members.groupBy("grp").agg(
        F.count("*").alias("docs"), F.sum("n").alias("weight"), F.min("n").alias("least"), F.max("n").alias("most"))
    shared = regrouped(sets.where(f"n >= {least}").groupBy("grp").agg(F.min("least_shared").alias("shared"))).groupBy(
        "grp").agg(F.min("shared").alias("shared"))
    groups = groups.join(shared, "grp").checkpoint()

    x_side, y_side = (groups.select(*(F.col(c).alias(f"{side}_{c}") for c in ("grp", "docs", "weight", "least", "most", "shared")))
                      for side in "xy")
    # of two opened groups, the smaller one visits the larger
    opened = (
        matrix.alias("x").join(matrix.alias("y"), "token").where("x.grp < y.grp")
        .groupBy(F.col("x.grp").alias("x"), F.col("y.grp").alias("y")).count()
        .join(x_side, F.col("x") == F.col("x_grp")).join(y_side, F.col("y") == F.col("y_grp"))
        .where(F.col("count") >= F.greatest("x_shared", "y_shared"))
        .where((F.col("x_most") >= F.col("y_least") * (threshold - 1e-9))
               & (F.col("y_most") >= F.col("x_least") * (threshold - 1e-9)))
        .select(F.expr("if(x_weight < y_weight, y, x)").alias("host"), F.expr("if(x_weight < y_weight, x, y)").alias("grp"),
                F.expr("if(x_weight < y_weight, x_docs, y_docs)").alias("docs"), F.least("x_weight", "y_weight").alias("weight"))
        .checkpoint()
    )

    def blocks_of(docs: Column, weight: Column) -> Column:
        return F.greatest(F.ceil(weight / BLOCK), F.ceil(docs / BLOCK_DOCUMENTS)).cast("int")

    # all visitors of a group are dealt into blocks together, so that its own documents meet few blocks, not every visiting group
    visits = opened.groupBy("host").agg(blocks_of(F.sum("docs"), F.sum("weight")).alias("visiting"))
    hosts = (
        groups.select(F.col("grp").alias("host"), "docs", blocks_of(F.col("docs"), F.col("weight")).alias("own"))
        .join(visits, "host", "left").select("host", "docs", "own", F.coalesce("visiting", F.lit(0)).alias("visiting"))
        .where("docs > 1 or visiting > 0").checkpoint()
    )
    tasks = (
        hosts.withColumn("i", F.explode(F.expr("sequence(0, own - 1)")))
        .withColumn("j", F.explode(F.expr("sequence(0, own + visiting - 1)")))
        .where("i < j or own + visiting = 1")
        .select("host", "i", "j", F.monotonically_increasing_id().alias("task")).checkpoint()
    )
    sides = tasks.select("host", F.col("i").alias("block"), "task").union(tasks.select("host", "j", "task")).distinct()
    members = members.withColumn("dealt", F.xxhash64("doc_id"))
    placed = members.withColumnRenamed("grp", "host").join(hosts, "host").select(
        "host", F.expr("cast(pmod(dealt, own) as int)").alias("block"), "doc_id", "n"
    ).union(members.join(opened.select("host", "grp"), "grp").join(hosts, "host").select(
        "host", F.expr("cast(own + pmod(dealt, visiting) as int)"), "doc_id", "n"))
    # written as a table, so that Spark knows its size and needn't shuffle the texts to meet a small one
    work_path = fresh_folder(spark, "shingle-tasks")
    placed.join(sides, ["host", "block"]).select(
        "task", F.xxhash64("task").alias("task_hash"), "doc_id", "n").write.parquet(work_path)
    work = spark.read.parquet(work_path)

    def compare_all(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["task", "doc_id"], ignore_index=True)
        ids, task, texts = rows["doc_id"].to_numpy(), rows["task"].to_numpy(), rows["text"].tolist()
        held = [shingles for part in chunks(texts) for shingles in shingle_sets(texts[part], size)]
        starts = np.flatnonzero(np.diff(task, prepend=-1))
        found = [links_within(ids[i:j], held[i:j], threshold) for i, j in zip(starts, [*starts[1:], len(task)])]
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    # only documents of opened groups are read again for their whole sets, so most others are left
    # out before the shuffle; texts travel, as they are smaller than their shingles; small
    # comparisons share a batch
    batches = 1 + (work.agg(F.sum("n")).first()[0] or 0) // BLOCK
    wanted = spark.sparkContext.broadcast(make_filter(work.select(F.xxhash64("doc_id")), FILTER_BITS))

    @F.pandas_udf("boolean")
    def opened_id(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(wanted.value, keys.to_numpy()))

    opened_texts = docs.where(opened_id(F.xxhash64("doc_id"))).join(work, "doc_id").select(
        F.pmod("task_hash", F.lit(batches)).alias("batch"), "task", "doc_id", "text").repartition("batch")
    links = opened_texts.groupBy("batch").applyInPandas(
        compare_all, "a long, b long")
    components = component_ids(links)
    copies = distinct.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "a", "b", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    return sets.select("doc_id", "n", "a", "b").join(copies, ["a", "b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
