"""Near-duplicate vectors with a forest of random-projection trees.

Each tree splits the vectors again and again along a random direction, at the
median of a bounded sample, until a leaf holds about ``LEAF`` vectors. Vectors
close to a split go down both sides (spill), so near neighbours are rarely
parted, and what one tree parts another keeps together. A split that parts more
than ``PARTED`` of the links within the sample is moved off the median, and
left out if that doesn't help: a large group of near copies stays in one leaf.
Only vectors in one leaf are compared, exactly and in double precision.

Equal vectors are reduced to one row with a count before anything is compared.
A leaf that outgrows ``BLOCK`` vectors, as a large group of near copies makes
it, is compared block by block in tasks of its own. A pair that meets in
several leaves is counted in the first of them, so no list of pairs is built.

Vectors of different lengths are never compared; each length has trees of its
own. Vectors that are null, empty or zero, or that hold null or non-finite
components, link with nothing.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuekit.llm.components import component_ids, smallest_linked

TREES = 8
#: Vectors that the splits are fitted on, at most.
SAMPLE = 20_000
#: Vectors of the corpus in a leaf, about.
LEAF = 400
#: Distance from a split, in standard deviations, within which both sides are taken.
SPILL = 0.12
#: Share of a node's sampled links that a split may part.
PARTED = 0.1
#: Links of each sampled vector that splits are tested on, at most.
LINKS = 10
#: Random directions tried for a split.
DIRECTIONS = 6
#: Splits above a leaf, at most.
DEEPEST = 36
#: Vectors compared in one task, at most, from either side.
BLOCK = 2_000


class Split(NamedTuple):
    direction: np.ndarray
    threshold: float
    margin: float


def sampled_links(sample: np.ndarray, threshold: float, random: np.random.Generator) -> np.ndarray:
    """Pairs of rows (n, 2) of unit vectors that are linked, up to ``LINKS`` for each row."""
    unit, pairs = sample.astype(np.float32), [np.zeros((0, 2), int)]
    for start in range(0, len(unit), BLOCK):
        for row, linked in enumerate(unit[start:start + BLOCK] @ unit.T >= threshold, start):
            others = np.flatnonzero(linked)
            others = others[others != row]
            if len(others) > LINKS:
                others = others[random.integers(len(others), size=LINKS)]
            pairs.append(np.column_stack([np.full(len(others), row), others]))
    return np.concatenate(pairs)


def choose_split(
    sample: np.ndarray, rows: np.ndarray, links: np.ndarray, random: np.random.Generator
) -> tuple[Split, np.ndarray] | None:
    """The split of ``rows`` that parts the fewest ``links``, with the place of
    every sampled vector along it, or None if each parts too many."""
    directions = random.standard_normal((DIRECTIONS if len(links) else 1, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    places = np.zeros((len(directions), len(sample)))
    places[:, rows] = directions @ sample[rows].T
    for quantiles in ((0.5,), (0.25, 0.75)):
        tried = []
        for direction, at in zip(directions, places):
            margin = SPILL * float(at[rows].std())
            low, high = np.sort(at[links], axis=1).T
            for threshold in np.quantile(at[rows], quantiles):
                parted = np.count_nonzero((low < threshold - margin) & (high >= threshold + margin))
                tried.append((parted, len(tried), Split(direction, float(threshold), margin), at))
        parted, _, split, at = min(tried, key=lambda x: x[:2])
        if parted <= PARTED * len(links):
            return split, at
    return None


def grow(sample: np.ndarray, links: np.ndarray, least: float, random: np.random.Generator) -> dict[int, Split]:
    """Node number -> split; the root is 1 and the sides of n are 2n and 2n + 1.
    Nodes with up to ``least`` sampled vectors are leaves."""
    splits, open_nodes = {}, [(1, np.arange(len(sample)), links)]
    while open_nodes:
        node, rows, held = open_nodes.pop()
        if len(rows) <= least or node >> DEEPEST or (chosen := choose_split(sample, rows, held, random)) is None:
            continue
        splits[node], at = chosen
        upper = at >= splits[node].threshold
        for side, there in ((2 * node, ~upper), (2 * node + 1, upper)):
            open_nodes.append((side, rows[there[rows]], held[there[held].all(axis=1)]))
    return splits


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    rows = np.stack(vectors.to_list()).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def plant(sample: pd.Series, count: int, threshold: float, seed: int) -> dict[int, list[dict[int, Split]]]:
    """The trees of each vector length for ``count`` vectors, fitted on a
    sample of them. A length without trees is one leaf."""
    random = np.random.default_rng(seed)
    # the sample's own leaves should keep a few vectors to take a median of
    least = max(16, LEAF * len(sample) / max(1, count))
    forests = {}
    for width, vectors in sample.groupby(sample.map(len)):
        if len(vectors) > least:
            unit = unit_vectors(vectors)
            links = sampled_links(unit, threshold, random)
            forests[width] = [grow(unit, links, least, random) for _ in range(TREES)]
    return forests


def leaves(splits: dict[int, Split], vectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(leaf, rows in it) for all rows of ``vectors``."""
    done, open_nodes = [], [(1, np.arange(len(vectors)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        split = splits.get(node)
        if split is None:
            done.append((node, rows))
        elif len(rows):
            at = vectors[rows] @ split.direction - split.threshold
            open_nodes.append((2 * node, rows[at < split.margin]))
            open_nodes.append((2 * node + 1, rows[at >= -split.margin]))
    return done


def usable(vector: str) -> str:
    return (f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and "
            f"abs(x) < double('Infinity')) and exists({vector}, x -> x != 0)")


def link_vectors(
    vectors: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id", vector: str = "embedding", seed: int = 7
) -> DataFrame:
    """vec_id, n_links (other vectors found with a cosine of ``threshold`` or
    more), component_id (smallest id reachable by links) and kept (whether that
    is the vector itself). Ids should be unique and not null."""
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    keyed = rows.withColumn("key", F.when(F.expr(usable("vector")), F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))))
    distinct = keyed.where("key is not null").groupBy("key").agg(
        F.min(F.struct("vec_id", "vector")).alias("row"), F.count("*").alias("copies")
    ).select("key", "row.*", "copies").checkpoint()

    count = distinct.count()
    drawn = distinct.select("vector").orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(SAMPLE).toPandas()["vector"]
    forests = vectors.sparkSession.sparkContext.broadcast(plant(drawn, count, threshold, seed))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].map(len)):
                unit = unit_vectors(rows["vector"])
                found = [(tree << 40 | leaf, held) for tree, splits in enumerate(forests.value.get(width, [{}]))
                         for leaf, held in leaves(splits, unit)]
                at = np.concatenate([held for _, held in found])
                leaf = np.repeat([leaf for leaf, _ in found], [len(held) for _, held in found])
                out = pd.DataFrame({"at": at, "leaf": leaf}).groupby("at")["leaf"].apply(sorted)
                yield rows.assign(width=width, leaves=out.reindex(range(len(rows))).to_numpy())

    placed = distinct.select("vec_id", "vector", "copies").mapInPandas(
        place, "vec_id long, vector array<float>, copies long, width int, leaves array<long>"
    ).withColumn("leaf", F.explode("leaves")).checkpoint()
    blocks = placed.groupBy("width", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    tasks = (
        placed.join(blocks, ["width", "leaf"])
        .withColumn("block", F.expr("cast(pmod(xxhash64(vec_id), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, leaf, low, high = key
        rows = rows.sort_values("vec_id", ignore_index=True)
        ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        unit = unit_vectors(rows["vector"])
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if low != high:  # pairs within a block have a task of their own
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block
        some = np.flatnonzero(linked.any(axis=1))
        linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
        # pairs that also share an earlier leaf are counted there
        earlier = [[x for x in held if x < leaf] for held in rows["leaves"].iloc[some]]
        names, places = np.unique(np.array([x for held in earlier for x in held], np.int64), return_inverse=True)
        member = np.zeros((len(some), len(names)), np.float32)
        member[np.repeat(np.arange(len(some)), [len(held) for held in earlier]), places] = 1
        new = linked & (member @ member.T == 0)
        return pd.DataFrame({"vec_id": ids, "root": smallest_linked(linked, ids), "links": new @ copies})

    found = tasks.select("width", "leaf", "low", "high", "block", "vec_id", "vector", "copies", "leaves").groupBy(
        "width", "leaf", "low", "high").applyInPandas(compare, "vec_id long, root long, links long").checkpoint()
    components = component_ids(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = (
        distinct.select("key", "vec_id", "copies")
        .join(links, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "vec_id").alias("component"))
        .checkpoint()
    )
    return keyed.join(groups, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))
