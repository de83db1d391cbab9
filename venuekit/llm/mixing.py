"""Mix documents to target shares by iterative proportional fitting.

The corpus is reduced to cells, one for each combination of source, language
and topic, with its documents and tokens. The cells' weights are raked: scaled
so that the sources have their target shares of the tokens, then the
languages, then the topics, again and again until all three hold. A document
is then kept with a probability in proportion to its cell's weight per token,
the largest probability being 1, by a hash of its id: the same documents are
kept at every run. The sample has the target shares, so it is the smaller the
further these are from the corpus.

Targets that a caller gives are met in full. The default ones, flattened shares,
only go so far from the corpus that the share ``KEEP`` of its tokens stays.

Nulls in a column are a value of their own. Documents without words count as
one token. An empty table gives an empty result.
"""

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.llm.columns import fresh_name

#: Sweeps end when no share is further than this from its target.
CLOSE = 1e-3
#: Sweeps between two checks.
SWEEPS = 4
#: Share of the tokens that stay with default targets, at least.
KEEP = 0.5
#: Power that default targets take of the actual shares: below 1, large values shrink.
FLATTEN = 0.7

TOPICS = {"legal": r"(?i)licen[cs]e|copyright", "contact": r"\S@\S+\.\S", "table": r" \| "}


def topic(text: Column) -> Column:
    """A coarse topic by the first pattern of ``TOPICS`` that a text matches."""
    found = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def flattened(cells: DataFrame, column: str) -> DataFrame:
    """Default targets of a column: (value, target), shares to the power ``FLATTEN``."""
    powered = cells.groupBy(column).agg(F.pow(F.sum("tokens"), FLATTEN).alias("power"))
    whole = powered.agg(F.sum("power").alias("whole"))
    return powered.join(F.broadcast(whole)).select(column, (F.col("power") / F.col("whole")).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """``cells`` plus ``weight``: each cell's share of the tokens once every
    column of ``targets`` (value, target) has its target shares. Values without
    a target get no weight. Targets that no weights can meet are approached
    until nothing improves any more; a warning then says what is left."""
    whole = cells.agg(F.sum("tokens").alias("whole"))
    fitted = cells.join(F.broadcast(whole)).withColumn("weight", F.col("tokens") / F.col("whole")).drop("whole")
    for column, wanted in targets.items():
        fitted = fitted.join(wanted.withColumnRenamed("target", f"{column}_target").withColumnRenamed(
            column, f"{column}_value"), F.col(column).eqNullSafe(F.col(f"{column}_value")), "left").drop(f"{column}_value")
    fitted = fitted.checkpoint()
    furthest = None
    while True:
        for _ in range(SWEEPS):
            for column in targets:
                share = fitted.groupBy(F.col(column).alias("value")).agg(F.sum("weight").alias("share"))
                fitted = fitted.join(share, F.col(column).eqNullSafe(F.col("value"))).withColumn(
                    "weight", F.coalesce(F.col("weight") * F.col(f"{column}_target") / F.nullif("share", F.lit(0.0)),
                                         F.lit(0.0))).drop("value", "share")
            fitted = fitted.checkpoint()
        gaps = [
            fitted.groupBy(column).agg(F.abs(F.sum("weight") - F.first(f"{column}_target")).alias("gap"))
            .agg(F.max("gap")).first()[0] or 0.0 for column in targets]
        stuck = furthest is not None and max(gaps) > 0.99 * furthest
        if stuck and max(gaps) > CLOSE:
            warnings.warn(f"some shares miss their targets by up to {max(gaps):.4f}", stacklevel=2)
        if stuck or max(gaps) <= CLOSE:
            return fitted.drop(*(f"{column}_target" for column in targets))
        furthest = max(gaps)


def mix(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, text: str = "text",
        doc_id: str = "doc_id", keep: float = KEEP, probability: str = "keep_probability") -> DataFrame:
    """The sampled rows of ``docs`` with their columns and the column
    ``probability``, which replaces one of that name.

    ``docs`` has the columns source and lang; ``targets`` may give (value,
    target) for source, lang and topic. Without any, default targets keep at
    least the share ``keep`` of the tokens."""
    docs = docs.drop(probability)
    own_topic, own_cell, cell = fresh_name("topic"), fresh_name("own_cell"), fresh_name("cell")
    marked = docs.withColumn(own_topic, topic(F.coalesce(F.col(text), F.lit(""))))
    tokens = F.greatest(F.lit(1), F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+")))
    cells = marked.select("source", "lang", F.col(own_topic).alias("topic"), text).groupBy("source", "lang", "topic").agg(
        F.sum(tokens).cast("double").alias("tokens")).checkpoint()
    if cells.isEmpty():
        return docs.withColumn(probability, F.lit(1.0))
    wanted = {column: (targets or {}).get(column) or flattened(cells, column) for column in ("source", "lang", "topic")}
    whole = cells.agg(F.sum("tokens").alias("whole"))
    fitted = rake(cells, wanted).join(F.broadcast(whole)).withColumn(
        "factor", F.col("weight") * F.col("whole") / F.col("tokens")).checkpoint()
    most = fitted.agg(F.max("factor")).first()[0]
    # a blend of corpus and fitted weights has the same blend of their shares, and keeps 1 / (its largest factor)
    part = 1.0 if targets or most * keep <= 1 else (1 / keep - 1) / (most - 1)
    rates = fitted.select(F.struct("source", "lang", "topic").alias(cell), (
        (1 - part + part * F.col("factor")) / (1 - part + part * most)).alias(probability)).checkpoint()
    drawn = F.pmod(F.xxhash64(F.lit("mix"), F.col(doc_id)), F.lit(1 << 30)) / float(1 << 30)
    return (
        marked.withColumn(own_cell, F.struct("source", "lang", F.col(own_topic).alias("topic")))
        .join(rates, F.col(own_cell).eqNullSafe(F.col(cell)))
        .where(drawn < F.col(probability))
        .drop(own_topic, own_cell, cell)
    )
