"""Room state over time: latest state, versions, changes between extractions
and keyed merges.

Everything here is a grouped aggregation or a window over a single room key.
"Latest row per key" is a ``max`` over a struct whose leading fields are the
ordering, so it is computed with partial aggregation: a key with very many
rows is reduced map-side before the shuffle instead of landing in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuekit.sources.keyed_tables import merge_into


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the remaining
    columns in their order (so exact repeats collapse and ties are broken the
    same way whatever the input order)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)]).select(
        *df.columns
    )


def upsert_latest(
    spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``root`` so each key keeps its
    latest row by ``order``. Merging the same rows again, or in another order,
    gives the same table. Only buckets of the first key column's values in
    ``updates`` are written."""
    return merge_into(spark, root, updates, keys[:1], lambda rows: latest_per_key(rows, keys, order))


def state_changes(
    states: DataFrame, keys: Sequence[str], at: str, state: str = "state"
) -> DataFrame:
    """Versions from a log of (keys, at, state) with one row per (keys, at).

    A version starts where the state differs from the previous extraction's
    state; ``valid_to`` is the next version's start. The window is keyed by
    the room, so each task holds the extraction history of its rooms only."""
    w = Window.partitionBy(*keys).orderBy(at)
    marked = states.withColumn("_prev", F.lag(state).over(w)).where(
        F.col("_prev").isNull() | ~F.col(state).eqNullSafe(F.col("_prev"))
    )
    v = Window.partitionBy(*keys).orderBy(at)
    return marked.select(
        *keys,
        F.row_number().over(v).cast("int").alias("version"),
        F.col(at).alias("valid_from"),
        F.lead(at).over(v).alias("valid_to"),
        state,
    )
