"""Small column helpers shared by the operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fresh_name(stem: str) -> str:
    """A working column name that no input column can have."""
    return f"__{stem}_{uuid.uuid4().hex[:8]}"


def crc32_of(text: Column) -> Column:
    """Unsigned crc32 of the UTF-8 bytes as a long; null text counts as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def packed(docs: DataFrame, value: Column) -> DataFrame:
    """(row, value): a document's own columns in one, so that working columns
    can't clash with them."""
    return docs.select(F.struct("*").alias("row"), value.alias("value"))


def unpacked(rows: DataFrame, *results: str) -> DataFrame:
    """The documents' own columns again, followed by ``results``, which replace
    columns of those names."""
    own = [name for name in rows.schema["row"].dataType.names if name.lower() not in results]
    return rows.select(*(F.col("row")[name].alias(name) for name in own), *results)
