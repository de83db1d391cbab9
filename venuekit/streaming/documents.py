"""Incremental parse-and-embed of source documents.

Documents stream in fetch order. Each micro-batch keeps, per distinct
content, its earliest document (ties: smallest id), drops contents already
ingested by earlier batches (their hashes live in the text table), and
appends the new texts and vectors to their tables in a folder per batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuekit.operators import documents
from venuekit.streaming.batches import read_batches, write_batch


def incremental_ingest(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    max_files: int = 1000,
) -> None:
    text_root, vector_root = f"{output}/text", f"{output}/vectors"

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        docs = batch.where(F.col("content").isNotNull()).withColumn("content_hash", F.sha2("content", 256))
        first = docs.groupBy("content_hash").agg(
            F.min(F.struct("fetched_at", "doc_id", "content", "content_type")).alias("_d")
        ).select("content_hash", "_d.*")
        ingested = read_batches(spark, text_root)
        if ingested is not None:
            seen = ingested.where(F.col("batch_id") < batch_id).select("content_hash")
            first = first.join(seen, "content_hash", "left_anti")
        texts = first.select("doc_id", "content_hash",
                             documents.parse(F.col("content"), F.col("content_type")).alias("text"))
        written = spark.read.parquet(write_batch(spark, texts, text_root, batch_id))
        write_batch(spark, documents.embed(written), vector_root, batch_id)

    query = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)
        .writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Texts and vectors ingested so far, joined on the document id."""
    texts = read_batches(spark, f"{output}/text")
    vectors = read_batches(spark, f"{output}/vectors")
    if texts is None:
        return spark.createDataFrame([], "doc_id long, text string, embedding array<float>")
    if vectors is None:
        return texts.select("doc_id", "text", F.lit(None).cast("array<float>").alias("embedding"))
    return texts.select("doc_id", "text").join(vectors.select("doc_id", "embedding"), "doc_id", "left")
