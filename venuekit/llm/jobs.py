"""Complete jobs over a folder of landed tables, each ``job(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuekit.llm import (
    bpe, collocations, jaccard_join, lexical_search, licenses, mixing, quality_model, quality_rules, secret_scan, sharding,
    token_files, toxicity, vector_dedup,
)
from venuekit.llm.columns import fold_of
from venuekit.llm.labelled import labelled_sample
from venuekit.sources.scratch import fresh_folder
from venuekit.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=False)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = bpe.load_vocabulary(spark, tokenizer_file(WORD_VOCABULARY, tokenizer_dir))
    docs = documents(spark, data_dir).select("doc_id", bpe.round_trip(F.col("text"), vocabulary).alias("tokens"))
    return docs.select(
        "doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"), F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    return sharding.assign_shards(documents(spark, data_dir), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and list its documents as read back."""
    vocabulary = bpe.load_vocabulary(spark, tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, vocabulary)
    return token_files.read_documents(spark, path)


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit on labelled documents outside the held-out third."""
    usable = fold_of(F.col("doc_id"), 3) != 1
    return toxicity.fit(labelled_sample(docs, labels, "toxic", usable, toxicity.TRAINING_DOCUMENTS, alike=3))


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Probability that each document is toxic, and whether it reaches the threshold."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels", spread=False))
    return docs.withColumn("score", toxicity.score(F.col("text"), model)).select(
        "doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def line_quality_model(docs: DataFrame, labels: DataFrame) -> quality_model.QualityModel:
    """Fit on labelled documents outside the held-out fifth."""
    usable = fold_of(F.col("doc_id"), 5) != 0
    return quality_model.fit(labelled_sample(docs, labels, "quality", usable, quality_model.TRAINING_DOCUMENTS))


def line_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of each document by its lines, and whether it reaches the threshold."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = line_quality_model(docs, read_table(spark, data_dir, "labels", spread=False))
    return docs.withColumn("score", quality_model.score(F.col("text"), model)).select(
        "doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names, with the places of the plain phrases."""
    return licenses.scan_licenses(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def vector_near_duplicates(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Links and component of every embedding, by cosine."""
    return vector_dedup.link_vectors(read_table(spark, data_dir, "embeddings", spread=False), threshold)


def near_duplicate_texts(spark: SparkSession, data_dir: str, threshold: float = 0.9, size: int = 3) -> DataFrame:
    """Component of every document under Jaccard similarity of word shingles."""
    return jaccard_join.jaccard_components(documents(spark, data_dir), threshold, size)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled to flattened shares of sources, languages and topics."""
    return mixing.mix(documents(spark, data_dir)).select("doc_id", "source", "lang", "keep_probability")


def ranked_search(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The best documents for the text of every benchmark item."""
    return lexical_search.search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark", spread=False), k)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading phrases of each language."""
    return collocations.collocations(documents(spark, data_dir))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = secret_scan.fit(secret_scan.labelled_findings(docs))

    def places(kinds: str) -> Column:
        return F.expr(f"array_join(transform(filter(found, f -> {kinds}), f -> concat_ws(':', f.kind, f.start, f.end)), ',')")

    counts = [F.expr(f"cast(size(filter(found, f -> f.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in secret_scan.RULES]
    return docs.select("doc_id", secret_scan.scan(F.col("text"), model).alias("found")).select(
        "doc_id", *counts, F.sha2(places(f"f.kind != '{secret_scan.LEARNT}'"), 256).alias("base_sha256"),
        places("true").alias("spans"))
