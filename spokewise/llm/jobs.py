"""The text-preparation operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.decontamination import benchmark_overlaps
from spokewise.llm.licences import BASE_PHRASES, licence_notices
from spokewise.llm.line_cleaning import clean_lines
from spokewise.llm.mixing import mix_sources
from spokewise.llm.near_duplicates import near_duplicate_groups
from spokewise.llm.numbering import numbered
from spokewise.llm.perplexity import score_perplexity
from spokewise.llm.secrets_scan import KINDS, find_secrets, listed
from spokewise.llm.sharding import with_shards
from spokewise.llm.token_counts import count_tokens
from spokewise.llm.token_files import read_token_files, write_token_files
from spokewise.session import checkpoint_root, scratch_path
from spokewise.sources.tables import read_table

#: The longest text, in tokens, that training takes in one piece.
TOKEN_LIMIT = 2048


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item, replaced words allowed."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the line-cleaning verdict of every document."""
    return clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, numbered within each shard; equal texts share a shard."""
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text).alias("digest")
    ).checkpoint()
    sharded = with_shards(rows, "size", "digest", "doc_id").drop("digest").checkpoint()
    return numbered(sharded, ["shard"], ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: where the common phrases stand, all labels, and how free the text is."""
    base = F.filter("phrases", lambda p: p["phrase"].isin(*BASE_PHRASES))
    label = F.create_map(*(F.lit(x) for pair in BASE_PHRASES.items() for x in pair))
    places = F.transform("base", lambda p: p["at_word"])
    return licence_notices(read_table(spark, data_dir, "documents")).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("base", lambda p: label[p["phrase"]]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; texts at least 85 percent alike are linked."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), min_percent=85)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, with the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per known format, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != KINDS.index("entropy"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good and not toxic, with its language's threshold."""
    return score_perplexity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and digest of every document's token ids, as read back from packed files in order of documents."""
    vocabulary, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), scratch_path(spark, "token-ids")
    index = write_token_files(read_table(spark, data_dir, "documents"), vocabulary, folder)
    return read_token_files(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
