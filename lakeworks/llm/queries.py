"""The operators of this package as jobs over a folder of tables, with their settings for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import (
    compression_language,
    fill_in_middle,
    kd_shards,
    lattice_lm,
    phrase_mining,
    secret_scan,
    sentencepiece_codec,
    simhash,
    site_lines,
    surrogates,
    weak_rules,
    winnowing,
)
from lakeworks.llm.staging import stage

BASE_SECRETS = ["assign", "access", "hex"]


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from `folder`, or else from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def replace_personal_data(spark: SparkSession, base: str, key: str = "documents") -> DataFrame:
    """All documents, with surrogates for personal data in their texts. Set a secret `key` of your own."""
    return surrogates.replace_personal_data(documents(spark, base).select("doc_id", "text", "lang", "source"), key)


def drop_page_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of all web pages; a line that over a tenth of a host's pages share stays in one of them."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select(
        "page_id", F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)).alias("host"), site_lines.html_lines(F.col("html")).alias("text")
    )
    pages = stage(pages.withColumn("host", F.nullif("host", F.lit(""))), "page-text")  # read twice, extracted once
    return site_lines.drop_site_boilerplate(pages, "host", "page_id")


def encode_documents(spark: SparkSession, base: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Token ids of all documents, and whether SentencePiece agrees and decoding restores the text."""
    found = sentencepiece_codec.encode_texts(documents(spark, base).select("doc_id", "text"), read_tokenizer(model))
    return found.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "same_ids", "round_trip")


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of all documents."""
    groups = simhash.near_duplicate_groups(documents(spark, base), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_documents(spark: SparkSession, base: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Log10 probability of all documents; one in seven, by a hash of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = documents(spark, base).select("doc_id", "text", "lang", (~F.coalesce(held_out, F.lit(False))).alias("learned"))
    scores = lattice_lm.score_texts(docs, read_tokenizer(model))
    return scores.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def find_benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of all documents that repeat ten words in a row of a benchmark item, and those items."""
    found = winnowing.contaminated_words(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_documents(spark: SparkSession, base: str, shards: int = 16) -> DataFrame:
    """All documents in shards of near-equal bytes, split by language and length; copies lie side by side."""
    text = F.coalesce("text", F.lit(""))
    items = documents(spark, base).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        kd_shards.category(F.col("lang")).alias("by_lang"),
        kd_shards.magnitude(F.length(text)).alias("by_length"),
    )
    placed = kd_shards.kd_shards(items, ["by_lang", "by_length"], "size", ["text_crc32", "doc_id"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures, quality probability and verdict for all documents."""
    docs = documents(spark, base).select("doc_id", "text")
    judged = weak_rules.judge(docs, weak_rules.fit_rules(docs))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("document.doc_id", *[f"m.{m}" for m in measures], "base_failed", "kept", "quality")


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all documents: counts, places, and a digest of the places of assigned, access and hex keys."""
    found = documents(spark, base).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("found", lambda s: s["kind"].isin(BASE_SECRETS))
    return found.select("doc_id", *map(count, BASE_SECRETS), F.sha2(places(base_spans), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))


def mine_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases of each language that hold together most, from exact counts over all documents."""
    return phrase_mining.collocations(phrase_mining.frequent_phrases(documents(spark, base)))


def rearrange_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents as fill-in-the-middle samples: their form, lengths, and digests of the sample and the restored text."""
    made = documents(spark, base).select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    back = fill_in_middle.restored(F.col("made.output"), F.col("made.form"))
    return made.select(
        "doc_id",
        "made.n",
        "made.form",
        "made.prefix_chars",
        "made.middle_chars",
        F.sha2("made.output", 256).alias("output_sha256"),
        F.sha2(back, 256).alias("restored_sha256"),
    )


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of all documents; one in three, by a hash of the id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = documents(spark, base)
    samples = compression_language.sample_languages(docs.where(~held_out))
    guessed = docs.select("doc_id", held_out.alias("held_out"), compression_language.language_of(F.col("text"), samples).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.clear")
