"""From raw documents to token ids: quality, boilerplate lines, near-duplicates, benchmark leaks, encoding.

Each stage takes (spark, docs, folder of tables) and returns what the next one works on: the columns
doc_id, text, lang, source and n_chars, and at the end the token ids as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import sentencepiece_codec, simhash, site_lines, weak_rules, winnowing
from lakeworks.llm.queries import documents, read_tokenizer
from lakeworks.llm.staging import stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return weak_rules.judge(docs, weak_rules.fit_rules(docs)).where("kept").select("document.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that over a tenth of a source's documents carry from all but one of them; every document stays."""
    cut = site_lines.drop_site_boilerplate(docs, "source", "doc_id")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of repeated rows.

    A document without an id stays only where its group has no other.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    same = groups.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "rows")).alias("first")
    first = stage(same.groupBy("group").agg(least).select("first.doc_id", "first.text_hash", "first.rows"), "near-duplicates")
    single, repeated = (first.where(rows) for rows in ("rows = 1", "rows > 1"))
    once = docs.join(single, _same_document(docs, single), "left_semi")
    several = docs.join(repeated, _same_document(docs, repeated), "left_semi")
    return once.unionByName(several.dropDuplicates(["doc_id", "text"]))  # only repeated rows are compared by their texts


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row, or a whole shorter item, of the benchmark."""
    found = winnowing.contaminated_words(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = stage(found.where("n_hit > 0").select("doc_id", "text_hash").distinct(), "benchmark-leaks")
    return docs.join(leaks, _same_document(docs, leaks), "left_anti")


def _same_document(docs: DataFrame, marked: DataFrame) -> Column:
    """True where a row of `marked` (doc_id, text_hash) means the document; ids may be null or repeated."""
    return docs["doc_id"].eqNullSafe(marked["doc_id"]) & (F.xxhash64(docs["text"]) == marked["text_hash"])


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, whether SentencePiece gives the same, and whether decoding restores the text."""
    return sentencepiece_codec.encode_texts(docs, read_tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_boilerplate_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`, each written as Parquet before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-').lower()}")
    return docs
