"""Benchmark passages in documents, found through winnowed word fingerprints."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.staging import stage

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words of a window, of a hashed gram in it, and so grams that start in a window.
WINDOW = 10
GRAM = 5
GRAMS = WINDOW - GRAM + 1


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with only A-Z in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _grams(size: int) -> Column:
    """At each word of the column `words`, the hash of the `size` words from there, or of those that are left."""
    return F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, size)]))


def _fingerprints(length: int) -> Column:
    """At each word, the fingerprint of the span of `length` words that starts there.

    For whole windows it is the least of the span's gram hashes (column `grams`), so neighbouring windows
    mostly share it and a text has few distinct ones. Shorter spans are hashed whole.
    """
    if length < WINDOW:
        return _grams(length)
    return F.transform("grams", lambda g, i: F.least(g, *[F.get("grams", i + k) for k in range(1, GRAMS)]))


def _with_words(rows: DataFrame, *keep: str) -> DataFrame:
    split = rows.select(*keep, words(F.col("text")).alias("words"))
    return split.select(*keep, "words", _grams(GRAM).alias("grams"))


def _span(start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Return (item_id, length, fingerprint, span) for every window of `WINDOW` words of each item.

    An item of fewer words is one window; an item without words has none.
    """
    split = _with_words(benchmark, "item_id").where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    by_length = F.array(*[_fingerprints(n) for n in range(1, WINDOW + 1)])
    marked = split.withColumns({"length": length, "marks": F.element_at(by_length, length)})
    starts = marked.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("start"))
    return starts.select(
        "item_id", "length", F.get("marks", F.col("start")).alias("fingerprint"), _span(F.col("start"), F.col("length")).alias("span")
    )


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row (doc_id, text_hash, n_words, n_hit, items) for each row of `docs` (doc_id, text).

    A word is hit if it lies in a span that equals a window of a `benchmark` item (item_id, text); `items`
    lists the ids of the items with such windows, as sorted text. Both sides keep the same least gram
    hash for each window of ten words, so every shared window also shares a fingerprint. A
    fingerprint hit is extended to its whole span and compared word by word. Only documents with
    hits are read again. Null texts have no words; repeated rows and documents without an id each
    keep their row; items without an id still hit words. `text_hash` tells apart texts with the same id.
    """
    windows = stage(benchmark_windows(benchmark), "winnowing")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most WINDOW numbers
    ids = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    marks = F.array_distinct(F.flatten(F.array(*[_fingerprints(n) for n in lengths]))) if lengths else F.array().cast("array<bigint>")
    wanted = windows.select(F.col("fingerprint").alias("wanted")).distinct()
    scanned = stage(
        _with_words(texts, *ids)
        .select(*ids, F.size("words").cast("long").alias("n_words"), F.posexplode_outer(marks).alias("mark", "fingerprint"))
        .join(wanted, F.col("fingerprint") == F.col("wanted"), "left")
        .where("coalesce(mark, 0) = 0 or wanted is not null"),
        "winnowing",
    )
    hits = stage(
        scanned.where("wanted is not null").groupBy(*ids).agg(F.collect_set("wanted").alias("wanted")), "winnowing"
    )
    again = _with_words(_join_ids(texts, hits, "inner"), *ids, "wanted")

    def spans(length: int) -> Column:
        marked = F.transform(_fingerprints(length), lambda mark, i: F.struct(i.alias("start"), mark.alias("mark")))
        whole = F.size("words") - length
        near = F.filter(marked, lambda m: (m["start"] <= whole) & F.array_contains("wanted", m["mark"]))
        return F.transform(
            near, lambda m: F.struct(m["start"].alias("start"), F.lit(length).alias("length"), _span(m["start"], length).alias("span"))
        )

    extended = again.select(*ids, F.explode(F.concat(*map(spans, lengths))).alias("s")).select(*ids, "s.*") if lengths else None
    if extended is None:
        found = hits.select(*ids, F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items"))
    else:
        equal = stage(extended.join(windows.select("span").distinct(), "span"), "winnowing")
        covered = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1)))
        n_hit = equal.groupBy(*ids).agg(F.size(F.array_distinct(covered)).alias("n_hit"))
        named = equal.select(*ids, "span").distinct().join(windows.select("span", "item_id").distinct(), "span")
        items = named.groupBy(*ids).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
        found = _join_ids(n_hit, items, "inner")
    every = scanned.where("coalesce(mark, 0) = 0").select(*ids, "n_words")
    return _join_ids(every, found, "left").select(
        *ids,
        "n_words",
        F.coalesce(F.col("n_hit").cast("long"), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _join_ids(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on doc_id, null included, and text_hash."""
    right = right.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return left.join(right, same, how).drop("_doc_id", "_text_hash")
