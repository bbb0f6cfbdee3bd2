"""SimHash near-duplicates: fingerprints, a byte-position index with count filtering, groups."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.components import connected_components
from lakeworks.llm.staging import stage

SEED = 42
#: Row v holds the eight bits of the byte v, lowest first.
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text as a signed number.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is set if it is set in
    over half of the shingles' hashes, repeats included. A text with fewer words than a shingle is
    one shingle; a text without words, or null, has fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    spans = zip(starts.tolist(), (starts[size:] - 1).tolist(), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.stack([np.bincount(octets[:, i], minlength=256) for i in range(8)]) @ BITS_OF_BYTE
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The SimHash of each text, computed in Arrow batches."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text.cast("binary"))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Return every pair (a, b) of the distinct numbers in `fingerprint` that differ in 1 to `max_bits` bits.

    Such a pair differs in at most `max_bits` of its eight bytes, so it shares 8 - `max_bits`
    positional bytes or more. An index by single bytes would list a 256th of all fingerprints under each
    entry; this one has an entry for each choice of 8 - `max_bits` positions, so only pairs that
    can reach the guaranteed count ever meet. The shared bytes are then tallied and the bits compared.
    """
    needed = 8 - max_bits
    masks = [sum(0xFF << 8 * i for i in chosen) for chosen in combinations(range(8), needed)]
    entries = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))) for k, m in enumerate(masks)])
    index = prints.select("fingerprint", F.explode(entries).alias("entry"))
    left = index.withColumnRenamed("fingerprint", "a")
    right = index.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = reduce(
        lambda x, y: x + y,
        [F.when(differing.bitwiseAND(F.lit(_signed(0xFF << 8 * i))) == 0, 1).otherwise(0) for i in range(8)],
    )
    close = (F.col("a") < F.col("b")) & (shared >= needed) & (F.bit_count(differing) <= max_bits)
    # The index has many entries for each fingerprint, which Spark's size estimate misses: without the hint it may be broadcast.
    return left.join(right.hint("merge"), "entry").where(close).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, group, text_hash) for each row of `docs` (doc_id, text).

    Documents are linked if their fingerprints differ in at most `max_bits` bits; component_id is the
    smallest doc_id that links reach, the document itself included. Copies share a fingerprint, so
    only distinct fingerprints are compared. Null and empty texts have fingerprint zero and are
    linked like any others; repeated rows stay repeated; other columns are ignored. `group` is a number that
    only the group's documents have, also where none of them has an id, and `text_hash` tells apart texts
    with the same id.
    """
    prints = fingerprints(F.col("text"), shingle_words).alias("fingerprint")
    marked = stage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), prints), "simhash")
    first = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connected_components(close_pairs(first.select("fingerprint"), max_bits))
    rooted = stage(
        first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
        ),
        "simhash",
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id", F.col("root").alias("group"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "group", "text_hash")


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number
