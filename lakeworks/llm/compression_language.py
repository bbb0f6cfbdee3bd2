"""Language identification by compression: a text has the language whose sample text shortens it most."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Long texts are compressed in parts, or else their own repeated words would hide those of the dictionary.
PART_BYTES = 32 * 1024
SETTINGS = {
    "window_log": 18, "hash_log": 16, "chain_log": 16, "search_log": 3, "min_match": 4, "strategy": zstandard.STRATEGY_LAZY,
    "write_content_size": False, "write_checksum": False, "write_dict_id": False,
}

GUESS = "lang string, score double, clear boolean"


def letters(text: Column) -> Column:
    """The words of a text in lower case, a space between them; digits and signs tell no language."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "))


def sample_languages(
    labelled: DataFrame, texts: int = 2000, chars_per_text: int = 4000, dictionary_bytes: int = 128 * 1024
) -> dict[str, bytes]:
    """Return sample text of each `lang` in `labelled` (text, lang), at most `dictionary_bytes` each.

    The sample is drawn from `texts` different texts of a language, the ones with the least hashes, and takes the
    first `chars_per_text` letters of each, so one long text can't fill it. Rows without language or letters teach
    nothing. Meant for real language codes: the samples pass through the driver and go to all tasks.
    """
    known = labelled.where("lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    by_hash = Window.partitionBy("lang").orderBy("hash")
    chosen = known.where(F.col("text").rlike(r"\p{L}")).select("lang", "hash").distinct()
    chosen = chosen.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= texts).drop("place")
    # At most `texts` hashes for each language: small enough to broadcast, so that no text is shuffled.
    part = F.substring(letters(F.col("text")), 1, chars_per_text)
    parts = known.join(F.broadcast(chosen), ["lang", "hash"], "left_semi").groupBy("lang", "hash").agg(F.min(part).alias("part"))
    before = F.sum(F.octet_length("part") + 1).over(by_hash) - F.octet_length("part") - 1
    kept = parts.withColumn("before", before).where(F.col("before") < dictionary_bytes)
    joined = kept.groupBy("lang").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("hash", "part"))), lambda p: p["part"]), " ").alias("sample"))
    return {row.lang: row.sample.encode()[:dictionary_bytes] for row in joined.collect()}


def language_of(text: Column, samples: dict[str, bytes], min_margin: float = 0.01) -> Column:
    """Return struct(lang, score, clear) for each text.

    `lang` is the language whose dictionary gives the fewest bytes; equal sizes go to the first name in
    alphabetical order. `score`, from 0 to 1, is the share of bytes that it saves against the next best, and `clear` is
    false where that is under `min_margin`, so that callers can reject the guess. With a single language the score is 1. A
    null text, one without letters, or an empty `samples` gives `und` with score 0.
    """

    @F.arrow_udf(GUESS)
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {lang: _compressor(sample) for lang, sample in sorted(samples.items())}
        for batch in batches:
            guesses = [_guess(t.as_buffer().to_pybytes(), compressors) for t in batch]
            langs, scores = [g[0] for g in guesses], [g[1] for g in guesses]
            clear = [lang != UNKNOWN and score >= min_margin for lang, score in guesses]
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(clear, pa.bool_())], ["lang", "score", "clear"]
            )

    return of_batches(letters(text))


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(**SETTINGS)
    dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _guess(text: bytes, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    if not text or not compressors:
        return UNKNOWN, 0.0
    parts = [text[i : i + PART_BYTES] for i in range(0, len(text), PART_BYTES)]
    sizes = {lang: sum(len(c.compress(part)) for part in parts) for lang, c in compressors.items()}
    best = min(sizes, key=sizes.__getitem__)
    others = [size for lang, size in sizes.items() if lang != best]
    return best, 1 - sizes[best] / min(others) if others else 1.0
