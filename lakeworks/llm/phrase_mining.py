"""Frequent phrases by Toivonen's method, and the collocations among them.

A sample proposes frequent words and phrases. The full pass then counts every phrase whose parts are all
proposed: the proposed phrases themselves and those on their border. Where a phrase outside the proposal turns out to
be frequent, another pass counts the longer phrases that this makes possible, until none is left. These passes count
64-bit hashes, which can't miss a phrase; a last one counts the texts of the frequent phrases, so that all numbers are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeworks.llm.staging import stage

BREAK = b"."
#: Lower-cases A-Z, turns what ends a piece of text into a break, and a tab into a space.
FOLD = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b",;:!?\n\v\f\r" + b"\t",
    b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9 + b" ",
)
BYTES_AT_ONCE = 4 << 20
#: Makes the hash of a phrase depend on the order of its words (the golden ratio in 64 bits, odd).
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LONGEST = np.uint64(1)


class PhraseSet:
    """A set of phrases as one bit for each hash, of fixed size however many there are.

    Now and then it takes a phrase for a member that is none, which is then counted without need. With more phrases
    than bits, everything is counted.
    """

    def __init__(self, bits: int, words: np.ndarray | None = None):
        self.bits = bits
        self.words = np.zeros(1 << (bits - 6), np.uint64) if words is None else words

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - self.bits)
        return (self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) != 0

    def with_hashes(self, hashes: DataFrame) -> PhraseSet:
        """This set and the `hash` column; only the set's own bits reach the driver."""
        place = F.shiftrightunsigned("hash", 64 - self.bits)
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        found = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        words = self.words.copy()
        words[found["word"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
        return PhraseSet(self.bits, words)


class Piece:
    """The words of a part of the texts in one language, as numbers and as hashes."""

    def __init__(self, folded: bytes, lang: str):
        words = pc.split_pattern(pa.array([folded], pa.large_binary()), pattern=b" ").values
        coded = words.filter(pc.not_equal(words, b"")).dictionary_encode()
        seed = xxhash.xxh32_intdigest(lang)
        self.texts, self.codes = coded.dictionary, coded.indices.to_numpy()
        hashes = (xxhash.xxh64_intdigest(text, seed) for text in self.texts.to_pylist())
        self.hashes = np.fromiter(hashes, np.uint64, len(self.texts))[self.codes]
        self.is_word = self.codes != self.texts.index(BREAK).as_py()

    @classmethod
    def read(cls, texts: list[bytes], lang: str) -> Iterator[Piece]:
        """Cut the texts where a phrase can't go on, after about BYTES_AT_ONCE."""
        folded = BREAK.join(texts).translate(FOLD)
        start = 0
        while start < len(folded):
            end = folded.find(BREAK, start + BYTES_AT_ONCE)
            end = len(folded) if end < 0 else end
            yield cls(folded[start:end].replace(BREAK, b" . "), lang)
            start = end


def _candidates(piece: Piece, max_words: int, proposed: PhraseSet | None, counted: PhraseSet | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes, and their counts, of phrases whose parts are all `proposed` but weren't all `counted` before.

    A phrase's parts are the two that are a word shorter, and so on down to words. Without `proposed` all phrases
    count. The lowest bit of a hash is set for phrases of `max_words` words only.
    """
    fits, hashes = piece.is_word, piece.hashes
    done = fits if counted else np.zeros(len(fits), bool)
    chosen = []
    for size in range(1, max_words + 1):
        if size > 1:
            fits = fits & proposed.has(hashes) if proposed else fits
            done = done & counted.has(hashes) if counted else done
            fits, done = fits[:-1] & fits[1:], done[:-1] & done[1:]
            hashes = hashes[:-1] * MULTIPLIER + piece.hashes[size - 1 :]
        new = hashes[fits & ~done]
        chosen.append(new | LONGEST if size == max_words else new & ~LONGEST)
    return np.unique(np.concatenate(chosen), return_counts=True)


def _members(piece: Piece, max_words: int, frequent: PhraseSet) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The texts and counts of the phrases in `frequent`; the empty phrase stands for all words."""
    yield pa.array([b""]), pa.array([piece.is_word.sum()])
    inside, hashes = piece.is_word, piece.hashes
    for size in range(1, max_words + 1):
        if size > 1:
            inside = inside[:-1] & piece.is_word[size - 1 :]
            hashes = hashes[:-1] * MULTIPLIER + piece.hashes[size - 1 :]
        at = np.flatnonzero(inside & frequent.has(hashes))
        places = [str(i) for i in range(size)]
        same = pa.table([piece.codes[at + i] for i in range(size)], places).group_by(places, use_threads=False)
        counts = same.aggregate([([], "count_all")]).combine_chunks()
        words = [piece.texts.take(counts[place].combine_chunks()) for place in places]
        yield pc.binary_join_element_wise(*words, pa.scalar(b" ", piece.texts.type)), counts["count_all"].combine_chunks()


def _map_pieces(texts: DataFrame, schema: str, count: Callable[[Piece, str], Iterator[list[pa.Array]]]) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = pc.filter(batch["text"], pc.equal(batch["lang"], lang)).cast(pa.binary()).to_pylist()
                for piece in Piece.read(own, lang):
                    for columns in count(piece, lang):
                        yield pa.RecordBatch.from_arrays(columns, names)

    return texts.select("lang", "text").mapInArrow(count_batches, schema)


def count_candidates(texts: DataFrame, max_words: int, proposed: PhraseSet | None = None, counted: PhraseSet | None = None) -> DataFrame:
    """Return (hash, n) of the phrases in `texts` (lang, text) that `_candidates` selects."""

    def count(piece: Piece, lang: str) -> Iterator[list[pa.Array]]:
        hashes, counts = _candidates(piece, max_words, proposed, counted)
        yield [pa.array(hashes.view(np.int64)), pa.array(counts)]

    return _map_pieces(texts, "hash long, n long", count).groupBy("hash").agg(F.sum("n").alias("n"))


def count_members(texts: DataFrame, max_words: int, frequent: PhraseSet) -> DataFrame:
    """Return (lang, phrase, n) of the phrases in `texts` (lang, text) that are in `frequent`, and of the empty phrase."""

    def count(piece: Piece, lang: str) -> Iterator[list[pa.Array]]:
        for phrases, counts in _members(piece, max_words, frequent):
            yield [pa.repeat(lang, len(phrases)), phrases.cast(pa.string()), counts]

    return _map_pieces(texts, "lang string, phrase string, n long", count).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, sample_share: float = 0.2, filter_bits: int = 26) -> DataFrame:
    """Return (lang, phrase, n) for all phrases of up to `max_words` words that occur `min_count` times or more in a `lang`.

    `docs` needs text and lang; a null text is empty and a null language is `und`. Texts are lower-cased (A-Z) and
    cut at punctuation and line ends; words lie between spaces and tabs. Phrases don't cross a cut, and overlapping
    occurrences all count. The empty phrase, always present, has the number of all words.

    The sample, `sample_share` of the rows, proposes phrases at three quarters of the count to be expected there. It and the
    size of the filter decide how much is counted, never the result. There are at most `max_words` passes before the last.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("*").alias("row"))
    sample = texts.where(F.pmod("row", F.lit(1000)) < int(1000 * sample_share))
    likely = count_candidates(sample, max_words - 1).where(F.col("n") >= 0.75 * sample_share * min_count)
    proposed, counted = PhraseSet(filter_bits).with_hashes(likely), None
    frequent = PhraseSet(filter_bits)
    while True:
        found = stage(count_candidates(texts, max_words, proposed, counted).where(F.col("n") >= min_count), "phrases")
        frequent = frequent.with_hashes(found)
        grown = proposed.with_hashes(found.where(F.col("hash").bitwiseAND(F.lit(1)) == 0))
        if np.array_equal(grown.words, proposed.words):
            break
        proposed, counted = grown, proposed
    return stage(count_members(texts, max_words, frequent).where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrases")


def _size(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def _inner(words: Column, size: int, length: int) -> list[Column]:
    return [F.array_join(F.slice(words, start, length), " ") for start in range(1, size - length + 2)]


def collocations(frequent: DataFrame, max_words: int = 3, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """Return the `top` phrases of each language that hold together most: (lang, rank, phrase, a, l, r, n, score).

    `frequent` comes from `frequent_phrases`. A phrase that occurs `a` times is cut in two parts that occur `l` and `r`
    times; its score is the millionths of a * a / (l * r), rounded down, at the cut where that is least (then the first).
    A phrase goes if a longer frequent one contains it and has `absorbed_percent` of its count or more. Ranks follow the
    score, then the count, then the phrase in byte order. Numbers are exact up to 15 digits.
    """
    words = F.split("phrase", " ")
    phrases = frequent.where("phrase != ''").select("lang", "phrase", F.col("n").alias("a"))
    by_size = {size: phrases.where(_size("phrase") == size) for size in range(2, max_words + 1)}

    cuts, longer = None, None
    for size, sized in by_size.items():
        halves = [
            F.struct(F.lit(k).alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("first"), F.array_join(F.slice(words, k + 1, size), " ").alias("rest"))
            for k in range(1, size)
        ]
        part = sized.select("lang", "phrase", "a", F.inline(F.array(*halves)))
        cuts = part if cuts is None else cuts.unionByName(part)
        inner = [part for length in range(2, size) for part in _inner(words, size, length)]
        if inner:
            part = sized.select("lang", F.explode(F.array(*inner)).alias("phrase"), F.col("a").alias("longer"))
            longer = part if longer is None else longer.unionByName(part)

    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    exact = {c: f"cast({c} as decimal(15,0))" for c in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000BD) div ({exact['l']} * {exact['r']})")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    if longer is not None:
        scored = scored.join(longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
        scored = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = frequent.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
