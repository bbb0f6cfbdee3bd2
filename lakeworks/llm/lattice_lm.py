"""Language-model scores: the probability of a text summed over all its splits into vocabulary pieces."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as spec

from lakeworks.llm.sentencepiece_codec import NORMAL, USER_DEFINED
from lakeworks.llm.staging import stage

SPACE = "▁"

#: A word with more than this share of all uses is common: every task holds it. There are fewer than one million
#: such words in any corpus. All others meet their counts in a join.
COMMON_SHARE = 1e-6


@dataclass(frozen=True)
class PieceModel:
    """Natural log probabilities of vocabulary pieces."""

    pieces: dict[str, float]
    octets: tuple[float, ...]

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, log_p in self.pieces.items():
            found.add_word(piece, (len(piece), log_p))
        found.make_automaton()
        return found

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "octets": self.octets}  # each process builds its own finder

    def log_probability(self, word: str) -> float:
        """The log of the summed probabilities of all ways to write `word` in pieces.

        A character without a piece of its own is written in the pieces of its UTF-8 bytes.
        """
        text = SPACE + word
        steps = [(i, 1, self._spelled(c)) for i, c in enumerate(text) if c not in self.pieces]
        if self.pieces:
            found = [(last, size, log_p) for last, (size, log_p) in self.finder.iter(text)]
            steps = sorted(found + steps) if steps else found
        reached = [0.0] + [-math.inf] * len(text)
        for last, size, log_p in steps:
            way, others = reached[last + 1 - size] + log_p, reached[last + 1]
            high, low = (way, others) if way > others else (others, way)
            reached[last + 1] = high + math.log1p(math.exp(low - high))
        return reached[-1]

    def _spelled(self, character: str) -> float:
        return sum(self.octets[b] for b in character.encode("utf-8", "surrogatepass"))


def _words(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def count_words(docs: DataFrame) -> DataFrame:
    """Return (lang, word, n, n_learned) over all `docs` (text, lang, learned): all uses, and those to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses: dict[str, tuple[Counter, Counter]] = {}
            for text, lang, learn in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                uses.setdefault(lang, (Counter(), Counter()))[learn].update(_words(text))
            for lang, (held_out, learned) in uses.items():
                words = list(held_out | learned)
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([lang] * len(words), pa.string()),
                        "word": pa.array(words, pa.binary()),
                        "n": pa.array([held_out[w] + learned[w] for w in words], pa.int64()),
                        "n_learned": pa.array([learned[w] for w in words], pa.int64()),
                    }
                )

    texts = docs.select(F.col("text").cast("binary").alias("text"), "lang", "learned")
    counted = texts.mapInArrow(count, "lang string, word binary, n long, n_learned long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"), F.sum("n_learned").alias("n_learned"))


@dataclass(frozen=True)
class Language:
    """What was learned of one language: texts, uses of words, words used once, and its pieces."""

    texts: int
    uses: int
    once: int
    pieces: PieceModel

    @property
    def room(self) -> float:
        """Log of all uses, with as many set aside for new words as there are words used once, plus one."""
        return math.log(self.uses + self.texts + self.once + 2)

    def log_end(self) -> float:
        return math.log(self.texts + 1) - self.room

    def log_word(self, word: str, uses: int) -> float:
        """Log probability of a word: as a whole, if it was learned, and in every split into pieces."""
        new = math.log(self.once + 1) + self.pieces.log_probability(word)
        return (float(np.logaddexp(math.log(uses), new)) if uses else new) - self.room


def fit_languages(words: DataFrame, texts: dict[str, int], model: bytes) -> dict[str, Language]:
    """Give the vocabulary of a serialised SentencePiece `model` log probabilities in each language.

    A unigram model brings its own. Other models have none, so their pieces are counted in all learned
    `words`, each word once, as the model splits them: the pieces are to describe new words, and
    those are like rare ones. The driver receives a row for each language and piece used in it.
    """
    proto = spec.ModelProto.FromString(model)
    own = proto.trainer_spec.model_type == spec.TrainerSpec.UNIGRAM

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        original = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                found = Counter(chain.from_iterable(original.encode([w.decode("utf-8", "replace") for w in rows["word"]])))
                yield pd.DataFrame({"lang": lang, "piece": list(found), "n": list(found.values())})

    learned = words.where("n_learned > 0")
    counts: dict[str, dict[int, int]] = {lang: {} for lang in texts}
    if not own:
        pieces = learned.select("lang", "word").mapInPandas(split, "lang string, piece int, n long")
        for lang, piece, n in pieces.groupBy("lang", "piece").agg(F.sum("n")).collect():
            counts[lang][piece] = n
    sums = learned.groupBy("lang").agg(F.sum("n_learned"), F.count_if(F.col("n_learned") == 1)).collect()
    totals = {lang: (uses, once) for lang, uses, once in sums}
    return {
        lang: Language(n_texts, *totals.get(lang, (0, 0)), _piece_model(proto, None if own else counts[lang]))
        for lang, n_texts in texts.items()
    }


def _piece_model(proto: spec.ModelProto, counts: dict[int, int] | None) -> PieceModel:
    """From the model's own scores, or from counts with one half added for each byte piece."""
    octets = [i for i, p in enumerate(proto.pieces) if p.type == p.BYTE]  # in order of their value
    if counts is None:
        scores = {i: p.score for i, p in enumerate(proto.pieces)}
    else:
        uses = {i: n for i, n in counts.items()} | {i: counts.get(i, 0) + 0.5 for i in octets}
        total = math.log(sum(uses.values()) or 1)
        scores = {i: math.log(n) - total for i, n in uses.items()}
    written = {proto.pieces[i].piece: s for i, s in scores.items() if proto.pieces[i].type in (NORMAL, USER_DEFINED)}
    lowest = min(scores.values(), default=-20.0)
    return PieceModel(written, tuple(scores[i] for i in octets) or (lowest,) * 256)


def weigh_words(words: DataFrame, languages: dict[str, Language]) -> DataFrame:
    """Add `log_p`, the natural log probability of each word in its language."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["lang"], batch["word"], batch["n_learned"].tolist(), strict=True)
            yield batch.assign(log_p=[languages[g].log_word(w.decode("utf-8", "replace"), n) for g, w, n in rows])

    return words.mapInPandas(weigh, "lang string, word binary, n long, n_learned long, n_known long, log_p double")


def _sums(common: dict[tuple[str, bytes], tuple[int, float]]) -> Column:
    """What the common words of each text add, and its other words with their counts."""

    @F.pandas_udf("n_words long, n_known long, log_counts double, log_p double, words array<binary>, uses array<long>")
    def of_batch(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lang in zip(texts, langs, strict=True):
            uses = Counter(_words(text))
            found = [(n, *common[lang, w]) for w, n in uses.items() if (lang, w) in common]
            rows.append(
                (
                    uses.total(),
                    sum(n for n, count, _ in found if count),
                    sum(n * math.log10(count + 1) for n, count, _ in found),
                    sum(n * log_p for n, _, log_p in found),
                    rare := [w for w in uses if (lang, w) not in common],
                    [uses[w] for w in rare],
                )
            )
        return pd.DataFrame(rows, columns=["n_words", "n_known", "log_counts", "log_p", "words", "uses"])

    return of_batch(F.col("text").cast("binary"), F.col("lang"))


def score_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Return (doc_id, learned, n_tokens, n_known, train_tokens, base_score, score) for each row of `docs`.

    `docs` has (doc_id, text, lang, learned); the model learns from the rows whose `learned` is true. `score`
    is the log10 probability of a text: of its language, its words in lower case, and its end. A
    word's probability is summed over all ways to write it: as a whole, if it was learned, and in
    every split into vocabulary pieces. `base_score` is that of whole words counted on the same rows in all
    languages, with one added to each count. Null texts are empty: only an end. A null language is one
    of its own. Without rows to learn from, all words are new.

    Each text's sums over common words are made where the text is read. Its other words are rare by
    definition, so the join that brings their counts has no heavy key.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("learned", F.lit(False)).alias("learned"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = stage(count_words(docs), "word-counts")
    known = counted.groupBy("word").agg(F.sum("n_learned").alias("n_known"))
    words = stage(counted.join(known, "word").select("lang", "word", "n", "n_learned", "n_known"), "word-counts")
    words = words.repartition(parts)  # few bytes, but much work for each word
    texts = dict(docs.groupBy("lang").agg(F.count_if("learned")).collect())  # one row for each language
    n_texts = sum(texts.values())
    all_uses = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_words, n_distinct = known.agg(F.coalesce(F.sum("n_known"), F.lit(0)), F.count_if(F.col("n_known") > 0)).first()
    train_tokens = n_words + n_texts
    room = math.log10(train_tokens + n_distinct + (n_texts > 0) + 1)

    languages = fit_languages(words, texts, model)
    weighed = stage(weigh_words(words, languages), "word-counts")
    common = weighed.where(F.col("n") > COMMON_SHARE * all_uses).select("lang", "word", "n_known", "log_p").collect()
    sums = _sums({(r.lang, bytes(r.word)): (r.n_known, r.log_p) for r in common})
    # What a text's language adds: its share of the learned texts, with one more of each, and the end of the text.
    per_text = {g: l.log_end() + math.log((l.texts + 1) / (n_texts + len(languages))) for g, l in languages.items()}
    ends = reduce(lambda rest, item: F.when(F.col("lang") == item[0], item[1]).otherwise(rest), per_text.items(), F.lit(0.0))
    read = stage(
        docs.select("doc_id", "lang", "learned", sums.alias("s")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "learned", ends.alias("log_end"), "s.*"
        ),
        "word-counts",
    )
    others = (
        read.select("row", "lang", F.inline(F.arrays_zip(F.col("words").alias("word"), "uses")))
        .join(weighed, ["lang", "word"])
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n_known") > 0, F.col("uses")).otherwise(0)).alias("more_known"),
            F.sum(F.col("uses") * F.log10(F.col("n_known") + 1.0)).alias("more_counts"),
            F.sum(F.col("uses") * F.col("log_p")).alias("more_p"),
        )
    )
    both = read.drop("words", "uses").join(others, "row", "left").fillna(0, ["more_known", "more_counts", "more_p"])
    n_tokens = F.col("n_words") + 1
    return both.select(
        "doc_id",
        "learned",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.col("more_known") + int(n_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("more_counts") + math.log10(n_texts + 1) - n_tokens * room).alias("base_score"),
        ((F.col("log_p") + F.col("more_p") + F.col("log_end")) / math.log(10)).alias("score"),
    )
