"""Phrase mining, fill-in-the-middle samples and language identification against plain Python versions.

All texts here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeworks.llm.compression_language import language_of, sample_languages
from lakeworks.llm.fill_in_middle import fill_in_middle, restored
from lakeworks.llm.phrase_mining import collocations, frequent_phrases

ODD_TEXTS = [None, "", " ", "\t\n", ".", "one", "É é", "a\tb. c\x0bd", "nul \x00 and   nbsp x", "Aa aA AA aa" * 3]


def plain_counts(rows, max_words):
    """Return {lang: {words: count}} and {lang: number of words}."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def plain_collocations(rows, max_words, min_count, top):
    counts, totals = plain_counts(rows, max_words)
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in candidates.items():
            inside = any(
                len(longer) > len(phrase)
                and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
                and 100 * b >= 50 * a
                for longer, b in candidates.items()
            )
            if inside:
                continue
            halves = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(halves))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def repetitive_texts(seed):
    rng = random.Random(seed)
    words = ["the", "old", "Sea", "salt", "wind", "über", "x1", "nor"]
    stock = [" ".join(rng.choices(words, k=3)) for _ in range(6)]
    texts = [" ".join(rng.choice(stock + words) for _ in range(rng.randrange(40))).replace("nor x1", "nor, x1") for _ in range(150)]
    langs = [rng.choice(["en", "en", "de", None]) for _ in texts]
    return list(zip(langs, texts, strict=True)) + [("en", "salt salt salt salt")] * 20 + [("fr", t) for t in ODD_TEXTS]


@pytest.mark.parametrize(("max_words", "filter_bits", "sample_share"), [(3, 26, 0.2), (3, 6, 0.2), (2, 10, 0.0), (4, 12, 0.05)])
def test_collocations_equal_plain_counting(spark, max_words, filter_bits, sample_share):
    rows = repetitive_texts(max_words)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(3)
    frequent = frequent_phrases(docs, max_words, 4, sample_share, filter_bits)
    counts, totals = plain_counts(rows, max_words)
    expected = {(lang, " ".join(p), n) for lang, found in counts.items() for p, n in found.items() if n >= 4}
    found = [tuple(r) for r in frequent.collect()]
    assert sorted(found) == sorted(expected | {(lang, "", totals[lang]) for lang in counts})
    best = [tuple(r) for r in collocations(frequent, max_words, top=25).collect()]
    assert sorted(best) == sorted(plain_collocations(rows, max_words, 4, 25))


def test_no_documents_have_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations(frequent_phrases(empty)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 70_000_000_001, 70_000_000_003, 80_000_000_007
    rows = [("en", "", 10**14), ("en", "big", left), ("en", "corpus", right), ("en", "big corpus", a)]
    found = collocations(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert [tuple(r) for r in found] == [("en", 1, "big corpus", a, left, right, 10**14, 10**6 * a * a // (left * right))]


def plain_sample(text, name, seed=42):
    """The text's units, form and sample, and the two lengths."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", text, None, None
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_samples_equal_plain_rearranging_and_restore_the_text(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aé  \n\t <>PSM𝄞", k=rng.randrange(60))) for _ in range(600)]
    texts += [*ODD_TEXTS, "a <M> b", "<", "ends <P", "word " * 50_000] * 4
    rows = [(None if i % 97 == 0 else i % 500, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "name int, text string").repartition(3)
    made = docs.withColumn("made", fill_in_middle(F.col("text"), F.col("name")))
    found = made.select("name", "text", "made.*", restored(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        assert tuple(row)[2:7] == plain_sample(row.text, row.name)
        assert row.back == (row.text or "")
    assert made.limit(0).select("made.*").collect() == []


SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "ost", "ich"], "cc": ["ño", "qué", "ría", "ll"]}


def invented_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(2, 5))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(8)
    learned = [(lang, invented_text(rng, lang, 120)) for lang in SYLLABLES for _ in range(60)] + [(None, "ka lo"), ("dd", None), ("dd", "12 !")]
    samples = sample_languages(spark.createDataFrame(learned * 2, "lang string, text string"), dictionary_bytes=20_000)
    assert samples.keys() == SYLLABLES.keys()
    assert all(len(s) <= 20_000 for s in samples.values())
    asked = [(lang, invented_text(rng, lang, rng.choice([8, 40, 9000])).upper()) for lang in SYLLABLES for _ in range(40)]
    found = spark.createDataFrame(asked, "truth string, text string").select("truth", language_of(F.col("text"), samples).alias("g")).collect()
    assert sum(r.g.lang == r.truth for r in found) >= 0.97 * len(found)
    assert all(0 <= r.g.score <= 1 for r in found)


def test_texts_without_letters_or_clear_language(spark):
    samples = {"aa": b"kalo mitu kalo tumi " * 9, "bb": b"kalo mitu kalo tumi " * 9}
    texts = [None, "", "12 + 3", "kalo mitu", "z"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    guesses = [tuple(r.g) for r in docs.select(language_of(F.col("text"), samples).alias("g")).collect()]
    assert guesses == [("und", 0.0, False)] * 3 + [("aa", 0.0, False)] * 2  # equal sizes: the first name, not clear
    assert {r.g.lang for r in docs.select(language_of(F.col("text"), {}).alias("g")).collect()} == {"und"}
    assert [r.g.score for r in docs.select(language_of(F.col("text"), {"aa": b"k"}).alias("g")).collect()] == [0, 0, 0, 1, 1]
    assert sample_languages(docs.limit(0).selectExpr("text", "text as lang")) == {}
