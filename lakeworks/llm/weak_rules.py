"""Quality by weak supervision: rules vote or abstain, EM weighs them, the posterior decides."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = b" \t\n\x0b\x0c\r"
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
UNUSUAL_IN_PROSE = SYMBOLS + b"!+/=@[]\\^_`{}~"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Common function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    """
    the of and to a in is that it for was with as are by be on not or from at this an
    de la le et les des en un une du que est pour dans qui sur au avec par pas il
    der die und das den von zu mit sich auf für ist im dem nicht ein eine als auch
    el los las y una por con para es no se del al lo como su
    """.encode().split()
)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_lower long, n_lines long, n_unusual long, n_function_words long"

#: What each rule says of the measures: when a text looks good, and when bad. Otherwise it abstains.
RULES = {
    "function_words": ("n_function_words >= 0.12 * n_words", "n_function_words < 0.04 * n_words"),
    "plain_characters": ("n_unusual <= 0.05 * n_words", "n_unusual > 0.3 * n_words"),
    "word_length": ("word_chars between 3 * n_words and 8 * n_words", "word_chars not between 2 * n_words and 12 * n_words"),
    "symbols": ("false", "n_symbols > 0.1 * n_words"),
    "capitals": ("false", "n_upper > 0.3 * (n_upper + n_lower)"),
    "repeated_words": ("false", "n_repeat_words > 0.3 * n_words"),
    "repeated_lines": ("false", "n_dup_lines > 0.3 * n_lines"),
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def measure(text: bytes | None) -> tuple[int, ...]:
    """The numbers in `MEASURES` for one UTF-8 text; words are runs without ASCII white space."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    return (
        len(words),
        len(text.translate(None, WHITE + INSIDE_CHARACTER)),
        _count(text, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        _count(text, UPPER),
        _count(text, UPPER.lower()),
        len(lines),
        _count(text, UNUSUAL_IN_PROSE),
        sum(map(FUNCTION_WORDS.__contains__, words)),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more, its first place included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    triples = pairs[:-1] * len(numbers) + ids[2:]
    _, which, times = np.unique(triples, return_inverse=True, return_counts=True)
    twice = times[which] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def _count(text: bytes, these: bytes) -> int:
    return len(text) - len(text.translate(None, these))


def measures(text: Column) -> Column:
    """A struct of `MEASURES` for each text."""
    names = [field.split()[0] for field in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return of_batch(text.cast("binary"))


def votes() -> list[Column]:
    """One column for each rule: 1 for good, -1 for bad, 0 to abstain."""
    return [
        F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(name) for name, (good, bad) in RULES.items()
    ]


@dataclass(frozen=True)
class RuleModel:
    """Log odds for "good": of all documents, and what each rule adds by voting bad, abstaining or voting good."""

    prior: float
    weights: tuple[tuple[float, float, float], ...]

    def posterior(self) -> Column:
        """The probability that a document is good, from the measure columns."""
        terms = [
            F.when(vote == -1, bad).when(vote == 0, none).otherwise(good)
            for vote, (bad, none, good) in zip(votes(), self.weights, strict=True)
        ]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.prior))))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> RuleModel:
    """Expectation-maximisation over vote patterns (rows of 1, 0, -1) and how many documents have each.

    The hidden quality is good or bad. For either, each rule has a probability of voting right, voting wrong and
    abstaining; a rule that only looks for one fault thus says little when it abstains. It starts
    from the balance of votes, and one made-up vote of each sort keeps probabilities off 0. No
    vote may count against its own meaning and abstaining never counts against a text, so a
    corpus without faults isn't split into two kinds of good texts.
    """
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    belief = 1 / (1 + np.exp(1.0 - 2.0 * (patterns == 1).sum(1) + 3.0 * (patterns == -1).sum(1)))
    for _ in range(rounds):
        sides = [counts * belief, counts * (1 - belief)]
        on_good, on_bad = [(np.tensordot(w, cast, 1) + 1) / (w.sum() + 3) for w in sides]
        prior = np.log((sides[0].sum() + 1) / (sides[1].sum() + 1))
        weights = np.clip(np.log(on_good / on_bad), [-np.inf, 0, 0], [0, np.inf, np.inf])
        belief = 1 / (1 + np.exp(-np.clip(prior + np.tensordot(cast, weights, 2), -500, 500)))
    return RuleModel(float(prior), tuple(map(tuple, weights.tolist())))


def fit_rules(docs: DataFrame) -> RuleModel:
    """Estimate the rules' accuracies from all of `docs`, without labels.

    Documents are counted by vote pattern, of which there are at most 3 ** len(RULES), so the driver
    receives a table of bounded size at any number of documents.
    """
    voted = docs.select(measures(F.col("text")).alias("m")).select("m.*").select(*votes())
    rows = voted.groupBy(*RULES).count().collect()
    patterns = np.array([r[:-1] for r in rows], dtype=int).reshape(-1, len(RULES))
    return estimate_accuracies(patterns, np.array([r[-1] for r in rows], dtype=float))


def judge(docs: DataFrame, model: RuleModel, threshold: float = 0.5) -> DataFrame:
    """Return one row (document, m, base_failed, quality, kept) for each row of `docs`.

    `document` is the whole input row, whatever its columns are called, and `m` its measures.
    `quality` is the posterior probability. `base_failed` marks texts of under 50 words or with over half of
    their words in repeated windows; these are never kept. Null texts count as empty, and so fail.
    """
    measured = docs.select(F.struct("*").alias("document"), measures(F.col("text")).alias("m"))
    scored = measured.select("document", "m", "m.*").select("document", "m", model.posterior().alias("quality"))
    failed = (F.col("m.n_words") < MIN_WORDS) | (
        100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words")
    )
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= threshold))
