"""Tokens, language-model scores, secrets and surrogates: round trips and plain Python versions.

All texts, keys, numbers and names here are made up for the tests.
"""

import base64
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as spec

from lakeworks.llm import lattice_lm, secret_scan, sentencepiece_codec, surrogates, token_trees
from lakeworks.llm.queries import read_tokenizer

TEXTS = [None, "", " ", "  two  spaces ", "line\nbreak\ttab", "日本語 🎉 \x00 <s> <0x41>", "don't 12 ½ _x_", "ÀÉ straße " * 50, "x" * 3000]


@pytest.fixture(scope="module")
def model():
    return read_tokenizer("piece_bpe_32k.model")


def unigram_model() -> bytes:
    """A small unigram model with byte fallback, made up for the test."""
    proto = spec.ModelProto()
    kinds = spec.ModelProto.SentencePiece
    for piece, kind in [("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)]:
        proto.pieces.add(piece=piece, score=0, type=kind)
    for b in range(256):
        proto.pieces.add(piece=f"<0x{b:02X}>", score=-12, type=kinds.BYTE)
    for i, piece in enumerate(["▁", "▁a", "ab", "b", "a", "▁ab", "c", "bc", "abc"]):
        proto.pieces.add(piece=piece, score=-2 - 0.37 * i, type=kinds.NORMAL)
    proto.trainer_spec.model_type = spec.TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = True
    proto.trainer_spec.unk_id, proto.trainer_spec.bos_id, proto.trainer_spec.eos_id = 0, 1, 2
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    return proto.SerializeToString()


def test_codec_equals_sentencepiece(spark, model):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")
    rows = sentencepiece_codec.encode_texts(frame.withColumn("same_ids", F.lit("clash")), model).collect()
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert {r.i: r.token_ids for r in rows} == {i: original.encode(t or "") for i, t in enumerate(TEXTS)}
    assert all(r.same_ids and r.round_trip for r in rows)


def test_codec_rebuilds_unigram_models():
    made = sentencepiece_codec.Codec(unigram_model())
    texts = ["ab abc", "a  b", "cab bca abcabc", "ü a"]
    ids, same = made.encode(texts)
    assert [i.tolist() for i in ids] == made.original.encode(texts) and all(same)
    assert [made.decode(i) for i in ids] == texts


def test_words_are_encoded_once_whatever_follows_them(model, monkeypatch):
    made = sentencepiece_codec.Codec(model)
    made.encode(["the stone, the stone.\nstone", "(the stone) the stone: the"])
    assert sum("stone" in w for w in made.known) == 2  # after a space, and after a line's end
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED_WORDS", 40)
    rng = random.Random(3)
    parts = ["the", "Stone", " ", " ", "  ", "\n", ".", ", ", "\0", "▁", "²", "é", "12", "_", "://", "日本", "🎉", "\r\n", "ا", "e\u0301"]
    for _ in range(30):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(20)]
        ids, same = made.encode(texts)
        assert [i.tolist() for i in ids] == made.original.encode(texts) and all(same)


def test_parity_names_the_texts_with_differing_words(model):
    proto = spec.ModelProto.FromString(model)
    next(p for p in proto.pieces if p.piece == "▁the").piece = "▁thqqx"
    made, other = sentencepiece_codec.Codec(model), sentencepiece_codec.Codec(proto.SerializeToString())
    made.words = other.words
    assert made.encode(["the cat", "a cat", "", "cat, the."])[1] == [False, True, True, False]
    assert made.encode(["a cat", "the"])[1] == [True, False]


def test_parity_covers_the_normaliser():
    proto = spec.ModelProto.FromString(unigram_model())
    proto.normalizer_spec.remove_extra_whitespaces = True
    made = sentencepiece_codec.Codec(proto.SerializeToString())
    assert made.encode(["ab  abc", " a b "])[1] == [True, True]
    made.normalizer = sentencepiece_codec.Codec(unigram_model()).normalizer  # keeps all spaces
    assert made.encode(["ab  abc", "a b"])[1] == [False, True]


def test_edited_trees_equal_full_encoding(spark):
    ranks = read_tokenizer("byte_bpe_50k.tiktoken")
    rng = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'", "12", "é", "!", " the", "🎉", "_", "½x", "     "]

    def text(size):
        return "".join(rng.choices(parts, k=size))

    rows = [(i, t, [(rng.randrange(60), rng.randrange(80), text(4)) for _ in range(3)]) for i, t in enumerate([*TEXTS, *[text(90) for _ in range(80)]])]
    rows += [(900, text(40), None), (901, text(4000), [(3990, 3991, None)])]
    frame = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_trees.EDITS}")
    trees = token_trees.build_trees(frame, ranks).join(frame.select("doc_id", "edits"), "doc_id")
    encoding = token_trees.token_counter(ranks).encoding
    for r in token_trees.apply_edits(trees, ranks).collect():
        old = rows[[x[0] for x in rows].index(r.doc_id)]
        new = old[1] or ""
        for start, end, replacement in old[2] or []:
            new = new[:start] + (replacement or "") + new[max(start, end) :]
        assert (r.text or "") == new
        assert r.tokens_before == len(encoding.encode_ordinary(old[1] or ""))
        assert r.tokens_after == r.tokens[1] == len(encoding.encode_ordinary(new)) and r.chars[1] == len(new)
        assert r.doc_id != 901 or r.encoded_chars < 400


def test_edits_at_one_place_stay_cheap():
    counter = token_trees.token_counter(read_tokenizer("byte_bpe_50k.tiktoken"))
    sentence = "One more sentence is put in here. "
    for start, place in [("A text of some length. " * 40, 300), ("", None)]:  # in the middle, and a text grown from nothing
        text, tree = start, token_trees.TokenTree.of_text(start, counter)
        for _ in range(600):
            at = len(text) if place is None else place
            text, encoded = tree.edit(text, at, at, sentence, counter)
            assert encoded < 400
        assert tree.tokens[1] == len(counter.encoding.encode_ordinary(text)) and tree.chars[1] == len(text)
    text, encoded = tree.edit(text, 50, len(text), "🎉", counter)
    assert tree.tokens[1] == len(counter.encoding.encode_ordinary(text)) and encoded < 400


def test_lattice_sums_all_splits():
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.1, "ab": 0.15, "▁a": 0.2, "ba": 0.05}
    made = lattice_lm.PieceModel({p: math.log(v) for p, v in pieces.items()}, (math.log(0.001),) * 256)

    def total(text):
        ways = sum(v * total(text[len(p) :]) for p, v in pieces.items() if text.startswith(p))
        odd = 0.001 ** len(text[:1].encode()) * total(text[1:]) if text and text[0] not in pieces else 0
        return ways + odd if text else 1.0

    for word in ["", "a", "abab", "baab", "aéb", "zz"]:
        assert math.isclose(math.exp(made.log_probability(word)), total("▁" + word), rel_tol=1e-9)


def test_scores_and_base_counts(spark, model):
    rng = random.Random(2)
    words = ["the", "The", "of", "stone", "river", "é", *[f"rare{i}" for i in range(200)]]
    texts = [None, "", *[" ".join(rng.choices(words, [40, 20, 30, 9, 9, 5] + [0.3] * 200, k=50)) for _ in range(120)]]
    docs = spark.createDataFrame([(i, t, None if i % 9 == 0 else "en", i % 5 != 0) for i, t in enumerate(texts)], "doc_id int, text string, lang string, learned boolean")
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, found in enumerate(tokens) if i % 5 for w in found)
    rows = lattice_lm.score_texts(docs, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in tokens[r.doc_id])
        known = sum(counts[w] > 0 for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), known, counts.total())
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0
    assert all(r.score < 0 for r in lattice_lm.score_texts(docs.where("not learned"), model).collect())


def test_score_contains_the_share_of_the_language(spark, model):
    docs = spark.createDataFrame([(i, "", "fi" if i < 2 else "en", True) for i in range(8)], "doc_id int, text string, lang string, learned boolean")
    scores = {r.doc_id: r.score for r in lattice_lm.score_texts(docs, model).collect()}
    ends = {n: math.log10((n + 1) / (n + 2)) for n in (2, 6)}  # one more end and one new word are set aside
    assert math.isclose(scores[0], math.log10(3 / 10) + ends[2]) and math.isclose(scores[7], math.log10(7 / 10) + ends[6])


def github_token(body: str) -> str:
    """A made-up token with a valid checksum."""
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = secret_scan.BASE62[digit] + check
    return f"ghp_{body}{check}"


def test_secrets_equal_plain_patterns():
    rng = random.Random(3)
    parts = ["password", "TOKEN", "api_key", "apikey", " = ", ":", '"', "'", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "ſecret", "secret", "é", " ", "\n", "x9"]
    kinds = {
        "assign": (secret_scan.ASSIGNED, lambda m: len(m[2]) >= 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    }
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        want = [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in p.finditer(text) if ok(m)]
        assert secret_scan.find_secrets(text) == sorted(want, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))
    good = github_token("a1B2" * 7 + "zz")
    assert secret_scan.find_secrets(f"é {good} {good[:-1]}!") == [("github", 2, 42)]
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == []


def test_secrets_of_long_texts_take_linear_time():
    header = "eyJhbGciOiJIUzI1NiJ9"  # {"alg":"HS256"}
    web_token = f"{header}.eyJzdWIiOiIxIn0.c2lnbmF0dXJl"
    text = "eyJ" * 1_000_000 + " " + "EYJ" + web_token + " eyJ.eyJ " + "token " * 100_000
    begin = time.monotonic()
    assert secret_scan.find_secrets(text) == [("jwt", 3_000_004, 3_000_004 + len(web_token))]
    assert time.monotonic() - begin < 30
    nested = base64.urlsafe_b64encode(b'{"a":' + b"[" * 300_000).decode().rstrip("=")
    assert secret_scan.find_secrets(f"{nested}.eyJh.b") == []


def test_surrogates_keep_format_identity_and_difference(spark):
    rows = [
        (1, "Mail a.b@mail.example.com or A.B@mail.example.com, call +1 (132) 555-1352 or 132-555-1352."),
        (2, "Card 2390409500648960, ip 129.38.82.176; Mr. John Smith met Mary SMITH and Frau Petra Jones. Иван Петров."),
        (3, "Call 132-555-1352. Mrs. Smith, c.d@mail.example.com"),
        (4, None),
        (5, ""),
        (6, "Nothing to hide in 2024, chapter 3.14."),
        (6, "Nothing to hide in 2024, chapter 3.14."),
    ]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, identity string")
    made = surrogates.replace_personal_data(docs, "a key").collect()
    texts = {r.doc_id: r.text for r in made}
    assert len(made) == len(rows) and {r.identity for r in made} == {"kept"}
    assert texts[4] is None and texts[5] == "" and texts[6] == rows[5][1]
    mails = re.findall(r"[\w.]+@[\w.-]+\w", texts[1] + texts[3])
    assert mails[0] == mails[1] != mails[2]
    phone = re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4}) or (\d{3}-\d{3}-\d{4})\.", texts[1])
    assert "-".join(phone.groups()[:3]) == phone[4] and f"Call {phone[4]}." in texts[3]
    names = re.search(r"Mr\. (\w+) (\w+) met (\w+) (\w+) and Frau (\w+) (\w+)\. (\w+) (\w+)\.", texts[2])
    assert names[2].upper() == names[4] and f"Mrs. {names[2]}," in texts[3] and names[6] != names[2]
    assert names[1] in surrogates.GIVEN_NAMES["latin", "male"] and names[5] in surrogates.GIVEN_NAMES["latin", "female"]
    assert names[7] in surrogates.GIVEN_NAMES["cyrillic", "male"] and re.fullmatch("[А-я]+", names[8])
    secret = ["a.b@", "555-1352", "2390409500648960", "129.38.82.176", "Smith", "SMITH", "Петров"]
    assert names[1] != "John" and names[3] != "Mary"  # though a common given name may serve someone else
    assert not [s for s in secret for t in texts.values() if t and s in t]
    assert surrogates.replace_personal_data(docs.limit(0), "a key").count() == 0


def test_full_names_and_later_surnames_are_replaced(spark):
    rows = [
        "John Fitzgerald Kennedy spoke. Kennedy said so; KENNEDY left, and Kennedy's car too.",
        "John F. Kennedy and Carlos de la Cruz met Prof. Dr. Weber. Cruz and Weber agreed.",
        "Kennedy is a name that nobody bears in this text.",
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "a key").collect()}
    first = re.fullmatch(r"(\w+) (\w+) (\w+) spoke\. (\w+) said so; (\w+) left, and (\w+)'s car too\.", texts[0])
    second = re.fullmatch(r"(\w+) (\w)\. (\w+) and (\w+) de la (\w+) met Prof\. Dr\. (\w+)\. (\w+) and (\w+) agreed\.", texts[1])
    assert first[3] == first[4] == first[5].capitalize() == first[6] == second[3]
    assert first[1] == second[1] != "John" and second[2] != "F" and second[4] != "Carlos"
    assert second[5] == second[7] and second[6] == second[8] and texts[2] == rows[2]
    assert not re.search("(?i)kennedy|fitzgerald|cruz|weber", texts[0] + texts[1])


def test_only_plausible_phone_numbers_are_replaced(spark):
    kept = "+10000 points at UTC+0200 2019, +12345 more, 10-20-30, 2019-2020 and 3.141.5926"
    numbers = ["030 1234567", "1-800-555-1234", "+49 30 1234567", "+4930765432100", "+44 (20) 7946 0958", "(212) 555-0147"]
    found = "; ".join(numbers) + "; Emma Thompson, Ahmed Khan, Yuki Tanaka"
    docs = spark.createDataFrame([(1, kept), (2, found)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "a key").collect()}
    assert texts[1] == kept and not [n for n in [*numbers, "Thompson", "Khan", "Tanaka"] if n in texts[2]]
    assert re.sub(r"\d", "0", texts[2]).split("; ")[:-1] == [re.sub(r"\d", "0", n) for n in numbers]


def test_unlisted_given_names_stay_distinct(spark):
    names = [a + b + c for a in ("Ah", "Bil", "Far", "Tar") for b in ("a", "i", "o", "u") for c in ("med", "lan", "rik", "son")]
    rows = [(i, f"Mr {name} Khan") for i, name in enumerate(names)] + [(98, "Dr Ahamed Khan"), (99, "Ms Ahamed Khan")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text.split()[1:] for r in surrogates.replace_personal_data(docs, "a key").collect()}
    assert len({tuple(texts[i]) for i in range(len(names))}) == len(names) and len({t[1] for t in texts.values()}) == 1
    assert not {t[0] for t in texts.values()} & {*names, *sum(surrogates.GIVEN_NAMES.values(), [])}
    assert texts[98] == texts[0] != texts[99]


def test_colliding_surrogates_are_drawn_again(spark):
    numbers = spark.createDataFrame([("card", f"{i:03d}") for i in range(0, 1000, 3)], "kind string, identity string")
    rows = surrogates.distinct_replacements(numbers, "a key").collect()
    drawn = {r.drawn for r in rows}
    assert len(rows) == len(drawn) == 334 and not drawn & {r.identity for r in rows}


def test_tokenizer_folder_can_be_named():
    assert read_tokenizer("piece_bpe_32k.model", os.environ["TOKENIZER_DIR"])[:4]
