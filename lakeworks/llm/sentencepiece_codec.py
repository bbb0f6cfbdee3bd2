"""SentencePiece models on the tokenizers library: encoding, decoding and a check against the original."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as spec
from tokenizers import Regex, Tokenizer, models, normalizers

SPACE = "▁"
#: Stands between words that are encoded as one text.
BETWEEN = "\0"

#: Kinds of pieces that texts are written in.
NORMAL, USER_DEFINED = spec.ModelProto.SentencePiece.NORMAL, spec.ModelProto.SentencePiece.USER_DEFINED

ENCODED = "token_ids array<int>, same_ids boolean, round_trip boolean"

#: Encoded words that a task remembers; those not met for long make room. About half a kilobyte each.
REMEMBERED_WORDS = 100_000
TEXTS_AT_ONCE = 128
WORDS_AT_ONCE = 256


def rebuild(model: bytes) -> Tokenizer:
    """Build the tokenizer that a serialised SentencePiece model (unigram or BPE) describes."""
    proto = spec.ModelProto.FromString(model)
    trained, norm = proto.trainer_spec, proto.normalizer_spec
    pieces = [(p.piece, p.score) for p in proto.pieces]
    if trained.model_type == spec.TrainerSpec.UNIGRAM:
        tokenizer = Tokenizer(models.Unigram(pieces, trained.unk_id, trained.byte_fallback))
    elif trained.model_type == spec.TrainerSpec.BPE:
        written = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        tokenizer = Tokenizer(
            models.BPE(
                {piece: i for i, (piece, _) in enumerate(pieces)},
                _merges(written),
                unk_token=pieces[trained.unk_id][0],
                fuse_unk=True,
                byte_fallback=trained.byte_fallback,
                cache_capacity=0,  # the codec remembers words itself
            )
        )
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = [normalizers.Precompiled(norm.precompiled_charsmap)] if norm.precompiled_charsmap else []
    if norm.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if norm.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    return tokenizer


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every pair of pieces that joins to a piece, the best-scored result first."""
    pairs = [
        (-score, len(left), left, piece[len(left) :])
        for piece, score in scores.items()
        for left in (piece[:i] for i in range(1, len(piece)))
        if left in scores and piece[len(left) :] in scores
    ]
    return [(left, right) for _, _, left, right in sorted(pairs)]


def word_pattern(proto: spec.ModelProto) -> re.Pattern | None:
    """Cuts a marked text into words such that no piece goes on after a word's end; None if the model has no such words.

    Words end before a space, and where letters meet other characters, so that a word is the same one with a comma
    or a line's end behind it. The model must take texts as they are, and write unknown characters as bytes, since
    one token for several of them could cross a word's end. Unigram models add up scores over a whole text, and the
    rounding can decide between equal splits, so they have no such words either.
    """
    if proto.trainer_spec.model_type != spec.TrainerSpec.BPE:
        return None
    norm = proto.normalizer_spec
    if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not (norm.add_dummy_prefix and proto.trainer_spec.byte_fallback):
        return None
    written = [p.piece for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)]
    letters = "".join(sorted({c for piece in written for c in piece if c.isalpha()})) or "a"  # a class can't be empty
    pattern = re.compile(f"{SPACE}*(?:[{letters}]+|[^{letters}{SPACE}{BETWEEN}]+|{BETWEEN})|{SPACE}+")
    return pattern if all(map(pattern.fullmatch, written)) else None


class Codec:
    """Encodes and decodes texts with a rebuilt model, and compares each new word with SentencePiece itself."""

    def __init__(self, model: bytes):
        proto = spec.ModelProto.FromString(model)
        tokenizer = rebuild(model)
        self.normalizer, tokenizer.normalizer = tokenizer.normalizer, normalizers.Sequence([])
        self.words = tokenizer
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        #: If the model has such words, each is encoded once, and remembered.
        self.word = word_pattern(proto)
        self.spelling = [
            bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace(SPACE, " ").encode() for p in proto.pieces
        ]
        #: Characters that each piece begins; bytes inside a character begin none.
        self.characters = np.array([sum(b & 0xC0 != 0x80 for b in spelled) for spelled in self.spelling])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Return the token ids of each text, and whether SentencePiece gives the same."""
        if not self.word:
            found = self.words.encode_batch_fast([self.normalizer.normalize_str(t) for t in texts], add_special_tokens=False)
            ids = [e.ids for e in found]
            return [np.array(i, np.int32) for i in ids], [a == b for a, b in zip(ids, self.original.encode(texts), strict=True)]
        split = [self.word.findall(t and SPACE + t.replace(" ", SPACE)) for t in texts]
        self._learn(set(chain.from_iterable(split)))
        token_ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        return token_ids, [not self.differing or self.differing.isdisjoint(words) for words in split]

    def _learn(self, words: set[str]) -> None:
        """Make all `words` known, and forget those not met for long."""
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known, self.older = {}, self.known
            self.differing.intersection_update(self.older)
        missing = words.difference(self.known)
        self.known.update((w, self.older[w]) for w in missing if w in self.older)
        new = list(missing.difference(self.older))
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start : start + WORDS_AT_ONCE]
            text = BETWEEN + BETWEEN.join(part)
            ids = self.words.encode_batch_fast([SPACE + text], add_special_tokens=False)[0].ids
            by_original = self.original.encode(text.replace(SPACE, " "))
            self.known.update(zip(part, self._cut(ids, part), strict=True))
            if ids != by_original:
                self.differing.update(w for w, i in zip(part, self._cut(by_original, part), strict=True) if i != self.known[w])

    def _cut(self, ids: list[int], words: list[str]) -> list[bytes]:
        """The ids of each word, from those of a text that has a space and then all words, each after one token."""
        found = np.array(ids, np.int32)
        ends = np.cumsum([1, *(len(w) + 1 for w in words)])
        cuts = (4 * np.searchsorted(np.cumsum(self.characters[found]), ends, "right")).tolist()
        packed = found.tobytes()
        return [packed[start + 4 : end] for start, end in pairwise(cuts)]

    def decode(self, token_ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.spelling.__getitem__, token_ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.prefixed else text


@cache
def codec(model: bytes) -> Codec:
    return Codec(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode each `text` and decode it again; adds `token_ids`, `same_ids` and `round_trip` to `docs`.

    `same_ids` tells whether SentencePiece gives the same ids, and `round_trip` whether decoding gives the text
    back, which a model that normalises texts doesn't promise. Null and empty texts have no tokens. Columns
    of `docs` with these names are replaced. The serialised `model` travels with the job, so executors
    need no file of it. A few texts are encoded at a time, so that memory holds few tokens.
    """
    rows = docs.drop("token_ids", "same_ids", "round_trip")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids, same = made.encode(texts)
                back = [made.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                added = [pa.array(ids, pa.list_(pa.int32())), pa.array(same), pa.array(back)]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "token_ids", "same_ids", "round_trip"])
        made.forget()  # the worker lives on, and later stages need its memory

    schema = T.StructType(rows.schema.fields + T.StructType.fromDDL(ENCODED).fields)
    return rows.mapInArrow(encode, schema)
