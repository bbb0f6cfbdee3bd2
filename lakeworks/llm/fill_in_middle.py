"""Fill-in-the-middle samples: cut texts at two random places and move the middle to the end."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word with the white space before it, or the white space at the end of a text.
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
UNIT_END = b"\xff"  # in no UTF-8 text
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKER = "<[PSM]>"
TEXTS_AT_ONCE = 256

SAMPLE = "n long, form string, output string, prefix_chars long, middle_chars long"


def fill_in_middle(text: Column, name: Column, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> Column:
    """Return struct(n, form, output, prefix_chars, middle_chars) for each text.

    A text of `n` units is cut into prefix, middle and suffix at two places drawn from `seed` and the text's
    `name`, so a repeated run gives the same. Over all texts `percent` are rearranged, of these `suffix_first_percent`
    in the form `spm` (suffix, prefix, middle), the others as `psm`. All others stay `plain`, as do empty texts and
    those that contain a marker. Null counts as an empty text, and as an empty name. Lengths are in code points, and
    null where the text is plain.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(name.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    @F.arrow_udf(SAMPLE)
    def of_batch(texts: pa.Array, a: pa.Array, b: pa.Array, chance: pa.Array, order: pa.Array) -> pa.Array:
        moved = pc.less(_modulo(chance, 100), percent)
        forms = pc.if_else(moved, pc.if_else(pc.less(_modulo(order, 100), suffix_first_percent), "spm", "psm"), "plain")
        parts = [column.slice(start, TEXTS_AT_ONCE) for start in range(0, len(texts), TEXTS_AT_ONCE) for column in (texts, a, b, forms)]
        done = [_rearrange(*parts[i : i + 4]) for i in range(0, len(parts), 4)]
        return pa.concat_arrays(done) if done else _rearrange(texts, a, b, forms)

    return of_batch(F.coalesce(text, F.lit("")), *draws)


def restored(output: Column, form: Column) -> Column:
    """The text that an `output` of `fill_in_middle` was made from."""
    parts = F.split(output, MARKER)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {f: F.concat(*[F.get(parts, F.lit(i)) for i in places]) for f, places in order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)


def _rearrange(texts: pa.Array, a: pa.Array, b: pa.Array, forms: pa.Array) -> pa.StructArray:
    texts = texts.cast(pa.large_binary())
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=b"\\0" + UNIT_END)
    split = pc.split_pattern(marked, pattern=UNIT_END)  # ends with an empty piece
    pieces, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    ordinal = pc.subtract(pa.array(np.arange(len(pieces))), pc.take(split.offsets, owner))
    n = pc.subtract(pc.list_value_length(split), 1).cast(pa.int64())
    places = [_modulo(draw, pc.add(n, 1)) for draw in (a, b)]
    start, end = pc.min_element_wise(*places), pc.max_element_wise(*places)

    def between(low: pa.Array, high: pa.Array) -> pa.Array:
        chosen = pc.and_(pc.greater_equal(ordinal, pc.take(low, owner)), pc.less(ordinal, pc.take(high, owner)))
        offsets = np.concatenate([[0], np.cumsum(pc.subtract(high, low))]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(pieces, chosen)), pa.scalar(b"", pa.large_binary()))

    prefix, middle, suffix = between(pc.multiply(n, 0), start), between(start, end), between(end, n)
    plain = pc.or_(pc.equal(forms, "plain"), pc.or_(pc.equal(n, 0), pc.match_substring_regex(texts, MARKER)))
    forms = pc.if_else(plain, "plain", forms)
    psm, spm = _join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), _join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    output = pc.if_else(plain, texts, pc.if_else(pc.equal(forms, "psm"), psm, spm))
    lengths = [pc.if_else(plain, None, pc.utf8_length(p.view(pa.large_string())).cast(pa.int64())) for p in (prefix, middle)]
    columns = [n, forms, output.view(pa.large_string()).cast(pa.string()), *lengths]
    return pa.StructArray.from_arrays(columns, ["n", "form", "output", "prefix_chars", "middle_chars"])


def _join(*parts: bytes | pa.Array) -> pa.Array:
    columns = [pa.scalar(p, pa.large_binary()) if isinstance(p, bytes) else p for p in parts]
    return pc.binary_join_element_wise(*columns, pa.scalar(b"", pa.large_binary()))


def _modulo(number: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))
