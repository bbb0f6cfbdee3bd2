"""Surrogates for personal data: keyed replacements of the same type, format, gender and script."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.staging import stage

#: Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): "James John Robert Michael William David Richard Thomas Charles Daniel Matthew Peter Hans Klaus "
    "Jürgen Wolfgang Pierre Jean Jacques François Carlos Miguel José Javier "
    "Adam Alexander Andrew Anthony Benjamin Brian Christopher Edward George Henry Jack Jacob Joseph Kevin Mark Oliver Paul "
    "Samuel Stephen Steven Walter Ahmed Ali Hassan Ibrahim Mohammed Omar Yusuf Amit Arjun Raj Rahul Hiroshi Kenji Takashi "
    "Chen Wei Luca Marco Giovanni Lars Sven Erik Jan Piotr Diego Luis Pedro João".split(),
    ("latin", "female"): "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Margaret Emily "
    "Ursula Sabine Petra Claudia Marie Sophie Camille Amélie María Carmen Lucía Isabel "
    "Alice Amanda Amy Anna Catherine Charlotte Deborah Emma Eva Hannah Helen Julia Laura Lisa Michelle Nancy Nicole Olivia "
    "Rachel Rebecca Ruth Sandra Sofia Victoria Aisha Fatima Layla Maryam Zainab Anjali Priya Sunita Yuki Keiko Sakura "
    "Mei Ling Giulia Chiara Francesca Ingrid Astrid Freya Katarzyna Ana Elena Rosa Teresa".split(),
    ("cyrillic", "male"): "Иван Сергей Алексей Дмитрий Николай Михаил Владимир Андрей".split(),
    ("cyrillic", "female"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
}
TITLES = {
    "male": "Mr Sir Herr Herrn Monsieur Señor Sr Господин".split(),
    "female": "Mrs Ms Miss Lady Dame Frau Madame Mme Mademoiselle Mlle Señora Sra Señorita Госпожа".split(),
    "either": "Dr Doctor Doktor Docteur Doctora Prof Professor Professeur Profesor Profesora Доктор Профессор".split(),
}
#: Words in lower case that may stand before a surname; the last four only after another one.
PARTICLES = "de del della di da dos das du la le van von bin ibn bint las los der den".split()
#: One syllable for each hexadecimal digit, to build surnames that no list has to hold.
SYLLABLES = {
    "latin": "ba co di fa go he ki lo ma ne po ra su ti vo ze".split(),
    "cyrillic": "ба ко ди фа го ле ки ло ма не по ра су ти во зе".split(),
}

_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
_INITIALS = r"(?:\p{Lu}\.)+|\p{Lu}"
#: A word of two letters or more, without the 's of a genitive.
_CAPITALISED = r"\p{Lu}(?:(?!['’]s(?!\p{L}))['’-]?\p{L})++"
_SURNAME = rf"(?:(?:{'|'.join(PARTICLES[:-4])}) (?:(?:la|las|los|der|den) )?)?(?:d['’]|al-|el-)?{_CAPITALISED}"
#: Given names and initials, then up to three more names, of which none starts another person's name.
_FULL_NAME = rf"(?:(?:{_GIVEN}|{_INITIALS}) ){{0,4}}{_SURNAME}(?: (?!(?:{_GIVEN}|{_TITLE})(?!\p{{L}}))(?:(?:{_INITIALS}) ){{0,3}}{_SURNAME}){{0,2}}"

#: Patterns of each kind of personal data; where two match at the same place, the first counts. Each starts
#: with a test of one character, since most places in a text start none of them.
PATTERNS = {
    "name": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:(?:{_TITLE})\.? )+|(?:{_GIVEN}) ){_FULL_NAME}",
    "email": r"(?=[\w.%+-])(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++",
    "ip": r"(?=\d)(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?=\d)(?<![\d+])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    # With a country code, 8 to 15 digits: in one run, or in groups after the code. Else ten in their usual groups,
    # or an area code that starts with 0.
    "phone": r"(?=[\d+(])(?:(?<![\w+])(?=\+[1-9](?:[ .()-]{0,2}\d){7,14}(?!\d))\+(?:\d{8,15}"
    r"|\d{1,3}(?:[ .-]?\(\d{1,4}\)[ .-]?|[ .-])\d{2,8}(?:[ .-]\d{2,8}){0,4})"
    r"|(?<![\d(])\(\d{3}\) ?\d{3}-\d{4}|(?<![\d.-])(?:1[.-])?\d{3}[.-]\d{3}[.-]\d{4}"
    r"|(?<![\w.,+-])0[1-9]\d{1,3}[ /-]\d{6,8})(?!\d)",
    "id": r"(?=\d)(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
ANY = "|".join(PATTERNS.values())


def has_personal_data(text: Column) -> Column:
    """True if any pattern matches; a text that lacks a kind's own characters isn't searched for that kind."""
    numbers = "|".join(p for kind, p in PATTERNS.items() if kind not in ("name", "email"))
    found = (
        (text.contains("@") & text.rlike(PATTERNS["email"]))
        | (text.rlike(r"\d") & text.rlike(numbers))
        | text.rlike(PATTERNS["name"])
    )
    return F.coalesce(found, F.lit(False))


def pattern_of(text: Column) -> Column:
    """The pattern of all personal data in `text`: `ANY`, and the surnames found in it where they stand alone."""
    names = F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0))
    surnames = F.flatten(F.transform(names, lambda name: F.filter(_words(name), lambda w: w["role"] == "surname")["value"]))
    spellings = F.array_distinct(F.flatten(F.transform(surnames, lambda s: F.array(s, F.upper(s), F.initcap(s)))))
    alone = F.concat(F.lit(r"|(?<!\p{L})(?:"), F.array_join(spellings, "|"), F.lit(r")(?!\p{L})"))
    return F.concat(F.lit(ANY), F.when(F.size(spellings) > 0, alone).otherwise(""))


def _words(name: Column) -> Column:
    """The words of a name as (value, role, gender): title, particle, initial, given or surname.

    Only a given name has a gender, that of the title before it, or null.
    """
    words = F.split(name, " ")

    def is_title(word: Column, *genders: str) -> Column:
        return F.rtrim(word, F.lit(".")).isin([title for g in genders or TITLES for title in TITLES[g]])

    listed = [given for names in GIVEN_NAMES.values() for given in names]
    gender = F.when(F.exists(words, lambda w: is_title(w, "female")), "female").when(
        F.exists(words, lambda w: is_title(w, "male")), "male"
    )

    def described(word: Column, place: Column) -> Column:
        first = (place == 0) | is_title(F.get(words, place - 1))
        role = (
            F.when(place == F.size(words) - 1, "surname")
            .when(is_title(word), "title")
            .when(word.isin(PARTICLES), "particle")
            .when(word.rlike(f"^(?:{_INITIALS})$"), "initial")
            .when(first & ~F.get(words, place + 1).isin(PARTICLES) | F.initcap(word).isin(listed), "given")
            .otherwise("surname")
        )
        return F.struct(word.alias("value"), role.alias("role"), F.when(role == "given", gender).alias("gender"))

    return F.transform(words, described)


def identified(mentions: DataFrame) -> DataFrame:
    """Add to each mention (`value`) its `kind` and its `identity`, which all mentions of an entity share.

    That is the address in lower case, the last ten digits of a phone number, or the digits of other numbers.
    A name becomes a row for each of its words, numbered by `part`, with the word in lower case as its identity.
    """
    value, digits = F.col("value"), F.regexp_replace("value", r"\D", "")
    kind = (
        F.when(value.contains("@"), "email")
        .when(value.rlike(r"^\p{L}"), "name")
        .when(value.rlike(r"^\d+(?:\.\d+){3}$"), "ip")
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "id")
        .when(value.rlike(f"^(?:{PATTERNS['phone']})$"), "phone")
        .otherwise("card")
    )
    identity = (
        F.when(F.col("kind").isin("email", "ip", "name"), F.lower(value))
        .when(F.col("kind") == "phone", F.right(digits, F.lit(10)))
        .otherwise(digits)
    )
    none = F.lit(None).cast("string")
    whole = F.array(F.struct(value.alias("value"), none.alias("role"), none.alias("gender")))
    others = [c for c in mentions.columns if c != "value"]
    parts = F.when(F.col("kind") == "name", _words(value)).otherwise(whole)
    split = mentions.withColumn("kind", kind).select(*others, "kind", F.posexplode(parts).alias("part", "word"))
    return split.select(*others, "kind", "part", "word.*").withColumn("identity", identity)


def _is_cyrillic(value: str) -> Column:
    return F.col(value).rlike(r"\p{IsCyrillic}")


def draw(identities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add `drawn`, the replacement that `key` gives to each (kind, identity): digits for digits, a surname
    in the same script for a surname, an address for an address."""
    hashed = F.sha2(F.concat_ws("|", F.lit(key), F.lit(attempt), "kind", "identity"), 256)
    host = F.left(F.sha2(F.concat_ws("|", F.lit(key), F.substring_index("identity", "@", -1)), 256), F.lit(8))
    surname = F.when(_is_cyrillic("identity"), _spelled("cyrillic")).otherwise(_spelled("latin"))
    octets = [F.conv(F.substring("hashed", 1 + 4 * i, 4), 16, 10).cast("int") % 254 + 1 for i in range(4)]
    drawn = (
        F.when(F.col("kind") == "email", F.concat(_spelled("latin"), F.lit("."), F.right("digits", F.lit(6)), F.lit("@mail-"), host, F.lit(".example.org")))
        .when(F.col("kind") == "ip", F.concat_ws(".", *octets))
        .when(F.col("kind") == "name", surname)
        .otherwise(F.left("digits", F.length("identity")))
    )
    numbered = identities.withColumn("hashed", hashed).withColumn("digits", F.translate("hashed", "abcdef", "012345"))
    return numbered.select("kind", "identity", drawn.alias("drawn"))


def _spelled(script: str) -> Column:
    """Seven syllables from the start of the column `hashed`."""
    pairs = zip("0123456789ABCDEF", SYLLABLES[script], strict=True)
    start = F.upper(F.left("hashed", F.lit(7)))
    return reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), pairs, start)


def distinct_replacements(identities: DataFrame, key: str) -> DataFrame:
    """Return (kind, identity, drawn) for all distinct `identities`, each with a replacement of its own.

    A draw is refused if it is someone's real data, or if another identity holds it or drew it too; the
    smallest identity then keeps it. Refused identities draw again until none is left. This ends soon, as
    every kind has far more possible values (a hundred million and up) than a corpus holds.
    """
    waiting, attempt = identities, 0
    taken = identities.select("kind", F.col("identity").alias("drawn"))
    held = None
    while held is None or not waiting.isEmpty():
        drawn = draw(waiting, key, attempt)
        kept = stage(
            drawn.groupBy("kind", "drawn").agg(F.min("identity").alias("identity")).join(taken, ["kind", "drawn"], "left_anti"),
            "surrogates",
        ).select("kind", "identity", "drawn")
        held = kept if held is None else held.unionByName(kept)
        taken = taken.unionByName(kept.select("kind", "drawn"))
        waiting = stage(waiting.join(kept, ["kind", "identity"], "left_anti"), "surrogates")
        attempt += 1
    return held


def _in_format_of_number() -> Column:
    """`value` with its last digits replaced by those of `drawn`, and every other character kept."""
    digits = F.regexp_replace("value", r"\D", "")
    rest = F.concat(F.left(digits, F.length(digits) - F.length("drawn")), "drawn")
    return F.aggregate(
        F.split("value", ""),
        F.struct(F.lit("").alias("done"), rest.alias("rest")),
        lambda s, c: F.when(
            c.between("0", "9"),
            F.struct(F.concat(s["done"], F.left(s["rest"], F.lit(1))).alias("done"), F.substring(s["rest"], 2, 99).alias("rest")),
        ).otherwise(F.struct(F.concat(s["done"], c).alias("done"), s["rest"].alias("rest"))),
        lambda s: s["done"],
    )


def _step(key: str, use: str, size: int) -> int:
    """A keyed number from 1 to `size` - 1, by which a list of `size` entries is turned."""
    return 1 + int.from_bytes(hashlib.sha256(f"{key}|{use}".encode()).digest()[:4]) % (size - 1)


def _given_name(key: str) -> Column:
    """A given name for the given name `value`, of the same gender and script.

    Each list is turned by a keyed step, so different names stay different. A name
    in no list is `drawn`, which no other name shares, with an ending of its gender.
    """
    female = F.coalesce("gender", "usual_gender") == "female"
    latin = F.when(female, "ia").otherwise("us")
    given = F.initcap(F.concat("drawn", F.when(_is_cyrillic("value"), F.when(female, "мила").otherwise("мир")).otherwise(latin)))
    for names in GIVEN_NAMES.values():
        turn = _step(key, "given", len(names))
        turned = F.array(*[F.lit(name) for name in names[turn:] + names[:turn]])
        place = F.array_position(F.array(*map(F.lit, names)), F.initcap("value")).cast("int")
        given = F.when(place > 0, F.get(turned, place - 1)).otherwise(given)
    return given


def _initials(key: str) -> Column:
    """The initials `value` with each letter moved on by a keyed step in its alphabet."""
    moved = F.col("value")
    for letters in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"):
        turn = _step(key, "initial", len(letters))
        moved = F.translate(moved, letters, letters[turn:] + letters[:turn])
    return moved


def rendered(mentions: DataFrame, key: str) -> DataFrame:
    """Add `new`, the replacement `drawn` in the format of the mention `value`.

    Numbers keep their spaces, signs and country code. Names keep their titles, particles and use of capitals.
    """
    value, role = F.col("value"), F.col("role")
    word = F.when(role == "given", _given_name(key)).otherwise(F.initcap("drawn"))
    new = (
        F.when(role.isin("title", "particle"), value)
        .when(role == "initial", _initials(key))
        .when(F.col("kind") == "name", F.when(F.upper(value) == value, F.upper(word)).otherwise(word))
        .when(F.col("kind").isin("email", "ip"), F.col("drawn"))
        .otherwise(_in_format_of_number())
    )
    return mentions.withColumn("new", new)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in `text`; all rows and other columns of `docs` (doc_id, text, ...) stay.

    Found are e-mail and IP addresses, card, phone and identity numbers, and names after a title or
    a known given name, with middle names, initials and particles. The surnames of such names are also replaced
    where they stand alone in the same text. Under one `key`, an entity has the same replacement in every document and format, and
    different entities have different ones. Without the key, replacements can't be traced back. Null
    and empty texts, and texts without personal data, stay as they are.

    Texts without personal data are only read. Only the others meet their replacements in a join.
    """
    ids = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    has_data = has_personal_data(F.col("text"))
    mentions = docs.where(has_data).select(
        *[column.alias(name) for name, column in ids.items()],
        F.posexplode(F.regexp_extract_all("text", pattern_of(F.col("text")), F.lit(0))).alias("place", "value"),
    )
    mentions = stage(identified(mentions.distinct()), "surrogates")
    entities = stage(mentions.groupBy("kind", "identity").agg(F.max("gender").alias("usual_gender")), "surrogates")
    drawn = distinct_replacements(entities.select("kind", "identity"), key).join(entities, ["kind", "identity"])
    replaced = rendered(mentions.join(drawn, ["kind", "identity"]), key)
    # No mention holds a line break, so one can stand before each.
    piece = F.concat(F.when(F.col("part") == 0, "\n").otherwise(" "), "new").alias("piece")
    pieces = F.sort_array(F.collect_list(F.struct("place", "part", piece)))["piece"]
    news = replaced.groupBy("doc_id", "text_hash").agg(F.split(F.array_join(pieces, ""), "\n").alias("news"))
    news = stage(news.select(F.struct("doc_id", "text_hash").alias("id"), F.slice("news", 2, F.size("news")).alias("news")), "surrogates")

    touched = docs.where(has_data).select(
        F.struct("*").alias("document"), F.struct(*[c.alias(n) for n, c in ids.items()]).alias("id")
    )
    between = F.split("document.text", pattern_of(F.col("document.text")))
    text = F.array_join(F.zip_with(between, "news", lambda old, new: F.concat(old, F.coalesce(new, F.lit("")))), "")
    joined = touched.join(news, touched["id"].eqNullSafe(news["id"]))
    changed = joined.select(*[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
    return docs.where(~has_data).unionByName(changed)
