"""Personal data and secrets: detection, and keyed surrogates of the same kind.

An entity is one private value in its plain form: an address in lower case, a phone or card
number as digits, one word of a person's name.  Its surrogate follows from a secret key and the
plain form alone, so every mention of an entity is replaced alike, in any document and
format.  Once a document names a person, the parts of that name are replaced wherever else they
stand in it.  Surrogates that two entities share, or that are themselves an entity of the corpus,
are drawn again until none is left.  Initials only change places among themselves.  Everything
here is DataFrame expressions and joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.corpus import fresh, stored

# Titles before a person's name, by the gender they tell; the others tell none.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mademoiselle", "Señora", "Sra",
          "Signora", "Госпожа", "Κυρία"],
    "m": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Signor", "Господин", "Κύριος"],
    "n": ["Dr", "Prof"],
}

# Consonants and vowels that names are made of, by script, and endings by gender.
NAME_LETTERS = {
    "latin": ("bdfgklmnprstvz", "aeiou", {"f": "a", "m": "o", "n": "e"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"f": "а", "m": "ов", "n": "е"}),
    "greek": ("βγδζκλμνπρστφ", "αειου", {"f": "α", "m": "ος", "n": "ε"}),
}

_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
# Titles in a row, with what belongs to them, as in "Frau Prof. Dr. med. ".
_TITLES = rf"(?:\b(?:{_TITLE})\b(?:\.-\p{{L}}+)?\.?\h+(?:\p{{Ll}}{{1,4}}\.\h*)*+)++"
_PARTICLES = r"(?:(?:von|van|vom|zu|zur|der|den|de|del|della|di|da|dos|du|la|le|ter|ten)\h)*+"
# A capitalised word or an initial, and what hyphens and apostrophes join to it.
_NAME = (rf"(?!(?:{_TITLE})\b)\p{{Lu}}(?:[\p{{L}}\p{{M}}]+|\.|(?=['’-]\p{{L}}{{2}}|\h\p{{Lu}}))"
         r"(?:['’-](?:\p{Lu}\.|[\p{L}\p{M}]{2,}))*+")
# One entity of a name; particles are none.
_NAME_PART = r"\p{Lu}[\p{L}\p{M}]*|(?<=['’-])[\p{L}\p{M}]+"

_KEY_WORD = r"(?i:passw(?:or)?d|pwd|secret|token|api[_-]?key)"
# A key word up to its value, with the opening quote.
_KEYED = rf"(?<![\p{{L}}0-9]){_KEY_WORD}[\"'`\\]*+\h*+[=:]++>?+\h*+\\*+[\"'`]?+"
# Values without a letter or digit, such as asterisks, hide nothing.
_VALUE = "|".join([
    *[rf"(?<={q})(?=[^{q}\n]*[\p{{L}}\p{{N}}])[^{q}\n]*[^{q}\n\\](?=\\*{q})" for q in "\"'`"],
    r"(?=[^\s\"'`,;]*[\p{L}\p{N}])[^\s\"'`,;]+"])

# A capitalised word, which may be part of a name that is found elsewhere in the text.
_WORD = r"(?<![\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]+"

_HEX = "[0-9a-fA-F]{1,4}"
# Eight groups, or fewer with a gap between them; one has a digit.
_IP6 = (rf"(?<![\p{{L}}0-9:.])(?=[a-fA-F:]*[0-9])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}|::{_HEX}(?::{_HEX}){{1,6}})"
        r"(?![\p{L}0-9:])")
_IBAN = r"\b[A-Z]{2}(?=(?:[A-Z ]*[0-9]){10})[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b"

_EMAIL = r"[\p{L}0-9._%+-]+@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)+"
# Tried in this order at each place in a text.
PATTERNS = {
    "email": _EMAIL,
    "secret": rf"{_KEYED}(?:{_VALUE})"
              r"|\bAKIA[0-9A-Z]{16}\b|\b(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,}\b",
    "ip6": _IP6,
    "iban": _IBAN,
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}\b"
             r"|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b|\b[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}\b",
    "number": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b|\b[0-9](?:[ -]?[0-9]){12,18}\b",
    "name": rf"{_TITLES}{_PARTICLES}{_NAME}(?:(?:\h{_PARTICLES}|(?<=\.)){_NAME})*+",
}
ANY_ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A text without any of these holds no entity; nearly all texts end here.
HINT = rf"[0-9@]|{_KEY_WORD}|\b(?:{_TITLE})\b"

# Country codes, none of which begins another.
COUNTRY_CODE = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"

# Draws that keep a value's length; later ones make it longer, so that there is always a free one.
SAME_LENGTH_DRAWS = 3


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """body of a value that is worked out once, however often body names it."""
    return F.transform(F.array(value), body)[0]


def _lead(mention: Column) -> Column:
    """What stays of a mention: the titles before a name, or the key word before a secret."""
    return F.regexp_extract(mention, rf"^(?:{_TITLES}|{_KEYED})", 0)


def _value(mention: Column) -> Column:
    return F.substring(mention, F.length(_lead(mention)) + 1, F.length(mention))


def _is_name(mention: Column) -> Column:
    return mention.rlike(rf"^{_TITLES}")


def _kind(value: Column) -> Column:
    """The kind of a whole value other than a name, told from its own characters."""
    return (F.when(value.rlike(rf"^{_EMAIL}$"), "email")
            .when(value.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), "ip")
            .when(value.rlike(rf"^{_IP6}$"), "ip6").when(value.rlike(rf"^{_IBAN}$"), "iban")
            .when(value.rlike(r"^[+(]?[0-9][0-9 ().-]*$"), "number")
            .otherwise("secret"))


def _gender(titles: Column) -> Column:
    def has(gender: str) -> Column:
        return titles.rlike(rf"\b(?:{'|'.join(TITLES[gender])})\b")

    return F.when(has("f"), "f").when(has("m"), "m").otherwise("n")


def _number(value: Column) -> Column:
    """A number's digits; a country code is set apart, as in ``+1 3665550107``."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    written = F.regexp_extract(value, r"^\+([0-9]{1,3})[ .(-]", 1)
    code = F.when(written != "", written).otherwise(F.regexp_extract(digits, f"^(?:{COUNTRY_CODE})", 0))
    return F.when(value.startswith("+"), F.concat(
        F.lit("+"), code, F.lit(" "), F.substring(digits, F.length(code) + 1, F.length(digits)))).otherwise(digits)


def shapes_of(mention: Column) -> Column:
    """The entities in one mention as they are written there."""
    value = _value(mention)
    return F.when(_is_name(mention), F.regexp_extract_all(value, F.lit(_NAME_PART), F.lit(0))).otherwise(
        F.array(value))


def entities_of(mention: Column) -> Column:
    """The entities in one mention, as structs (kind, plain).

    A name has one for each of its parts, so that a surname alone and with a given name are
    the same entity; only given names, all before the last word, carry the title's gender.
    """
    value = _value(mention)
    kind = _kind(value)
    # The parts before the last word are given names.
    first = F.struct(F.size(F.regexp_extract_all(
        F.regexp_replace(value, r"(?:^|\h)[^\h]*$", ""), F.lit(_NAME_PART), F.lit(0))).alias("given"),
        F.concat(F.lit("given-"), _gender(_lead(mention))).alias("kind"))
    parts = _with(first, lambda f: F.transform(shapes_of(mention), lambda w, i: F.struct(
        F.when(F.length(w) == 1, "initial").when(i < f["given"], f["kind"]).otherwise("surname").alias("kind"),
        F.lower(w).alias("plain"))))
    # Hexadecimal keys are the same in small and capital letters.
    plain = (F.when(kind == "number", _number(value)).when(kind == "iban", F.replace(value, F.lit(" "), F.lit("")))
             .when(kind.isin("email", "ip6") | value.rlike("^[0-9a-fA-F]{32,}$"), F.lower(value)).otherwise(value))
    return F.when(_is_name(mention), parts).otherwise(
        F.array(F.struct(kind.alias("kind"), plain.alias("plain"))))


def _byte(seed: Column, i: Column) -> Column:
    """The i-th number from 0 to 255 that the seed stands for; any count of them."""
    block = F.sha2(F.concat_ws(":", seed, F.floor(i / 32).cast("string")), 256)
    return F.conv(F.substring(block, (2 * (i % 32) + 1).cast("int"), F.lit(2)), 16, 10).cast("int")


def _letter(letters: Column, number: Column) -> Column:
    return F.substring(letters, (number % F.length(letters) + 1).cast("int"), F.lit(1))


def _by_script(word: Column, latin: str, cyrillic: str, greek: str) -> Column:
    return (F.when(word.rlike(r"^\p{IsCyrillic}"), cyrillic).when(word.rlike(r"^\p{IsGreek}"), greek)
            .otherwise(latin))


def _like(shape: Column, seed: Column, kept: Column) -> Column:
    """Random characters in the format of shape: digits, small and capital letters in place.

    The first ones, as many as kept says, stay.
    """
    def change(c: Column, i: Column) -> Column:
        letters = F.when(c.rlike(r"\p{N}"), "0123456789").otherwise(_by_script(
            c, "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщэюя", "αβγδεζηθικλμνξοπρστυφχψω"))
        return F.when(i < kept, c).otherwise(_with(_letter(letters, _byte(seed, i)), lambda new: F.when(
            c.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)))

    # Marks between letters and digits stay and don't count, so that formats of one number agree.
    marks = F.split(shape, r"[\p{L}\p{N}]")
    signs = F.regexp_extract_all(shape, F.lit(r"[\p{L}\p{N}]"), F.lit(0))
    return F.array_join(F.zip_with(marks, F.transform(signs, change),
                                   lambda m, c: F.concat(m, F.coalesce(c, F.lit("")))), "")


def _name_like(word: Column, gender: Column, seed: Column, draw: Column) -> Column:
    """An invented name in the word's script, with the gender's ending; longer in later draws."""
    scripts = [NAME_LETTERS[s] for s in ("latin", "cyrillic", "greek")]
    hard, soft = (_by_script(word, *[s[i] for s in scripts]) for i in (0, 1))
    end = F.when(gender == "f", _by_script(word, *[s[2]["f"] for s in scripts])).when(
        gender == "m", _by_script(word, *[s[2]["m"] for s in scripts])).otherwise(
        _by_script(word, *[s[2]["n"] for s in scripts]))
    # Consonants and vowels in turn, and a consonant before the ending.
    body = F.array_join(F.transform(F.sequence(F.lit(0), 6 + 2 * draw), lambda i: _letter(
        F.when(i % 2 == 0, hard).otherwise(soft), _byte(seed, i))), "")
    return _with(F.initcap(F.concat(body, end)), lambda made: F.when(
        (F.length(word) > 1) & (word == F.upper(word)), F.upper(made)).otherwise(made))


def _initial(letter: Column, key: str) -> Column:
    """Another initial of the same alphabet, a different one for each."""
    alphabets: dict[int, list[str]] = {}
    for c in filter(str.isupper, map(chr, range(0x2000))):
        alphabets.setdefault(ord(c) // 64, []).append(c)
    old = new = ""
    for letters in alphabets.values():
        letters.sort(key=lambda c: hashlib.sha256(f"{key}\x1f{c}".encode()).digest())
        old += "".join(letters)
        new += "".join(letters[1:] + letters[:1])
    return F.translate(letter, old, new)


def surrogate(kind: Column, plain: Column, mention: Column, draw: Column, key: str) -> Column:
    """The replacement of an entity in the format of this mention.

    Addresses end in ``.example`` and network addresses start from 240 or 2001:db8, which nobody owns;
    phone numbers keep their country code, access keys their prefix.
    """
    first = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, plain, draw.cast("string")), 256)
    kept = F.length(F.when(kind == "number", F.regexp_extract(plain, r"^\+([0-9]+) ", 1)).otherwise(
        F.when(kind == "iban", F.left(plain, F.lit(2))).otherwise(F.regexp_extract(plain, "^AKIA(?=[0-9A-Z]{16}$)", 0))))
    longer = F.greatest(draw - SAME_LENGTH_DRAWS, F.lit(0)).cast("int")
    more = F.repeat(F.lit("0"), longer)
    shape = F.when(kind == "email", F.concat(
        F.substring_index(mention, "@", 1), more, F.lit("@"), F.substring_index(mention, "@", -1))).otherwise(
        F.concat(mention, more))

    def made(seed: Column) -> Column:
        octets = F.concat_ws(".", F.transform(F.sequence(F.lit(0), longer + 3), lambda i: F.when(
            i == 0, 240 + _byte(seed, i) % 15).otherwise(_byte(seed, i)).cast("string")))
        drawn = _with(_like(shape, seed, kept), lambda new: F.when(
            kind == "email", F.regexp_replace(new, r"\.[^.@]*$", ".example")).otherwise(new))
        groups = F.concat(F.lit("2001:db8:"), F.array_join(F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: F.lower(
            F.hex(256 * (16 + _byte(seed, 2 * i) % 240) + _byte(seed, 2 * i + 1)))), ":"))
        return (F.when(kind == "ip", octets).when(kind == "ip6", groups)
                .when(kind.isin("email", "number", "secret", "iban"), drawn)
                .when(kind == "initial", _initial(mention, key))
                .otherwise(_name_like(mention, F.substring(kind, -1, 1), seed, draw)))

    return _with(first, made)


def _mentions(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0))


def with_genders(held: DataFrame) -> DataFrame:
    """Adds to entities the kind ``known`` that their surrogate has.

    A given name whose title tells no gender is taken for the same one with a title that does, if the corpus has it.
    """
    told = held.where("kind IN ('given-f', 'given-m')").groupBy("plain").agg(F.min("kind").alias("_told"))
    return held.join(told, "plain", "left").select("id", "kind", "plain", F.when(
        F.col("kind") == "given-n", F.coalesce("_told", "kind")).otherwise(F.col("kind")).alias("known"))


def redrawn_entities(entities: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate clashed, with the draw that gave a free one.

    entities are distinct rows (kind, plain).  In each round, surrogates are counted by kind;
    of entities that share one, the first keeps it, and one that equals an entity is given up.
    Later draws have ever more values to choose from, so the rounds come to an end.
    """
    def compared(value: Column) -> Column:
        return F.when(F.col("kind") == "number", F.regexp_replace(value, "[^0-9]", "")).otherwise(F.lower(value))

    now = entities.withColumn("draw", F.lit(0))
    while True:
        drawn = stored(now.withColumn("made", compared(
            surrogate(F.col("kind"), F.col("plain"), F.col("plain"), F.col("draw"), key))), "surrogates")
        holders = (drawn.select("kind", "made", "plain", F.lit(True).alias("drawn")).union(
            entities.select("kind", compared(F.col("plain")), "plain", F.lit(False)))
            .groupBy("kind", "made").agg(
                F.min(F.struct("drawn", "plain")).alias("holder"), F.count("*").alias("n"))
            .where("n > 1").select("kind", "made", "holder"))
        clashing = drawn.join(holders, ["kind", "made"]).where(
            "NOT holder.drawn OR holder.plain != plain").select("kind", "plain")
        clashing = stored(clashing, "surrogate-clashes")
        if clashing.isEmpty():
            return now.where("draw > 0")
        now = stored(now.join(clashing.withColumn("again", F.lit(1)), ["kind", "plain"], "left")
                     .select("kind", "plain", (F.col("draw") + F.coalesce("again", F.lit(0)))
                             .alias("draw")), "surrogate-draws")


def with_surrogates(docs: DataFrame, key: str, id_column: str = "doc_id") -> DataFrame:
    """docs with private values in text replaced, and the number of replacements in ``n_private``.

    Found are e-mail and network addresses, phone, card, account and identity numbers, passwords, tokens
    and keys, and names that follow a title, with all later or earlier mentions of their parts.  The same key gives the same surrogates again.
    Null texts stay null and texts without entities stay as they are; ids may repeat or be null.
    Other columns are kept; if docs already has ``n_private``, the new one, always last, gets
    underscores behind its name.
    """
    key_id, text = F.col(id_column), F.col("text")
    held = stored(
        docs.where(text.rlike(HINT)).select(key_id.alias("id"), F.explode(_mentions(text)).alias("m"))
        .select("id", F.inline(entities_of(F.col("m")))).distinct(), "entities")
    held = stored(with_genders(held), "entities")
    redrawn = redrawn_entities(stored(held.where("kind != 'initial'").select(
        F.col("known").alias("kind"), "plain").distinct(), "entities"), key)
    again = held.join(redrawn.withColumnRenamed("kind", "known"), ["known", "plain"], "left")
    # Surrogates of most entities follow from the key alone; a document's names are all needed to find them again.
    is_part = F.col("kind").startswith("given") | (F.col("kind") == "surname")
    draws = stored(again.where(F.col("draw").isNotNull() | is_part).groupBy("id").agg(F.sort_array(F.collect_list(
        F.struct("kind", "plain", "known", F.coalesce("draw", F.lit(0)).alias("draw")))).alias("draws")), "surrogate-draws")

    match_id, known, names, found, count = (
        fresh(docs, c) for c in ("_draws_id", "_draws", "_names", "_mentions", "n_private"))
    joined = docs.join(draws.select(F.col("id").alias(match_id), F.col("draws").alias(known)),
                       key_id.eqNullSafe(F.col(match_id)), "left")

    def replaced(mention: Column) -> Column:
        def one(entity: Column, shape: Column) -> Column:
            again = F.filter(F.col(known), lambda d: (d["kind"] == entity["kind"])
                             & (d["plain"] == entity["plain"]))
            return _with(F.get(again, F.lit(0)), lambda d: surrogate(
                F.coalesce(d["known"], entity["kind"]), entity["plain"], shape, F.coalesce(d["draw"], F.lit(0)), key))

        between = F.when(_is_name(mention), F.split(_value(mention), _NAME_PART)).otherwise(
            F.array(F.lit("")))
        return F.concat(_lead(mention), F.array_join(F.zip_with(
            between, F.zip_with(entities_of(mention), shapes_of(mention), one),
            lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))

    parts = F.filter(F.col(known), lambda d: d["kind"].startswith("given") | (d["kind"] == "surname"))

    def part_of(word: Column) -> Column:
        return F.get(F.filter(F.col(names), lambda d: d["plain"] == F.lower(word)), F.lit(0))

    def named(rest: Column) -> Column:
        """Text between mentions, with the parts of the document's names replaced."""
        words = F.transform(F.regexp_extract_all(rest, F.lit(_WORD), F.lit(0)), lambda word: _with(
            part_of(word), lambda d: F.when(d.isNull(), word).otherwise(
                surrogate(d["known"], d["plain"], word, d["draw"], key))))
        return F.when(F.size(names) > 0, F.array_join(F.zip_with(
            F.split(rest, _WORD), words, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).otherwise(rest)

    def n_named(rest: Column) -> Column:
        words = F.regexp_extract_all(rest, F.lit(_WORD), F.lit(0))
        return F.when(F.size(names) > 0, F.size(F.filter(words, lambda word: part_of(word).isNotNull()))).otherwise(0)

    none = F.array().cast("array<string>")
    marked = joined.withColumn(found, F.when(text.rlike(HINT), _mentions(text)).otherwise(none)).withColumn(
        names, F.coalesce(parts, F.array().cast("array<struct<kind:string,plain:string,known:string,draw:int>>")))
    between = F.split(text, ANY_ENTITY)
    rewritten = F.array_join(F.zip_with(
        F.transform(between, named), F.transform(F.col(found), replaced),
        lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    others = F.coalesce(F.when(F.size(names) > 0, F.aggregate(
        between, F.lit(0), lambda n, rest: n + n_named(rest))), F.lit(0))
    return marked.select(
        *[F.when(F.size(found) > 0, rewritten).otherwise(text).alias(c) if c == "text" else F.col(c)
          for c in docs.columns],
        (F.greatest(F.size(found), F.lit(0)) + others).cast("long").alias(count))
