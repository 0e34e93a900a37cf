"""Personal data replaced by surrogates of the same kind.

Found are e-mail addresses, phone, card and social security numbers, bank accounts, network addresses,
credentials and names after a title. Every word of such a name is replaced, also where the document repeats
it without the title; particles and initials stay. The same entity gets the same surrogate in every document,
however it is spaced or capitalised; different entities get different ones, and none that occurs in the data.
A surrogate depends only on a secret key and the entity. Only those that collide are drawn again, and
only they are looked up while texts are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.shared import materialise, read, small

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
LABELS = "token|password|passwd|secret|api[_-]?key"
LABEL = rf"\b(?i:{LABELS}) {{0,2}}[=:] {{0,2}}[\x22']?"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
NUMBER = (
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"  # phone with a country code
    r"|(?<![\d)])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"  # without
    r"|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"  # social security
    r"|(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"  # card
)
MALE = "Mr|Herr|Monsieur|Señor|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа"
TITLES = f"{MALE}|{FEMALE}"
TITLE = rf"(?<![\p{{L}}\p{{N}}_])(?:{TITLES})\.? "
#: A word of a name: no title or rank, and without its possessive ending.
RANKS = "Dr|Prof|Ing|Jr|Sr|II|III|IV"
WORD = (
    rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?!(?:{TITLES}|{RANKS})(?![\p{{L}}\p{{N}}]))\p{{Lu}}"
    r"(?:[\p{L}\p{M}]++|(?=['’-]\p{L}{2}))(?:(?!['’]s(?!\p{L}))['’-][\p{L}\p{M}]++)*+"
)
PARTICLE = "van|von|vom|zu|zum|zur|der|den|dem|de|del|della|di|da|das|do|dos|du|des|la|las|le|les|los|ten|ter|af|av|y|bin|ibn|al|el"
BEFORE = rf"(?:(?:{PARTICLE}) |d['’]|(?:{RANKS})\.? |\p{{Lu}}\.[ -]?)*+"
NAME = f"{BEFORE}{WORD}(?: {BEFORE}{WORD})*+"
#: A name is matched with its title, which tells the gender, and a credential with its label.
ENTITY = "|".join((LABEL + "[A-Za-z0-9+/_.-]{8,}", TITLE + NAME, EMAIL, ADDRESS, ACCOUNT, NUMBER))
#: What every text with an entity holds. It is quick to look for, and most texts hold none of it: a digit, an
#: at or equals sign, a colon after a label, or a title (tried only where a title's first letter stands).
TRACE = (
    rf"[0-9@=]|:(?<=(?i:{LABELS}) {{0,2}}:)"
    rf"|(?=[{''.join(sorted({title[0] for title in TITLES.split('|')}))}])(?:{TITLES})\.? "
)

#: Given names by gender and script, and syllables that family names are made of and given names grow by.
GIVEN = {
    ("male", "latin"): "Adrian Bruno Conrad Damian Emil Felix Hugo Jonas Leon Martin Oscar Victor",
    ("female", "latin"): "Alma Bianca Clara Diana Elena Flora Helena Irene Laura Marina Olivia Vera",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Олег Павел Роман",
    ("female", "cyrillic"): "Алина Белла Вера Галина Дарья Елена Ирина Ксения Марина Ольга Полина Рада",
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mi mo na ne no pa pe ra re ri ro sa se so ta te va",
    "cyrillic": "ба бе бо да де до ва ве га го ка ке ко ла ле ло ма ме ми мо на не но па пе ра ре ри ро са се со та те за",
}


def _draw(digest: Column, place: Column, choices: Column | int) -> Column:
    """A number below ``choices`` from the ``place``-th part of a hexadecimal digest."""
    part = F.substring(digest, F.pmod(place * 3, F.lit(124)) + 1, F.lit(4))
    return F.pmod(F.conv(part, 16, 10).cast("int"), F.lit(choices) if isinstance(choices, int) else choices)


def _words(text: str) -> Column:
    return F.array(*[F.lit(word) for word in text.split()])


def _letters(value: Column, digest: Column, kept: int = 0) -> Column:
    """Every letter and digit drawn anew, of its own case and kind; hexadecimal values stay hexadecimal."""
    size = F.when(value.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)

    def drawn(char: Column, at: Column) -> Column:
        return (
            F.when(at < kept, char)
            .when(char.rlike(r"\d"), _draw(digest, at, 10).cast("string"))
            .when(char.rlike(r"\p{Lu}"), F.char(_draw(digest, at, size) + 65))
            .when(char.rlike(r"\p{L}"), F.char(_draw(digest, at, size) + 97))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, "(?!^)"), drawn), "")


def _digits(value: Column, digest: Column) -> Column:
    """As many digits, the first one kept; a number with a valid check digit gets another such number."""
    drawn = F.transform(F.split(value, "(?!^)"), lambda c, i: F.when(i < 1, c).otherwise(_draw(digest, i, 10).cast("string")))
    new = F.array_join(drawn, "")
    body = F.substring(new, F.lit(1), F.length(new) - 1)
    checks = F.filter(_words("0 1 2 3 4 5 6 7 8 9"), lambda d: F.call_function("luhn_check", F.concat(body, d)))
    return F.when(F.call_function("luhn_check", value), F.concat(body, checks[0])).otherwise(new)


def kind(found: Column) -> Column:
    return (
        F.when(found.rlike(f"^{LABEL}"), "secret")
        .when(found.rlike("@"), "email")
        .when(found.rlike(f"^{TITLE}"), "name")
        .when(found.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "address")
        .when(found.rlike(f"^(?:{ACCOUNT})$"), "account")
        .otherwise("number")
    )


def normal(found: Column) -> Column:
    """What all spellings of an entity other than a name share."""
    return (
        F.when(kind(found) == "number", F.regexp_replace(found, r"\D", ""))
        .when(kind(found) == "email", F.lower(found))
        .when(kind(found) == "account", F.regexp_replace(found, " ", ""))
        .otherwise(F.regexp_replace(found, f"^{LABEL}", ""))
    )


def entities(found: Column) -> Column:
    """Each ``kind`` and ``value`` in a text found: of a name all words, given names by gender and the family name."""
    words = F.regexp_extract_all(F.regexp_replace(found, f"^{TITLE}", ""), F.lit(WORD), F.lit(0))
    gender = F.when(found.rlike(rf"^(?:{FEMALE})(?!\p{{L}})"), "female").otherwise("male")

    def part(word: Column, at: Column) -> Column:
        role = F.when(at == F.size(words) - 1, "family").otherwise(gender)
        return F.struct(role.alias("kind"), F.initcap(word).alias("value"))

    other = F.array(F.struct(kind(found).alias("kind"), normal(found).alias("value")))
    return F.when(kind(found) == "name", F.transform(words, part)).otherwise(other)


def _digest(key: str, what: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), what, attempt.cast("string")), 512)


def renamed(entity_kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity in its normal form. Names grow by a syllable with each attempt."""
    digest = _digest(key, F.concat(entity_kind, value), attempt)
    cyrillic = value.rlike(r"\p{IsCyrillic}")

    def syllables(script: str, count: Column) -> Column:
        parts = _words(SYLLABLES[script])
        chosen = F.transform(F.sequence(F.lit(0), count), lambda i: F.get(parts, _draw(digest, i, F.size(parts))))
        return F.array_join(F.slice(chosen, F.lit(1), count), "")

    def family(script: str) -> Column:
        return F.initcap(syllables(script, attempt + 4))

    def given(gender: str, script: str) -> Column:
        pool = _words(GIVEN[gender, script])
        return F.concat(F.get(pool, _draw(digest, F.lit(40), F.size(pool))), syllables(script, attempt))

    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(digest, i, 254) + 1).cast("string"))
    mail = F.concat(_letters(F.regexp_extract(value, r"^(.*)\.", 1), digest), F.regexp_extract(value, r"(\.[^.]*)$", 1))
    return (
        F.when(entity_kind == "email", mail)
        .when(entity_kind == "number", _digits(value, digest))
        .when(entity_kind == "address", F.array_join(octets, "."))
        .when(entity_kind == "family", F.when(cyrillic, family("cyrillic")).otherwise(family("latin")))
        .when(entity_kind == "male", F.when(cyrillic, given("male", "cyrillic")).otherwise(given("male", "latin")))
        .when(entity_kind == "female", F.when(cyrillic, given("female", "cyrillic")).otherwise(given("female", "latin")))
        .when(entity_kind == "account", _letters(value, digest, kept=2))
        .otherwise(_letters(value, digest))
    )


def _relaid(found: Column, new: Column) -> Column:
    """The characters of ``new`` in the places that digits and letters have in ``found``."""

    def place(i: Column) -> Column:
        return F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), r"[^\p{L}\d]", ""))

    chars = F.transform(
        F.split(found, "(?!^)"),
        lambda c, i: F.when(c.rlike(r"[\p{L}\d]"), F.substring(new, place(i), F.lit(1))).otherwise(c),
    )
    return F.array_join(chars, "")


def _reworded(text: Column, names: Column, anew: Callable[[Column, Column], Column]) -> Column:
    """``text`` with every word that is one of ``names`` (see ``entities``) replaced."""

    def replaced(word: Column) -> Column:
        mine = F.filter(names, lambda name: name["value"] == F.initcap(word))
        new = F.get(F.transform(F.slice(mine, 1, 1), lambda name: anew(name["kind"], name["value"])), F.lit(0))
        return F.coalesce(F.when(word == F.upper(word), F.upper(new)).otherwise(new), word)

    return _joined(text, WORD, lambda words: F.transform(words, replaced))


def _joined(text: Column, pattern: str, change: Callable[[Column], Column], rest: Callable[[Column], Column] = lambda x: x) -> Column:
    """``text`` with all that matches the pattern changed, and what lies between as ``rest`` returns it."""
    new = change(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    pieces = F.zip_with(rest(F.split(text, pattern, -1)), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.array_join(pieces, "")


def surrogate(found: Column, anew: Callable[[Column, Column], Column]) -> Column:
    """What replaces the text ``found``: the entity's surrogate in the same format, gender and script.

    ``anew`` returns the surrogate of a kind and value.
    """
    new = anew(kind(found), normal(found))
    title = F.regexp_extract(found, f"^{TITLE}", 0)
    name = _reworded(F.regexp_replace(found, f"^{TITLE}", ""), entities(found), anew)
    return (
        F.when(kind(found) == "name", F.concat(title, name))
        .when(kind(found).isin("number", "account"), _relaid(found, new))
        .when(kind(found) == "secret", F.concat(F.regexp_extract(found, f"^{LABEL}", 0), new))
        .when(found.rlike(r"^[^\p{Ll}]+$") & (kind(found) == "email"), F.upper(new))
        .otherwise(new)
    )


def _has_entity(text: Column) -> Column:
    return text.rlike(TRACE) & text.rlike(ENTITY)


def _found(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def _named(text: Column) -> Column:
    """The words of all names with a title in a text; null if it has none.

    Family names come first. A particle that begins a name with a capital letter is also an ordinary word.
    """
    words = F.array_distinct(F.flatten(F.transform(_found(text), entities)))
    family = F.filter(words, lambda x: x["kind"] == "family")
    given = F.filter(words, lambda x: x["kind"].isin("male", "female") & ~x["value"].rlike(f"^(?i:{PARTICLE})$"))
    return F.when(text.rlike(TITLE + NAME), F.concat(family, given))


def redrawn(docs: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate is another entity's or occurs in the data: ``kind``, ``value``, ``attempt``.

    Of entities that draw the same surrogate, the one that sorts first keeps it.
    """
    texts = docs.where(_has_entity(F.col("text")))
    found = texts.select(F.explode(F.array_distinct(_found(F.col("text")))).alias("found"))
    known = materialise(found.select(F.inline(entities(F.col("found")))).distinct(), "entities")
    drawn = known.withColumn("attempt", F.lit(0))
    done: list[DataFrame] = []
    taken = known.select("kind", F.col("value").alias("new"))
    while True:
        tried = drawn.withColumn("new", renamed(F.col("kind"), F.col("value"), F.col("attempt"), key))
        winners = tried.groupBy("kind", "new").agg(F.min("value").alias("value"))
        kept = materialise(winners.join(taken, ["kind", "new"], "left_anti"), "surrogates")
        lost = materialise(drawn.join(kept, ["kind", "value"], "left_anti"), "collisions")
        if lost.isEmpty():
            break
        drawn = lost.withColumn("attempt", F.col("attempt") + 1)
        taken = taken.unionByName(kept.select("kind", "new"))
        done.append(drawn)
    if not done:
        return drawn.limit(0)
    return reduce(DataFrame.unionByName, done).groupBy("kind", "value").agg(F.max("attempt").alias("attempt"))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all other columns and all other text stay as they are.

    Null texts stay null. Without ``key`` nobody can tell which surrogate stands for whom.
    """
    again = redrawn(docs, key)
    # The other columns travel as one, so that no name among theirs can clash.
    columns = docs.columns
    docs = docs.select("doc_id", "text", F.struct(*(name for name in columns if name != "text")).alias("others"))
    text, row = F.col("text"), F.xxhash64("doc_id", "text")
    name = F.concat("kind", F.lit(":"), "value")
    attempts = None
    if not again.isEmpty():
        mentions = docs.where(_has_entity(text)).select(
            row.alias("mention_row"), F.explode(F.array_distinct(_found(text))).alias("found")
        )
        mentions = mentions.select("mention_row", F.inline(entities(F.col("found"))))
        mentions = mentions.distinct().join(small(again), ["kind", "value"])
        mentions = mentions.groupBy("mention_row").agg(
            F.map_from_entries(F.collect_list(F.struct(name, "attempt"))).alias("attempts")
        )
        docs = docs.join(small(materialise(mentions, "mentions")), row == F.col("mention_row"), "left")
        attempts = F.col("attempts")

    def anew(entity_kind: Column, value: Column) -> Column:
        attempt = F.lit(0)
        if attempts is not None:
            attempt = F.coalesce(attempts[F.concat(entity_kind, F.lit(":"), value)], F.lit(0))
        return renamed(entity_kind, value, attempt, key)

    def between(pieces: Column) -> Column:
        names = F.col("names_here")
        return F.when(names.isNull(), pieces).otherwise(F.transform(pieces, lambda piece: _reworded(piece, names, anew)))

    docs = docs.withColumn("names_here", F.when(_has_entity(text), _named(text)))
    new = _joined(text, ENTITY, lambda found: F.transform(found, lambda x: surrogate(x, anew)), between)
    masked = F.when(_has_entity(text), new).otherwise(text)
    return docs.select(*(masked.alias(name) if name == "text" else F.col("others")[name].alias(name) for name in columns))


def masked_documents(spark: SparkSession, sf_dir: str, key: str = "documents") -> DataFrame:
    """All documents with surrogates for personal data: ``doc_id``, ``text``. Pass a secret ``key`` of your own."""
    return replace_entities(read(spark, sf_dir, "documents").select("doc_id", "text"), key)


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str, key: str = "documents") -> DataFrame:
    """The documents with surrogates for personal data and their new lengths."""
    return replace_entities(docs, key).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
