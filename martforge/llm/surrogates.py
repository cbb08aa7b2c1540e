"""Replacing personal data by surrogates that keep its type and format.

A surrogate is computed from the secret key and the entity alone, so an entity
gets the same one wherever it occurs. An e-mail address becomes an address, a
phone number keeps its punctuation and country code, a card number its length
and valid check digit, and a person's name its gender and script.

Two entities may still meet in one surrogate, or a surrogate may equal somebody
else's real data. All distinct entities are checked for this, and those in
conflict move on to their next candidate until none is left. Few ever do, so
these exceptions are sent to the tasks that rewrite the texts; were they many,
each document would get its own ones by a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.lookup import HashTable
from martforge.llm.text import computed_once, free_names, saved

# Given names by script and gender; a full name is one of these and a capitalised surname.
GIVEN_NAMES = {
    ("latin", "female"): ["Alice", "Carla", "Claudia", "Emma", "Isabel", "Julia", "Laura", "Maria", "Sophie", "Teresa"],
    ("latin", "male"): ["Andrew", "Carlos", "David", "Felix", "Henri", "James", "Miguel", "Peter", "Robert", "Thomas"],
    ("cyrillic", "female"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Татьяна"],
    ("cyrillic", "male"): ["Алексей", "Борис", "Виктор", "Дмитрий", "Иван", "Михаил", "Павел", "Сергей"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fo", "gar", "hil", "jo", "kem", "lin", "mor", "nes", "pra", "ros", "sta", "tel", "vin", "wes"],
    "cyrillic": ["ба", "вен", "гор", "дом", "жар", "зим", "кол", "лин", "мор", "нес", "пет", "рос", "сав", "тар", "фед", "шум"],
}
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?:AKIA[0-9A-Z]{16}|[0-9a-fA-F]{32,64})(?!\w)",
    "ip": rf"{OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "card": r"\d(?:[ -]?\d){12,18}(?![\w-])",
    "national_id": r"\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"(?=\p{{Lu}})(?:{GIVEN}) \p{{Lu}}\p{{Ll}}+(?!\w)",
}
# An entity starts where a token does. One look back before all patterns spares trying each at every letter.
ANY = r"(?<![\w.%+-])(?:" + "|".join(PATTERNS.values()) + ")"
# Every entity has one of these, which is much faster to look for.
HINT = rf"[0-9@]|(?=[A-Z\x{{410}}-\x{{42F}}])(?:AKIA|{GIVEN})|[a-fA-F]{{32}}"
MAX_EXCEPTIONS = 200_000


def entity_kind(entity: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(F.rlike(entity, F.lit(f"^(?:{pattern})$")), F.lit(name)).otherwise(kind)
    return kind


def identity(entity: Column, kind: Column) -> Column:
    """What all spellings of one entity have in common: a phone number's last ten digits, for example."""
    digits = F.regexp_replace(entity, r"\D", "")
    same = (
        F.when(kind == "email", F.lower(entity))
        .when(kind == "phone", F.substring(digits, -10, 10))
        .when(kind.isin("card", "national_id"), digits)
        .when((kind == "secret") & ~F.startswith(entity, F.lit("AKIA")), F.lower(entity))
        .otherwise(entity)
    )
    return F.concat_ws(":", kind, same)


def identified(found: Column) -> Column:
    """Structs (entity, kind, identity) for an array of entities."""
    # One transform per step: a value that a later step uses twice is computed once.
    kinds = F.transform(found, lambda e: F.struct(e.alias("entity"), entity_kind(e).alias("kind")))
    return F.transform(
        kinds, lambda e: F.struct(e["entity"], e["kind"], identity(e["entity"], e["kind"]).alias("identity"))
    )


def _byte(digest: Column, place: int) -> Column:
    """A number from 0 to 255 out of the hexadecimal digest."""
    return F.conv(F.substring(digest, 2 * place + 1, 2), 16, 10).cast("int")


def _same_format(entity: Column, letters: Column, numbers: Column) -> Column:
    """Every letter and digit replaced by another of its kind."""
    drawn = F.transform(
        F.split(entity, ""),
        lambda c, i: F.when(c.between("0", "9"), F.substr(numbers, i % 18 + 1, F.lit(1)))
        .when(c.between("a", "z"), F.substr(letters, i % 60 + 1, F.lit(1)))
        .when(c.between("A", "Z"), F.upper(F.substr(letters, i % 60 + 1, F.lit(1))))
        .otherwise(c),
    )
    return F.array_join(drawn, "")


def _same_layout(entity: Column, digits: Column) -> Column:
    """The entity with other digits in the same places; punctuation stays."""
    placed = F.aggregate(
        F.split(entity, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda done, c: F.when(
            c.between("0", "9"),
            F.struct(F.concat(done["text"], F.substr(digits, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))),
    )
    return placed["text"]


def _same_case(entity: Column, drawn: Column) -> Column:
    """The lower-case ``drawn`` in the entity's case; where that is mixed, place by place."""
    mixed = F.transform(F.split(drawn, ""), lambda c, i: F.when(F.substr(entity, i + 1, F.lit(1)).between("A", "F"), F.upper(c)).otherwise(c))
    return F.when(entity == F.lower(entity), drawn).when(entity == F.upper(entity), F.upper(drawn)).otherwise(F.array_join(mixed, ""))


def _check_sum(digits: Column) -> Column:
    """What the digits before a card number's last one count towards its check: every second one doubled."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        # Doubled digits above 9 count as the sum of their own two digits.
        lambda c, i: F.when(i % 2 == 1, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0)),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def surrogates(found: Column, key: str, attempt: Callable[[Column], Column]) -> Column:
    """Replacements for an array of ``identified`` entities.

    ``attempt`` tells from such a struct how many candidates were refused before.
    """
    # One transform per step: what a later step uses often is computed once per entity.
    drawn = F.transform(found, lambda e: F.struct(e["entity"], e["kind"], e["identity"], attempt(e).alias("attempt")))
    drawn = F.transform(
        drawn,
        lambda e: F.struct(
            e["entity"], e["kind"], e["attempt"],
            F.sha2(F.concat_ws("|", F.lit(key), e["attempt"].cast("string"), e["identity"]), 512).alias("digest"),
            F.regexp_replace(e["entity"], r"\D", "").alias("bare"),
        ),
    )
    drawn = F.transform(
        drawn,
        lambda e: F.struct(
            e["entity"], e["kind"], e["attempt"], e["digest"], e["bare"],
            # Of 128 hexadecimal digits, about 80 are decimal ones.
            F.translate(e["digest"], "abcdef", "").alias("numbers"),
            F.translate(e["digest"], "0123456789abcdef", "bcdfghklmnprstvw").alias("letters"),
        ),
    )
    drawn = F.transform(drawn, lambda e: F.struct(*[e[n] for n in ("entity", "kind", "attempt", "digest", "letters", "numbers")], _digits(e).alias("digits")))
    return F.transform(drawn, lambda e: _surrogate(key, e))


def _digits(e: Column) -> Column:
    """New digits for phone, card and identity numbers, as many as the entity has."""
    length = F.length(e["bare"])
    # A phone number's country code stays, and a card number's first digit, which names its network.
    phone = F.concat(F.substr(e["bare"], F.lit(1), length - 10), F.substr(e["numbers"], F.lit(1), F.least(length, F.lit(10))))
    card = F.concat(F.substring(e["bare"], 1, 1), F.substr(e["numbers"], F.lit(1), length - 2))
    return (
        F.when(e["kind"] == "phone", phone)
        .when(e["kind"] == "card", F.concat(card, ((10 - _check_sum(card) % 10) % 10).cast("string")))
        .otherwise(F.substring(e["numbers"], 1, 9))
    )


def _surrogate(key: str, e: Column) -> Column:
    entity, kind, digest = e["entity"], e["kind"], e["digest"]
    domain = F.sha2(F.concat_ws("|", F.lit(key), F.lower(F.substring_index(entity, "@", -1))), 256)
    mailbox = _same_format(F.lower(F.substring_index(entity, "@", 1)), e["letters"], e["numbers"])
    # Short mailbox names soon run out, so refused ones get longer.
    longer = F.when(e["attempt"] > 0, F.substring(e["letters"], 61, 12)).otherwise("")
    email = F.concat(mailbox, longer, F.lit("@m"), F.substring(domain, 1, 10), F.lit(".example.net"))
    address = F.concat_ws(".", _byte(digest, 0) % 223 + 1, _byte(digest, 1), _byte(digest, 2), _byte(digest, 3) % 254 + 1)
    secret = F.when(
        F.startswith(entity, F.lit("AKIA")), F.concat(F.lit("AKIA"), _same_format(F.substr(entity, F.lit(5)), e["letters"], e["numbers"]))
    ).otherwise(_same_case(entity, F.substr(digest, F.lit(1), F.length(entity))))
    given, name = F.substring_index(entity, " ", 1), F.lit(None).cast("string")
    for (script, _), names in GIVEN_NAMES.items():
        parts = F.array(*[F.lit(part) for part in SYLLABLES[script]])
        syllables = [F.get(parts, _byte(digest, k) % len(SYLLABLES[script])) for k in range(1, 9)]
        surname = F.concat(*syllables[:4], F.when(e["attempt"] > 0, F.concat(*syllables[4:])).otherwise(""))
        other = F.get(F.array(*[F.lit(n) for n in names]), _byte(digest, 0) % len(names))
        name = F.when(given.isin(names), F.concat_ws(" ", other, F.initcap(surname))).otherwise(name)
    return (
        F.when(kind == "email", email)
        .when(kind.isin("phone", "card", "national_id"), _same_layout(entity, e["digits"]))
        .when(kind == "ip", address)
        .when(kind == "secret", secret)
        .otherwise(name)
    )


def entities(text: Column) -> Column:
    """All entities of a text in order."""
    found = F.regexp_extract_all(text, F.lit(f"({ANY})"), 1)
    return computed_once(text, F.when(F.rlike(text, F.lit(HINT)), found).otherwise(F.array().cast("array<string>")))


def attempts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Entities (identity, attempt) that can't keep their first surrogate."""
    found = documents.select(entities(F.col(text)).alias("found")).select(F.explode_outer(identified(F.col("found"))).alias("e"))
    found = found.where("e is not null")
    known = found.groupBy("e.identity").agg(F.min(F.struct("e.entity", "e.kind")).alias("e"))
    state = saved(known.select("identity", "e.entity", "e.kind", F.lit(0).alias("attempt")), "entities")
    while True:
        one = surrogates(F.array(F.struct("entity", "kind", "identity")), key, lambda e: F.col("attempt"))
        drawn = state.withColumn("drawn", F.get(one, 0))
        drawn = saved(drawn.withColumn("drawn", identity(F.col("drawn"), F.col("kind"))), "drawn")
        first = drawn.groupBy("drawn").agg(F.min("identity").alias("owner"), F.count(F.lit(1)).alias("n"))
        real = state.select(F.col("identity").alias("drawn")).withColumn("real", F.lit(True))
        taken = saved(first.join(real, "drawn", "left").where("n > 1 or real"), "conflicts")
        if taken.isEmpty():
            return state.where("attempt > 0").select("identity", "attempt")
        moves = F.coalesce(F.col("real") | (F.col("identity") != F.col("owner")), F.col("identity") != F.col("owner"), F.lit(False))
        state = saved(
            drawn.join(taken, "drawn", "left").select("identity", "entity", "kind", (F.col("attempt") + moves.cast("int")).alias("attempt")),
            "entities",
        )


def _with_refusals(documents: DataFrame, exceptions: DataFrame, text: str, row: str, refusals: str) -> DataFrame:
    """The documents with the exceptions among their own entities as an array ``refusals``."""
    numbered = saved(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = numbered.select(F.col(row), F.explode(identified(entities(F.col(text)))).alias("e"))
    known = found.select(row, "e.identity").distinct().join(exceptions, "identity")
    known = known.groupBy(row).agg(F.collect_list(F.struct("identity", "attempt")).alias(refusals))
    return numbered.join(known, row, "left")


def with_surrogates(documents: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """The documents with all personal data in ``text`` replaced, and how many entities that were.

    Texts without personal data, NULL ones included, stay exactly as they are.
    A column named like ``count`` is replaced.
    """
    found, row, refusals = free_names(documents, "_found", "_row", "_refusals")
    exceptions = attempts(documents, key, text).select("identity", "attempt", F.xxhash64("identity").alias("h"))
    rows = exceptions.limit(MAX_EXCEPTIONS + 1).collect()
    few = len(rows) <= MAX_EXCEPTIONS
    if few:
        table = HashTable([r.asDict() for r in rows], "identity:string,attempt:int")
        frame = documents
    else:
        frame = _with_refusals(documents, exceptions, text, row, refusals)

    def refused(entity: Column) -> Column:
        entries = table.find(F.xxhash64(entity["identity"])) if few else F.col(refusals)
        known = F.filter(entries, lambda entry: entry["identity"] == entity["identity"])
        return F.coalesce(F.get(known, 0)["attempt"], F.lit(0))

    pieces = F.transform(
        F.split(text, ANY), lambda piece, i: F.concat(piece, F.coalesce(F.get(found, i), F.lit("")))
    )
    frame = frame.withColumn(found, entities(F.col(text)))
    frame = frame.withColumn(found, surrogates(identified(F.col(found)), key, refused))
    value = F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(F.col(text))
    columns = [(value if c == text else F.col(f"`{c}`")).alias(c) for c in documents.columns if c.lower() != count.lower()]
    return frame.select(*columns, F.size(found).cast("bigint").alias(count))
