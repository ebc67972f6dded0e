"""Replacement of personal data in texts by surrogates of the same kind, with built-in Spark functions only."""

from __future__ import annotations

import hashlib
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.given_names import GIVEN_NAMES
from shelfwise.llm.skew import join_spread
from shelfwise.session import saved

TITLES = ["Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Señor", "Señora"]
#: Capitalised words after a given name that make it part of a place or a term, as in 'Victoria Station'.
NO_SURNAMES = ["Act", "Airport", "Avenue", "Award", "Bay", "Beach", "Bridge", "Church", "City", "College", "County", "Cross", "Day", "Falls",
               "Garden", "Gardens", "Hall", "Hill", "Hills", "Hospital", "Hotel", "House", "Island", "Islands", "Lake", "Museum", "Park", "Period",
               "Prize", "River", "Road", "School", "Square", "Station", "Street", "Theatre", "Tower", "University", "Week"]
#: Mail domains shared by many people say nothing about one; others are replaced.
SHARED_DOMAINS = "example|gmail|googlemail|yahoo|hotmail|outlook|icloud|gmx|web|proton"


def _any_of(words: list[str]) -> str:
    """A pattern for any of ``words``, by first letter, so that most places need few comparisons."""
    rests: dict[str, list[str]] = {}
    for word in words:
        rests.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in rests.items()) + ")"


#: Country codes have one, two or three digits by their first ones.
_country = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_digit = r"(?:[ .-]?\(?\d\)?)"
#: Where a country's numbers have one length, what follows them is no part of them.
_long_distance = (rf"\+(?:1[ .-]?\(?\d{{3}}\)?[ .-]?\d{{3}}[ .-]?\d{{4}}|(?:7|44|91){_digit}{{10}}|(?:3[134]|4[18]|61|351){_digit}{{9}}"
                  rf"|4[57]{_digit}{{8}}|86{_digit}{{11}})(?!\d)")
_title = rf"(?:{'|'.join(TITLES)})\.?"
_given = _any_of([n for names in GIVEN_NAMES.values() for n in names]) + r"(?:-\p{Lu}\p{Ll}+)?"
_surname = (rf"(?!(?:{'|'.join(NO_SURNAMES + TITLES)})(?!\p{{L}}))"
            r"(?:(?:van|von|vom|zu|zur|de|der|den|del|della|di|da|dos|du|la|le|ter|ten|al|el|bin) ){0,3}"
            r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?(?:-\p{Lu}\p{Ll}+){0,3}(?!\p{L})")
#: What may follow the first given name: others, initials, patronymics, and one unknown name before the surname.
_middle = (rf"(?:(?:{_given}|\p{{Lu}}\.?|\p{{Lu}}\p{{Ll}}+(?:вич|вна|ична|vich|vna)) ){{0,5}}"
           rf"(?:\p{{Lu}}\p{{Ll}}+ (?={_surname}))?")
#: What is found, most specific first. Each pattern fails within a few characters at most places, none looks back, and
#: repeated groups are bounded or give nothing back, as each repetition would take a part of the thread's stack.
PATTERNS = {
    "email": r"[\w.+-]{1,64}+@[\w-]+(?:\.[\w-]+)++",
    "cloud_key": r"AKIA[0-9A-Z]{16}(?!\w)",
    "secret": r"(?=[TtSsPpAa])(?i:token|secret|password|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9+/_-]{16,}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "card": r"[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "social": r"\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": rf"(?:{_long_distance}|{_country}{_digit}{{6,11}}(?!\w)|\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}}(?!\w))",
    "person": rf"(?=\p{{Lu}})(?:(?:{_title} ){{1,4}}|{_given} ){_middle}{_surname}",
}
ANY = r"(?<![\p{L}\p{N}_.+-])(?:" + "|".join(PATTERNS.values()) + ")"

#: A character is replaced by one of its own class, so words stay pronounceable and numbers valid.
CLASSES = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
           "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ", "àáâäèéêëìíîïòóôöùúûü", "01", "23456789"]
DIGITS_OR_HEX = ["abcdef", "ABCDEF", "0123456789"]
ALPHABETS = [string.ascii_uppercase, "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"]
#: Surrogates drawn at once for an entity at most. When all of them are taken, its format counts as full.
MOST_DRAWS = 256


def _kind(entity: Column) -> Column:
    whole = lambda p: entity.rlike(f"^(?:{p})$")
    return (F.when(entity.contains("@"), "email").when(whole(r"AKIA[0-9A-Z]{16}"), "cloud_key").when(whole(r"(?:\d{1,3}\.){3}\d{1,3}"), "ip")
            .when(whole(r"[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}"), "card").when(whole(r"\d{3}-\d{2}-\d{4}"), "social")
            .when(whole(r"[+(\d][\d() .-]+"), "phone").when(whole(r"[A-Z]{2}\d{2}[A-Z0-9 ]+"), "iban")
            .when(entity.rlike("[=:]"), "secret").otherwise("person"))


def _canonical(part: Column, kind: Column) -> Column:
    """One spelling for all ways to write a part of an entity: a phone number with its country code (1 if it has none), a secret alone."""
    return (F.when(kind == "phone", F.concat(F.when(part.startswith("+"), "+").otherwise("+1"), F.regexp_replace(part, r"\D", "")))
            .when(kind.isin("card", "social"), F.regexp_replace(part, r"\D", "")).when(kind == "iban", F.regexp_replace(part, " ", ""))
            .when(kind == "email", F.lower(part)).when(kind == "secret", F.regexp_extract(part, r"[\w+/-]+$", 0)).otherwise(part))


def _keyed_cycle(members: list[str] | str, key: str) -> dict[str, str]:
    """Each member with the one after it in an order that only ``key`` tells. No two have the same successor."""
    order = sorted(members, key=lambda m: hashlib.sha256(f"{key}|{m}".encode()).digest())
    return dict(zip(order, order[1:] + order[:1]))


def _lookup(pairs: dict[str, str]) -> Column:
    """A constant map, given as one string: a literal for each entry would slow the planner down."""
    return F.str_to_map(F.lit(",".join(f"{k}:{v}" for k, v in pairs.items())), F.lit(","), F.lit(":"))


def _known_name(word: Column, key: str) -> Column:
    """The replacement of a word that is no surname: titles and words like 'von' stay, given names and initials move on in their lists; else null."""
    names, initials = ({k: v for group in groups for k, v in _keyed_cycle(group, key).items()} for groups in (GIVEN_NAMES.values(), ALPHABETS))
    given = F.transform(F.split(word, "-"), lambda name: F.try_element_at(_lookup(names), name))
    initial = F.translate(word, "".join(initials), "".join(initials.values()))
    return (F.when(word.rlike(rf"^(?:{_title}|\p{{Ll}}*)$"), word).when(word.rlike(rf"^[{''.join(ALPHABETS)}]\.?$"), initial)
            .when(~F.exists(given, lambda name: name.isNull()), F.array_join(given, "-")))


def _number(digest: Column, at: Column) -> Column:
    return F.conv(F.substring(digest, (at % 62) * 2 + 1, F.lit(4)), 16, 10).cast("int")


def _with_draws(parts: DataFrame, key: str) -> DataFrame:
    """``parts`` (kind, canonical, attempt) with a surrogate ``made`` in canonical spelling, fixed by these three and ``key``.

    Letters and digits are replaced but for a prefix or ending that says nothing about a person. A card
    number that passed its checksum passes it again. An address or name grows by a letter with every
    third attempt, as short ones have few others of their length.
    """
    kind, real, made, digest = F.col("kind"), F.col("canonical"), F.col("_plain"), F.col("_digest")
    head = (F.when(kind == "phone", F.length(F.regexp_extract(real, f"^{_country}", 0)))
            .when(kind == "cloud_key", 4).when(kind == "iban", 2).when(kind == "card", 1).otherwise(0))
    tail = F.when(kind == "email", F.length(F.regexp_extract(real, rf"@(?:[\w-]+\.)*+(?<=[@.](?:{SHARED_DOMAINS})\.)[a-z]+$|\.[\w-]+$", 0))).otherwise(0)
    hexadecimal = (kind == "card") | ((kind == "secret") & real.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"))
    classes = [_lookup({char: members for members in group for char in members}) for group in (DIGITS_OR_HEX, CLASSES)]

    def one(char: Column, at: Column) -> Column:
        members = F.try_element_at(F.col("_classes"), char)
        other = F.substring(members, _number(digest, at) % F.length(members) + 1, F.lit(1))
        return F.when((at < F.col("_head")) | (at >= F.length(real) - F.col("_tail")), char).otherwise(F.coalesce(other, char))

    drawn = parts.withColumns({"_digest": F.sha2(F.concat_ws("|", F.lit(key), kind, real, F.col("attempt").cast("string")), 512), "_head": head,
                               "_tail": tail, "_classes": F.when(hexadecimal, classes[0]).otherwise(classes[1])})
    drawn = drawn.withColumn("_plain", F.array_join(F.transform(F.split(real, ""), one), ""))
    longer = F.translate(F.substring(digest, F.lit(1), (F.col("attempt") / 3).cast("int")), "0123456789", "ghklmnprst")
    octets = F.array_join(F.transform(F.split(real, r"\."), lambda o, i: (_number(digest, i) % 254 + 1).cast("string")), ".")
    stem = F.substring(made, F.lit(1), F.length(made) - 1)
    checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(stem, d.cast("string"))), lambda c: F.call_function("luhn_check", c))
    return drawn.withColumn("made", F.when(kind == "ip", octets).when((kind == "card") & F.call_function("luhn_check", real), checked[0])
                            .when(kind == "email", F.concat(longer, made)).when(kind == "person", F.concat(made, longer)).otherwise(made)
                            ).drop("_digest", "_head", "_tail", "_classes", "_plain")


def _surrogates(spark: SparkSession, parts: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, made) with a surrogate for each of ``parts`` that neither another has nor is itself real.

    Each round places the parts that drew a free surrogate, and the others draw four times as many
    in the next one. Parts of a full format keep their first.
    """
    names = spark.createDataFrame([("person", n) for group in GIVEN_NAMES.values() for n in group], "kind string, made string")
    taken, found = parts.select("kind", F.col("canonical").alias("made")).unionByName(names), []
    waiting, first, draws = parts, 0, 1
    while True:
        drawn = _with_draws(waiting.withColumn("attempt", F.explode(F.sequence(F.lit(first), F.lit(first + draws - 1)))), key)
        owned = drawn.join(taken, ["kind", "made"], "left_anti").groupBy("kind", "made").agg(F.min(F.struct("attempt", "canonical")).alias("owner"))
        found.append(saved(spark, owned.groupBy("kind", F.col("owner.canonical").alias("canonical")).agg(
            F.min(F.struct("owner.attempt", "made"))["made"].alias("made")), "surrogates"))
        waiting = saved(spark, waiting.join(found[-1], ["kind", "canonical"], "left_anti"), "waiting")
        if waiting.isEmpty() or draws == MOST_DRAWS and found[-1].isEmpty():
            full = _with_draws(waiting.withColumn("attempt", F.lit(0)), key).drop("attempt")
            return reduce(DataFrame.unionByName, found, full)
        taken = taken.unionByName(found[-1].select("kind", "made"))
        first, draws = first + draws, min(4 * draws, MOST_DRAWS)


def _spelled(entity: Column, kind: Column, made: Column) -> Column:
    """A surrogate in the format of ``entity``: digits from the last one on, with its blanks, brackets and capitals."""

    def digit(char: Column, at: Column) -> Column:
        later = F.length(F.regexp_replace(F.substring(entity, at + 2, F.length(entity)), r"[^\p{L}\p{N}]", ""))
        return F.when(char.rlike(r"[\p{L}\p{N}]"), F.substring(made, F.length(made) - later, F.lit(1))).otherwise(char)

    def letter(char: Column, at: Column) -> Column:
        before = F.length(made) - F.length(entity)
        return F.when(at < before, char).when(F.substring(entity, at - before + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(char)).otherwise(char)

    return (F.when(kind.isin("phone", "card", "social", "iban"), F.array_join(F.transform(F.split(entity, ""), digit), ""))
            .when(kind == "email", F.array_join(F.transform(F.split(made, ""), letter), ""))
            .when(kind == "secret", F.concat(F.regexp_replace(entity, r"[\w+/-]+$", ""), made)).otherwise(made))


def _replacements(spark: SparkSession, entities: DataFrame, key: str) -> DataFrame:
    """(entity, other) for distinct ``entities``. Names are replaced word by word, so a family keeps one surname, and two persons never share a name."""
    kind = F.col("kind")
    words = F.when(kind == "person", F.split("entity", " ")).otherwise(F.array("entity"))
    parts = (entities.withColumn("kind", _kind(F.col("entity"))).select("entity", "kind", F.posexplode(words).alias("at", "part"))
             .withColumn("known", F.when(kind == "person", _known_name(F.col("part"), key))).withColumn("canonical", _canonical(F.col("part"), kind)))
    parts = saved(spark, parts, "personal-data")
    made = _surrogates(spark, parts.where("known is null").select("kind", "canonical").distinct(), key)
    joined = join_spread(parts, made, ["kind", "canonical"], ["entity"])
    other = F.coalesce("known", _spelled(F.col("part"), kind, F.col("made")))
    whole = F.array_sort(F.collect_list(F.struct("at", other.alias("other"))))
    return joined.groupBy("entity").agg(F.array_join(F.transform(whole, lambda w: w["other"]), " ").alias("other"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all other columns and texts stay as they are.

    Found are mail and network addresses, phone, card, account and social security numbers, access
    keys and secrets, and names of persons in Latin and Cyrillic script: a surname after a title or a known
    given name, with all titles, given names and initials before it. An entity gets the same surrogate
    everywhere, however it is spelled, and two entities get different ones: surrogates that meet, or that
    are themselves entities of the corpus, are drawn again. (Only where no value of a format is free do they
    stay.) Null texts stay null. Without ``key`` surrogates can't be told or traced back.
    """
    rows = saved(spark, docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"),
                                    F.regexp_extract_all(text_col, F.lit(ANY), 0).alias("found")), "texts")
    mentions = rows.select("row", F.explode(F.array_distinct("found")).alias("entity"))
    others = saved(spark, _replacements(spark, mentions.select("entity").distinct(), key), "replacements")
    by_row = join_spread(mentions, others, ["entity"], ["row"]).groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "other"))).alias("others"))

    hit = F.coalesce(F.size("found"), F.lit(0)) > 0
    made = F.transform("found", lambda e: F.element_at("others", e))
    pieces = F.zip_with(F.split("text", ANY, -1), made, lambda between, other: F.concat(between, F.coalesce(other, F.lit(""))))
    changed = rows.where(hit).join(by_row, "row").select("doc", F.array_join(pieces, "").alias("text"))
    done = rows.where(~hit).select("doc", "text").unionByName(changed)
    return done.select(*(F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))
