"""Replaces personal data in texts by surrogates, built from DataFrame functions only.

A surrogate is of the same type as what it stands for and keeps its format: digits stay digits, letters stay
letters of their case and script, addresses stay valid, names keep the gender that their title tells. Names are
found by a title before them and replaced word by word, wherever the text has these words, so "Mr John Smith" and
a later "Smith" still agree. A surrogate depends on a secret key and the entity alone, so an entity has the same surrogate wherever it occurs, and a
check over all entities makes sure that no two share one and that none is a real entity of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.llm.common import read, stage

MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])(?=[a-fA-F]*[0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             r"|\+\d(?:[ .()/-]{0,2}\d){7,14}(?!\d)"  # international
             r"|(?<![\d.,+-])(?:[2-9]\d{9}|0\d{9,10}|0\d(?:[ .]\d\d){4}|0\d{2,4} \d{3,4} \d{3,4})(?![.,-]?\d)",
    "number": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?!\d)",
}
_ANY = "|".join(KINDS.values())
_PART = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+"
# Initials and words like "van" may stand between the words of a name.
_BETWEEN = r"(?:(?:\p{Lu}\.?|van|von|der|den|de|la|del|di|da|bin|al)[ -]){0,3}"
_NAMED = {titles: rf"(?<!\p{{L}})(?:{'|'.join(titles)})\.? ({_BETWEEN}{_PART}(?:[ -]{_BETWEEN}{_PART}){{0,3}})"
          for titles in (MALE, FEMALE)}
# Country codes, so that a number keeps its own however it is written.
_COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_LATIN, _CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"
_VOWELS = {_LATIN: "aeiou", _CYRILLIC: "аеиоу"}


def _kind(entity: Column) -> Column:
    kind = F.lit("name")
    for name in reversed(KINDS):
        kind = F.when(entity.rlike(f"^(?:{KINDS[name]})$"), name).otherwise(kind)
    return kind


def _identity(entity: Column, kind: Column) -> Column:
    """What makes two mentions one entity: the digits of numbers, else the text without regard to case."""
    return F.concat_ws(":", kind, F.when(kind.isin("phone", "number"), F.regexp_replace(entity, r"\D", ""))
                       .otherwise(F.lower(entity)))


def _pick(letters: str, number: Column) -> Column:
    return F.substring(F.lit(letters), number % len(letters) + 1, F.lit(1))


def _name_words(titles: tuple[str, ...]) -> Column:
    """The words of all names in column text that follow one of ``titles``."""
    names = F.regexp_extract_all("text", F.lit(_NAMED[titles]), F.lit(1))
    words = F.flatten(F.transform(names, lambda name: F.regexp_extract_all(name, F.lit(_PART), F.lit(0))))
    return F.array_distinct(words)


def _surrogate(entity: Column, kind: Column, female: Column, seed: Column) -> Column:
    """``entity`` with every character that carries its identity drawn anew from ``seed`` (hexadecimal)."""
    draw = lambda i: F.conv(F.substring(seed, i * 3 % 125 + 1, F.lit(3)), 16, 10).cast("int")
    chars = F.split(entity, "")
    # Digits are drawn by their number among the entity's digits, so formatting does not change them.
    digit = lambda i: draw(F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"\D", "")))
    fixed = F.when(kind == "email", F.length(F.regexp_extract(entity, r"^(.*)\.[^.]*$", 1))).when(
        kind == "name", 0).otherwise(F.length(entity))  # an address keeps its last label
    country = F.length(F.regexp_extract(entity, _COUNTRY, 0))

    def change(c: Column, i: Column) -> Column:
        small = F.when(kind == "secret", _pick("abcdef", draw(i))).when(
            c.rlike(r"\p{IsCyrillic}"), _pick(_CYRILLIC, draw(i))).otherwise(_pick(_LATIN, draw(i)))
        new = (F.when(c.rlike(r"\d"), _pick("0123456789", digit(i)))
               .when(c.rlike(r"\p{Lu}"), F.upper(small)).when(c.rlike(r"\p{L}"), small).otherwise(c))
        return F.when((i >= fixed) | (i < country), c).otherwise(new)

    spelled = F.array_join(F.transform(chars, change), "")
    octets = F.concat_ws(".", *((draw(F.lit(i)) % 254 + 1).cast("string") for i in range(4)))

    def name(letters: str, his: str, hers: str) -> Column:
        sounds = [_pick(_VOWELS[letters] if i % 2 else letters, draw(F.lit(i))) for i in range(6)]
        return F.initcap(F.concat(*sounds, F.when(female, hers).otherwise(his)))

    named = F.when(entity.rlike(r"\p{IsCyrillic}+$"), name(_CYRILLIC, "нов", "нова")).otherwise(name(_LATIN, "n", "na"))
    return F.when(kind == "ip", octets).when(kind == "name", named).otherwise(spelled)


def _seed(key: str, identity: Column, attempt: int) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt)), identity), 512)


def assign(entities: DataFrame, key: str) -> DataFrame:
    """Surrogates for ``entities`` (entity, female, kind, identity; the first two unique): entity, female, surrogate.

    An identity whose surrogate another one has too, or that is a real entity, draws again with all its
    mentions, until none is left.
    """
    todo, done, attempt = entities, None, 0
    real = entities.select(F.col("identity").alias("taken")).distinct()
    while True:
        drawn = todo.withColumn("surrogate", _surrogate(
            F.col("entity"), F.col("kind"), F.col("female"), _seed(key, F.col("identity"), attempt)))
        drawn = drawn.withColumn("taken", _identity(F.col("surrogate"), F.col("kind")))
        drawn = stage(drawn, "drawn")
        used = real if done is None else real.unionAll(done.select("taken")).distinct()
        clash = drawn.join(used, "taken", "left_semi").select("identity")
        first = drawn.groupBy("taken").agg(F.min("identity").alias("first"))
        shared = drawn.join(first, "taken").where("identity <> first").select("identity")
        again = stage(clash.unionAll(shared).distinct(), "again")
        good = drawn.join(again, "identity", "left_anti").select("entity", "female", "surrogate", "taken")
        done = good if done is None else done.unionAll(good)
        if again.isEmpty():
            return done.select("entity", "female", "surrogate")
        todo = todo.join(again, "identity", "left_semi")
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in text, and n_replaced: how many mentions were replaced, of names how many words.

    Null and empty texts stay as they are. Rows may share a doc_id or have none. An input column named
    n_replaced is replaced.
    """
    text_hash = F.xxhash64("text")
    names = docs.select("text", text_hash.alias("_hash"), F.md5("text").alias("_digest"),
                        _name_words(MALE).alias("_his"), _name_words(FEMALE).alias("_hers"))
    words = F.array_union("_his", "_hers")
    names = names.withColumn("_names", F.when(F.size(words) > 0, F.concat(
        F.lit(r"|(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))).otherwise(""))
    found = stage(names.select("_hash", "_digest", "_names", "_hers", F.regexp_extract_all(
        "text", F.concat(F.lit(_ANY), "_names"), F.lit(0)).alias("found")).where(F.size("found") > 0)
        .dropDuplicates(["_hash", "_digest"]), "found")
    mentions = found.select("_hash", "_digest", "_names", "_hers", F.posexplode("found").alias("pos", "entity")).select(
        "_hash", "_digest", "_names", "pos", "entity", F.array_contains("_hers", F.col("entity")).alias("female"))
    entities = stage(mentions.select("entity", "female").distinct().withColumn("kind", _kind(F.col("entity"))).withColumn(
        "identity", _identity(F.col("entity"), F.col("kind"))), "entities")
    new = stage(assign(entities, key), "surrogates").select(
        "entity", "female", "surrogate", F.length("entity").alias("size"))
    swaps = (
        mentions.withColumn("size", F.length("entity")).join(new, ["entity", "female", "size"])
        .groupBy("_hash", "_digest", "_names")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "surrogate"))), lambda m: m["surrogate"]).alias("_new"))
    )
    gaps = F.split("text", F.concat(F.lit(_ANY), "_names"), -1)
    woven = F.array_join(F.flatten(F.zip_with(gaps, F.concat("_new", F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")
    return (
        docs.drop("n_replaced").withColumn("_hash", text_hash).withColumn("_digest", F.md5("text"))
        .join(swaps, ["_hash", "_digest"], "left")
        .withColumn("text", F.when(F.col("_new").isNotNull(), woven).otherwise(F.col("text")))
        .withColumn("n_replaced", F.coalesce(F.size("_new"), F.lit(0)).cast("long"))
        .select(*(c for c in docs.columns if c != "n_replaced"), "n_replaced")
    )


def surrogate_documents(spark: SparkSession, base_dir: str, key: str = "kartta") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return replace_personal_data(read(spark, base_dir, "documents").select("doc_id", "text"), key)
