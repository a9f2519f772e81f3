"""Replacement of personal data by keyed surrogates of the same kind and format.

The same person, address or number gets the same surrogate in every document, however it is
written, and different ones get different surrogates. Without the key, surrogates do not tell
what they replace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.tables import read_corpus, stored
from platewise.operators.relational import hot_keys, join_on_hot_key

#: Titles that announce a name, by gender; some don't tell it.
TITLES = {"m": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "г-н", "Κύριος", "κ"],
          "f": ["Mrs", "Ms", "Miss", "Lady", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа", "Κυρία", "κα"],
          "": ["Dr", "Doctor", "Prof", "Professor", "Rev", "Judge", "Captain"]}
#: Common given names by gender; one of them before another capitalised word is a full name.
KNOWN = {"m": ["Andrew", "Antonio", "Carlos", "Charles", "Daniel", "David", "George", "Hans", "Jacques", "James", "Jean", "John", "José", "Juan",
               "Klaus", "Michael", "Paul", "Peter", "Pierre", "Robert", "Stefan", "Thomas", "William", "Александр", "Андрей", "Дмитрий", "Сергей",
               "Γιώργος", "Δημήτρης", "Νίκος"],
         "f": ["Alice", "Ana", "Anna", "Barbara", "Carmen", "Claire", "Elizabeth", "Emma", "Jennifer", "Julia", "Karen", "Linda", "Lucía", "Maria",
               "Marie", "Mary", "Monika", "Patricia", "Sabine", "Sarah", "Sophie", "Susan", "Елена", "Наталья", "Ольга", "Татьяна", "Ελένη", "Μαρία"]}
#: Names that are words too. Alone at the start of a sentence they are taken for the word.
WORDS = ["Art", "Baker", "Bill", "Black", "Brown", "Chase", "Cook", "Dale", "Dawn", "Drew", "Faith", "Fischer", "Frank", "Grace", "Grant", "Green",
         "Grey", "Hall", "Hill", "Hope", "Hunter", "Iris", "Joy", "King", "Klein", "Lang", "Little", "Long", "Mark", "May", "Miller", "Müller",
         "Page", "Pat", "Petit", "Price", "Rich", "Rob", "Rose", "Schneider", "Smith", "Stone", "Sue", "Summer", "Violet", "White", "Will", "Wise",
         "Wolf", "Wood", "Young"]
#: Given names for surrogates, by gender and script.
GIVEN = {"m": ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karl", "Leo", "Martin", "Noah", "Oscar", "Paul"],
         "f": ["Ada", "Berta", "Clara", "Diana", "Emma", "Flora", "Greta", "Helena", "Ida", "Julia", "Karla", "Laura", "Maria", "Nora", "Olivia", "Paula"],
         "m cyrillic": ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег"],
         "f cyrillic": ["Анна", "Вера", "Галина", "Дарья", "Ева", "Жанна", "Инна", "Кира", "Лариса", "Мария", "Нина", "Ольга"],
         "m greek": ["Αλέξης", "Βασίλης", "Γιάννης", "Ηλίας", "Κώστας", "Λεωνίδας", "Μάριος", "Πέτρος", "Σπύρος", "Φώτης"],
         "f greek": ["Αγγελική", "Βασιλική", "Δέσποινα", "Ειρήνη", "Ζωή", "Κατερίνα", "Λυδία", "Ρένα", "Σοφία", "Χριστίνα"]}
#: First and last parts of family names by script. Those of Cyrillic ones end in another letter for women.
FAMILY = {"": (["Al", "Bar", "Cor", "Dal", "Ell", "Fen", "Gar", "Hol", "Jan", "Kel", "Lin", "Mar", "Nor", "Pel", "Ros", "Tan"],
               ["berg", "dale", "er", "feld", "ing", "lund", "man", "mont", "ner", "ova", "sen", "stein", "ton", "vik", "well", "wood"]),
          " cyrillic": (["Аст", "Бел", "Вол", "Гор", "Дуб", "Ждан", "Зим", "Кал", "Лаз", "Мор", "Нов", "Орл"], ["ов", "ев", "ин", "ков"]),
          " greek": (["Αλεξ", "Βαλ", "Γερ", "Δρακ", "Ζαχ", "Καλ", "Λαμπρ", "Μαν", "Νικ", "Παπαδ", "Ραπτ", "Σταθ"], ["άκης", "άτος", "ίδης", "όπουλος"])}

#: Longer rows of capitalised words are no single name; what follows is looked at anew.
MOST_WORDS = 12
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*+"
_INITIAL = r"\p{Lu}\."
_PARTICLE = "van|von|der|den|de|del|della|di|da|dos|du|la|le|bin|al|zu|ten|ter"
_INNER = rf"(?:(?:{_INITIAL}|{_PARTICLE}) )*+"
_WOMAN = "(?:ов|ев|ёв|ин|ын)а$"
_COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
_GIVEN = "|".join(name for names in KNOWN.values() for name in names)
#: What each kind of personal data looks like, the most telling first.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "access_key": r"\bA(?:KIA|SIA)[0-9A-Z]{16}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": r"\b(?=[0-9a-fA-F]*[0-9])(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{16,}\b",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "card": r"(?<![\d-])(?:\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{1,3})?|3\d{3}[ -]?\d{6}[ -]?\d{4,5}|4\d{12})(?![\d-])",
    # with a country code, in groups of 3, 3 and 4 digits, or with a leading zero
    "phone": (rf"(?<![\d-])(?:(?=\+(?:[ ()./-]{{0,2}}\d){{8}}){_COUNTRY}[ ./-]?(?:\(\d{{1,5}}\)[ ./-]?)?\d{{1,5}}(?:[ ./-]?\d{{2,8}}){{1,4}}"
              r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .-]\d{2}){4}"
              r"|(?=\(?(?:[ )/-]{0,2}\d){8})(?:\(0\d{1,4}\) ?|0\d{1,4}[ /-])\d{3,8}(?:[ -]\d{2,5}){0,2})(?![\d-])"),
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": (rf"(?=[\p{{Lu}}гκ])(?<![\p{{L}}\p{{N}}])(?:(?:(?:{_TITLE})\.? )++|(?:{_GIVEN}) )"
             rf"{_INNER}{_NAME}(?: {_INNER}{_NAME}){{0,{MOST_WORDS - 1}}}+"),
}
ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
_DIGITS = ["card", "phone", "ssn"]
MOST_TRIES = 12


def _parts(entity: Column) -> Column:
    """The parts of an entity that are replaced for themselves: kind, and the part as written.

    A name falls into title and particles (kind null), initials, given names and family name; all
    others are one part. Couples share a family name, so its kind doesn't tell the gender.
    """
    kind = F.lit("name")
    for name, pattern in reversed([(k, v) for k, v in KINDS.items() if k != "name"]):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    words = F.split(entity, " ")
    title = lambda word, *genders: F.regexp_replace(word, r"\.$", "").isin([t for g in genders for t in TITLES[g]])
    first = F.get(F.filter(words, lambda word: ~title(word, *TITLES)), F.lit(0))
    gender = (F.when(title(words[0], "m") | first.isin(KNOWN["m"]), "m")
              .when(title(words[0], "f") | first.isin(KNOWN["f"]) | first.rlike("[aаαάη]$"), "f").otherwise("m"))
    script = lambda word: F.when(word.rlike(r"\p{IsCyrillic}"), " cyrillic").when(word.rlike(r"\p{IsGreek}"), " greek").otherwise("")
    named = F.transform(words, lambda word, k: F.struct(
        F.when(word.rlike(f"^{_INITIAL}$"), "initial").when(~title(word, *TITLES) & ~word.rlike(f"^(?:{_PARTICLE})$"), F.concat(
            F.when(k == F.size(words) - 1, "family").otherwise(F.concat(F.lit("given "), gender)), script(word))).alias("kind"),
        word.alias("raw")))
    return F.when(kind == "name", named).otherwise(F.array(F.struct(kind.alias("kind"), entity.alias("raw"))))


def _canonical(kind: Column, raw: Column) -> Column:
    """The form that all ways of writing the same thing share."""
    digits = F.regexp_replace(raw, r"\D", "")
    national = F.regexp_replace(F.regexp_replace(raw, f"^{_COUNTRY}", ""), r"\D", "")
    return (F.when(kind == "phone", F.regexp_replace(national, "^0+", "")).when(kind.isin(_DIGITS), digits)
            .when(kind.isin("email", "secret"), F.lower(raw)).when(kind == "iban", F.replace(raw, F.lit(" "), F.lit("")))
            .when((kind == "family cyrillic") & raw.rlike(_WOMAN), F.left(raw, F.length(raw) - 1)).otherwise(raw))


def _surrogate(kind: Column, text: Column, key: str, attempt: int) -> Column:
    """A surrogate for a canonical form, from a keyed hash."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.regexp_replace(kind, " [mf]", ""), text, F.lit(attempt)), 512)
    draw = lambda k, n: F.conv(F.substr(digest, F.pmod(k * 3, F.lit(125)) + 1, F.lit(3)), 16, 10).cast("int") % n
    letter = lambda k, first, n: F.char(F.ascii(F.lit(first)) + draw(k, n))
    end = F.when(kind == "email", F.length(text) - F.length(F.substring_index(text, ".", -1))).otherwise(F.length(text))
    start = F.when(kind == "access_key", 4).when(kind == "iban", 2).when(kind == "card", 1).otherwise(0)
    mapped = F.transform(F.split(text, ""), lambda c, k: F.when((k < start) | (k >= end), c)
                         .when(c.rlike("[0-9]"), F.when((kind == "phone") & (k == 0), 2 + draw(k, 8)).otherwise(draw(k, 10)).cast("string"))
                         .when(kind == "secret", letter(k, "a", 6)).when(c.rlike(r"\p{Lu}"), letter(k, "A", 26))
                         .when(c.rlike(r"\p{L}"), letter(k, "a", 26)).otherwise(c))
    plain = F.array_join(mapped, "")
    # the last digit of a card makes the number valid
    digits = F.transform(F.split(F.left(plain, F.length(text) - 1), ""), lambda c, k: F.when((F.length(text) - k) % 2 == 0, F.when(
        c.cast("int") > 4, 2 * c.cast("int") - 9).otherwise(2 * c.cast("int"))).otherwise(c.cast("int")))
    check = (10 - F.aggregate(digits, F.lit(0), lambda a, b: a + b) % 10) % 10
    octets = F.transform(F.split(text, r"\."), lambda x, k: F.when(F.length(x) == 1, 1 + draw(k, 9)).when(
        F.length(x) == 2, 10 + draw(k, 90)).otherwise(100 + draw(k, 155)).cast("string"))
    out = F.when(kind == "card", F.concat(F.left(plain, F.length(text) - 1), check.cast("string"))).when(kind == "ip", F.array_join(octets, ".")).otherwise(plain)
    pick = lambda names, k: F.element_at(F.array(*map(F.lit, names)), draw(F.lit(k), len(names)) + 1)
    more = attempt // 3  # once single names run short, double ones are taken
    for group, names in GIVEN.items():
        out = F.when(kind == f"given {group}", F.concat_ws("-", *[pick(names, k) for k in range(more + 1)])).otherwise(out)
    for script, (first, last) in FAMILY.items():
        name = [F.concat(pick(first, 7 * k), F.lower(pick(first, 7 * k + 1)), pick(last, 7 * k + 2)) for k in range(more + 1)]
        out = F.when(kind == f"family{script}", F.concat_ws("-", *name)).otherwise(out)
    return out


def _as_written(kind: Column, raw: Column, surrogate: Column) -> Column:
    """The surrogate in the format of ``raw``: its separators, country code and capitals."""
    left = lambda k: F.length(F.regexp_replace(F.substr(raw, k + 1), r"\D", ""))
    digits = F.transform(F.split(raw, ""), lambda c, k: F.when(c.rlike("[0-9]") & (left(k) <= F.length(surrogate)), F.substr(
        surrogate, F.length(surrogate) - left(k) + 1, F.lit(1))).otherwise(c))
    letters = F.transform(F.split(raw, ""), lambda c, k: F.when(c.rlike(r"\p{Lu}"), F.upper(F.substr(surrogate, k + 1, F.lit(1))))
                          .otherwise(F.substr(surrogate, k + 1, F.lit(1))))
    before = lambda k: F.length(F.replace(F.substr(raw, F.lit(1), k), F.lit(" "), F.lit("")))
    spaced = F.transform(F.split(raw, ""), lambda c, k: F.when(c == " ", c).otherwise(F.substr(surrogate, before(k) + 1, F.lit(1))))
    return (F.when(kind.isin(_DIGITS), F.array_join(digits, "")).when(kind.isin("email", "secret"), F.array_join(letters, ""))
            .when(kind == "iban", F.array_join(spaced, ""))
            .when((kind == "family cyrillic") & raw.rlike(_WOMAN), F.concat(surrogate, F.lit("а"))).otherwise(surrogate))


def _initial(raw: Column, people: Column, key: str) -> Column:
    """The initial of the surrogate for a given name of the same text, or else a letter from a keyed hash."""
    same = F.filter(people, lambda one: one["given"] & (F.left(one["word"], F.lit(1)) == F.left(raw, F.lit(1))))
    first = F.when(raw.rlike(r"\p{IsCyrillic}"), F.lit("АБВГДЕЖЗИКЛМНОПР")).when(raw.rlike(r"\p{IsGreek}"), F.lit("ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠ")).otherwise(
        F.lit("ABCDEFGHIJKLMNOP"))
    letter = F.substr(first, F.conv(F.left(F.sha2(F.concat_ws("|", F.lit(key), raw), 256), F.lit(1)), 16, 10).cast("int") + 1, F.lit(1))
    return F.concat(F.coalesce(F.left(F.get(same, F.lit(0))["surrogate"], F.lit(1)), letter), F.lit("."))


def surrogate_table(parts: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct ``kind`` and ``raw`` of ``parts``.

    All canonical forms of a kind get different surrogates, none of which is itself a form that
    occurs. Whoever meets a taken one tries again with the next hash; the smallest form keeps it.
    """
    forms = stored(parts.select("kind", "raw", _canonical(F.col("kind"), F.col("raw")).alias("form")).distinct(), "entities")
    group = F.regexp_replace("kind", " [mf]", "")
    real = forms.select(group.alias("group"), F.col("form").alias("surrogate")).distinct()
    open_, given = forms.select("kind", "form").distinct(), None
    for attempt in range(MOST_TRIES + 1):
        made = open_.withColumn("surrogate", _surrogate(F.col("kind"), F.col("form"), key, attempt)).withColumn("group", group)
        if attempt == MOST_TRIES:  # a format with too few values: a name of its own, in brackets
            made = made.withColumn("surrogate", F.concat(F.lit("["), F.sha2(F.concat_ws("|", F.lit(key), "kind", "form"), 256), F.lit("]")))
        taken = real if given is None else real.union(given.select("group", "surrogate"))
        free = made.join(taken, ["group", "surrogate"], "left_anti")
        kept = free.groupBy("group", "surrogate").agg(F.min(F.struct("form", "kind")).alias("first"))
        kept = kept.select("group", "surrogate", "first.form", "first.kind")
        given = stored(kept if given is None else given.unionByName(kept), "surrogates")
        open_ = stored(open_.join(given, ["kind", "form"], "left_anti"), "surrogates-open")
        if open_.isEmpty():
            break
    return (forms.join(given.select("kind", "form", "surrogate"), ["kind", "form"])
            .select("kind", "raw", _as_written(F.col("kind"), F.col("raw"), F.col("surrogate")).alias("surrogate")))


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with surrogates in place of personal data, and ``n_entities``, the number of places.

    Finds e-mail and IP addresses, telephone, card, account and social security numbers,
    access keys, hexadecimal secrets, names after a title or a common given name, and all other
    places of such a name in the same text. A name that is a word too (see WORDS) stays where it
    stands alone at the start of a sentence. Null texts stay null with 0 places. A column named
    ``n_entities`` is replaced.
    """
    found = lambda text: F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    text = F.col(text_column)
    parts = stored(docs.select(F.xxhash64(text).alias("mark"), F.explode(F.flatten(F.transform(found(text), _parts))).alias("part"))
                   .select("mark", "part.*").where("kind IS NOT NULL AND kind <> 'initial'").distinct(), "personal-data")
    table = surrogate_table(parts.select("kind", "raw"), key)
    name = lambda kind, raw: F.concat_ws("|", kind, raw)
    # equal texts share one map; a surrogate depends on kind and form alone, so any map that has it is right
    maps = (parts.join(table, ["kind", "raw"]).groupBy("mark").agg(F.map_from_entries(F.collect_list(
        F.struct(name(F.col("kind"), F.col("raw")), "surrogate"))).alias("by_name"),
        F.array_sort(F.collect_list(F.when(F.col("kind").rlike("^(?:given|family)"), F.struct(
            F.col("raw").alias("word"), "surrogate", F.col("kind").startswith("given").alias("given"))))).alias("people")))
    row = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.xxhash64(text).alias("mark"))
    text = F.col(f"row.`{text_column}`")
    names = F.array_join("people.word", "|")
    alone = F.array_join(F.transform("people.word", lambda word: F.concat(
        F.when(word.isin(WORDS), r"(?<=[\p{Ll}\p{N}],? )").otherwise(""), word)), "|")
    again = F.concat(F.lit(ANY + rf"|(?<![\p{{L}}\p{{N}}])(?:(?:{_INITIAL} )++(?:"), names, F.lit(")|(?:"), names, F.lit(")(?: (?:"), names,
                     F.lit(f")){{1,{MOST_WORDS}}}+|"), alone, F.lit(r")(?![\p{L}\p{N}])"))
    # copies of one text may be many, so their rows are spread over several tasks
    joined = (join_on_hot_key(row, maps, ["mark"], "left", hot=hot_keys(row.select("mark"), ["mark"]))
              .withColumn("pattern", F.when(F.size("people") > 0, again).otherwise(ANY))
              .withColumn("found", F.when(F.col("by_name").isNotNull(), F.regexp_extract_all(text, F.col("pattern"), F.lit(0)))))
    person = lambda x: F.get(F.filter("people", lambda one: one["word"] == x), F.lit(0))["surrogate"]
    new = F.transform("found", lambda x: F.array_join(F.transform(_parts(x), lambda part: F.when(
        part["kind"] == "initial", _initial(part["raw"], F.col("people"), key)).otherwise(F.coalesce(
            F.col("by_name")[name(part["kind"], part["raw"])], F.when(part["kind"].isNotNull(), person(part["raw"])), part["raw"]))), " "))
    between = F.split(text, F.col("pattern"), -1)
    rebuilt = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    columns = [F.when(F.col("found").isNull(), text).otherwise(rebuilt).alias(c) if c == text_column else F.col(f"row.`{c}`")
               for c in docs.columns if c.lower() != "n_entities"]
    return joined.select(*columns, F.greatest(F.coalesce(F.size("found"), F.lit(0)), F.lit(0)).cast("long").alias("n_entities"))


def run_surrogates(spark: SparkSession, source_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with their personal data replaced."""
    return replace_personal_data(read_corpus(spark, source_dir, "documents"), key)
