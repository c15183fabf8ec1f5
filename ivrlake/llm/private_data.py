"""Personal data in texts, replaced by surrogates of the same kind.

Found are e-mail addresses, IPv4 addresses, payment card and account numbers of
13 to 16 digits, phone numbers (with a country code, or as written in North America,
France, Germany and Spain), and names after a title. A surrogate depends on a secret key and the entity, so the same
person, in whatever notation, keeps one surrogate throughout the corpus:

- phone and card numbers change digit by digit and keep their punctuation, a phone its
  country code, a card a valid check digit;
- e-mail addresses move to a reserved domain, IPv4 addresses to a private network, and
  when that is too small to the range reserved for future use or to private IPv6 addresses;
- names keep their title, get an ending that fits it, and stay in their script; where a text
  has a name with a title, the same name without one changes likewise.

A number counts as a card only with a card's first digit and a valid check digit.

All surrogates are compared with each other and with the entities of the corpus; where
two meet, one is drawn again from a larger range, so distinct entities stay distinct. Everything runs on
built-in Spark functions.

A null text stays null, and a text without entities stays as it is. Rows, their order
within equal texts, and extra columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ivrlake.session import checkpoint_dir

# Each pattern first looks at one character, which rules out most places in a text at once.
EMAIL = r"(?=[A-Za-z0-9])(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9](?:[A-Za-z0-9-]{0,62}\.)+[A-Za-z]{2,24}(?![A-Za-z0-9])"
IPV4 = r"(?=[0-9])(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
CARD = r"(?=[0-9])(?<![0-9A-Za-z])[0-9]{4}(?:(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,4}|[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9A-Za-z])"
#: What isn't around a national number without brackets: more of a number, an amount's sign, a name's or address's parts.
_ALONE, _ENDS = r"(?<![0-9A-Za-z+_#$€£]|[0-9][.,:-])(?<!ISBN.{0,5})", r"(?![0-9A-Za-z_]|[.,-][0-9])"
#: French numbers in pairs, German ones with an area code, Spanish ones, and unbroken ones.
NATIONAL = (
    rf"(?=0){_ALONE}0[1-9](?:[ .-][0-9]{{2}}){{4}}{_ENDS}"
    rf"|(?=[0(]){_ALONE}(?:\(0[1-9][0-9]{{1,4}}\) ?|0[1-9][0-9]{{1,4}}(?: ?[/-] ?| ))(?:[0-9]{{6,8}}|[0-9]{{3,4}} [0-9]{{3,5}}|[0-9]{{2}}(?: [0-9]{{2}}){{2,3}}){_ENDS}"
    rf"|(?=[6-9]){_ALONE}(?<![0-9] )(?:[67][0-9]{{2}}(?: [0-9]{{2}}){{3}}|[89][0-9] [0-9]{{3}} [0-9]{{2}} [0-9]{{2}}|[89][0-9]{{2}}(?: [0-9]{{2}}){{3}}){_ENDS}"
    rf"|(?=[0-9]){_ALONE}(?:0[1-9][0-9]{{8,10}}|(?<!/)(?!214748364[78]|429496729[56])1?[2-9][0-8][0-9][2-9][0-9]{{6}}){_ENDS}"
    # Nine digits in a row or by threes are a phone number only after a word that says so.
    rf"|(?=[6-9])(?<=(?:[Tt]el|[Tt]fno|[Tt]eléfono|[Mm]óvil)[.:]{{0,2}} ?)[6-9][0-9]{{2}} ?[0-9]{{3}} ?[0-9]{{3}}{_ENDS}"
)
PHONE = (
    r"(?=[0-9+(])(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
    r"|(?=\+)(?<![0-9A-Za-z+])\+33[ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?[0-9]{2}){4}(?![0-9A-Za-z])"
    r"|(?=\+)(?<![0-9A-Za-z+])\+49[ .-]?\(0\) ?[1-9][0-9]{1,4}[ /-]?[0-9]{3,4} ?[0-9]{3,5}(?![0-9A-Za-z])"
    r"|(?=\+)(?<![0-9A-Za-z+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,5}(?![0-9A-Za-z])"
    rf"|{NATIONAL}"
)
#: Titles of men and of women in the languages covered.
MEN = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
WOMEN = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
NAME = rf"(?=[{''.join(sorted({t[0] for t in MEN + WOMEN}))}])(?<!\p{{L}})(?:{'|'.join(sorted(MEN + WOMEN, key=len, reverse=True))})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?(?!\p{{L}})"
ENTITY = "|".join((EMAIL, IPV4, CARD, PHONE, NAME))

#: Syllables of made-up names, by script.
LATIN = ("ba", "be", "da", "do", "fe", "ga", "ka", "la", "li", "ma", "mi", "na", "ne", "ra", "ro", "sa")
CYRILLIC = ("ба", "бе", "да", "до", "фе", "га", "ка", "ла", "ли", "ма", "ми", "на", "не", "ра", "ро", "са")


def _may_have_entity(text: Column) -> Column:
    """True for every text with an entity and for few others; much faster than the patterns."""
    title = rf"(?=[{''.join(sorted({t[0] for t in MEN + WOMEN}))}])(?:{'|'.join(MEN + WOMEN)})\.? \p{{Lu}}"
    return F.coalesce(text.contains("@") | text.rlike(r"[0-9][^\p{L}]{5}") | text.rlike(title), F.lit(False))


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def _kind(found: Column) -> Column:
    return (
        F.when(found.contains("@"), "email").when(found.rlike(f"^(?:{IPV4})$"), "ip").when(found.rlike(f"^(?:{CARD})$"), "card")
        .when(found.rlike(r"^\p{L}"), "name").otherwise("phone")
    )


def _is_one(kind: Column, found: Column) -> Column:
    """False for other long numbers, such as bar codes and times, that look like a card's."""
    digits = _digits(found)
    valid = _check_digit(F.left(digits, F.length(digits) - 1)) == F.right(digits, F.lit(1))
    return (kind != "card") | (digits.rlike("^[2-6]") & valid)


def _entity(kind: Column, found: Column) -> Column:
    """What all notations of an entity have in common."""
    return (
        F.when(kind == "email", F.lower(found)).when(kind == "ip", found).when(kind == "card", _digits(found))
        .when(kind == "phone", F.right(F.regexp_replace(_digits(F.regexp_replace(found, r"^\+(?:33|34|49)", "")), "^0", ""), F.lit(10)))
        .otherwise(F.regexp_replace(found, r"^(\p{L}+)\.", "$1"))
    )


def _number(digest: Column, i: Column, below: int) -> Column:
    """The i-th (from 0) of 32 numbers in a digest, reduced to 0 ... below - 1."""
    return F.conv(F.substr(digest, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int") % below


def _random(digest: Column, length: Column, alphabet: str) -> Column:
    letters = F.lit(alphabet)
    return F.array_join(F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.substr(letters, _number(digest, i, len(alphabet)) + 1, F.lit(1))), "")


def _check_digit(digits: Column) -> Column:
    """Luhn's check digit for the digits before it."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def _name(digest: Column, entity: Column, attempt: Column) -> Column:
    """A title with as many made-up names as before, in the same script; each attempt adds a syllable."""
    words = F.split(entity, " ")
    woman = F.regexp_replace(words[0], r"\.", "").isin(*WOMEN)
    cyrillic = entity.rlike(r"\p{IsCyrillic}")

    def made_up(k: Column) -> Column:
        part = lambda syllables: F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda i: F.element_at(F.array(*map(F.lit, syllables)), _number(digest, k * (attempt + 4) + i, 16) + 1)), ""))
        latin = F.concat(part(LATIN), F.when(woman, "na").otherwise("no"))
        return F.when(cyrillic, F.concat(part(CYRILLIC), F.when(woman, "на").otherwise("н"))).otherwise(latin)

    return F.concat_ws(" ", words[0], F.transform(F.sequence(F.lit(1), F.size(words) - 1), made_up))


def _surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), kind, entity, attempt.cast("string")), 256)
    size, digits = F.length(entity), "0123456789"
    ip = lambda first, n: F.concat_ws(".", first, *(_number(digest, F.lit(i), 256).cast("string") for i in range(n)))
    card = F.concat(F.left(entity, F.lit(1)), _random(digest, size - 2, digits))
    return (
        F.when(kind == "email", F.concat(_random(digest, F.least(F.instr(entity, "@") - 1, F.lit(16)), "abcdefghijklmnopqrstuvwxyz"),
                                         F.lit("@"), F.right(digest, F.lit(10)), F.lit(".example.com")))
        .when((kind == "ip") & (attempt < 2), ip(F.lit("10"), 3))
        .when((kind == "ip") & (attempt < 8), ip((_number(digest, F.lit(3), 15) + 240).cast("string"), 3))
        .when(kind == "ip", F.concat(F.lit("fd"), F.substr(digest, F.lit(1), F.lit(2)), *(F.concat(F.lit(":"), F.substr(digest, F.lit(3 + 4 * i), F.lit(4))) for i in range(7))))
        .when(kind == "card", F.concat(card, _check_digit(card)))
        .when(kind == "phone", F.concat(F.lit("5"), _random(digest, size - 1, digits)))
        .otherwise(_name(digest, entity, attempt))
    )


def _written(kind: Column, found: Column, surrogate: Column) -> Column:
    """The surrogate in the notation of the text: its digits, from the right, in place of the old ones."""
    letters = F.filter(F.split(found, ""), lambda c: c != "")
    later = lambda i: F.length(_digits(F.substr(found, i + 2, F.length(found))))
    digit = lambda i: F.substr(surrogate, F.length(surrogate) - later(i), F.lit(1))
    redone = F.transform(letters, lambda c, i: F.when(c.rlike("[0-9]") & (later(i) < F.length(surrogate)), digit(i)).otherwise(c))
    named = F.concat(F.regexp_extract(found, r"^\p{L}+\.?", 0), F.regexp_extract(surrogate, r"^\p{L}+(.*)$", 1))
    return F.when(kind.isin("phone", "card"), F.array_join(redone, "")).when(kind == "name", named).otherwise(surrogate)


def _without_titles(names: DataFrame) -> DataFrame:
    """For each text, its names' words and what takes their place where they stand alone."""
    words = lambda c: F.slice(F.split(c, " "), F.lit(2), F.lit(2))
    pairs = F.explode(F.arrays_zip(words("entity").alias("old"), words("surrogate").alias("new")))
    each = names.select("_text", pairs.alias("w")).groupBy("_text", "w.old").agg(F.min("w.new").alias("new"))
    return each.groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("old", "new"))).alias("_words"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct (``kind``, ``entity``) its own ``surrogate``, none of which is an entity itself."""
    given = entities.distinct().withColumn("attempt", F.lit(0))
    while True:
        given = given.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key)).checkpoint()
        first = given.groupBy("kind", "surrogate").agg(F.count("*").alias("n"), F.min("entity").alias("first"))
        real = given.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        clashes = first.join(real, ["kind", "surrogate"], "left").where("n > 1 or real").checkpoint()
        if clashes.isEmpty():
            return given.drop("attempt")
        again = F.coalesce(F.col("real") | (F.col("entity") != F.col("first")), F.col("n").isNotNull() & (F.col("entity") != F.col("first")), F.lit(False))
        given = given.join(clashes, ["kind", "surrogate"], "left").select(
            "kind", "entity", (F.col("attempt") + again.cast("int")).alias("attempt")
        )


def replace_private_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The same rows with the personal data in ``text`` replaced."""
    checkpoint_dir(docs.sparkSession)
    # Most texts hold no entity; only the others are joined with their replacements.
    likely = _may_have_entity(F.col(text))
    affected = docs.where(likely).withColumn("_text", F.xxhash64(text))
    found = (
        affected.select("_text", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))).alias("found")).distinct()
        .withColumn("kind", _kind(F.col("found"))).withColumn("entity", _entity(F.col("kind"), F.col("found")))
        .where(_is_one(F.col("kind"), F.col("found"))).checkpoint()
    )
    surrogates = assign_surrogates(found.select("kind", "entity"), key)
    given = found.join(surrogates, ["kind", "entity"]).checkpoint()
    new = (
        given.groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("found", _written(F.col("kind"), F.col("found"), F.col("surrogate"))))).alias("_new"))
        .join(_without_titles(given.where("kind = 'name'")), "_text", "left").checkpoint()
    )
    between, entities = F.split(text, ENTITY, -1), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    parts = lambda gap: F.regexp_extract_all(gap, F.lit(r"\p{L}+|[^\p{L}]+"), F.lit(0))
    renamed = lambda gap: F.array_join(F.transform(parts(gap), lambda w: F.coalesce(F.element_at("_words", w), w)), "")
    plain = lambda gap: F.when(F.col("_words").isNull(), gap).otherwise(renamed(gap))
    pieces = F.zip_with(between, entities, lambda gap, old: F.concat(plain(gap), F.coalesce(F.element_at("_new", old), old, F.lit(""))))
    changed = F.when(F.col("_new").isNull(), F.col(text)).otherwise(F.array_join(pieces, ""))
    replaced = affected.join(new, "_text", "left").withColumn(text, changed).select(*docs.columns)
    return docs.where(~likely).unionByName(replaced)
