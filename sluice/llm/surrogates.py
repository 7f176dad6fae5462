"""Personal data replaced by consistent surrogates.

Patterns find e-mail and IP addresses, phone, card and bank account numbers, access
keys, and names: after a title, or a common given name with a surname. Each distinct
value gets one surrogate, drawn from a keyed hash of the value, so the same person or
account stays recognisable as one across the corpus while nobody without the key can
lead it back. A surrogate
has the type and format of what it replaces: card numbers keep their issuer's
digit and pass the check-digit test, names keep gender and script, and numbers
their separators.

Draws are checked: a surrogate that two values would share, or that stands in the
corpus as a real value, is drawn anew for all but one, until all differ.

A name found in a text is also replaced where it stands there again without title: the
full name anywhere, a single word of it only where it can't be an ordinary word. That
is, it isn't followed by another capitalised word ("Brown University"), isn't a
function word, and doesn't stand in the same text in lower case.

Only built-in functions are used. The patterns pass over each text once. Texts without
personal data are never shuffled.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_rules import STOP_WORDS
from sluice.llm.texts import free_name, staged
from sluice.sources.tables import read_table

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IPV4 = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
#: Country codes whose numbers have a fixed count of further digits. Other numbers
#: have 15 digits at most, and no group that starts an address.
_FIXED = {10: "1|7|44|91", 9: "33|34", 11: "86"}
PHONE = (
    r"(?<![\w+])\+(?:(?:"
    + "|".join(rf"(?:{codes})(?:[ .()-]{{0,2}}\d){{{n}}}" for n, codes in _FIXED.items())
    + r")(?!\d)|\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}"
    + rf"(?:[ .-]?(?!{IPV4})\d{{2,4}}){{1,4}}(?!\d)(?<!{r'\d[ .()-]{0,2}' * 15}\d))"
)
#: Numbers written without country code: three, three and four digits, or a leading 0.
NATIONAL = (
    r"(?<![\w.+-])(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    r"|0(?=(?: ?\d){8,10}(?!\d))\d{1,4}(?: \d{2,4}){2,4}|0(?=(?:-?\d){8,10}(?!\d))\d{1,4}(?:-\d{2,4}){2,4})(?![\w-]|\.\d)"
)
IPV6 = (
    r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=[0-9A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"
)
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?:" + "|".join(
    rf"(?<=(?:{countries})\d\d)(?: ?[A-Z0-9]){{{n - 4}}}"
    for n, countries in {
        15: "NO", 16: "BE", 18: "DK|FI|NL", 20: "AT|EE|LT|LU", 21: "CH|HR|LI|LV", 22: "BG|DE|GB|IE", 23: "AE|GI|IL",
        24: "CZ|ES|RO|SA|SE|SK", 25: "PT", 26: "IS|TR", 27: "FR|GR|IT|MC|SM", 28: "CY|HU|PL", 29: "BR|UA", 31: "MT",
    }.items()
) + r")(?!\w)"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?!\w)"
ACCESS_KEY = r"(?<!\w)(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w)"
#: Titles in several languages, by the gender they tell.
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Господин", "Sir", "Lord", "Mister"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа", "Madam", "Lady", "Dame"]
OTHER_TITLES = ["Dr", "Prof", "Doctor", "Professor", "Доктор", "Профессор"]
TITLE = rf"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)})\.?"
#: Common given names, which tell a person without title when a surname follows.
MALE_NAMES = (
    "James John Robert Michael William David Richard Thomas Daniel Matthew Peter Hans Jürgen Klaus Wolfgang "
    "Pierre Jacques François Carlos José Juan Miguel Иван Сергей Дмитрий Александр Γιώργος Γιάννης Νίκος"
).split()
FEMALE_NAMES = (
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Anna Emma Laura Ursula Sabine Monika "
    "Marie Françoise Carmen Pilar Lucía Ольга Наталья Елена Мария Анна Ελένη Μαρία Κατερίνα"
).split()
#: Words that make a place or an institution of the name before them.
PLACES = "Street Road Avenue Square Bridge River Island Park County University College School Church Hospital Prize".split()
NAME = (
    rf"(?<!\w){TITLE}(?: {TITLE}(?= ))* \p{{Lu}}[\p{{L}}'-]++(?: \p{{Lu}}[\p{{L}}'-]++)?"
    rf"|(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(MALE_NAMES + FEMALE_NAMES)}) (?!(?:{'|'.join(PLACES)})\b)\p{{Lu}}[\p{{L}}'-]++(?! \p{{Lu}})"
)
PERSONAL = "|".join([EMAIL, IPV4, IPV6, IBAN, PHONE, NATIONAL, CARD, ACCESS_KEY, NAME])

#: Syllables of made-up names, by script, and endings that tell the gender.
SYLLABLES = {
    "latin": "ba be da do fe ga ha jo ka la le ma me na no pa ra ro sa ta te va we za".split(),
    "cyrillic": "ба бе да до фе га ха жо ка ла ле ма ме на но па ра ро са та те ва ве за".split(),
    "greek": "βα βε δα δο φε γα χα ζο κα λα λε μα με να νο πα ρα ρο σα τα τε θα θε ξα".split(),
}
ENDINGS = {
    "latin": {"male": "n", "female": "lia", "given": "r", "surname": "s"},
    "cyrillic": {"male": "н", "female": "лия", "given": "р", "surname": "с"},
    "greek": {"male": "ν", "female": "λια", "given": "ρ", "surname": "ς"},
}
#: The session setting that holds the key.
KEY_SETTING = "spark.sluice.surrogates.key"
MAX_DRAWS = 60


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _weighted_sum(digits: Column) -> Column:
    """The check-digit sum: from the right, every second digit counts double, less
    nine if that is over nine."""

    def value(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (i % 2 + 1)
        return twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)


def _remainder(account: Column) -> Column:
    """A bank account number modulo 97, its first four characters last; 1 if it is valid."""

    def step(left: Column, char: Column) -> Column:
        digit = char.try_cast("int")
        return F.when(digit.isNotNull(), left * 10 + digit).otherwise(left * 100 + F.ascii(char) - 55) % 97

    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), step)


def kind_of(match: Column) -> Column:
    """What a match is; null for numbers that only look like cards or addresses."""
    parts = F.transform(F.split(match, r"\."), lambda x: x.cast("int") <= 255)
    return (
        F.when(match.contains("@"), "email")
        .when(match.rlike(f"^{IPV4}$"), F.when(F.forall(parts, lambda ok: ok), "ip"))
        .when(match.rlike(f"^(?:{IPV6})$"), "ip6")
        .when(match.rlike(f"^(?:{IBAN})$"), F.when(_remainder(F.replace(match, F.lit(" "), F.lit(""))) == 1, "iban"))
        .when(match.startswith("+") | match.rlike(f"^(?:{NATIONAL})$"), "phone")
        .when(match.rlike(f"^{ACCESS_KEY}$") & ~match.rlike(r"^\d+$"), "key")
        .when(match.rlike(r"^\d"), F.when(_weighted_sum(_digits(match)) % 10 == 0, "card"))
        .otherwise("name")
    )


def _pieces(match: Column, kind: Column) -> Column:
    """The parts of a match that have surrogates of their own: a name's words, each
    with its role; anything else is one part. A title has no role and stays."""
    words = F.split(match, " ")

    def tells(titles: list[str], names: list[str]) -> Column:
        return match.rlike(rf"^(?:{'|'.join(titles)})[. ]|^(?:{TITLE} )*(?:{'|'.join(names)}) ")

    gender = F.when(tells(FEMALE_TITLES, FEMALE_NAMES), "female").when(tells(MALE_TITLES, MALE_NAMES), "male").otherwise("given")

    def part(word: Column, i: Column) -> Column:
        role = F.when(i == F.size(words) - 1, "surname").when(~word.rlike(f"^{TITLE}$"), gender)
        return F.struct(i.alias("part"), role.alias("kind"), word.alias("value"))

    named = F.transform(words, part)
    whole = F.array(F.struct(F.lit(0).alias("part"), kind.alias("kind"), match.alias("value")))
    return F.when(kind == "name", named).otherwise(whole)


def _canonical(kind: Column, value: Column) -> Column:
    """One spelling for all ways to write a value."""
    joined = F.when(kind == "iban", F.replace(value, F.lit(" "), F.lit(""))).when(kind.isin("phone", "card"), _digits(value))
    return joined.when(kind.isin("key", "ip"), value).otherwise(F.lower(value))


def _draw(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The surrogate of a canonical value at one attempt."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, value, F.lit(str(attempt))), 512)

    def number(i: Column) -> Column:
        return F.conv(F.substr(seed, (i % 62) * 2 + 1, F.lit(4)), 16, 10).cast("int")

    def like(text: Column, letters: Column, kept: int = 0, skip: int = 0) -> Column:
        """Digits for digits and letters for letters, but for the first ``kept``."""

        def other(char: Column, i: Column) -> Column:
            drawn = number(i + skip)
            start = F.when(char.rlike("[a-z]"), 97).when(char.rlike("[A-Z]"), 65)
            swapped = F.when(char.rlike("[0-9]"), (drawn % 10).cast("string")).when(
                start.isNotNull(), F.char(start + drawn % letters)
            )
            return F.when(i < kept, char).otherwise(F.coalesce(swapped, char))

        return F.array_join(F.transform(F.split(text, ""), other), "")

    all_, hex_ = F.lit(26), F.lit(6)
    more = str(attempt) if attempt > 3 else ""
    mailbox, host = F.substring_index(value, "@", 1), F.substring_index(F.substring_index(value, "@", -1), ".", 1)
    octets = [(number(F.lit(i)) % 254 + 1).cast("string") for i in range(3)]
    body = like(F.expr("left(value, length(value) - 1)"), all_, 1)
    check = (10 - _weighted_sum(F.concat(body, F.lit("0"))) % 10) % 10

    account = like(F.substring(value, 5, 40), all_)
    country = F.substring(value, 1, 2)
    checked = F.lpad((98 - _remainder(F.concat(country, F.lit("00"), account))).cast("string"), 2, "0")
    groups = [F.lower(F.conv(F.substr(seed, F.lit(4 * i + 1), F.lit(4)), 16, 16)) for i in range(6)]

    def name(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        drawn = [F.element_at(syllables, number(F.lit(i)) % len(SYLLABLES[script]) + 1) for i in range(4 + attempt // 4)]
        ending = reduce(lambda a, k: F.when(kind == k, ENDINGS[script][k]).otherwise(a), ENDINGS[script], F.lit(""))
        return F.concat(*drawn, ending)

    return (
        F.when(kind == "email", F.concat(like(mailbox, all_), F.lit(more + "@"), like(host, all_, skip=29), F.lit(".example.com")))
        .when(kind == "ip", F.concat_ws(".", (number(F.lit(9)) % 15 + 240).cast("string"), *octets))
        .when(kind == "ip6", F.concat_ws(":", F.lit("2001:db8"), *groups))
        .when(kind == "iban", F.concat(country, checked, account))
        .when(kind == "phone", like(value, all_, 1))
        .when(kind == "card", F.concat(body, check.cast("string")))
        .when(kind == "key", F.when(value.startswith("AKIA"), like(value, all_, 4)).otherwise(like(value, hex_)))
        .when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic"))
        .when(value.rlike(r"\p{IsGreek}"), name("greek"))
        .otherwise(name("latin"))
    )


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for distinct ``values (kind, value)``: no two values of
    a kind share a surrogate, and none is itself among the values."""
    left, done = values, None
    for attempt in range(MAX_DRAWS):
        drawn = left.withColumn("surrogate", _draw(F.col("kind"), F.col("value"), key, attempt))
        free = drawn.join(values.toDF("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        if done is not None:
            free = free.join(done.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = staged(free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")), "surrogates")
        won = won.select("kind", "value", "surrogate")
        done = won if done is None else done.union(won)
        left = staged(left.join(won, ["kind", "value"], "left_anti"), "values-left")
        if left.isEmpty():
            return done
    raise ValueError("some values have no free surrogate of their format")


def _written_like(value: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate with the separators or capitals of the value it replaces."""
    spaced = F.array_join(
        F.transform(
            F.split(value, ""),
            lambda char, i: F.when(
                char.rlike("[0-9]"), F.substr(surrogate, F.length(_digits(F.substr(value, F.lit(1), i + 1))), F.lit(1))
            ).otherwise(char),
        ),
        "",
    )
    grouped = F.array_join(
        F.transform(
            F.split(value, ""),
            lambda char, i: F.when(
                char != " ", F.substr(surrogate, F.length(F.replace(F.substr(value, F.lit(1), i + 1), F.lit(" "), F.lit(""))), F.lit(1))
            ).otherwise(char),
        ),
        "",
    )
    return F.when(kind.isin("phone", "card"), spaced).when(kind == "iban", grouped).when(kind.isin(*ENDINGS["latin"]), F.initcap(surrogate)).otherwise(surrogate)


def _in_pieces(text: Column) -> Column:
    """The text cut at its personal data: what stands before the first match, the match,
    what follows it, the next match, and so on. The cuts are marked with a hash of the
    text, which no text holds."""
    mark = F.concat(F.lit("\ue000"), F.hex(F.xxhash64(text)), F.lit("\ue000"))
    return F.split(F.regexp_replace(text, F.lit(PERSONAL), F.concat(mark, F.lit("$0"), mark)), mark, -1)


def _without(done: Column, name: Column) -> Column:
    """``done (text, n)`` with the name replaced where it stands without title."""
    text, written = done["text"], name["written"]

    def standing(word: Column) -> Column:
        return F.concat(F.lit(r"(?<![\p{L}\p{N}_])\Q"), word, F.lit(r"\E(?![\p{L}\p{N}_])"))

    full, small = written.contains(" "), F.lower(written)
    ordinary = small.isin(STOP_WORDS) | (text.contains(small) & F.rlike(text, standing(small)))
    sought = F.concat(standing(written), F.when(full, "").otherwise(r"(?! \p{Lu})"))
    more = F.regexp_count(text, sought).cast("long")
    changed = F.struct(F.regexp_replace(text, sought, name["new"]).alias("text"), (done["n"] + more).alias("n"))
    return F.when(text.contains(written) & (full | ~ordinary), changed).otherwise(done)


def replace_personal(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The rows with personal data in the text replaced, and ``n_replaced``, the number
    of replacements; a full name is one. Null texts stay null. Other columns are kept as
    they are."""
    row, pieces = free_name(docs, "row"), free_name(docs, "pieces")
    others = [c for c in docs.columns if c != text_col and c.lower() != "n_replaced"]
    cut = docs.select(*others, F.monotonically_increasing_id().alias(row), _in_pieces(F.col(text_col)).alias(pieces))
    cut = staged(cut, "texts-in-pieces")
    found = F.coalesce(F.size(pieces) > 1, F.lit(False))
    matches = F.filter(pieces, lambda piece, i: i % 2 == 1)
    mentions = (
        cut.where(found)
        .select(F.col(row).alias("row"), F.posexplode(matches).alias("place", "match"))
        .withColumn("kind", kind_of(F.col("match")))
        .select("row", "place", F.inline(_pieces(F.col("match"), F.col("kind"))))
        .withColumn("written", F.col("value"))
        .withColumn("value", _canonical(F.col("kind"), F.col("value")))
    )
    mentions = staged(mentions, "mentions")
    values = staged(mentions.where("kind is not null").select("kind", "value").distinct(), "values")
    known = assign_surrogates(values, key)
    new = F.coalesce(_written_like(F.col("written"), F.col("kind"), F.col("surrogate")), F.col("written"))
    named = F.coalesce(F.col("kind").isin(*ENDINGS["latin"]), F.lit(False))
    by_place = (
        mentions.join(known, ["kind", "value"], "left")
        .groupBy("row", "place")
        .agg(
            F.sort_array(F.collect_list(F.struct("part", "written", new.alias("new"), named.alias("named")))).alias("parts"),
            F.max(F.col("surrogate").isNotNull()).alias("changed"),
        )
        .withColumn("name", F.filter("parts", lambda part: part["named"]))
    )

    def entry(written: Column, new: Column) -> Column:
        return F.struct((-F.length(written)).alias("order"), written.alias("written"), new.alias("new"))

    whole = F.array(entry(F.array_join("name.written", " "), F.array_join("name.new", " ")))
    words = F.transform("name", lambda part: entry(part["written"], part["new"]))
    # one row for each text, with as many entries as the text has matches
    by_text = by_place.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("place", F.array_join("parts.new", " ").alias("new"))))["new"].alias("new"),
        F.count_if("changed").alias("n_changed"),
        F.flatten(F.collect_list(F.when(F.size("name") > 0, F.concat(whole, words)))).alias("names"),
    )
    # longer names first, so that a full name is replaced as one
    by_text = by_text.select("row", F.struct("new", "n_changed", F.sort_array(F.array_distinct("names")).alias("names")).alias("_found"))
    filled = F.transform(pieces, lambda piece, i: F.when(i % 2 == 1, F.get("_found.new", F.floor(i / 2).cast("int"))).otherwise(piece))
    start = F.struct(F.array_join(filled, "").alias("text"), F.col("_found.n_changed").alias("n"))
    done = F.aggregate("_found.names", start, _without)
    hit = cut.where(found).join(by_text.withColumnRenamed("row", row), row)
    hit = hit.select(*others, F.inline(F.array(done)).alias(text_col, "n_replaced"))
    clean = cut.where(~found).select(*others, F.get(pieces, F.lit(0)).alias(text_col), F.lit(0).cast("long").alias("n_replaced"))
    return clean.unionByName(hit)


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with surrogates in place of personal data.

    The key is read from the session setting ``KEY_SETTING``. Without one, a random key
    is drawn, so surrogates differ from run to run.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return replace_personal(docs, key).select("doc_id", "text", "n_replaced")
