"""Replace personal data in texts by keyed surrogates of the same type.

Detected are e-mail addresses, phone numbers, IPv4 addresses, payment cards,
access keys, values after markers such as ``password=``, and names: all words
that follow a title, or a common given name and up to three words after it. Their
other mentions in the same text are replaced too. Each gets a replacement drawn from a keyed digest of its value:

- format: digits stay digits, letters keep their case, punctuation stays; a
  phone keeps its country code, a card its first digit and a valid check digit,
  an access key its prefix, an address its top-level domain;
- gender and script: titles, initials and particles such as "von" stay, a name
  keeps its last letter, and letters are replaced within their script, vowels by
  vowels;
- coreference: one value has one surrogate in all documents, however a phone or
  card number is spaced, with or without its country code, and whatever case an
  address or a name has;
- distinctness: over all values of the corpus, surrogates that coincide with
  one another or with a real value are drawn again until none does.

Only DataFrame functions are used, so texts never leave the JVM. The key is a
secret: who has it can test guesses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import staged

TITLES = "Dr|Prof|Mr|Mrs|Ms|Herr|Herrn|Frau|Monsieur|Madame|Señor|Señora|г-н|г-жа"
#: Common given names in the languages of the corpora, without those that are also everyday words.
GIVEN_NAMES = (
    "James|John|Robert|Michael|David|William|Richard|Joseph|Thomas|Christopher|Daniel|Matthew|Anthony|Andrew|Edward|Brian|Kevin|"
    "Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Nancy|Margaret|Emily|Laura|Emma|"
    "Peter|Hans|Klaus|Jürgen|Wolfgang|Stefan|Andreas|Markus|Lukas|Anna|Sabine|Monika|Petra|Ursula|Claudia|Julia|Katharina|"
    "Pierre|Jean|Philippe|Nicolas|François|Jacques|Camille|Nathalie|Isabelle|Sophie|Céline|Élodie|"
    "Juan|Carlos|José|Javier|Miguel|Alejandro|Antonio|Pablo|María|Carmen|Lucía|Isabel|Ana|"
    "Иван|Пётр|Сергей|Алексей|Дмитрий|Анна|Мария|Ольга|Елена|Наталья"
)
MARKERS = "password|passwd|secret|token|api_key|apikey"
#: These also stand before a colon in prose.
WORDS_TOO = "secret|token"
#: One character class for all parts of the domain: a repeated group would need a stack frame for each part.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
IP = r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
#: With a country code; by three, three and four digits; then the national forms of France, Germany and Britain, and Spain.
PHONE = "|".join(
    [
        r"\+[1-9](?:[ .()/-]{0,3}\d){8,14}",
        r"\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}",
        r"\(?[2-9]\d{2}\)?[ .-]?[2-9]\d{6}",
        r"0[1-9](?:[ .-]?\d{2}){4}",
        r"\(?0[1-9]\d{1,3}\)?[ /-]{1,3}\d(?:[ -]?\d){5,8}",
        r"01[5-7]\d{8,9}",
        r"[6-9]\d{2}(?:[ -]\d{3}){2}",
        r"[6-9]\d{2}(?:[ -]\d{2}){3}",
        r"[67]\d{8}",
    ]
)
#: Country codes have one to three digits; which ones are shorter than three is fixed.
COUNTRY_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CARD = r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}"
#: After a colon stands prose as well, so short words there are none, nor unquoted ones without a digit after the markers that are words.
SECRET = (
    rf"(?:(?<=\b(?i:{MARKERS}) ?= ?[\"']?)[^\s\"']+|(?<=\b(?i:{MARKERS}) ?: ?[\"'])[^\s\"']{{6,}}"
    rf"|(?<=\b(?i:{MARKERS}) ?: ?)(?:(?<!\b(?i:{WORDS_TOO}) ?: ?)|(?=[^\s\"'\d]*+\d))[^\s\"']{{6,}})"
)
#: A value starts and ends at a word boundary of its own.
ENTITY = rf"(?<![\p{{L}}\d_.%+-])(?:{EMAIL}|{ACCESS_KEY}|{IP}|{CARD}|{PHONE}|{SECRET})(?![\p{{L}}\d_])"
_PARTICLES = r"(?:(?:von|vom|van|der|den|ter|zu|zum|zur|de|del|della|di|da|dos|du|la|las|los|le|y|bin|al|el) |[dl]['’]){0,4}"
_NAME_PART = rf"{_PARTICLES}(?:\p{{Lu}}\.|\p{{Lu}}['’]?\p{{L}}+(?:['’-]\p{{Lu}}\p{{L}}+)*)"
#: What follows a title; no name has more than thirty words.
TITLED = rf"(?<!\p{{L}})(?:{TITLES})(?:\.\s?|\s)(?:(?:Dr|Prof)\.? ?)*({_NAME_PART}(?: {_NAME_PART}){{0,29}})(?!\p{{L}})"
UNTITLED = rf"(?<!\p{{L}})(?=\p{{Lu}})((?:{GIVEN_NAMES})(?: {_NAME_PART}){{1,3}})(?!\p{{L}})"
#: Texts without any of this hold no entity and skip the search.
HINT = rf"[0-9@]|(?i:{MARKERS})|{TITLES}|(?<!\p{{L}})(?=\p{{Lu}})(?:{GIVEN_NAMES}) "

#: Per script: which letters are vowels, what replaces vowels, and what replaces all others.
SCRIPTS = {
    "Latin": ("aeiouà-æè-ïò-öù-üāăąēĕėęěīĭįıōŏőūŭůűų", "aeiou", "bdfglmnprst"),
    "Cyrillic": ("аеёиоуыэюяіїє", "аеиоу", "бвдлмнрст"),
    "Greek": ("αάεέηήιίϊΐοόυύϋΰωώ", "αειου", "βγδκλμνπρστ"),
    "Arabic": ("اويى", "اوي", "بتدرسعفلمن"),
    "Hebrew": ("אוי", "אוי", "בגדהלמנרשת"),
    "Han": ("", "", "王李张刘陈杨赵黄周吴"),
    "Hangul": ("", "", "김이박최정강조윤장임"),
    "Hiragana": ("あいうえお", "あいうえお", "かきさたなはまやらわ"),
    "Katakana": ("アイウエオ", "アイウエオ", "カキサタナハマヤラワ"),
}
_DIGEST_BYTES = 64


def name_words(text: Column) -> Column:
    """The words of all names in a text, in the cases in which they may return."""
    names = F.concat(*(F.regexp_extract_all(text, F.lit(form), F.lit(1)) for form in (TITLED, UNTITLED)))
    words = F.transform(names, lambda name: F.regexp_extract_all(name, F.lit(r"\p{Lu}\p{L}+"), F.lit(0)))
    return F.array_distinct(F.flatten(F.transform(F.flatten(words), lambda w: F.array(w, F.upper(w), F.initcap(w)))))


def pattern(text: Column) -> Column:
    """What to replace in a text: entities, and each mention of its names, also with a genitive s."""
    names = F.array_join(name_words(text), "|")
    mention = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\d_])(?=\p{Lu})(?:"), names, F.lit(r")(?=s?(?![\p{L}\d_]))"))
    return F.when(names != "", mention).otherwise(F.lit(ENTITY))


def entities(text: Column) -> Column:
    """All personal data of a text in order, with repeats."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, pattern(text), F.lit(0))).otherwise(F.array().cast("array<string>"))


def described(found: DataFrame) -> DataFrame:
    """``found`` (entity, named) with its ``kind`` and ``value``: what all spellings of one entity have in common."""
    whole = lambda pattern: F.col("entity").rlike(f"^(?:{pattern})$")
    kind = F.when(F.col("named"), "name").when(whole(EMAIL), "email").when(whole(ACCESS_KEY), "key").when(whole(IP), "ip").when(whole(CARD), "card")
    kind = kind.when(whole(PHONE), "phone").otherwise("secret")
    digits = F.regexp_replace("entity", r"\D", "")
    # neither the country code nor the zero that stands in its place belongs to the number itself
    phone = F.regexp_replace(F.regexp_replace("entity", f"^{COUNTRY_CODE}", ""), r"^\D*0|\D", "")
    of = F.col("kind")
    value = F.when(of == "email", F.lower("entity")).when(of == "card", digits).when(of == "phone", phone)
    value = value.when(of == "name", F.initcap("entity")).otherwise(F.col("entity"))
    return found.withColumn("kind", kind).withColumn("value", value)


def _draw(digest: Column, place: Column) -> Column:
    """A number from 0 to 255 for each place of a value."""
    return F.conv(F.substring(digest, 1 + 2 * (place % _DIGEST_BYTES), F.lit(2)), 16, 10).cast("int")


def _letter(letter: Column, of: Column, digest: Column, place: Column) -> Column:
    """The replacement of one letter or digit; ``place`` counts those to its right."""
    small, name = F.lower(letter), of == "name"
    alphabet = F.when(small.rlike("[0-9]"), F.when(of == "phone", "23456789").otherwise("0123456789"))
    # other kinds keep the wider choice among plain Latin letters
    by_script = name | ~small.rlike("[a-z]")
    for script, (vowels, for_vowels, for_others) in SCRIPTS.items():
        if vowels:
            alphabet = alphabet.when(by_script & small.rlike(f"[{vowels}]"), for_vowels)
        alphabet = alphabet.when(by_script & small.rlike(rf"\p{{Is{script}}}"), for_others)
    alphabet = alphabet.when(small.rlike("[a-f]") & (of == "secret"), "abcdef").when(small.rlike(r"\p{L}"), "abcdefghijklmnopqrstuvwxyz")
    keeps = F.when(of == "phone", place >= F.length("value")).when(of == "key", place >= 16).when(name, place == 0).otherwise(F.lit(False))
    new = F.substring(alphabet, 1 + _draw(digest, place) % F.length(alphabet), F.lit(1))
    new = F.when(letter != small, F.upper(new)).otherwise(new)
    return F.when(keeps | alphabet.isNull(), letter).otherwise(new)


def with_surrogates(found: DataFrame, key: str) -> DataFrame:
    """``found`` (entity, kind, value, attempt) with a ``surrogate`` written as the entity is; another one for each attempt."""
    of, entity, digest, attempt = (F.col(c) for c in ("kind", "entity", "digest", "attempt"))
    found = found.withColumn("digest", F.sha2(F.concat_ws("\x1f", F.lit(key), of, "value", attempt.cast("string")), 512))
    found = found.withColumn("body", F.when(of == "email", F.substring_index(entity, "@", 1)).otherwise(entity))
    right = lambda i: F.length(F.regexp_replace(F.substring("body", i + 2, F.length("body")), r"[^\p{L}\d]", ""))
    found = found.withColumn("letters", F.transform(F.split("body", ""), lambda c, i: F.struct(c.alias("letter"), right(i).alias("place"))))
    found = found.withColumn("drawn", F.array_join(F.transform("letters", lambda c: _letter(c.letter, of, digest, c.place)), ""))
    # the check digit is chosen so that the digits, every second one doubled, sum to a multiple of ten
    digits = F.reverse(F.split(F.regexp_replace(F.concat(F.substring(entity, 1, 1), F.substring("drawn", F.lit(2), F.length("drawn") - 2)), r"\D", ""), ""))
    found = found.withColumn("digits", F.when(of == "card", F.transform(digits, lambda d: d.cast("int"))))
    doubled = F.transform("digits", lambda d, i: F.when(i % 2 == 0, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    check = (10 - F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10) % 10
    card = F.concat(F.substring(entity, 1, 1), F.substring("drawn", F.lit(2), F.length("drawn") - 2), check.cast("string"))
    octets = F.concat_ws(".", 1 + _draw(digest, F.lit(0)) % 223, *(_draw(digest, F.lit(k)) for k in (1, 2, 3)))
    # short names, secrets and addresses run out of surrogates; later attempts are longer
    longer = F.translate(F.substring(digest, F.lit(65), F.greatest(attempt - 2, F.lit(0))), "0123456789", "ghijklmnop")
    cases = F.when(of == "email", F.concat("drawn", longer, F.lit("@example."), F.substring_index(entity, ".", -1)))
    cases = cases.when(of == "ip", octets).when(of == "card", card).when(of == "name", F.concat("drawn", longer))
    # a secret without letters and digits, such as asterisks, is replaced as a whole
    own = F.translate(F.substring(digest, F.lit(1), F.greatest(F.length(entity), F.lit(8))), "0123456789", "ghijklmnop")
    drawn = F.when(entity.rlike(r"[\p{L}\d]"), F.col("drawn")).otherwise(own)
    cases = cases.when(of == "secret", F.concat(drawn, longer)).otherwise(F.col("drawn"))
    return found.withColumn("surrogate", cases).drop("digest", "body", "letters", "drawn", "digits")


def distinct_draws(values: DataFrame, key: str) -> DataFrame:
    """(value, kind, attempt) such that no two values and no real value share a surrogate.

    ``values`` (value, kind) holds every distinct value. A surrogate is taken if
    it is a real value or if a value that sorts earlier has it.
    """
    drawn = values.withColumn("attempt", F.lit(0))
    while True:
        coded = staged(with_surrogates(drawn.withColumn("entity", F.col("value")), key).drop("entity"), "surrogates")
        shared = coded.groupBy("surrogate").agg(F.min("value").alias("first"), F.count("*").alias("holders")).where("holders > 1")
        late = coded.join(shared, "surrogate").where("value != first").select("value")
        real = coded.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_semi").select("value")
        taken = staged(late.union(real).distinct().withColumn("again", F.lit(1)), "taken-surrogates")
        if taken.isEmpty():
            return coded.drop("surrogate")
        drawn = coded.drop("surrogate").join(taken, "value", "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; all rows and other columns stay as they are.

    Needs ``doc_id`` and ``text``; rows without or with a repeated doc_id are
    treated like any other, and texts are read to their end whatever their
    length. A text without personal data comes back unchanged, a
    null text stays null, an empty table stays empty.
    """
    # one value has one surrogate everywhere, so texts that share a key do each other no harm
    own_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("own")
    text = F.col("text")
    found = docs.select(own_key, name_words(text).alias("names"), F.explode(F.array_distinct(entities(text))).alias("entity"))
    found = staged(found.select("own", "entity", F.array_contains("names", F.col("entity")).alias("named")), "entities")
    spelled = staged(described(found.groupBy("entity").agg(F.max("named").alias("named"))), "spellings")
    draws = distinct_draws(spelled.select("value", "kind").dropDuplicates(["value"]), key)
    surrogates = with_surrogates(spelled.join(draws.select("value", "attempt"), "value"), key).select("entity", "surrogate")
    pair = F.struct("entity", "surrogate")
    maps = found.join(staged(surrogates, "surrogates"), "entity").groupBy("own").agg(F.map_from_entries(F.collect_set(pair)).alias("surrogates"))
    joined = docs.select(own_key, F.struct(*docs.columns).alias("row")).join(maps, "own", "left")
    old = F.col("row")["text"]
    new = F.transform(entities(old), lambda e: F.element_at("surrogates", e))
    between = F.split(old, pattern(old), -1)
    text = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    text = F.when(F.col("surrogates").isNotNull(), text).otherwise(old)
    return joined.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
