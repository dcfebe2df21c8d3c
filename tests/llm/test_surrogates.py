"""Surrogates for personal data; all persons, numbers and secrets are made up for the test."""

import re

from tillroll.llm.surrogates import replace_personal_data

TEXT = (
    "Write to Ann.Lee@mail.example.com or ann.lee@mail.example.com, call +1 (630) 555-1234 or 630-555-1234. "
    "Cards 4417 1234 5678 9113 and 4417123456789113, host 10.1.22.3. Frau Anna and г-жа Иванова, password=ab12cd34ef."
)


def luhn(card):
    digits = [int(d) for d in reversed(card)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_format_coreference_and_whole_texts(spark):
    clean = "Clean text, 12 lines; price 3.50\n\nend "
    rows = [(1, TEXT, "a"), (2, "again 630-555-1234" + " word" * 50_000, None), (3, clean, "b"), (4, None, "c"), (5, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, surrogate string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    assert [got[i].text for i in (3, 4, 5)] == [clean, None, ""] and [got[i].surrogate for i in range(1, 6)] == [r[2] for r in rows]
    new = got[1].text
    for old in ("nn.Lee", "555-1234", "9113", "10.1.22.3", "Anna", "Иванова", "ab12cd34ef"):
        assert old not in new
    shape = (
        r"Write to ([A-Z][a-z]{2}\.[A-Z][a-z]{2}@example\.com) or ([a-z]{3}\.[a-z]{3}@example\.com), call \+1 \((\d{3})\) (\d{3}-\d{4}) or ([\d-]{12})\. "
        r"Cards (4\d{3} \d{4} \d{4} \d{4}) and (4\d{15}), host (\d+\.\d+\.\d+\.\d+)\. Frau [A-Z][a-z]{2}a and г-жа [А-Я][а-я]{5}а, password=[a-f0-9]{10}\."
    )
    one, two, area, number, phone, spaced, card, _ = re.fullmatch(shape, new).groups()
    assert one.lower() == two and f"{area}-{number}" == phone and spaced.replace(" ", "") == card and luhn(card)
    assert got[2].text == f"again {phone}" + " word" * 50_000
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_short_names_stay_distinct(spark):
    names = [a + b for a in "BDFGLMNPRSTVWZ" for b in "ai"]
    docs = spark.createDataFrame([(i, f"Mr {n} came") for i, n in enumerate(names)], "doc_id long, text string")
    new = [re.fullmatch("Mr (.+) came", r.text)[1] for r in replace_personal_data(docs, "key").collect()]
    assert len(set(new)) == len(names) and not set(new) & set(names)


def replaced(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_markers_in_any_case(spark):
    secret = "0123456789abcdef0123456789abcdef01234567"
    for text in replaced(spark, f'TOKEN = "{secret}"', f"Api_Key: {secret}", f"PASSWORD={secret}"):
        assert secret not in text and re.search("[0-9a-f]{40}", text)


def test_all_words_of_a_name_and_their_other_mentions(spark):
    german, english, other = replaced(
        spark,
        "Max kam. Herr Dr. Max Müller ging, Müllers Hund blieb; MÜLLER-Werke. Frau von Braun rief Braun.",
        "Mr McDonald met Mrs. J. Smith-Jones. Later Smith called McDonald, and Jones smiled at the smith.",
        "Smith and Max are in no title here.",
    )
    first, last, upper, noble, again = re.fullmatch(
        r"(\w+) kam\. Herr Dr\. \1 (\w+) ging, \2s Hund blieb; (\w+)-Werke\. Frau von (\w+) rief (\w+)\.", german
    ).groups()
    assert upper == last.upper() and noble == again and not {first, last, noble} & {"Max", "Müller", "Braun"}
    scot, smith, jones = re.fullmatch(
        r"Mr (\w+) met Mrs\. J\. (\w+)-(\w+)\. Later \2 called \1, and \3 smiled at the smith\.", english
    ).groups()
    assert not {scot, smith, jones} & {"McDonald", "Smith", "Jones"}
    assert other == "Smith and Max are in no title here."


def test_phone_numbers_of_several_countries(spark):
    pairs = [
        ("+49 30 1234567", "030 1234567"),
        ("+49 (0)171 2345678", "01712345678"),
        ("+33 1 23 45 67 89", "01.23.45.67.89"),
        ("+34 612 345 678", "612345678"),
        ("+44 20 7946 0958", "(020) 7946 0958"),
        ("+1 630 555 1234", "6305551234"),
    ]
    for (one, two), text in zip(pairs, replaced(spark, *(f"Call {a} or {b}." for a, b in pairs)), strict=True):
        new_one, new_two = re.fullmatch(r"Call (.+) or (.+)\.", text).groups()
        assert re.sub(r"\d", "0", new_one) == re.sub(r"\d", "0", one) and re.sub(r"\d", "0", new_two) == re.sub(r"\d", "0", two)
        assert new_one.split()[0] == one.split()[0] and new_one != one and new_two != two
        assert re.sub(r"\D", "", new_one)[-9:] == re.sub(r"\D", "", new_two)[-9:]


def test_every_value_gets_a_surrogate(spark):
    # secrets, addresses and names are made up for this test
    values = ["******", "пароль", "a", "b", "1", "--", "geheim1"]
    texts = [f"password={v} end" for v in values]
    texts += ["mail a@" + "x." * 20_000 + "com now", "Mr " + "la " * 5_000 + "end", "Mr Παπαδόπουλος came", "Mr Łukasz came", "Dr. Anna Schmidt came"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    secrets = [new[k].removeprefix("password=").removesuffix(" end") for k in range(len(values))]
    assert len(set(secrets)) == len(values) and not set(secrets) & set(values)
    assert all("а" <= c <= "я" for c in secrets[1])
    at = len(values)
    assert "x.x." not in new[at] and new[at].endswith(".com now") and new[at + 1] == texts[at + 1]
    assert "Παπαδόπουλ" not in new[at + 2] and all("Α" <= c <= "ώ" for c in new[at + 2].split()[1])
    assert "Łukasz" not in new[at + 3] and "Anna" not in new[at + 4] and "Schmidt" not in new[at + 4]


def test_names_without_a_title(spark):
    # all persons are made up for this test
    english, french, russian, prose = replaced(
        spark,
        "Dr. Anna Schmidt wrote to Peter Braun. Braun answered; anna is a word here.",
        "Jean de la Fontaine et Sophie M. Dupont.",
        "Это Ольга Петрова.",
        "Peter went home. The Annapolis Road. The secret: patience and time. Token: nothing",
    )
    first, last, given, other, again = re.fullmatch(r"Dr\. (\w+) (\w+) wrote to (\w+) (\w+)\. (\w+) answered; anna is a word here\.", english).groups()
    assert other == again and not {first, last, given, other} & {"Anna", "Schmidt", "Peter", "Braun"}
    assert not {"Jean", "Fontaine", "Sophie", "Dupont"} & set(re.findall(r"\w+", french)) and " de la " in french and " M. " in french
    assert "Ольга" not in russian and "Петрова" not in russian and re.fullmatch("Это [А-Я][а-я]+а [А-Я][а-я]+а\\.", russian)
    assert prose == "Peter went home. The Annapolis Road. The secret: patience and time. Token: nothing"


def test_secrets_after_a_colon(spark):
    # all secrets are made up for this test
    secrets = ["password: geheimnis", "secret: 'geheimnis'", "secret: geheim12", "api_key: abcdefgh"]
    for old, new in zip(secrets, replaced(spark, *secrets), strict=True):
        assert new != old and new.split(":")[0] == old.split(":")[0] and len(new) == len(old)
