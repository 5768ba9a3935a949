"""Personal data against Python's regular expressions; all numbers and addresses are made up."""

import re

from pyspark.sql import functions as F

from shopstream.llm import pii

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None,
    "",
    "no data here, only 12 words and 3.5 numbers",
    "ünï 😀 mail a.b+c@mail.example.com_x@y.org, d@e.f@g.h @i.j x@y a@b.c.",
    "hosts 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8 and 0010.2.3.004 end 1.2.3",
    "card 4111 1111-1111 1111, wrong 4111111111111112; 1  2 4111111111111111 3",
    "call +1 (555) 010-9999 or +44 20 7946 0958. or +1- or ++49 30 123456 78 9",
    "bank account GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32",
    "social security 123-45-6789 but plain 123-45-6788",
    "a" * 200_000 + " " + "7" * 100_000 + " " + "x@y." + "z." * 20_000,
    "me@example.com " * 500,
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def confirmed(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [
        (m.start(), i, m.end())
        for i, (kind, pattern) in enumerate(BASE.items())
        # a long run of one character class takes this search too long
        for m in ([] if len(text or "") > 100_000 else re.finditer(pattern, text or ""))
        if confirmed(kind, m.group())
    ]
    return sorted(found)


def test_base_spans_equal_a_plain_search(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    for row in df.select("id", pii.find_spans(F.col("text")).alias("spans")).collect():
        base = [(s.start, s.kind, s.end) for s in row.spans if s.kind < len(BASE)]
        if len(TEXTS[row.id] or "") > 100_000:
            assert [k for _, k, _ in base] == [0]
        else:
            assert base == expected(TEXTS[row.id]), TEXTS[row.id]


def test_checksums_and_context_decide_on_added_kinds(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS[7:9]], "text string")
    bank, social = [r[0] for r in df.select(pii.describe_spans(pii.find_spans(F.col("text")))).collect()]
    assert bank.split(",")[0] == "iban:13:40" and bank.count("iban") == 1
    assert social == "ssn:16:27"


def test_cards_beside_other_digits_are_found_and_masked(spark):
    cases = {
        "4111111111111111 5500005555555559": ("0:16,17:33", "[CARD] [CARD]"),
        "pay 4111 1111 1111 1111 5500-0055-5555-5559 ok": ("4:23,24:43", "pay [CARD] [CARD] ok"),
        "4111 1111 1111 1111 12/27": ("0:19", "[CARD] 12/27"),
        "no. 77 378282246310005-123": ("7:22", "no. 77 [CARD]-123"),
        "+1 (269) 555-3296 4111111111111111": ("18:34", "[PHONE] [CARD]"),
        "7777 4111 1111 1111 1111 7777": ("5:24", "7777 [CARD] 7777"),
        "2010 2011 2012 2013 2014 2015 2016 2017 2018 2019 2020 2021": ("", None),
        "10 20 30 40 50 60 70 80 90 100 110 120 130 140 150": ("", None),
        "4111111111111112 5500005555555558": ("", None),
        "12 " * 30_000 + "4111111111111111": ("90000:90016", "12 " * 30_000 + "[CARD]"),
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    number = [k.name for k in pii.KINDS].index("card_in_digits")
    for row in df.select("text", pii.find_spans(F.col("text")).alias("spans"), pii.mask(F.col("text")).alias("masked")).collect():
        spans, masked = cases[row.text]
        assert ",".join(f"{s.start}:{s.end}" for s in row.spans if s.kind == number) == spans, row.text[:80]
        assert row.masked == (masked or row.text), row.text[:80]


def test_account_numbers_end_where_their_country_says(spark):
    numbers = ["AT611904300234573201", "AT61 1904 3002 3457 3201", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]
    texts = [f"{n}{after}" for n in numbers for after in ("", " BIC", " BIC OPSK", " 12", " 2024 EUR", ".")]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    masked = [r[0] for r in df.select(pii.mask(F.col("text"))).collect()]
    assert masked == [f"[IBAN]{after}" for _ in numbers for after in ("", " BIC", " BIC OPSK", " 12", " 2024 EUR", ".")]


def test_masking_keeps_the_rest_of_the_text(spark):
    rows = [(1, "écrire à me@example.com, +1 555 010 9999.", 3, "x"), (None, None, None, None), (2, "clean 1.2.3.400", 15, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, found string")
    masked = pii.mask_documents(docs)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(
        [(1, "écrire à [EMAIL], [PHONE].", 26, "x"), (None, None, None, None), (2, "clean 1.2.3.400", 15, "y")], key=str
    )


def test_plan_runs_no_python(spark):
    df = spark.createDataFrame([("x",)], "text string").select(pii.find_spans(F.col("text")), pii.mask(F.col("text")))
    assert "Python" not in df._jdf.queryExecution().toString()


def test_every_match_of_a_long_text_is_placed(spark):
    # Made-up addresses, more than are looked at in one run.
    text = "".join(f"to u{i}@mail.org, " for i in range(2 * pii._RUN + 7))
    found = spark.createDataFrame([(text,)], "text string").select(pii.find_spans(F.col("text")).alias("found")).first().found
    assert [text[s.start : s.end] for s in found] == [f"u{i}@mail.org" for i in range(2 * pii._RUN + 7)]
