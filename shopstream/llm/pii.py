"""Personal data in texts: found, scored and masked with built-in column functions only.

Regular expressions propose spans, checksums and ranges confirm them, and words
nearby that name the kind of data raise a span's score.  Patterns are written so
that a match is tried once for each run of characters, never once for each
character of a run; very long texts take time in proportion to their length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a match in which words may speak for it, and what they add.
NEARBY = 40
CONTEXT_BONUS = 0.2


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _fold(characters: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Run ``step(value, character)`` over a short string, from 0."""
    places = F.sequence(F.lit(1), F.length(characters))
    return F.aggregate(places, F.lit(0), lambda value, i: step(value, F.substring(characters, i, F.lit(1))))


def luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check of payment cards."""
    digits = F.reverse(_digits(match))

    def add(value: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = digit * 2
        return value + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(match: Column) -> Column:
    """Whether an account number (IBAN) leaves 1 when divided by 97."""
    compact = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))

    def step(value: Column, c: Column) -> Column:
        letter = c >= "A"
        number = F.when(letter, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
        return (value * F.when(letter, 100).otherwise(10) + number) % 97

    return _fold(turned, step) == 1


def _card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & luhn(match)


def _cards_within(run: Column) -> Column:
    """Card numbers among the groups of digits of a run that isn't a card number itself.

    A card number is one group or several in a row, with four digits in each and
    two in the last at least.  Rows of years have that form too and don't count.
    Where numbers from different groups overlap, all are returned that add
    digits, so none is left half seen.
    """

    def search(groups: Column) -> Column:
        def longest(group: Column, i: Column) -> Column:
            def is_card(n: int) -> Column:
                return _bound(
                    F.array_join(F.slice(groups, i + 1, n), " "),
                    lambda part: part.rlike(_CARD_GROUPS) & ~part.rlike(_YEARS) & _card(part),
                )

            found = F.lit(0)
            for n in range(1, 5 + 1):
                found = F.when((i + n <= F.size(groups)) & is_card(n), n).otherwise(found)
            return F.struct(F.length(group).alias("digits"), F.when(F.length(group) < 20, found).otherwise(0).alias("n"))

        return _bound(F.transform(groups, longest), lambda found: place(groups, found))

    def place(groups: Column, found: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            n, end = found[i]["n"], state["end"]
            follows = F.coalesce(F.get(found, end)["n"], F.lit(0))
            adds = (n > 0) & ((i >= end) | (i + n > end + follows))
            length = F.length(F.array_join(F.slice(groups, i + 1, n), " "))
            part = F.struct(state["at"].alias("start"), (state["at"] + length).alias("end"))
            return F.struct(
                (state["at"] + found[i]["digits"] + 1).alias("at"),
                F.when(adds, i + n).otherwise(end).alias("end"),
                F.when(adds, F.concat(state["parts"], F.array(part))).otherwise(state["parts"]).alias("parts"),
            )

        start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("end"), F.array().cast(_PARTS).alias("parts"))
        places = F.sequence(F.lit(0), F.size(groups) - 1)
        return F.aggregate(places, start, step, lambda state: state["parts"])

    return F.when(_card(run), F.array().cast(_PARTS)).otherwise(_bound(F.split(run, r"[\x20-]"), search))


_PARTS = "array<struct<start:int,end:int>>"
_CARD_GROUPS = r"^(?:[0-9]{4,}\x20)*[0-9]{2,}$"
_YEARS = r"^(?:(?:19|20)[0-9]{2}\x20)+(?:19|20)[0-9]{2}$"


def _address(match: Column) -> Column:
    def byte(part: Column) -> Column:
        plain = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return (F.length(plain) < 3) | ((F.length(plain) == 3) & (plain <= "255"))

    return F.forall(F.split(match, r"\."), byte)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``sign`` is a character that every match has, so that texts without it are
    passed over; ``least`` is the score from which a confirmed match counts.
    With ``within``, not the match counts but the parts of it that this returns.
    ``mask`` is what masked text shows instead of the name.
    """

    name: str
    sign: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    words: str
    least: float = 0.0
    within: Callable[[Column], Column] | None = None
    mask: str = ""


#: Length of an account number (IBAN) in each country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers as long as their country has them, in one piece or in groups of four."""

    def rest(length: int) -> str:
        fours, left = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{left}}}" if left else "")

    countries = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(n)}" for n, codes in IBAN_LENGTHS.items())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{countries})\b"


#: Kinds whose confirmed matches always count, then those that the score decides on.
BASE_KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.8, "mail|contact|write"),
    Kind("ip", ".", r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _address, 0.6, r"\bip\b|address|server|host"),
    Kind("card", "", r"[0-9](?<![0-9].)(?:[\x20-]?[0-9])++", _card, 0.7, "card|visa|payment|credit"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15), 0.6, "phone|call|tel|mobile|fax"),
)
ADDED_KINDS = (
    Kind("iban", "", _iban_pattern(), mod97, 0.9, "iban|account|bank"),
    Kind("ssn", "-", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", lambda m: ~F.substring(m, 1, 3).isin("000", "666"), 0.4, "social|ssn|security", 0.5),
    Kind("card_in_digits", "", r"[0-9](?<![0-9].)(?:[\x20-]?[0-9]){14,}+", lambda m: m.rlike(r"[\x20-]"), 0.7, "card|visa|payment|credit", within=_cards_within, mask="card"),
)
KINDS = BASE_KINDS + ADDED_KINDS


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _score(kind: Kind, before: Column) -> Column:
    nearby = F.lower(F.substring(before, -NEARBY, NEARBY))
    return F.lit(kind.score) + F.when(nearby.rlike(kind.words), CONTEXT_BONUS).otherwise(0.0)


def _pieces(text: Column, kind: Kind, use: Callable[[Column, Column], Column], otherwise: Column) -> Column:
    """``use(gaps, matches)``: the text around the matches of a kind, and the matches."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    searched = _bound(
        F.split(text, kind.pattern, -1),
        lambda gaps: F.when(F.size(gaps) > 1, _bound(matches, lambda found: use(gaps, found))).otherwise(otherwise),
    )
    return F.when(text.contains(kind.sign), searched).otherwise(otherwise)


def _spans_of(text: Column, number: int, kind: Kind) -> Column:
    def locate(gaps: Column, matches: Column) -> Column:
        def step(state: Column, piece: Column) -> Column:
            gap, match = piece["gap"], piece["match"]
            begin = state["at"] + F.length(gap)
            end = begin + F.coalesce(F.length(match), F.lit(0))
            score = _score(kind, gap)
            counts = match.isNotNull() & kind.confirm(match) & (score >= kind.least)

            def span(start: Column, end: Column) -> Column:
                return F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), score.alias("score"))

            if kind.within:
                found = F.transform(kind.within(match), lambda part: span(begin + part["start"], begin + part["end"]))
            else:
                found = F.array(span(begin, end))
            return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"))

        def run(state: Column, pieces: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
            done = F.aggregate(pieces, begin, step)
            return _bound(done, lambda end: F.struct(end["at"].alias("at"), F.concat(state["runs"], F.array(end["spans"])).alias("runs")))

        # Each step copies the list so far, so lists are kept short: first those of runs, then one of all runs.
        zipped = F.zip_with(gaps, matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
        runs = lambda pieces: F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(_RUN)), lambda i: F.slice(pieces, i, F.lit(_RUN)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("runs"))
        return F.aggregate(_bound(zipped, runs), start, run, lambda state: F.flatten(state["runs"]))

    return _pieces(text, kind, locate, F.array().cast(_SPANS))


_SPANS = "array<struct<start:int,kind:int,end:int,score:double>>"
#: Matches that are looked at in one run.
_RUN = 200


def find_spans(text: Column) -> Column:
    """All spans of a text, by start and then by kind (its place in ``KINDS``).

    Positions count characters (code points) from 0, the end is exclusive.
    Spans of different kinds may overlap.  A missing text has none.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans_of(whole, i, kind) for i, kind in enumerate(KINDS)]))


def spans_of_kind(spans: Column, number: int) -> Column:
    """The spans of the kind at this place in ``KINDS``."""
    return F.filter(spans, lambda s: s["kind"] == number)


def describe_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _mask_parts(match: Column, parts: Column, shown: str) -> Column:
    """``match`` with ``shown`` for each of its parts; parts that overlap share one."""

    def step(state: Column, part: Column) -> Column:
        gap = F.substring(match, state["at"] + 1, part["start"] - state["at"])
        masked = F.when(part["start"] < state["at"], state["text"]).otherwise(F.concat(state["text"], gap, F.lit(shown)))
        return F.struct(part["end"].alias("at"), masked.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(parts, start, step, lambda state: F.concat(state["text"], F.substr(match, state["at"] + 1)))


def _mask_kind(text: Column, kind: Kind) -> Column:
    def shown(gap: Column, match: Column) -> Column:
        counts = match.isNotNull() & kind.confirm(match) & (_score(kind, gap) >= kind.least)
        label = f"[{(kind.mask or kind.name).upper()}]"
        masked = _mask_parts(match, kind.within(match), label) if kind.within else F.lit(label)
        return F.concat(gap, F.when(counts, masked).otherwise(F.coalesce(match, F.lit(""))))

    return _pieces(text, kind, lambda gaps, matches: F.array_join(F.zip_with(gaps, matches, shown), ""), text)


def mask(text: Column) -> Column:
    """The text with personal data replaced by its kind, such as ``[EMAIL]``; NULL stays NULL.

    Kinds are masked one after another, so where two overlap the first one's
    mask stands and the rest of the other is looked at anew.
    """

    def masked_by(kind: Kind) -> Callable[[Column], Column]:
        return lambda whole: _mask_kind(whole, kind)

    email, ip, card, phone = BASE_KINDS
    iban, ssn, card_in_digits = ADDED_KINDS
    for kind in (email, iban, ssn, ip, card, card_in_digits, phone):
        text = _bound(text, masked_by(kind))
    return text


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars``, if present, follows the new text."""
    masked = docs.withColumn("text", mask(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked
