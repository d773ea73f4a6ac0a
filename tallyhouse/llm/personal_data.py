"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

All work is done by built-in functions.  Each pattern starts only where a run of
its characters starts and never steps back into it, so the time grows with the
length of a text, also for a single word of a million characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
#: Characters before and after a span that are searched for context words, and what such a word adds to the score.
NEAR, CONTEXT_SCORE = 50, 0.3
#: Numbers that are added up one by one before chunks of them are.
CHUNK = 64
#: Length of an International Bank Account Number, and the countries that use it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FO FI GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _small_parts(address: Column) -> Column:
    return address.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def _card_number(found: Column) -> Column:
    return F.call_function("luhn_check", _digits(found))


def _phone_length(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


def _account_number(found: Column) -> Column:
    """Whether the account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1 when divided by 97."""
    number = F.translate(found, " ", "")
    return F.aggregate(F.split(F.concat(F.substr(number, F.lit(5)), F.left(number, F.lit(4))), ""), F.lit(0), lambda rest, sign: (
        F.when(sign <= "9", rest * 10 + F.ascii(sign) - 48).otherwise(rest * 100 + F.ascii(sign) - 55) % 97).cast("int")) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, what confirms a match, the score of a confirmed match, words that go with it, and a character of every match."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column] | None
    score: float
    context: str
    sign: str = ""


IBAN = "|".join(f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+" for length, codes in IBAN_COUNTRIES.items())
PHONE_WORDS = r"phone|tel|telephone|call|mobile|cell|fax|telefon|handy|rufnummer|t[eé]l[eé]phone|portable|tel[eé]fono|m[oó]vil"

#: In the order in which spans are listed.  Kinds that score below 0.5 count only beside a context word.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.7,
         r"e-?mail|mail|contact|write|kontakt|courriel|correo", "@"),
    Kind("ip", r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", _small_parts, 0.5, r"ip|address|host|server|client|login|adresse|direcci[oó]n"),
    # 13 to 19 digits that no further digit continues, with at most one space or hyphen between two of them.
    Kind("card", r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", _card_number, 0.6,
         r"card|credit|debit|visa|mastercard|amex|payment|kreditkarte|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone_length, 0.6, PHONE_WORDS, "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])", _account_number, 0.7, r"iban|account|bank|konto|compte|cuenta"),
    Kind("social_security", r"(?=[0-9])(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", None, 0.3, r"ssn|social security"),
    Kind("local_phone", r"(?=[(0-9])(?<![0-9+.-])(?<!\+[0-9]{1,3}[ .-]{1,2})(?:\([0-9]{2,5}\)|[0-9]{3,5})[ /.-]{1,2}[0-9]{3,4}(?:[ .-]?[0-9]{2,4}){1,2}+(?![ .-]?[0-9])",
         _phone_length, 0.3, PHONE_WORDS),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _totals_before(values: Column) -> Column:
    """For each of the (long) values, the total of those before it.

    Totals of chunks, and of chunks of chunks, keep this cheap for long lists.
    """
    def total(of: Column, first: Column, last: Column) -> Column:
        return F.aggregate(F.slice(of, (first + 1).cast("int"), (last - first).cast("int")), F.lit(0).cast("long"), lambda a, b: a + b)

    def chunked(of: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(of) - 1) / CHUNK).cast("int")), lambda k: total(
            of, k * CHUNK, F.least((k + 1) * CHUNK, F.size(of))))

    def before(values: Column, chunks: Column, larger: Column) -> Column:
        def at(_, k: Column) -> Column:
            chunk = F.floor(k / CHUNK)
            return total(values, chunk * CHUNK, k) + total(chunks, F.floor(chunk / CHUNK) * CHUNK, chunk) + total(larger, F.lit(0), F.floor(chunk / CHUNK))

        return F.transform(values, at)

    return _let(values, lambda all_values: _let(chunked(all_values), lambda chunks: _let(chunked(chunks), lambda larger: before(all_values, chunks, larger))))


def _spans_of(text: Column, kind: Kind, least_score: float) -> Column:
    """The confirmed matches of one kind; positions come from the lengths of the matches and of what lies between them."""
    def judged(found: Column, between: Column) -> Column:
        near = lambda k: F.lower(F.concat(F.right(between[k], F.lit(NEAR)), F.lit(" "), F.left(between[k + 1], F.lit(NEAR))))
        return F.transform(found, lambda match, k: F.struct(
            F.char_length(between[k]).cast("long").alias("gap"), F.char_length(match).cast("long").alias("length"),
            F.when(kind.confirmed(match) if kind.confirmed else F.lit(True), kind.score + F.when(
                near(k).rlike(rf"(?<![\p{{L}}])(?:{kind.context})(?![\p{{L}}])"), CONTEXT_SCORE).otherwise(0.0)).otherwise(0.0).alias("score")))

    def placed(matches: Column) -> Column:
        def span(match: Column, before: Column) -> Column:
            start = before + match["gap"]
            return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + match["length"]).alias("end"), match["score"].alias("score"))

        return _let(_totals_before(F.transform(matches, lambda m: m["gap"] + m["length"])), lambda totals: F.filter(
            F.transform(matches, lambda match, k: span(match, totals[k])), lambda s: s["score"] >= least_score))

    text = F.when(F.contains(text, F.lit(kind.sign)), text).otherwise("") if kind.sign else text
    return _let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), lambda found: F.when(F.size(found) == 0, F.array().cast(SPANS)).otherwise(
        _let(F.split(text, kind.pattern, -1), lambda between: _let(judged(found, between), placed))))


def find_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Add ``personal_data``, the spans of personal data in each whole ``text``, in place of a column of that name.

    Spans have a ``kind``, ``start`` and ``end`` in code points (the end
    exclusive) and a ``score``; they are ordered by kind, as in `KINDS`, then
    start.  Those of different kinds may overlap.  Checksums and lengths confirm
    a match; a context word nearby, up to the next match of its kind, raises its
    score, and matches below `least_score` are left out.  At 0.5, e-mail and IP
    addresses, card numbers, phone numbers with a country code and bank accounts
    need no context.  Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("personal_data", F.concat(*[_spans_of(text, kind, least_score) for kind in KINDS]))
