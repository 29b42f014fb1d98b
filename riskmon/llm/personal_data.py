"""Personal data in text: patterns propose spans, checksums confirm them, context weighs them.

Everything is built from Spark SQL functions. Spans are positions in code
points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40
BLOCK = 64


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def valid_card(value: Column) -> Column:
    return bound(digits(value), lambda d: F.length(d).between(16, 19) & F.call_function("luhn_check", d))


def valid_phone(value: Column) -> Column:
    return F.length(digits(value)).between(8, 15)


def valid_iban(value: Column) -> Column:
    """Mod-97 check of an account number: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    step = lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1)


# Number of characters of a bank account number (IBAN), by country code.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23,
    "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}


def iban_pattern() -> str:
    """Account numbers that end where their country's do, whatever follows them."""
    forms = []
    for length in sorted(set(IBAN_LENGTHS.values())):
        countries = "|".join(c for c, n in IBAN_LENGTHS.items() if n == length)
        forms.append(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}")
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(forms)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """``hint`` is a cheap test that every text with a match passes; ``helps`` and ``hurts`` are words nearby."""

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    valid: Callable[[Column], Column] | None
    score: float
    helps: str
    hurts: str


# A run that cannot match from its start cannot match from its middle either, so
# look-behinds start each run once and possessive quantifiers never go back. \G
# lets a match follow right after another. Long runs thus take linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: t.contains("@"), None, 0.8, r"(?i)mail|contact|write|kontakt|correo", r"(?i)example|noreply"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda t: t.rlike(r"[0-9]\.[0-9]"), valid_ip, 0.6, r"(?i)\bip\b|address|host|server|login", r"(?i)version|release|section"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda t: t.rlike("[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"), valid_card, 0.7, r"(?i)card|visa|credit|payment|karte|carte|tarjeta", r"(?i)order|invoice|serial|isbn"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda t: t.rlike(r"\+[0-9]"), valid_phone, 0.6, r"(?i)phone|tel|call|mobile|fax|whatsapp", r"(?i)equals|plus|score"),
    Kind("iban", iban_pattern(),
         lambda t: t.rlike(r"[A-Z]{2}[0-9]{2}"), valid_iban, 0.8, r"(?i)iban|bank|account|konto|compte|cuenta", r"(?i)serial|license|key"),
)
SPAN = "array<struct<kind:string,start:long,end:long,score:double>>"


def _starts(lengths: Column) -> Column:
    """The sum of all lengths before each one. Summing by blocks keeps texts with very many matches cheap."""
    total = lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda s, n: s + n)
    per_block = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / BLOCK).cast("int")), lambda b: total(F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK))))
    before = lambda blocks: F.transform(blocks, lambda _, b: total(F.slice(blocks, F.lit(1), b)))
    return bound(bound(per_block, before), lambda base: F.transform(lengths, lambda _, i: F.get(base, F.floor(i / BLOCK).cast("int")) + total(F.slice(lengths, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK))))


def spans_of(text: Column, kind: Kind) -> Column:
    """All confirmed spans of one kind, by start.

    The text between matches comes from splitting at the pattern; its lengths and
    those of the matches give the positions.
    """
    pieces = F.split(text, kind.pattern, -1)
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    around = lambda zipped: F.transform(zipped, lambda x, i: F.struct(
        x["0"].alias("before"), x["1"].alias("value"), F.get(zipped, i + 1)["0"].alias("after"),
        (F.length(x["0"]) + F.coalesce(F.length(x["1"]), F.lit(0))).cast("long").alias("length")))
    near = lambda x: F.concat(F.right(x["before"], F.lit(CONTEXT)), F.lit(" "), F.left(x["after"], F.lit(CONTEXT)))
    score = lambda x: F.lit(kind.score) + F.when(near(x).rlike(kind.helps), 0.2).otherwise(0.0) - F.when(near(x).rlike(kind.hurts), 0.3).otherwise(0.0)
    span = lambda x, at: F.struct(
        F.lit(kind.name).alias("kind"), (at + F.length(x["before"])).cast("long").alias("start"),
        (at + x["length"]).cast("long").alias("end"), F.round(score(x), 2).alias("score"), x["value"].alias("value"))
    placed = lambda rows: F.zip_with(rows, _starts(F.transform(rows, lambda x: x["length"])), span)
    found = bound(bound(F.arrays_zip(pieces.alias("0"), values.alias("1")), around), placed)
    confirmed = F.filter(found, lambda x: x["value"].isNotNull() & (kind.valid(x["value"]) if kind.valid else F.lit(True)))
    return F.when(kind.hint(text), F.transform(confirmed, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["score"].alias("score")))).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``spans`` (kind, start, end, score) of every whole text, by kind and start.

    Kinds are e-mail and IP addresses, payment cards, phone numbers and bank
    accounts. Spans that fail their checksum or range are dropped; context only
    moves the score. Null and empty texts have no spans. A column named ``spans``
    is replaced; rows and other columns stay as they are.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.withColumn("spans", F.concat(*[spans_of(text, k) for k in kinds]))
