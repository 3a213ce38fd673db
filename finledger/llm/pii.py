"""Personal data in texts: patterns propose, checksums confirm, context weighs in.

Everything is built-in Spark expressions. A pattern cuts a text into the parts
between its matches, whose lengths give the positions of the matches. Digits of
cards must pass the Luhn check, bank accounts (IBAN) the mod-97 check. A word such
as "iban" or "ssn" next to a span raises its score, and spans of kinds that no
checksum can confirm are only reported with such a word at hand.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Positions are added up in blocks, so that the time a text takes grows with its matches and not their square.
BLOCK = 256
#: Spans below this score are not reported.
LEAST_SCORE = 0.5
#: What a context word within CONTEXT_CHARS before or after a span adds to its score.
CONTEXT_SCORE = 0.3
CONTEXT_CHARS = 40
#: No match is shorter, so that few matches and the text between them cover CONTEXT_CHARS.
SHORTEST_MATCH = 4
#: Characters of an IBAN by country, as registered.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
#: A match ends where the country's numbers end, whatever word follows. Other countries take what fits.
IBAN = (
    "(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())
    + f"|(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}})(?![A-Za-z0-9])"
)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _ip(match: Column) -> Column:
    # Leading zeros aside, a part of more than three digits is over 255.
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (p.substr(1, 3).cast("int") <= 255))


def _iban(match: Column) -> Column:
    """Country and check digits go last, letters count from 10, and the number must leave 1 over 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    values = F.transform(F.split(turned, ""), lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    rest = F.aggregate(values, F.lit(0), lambda left, v: (left * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a plain string without which a text cannot hold a match, and
    ``check`` confirms a match, which then starts with ``score``.
    """

    name: str
    pattern: str
    score: float
    context: str
    needs: str | None = None
    check: object = None


# Possessive repetition and look-behind keep the patterns linear on very long runs; they change no match.
#: Kinds in the order in which spans of equal start are listed.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "mail|contact|write",
        needs="@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server", needs=".", check=_ip),
    Kind("card", r"(?<![0-9])[0-9](?:[ -]?[0-9]){13}(?:[ -]?[0-9])*+", 0.8, "card|visa|credit|payment", check=_card),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax", needs="+", check=_phone),
    Kind("iban", IBAN, 0.7, "iban|account|bank", check=_iban),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social security|tax id", needs="-"),
)
#: The kinds that are reported whatever stands near them.
BASE_KINDS = ("email", "ip", "card", "phone")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; as an element of an array, the value is computed once and not for every match."""
    return F.transform(F.array(value), use)[0]


def _running(lengths: Column, begin: Column) -> Column:
    """Where each of ``lengths`` begins if they follow one another from ``begin``."""
    none = F.array().cast("array<int>")
    state = F.struct(begin.cast("int").alias("at"), none.alias("all"))

    def add(s: Column, length: Column) -> Column:
        return F.struct((s["at"] + length).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all"))

    return F.aggregate(lengths, state, add, lambda s: s["all"])


def _begins(lengths: Column) -> Column:
    """:func:`_running` from 0 for long arrays, block by block."""
    blocks = F.transform(F.sequence(F.lit(1), F.size(lengths), F.lit(BLOCK)), lambda at: F.slice(lengths, at, BLOCK))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, length: total + length))
    return F.flatten(F.zip_with(blocks, _running(totals, F.lit(0)), _running))


def _spans_of(kind: Kind, rank: int, text: Column) -> Column:
    """Confirmed matches of one kind as structs of start, rank, end, kind and score."""
    parts = F.split(text, kind.pattern, -1)
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"), parts.alias("part"))
    near = rf"(?i)\b(?:{kind.context})"
    chars, reach = F.lit(CONTEXT_CHARS), CONTEXT_CHARS // SHORTEST_MATCH

    def span(every: Column, begins: Column, pair: Column, i: Column) -> Column:
        earlier = F.slice(every, F.greatest(i - reach + 1, F.lit(1)), F.least(i, F.lit(reach)))
        earlier = F.transform(earlier, lambda p: F.concat(F.right(p["part"], chars), p["match"]))
        later = F.slice(every, i + 2, reach + 1)
        later = F.transform(later, lambda p: F.concat(F.left(p["part"], chars), F.coalesce(p["match"], F.lit(""))))
        before = F.right(F.concat(F.array_join(earlier, ""), F.right(pair["part"], chars)), chars)
        after = F.left(F.array_join(later, ""), chars)
        start = F.get(begins, i) + F.length(pair["part"])
        score = kind.score + F.when(before.rlike(near) | after.rlike(near), CONTEXT_SCORE).otherwise(0.0)
        good = kind.check(pair["match"]) if kind.check else F.lit(True)
        found = F.struct(
            start.cast("int").alias("start"),
            F.lit(rank).alias("rank"),
            (start + F.length(pair["match"])).cast("int").alias("end"),
            F.lit(kind.name).alias("kind"),
            F.round(score, 2).alias("score"),
        )
        return F.when(pair["match"].isNotNull() & good, found)

    def spans(every: Column) -> Column:
        lengths = F.transform(every, lambda p: F.length(p["part"]) + F.coalesce(F.length(p["match"]), F.lit(0)))
        begins = _once(lengths, _begins)
        placed = _once(begins, lambda at: F.transform(every, lambda p, i: span(every, at, p, i)))
        return F.filter(placed, lambda s: s["score"] >= LEAST_SCORE)

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    may_match = text.contains(kind.needs) if kind.needs else F.lit(True)
    return F.when(may_match & text.rlike(kind.pattern), _once(pairs, spans)).otherwise(none)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``personal``, an array of (kind, start, end, score).

    Positions are code points, the end exclusive; spans are ordered by start,
    then by kind. Empty and NULL texts have no spans; repeated rows and repeated
    or NULL ids each keep their row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = F.array_sort(F.concat(*(_spans_of(kind, rank, text) for rank, kind in enumerate(KINDS))))
    return docs.select(
        id_col,
        F.transform(
            spans,
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")),
        ).alias("personal"),
    )
