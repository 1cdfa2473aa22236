"""Personal data in texts, by built-in column functions alone.

Patterns propose spans, checksums confirm them, and words just before a span
raise its score. All patterns take possessive repeats and start only where a run
of their characters starts, so time stays in proportion to a text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "A-Za-z0-9._%+-"
_CONTEXT_CHARS = 40
# Between two items of a list: marks, and at most one short word such as "and".
_LIST_GAP = r"^\P{L}{0,8}(?:\p{L}{1,3}\P{L}{1,8})?$"

# Length of an account number by country, from the IBAN registry and from the countries that use the format without an entry.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD FK", 19: "MK SI", 20: "AT BA EE KZ LT LU XK MN", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM TL SO", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in _IBAN_LENGTHS.items())


def _luhn(match: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(match, "[^0-9]", ""))


def _octets(match: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _phone_digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)


def _mod_97(match: Column) -> Column:
    """ISO 7064: letters count as 10 to 35, the first four characters go last, the rest by 97 is 1."""
    code = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(code, F.lit(5)), F.substring(code, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        digit = c <= "9"
        value = F.ascii(c) - F.when(digit, 48).otherwise(55)
        return F.pmod(rest * F.when(digit, 10).otherwise(100) + value, F.lit(97))

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what it looks like, what confirms it, and what it scores.

    A span counts if its score reaches ``needed``; ``near`` are words which, shortly
    before the span or before the list that it is in, add 0.4.
    """

    name: str
    pattern: str
    valid: object
    score: float
    near: str
    needed: float = 0.0


BASE_KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.6,
        "mail|contact|write",
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", _octets, 0.5, r"\bip\b|host|server|address"),
    # Runs of digits with at most one space or hyphen between two of them, 12 to 19 digits in all.
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
        _luhn,
        0.6,
        "card|visa|credit|debit|payment",
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_digits, 0.5, "phone|tel|call|mobile|fax"),
)

ADDED_KINDS = (
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
        _mod_97,
        0.6,
        "iban|account|bank",
    ),
    # Nine digits alone prove nothing, so the words before them must.
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        "ssn|social security",
        needed=0.6,
    ),
)

_BLOCK = 200


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """array<struct<start, order, end, kind, score>> of a kind, in code points, the end exclusive.

    The pieces between the matches give the positions of the matches.
    """
    pieces = F.zip_with(
        F.split(text, kind.pattern, -1),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).alias("skip"), F.length(match).alias("chars"), match.alias("match"), F.right(gap, F.lit(_CONTEXT_CHARS)).alias("gap")
        ),
    )
    matches = F.filter(pieces, lambda p: p["match"].isNotNull())
    nothing = "array<struct<start:int,end:int,match:string,near:boolean>>"

    def place(done: Column, p: Column) -> Column:
        start = done["at"] + p["skip"]
        end = start + p["chars"]
        before = F.right(F.concat(done["before"], p["gap"]), F.lit(_CONTEXT_CHARS))
        near = F.lower(before).rlike(f"(?<![a-z])(?:{kind.near})") | (done["near"] & p["gap"].rlike(_LIST_GAP))
        span = F.struct(start.alias("start"), end.alias("end"), p["match"].alias("match"), near.alias("near"))
        return F.struct(
            end.alias("at"),
            F.right(F.concat(before, p["match"]), F.lit(_CONTEXT_CHARS)).alias("before"),
            near.alias("near"),
            F.concat(done["spans"], F.array(span)).alias("spans"),
        )

    def place_block(done: Column, block: Column) -> Column:
        # Adding to an array copies it, so spans are gathered in short arrays.
        def gathered(own: Column) -> Column:
            blocks = F.concat(done["blocks"], F.array(own["spans"]))
            return F.struct(own["at"].alias("at"), own["before"].alias("before"), own["near"].alias("near"), blocks.alias("blocks"))

        fresh = F.struct(*[done[c].alias(c) for c in ("at", "before", "near")], F.array().cast(nothing).alias("spans"))
        return F.aggregate(block, fresh, place, gathered)

    def in_blocks(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(_BLOCK))
        return F.transform(starts, lambda i: F.slice(whole, i, F.lit(_BLOCK)))

    # As a variable of a function the matches are found once, not once for each block.
    blocks = F.get(F.transform(F.array(matches), in_blocks), F.lit(0))
    start = F.struct(
        F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("near"), F.array().cast(f"array<{nothing}>").alias("blocks")
    )
    placed = F.aggregate(blocks, start, place_block, lambda done: F.flatten(done["blocks"]))
    scored = F.transform(
        F.filter(placed, lambda s: kind.valid(s["match"])),
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(order).alias("order"),
            s["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            F.round(F.lit(kind.score) + F.when(s["near"], 0.4).otherwise(0.0), 2).alias("score"),
        ),
    )
    kept = F.filter(scored, lambda s: s["score"] >= kind.needed)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    return F.when(text.rlike(kind.pattern), kept).otherwise(none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with the spans of personal data in each text.

    Adds ``base_spans`` (email, ip, card, phone) and ``spans`` (these and further
    kinds), arrays of struct<start, order, end, kind, score> by start, then kind,
    and one array ``<kind>_spans`` for each kind; columns of these names are
    replaced. Null and empty texts have none. Spans of different kinds may overlap.
    """
    kinds = BASE_KINDS + ADDED_KINDS
    whole = docs.withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    found = whole.withColumns({f"{k.name}_spans": _spans(F.col("__text"), k, i) for i, k in enumerate(kinds)}).drop("__text")

    def by_start(group: tuple[Kind, ...]) -> Column:
        return F.array_sort(F.concat(*[F.col(f"{k.name}_spans") for k in group]))

    return found.withColumns({"base_spans": by_start(BASE_KINDS), "spans": by_start(kinds)})
