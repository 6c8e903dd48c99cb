"""Personal data in texts: where it is, and texts with it masked.

Regular expressions propose spans, checks on the digits (Luhn for payment
cards, mod 97 for IBANs, value ranges for addresses and phones) confirm them,
and words just before a span raise or lower its score.  Everything is a
column expression: no shuffle, no Python on the executors.

Whatever passes its check is reported; the words before it change only its score.
Phone numbers written without a country code have no such check.  They are reported
only from a score of ``MIN_SCORE``, thus beside a word such as "phone".

Null and empty texts have no spans.  Positions count code points from 0, ends
are exclusive.  Patterns take each start position once and never recurse per
repetition, so long runs of digits or letters cost linear time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import let, running_sum, whole_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_STEP = 0.3


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, score without context, and context words.

    Reports count the ``base`` kinds.  Context decides whether a kind ``by_context`` is reported.
    """
    name: str
    pattern: str
    score: float
    near: str
    base: bool = True
    by_context: bool = False


_LOCAL = r"[A-Za-z0-9._%+-]"
# \G keeps a match that begins right where the one before ended.
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         r"e-?mail|contact|write|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, r"card|visa|credit|debit|payment|tarjeta|carte|karte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, r"phone|tel|call|mobile|fax|whatsapp"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)"
                 r"(?![A-Za-z0-9])", 0.7, r"iban|account|bank|konto|cuenta|compte", base=False),
    Kind("local_phone", r"(?<![0-9+().-])(?<![0-9+().-]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}"
                        r"(?![0-9.-])", 0.3, r"phone|tel|call|mobile|fax|whatsapp", base=False, by_context=True),
)
# Words that speak against personal data right before a number.
UNLIKELY = r"version|release|section|order no|invoice|isbn|sku"

_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    size = F.length(digits)

    def value(i: Column) -> Column:
        d = F.substr(digits, i, F.lit(1)).cast("int")
        return F.when((size - i) % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an IBAN without spaces passes the mod-97 check."""
    turned = F.concat(F.substring(iban, 5, 64), F.substring(iban, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(turned, i, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def confirmed(kind: str, hit: Column) -> Column:
    """The check that a proposed span of this kind has to pass."""
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return let(F.regexp_replace(hit, r"[\x20-]", ""),
                   lambda d: F.when(F.length(d).between(16, 19), luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(F.regexp_replace(hit, "[^0-9]", "")).between(8, 15)
    if kind == "iban":
        return let(F.replace(hit, F.lit(" "), F.lit("")),
                   lambda d: F.when(F.length(d).between(15, 34), mod97(d)).otherwise(False))
    return F.lit(True)


def _proposals(text: Column, kind: Kind) -> Column:
    """Array of (gap, hit): every match with the text before it; the last gap has a null hit."""
    pattern = F.lit(kind.pattern)
    return F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))


def _score(kind: Kind, gap: Column) -> Column:
    return let(F.lower(F.right(gap, F.lit(CONTEXT_CHARS))), lambda near: (
        F.lit(kind.score)
        + F.when(near.rlike(kind.near), CONTEXT_STEP).otherwise(0.0)
        - F.when(near.rlike(UNLIKELY), CONTEXT_STEP).otherwise(0.0)))


def _accepted(kind: Kind, hit: Column, score: Column) -> Column:
    ok = hit.isNotNull() & confirmed(kind.name, hit)
    return ok & (score >= MIN_SCORE) if kind.by_context else ok


def _spans(text: Column, kind: Kind) -> Column:
    def placed(found: Column) -> Column:
        steps = F.transform(found, lambda x, i: (
            F.length(x["gap"]) + F.when(i > 0, F.length(F.get(found, i - 1)["hit"])).otherwise(0)).cast("long"))
        spans = F.zip_with(found, running_sum(steps), lambda x, start: F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(x["hit"])).alias("end"),
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), _score(kind, x["gap"]))).alias("score"),
            x["hit"].alias("hit")))
        kept = F.filter(spans, lambda s: _accepted(kind, s["hit"], s["score"]))
        return F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"]))
    return let(_proposals(text, kind), placed)


SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def find_personal_data(df: DataFrame, text_column: str = "text", output: str = "personal_data") -> DataFrame:
    """Add all spans of personal data, by kind in the order of ``KINDS``, then by start.

    Texts with neither a digit nor an at sign skip the patterns.
    """
    text = whole_text(text_column)
    found = F.concat(*(_spans(text, kind) for kind in KINDS))
    return df.withColumn(output, F.when(text.rlike("[0-9@]"), found)
                         .otherwise(F.array()).cast(SPANS_TYPE))


def mask_personal_data(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every span of personal data by its kind in brackets, such as ``[email]``.

    Null texts stay null; all other columns and rows stay as they are.
    """
    def masked(text: Column, *, kind: Kind) -> Column:
        return F.array_join(F.transform(_proposals(text, kind), lambda x: F.concat(
            x["gap"], F.when(_accepted(kind, x["hit"], _score(kind, x["gap"])), f"[{kind.name}]")
            .otherwise(F.coalesce(x["hit"], F.lit(""))))), "")

    def all_masked(text: Column) -> Column:
        for kind in KINDS:
            text = let(text, partial(masked, kind=kind))
        return text
    text = F.col(text_column)
    return df.withColumn(text_column, F.when(text.rlike("[0-9@]"), all_masked(text)).otherwise(text))


def span_report(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: how many spans of each base kind, their digest, and all spans.

    ``base_sha256`` covers the spans of base kinds as ``kind:start:end``
    joined by commas; ``spans`` lists every span the same way.
    """
    found = find_personal_data(df.select(id_column, text_column), text_column, "_found")
    counted = [k.name for k in KINDS if k.base]
    base = F.filter("_found", lambda s: s["kind"].isin(counted))

    def count(kind: str) -> Column:
        return F.size(F.filter("_found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        id_column,
        *(count(kind).alias(f"n_{kind}") for kind in counted),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("_found")).alias("spans"))
