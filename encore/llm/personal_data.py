"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

Positions count code points from 0, the end is exclusive.  A null text counts as
empty.  Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import documents, let

#: Characters looked at on either side of a span for words that confirm or deny it.
CONTEXT = 40
#: Characters of the blocks in which that context is looked up, so that a long text isn't read anew for every span.
BLOCK = 1000
#: Spans that score less are dropped, except those of kinds that need no context.
THRESHOLD = 0.5

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """Whether the digits pass the Luhn checksum: every second one from the right counts double."""

    def digit(number: Column, k: Column) -> Column:
        value = F.substring(number, F.char_length(number) - k, 1).cast("int") * (1 + k % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return let(
        digits(found),
        lambda n: F.aggregate(F.sequence(F.lit(0), F.char_length(n) - 1), F.lit(0), lambda total, k: total + digit(n, k)) % 10 == 0,
    )


def mod_97(found: Column) -> Column:
    """Whether an account number has remainder 1 by 97, its first four characters moved to the end."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.char_length(plain)), F.substring(plain, 1, 4))
    values = F.transform(F.split(moved, "(?!^)(?!$)"), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _n_digits(low: int, high: int) -> Callable[[Column], Column]:
    return lambda found: F.char_length(digits(found)).between(low, high)


def _address_parts(found: Column) -> Column:
    """Whether every number of an IP address is at most 255, leading zeros aside."""
    return F.forall(
        F.split(found, r"\."),
        lambda part: let(F.ltrim(part, F.lit("0")), lambda p: (F.char_length(p) < 3) | ((F.char_length(p) == 3) & (p <= "255"))),
    )


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    score: float = 1.0  # before context
    always: bool = True  # kept whatever the context says
    hints: str = ""  # words nearby that raise the score


# Quantifiers are possessive, and a run of characters is tried from its first one
# only (or from the end of the match before), so that long runs take linear time.
# Neither changes what is found.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", hints="mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _address_parts, 0.7, hints="ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", lambda m: _n_digits(12, 19)(m) & luhn(m), 0.8, hints="card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _n_digits(9, 15), 0.7, hints="call|phone|tel|mobile|fax"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+\b", mod_97, 0.9, False, "iban|account|konto|cuenta|compte"),
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", None, 0.3, False, "ssn|social|security"),
)
BASE = tuple(kind.name for kind in KINDS if kind.always)
#: Words nearby that speak against personal data, whatever the kind.
DENIALS = "example|sample|version|isbn|order|invoice"


def _running_sum(values: Column) -> Column:
    """Sums of the array up to each place, in as many passes as its size has binary digits."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(
        steps, values, lambda sums, step: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0)))
    )


def _part(blocks: Column, start: Column, length: Column) -> Column:
    """At most ``length`` characters from ``start`` on, of a text cut into blocks of BLOCK characters."""
    block = F.floor(start / BLOCK).cast("int")
    return F.substring(F.concat_ws("", F.get(blocks, block), F.get(blocks, block + 1)), start - block * BLOCK + 1, length)


def _kind_spans(text: Column, rank: int, kind: Kind) -> Column:
    """Spans of one kind: the text between matches and the matches themselves give the positions.

    The time grows in proportion to the text and to its number of matches, but for a logarithm.
    """
    pieces, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def score(blocks: Column, start: Column, end: Column) -> Column:
        before = _part(blocks, F.greatest(start - CONTEXT, F.lit(0)), F.least(start, F.lit(CONTEXT)))
        near = F.lower(F.concat_ws(" ", before, _part(blocks, end, F.lit(CONTEXT))))
        raised = F.when(near.rlike(rf"\b(?:{kind.hints})\b"), 0.3).otherwise(0.0)
        lowered = F.when(near.rlike(rf"\b(?:{DENIALS})\b"), 0.2).otherwise(0.0)
        return F.least(F.lit(1.0), F.lit(kind.score) + raised - lowered)

    lengths = F.zip_with(pieces, found, lambda piece, match: F.char_length(piece) + F.coalesce(F.char_length(match), F.lit(0)))
    located = F.zip_with(found, let(lengths, _running_sum), lambda match, end: F.struct(match.alias("found"), end.alias("end")))
    valid = F.filter(located, lambda s: s["found"].isNotNull() & (kind.valid(s["found"]) if kind.valid else F.lit(True)))

    def scored(blocks: Column) -> Column:
        def span(s: Column) -> Column:
            start = s["end"] - F.char_length(s["found"])
            return F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                F.lit(kind.name).alias("kind"), score(blocks, start, s["end"]).alias("score"),
            )

        return F.transform(valid, span)

    spans = let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), scored)
    kept = spans if kind.always else F.filter(spans, lambda s: s["score"] >= THRESHOLD)
    return F.when(text.rlike(kind.pattern), kept).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "found") -> DataFrame:
    """The documents with an array of spans (start, rank, end, kind, score), ordered by start, then kind.

    Spans of email, ip, card and phone stay whatever their score; the other
    kinds need context words or a checksum to reach the threshold.  All rows stay,
    repeated ones included; a column that is already named ``into`` is replaced.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    spans = [_kind_spans(whole, rank, kind) for rank, kind in enumerate(KINDS)]
    return docs.withColumn(into, F.sort_array(F.concat(*spans)))


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of those spans, and all spans."""
    found = find_personal_data(documents(spark, source_dir).select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(name)).cast("long").alias(f"n_{name}") for name in BASE]
    return found.select("doc_id", *counts, F.sha2(as_text(of(*BASE)), 256).alias("base_sha256"), as_text(F.col("found")).alias("spans"))
