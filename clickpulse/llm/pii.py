"""Personal data in texts, found by patterns, confirmed by checksums and weighed by the words before it.

Everything here is a column expression. Patterns are possessive, so that long runs of letters or digits
neither exhaust the regex engine's stack nor are read again from each of their characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "[A-Za-z0-9._%+-]"
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"

#: Kinds that are always reported, in the order of reports, with their patterns.
BASE = {
    # Starts where a run of letters starts, or where the match before it ended.
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # 16 to 19 digits, and no digit more on either side.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds that need a checksum, telling words before them, or both.
WEIGHED = {
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "short_card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,14}+(?![\x20-]?[0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Words that make a span of the kind likelier when they stand shortly before it.
CONTEXT = {
    "email": "mail|contact",
    "ip": "address|server|host|login",
    "card": "card|visa|master|credit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "short_card": "card|visa|amex|credit|payment",
    "ssn": "ssn|social|security",
}
CONTEXT_REACH = 40
#: Values that `running` combines in one block, and the length of a text's blocks as a power of two.
COMBINED = 128
BLOCK_BITS = 12
#: Scores of a pattern alone, of a passed checksum and of telling words; a weighed span needs LEAST in all.
PATTERN, CHECKSUM, WORDS, LEAST = 0.3, 0.4, 0.3, 0.6


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of value pass the Luhn check, for up to 20 digits."""
    padded = F.lpad(digits(value), 20, "0")
    total = F.lit(0)
    for place in range(1, 21):
        digit = F.substring(padded, place, 1).cast("int")
        total = total + (F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2) if place % 2 else digit)
    return total % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters put last and letters read as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def step(rest: Column, letter: Column) -> Column:
        code = F.ascii(letter)
        return F.when(letter == "", rest).when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(moved, F.lit(0), step) == 1


def confirmed(kind: str, value: Column) -> Column:
    """Whether a match passes the check of its kind."""
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    if kind in ("card", "short_card"):
        return passes_luhn(value)
    return passes_mod_97(value) if kind == "iban" else F.lit(True)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used, also within functions of arrays."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of numbers from 0 up, all values before it combined (0 for none).

    Values are combined in blocks first, then blocks, then within a block, so that no place goes through
    all that is before it. An aggregate that grows an array would copy the array at each step.
    """
    total = lambda part: F.aggregate(part, F.lit(0), combine)

    def from_blocks(blocks: Column) -> Column:
        def within(block: Column, before: Column) -> Column:
            return F.transform(block, lambda _, i: combine(before, total(F.slice(block, F.lit(1), i))))

        return bound(F.transform(blocks, total), lambda totals: F.flatten(
            F.transform(blocks, lambda block, b: bound(total(F.slice(totals, F.lit(1), b)), lambda before: within(block, before)))))

    starts = lambda array: F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(COMBINED))
    return bound(values, lambda array: from_blocks(F.transform(starts(array), lambda i: F.slice(array, i, F.lit(COMBINED)))))


def matches(text: Column, pattern: str) -> Column:
    """begin, end (in characters), value and the text shortly before every match of the pattern, from left to right."""
    nothing = F.from_json(F.lit("[]"), "array<struct<begin:int,end:int,value:string,before:string>>")
    # What lies between the matches gives their places.
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))

    def placed(parts: Column) -> Column:
        gaps, values = parts["gaps"], parts["values"]
        with_gaps = F.transform(values, lambda value, i: F.concat(F.get(gaps, i), value))
        known = F.struct(
            running(F.transform(with_gaps, F.length), lambda a, b: a + b).alias("at"),
            F.transform(with_gaps, lambda part: F.right(part, F.lit(CONTEXT_REACH))).alias("tails"),
        )

        def match(known: Column, value: Column, i: Column) -> Column:
            begin = F.get(known["at"], i) + F.length(F.get(gaps, i))
            # A match has at least four characters, so this many parts reach back far enough.
            few = F.least(i, F.lit(CONTEXT_REACH // 4))
            before = F.concat(F.concat_ws("", F.slice(known["tails"], i - few + 1, few)), F.get(gaps, i))
            return F.struct(
                begin.alias("begin"), (begin + F.length(value)).alias("end"), value.alias("value"),
                F.right(before, F.lit(CONTEXT_REACH)).alias("before"),
            )

        return bound(known, lambda known: F.transform(values, lambda value, i: match(known, value, i)))

    return F.when(text.rlike(pattern), bound(parts, placed)).otherwise(nothing)


def spans_of(text: Column, kind: str) -> Column:
    """Spans of one kind: kind, begin, end, score."""
    kept = F.filter(matches(text, (BASE | WEIGHED)[kind]), lambda match: confirmed(kind, match["value"]))
    checked = CHECKSUM if kind in ("card", "short_card", "iban", "ip") else 0.0

    def scored(match: Column) -> Column:
        told = F.lower(match["before"]).rlike(CONTEXT[kind])
        score = F.lit(PATTERN + checked) + F.when(told, WORDS).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), match["begin"].alias("begin"), match["end"].alias("end"), score.alias("score"))

    spans = F.transform(kept, scored)
    return spans if kind in BASE else F.filter(spans, lambda span: span["score"] >= LEAST - 1e-9)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """docs with spans: kind, begin, end and score of all personal data, by kind and then by place.

    begin and end count characters, end exclusive. Spans of one kind do not overlap, those of different
    kinds may. NULL and empty texts have no spans. Repeated rows get equal results; a column named spans
    in docs is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("spans", F.concat(*(spans_of(text, kind) for kind in BASE | WEIGHED)))


def masked(found: DataFrame) -> DataFrame:
    """The documents of find_personal_data with each span in the text replaced by its kind in brackets.

    Spans that overlap are replaced together, by the kind of the one that begins first.
    """
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["begin"].alias("begin"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))
    # Places are looked up in blocks of the text, as a string is read from its start for each of them.
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{1 << BLOCK_BITS}}}"), F.lit(0))

    def between(blocks: Column, begin: Column, end: Column) -> Column:
        first = F.shiftright(begin, BLOCK_BITS)
        near = F.concat_ws("", F.slice(blocks, first + 1, F.shiftright(end, BLOCK_BITS) - first + 1))
        return F.substring(near, begin.bitwiseAND((1 << BLOCK_BITS) - 1) + 1, end - begin)

    def replaced(known: Column) -> Column:
        blocks, spans, ends = known["blocks"], known["spans"], known["ends"]

        def shown(span: Column, i: Column) -> Column:
            text = F.concat(between(blocks, F.get(ends, i), span["begin"]), F.lit("["), span["kind"], F.lit("]"))
            return F.when(span["begin"] >= F.get(ends, i), text).otherwise("")

        last = F.array_max(F.transform(spans, lambda span: -span["end"]))
        return F.concat(F.concat_ws("", F.transform(spans, shown)), between(blocks, last, F.size(blocks) * (1 << BLOCK_BITS)))

    def with_ends(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda span: -span["end"]), lambda a, b: F.greatest(a, b))
        return bound(F.struct(blocks.alias("blocks"), spans.alias("spans"), ends.alias("ends")), replaced)

    return found.withColumn("text", F.when(F.size("spans") > 0, bound(ordered, with_ends)).otherwise(F.col("text"))).drop("spans")


def listed(spans: Column) -> Column:
    """Spans as kind:begin:end, joined by commas."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string")))
    return F.concat_ws(",", parts)


def span_report(found: DataFrame) -> DataFrame:
    """doc_id, a count for each kind of BASE, the SHA-256 of the list of their spans, and the list of all spans."""
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
