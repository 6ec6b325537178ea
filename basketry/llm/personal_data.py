"""Personal data in texts: patterns propose spans, checks confirm them, nearby words adjust the score.

Everything runs as Spark SQL expressions. Positions come from splitting a text
at a pattern: the pieces between matches and the matches themselves, added up,
give each match's place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans, leftmost first and without overlap. A span
    starts with ``base`` points, gains 0.5 if one of the ``context`` words
    (a regular expression over lower-case text) stands within 40 characters
    before it, and counts from 0.5 points on.
    """

    name: str
    pattern: str
    base: float = 1.0
    context: str = ""
    cue: str = ""  # text without this character cannot match; empty: always search


#: Possessive quantifiers and the look-behinds keep the search linear on long runs without changing what matches:
#: where a match from the start of a run fails, one from its middle fails at the same place.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", cue="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", cue="."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", context=r"card|visa|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", context=r"phone|tel|call|fax", cue="+"),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", base=0.0,
         context=r"phone|tel\b|tel\.|call|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,64}(?![A-Za-z0-9])", base=0.0,
         context=r"token|secret|password|passwd|api.?key|credential"),
)


def _remainder_97(letters: Column) -> Column:
    """Remainder by 97 of an account number after its first four characters moved to the end; letters count from 10."""
    turned = F.concat(F.substring(letters, 5, 40), F.substring(letters, 1, 4))
    step = lambda acc, c: F.when(c.rlike("[0-9]"), (acc * 10 + c.cast("int")) % 97).otherwise(
        (acc * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), step)


def _confirmed(kind: str, found: Column) -> Column:
    """Whether the checks of a kind accept the matched text."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        # leading zeros do not change a part's value
        return F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _remainder_97(F.replace(found, F.lit(" "), F.lit(""))) == 1
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """Array of (kind, start, end, score) in code points, the end exclusive, of the spans that count."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches))
    pairs = F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("found"), F.length(g).alias("gap")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<found:string,start:int,end:int>>").alias("out"))

    def place(acc: Column, m: Column) -> Column:
        start = acc["at"] + m["gap"]
        end = start + F.length(m["found"])
        return F.struct(end.alias("at"), F.array_append(
            acc["out"], F.struct(m["found"].alias("found"), start.alias("start"), end.alias("end"))).alias("out"))

    def weigh(s: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40))))
        bonus = F.when(before.rlike(kind.context), 0.5).otherwise(0.0) if kind.context else F.lit(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        (F.lit(kind.base) + bonus).alias("score"))

    placed = F.filter(F.aggregate(pairs, empty, place, lambda acc: acc["out"]), lambda s: _confirmed(kind.name, s["found"]))
    possible = F.contains(text, F.lit(kind.cue)) & text.rlike(kind.pattern) if kind.cue else text.rlike(kind.pattern)
    return (F.when(possible, F.filter(F.transform(placed, weigh), lambda s: s["score"] >= 0.5))
            .otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with a column ``spans``: an array of (kind, start, end, score), in the order of ``kinds``, then by place.

    Places count code points from 0 and the end is exclusive. Spans of
    different kinds may overlap. A NULL or empty text has no spans; all rows
    and columns stay as they are, but for an earlier column ``spans``, which is
    replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("spans", F.concat(*[_spans(text, kind) for kind in kinds]))


def redact_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind of the first.
    Texts without spans, NULL ones included, stay as they are.
    """
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(acc: Column, s: Column) -> Column:
        piece = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                         F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], piece).otherwise(acc["out"]).alias("out"))

    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"].alias("kind"))))
    rebuilt = F.aggregate(ordered, start, replace,
                          lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    found = find_personal_data(docs.withColumnRenamed("spans", "_spans") if "spans" in docs.columns else docs, kinds)
    out = found.withColumn("text", F.when(F.size("spans") > 0, rebuilt).otherwise(text)).drop("spans")
    return out.withColumnRenamed("_spans", "spans") if "spans" in docs.columns else out
