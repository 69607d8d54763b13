"""Secrets in texts: assigned passwords and tokens, access keys, long hexadecimal
strings, and strings that look random.

Randomness is the Shannon entropy of a window that slides over a candidate string.
The counts behind it are updated by the character that enters and the one that
leaves. Every string belongs to a character class with its own threshold, unless it has
a known harmless form. In `name=value` each side is also measured on its own, so a name
does not hide the class of its value. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.spans import let, matches

#: Possessive quantifiers and look-behinds only keep the search linear on long runs.
ASSIGNMENT = (
    r"(?i:password|passwd|secret|token|api_?key)[\x22']?\x20*[:=]\x20*[\x22']?([A-Za-z0-9+/_.=-]+)"
)
ASSIGNED_CHARS = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}+"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}+"

WINDOW = 20
#: Character classes with the least entropy, in bits for each character, of a random string.
#: The first class that fits counts; the last one takes all strings.
CLASSES = {
    r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]+$": 3.0,
    r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+$": 3.7,
    r"[0-9]": 3.5,
    r"^": 3.6,
}
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
#: Harmless forms: paths or names made of UUIDs, plain words and numbers; the same in one
#: case with numbers right behind words (v2, utf8); joined words (camelCase).
ALLOWED = (
    rf"^[/_=-]*+(?:(?:{UUID}|[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[/_=-]++|$))++$",
    rf"^(?![0-9a-f]+$)[/_=+-]*+(?:(?:{UUID}|[a-z]++[0-9]*+|[0-9]++)(?:[/_=+-]++|$))++$",
    rf"^(?![0-9A-F]+$)[/_=+-]*+(?:(?:{UUID}|[A-Z]++[0-9]*+|[0-9]++)(?:[/_=+-]++|$))++$",
    r"^(?:[a-z]{2}(?=[A-Z]))?+"
    r"(?:(?:[A-Z][a-z]{2,}+|[a-z]{3,}+)(?:[A-Z][a-z](?![a-z]))?+|[A-Z]{2,}+|[/_=+-]++)++$",
)
KINDS = ("assign", "access", "hex", "entropy")


def top_entropy(value: Column) -> Column:
    """The highest Shannon entropy among the windows of `WINDOW` characters.

    For counts c that add up to w, it is log2(w) - sum(c * log2(c)) / w; only the sum
    changes as the window moves.
    """

    def part(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(0.0)

    def slide(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            inside = F.slice(chars, F.greatest(i - WINDOW + 1, F.lit(1)), F.least(i - 1, F.lit(WINDOW - 1)))

            def count(at: Column) -> Column:
                return let(F.get(chars, at), lambda c: F.size(F.filter(inside, lambda x: x == c)))

            enters = let(count(i - 1), lambda n: part(n + 1) - part(n))
            leaves = let(count(i - WINDOW - 1), lambda n: part(n + 1) - part(n))
            total = state["total"] + enters - F.when(i > WINDOW, leaves).otherwise(0.0)
            return let(
                total,
                lambda t: F.struct(
                    t.alias("total"),
                    F.when(i >= WINDOW, F.least(state["least"], t)).otherwise(state["least"]).alias("least"),
                ),
            )

        start = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
        return F.aggregate(
            F.sequence(F.lit(1), F.size(chars)),
            start,
            step,
            lambda s: F.log2(F.lit(float(WINDOW))) - s["least"] / WINDOW,
        )

    return let(F.split(value, ""), slide)


def looks_random(value: Column) -> Column:
    allowed = F.lit(False)
    for form in ALLOWED:
        allowed = allowed | value.rlike(form)
    least = F.lit(None).cast("double")
    for form, threshold in reversed(CLASSES.items()):
        least = F.when(value.rlike(form), threshold).otherwise(least)
    return F.when(~allowed, top_entropy(value) >= least).otherwise(False)


def has_random_part(value: Column) -> Column:
    """Whether a string, or a side of an equals sign in it that fills a window, looks random."""
    sides = F.filter(F.split(value, "="), lambda s: F.length(s) >= WINDOW)
    return F.exists(F.array_distinct(F.concat(F.array(value), sides)), looks_random)


def secrets(text: Column) -> Column:
    """All spans of a text by place, then by kind in the order of `KINDS`.

    An array of `start, rank, kind, end` (code points, end exclusive) and `value`.
    Matches are the leftmost ones that do not overlap within their kind. Strings that
    look random are reported only outside the other kinds. NULL and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))

    def of_kind(kind: str, spans: Column) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                F.lit(kind).alias("kind"),
                s["end"].alias("end"),
                s["value"].alias("value"),
            ),
        )

    long_enough = lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 1)) >= ASSIGNED_CHARS
    known = F.concat(
        of_kind("assign", F.filter(matches(text, ASSIGNMENT), long_enough)),
        of_kind("access", matches(text, ACCESS_KEY)),
        of_kind("hex", matches(text, LONG_HEX)),
    )
    random = of_kind("entropy", F.filter(matches(text, CANDIDATE), lambda s: has_random_part(s["value"])))

    def all_spans(others: Column) -> Column:
        overlaps = lambda s: F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
        return F.array_sort(F.concat(others, F.filter(random, lambda s: ~overlaps(s))))

    return let(known, all_spans)


def with_secrets(documents: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """Adds `out_col` with the spans of `secrets`; all rows and other columns are kept."""
    return documents.withColumn(out_col, secrets(documents[text_col]))
