"""Personal data in texts: patterns propose spans, checks confirm them.

E-mail addresses, IPv4 addresses, card numbers (Luhn check), phone numbers and
IBANs (mod-97 check) are found with built-in functions. Every span has a score:
the confidence in its kind, raised when a word such as "card" or "call" stands
just before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.spans import matches

#: Possessive quantifiers and look-behinds only keep the search linear on long runs.
EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Countries by the number of characters of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """An IBAN of its country's length, so that words behind it stay out; else any length."""
    forms = []
    for length, countries in IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{end}")
    forms.append(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


IBAN = iban_pattern()

IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IP_IN_RANGE = rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"

#: Confidence without context, and words that raise it.
KINDS = {
    "email": (0.9, r"(?i)\b(?:e-?mail|mail|contact|write)\b"),
    "ip": (0.6, r"(?i)\b(?:ip|host|server|address)\b"),
    "card": (0.7, r"(?i)\b(?:card|visa|mastercard|credit|debit|karte|tarjeta|carte)\b"),
    "phone": (0.6, r"(?i)\b(?:phone|call|tel|mobile|fax|telefon|teléfono)\b"),
    "iban": (0.8, r"(?i)\b(?:iban|account|bank|konto|cuenta|compte)\b"),
}
CONTEXT_BONUS = 0.1


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Every second digit from the right is doubled, and the digit sum ends in 0."""
    doubled = F.transform(
        F.split(F.reverse(digits(value)), ""),
        lambda d, i: d.cast("int") * (F.lit(1) + i % 2) - F.when((i % 2 == 1) & (d >= "5"), 9).otherwise(0),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """The first four characters move to the end, letters count from A = 10, the rest is 1."""
    plain = F.replace(value, F.lit(" "))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    remainder = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda rest, c: F.when(c <= "9", rest * 10 + F.ascii(c) - 48).otherwise(
            rest * 100 + F.ascii(c) - 55
        ) % 97,
    )
    return remainder == 1


def personal_data(text: Column) -> Column:
    """All spans of a text, by kind in the order of `KINDS`, then by place.

    An array of `kind, start, end` (code points, end exclusive), `value, score`.
    Matches are the leftmost ones that do not overlap within their kind. NULL and
    empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    digits_in = lambda s, least, most: F.length(digits(s["value"])).between(least, most)
    found = {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda s: s["value"].rlike(IP_IN_RANGE)),
        "card": F.filter(
            matches(text, CARD),
            lambda s: F.when(digits_in(s, 13, 19), passes_luhn(s["value"])).otherwise(False),
        ),
        "phone": F.filter(matches(text, PHONE), lambda s: digits_in(s, 9, 15)),
        "iban": F.filter(matches(text, IBAN), lambda s: passes_mod97(s["value"])),
    }

    def scored(kind: str, spans: Column) -> Column:
        confidence, context = KINDS[kind]
        return F.transform(
            spans,
            lambda s: F.struct(
                F.lit(kind).alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                s["value"].alias("value"),
                F.when(s["before"].rlike(context), confidence + CONTEXT_BONUS)
                .otherwise(confidence).alias("score"),
            ),
        )

    return F.concat(*(scored(kind, spans) for kind, spans in found.items()))


def with_personal_data(documents: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """Adds `out_col` with the spans of `personal_data`; all rows and other columns are kept."""
    return documents.withColumn(out_col, personal_data(documents[text_col]))
