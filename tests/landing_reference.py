"""A plain-Python reading of filing files, used only to check the Spark plans.

It follows the filing rules directly, one file at a time, so it is only fit
for the small test tables.
"""

from __future__ import annotations

import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from erario.functions.text import UNICODE_WHITESPACE

HEADERS = {
    "Instituição": "entity",
    "Cod.IBGE": "entity_code_text",
    "UF": "state",
    "População": "population_text",
    "Coluna": "stage",
    "Conta": "account",
    "Identificador da Conta": "account_id",
    "Valor": "amount_text",
}
WS = UNICODE_WHITESPACE
ROOT = "file:/data/landing"


def listed(files):
    out = []
    for f in files:
        m = re.fullmatch(re.escape(ROOT) + r"/([0-9]{4})/([^/]+\.(zip|csv))", f["path"], re.I)
        if m:
            out.append((f, int(m.group(1)), m.group(3).lower()))
    return out


def lines_of(data: bytes):
    text = data.decode("latin-1")
    pieces = text.split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def filings(files):
    """(path, member, year, lines) for every filing; archive problems skipped."""
    for f, year, kind in listed(files):
        if kind == "csv":
            yield f["path"], None, year, lines_of(f["content"] or b"")
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(f["content"]))
            names = [i.filename for i in z.infolist() if not i.is_dir()]
        except zipfile.BadZipFile:
            continue
        for n in names:
            if n.lower().endswith(".csv"):
                yield f["path"], n, year, lines_of(z.read(n))


def split_fields(line: str):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for x in fields:
        if len(x) >= 2 and x.startswith('"') and x.endswith('"'):
            x = x[1:-1].replace('""', '"')
        out.append(x if x != "" else None)
    return out


def scanned_rows(files):
    rows = []
    for path, member, year, lines in filings(files):
        if len(lines) < 4:
            continue
        header = [(h or "").strip(WS) for h in split_fields(lines[3])]
        for no, line in enumerate(lines[4:], start=5):
            if line == "":
                continue
            fields = split_fields(line)
            if len(fields) != 8:
                continue
            rec = {"path": path, "member": member, "year": year, "line_no": no}
            for h, name in HEADERS.items():
                rec[name] = fields[header.index(h)]
            rows.append(rec)
    return rows


def parse_amount(text):
    if text is None:
        return None
    s = text.strip(WS).replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def parse_integer(text):
    if text is None:
        return None
    s = text.strip(WS).replace(".", "")
    return int(s) if re.fullmatch(r"[0-9]+", s) and int(s) < 2**63 else None


def ledger_rows(files):
    return [
        (
            r["entity"], parse_integer(r["entity_code_text"]), r["state"],
            parse_integer(r["population_text"]), r["stage"], r["account"], r["account_id"],
            parse_amount(r["amount_text"]), r["year"],
        )
        for r in scanned_rows(files)
    ]
