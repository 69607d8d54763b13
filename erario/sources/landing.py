"""Landing files to filing lines, bound text fields and the typed ledger.

The input is a binary-file listing (path, modificationTime, length, content),
as `spark.read.format("binaryFile")` returns it, one row per file. Plain CSV files
and ZIP archives are opened in one pass by `mapInArrow` (see `archives`), which gives
rows of lines for every filing. The header positions of the required columns are
computed once per row, so fields bind by header name without a join. Only then are the lines
exploded and spread over tasks. Splitting into fields, binding, number
parsing and classification are native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.accounts import account_level
from erario.functions.numbers import parse_amount, parse_integer
from erario.functions.text import sorted_distinct, strip_ws
from erario.schema import (
    CLASSIFIED_COLUMNS,
    FIELD_COUNT,
    HEADER_LINE_NO,
    HEADER_TO_FIELD,
    REQUIRED_HEADERS,
)
from erario.sources.archives import MEMBERS_DDL, expand_files

DEFAULT_LANDING_ROOT = "file:/data/landing"

# Stands for a separating ';'. Filings are ISO-8859-1 text, which cannot hold this character.
_SEPARATOR = "\ue000"


def qualified_root(root: str) -> str:
    """The landing root as the binary-file reader writes paths (local paths get 'file:')."""
    root = root.rstrip("/")
    return f"file:{root}" if root.startswith("/") else root


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Binary listing of every file below a landing root (one row per file).

    Pass `qualified_root(root)` as the root of the ingest functions, since the
    listed paths carry the file-system scheme. Files of 2 GiB and more need
    `filing_reader.read_filings`. A root without any ZIP or CSV file is an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "modificationTime", "length", "content")
    )
    if files.where(F.col("path").rlike(r"\.(?i:zip|csv)\z")).select("path").isEmpty():
        raise ValueError(f"there are no filings below {root}")
    return files


def _input_pattern(root: str) -> tuple[str, str]:
    base = root.rstrip("/")
    quoted = base.replace("\\", "\\\\")
    for ch in ".^$|?*+()[]{}":
        quoted = quoted.replace(ch, "\\" + ch)
    inputs = "^" + quoted + r"/([0-9]{4})/([^/]+\.(?i:zip|csv))\z"
    misplaced = "^" + quoted + r"/([^/]+)/([^/]+\.(?i:zip|csv))\z"
    return inputs, misplaced


def landing_inputs(files: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Files exactly one folder below the root, in a four-digit year folder.

    Keeps the content column for the readers. A ZIP or CSV file one level
    down in a folder that is not a year fails the job, naming the file.
    """
    inputs, misplaced = _input_pattern(root)
    path = F.col("path")
    is_input = path.rlike(inputs)
    is_misplaced = path.rlike(misplaced) & ~is_input
    checked = files.where(is_input | is_misplaced).select(
        "*",
        F.when(
            is_misplaced,
            F.raise_error(F.concat(F.lit("filing outside a year folder: "), path)),
        ).alias("_bad"),
    )
    return checked.where(F.col("_bad").isNull() & is_input).select(
        "path",
        F.regexp_extract(path, inputs, 1).cast("int").alias("year"),
        F.lower(F.substring_index(F.regexp_extract(path, inputs, 2), ".", -1)).alias("kind"),
        "modificationTime",
        "length",
        "content",
    )


def list_landing_inputs(files: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    return landing_inputs(files, root).select("path", "year", "kind", "modificationTime", "length")


def expanded(inputs: DataFrame) -> DataFrame:
    """Plain CSV files and CSV members of archives as filing rows, plus one status row per bad archive.

    Each task opens the files of its own input split, so file bytes are never shuffled.
    """
    files = inputs.select("path", "kind", "year", F.unix_micros("modificationTime").alias("arrived_us"), "content")
    return files.mapInArrow(expand_files, MEMBERS_DDL)


def zip_filings(inputs: DataFrame) -> DataFrame:
    """The filing and status rows of ZIP archives only."""
    return expanded(inputs.where(F.col("kind") == "zip"))


def filings(files: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Filings (plain CSV files and CSV archive members) with their lines.

    Columns: path, member (NULL for plain files), year, arrived_us, status,
    offset, header, lines. A long filing has several rows, and `offset`
    lines stand before those of a row. Status rows (lines NULL) mark unreadable,
    empty or CSV-less archives. Each row also gets the filing's header line and,
    for every required column, the field position its header gives it (0 when absent).
    """
    return with_positions(expanded(landing_inputs(files, root)))


def with_positions(rows: DataFrame) -> DataFrame:
    """Adds the header names of each filing and where its required columns stand."""
    with_header = rows.withColumn("header_names", header_names(F.col("header")))
    positions = F.array(
        *[F.array_position("header_names", F.lit(h)).cast("int") for h in REQUIRED_HEADERS]
    )
    return with_header.withColumn("positions", positions)


def filing_lines(files: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Every line of every filing: path, member, year, line_no, line, positions.

    The header positions are computed once per filing, before the lines are
    exploded, so the exploded rows carry eight integers rather than the whole
    filing. One filing may hold a large share of all lines, so its chunks are spread over
    tasks before the lines are taken out of them.
    """
    return lines_of_filings(filings(files, root))


def lines_of_filings(filed: DataFrame) -> DataFrame:
    """The lines of a `filings` frame, whose chunks are spread over tasks (see `filing_lines`)."""
    rows = filed.where(F.col("lines").isNotNull()).repartition("path", "member", "offset")
    exploded = rows.select(
        "path", "member", "year", "arrived_us", "positions", "offset",
        F.posexplode("lines").alias("pos", "line"),
    )
    return exploded.select(
        "path", "member", "year", (F.col("offset") + F.col("pos") + 1).cast("int").alias("line_no"),
        "line", "positions", "arrived_us",
    )


def member_lines(members: DataFrame) -> DataFrame:
    """Numbered lines of expanded archive members (status rows give no line)."""
    rows = members.where(F.col("lines").isNotNull())
    return rows.select(
        "path", "member", "year", "offset", F.posexplode("lines").alias("pos", "line")
    ).select(
        "path", "member", "year", (F.col("offset") + F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def unzip_archives(files: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Numbered raw lines of every CSV member of every yearly archive."""
    return member_lines(zip_filings(landing_inputs(files, root)))


def raw_fields(line: Column) -> Column:
    """Fields of a ';' line split outside double quotes, still quoted as filed.

    A ';' separates fields when an even number of quotes stands before it. Only
    lines with a quote need that look; others take a plain split.
    """
    outside = F.transform(
        F.split(line, '"', -1),
        lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(";"), F.lit(_SEPARATOR))).otherwise(part),
    )
    return F.when(line.contains('"'), F.split(F.array_join(outside, '"'), _SEPARATOR, -1)).otherwise(
        F.split(line, ";", -1)
    )


def field_value(x: Column) -> Column:
    """A raw field as a value: enclosing quotes removed, doubled quotes made
    single, and empty text as NULL."""
    quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    inner = F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    v = F.when(quoted, inner).otherwise(x)
    return F.when(v != F.lit(""), v)


def split_fields(line: Column) -> Column:
    """Fields of a ';' line as values (see `raw_fields` and `field_value`)."""
    return F.transform(raw_fields(line), field_value)


def header_names(header: Column) -> Column:
    """Header names split like data lines, surrounding white space removed."""
    return F.transform(split_fields(header), lambda x: strip_ws(x))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with their fields and field count.

    The fields come out of a one-element generator, so a line is split once. A later filter
    cannot be pushed below the generator, where it would split the line again for each use.
    """
    return lines.where(
        (F.col("line_no") > HEADER_LINE_NO) & (F.col("line") != F.lit(""))
    ).select(
        "path", "member", "year", "line_no", "line", "positions", "arrived_us",
        F.explode(F.array(raw_fields(F.col("line")))).alias("fields"),
    ).withColumn("field_count", F.size("fields"))


def _bind(index: int, header_name: str) -> Column:
    pos = F.col("positions")[index]
    filing = F.concat_ws(" ", F.col("path"), F.coalesce(F.col("member"), F.lit("")))
    missing = F.raise_error(F.concat(F.lit(f"filing lacks column '{header_name}': "), filing))
    # The error is guarded by the row's own data-line test, so it cannot fire
    # for other rows even when the optimizer evaluates it before a filter.
    is_data = (F.col("field_count") == F.lit(FIELD_COUNT)) & (
        F.col("line_no") > F.lit(HEADER_LINE_NO)
    )
    return F.when(pos > 0, field_value(F.try_element_at(F.col("fields"), pos))).when(
        is_data, missing.cast("string")
    )


def bound_fields(data: DataFrame, keep: tuple[str, ...] = (), all_lines: bool = False) -> DataFrame:
    """Text fields of 8-field data lines bound by trimmed header name.

    With `all_lines`, lines with another number of fields stay, with NULL fields.
    """
    rows = data if all_lines else data.where(F.col("field_count") == FIELD_COUNT)
    bound = [
        _bind(i, header).alias(HEADER_TO_FIELD[header]) for i, header in enumerate(REQUIRED_HEADERS)
    ]
    return rows.select("path", "member", "year", "line_no", *keep, *bound)


def scan_locale_csv(
    files: DataFrame, root: str = DEFAULT_LANDING_ROOT, with_arrival: bool = False
) -> DataFrame:
    """Every 8-field data line of every filing as text fields bound by header name.

    With `with_arrival`, each row also carries its file's `modificationTime`.
    """
    keep = ("arrived_us",) if with_arrival else ()
    scanned = bound_fields(data_lines(filing_lines(files, root)), keep=keep)
    if with_arrival:
        scanned = scanned.withColumn("modificationTime", F.timestamp_micros("arrived_us")).drop(
            "arrived_us"
        )
    return scanned


def parse_fields(scanned: DataFrame) -> DataFrame:
    """Typed values of the numeric text fields, per scanned line."""
    return scanned.select(
        "path", "member", "line_no",
        parse_amount("amount_text").alias("amount"),
        parse_integer("population_text").alias("population"),
        parse_integer("entity_code_text").alias("entity_code"),
    )


def to_ledger(scanned: DataFrame, keep_source: bool | tuple[str, ...] = False) -> DataFrame:
    """Scanned text rows to the typed, classified ledger (ten columns).

    With `keep_source`, the source columns (path, member, line_no and, when
    scanned with arrival, modificationTime) are kept in front; it may name further ones.
    """
    source = ["path", "member", "line_no"] + (
        ["modificationTime"] if "modificationTime" in scanned.columns else []
    )
    source += keep_source if isinstance(keep_source, tuple) else ()
    typed = scanned.select(
        *source,
        "entity",
        parse_integer("entity_code_text").alias("entity_code"),
        "state",
        parse_integer("population_text").alias("population"),
        "stage",
        "account",
        "account_id",
        parse_amount("amount_text").alias("amount"),
        F.col("year").cast("int").alias("year"),
        account_level("account").alias("account_level"),
    )
    if keep_source:
        return typed
    return typed.select(*CLASSIFIED_COLUMNS)


def consolidate_ledger(files: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """The typed ledger built from every filing below the landing root."""
    return to_ledger(scan_locale_csv(files, root))


def header_layouts(files: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Distinct header layouts with their filing counts and years.

    Fails, naming a filing, when a layout lacks a required column.
    """
    with_header = filings(files, root).where(F.col("header").isNotNull() & (F.col("offset") == 0))
    layouts = with_header.groupBy(F.col("header_names").alias("header")).agg(
        F.count(F.lit(1)).alias("file_count"),
        sorted_distinct("year").alias("years"),
        F.min(F.concat_ws(" ", F.col("path"), F.coalesce(F.col("member"), F.lit("")))).alias(
            "example"
        ),
    )
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    complete = F.size(F.array_except(required, F.col("header"))) == F.lit(0)
    failure = F.raise_error(
        F.concat(F.lit("header layout lacks a required column, e.g. in "), F.col("example"))
    )
    return layouts.select(
        F.when(complete, F.col("header")).otherwise(failure.cast("array<string>")).alias("header"),
        "file_count",
        "years",
    )


def quarantine_bad_lines_of(data: DataFrame) -> DataFrame:
    """Quarantine rows from `data_lines` output: wrong field counts and bad amounts."""
    wrong_count = data.where(F.col("field_count") != FIELD_COUNT).select(
        "path", "member", "year", "line_no", F.lit("field_count").alias("reason"),
        F.col("field_count").cast("int").alias("fields"), "line",
    )
    bound = bound_fields(data, keep=("line", "field_count"))
    bad_amount = bound.where(
        F.col("amount_text").isNotNull() & parse_amount("amount_text").isNull()
    ).select(
        "path", "member", "year", "line_no", F.lit("amount").alias("reason"),
        F.col("field_count").cast("int").alias("fields"), "line",
    )
    return wrong_count.unionByName(bad_amount)


LEDGER_KIND, QUARANTINE_KIND = "ledger", "quarantine"
QUARANTINE_COLUMNS = ("path", "member", "year", "line_no", "reason", "fields", "line")


def ledger_and_quarantine(data: DataFrame) -> DataFrame:
    """Both results of parsing `data_lines` in one pass, told apart by `kind`.

    Ledger rows have the classified ledger columns, quarantine rows `QUARANTINE_COLUMNS`.
    A line with an unreadable amount gives one of each.
    """
    bound = bound_fields(data, ("line", "field_count"), all_lines=True)
    typed = to_ledger(bound, keep_source=("line", "field_count", "amount_text"))
    complete = F.col("field_count") == FIELD_COUNT
    unreadable = F.col("amount_text").isNotNull() & F.col("amount").isNull()
    reason = F.when(~complete, "field_count").when(unreadable, "amount")
    kinds = F.array_compact(F.array(F.when(complete, LEDGER_KIND), F.when(reason.isNotNull(), QUARANTINE_KIND)))
    rows = typed.withColumn("reason", reason).withColumn("kind", F.explode(kinds))
    source = {"path": "path", "member": "member", "line_no": "line_no", "reason": "reason", "fields": "field_count", "line": "line"}
    quarantined = F.col("kind") == QUARANTINE_KIND
    return rows.select(
        *CLASSIFIED_COLUMNS, *(F.when(quarantined, F.col(c)).alias(name) for name, c in source.items()), "kind"
    )


def quarantine_bad_lines(files: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Data lines that cannot become complete ledger rows, with the reason."""
    return quarantine_bad_lines_of(data_lines(filing_lines(files, root)))


def quarantine_bad_archives(files: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Inputs that yield no data line: unreadable, empty or CSV-less archives,
    and filings without a header or without data."""
    rows = filings(files, root)
    archive_level = rows.where(F.col("status").isNotNull()).select(
        "path", F.lit(None).cast("string").alias("member"), "year", F.col("status").alias("reason")
    ).distinct()
    has_data = F.exists(
        F.transform("lines", lambda x, i: (x != F.lit("")) & (i + F.col("offset") >= HEADER_LINE_NO)), lambda x: x
    )
    filing_level = (
        rows.where(F.col("status").isNull())
        .groupBy("path", "member", "year")
        .agg(F.max(has_data).alias("has_data"), F.max(F.col("offset") + F.size("lines")).alias("n_lines"))
        .where(~F.col("has_data"))
        .select(
            "path", "member", "year",
            F.when(F.col("n_lines") < HEADER_LINE_NO, "no_header").otherwise("no_data").alias("reason"),
        )
    )
    return archive_level.unionByName(filing_level)


def filing_arrivals(files: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Per year folder: listed files, distinct returns filed, and the arrival window."""
    listing = list_landing_inputs(files, root)
    per_year = listing.groupBy("year").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.min("modificationTime").alias("first_arrival"),
        F.max("modificationTime").alias("last_arrival"),
    )
    returns = (
        scan_locale_csv(files, root)
        .groupBy("year")
        .agg(F.count_distinct(strip_ws("entity_code_text")).alias("return_count"))
    )
    return per_year.join(returns, "year", "left").select(
        "year",
        "file_count",
        F.coalesce(F.col("return_count"), F.lit(0)).cast("bigint").alias("return_count"),
        "first_arrival",
        "last_arrival",
    )
