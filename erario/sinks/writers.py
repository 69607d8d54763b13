"""Writers for the ledger and the indicators."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.positions import with_position
from erario.schema import LEDGER_SCHEMA
from erario.session import materialise, tables_dir

# CSV options that keep text exact: '"' quoting with '"' as its own escape,
# padding kept, NULL as an empty field and empty text as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
# On reading, an unquoted empty field becomes the parser's null marker, and a
# quoted empty field "" becomes empty text. The marker is a control character
# no filing text uses, so empty text is never taken for NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}


# Fields may hold line breaks, so a CSV file is read by one task. A task starts a new file after this many rows.
CSV_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", file_rows: int = CSV_FILE_ROWS) -> None:
    """UTF-8 CSV files of at most `file_rows` rows, each with a header line; an existing path is
    kept unless `mode` says otherwise."""
    df.write.mode(mode).option("maxRecordsPerFile", file_rows).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema=LEDGER_SCHEMA) -> DataFrame:
    """CSV written by `write_csv`, read back with declared types (no inference)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_parquet_by_year(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet partitioned by year; a literal year filter then reads one folder."""
    df.write.mode(mode).partitionBy("year").parquet(path)


VERSION = "erario.version"


def store_version(
    df: DataFrame, name: str, partition_by: tuple[str, ...] = ("year",), path: str | None = None
) -> str:
    """Write the rows as a new table next to the named one; returns its name."""
    path = path or tables_dir(df.sparkSession)
    version = f"{name}_v{uuid.uuid4().hex}"
    writer = df.write.format("parquet").partitionBy(*partition_by)
    writer = writer.option("path", f"{path.rstrip('/')}/{version}") if path else writer
    writer.saveAsTable(version)
    return version


def point_name(
    spark: SparkSession, name: str, version: str, columns: tuple[str, ...] = ("*",), where: str = "true"
) -> DataFrame:
    """Let `name` stand for the rows of a stored version; readers see the old or the new rows."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{VERSION}' = '{version}') "
        f"AS SELECT {', '.join(columns)} FROM {version} WHERE {where}"
    )
    return spark.table(name)


def replace_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ("year",), path: str | None = None) -> DataFrame:
    """Replace a named table as a whole with the frame's rows; return it by name.

    The rows are written to a new version first (below `path`, or in the warehouse). Then
    the name, which is a view, is pointed to it in one step. So the name exists at every
    moment, and a failed write changes nothing. `superseded_versions` tells which earlier
    versions can be dropped.
    """
    return point_name(df.sparkSession, name, store_version(df, name, partition_by, path))


def superseded_versions(spark: SparkSession, name: str) -> list[str]:
    """Earlier versions of a named table that no name stands for any more.

    `DROP TABLE` removes one, once no running query reads it. Its files go too if they lie in
    the warehouse; those in another folder stay.
    """
    database, _, short = name.rpartition(".")
    place = f" IN {database}" if database else ""
    used = set()
    for view in spark.sql(f"SHOW VIEWS{place}").where("not isTemporary").collect():
        properties = spark.sql(f"SHOW TBLPROPERTIES {database + '.' if database else ''}{view['viewName']}")
        used |= {r["value"].rpartition(".")[2] for r in properties.collect() if r["key"] == VERSION}
    tables = [r["tableName"] for r in spark.sql(f"SHOW TABLES{place} LIKE '{short}_v*'").collect()]
    versions = [t for t in tables if re.fullmatch("[0-9a-f]{32}", t.removeprefix(f"{short}_v".lower()))]
    return [f"{database}.{t}" if database else t for t in versions if t not in used]


def _csv_field(c) -> F.Column:
    text = c.cast("string")
    needs_quotes = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_lines(df: DataFrame, decimals: dict[str, int] | None = None) -> DataFrame:
    """Rows rendered as CSV text lines in plain notation (no exponent).

    Doubles listed in `decimals` are printed with that many decimals; other
    doubles with up to 15 significant fraction digits, trailing zeros removed.
    Quotes are added only where a field holds ',', '"' or a line break.
    """
    decimals = decimals or {}
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        type_name = f.dataType.typeName()
        if type_name in ("double", "float"):
            if f.name in decimals:
                text = F.format_string(f"%.{decimals[f.name]}f", c)
            else:
                text = F.regexp_replace(
                    F.regexp_replace(F.format_string("%.15f", c), r"0+\z", ""), r"\.\z", ".0"
                )
            c = F.when(c.isNotNull(), text)
        fields.append(_csv_field(c))
    return df.select(F.concat_ws(",", *fields).alias("line"))


def export_single_csv(
    df: DataFrame,
    path: str,
    order_by: list,
    decimals: dict[str, int] | None = None,
    mode: str = "errorifexists",
) -> None:
    """One ordered CSV file with a header, for a small aggregated result.

    All tasks sort and render the rows; a single one then only puts the stored lines
    together, since the result is one file.
    """
    header = ",".join(_header_field(f.name) for f in df.schema.fields)
    body = csv_lines(df.orderBy(*order_by), decimals)
    spark = df.sparkSession
    head = spark.createDataFrame([(0, header)], "k int, line string")
    rows = materialise(
        body.select(F.lit(1).alias("k"), "line", F.monotonically_increasing_id().alias("i")), "export-lines"
    )
    ordered = (
        head.select("k", "line", F.lit(0).cast("long").alias("i"))
        .unionByName(rows)
        .coalesce(1)
        .sortWithinPartitions("k", "i")
        .select("line")
    )
    ordered.write.mode(mode).option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A written text export as (line_no, line), numbered from 1 within each file."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return with_position(lines, ["file"], [F.col("block"), F.col("row")], "line_no").select("line_no", "line")


def _header_field(name: str) -> str:
    if any(ch in name for ch in ',"\r\n'):
        return '"' + name.replace('"', '""') + '"'
    return name
