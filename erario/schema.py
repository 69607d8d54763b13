"""Ledger schema, spending stages, account levels and the filing dialect."""

from __future__ import annotations

from pyspark.sql import types as T

# Spending stages as filed; they describe the same money at successive steps,
# so amounts of different stages must never be added together.
STAGE_COMMITTED = "Despesas Empenhadas"
STAGE_SETTLED = "Despesas Liquidadas"
STAGE_PAID = "Despesas Pagas"
STAGE_CARRY_UNPROCESSED = "Inscrição de Restos a Pagar Não Processados"
STAGE_CARRY_PROCESSED = "Inscrição de Restos a Pagar Processados"

ALL_STAGES = (
    STAGE_COMMITTED,
    STAGE_SETTLED,
    STAGE_PAID,
    STAGE_CARRY_UNPROCESSED,
    STAGE_CARRY_PROCESSED,
)

# Grand-total account labels: intra-budget and everything else.
TOTAL_EXCEPT_INTRA = "Despesas Exceto Intraorçamentárias"
TOTAL_INTRA = "Despesas Intraorçamentárias"
TOTAL_LABELS = (TOTAL_EXCEPT_INTRA, TOTAL_INTRA)

# A function's residual account is labelled "FUNN - Demais Subfunções".
RESIDUAL_PREFIX = "FU"
RESIDUAL_MARK = "Demais Subfunções"

# Account levels, in the first-match order of the classifier.
LEVEL_TOTAL = "agregado"
LEVEL_RESIDUAL = "agregado_subfuncao"
LEVEL_SUBFUNCTION = "subfuncao"
LEVEL_FUNCTION = "funcao"
LEVEL_OTHER = "outro"

# Raw header names of a filing and the text column each one binds to.
HEADER_TO_FIELD = {
    "Instituição": "entity",
    "Cod.IBGE": "entity_code_text",
    "UF": "state",
    "População": "population_text",
    "Coluna": "stage",
    "Conta": "account",
    "Identificador da Conta": "account_id",
    "Valor": "amount_text",
}
REQUIRED_HEADERS = tuple(HEADER_TO_FIELD)
FIELD_COUNT = len(HEADER_TO_FIELD)

# Filing dialect: ISO-8859-1 text, ';' separated, '"' quoting, three metadata
# lines, then the header on line 4.
FILING_CHARSET = "ISO-8859-1"
FILING_SEPARATOR = ";"
FILING_QUOTE = '"'
HEADER_LINE_NO = 4

AMOUNT_TYPE = T.DecimalType(18, 2)

LEDGER_COLUMNS = (
    "entity",
    "entity_code",
    "state",
    "population",
    "stage",
    "account",
    "account_id",
    "amount",
    "year",
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("entity_code", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("year", T.IntegerType()),
    ]
)

CLASSIFIED_COLUMNS = LEDGER_COLUMNS + ("account_level",)

CLASSIFIED_SCHEMA = T.StructType(
    LEDGER_SCHEMA.fields + [T.StructField("account_level", T.StringType())]
)

FILING_TEXT_COLUMNS = tuple(HEADER_TO_FIELD.values())
