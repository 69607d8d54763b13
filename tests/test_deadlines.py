"""Alerts for overdue returns over made-up filings that arrive one after the other."""

from datetime import datetime

from erario.streaming import deadlines

FILES_DDL = "path string, modificationTime timestamp, length long, content binary"
HEAD = "a\nb\nc\nInstituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor\n"


def test_alerts_are_raised_once_and_closed(spark, tmp_path):
    folder, out = str(tmp_path / "arriving"), str(tmp_path / "alerts")
    expected = spark.createDataFrame(
        [(code, 2023, f"Entity {code}") for code in (1, 2, 3)] + [(4, 2024, "Entity 4")], "entity_code long, year int, name string"
    ).withColumn("deadline", deadlines.first_of_may(deadlines.F.col("year")))

    def arrive(*filings):
        rows = []
        for name, day, code in filings:
            text = f"{HEAD}Alfa;{code};AA;10;Despesas Pagas;10 - Saúde;x;5,00\n" if code else "not a filing"
            content = bytearray(text.encode("latin-1"))
            rows.append((f"file:/data/landing/2023/{name}.csv", datetime(2024, *day), len(content), content))
        spark.createDataFrame(rows, FILES_DDL).coalesce(1).write.mode("append").parquet(folder)

    def alerts():
        stream = spark.readStream.schema(FILES_DDL).option("maxFilesPerTrigger", 1).parquet(folder)
        deadlines.watch_deadlines(stream, expected, out, f"{out}/_checkpoint").awaitTermination()
        rows = [tuple(r) for r in deadlines.read_alerts(spark, out).collect()]
        assert len(rows) == len(set(rows))
        return {r[0]: r[3] for r in rows}

    arrive(("a", (4, 30), 1))
    assert alerts() == {}
    arrive(("b", (5, 1), None))
    assert alerts() == {2: None, 3: None}
    arrive(("c", (6, 1), 2), ("again", (7, 1), 2), ("d", (8, 1), 1))
    assert alerts() == {2: datetime(2024, 6, 1), 3: None}
    assert alerts() == {2: datetime(2024, 6, 1), 3: None}
