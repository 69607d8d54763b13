"""Filings read as streams from a landing folder. All filings here are made up."""

import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from erario.plans import batch
from erario.sources import landing
from erario.sources.filing_reader import FilingReader, read_filings

HEAD = "Exercício: 2024\nEscopo: x\nTabela: y\n" + ";".join(landing.REQUIRED_HEADERS) + "\n"


def filing(rows):
    lines = (f"Alfa;{i};AA;10;Despesas Pagas;10 - Saúde;id;{i},50\n" for i in range(rows))
    return (HEAD + "".join(lines)).encode("latin-1")


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    root = tmp_path_factory.mktemp("landing folder")
    for year in ("2023", "2024"):
        (root / year).mkdir()
    with zipfile.ZipFile(root / "2023" / "two.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", filing(25_000))
        archive.writestr("notes.txt", "no filing")
        archive.writestr("folder/b.CSV", filing(3) + b"too;few\nAlfa;1;AA;10;s;a;i;n/d\n")
    whole = (root / "2023" / "two.zip").read_bytes()
    (root / "2024" / "cut off.zip").write_bytes(whole[: len(whole) // 2])
    damaged = bytearray(whole)
    damaged[200:230] = bytes(30)
    (root / "2024" / "damaged member.zip").write_bytes(damaged)
    zipfile.ZipFile(root / "2024" / "empty.zip", "w").close()
    (root / "2024" / "plain.csv").write_bytes(filing(7))
    (root / "2024" / "header only.csv").write_bytes(HEAD.encode("latin-1"))
    (root / "2024" / "none.csv").write_bytes(b"")
    (root / "2024" / "readme.txt").write_text("no filing")
    return root


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_give_the_rows_of_the_binary_listing(spark, root):
    files = landing.read_landing(spark, str(root))
    want = landing.expanded(landing.landing_inputs(files, landing.qualified_root(str(root))))
    columns = [c for c in want.columns if c != "arrived_us"]
    # Spark does not list the file without any byte.
    found = read_filings(spark, str(root)).where("path not like '%/none.csv'")
    assert same_rows(found.select(columns), want.select(columns))


def test_each_member_has_its_own_task(root):
    members = [(p.path.rpartition("/")[2], p.place) for p in FilingReader(str(root)).partitions() if not p.status]
    assert ("two.zip", 0) in members and ("two.zip", 2) in members and ("plain.csv", None) in members


def test_consolidated_folder(spark, root):
    stored = batch.consolidate_folder(spark, str(root), "erario_folder_test")
    want = landing.consolidate_ledger(landing.read_landing(spark, str(root)), landing.qualified_root(str(root)))
    assert want.count() > 25_000 and same_rows(stored, want)
    bad = spark.table("erario_folder_test_quarantine").groupBy("reason").agg(F.count("*")).collect()
    assert sorted(tuple(r) for r in bad) == [("amount", 2), ("field_count", 2)]


def test_memory_does_not_grow_with_the_archive(tmp_path):
    def peak(rows):
        folder = tmp_path / str(rows) / "2024"
        folder.mkdir(parents=True)
        with zipfile.ZipFile(folder / "a.zip", "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("a.csv", filing(rows))
        reader = FilingReader(str(folder.parent))
        (part,) = reader.partitions()
        tracemalloc.start()
        lines = sum(len(x) for batch in reader.read(part) for x in batch.column("lines").to_pylist())
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert lines == rows + 4
        return most

    assert peak(200_000) < 1.3 * peak(20_000)


def test_folders_without_filings_are_an_error(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "readme.txt").write_text("no filing")
    with pytest.raises(ValueError, match="no filings"):
        FilingReader(str(tmp_path)).partitions()
    with pytest.raises(ValueError, match="no filings"):
        landing.read_landing(spark, str(tmp_path))
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "a.csv").write_bytes(filing(1))
    with pytest.raises(ValueError, match="outside a year folder"):
        FilingReader(str(tmp_path)).partitions()
