"""Entities of similar size with similar spending: a nearest-neighbour search over profiles.

Entities are put into bands of population, each twice as wide as the one below, so partners with
half to twice the inhabitants lie in the same band or next to it. Within a band, entities are put
into cells around pivots, which are entities drawn from the band. Each entity is compared with the
cells around its nearest pivots. A band with few entities is one cell, so its search is exact.
Cells are compared in blocks of bounded size, however many entities a cell has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.accounts import function_code
from erario.operators.common import function_rows
from erario.operators.indicators import reference_year
from erario.schema import STAGE_PAID
from erario.session import materialise

NEIGHBOURS = 10
#: Entities for each pivot, and the most pivots of a band. Together they bound what tasks hold.
CELL_SIZE = 1000
MAX_PIVOTS = 1024
#: Cells of each band that an entity is compared with.
PROBES = 12
#: Entities on each side of one comparison.
BLOCK_SIZE = 2000

PROFILE = ["entity_code", "population", "shares"]
FOUND = "entity_code long, neighbour_code long, difference double"


def spending_profiles(ledger: DataFrame) -> DataFrame:
    """`entity_code, population, shares`: how entities divided their payments in the reference year.

    `shares` has one element for every function of that year, in the order of the codes, of
    which there are at most a hundred. Negative sums count as 0. Entities without payments or
    inhabitants are left out.
    """
    year = reference_year(ledger).select("year").scalar()
    rows = function_rows(ledger).where(
        (F.col("stage") == STAGE_PAID) & F.col("entity_code").isNotNull() & (F.col("year") == year)
    )
    sums = rows.groupBy("entity_code", function_code("account").alias("function_code")).agg(
        F.greatest(F.coalesce(F.sum("amount"), F.lit(0)), F.lit(0)).cast("double").alias("paid"),
        F.max("population").alias("population"),
    )
    functions = rows.agg(F.array_sort(F.collect_set(function_code("account")))).scalar()
    entities = sums.groupBy("entity_code").agg(
        F.max("population").alias("population"),
        F.sum("paid").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("function_code", "paid"))).alias("paid"),
    )
    share = F.transform("functions", lambda f: F.coalesce(F.try_element_at("paid", f), F.lit(0.0)) / F.col("total"))
    kept = entities.where("total > 0 AND population > 0").withColumn("functions", functions)
    return kept.select("entity_code", "population", share.alias("shares"))


def _differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Half the sum of absolute differences, for every row of `a` with every row of `b`."""
    out = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        out += np.abs(a[:, i, None] - b[None, :, i])
    return out / 2


def _pivots(banded: DataFrame, cell_size: int) -> dict[int, np.ndarray]:
    """Profiles drawn from each band by a hash of the code, one for every `cell_size` entities.

    They are few by definition: at most `MAX_PIVOTS` for each of some thirty bands.
    """
    sizes = {r["band"]: r["n"] for r in banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {band: min(MAX_PIVOTS, -(-n // cell_size)) for band, n in sizes.items()}
    if not wanted:
        return {}
    # Twice the wanted share is drawn, so that a band hardly ever falls short.
    share = F.create_map(*[F.lit(x) for band, k in wanted.items() for x in (band, min(1.0, (2 * k + 20) / sizes[band]))])
    draw = F.pmod(F.xxhash64("entity_code"), F.lit(1 << 30)) / float(1 << 30)
    drawn: dict[int, list] = {band: [] for band in wanted}
    for r in banded.where(draw < share[F.col("band")]).orderBy(draw, "entity_code").select("band", "shares").toLocalIterator():
        if len(drawn[r["band"]]) < wanted[r["band"]]:
            drawn[r["band"]].append(r["shares"])
    return {band: np.array(rows) for band, rows in drawn.items() if rows}


def similar_entities(
    profiles: DataFrame, k: int = NEIGHBOURS, cell_size: int = CELL_SIZE, probes: int = PROBES, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """`entity_code, neighbour_code, difference`: the `k` most similar others of half to twice the size.

    The difference is 0 for equal shares and 1 for nothing in common; ties go to the smaller code.
    Bands with more than `probes` cells may miss a neighbour; the difference is always exact.
    """
    banded = profiles.withColumn("band", F.floor(F.log2("population")).cast("int"))
    pivots = _pivots(banded, cell_size)

    def nearest_cells(batches: Iterator[pd.DataFrame], steps: tuple[int, ...], count: int) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for band, rows in batch.groupby("band"):
                shares = np.stack(rows["shares"].to_numpy())
                for other in (band + step for step in steps):
                    if other in pivots:
                        near = np.argsort(_differences(shares, pivots[other]), axis=1, kind="stable")[:, :count]
                        out = rows[PROFILE].loc[rows.index.repeat(near.shape[1])]
                        yield out.assign(band=other, cell=near.ravel())

    schema = "entity_code long, population long, shares array<double>, band int, cell int"
    members = materialise(banded.mapInPandas(lambda b: nearest_cells(b, (0,), 1), schema), "members")
    seekers = materialise(banded.mapInPandas(lambda b: nearest_cells(b, (-1, 0, 1), probes), schema), "seekers")

    # Both sides of a cell are cut into blocks, and every pair of blocks is compared by itself.
    cell = ["band", "cell"]
    sizes = members.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / block_size).cast("int").alias("member_blocks")).join(
        seekers.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / block_size).cast("int").alias("seeker_blocks")), cell
    )

    def in_blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("entity_code"), F.col(f"{own}_blocks")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return side.join(sizes, cell).select(*cell, *PROFILE, block.alias(own), every.alias(other))

    def compare(seeking: pd.DataFrame, present: pd.DataFrame) -> pd.DataFrame:
        if seeking.empty or present.empty:
            return pd.DataFrame({"entity_code": [], "neighbour_code": [], "difference": []})
        codes, others = seeking["entity_code"].to_numpy(), present["entity_code"].to_numpy()
        people, sizes = seeking["population"].to_numpy()[:, None], present["population"].to_numpy()[None, :]
        difference = _differences(np.stack(seeking["shares"].to_numpy()), np.stack(present["shares"].to_numpy()))
        difference[(codes[:, None] == others) | (sizes > 2 * people) | (people > 2 * sizes)] = np.inf
        order = np.lexsort((np.broadcast_to(others, difference.shape), difference), axis=1)[:, :k]
        found = pd.DataFrame({
            "entity_code": codes.repeat(order.shape[1]),
            "neighbour_code": others[order].ravel(),
            "difference": np.take_along_axis(difference, order, axis=1).ravel(),
        })
        return found[np.isfinite(found["difference"])]

    keys = [*cell, "seeker", "member"]
    found = (
        in_blocks(seekers, "seeker", "member").groupBy(*keys)
        .cogroup(in_blocks(members, "member", "seeker").groupBy(*keys))
        .applyInPandas(compare, FOUND)
    )
    # Each pair of blocks gives at most k rows for an entity.
    best = F.slice(F.array_sort(F.collect_list(F.struct("difference", "neighbour_code"))), 1, k)
    return found.groupBy("entity_code").agg(best.alias("best")).select("entity_code", F.inline("best")).select(
        "entity_code", "neighbour_code", "difference"
    )
