"""Entity names that are nearly alike although they share no code.

A similarity join on edit distance. If at most `k` characters differ, then of any `k + 1` pieces
cut from one name at least one occurs unchanged in the other, at most `k` places away. So each
name looks for its `k + 1` rarest pieces among the runs of characters of all names. Frequent
pieces, such as the words that every name begins with, are only used where a name has no others.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.session import materialise

MAX_DISTANCE = 4
#: Length of the pieces. Short names are cut into shorter ones, down to none at all.
PIECE_LENGTH = 3


@F.pandas_udf(T.StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFD", s))


def cleaned_name(name: Column | str) -> Column:
    """Lower case without accents, with single spaces between words and none around them.

    Only names with characters beyond ASCII pass through Python, to have accents split off.
    """
    name = F.col(name) if isinstance(name, str) else name
    accented = name.rlike(r"[^\x00-\x7F]")
    bare = F.regexp_replace(F.coalesce(_decomposed(F.when(accented, name)), name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(bare), r"(?U)\s+", " "))


def _runs(size: int, step: int) -> Column:
    """All runs of `size` characters of the cleaned name, `step` apart, with their places."""
    if size == 0:
        return F.array(F.struct(F.lit("").alias("piece"), F.lit(None).cast("int").alias("at")))
    count = F.floor((F.length("cleaned") - size) / step).cast("int")
    places = F.when(count >= 0, F.sequence(F.lit(0), F.greatest(count, F.lit(0))))
    return F.transform(
        places,
        lambda i: F.struct(
            F.substr("cleaned", i * step + 1, F.lit(size)).alias("piece"), (i * step).cast("int").alias("at")
        ),
    )


def alike_names(ledger: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of entity names within `max_distance` edits that share a state but no code.

    Names are compared without case, accents and repeated white space. A name that never has a code
    shares none. Each pair occurs once, the smaller name first.
    """
    # Codes and states are gathered from distinct rows, so a task holds names and not ledger rows.
    # Spark would drop `distinct` below a set, hence the lists.
    names = materialise(
        ledger.where(F.col("entity").isNotNull())
        .select("entity", "entity_code", "state")
        .distinct()
        .groupBy("entity")
        .agg(*[F.array_distinct(F.collect_list(c)).alias(n) for c, n in (("entity_code", "codes"), ("state", "states"))])
        .withColumn("cleaned", cleaned_name("entity")),
        "entity-names",
    )
    needed = max_distance + 1
    length = F.length("cleaned")
    in_state = names.select("entity", "cleaned", F.explode("states").alias("state"))
    own_size = F.least(F.floor(length / needed), F.lit(PIECE_LENGTH)).cast("int")

    # Names are cut into pieces of one size by their length, so only names of about that length look for it.
    sizes = range(PIECE_LENGTH + 1)
    cut, runs = [], []
    for size in sizes:
        partner_fits = length >= size * needed - max_distance
        if size < PIECE_LENGTH:
            partner_fits &= length < (size + 1) * needed + max_distance
        cut.append(F.when(own_size == size, _runs(size, size or 1)))
        runs.append(in_state.where(partner_fits).select("entity", "state", F.lit(size).alias("size"), F.inline(_runs(size, 1))))
    # Runs take up far more than the names they come from, by whose size Spark would broadcast them.
    runs = reduce(DataFrame.unionByName, runs).hint("merge")

    frequency = runs.groupBy("state", "size", "piece").agg(F.count(F.lit(1)).alias("n")).hint("merge")
    pieces = (
        in_state.select("entity", "state", own_size.alias("size"), F.inline(F.coalesce(*cut)))
        .join(frequency, ["state", "size", "piece"])
        .groupBy("entity", "state", "size")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct("n", "piece", "at"))), 1, needed).alias("rarest"))
        .select(F.col("entity").alias("entity_a"), "state", "size", F.inline("rarest"))
        .drop("n")
    )
    near = F.coalesce(F.abs(F.col("at") - F.col("place")) <= max_distance, F.lit(True))
    partners = runs.withColumnsRenamed({"entity": "entity_b", "at": "place"})
    pairs = (
        pieces.join(partners, ["state", "size", "piece"])
        .where((F.col("entity_a") < F.col("entity_b")) & near)
        .select("entity_a", "entity_b")
        .distinct()
    )

    def side(letter: str) -> DataFrame:
        return names.select(*[F.col(c).alias(f"{c}_{letter}") for c in ("entity", "cleaned", "codes")])

    distance = F.levenshtein("cleaned_a", "cleaned_b", max_distance)
    return (
        pairs.join(side("a"), "entity_a")
        .join(side("b"), "entity_b")
        .where(~F.arrays_overlap("codes_a", "codes_b"))
        .select("entity_a", "entity_b", distance.alias("distance"))
        .where(F.col("distance") >= 0)
    )
