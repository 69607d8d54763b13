"""Entity identity resolution: which names and codes denote one entity.

Every ledger row with both a name and a code links the two. Names linked
through a shared code, and codes through a shared name, belong together, over
any number of steps; the groups are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.components import connected_components

#: Links that one task may hold; beyond that, components are found by all tasks in rounds.
ONE_TASK_LINKS = 100_000


def entity_identity_resolution(ledger: DataFrame) -> DataFrame:
    """One row per entity name that has a code: `entity`, `entity_id` (the
    smallest code of its group), and the number of names and codes in the group.
    """
    name = F.struct(F.col("entity").alias("name"), F.lit(None).cast("bigint").alias("code"))
    code = F.struct(F.lit(None).cast("string").alias("name"), F.col("entity_code").alias("code"))
    links = (
        ledger.where(F.col("entity").isNotNull() & F.col("entity_code").isNotNull())
        .select("entity", "entity_code")
        .distinct()
        .select(name.alias("name_node"), code.alias("code_node"))
    )
    members = connected_components(links, "name_node", "code_node", ONE_TASK_LINKS)
    groups = members.groupBy("component").agg(
        F.min("node.code").alias("entity_id"),
        F.count("node.name").alias("component_names"),
        F.count("node.code").alias("component_codes"),
    )
    return (
        members.where(F.col("node.name").isNotNull())
        .join(groups, "component")
        .select(F.col("node.name").alias("entity"), "entity_id", "component_names", "component_codes")
    )
