"""Text expressions that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Prefixes removed from entity names for display, in this order.
ENTITY_PREFIXES = ("Prefeitura Municipal de ", "Prefeitura Municipal do ")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (no-break space too)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def short_entity_name(c: Column | str) -> Column:
    """Display name: every occurrence of each entity prefix removed, case-sensitive."""
    c = F.col(c) if isinstance(c, str) else c
    for prefix in ENTITY_PREFIXES:
        c = F.replace(c, F.lit(prefix), F.lit(""))
    return c


def sorted_distinct(c: Column | str) -> Column:
    """Sorted array of the distinct non-NULL values of a group (code-point order)."""
    return F.array_sort(F.collect_set(c))
