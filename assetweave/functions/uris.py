"""URI and key helpers, all plain Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AGENT_TYPE_URI = "http://purl.org/dc/terms/Agent"


def uri_tail(col: Column) -> Column:
    """Text after the last '/' (the whole text when there is none)."""
    return F.substring_index(col, "/", -1)


def uri_key(col: Column, length: int) -> Column:
    """Register key: the last '/' segment of an identifier cut to ``length``."""
    return F.substring(uri_tail(col), 1, length)


def prefix_key(col: Column, length: int) -> Column:
    """Dimension key: the first ``length`` characters of a uuid."""
    return F.substring(col, 1, length)


def short_uri(col: Column, home: str) -> Column:
    """Shorten a type URI to a prefixed name.

    The Agent URI becomes ``dcmi:Agent``; a URI with ``/ns/`` keeps the text
    between the first ``/ns/`` and any next ``/ns/``, prefixed by the first
    host label unless the URI lives on the home host; anything else is kept.
    """
    rest = F.substring_index(F.substring(col, F.instr(col, "/ns/") + 4, 1 << 30), "/ns/", 1)
    host_label = F.substring_index(F.substring_index(col, "://", -1), ".", 1)
    return (
        F.when(col == F.lit(AGENT_TYPE_URI), F.lit("dcmi:Agent"))
        .when(F.instr(col, "/ns/") > 0,
              F.when(col.startswith(home), rest)
              .otherwise(F.concat(host_label, F.lit(":"), rest)))
        .otherwise(col)
    )
