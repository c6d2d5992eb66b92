"""Safe column references.

Event-log attribute names contain colons, spaces and sometimes dots
(``org:resource``, ``organization involved``), so every reference is
backtick-quoted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Column ``name`` taken literally, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")
