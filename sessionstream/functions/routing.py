"""Routing and versioning columns for the session tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionstream.schemas import TRIGGER_ORDER

DEFAULT_TABLE_PREFIX = "sessions"
# The shard of ids whose first character is not an ASCII letter or digit, the empty id included.
FALLBACK_SHARD = "_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shard_of(session_id: Column | str) -> Column:
    """Lower-cased first character of the id when it is an ASCII letter or digit, else ``_``.

    Catalog names ignore case, so ``A1`` and ``a1`` share shard ``a``. A digit
    shard stays text.
    """
    first = F.substring(_col(session_id), 1, 1)
    return F.when(first.rlike("^[A-Za-z0-9]$"), F.lower(first)).otherwise(F.lit(FALLBACK_SHARD))


def shard_table_name(shard: Column | str, prefix: str = DEFAULT_TABLE_PREFIX) -> Column:
    """Name of the session table a shard's rows live in, e.g. ``sessions_a``."""
    return F.concat(F.lit(f"{prefix}_"), _col(shard))


def destination_name(session_id: Column | str, dataset: str, prefix: str = DEFAULT_TABLE_PREFIX) -> Column:
    """Qualified destination table of a session id, e.g. ``rides.sessions_b``."""
    return F.concat(F.lit(f"{dataset}."), shard_table_name(shard_of(session_id), prefix))


def change_version(count_events: Column | str) -> Column:
    """The export version of a revision: its event count in lower-case hexadecimal.

    For export only; ordering must use the numeric count, since hex text sorts
    differently (``a`` after ``10``).
    """
    return F.lower(F.hex(_col(count_events).cast("int")))


def trigger_rank(trigger_info: Column | str) -> Column:
    """Numeric rank of a timing label, EARLY < ON_TIME < LATE; unknown labels rank lowest."""
    expr = F.lit(-1)
    for rank, label in enumerate(TRIGGER_ORDER):
        expr = F.when(_col(trigger_info) == F.lit(label), F.lit(rank)).otherwise(expr)
    return expr
