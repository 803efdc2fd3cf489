"""Canonical ``model @ clock`` key of CPU names, to join catalogs from different sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cpu_word(name: Column) -> Column:
    """Remove every ``"CPU "`` from a CPU name."""
    return F.replace(name, F.lit("CPU "), F.lit(""))


def cpu_key(name: Column) -> Column:
    """``model @ clock`` from the name's tokens; null when the name has no GHz clock.

    Tokens are the runs of ``[a-zA-Z0-9.-]``.  A last token equal to ``ghz``
    means the clock is split (``2.20 GHz``): key ``t[0] @ t[-2]t[-1]``; a last
    token merely containing ``ghz`` is the clock itself: ``t[-2] @ t[-1]``;
    otherwise ``t[0] @ t[-3]t[-2]``.  Case is ignored when looking for ``ghz``.
    """
    t = F.regexp_extract_all(name, F.lit(r"[a-zA-Z0-9.\-]+"), 0)

    def at(i: int) -> Column:
        return F.try_element_at(t, F.lit(i))

    last = F.lower(at(-1))
    key = (F.when(last == "ghz", F.concat(at(1), F.lit(" @ "), at(-2), at(-1)))
           .when(last.contains("ghz"), F.concat(at(-2), F.lit(" @ "), at(-1)))
           .otherwise(F.concat(at(1), F.lit(" @ "), at(-3), at(-2))))
    return F.when(F.lower(name).contains("ghz"), key)
