"""Scorecard rules compiled to Column expressions.

A rule is data (a mapping, an ordered list of bands or patterns); these
helpers turn it into one CASE expression so a whole scorecard is a single
projection with no Python at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(col: Column, mapping: Mapping, default=None) -> Column:
    """Exact-match lookup; unlisted or null keys give ``default``."""
    expr = None
    for key, value in mapping.items():
        cond = col == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def first_matching_pattern(col: Column, patterns: Iterable, ignore_case: bool = True,
                           default=None) -> Column:
    """Value of the first regular expression found anywhere in ``col``."""
    expr = None
    for pattern, value in patterns:
        regex = f"(?i){pattern}" if ignore_case else pattern
        cond = col.rlike(regex)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def upper_bound_bands(col: Column, bands: Iterable, otherwise) -> Column:
    """First band whose upper bound holds (``col <= bound``); null stays null."""
    expr = None
    for bound, value in bands:
        cond = col <= F.lit(bound)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    expr = expr.otherwise(F.lit(otherwise))
    return F.when(col.isNotNull(), expr)


def box_bands(width: Column, height: Column, bands: Iterable, otherwise) -> Column:
    """First (max width, max height) band holding the size; null size stays null."""
    expr = None
    for max_w, max_h, value in bands:
        cond = (width <= F.lit(max_w)) & (height <= F.lit(max_h))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    expr = expr.otherwise(F.lit(otherwise))
    return F.when(width.isNotNull() & height.isNotNull(), expr)


def tier_ties_down(value: Column, cuts) -> Column:
    """Number of cuts strictly below ``value``: a value equal to a cut takes the lower tier.

    ``cuts`` is a list of Columns or numbers; a null cut counts as not below.
    """
    total = F.lit(0)
    for cut in cuts:
        cut = cut if isinstance(cut, Column) else F.lit(float(cut))
        total = total + F.coalesce(value > cut, F.lit(False)).cast("int")
    return total


def tier_ties_up(value: Column, cuts) -> Column:
    """Number of cuts at or below ``value``: a value equal to a cut takes the upper tier."""
    total = F.lit(0)
    for cut in cuts:
        cut = cut if isinstance(cut, Column) else F.lit(float(cut))
        total = total + F.coalesce(value >= cut, F.lit(False)).cast("int")
    return total


# ---------------------------------------------------------------- scorecards

class Rule:
    """One scoring rule: a name and a way to turn a row into a score Column."""

    name: str

    def column(self) -> Column:
        raise NotImplementedError


class LookupRule(Rule):
    """Exact-match label -> score (unlisted or null labels score ``default``)."""

    def __init__(self, name: str, source: str, mapping: Mapping, default=0.0):
        self.name, self.source, self.mapping, self.default = name, source, dict(mapping), default

    def column(self) -> Column:
        return lookup(F.col(self.source), self.mapping, self.default)


class BandRule(Rule):
    """First ``(upper bound, score)`` band holding the value, else ``otherwise``."""

    def __init__(self, name: str, source: str, bands, otherwise):
        self.name, self.source, self.bands, self.otherwise = name, source, tuple(bands), otherwise

    def column(self) -> Column:
        return upper_bound_bands(F.col(self.source), self.bands, self.otherwise)


class PatternRule(Rule):
    """Score of the first regular expression found in the text (case ignored)."""

    def __init__(self, name: str, source: str, patterns, default=None):
        self.name, self.source, self.patterns, self.default = name, source, tuple(patterns), default

    def column(self) -> Column:
        return first_matching_pattern(F.col(self.source), self.patterns, True, self.default)


class ColumnRule(Rule):
    """A custom rule: any function of the row returning a score Column."""

    def __init__(self, name: str, build):
        self.name, self.build = name, build

    def column(self) -> Column:
        return self.build()


def apply_scorecard(df: DataFrame, rules) -> DataFrame:
    """Add ``<name>_score`` for every rule in one projection."""
    return df.withColumns({f"{r.name}_score": r.column().cast("double") for r in rules})
