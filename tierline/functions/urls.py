"""URL parts used to match clicks against domain and host lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.config import SECOND_LEVEL_SUFFIXES

# Optional leading "scheme://", then the host runs to the first '/', '?',
# '#', ':' or space.
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?([^/?#: ]*)"


def host(request: Column) -> Column:
    """Host of a URL with the case kept; null when the URL is null."""
    return F.when(request.isNotNull(), F.regexp_extract(request, _HOST_PATTERN, 1))


def host_without_www(host_col: Column) -> Column:
    """The host without one leading lower-case ``www.``."""
    return F.when(F.startswith(host_col, F.lit("www.")), F.substring(host_col, 5, 1 << 30)
                  ).otherwise(host_col)


def registered_domain(host_col: Column, suffixes=SECOND_LEVEL_SUFFIXES) -> Column:
    """Last two labels of the host, or three under a second-level suffix.

    ``a.b.shop.com.test`` -> ``shop.com.test``; ``www.shop.test`` ->
    ``shop.test``; a host with fewer labels is returned as it is.
    """
    labels = F.split(host_col, r"\.")
    second_last = F.when(F.size(labels) >= 2, F.element_at(labels, -2))
    three = second_last.isin(*suffixes) if suffixes else F.lit(False)
    return F.when(F.coalesce(three, F.lit(False)), F.substring_index(host_col, ".", -3)
                  ).otherwise(F.substring_index(host_col, ".", -2))
