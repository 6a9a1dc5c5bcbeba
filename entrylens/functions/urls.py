"""URL parsing with plain string operations, so malformed URLs never raise an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_query(url: Column) -> Column:
    """Return the URL up to its first question mark."""
    return F.substring_index(url, "?", 1)


def extract_query_param(url: Column, name: str) -> Column:
    """Return the first value of a query parameter, undecoded, or null if it is absent or only in the fragment."""
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    pattern = rf"(?:\A|&){re.escape(name)}=([^&]*)"
    return F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))


def canonical_page(page: Column) -> Column:
    """Lowercase a page URL and strip its fragment, surrounding spaces and trailing slashes."""
    return F.regexp_replace(
        F.lower(F.trim(F.substring_index(page, "#", 1))), r"(?<!/)/+\z", ""
    )
