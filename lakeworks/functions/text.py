"""Text helpers: cleaned names, ids parsed from URLs, display names, snake_case column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(s) -> Column:
    """Lower-case (Unicode) and trim surrounding blanks."""
    return F.lower(F.trim(_col(s)))


def url_id(url, resource: str) -> Column:
    """The integer in the path segment /<resource>/<digits>/; NULL when absent or not an int."""
    digits = F.regexp_extract(_col(url), rf"/{re.escape(resource)}/(\d+)/", 1)
    return F.when(digits != "", digits.try_cast("int"))


def capitalize_first(s) -> Column:
    """Upper-case the first character only; the rest stays as it is (not title case)."""
    c = _col(s)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substr(c, F.lit(2)))


def hyphens_to_spaces(s) -> Column:
    return F.replace(_col(s), F.lit("-"), F.lit(" "))


_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """camelCase or PascalCase field name to snake_case: dateString -> date_string."""
    return _CAMEL_BOUNDARY.sub("_", name).lower()
