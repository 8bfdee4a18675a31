"""Helpers for column names derived from data, such as CSV headers and category values."""

import re
import zlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def sanitise_column_names(
    names: Iterable[str], in_use: Iterable[str] = (), reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each name to a column name that is unique under Spark's case-insensitive resolution.

    A name is unchanged unless it is empty, contains a line break, is ``reserved``, or differs only
    by case from an earlier name or one in ``in_use``. Such names get a hash suffix that depends
    only on the name, so later appends to the same table map to the same column.
    """
    seen: dict[str, str | None] = {name.lower(): name for name in in_use}
    seen.update({name.lower(): None for name in ("", *reserved)})
    sanitised = {}
    for name in names:
        single_line = re.sub("[\r\n]", " ", name)
        if name == single_line and seen.setdefault(name.lower(), name) == name:
            sanitised[name] = name
        else:
            sanitised[name] = (
                f"{single_line or 'unnamed'}_{zlib.crc32(name.encode()):x}"
            )
    return sanitised
