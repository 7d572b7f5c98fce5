"""Word splitting of remark lines.

A line is split at every single space (U+0020), the way a plain
``String.split(" ")`` does: trailing spaces are dropped first, leading and
doubled spaces leave empty tokens, an empty line is one empty token and a
line of only spaces has none.  Tabs, no-break spaces, punctuation, case and
Unicode form are left alone, so tokens compare by exact code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(line: Column) -> Column:
    """array<string> of the tokens of one line (null for a null line)."""
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
