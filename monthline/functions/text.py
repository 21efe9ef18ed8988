"""Text helpers for categorical columns.

`strip_text` runs inside the JVM (a regular expression), so it stays in whole-stage
code generation. `text_key` needs Unicode NFKD decomposition, which Spark has no
built-in for; it is an Arrow-batched pandas UDF and is meant to be applied to the
small table of distinct spellings, never to fact rows.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Leading or trailing Unicode white space, as Python's str.strip() removes it:
# the White_Space property under (?U) plus the separators U+001C to U+001F.
EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same characters as a list, for a cheap test of the first and last character.
WHITESPACE_CHARS = (
    [chr(i) for i in range(0x09, 0x0E)] + [chr(i) for i in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"] + [chr(i) for i in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def strip_text(c) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, line breaks) at both ends.

    The regular expression only runs on values whose first or last character is
    white space; every other value passes through after two set lookups.
    """
    v = _col(c)
    edge = F.substring(v, 1, 1).isin(WHITESPACE_CHARS) | F.substring(v, -1, 1).isin(WHITESPACE_CHARS)
    return F.when(edge, F.regexp_replace(v, EDGE_WHITESPACE, "")).otherwise(v)


def is_blank(c) -> Column:
    """True when the value is null or only white space."""
    return _col(c).isNull() | (strip_text(c) == F.lit(""))


def key_of(value):
    """Comparison key of one spelling: lower-case, NFKD, non-ASCII dropped."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value.strip().lower())
    return decomposed.encode("ascii", "ignore").decode("ascii")


@pandas_udf(T.StringType())
def text_key(values: pd.Series) -> pd.Series:
    """Vectorised comparison key; case and accents never change it."""
    return values.map(key_of, na_action="ignore")


# The planner moves filters on a deterministic key below the count of spellings, where it
# would be computed for every fact row.
text_key = text_key.asNondeterministic()
