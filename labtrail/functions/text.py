"""Text cells: missing-value tokens, header names and folded test names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that CSV readers treat as missing by default (the pandas set):
# compared exactly, with no trimming and case-sensitive.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN",
    "-nan", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the cell is null or exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_missing(c: str | Column) -> Column:
    """The cell text, or null when it is missing."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def normalize_header_name(name: str) -> str:
    """Trim outer white space, lower-case, and turn each space into '_'."""
    return name.strip().lower().replace(" ", "_")


def normalize_name_column(c: str | Column) -> Column:
    """Column form of :func:`normalize_header_name`."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))


def fold_python(text: str | None) -> str | None:
    """NFKC form, trimmed, white-space runs made one space, case-folded."""
    if text is None:
        return None
    text = unicodedata.normalize("NFKC", text)
    return " ".join(text.split()).casefold()


def fold_text(c: str | Column) -> Column:
    """Folded form used to spot spelling variants of one test name.

    Spark has no Unicode NFKC normaliser, so this is an Arrow-batched pandas
    UDF; callers apply it to distinct names only, never to every row.  The
    function is defined here so that it ships to Python workers by value.
    """

    def fold_batch(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def fold(text):
            return " ".join(ud.normalize("NFKC", text).split()).casefold()

        return values.map(fold, na_action="ignore")

    return F.pandas_udf(fold_batch, T.StringType())(_col(c))
