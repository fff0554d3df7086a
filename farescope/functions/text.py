"""Text normal forms used to match spellings against the carrier and city lists.

Spark SQL has no Unicode normalisation, so the normal form runs as a vectorised
pandas UDF. It works on the distinct values of each batch, so the Python work grows
with the number of spellings rather than with the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_form_text(value: str | None) -> str | None:
    """NFC, trim, collapse inner white space to one space, then case-fold."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).casefold()


@F.pandas_udf(T.StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """Column version of :func:`normal_form_text` (Arrow batches)."""
    return values.map({value: normal_form_text(value) for value in values.unique()})


def normal_form_col(c: Column | str) -> Column:
    return normal_form(F.col(c) if isinstance(c, str) else c)
