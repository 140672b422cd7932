"""Text normalization for comparing team names across fetches."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(text: str | None) -> str | None:
    """NFC form, trimmed, each run of white space collapsed to one space, lower case."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


def normalized_name(name: Column) -> Column:
    """`normalize_name` as a vectorized column expression.

    Spark has no built-in Unicode normalization, so this runs in Python over
    Arrow batches; apply it to distinct names, not to every row. The function
    is defined here, inside the call, so executors receive it by value and
    need no installed copy of this package.
    """

    def normalize(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda s: " ".join(ud.normalize("NFC", s).split()).lower(), na_action="ignore")

    return F.pandas_udf(normalize, "string")(name)
