"""Text helpers: phone digits and name keys."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# The UDF below ships with its code, so Python workers can run it even where
# this package is not installed next to them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(text: Column | str) -> Column:
    """Keep only the ASCII digits 0-9 (full-width digits are dropped too)."""
    return F.regexp_replace(_col(text), "[^0-9]", "")


def _name_key(s):
    if not isinstance(s, str):
        return None
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


@pandas_udf(StringType())
def name_key(text: pd.Series) -> pd.Series:
    """Screening key, one Arrow batch at a time: NFKC, lower case, then
    trimmed with every run of white space collapsed to one space.

    Spark has no Unicode normalization built-in; this is the only Python step
    and it runs vectorized over Arrow batches.
    """
    return text.map(_name_key)


def normalized_name(text: Column | str) -> Column:
    """Column form of :func:`name_key`."""
    return name_key(_col(text))


def lower_text(text: Column | str) -> Column:
    """Lower case without trimming."""
    return F.lower(_col(text))
