"""Case- and accent-insensitive key folding.

Spark has no Unicode normalization function, so folding runs as an
Arrow-batched pandas UDF. Callers apply it to distinct key values only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def fold_key_text(value: str | None) -> str | None:
    """Unicode case-fold, drop accents (NFD, then combining marks), drop trailing spaces."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.casefold())
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.rstrip(" ")


@pandas_udf(T.StringType())
def _fold_key_udf(values: pd.Series) -> pd.Series:
    return values.map(fold_key_text, na_action="ignore")


def fold_key(col: Column | str) -> Column:
    """Folded form of a key for case- and accent-insensitive comparison."""
    c = F.col(col) if isinstance(col, str) else col
    return _fold_key_udf(c)
