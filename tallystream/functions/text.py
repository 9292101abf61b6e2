"""Unicode normalisation of short texts, the one step Spark has no built-in for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc_trimmed(s: pd.Series) -> pd.Series:
    """Strip surrounding white space and compose to Unicode NFC; empty results become NULL.

    Runs on Arrow batches with pandas' vectorised string methods.
    """
    out = s.str.strip().str.normalize("NFC")
    return out.where(out.notna() & (out != ""), None)
