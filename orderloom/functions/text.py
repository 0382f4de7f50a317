"""Text normalisation for city names.

Spark SQL has no Unicode normalisation function, so the canonical form of a
city is computed by a vectorised pandas UDF.  Callers apply it to *distinct*
spellings after an aggregation, never to raw rows, so the Python work is
proportional to the number of spellings rather than to the data.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def canonical_city(city: pd.Series) -> pd.Series:
    """Unicode NFC, then leading/trailing white space removed, then lower case."""
    return city.str.normalize("NFC").str.strip().str.lower()
