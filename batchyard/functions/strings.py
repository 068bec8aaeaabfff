"""String keys for matching values that differ only in case or padding."""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Leading or trailing runs of white space (Java's \s plus Unicode spaces).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def ascii_upper(text: Column | str) -> Column:
    """Upper-case ASCII letters only; other letters keep their case."""
    return F.translate(_col(text), string.ascii_lowercase, string.ascii_uppercase)


def email_key(email: Column | str) -> Column:
    """Email compared without case and surrounding white space."""
    return F.lower(strip_space(email))


def sku_key(sku: Column | str) -> Column:
    """SKU compared without ASCII case and surrounding white space."""
    return ascii_upper(strip_space(sku))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), which no SQL function gives."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def loose_key(text: Column | str) -> Column:
    """Text compared without case, Unicode form and surrounding white space; NULL if
    nothing is left of it."""
    return F.nullif(F.lower(strip_space(composed(_col(text)))), F.lit(""))
