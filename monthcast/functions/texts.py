"""Free text as people typed it."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _compose(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def composed(text: Column) -> Column:
    """Text in composed Unicode form (NFC), so that an accented letter is one letter however it was typed.

    Plain ASCII is in that form already and is not sent to the Python workers.
    """
    return F.coalesce(_compose(F.when(text.rlike("[^\\x00-\\x7F]"), text)), text)


def letter_words(text: Column) -> Column:
    """The longest runs of letters and combining marks, in order; NULL for NULL."""
    return F.regexp_extract_all(text, F.lit("[\\p{L}\\p{M}]+"), F.lit(0))
