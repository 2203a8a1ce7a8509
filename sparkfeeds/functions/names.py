"""Customer-name normalisation, run inside Arrow-batched pandas UDFs.

The module depends on the standard library only and is registered to be pickled by
value, so executors need nothing installed to run these functions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_name(name: str | None) -> str | None:
    """Compatibility-decomposed, accent-free, lower-case name of letters and digits."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()
    spaced = "".join(ch if (ch.isalpha() or ch.isdecimal()) else " " for ch in bare)
    result = " ".join(spaced.split())
    return result or None


def repair_text(name: str | None) -> str | None:
    """Undo UTF-8 text that was decoded as Latin-1 ('HÃ´pital' -> 'Hôpital'), else keep it."""
    if name is None:
        return None
    try:
        return name.encode("latin-1").decode("utf-8")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return name


def plain_words(name: str | None) -> str | None:
    """Repaired, then normalised as ``normalize_name``."""
    return None if name is None else normalize_name(repair_text(name))


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)


@F.pandas_udf(T.StringType())
def repaired_plain_words(names: pd.Series) -> pd.Series:
    return names.map(plain_words)


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
