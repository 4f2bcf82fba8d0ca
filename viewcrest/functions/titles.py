"""Namespace extraction and decoding for page titles."""

import unicodedata
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    octet_length,
    pandas_udf,
    regexp_extract,
    when,
)


def namespace_of(title: Column) -> Column:
    """Extract the namespace before a title's first colon, or an empty string if there is none.

    A colon followed by an underscore, as in `Saga:_Part_2`, is punctuation and not a delimiter.
    """
    return regexp_extract(title, r"\A([^:]*+):(?!_)", 1)


def decode_title(title: Column) -> Column:
    """Percent-decode a title repeatedly, then normalize it to Unicode NFC.

    Spark has no Unicode normalization, so this uses a pandas UDF, but only on titles containing a
    percent sign or a non-ASCII character. Apply it to distinct pages rather than to raw records.
    """
    needs_decoding = title.contains("%") | (octet_length(title) != length(title))
    # Mark the UDF as nondeterministic to prevent pushdown. Otherwise Spark inlines it into any
    # filter or join that it pushes toward the scan, and ends up decoding every raw record.
    decode_udf = pandas_udf(_decode_titles_udf, "string").asNondeterministic()
    return coalesce(decode_udf(when(needs_decoding, title)), title)


def _decode_titles_udf(titles: pd.Series) -> pd.Series:
    return titles.map(_decode, na_action="ignore")


def _decode(title: str) -> str:
    while "%" in title:
        try:
            unescaped = unquote_to_bytes(title).decode("utf-8")
        except UnicodeDecodeError:
            break
        if unescaped == title:
            break
        title = unescaped
    return unicodedata.normalize("NFC", title)
