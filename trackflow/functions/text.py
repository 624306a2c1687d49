"""Text helpers: link parsing, null tokens and JSON round trips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.functions._util import as_col

# Null markers of the warehouse CSV load format (an empty field is null too).
LOAD_NULL_TOKENS = ("NULL", "null", "")

# The wider null markers of the quality checker's CSV reader (pandas defaults).
CHECKER_NULL_TOKENS = (
    "",
    "NULL",
    "null",
    "None",
    "NA",
    "<NA>",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def id_from_url(c: Column | str) -> Column:
    """The text after the last '/' of a link, exactly as written.

    A query string stays, a trailing slash gives '', text without '/' is
    returned whole and null stays null.
    """
    return F.substring_index(as_col(c), "/", -1)


def null_tokens(c: Column | str, tokens: tuple[str, ...] = LOAD_NULL_TOKENS) -> Column:
    """Turn exact null markers into real nulls; other text is unchanged."""
    text = as_col(c)
    return F.when(~text.isin(*tokens), text)


def to_json_text(c: Column | str) -> Column:
    """Serialise a nested value to JSON text; null stays null."""
    text = as_col(c)
    return F.when(text.isNotNull(), F.to_json(text))


def json_roundtrip_equal(value: Column | str, text: Column | str, schema: T.DataType) -> Column:
    """Whether parsing ``text`` with ``schema`` gives back ``value`` exactly."""
    parsed = F.from_json(as_col(text), schema)
    return parsed.eqNullSafe(as_col(value))
