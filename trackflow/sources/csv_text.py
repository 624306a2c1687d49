"""CSV dialects of the transformed zone, parsed from file bodies with JVM regular expressions.

Two dialects are supported:

* ``LOAD_FORMAT``: the warehouse load format.  Comma separated, one header
  line skipped whatever it holds, fields optionally in double quotes with a
  doubled quote inside, records ending at LF or CR LF outside quotes,
  ``NULL``/``null`` and unquoted empty fields are null, a quoted empty field is
  an empty string, nothing trimmed.  Quotes inside a field that doesn't begin
  with one are text, as in 12" mix.  Fields fill columns by position; integer
  columns accept an optional sign, digits and an optional ``.0``.  A file with a
  record of the wrong width, an unclosed quote, text after a closing one, or a
  bad integer is rejected whole.  A CR without LF is text.  An empty file has no
  records.
* ``CHECKER_FORMAT``: the quality checker's reader.  Columns come from the
  header by name, the wide null-token set applies to every field, and a
  short record gets nulls for its missing fields.

Both dialects drop a leading index column, whose header is empty.  Each file is
one row, so parsing, validation and typing happen in the map phase with built-in
functions; only the exploded records leave it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.functions.text import CHECKER_NULL_TOKENS
from trackflow.operators.once import evaluate_once

# A CR that no LF follows is part of the text.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'


@dataclass(frozen=True)
class CsvFormat:
    null_tokens: tuple[str, ...]
    quoted_empty_is_null: bool
    by_header_names: bool
    pad_short_records: bool


LOAD_FORMAT = CsvFormat(("NULL", "null"), quoted_empty_is_null=False, by_header_names=False, pad_short_records=False)
CHECKER_FORMAT = CsvFormat(
    tuple(t for t in CHECKER_NULL_TOKENS if t), quoted_empty_is_null=True, by_header_names=True, pad_short_records=True
)

_INTEGER = r"^[+-]?[0-9]+(\.0)?\z"


def _records(matches: Column) -> Column:
    # The last match is the empty tail after the final line end.
    trimmed = F.slice(matches, 1, F.greatest(F.size(matches) - 1, F.lit(0)))
    return F.when(F.element_at(matches, -1) == "", trimmed).otherwise(matches)


def _fields(record: Column) -> Column:
    line = F.regexp_replace(record, r"\r?\n\z", "")
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)


def _text(token: Column) -> Column:
    """The field's text without its quotes."""
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.when(token.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(token)


def _value(token: Column, fmt: CsvFormat) -> Column:
    quoted = token.startswith('"')
    text = _text(token)
    if fmt.quoted_empty_is_null:
        # Reader semantics: tokens match the value whether quoted or not.
        is_null = text.isin(*fmt.null_tokens) | (text == "")
    else:
        # Load semantics: only unquoted fields match, so a quoted "NULL" stays text.
        is_null = ~quoted & (token.isin(*fmt.null_tokens) | (token == ""))
    return F.when(~is_null, text)


def parse_bodies(files: DataFrame, columns: list[tuple[str, T.DataType]], fmt: CsvFormat = LOAD_FORMAT) -> DataFrame:
    """Per file: ``status`` ('loaded' or 'rejected'), ``reason`` and ``rows``, an array of typed records.

    Input needs ``path`` and ``body``; other columns are kept.
    """
    names = [n for n, _ in columns]
    keep = files.columns
    matched = evaluate_once(files, keep, _m=F.regexp_extract_all(F.col("body"), F.lit(rf"{_FIELD}(?:,{_FIELD})*+(?:\r?\n|\z)"), 0))
    parsed = evaluate_once(
        matched,
        keep,
        _exact=F.array_join(F.col("_m"), "") == F.col("body"),
        _recs=F.transform(_records(F.col("_m")), _fields),
    )
    header = F.get(F.col("_recs"), 0)
    has_index = F.coalesce(F.get(header, 0).isin("", '""'), F.lit(False))
    skip = F.when(has_index, 1).otherwise(0)
    if fmt.by_header_names:
        places = F.transform(F.array(*[F.lit(n) for n in names]), lambda n: F.array_position(F.transform(header, _text), n).cast("int"))
    else:
        places = F.array(*[skip + (i + 1) for i in range(len(names))])
    # Every step is taken once for each file or field; its results are read many times below.
    data = F.slice(F.col("_recs"), F.lit(2), F.size("_recs"))
    valued = evaluate_once(
        parsed,
        [*keep, "_exact"],
        _width=skip + len(columns),
        _places=places,
        _values=F.transform(data, lambda record: F.transform(record, lambda token: _value(token, fmt))),
    )

    def value_at(values: Column, i: int) -> Column:
        place = F.get(F.col("_places"), i)
        return F.when(place > 0, F.get(values, place - 1))

    integers = [i for i, (_name, dtype) in enumerate(columns) if isinstance(dtype, (T.LongType, T.IntegerType))]

    def typed(values: Column) -> Column:
        out = []
        for i, (name, dtype) in enumerate(columns):
            v = value_at(values, i)
            if i in integers:
                v = F.regexp_replace(v, r"\.0\z", "").try_cast(dtype)
            out.append(v.alias(name))
        return F.struct(*out)

    def integers_ok(values: Column) -> Column:
        ok = F.lit(True)
        for i in integers:
            v = value_at(values, i)
            ok = ok & (v.isNull() | (v.rlike(_INTEGER) & F.regexp_replace(v, r"\.0\z", "").try_cast(columns[i][1]).isNotNull()))
        return ok

    problem = F.when(~F.col("_exact"), F.lit("unbalanced quotes or stray characters"))
    if not fmt.pad_short_records:
        width_ok = F.forall("_values", lambda values: F.size(values) == F.col("_width"))
        problem = problem.when(~width_ok, F.lit("a record has the wrong number of fields"))
        problem = problem.when(~F.forall("_values", integers_ok), F.lit("a value does not fit an integer column"))
    judged = evaluate_once(valued, [*keep, "_places", "_values"], _problem=problem)
    nothing = F.array().cast(T.ArrayType(T.StructType([T.StructField(n, t) for n, t in columns])))
    return judged.select(
        *keep,
        F.when(F.col("_problem").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.col("_problem").alias("reason"),
        F.when(F.col("_problem").isNull(), F.transform("_values", typed)).otherwise(nothing).alias("rows"),
    )


def explode_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every accepted file: ``keep`` columns, 1-based record_no, then the columns."""
    keep = ["path"] if keep is None else keep
    # The outer form plus a null filter avoids a second evaluation of ``rows``
    # in a filter the optimizer would otherwise infer from the generator.
    return (
        parsed.select(*keep, F.posexplode_outer("rows").alias("_i", "_r"))
        .where(F.col("_r").isNotNull())
        .select(*keep, (F.col("_i") + 1).cast("int").alias("record_no"), "_r.*")
    )


def format_record(values: list[Column]) -> Column:
    """A line of CSV fields, without its end."""
    # One expression for all fields: code written out for each would be too long for the JVM to compile.
    return F.array_join(F.transform(F.array(*[v.cast("string") for v in values]), format_field), ",")


def format_field(value: Column) -> Column:
    """One CSV field: quoted when it holds a comma, quote, line break or outer space, is empty,
    or equals a null token.

    Null is written as an empty field, so it reads back as null while an
    empty string or the text NULL reads back as itself.
    """
    needs_quotes = value.rlike('[,"\r\n]|^\\s|\\s$') | value.isin("", *LOAD_FORMAT.null_tokens)
    quoted = F.concat(F.lit('"'), F.regexp_replace(value, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(value), F.lit(""))
