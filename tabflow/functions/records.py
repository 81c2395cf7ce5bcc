"""Variable-width comma-separated records: quoting fields, joining and splitting lines.

A field holding a comma, a double quote, CR or LF is written between double quotes with inner
quotes doubled; a null field is written empty.  Splitting comes in two flavours:

* ``split_quoted`` -- fields separated by commas outside quotes; a field whose first character
  is a quote runs to its closing quote (which must be followed by a comma or the line end),
  loses the enclosing quotes and has ``""`` turned into ``"``.  Any other quote is an ordinary
  character.  Every field is kept, trailing empty ones included.
* ``split_plain`` -- split at every comma, quotes being ordinary characters, with trailing
  empty fields dropped (other empty fields are kept).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEEDS_QUOTES = r'[,"\r\n]'
LINE_BREAK = r"[\r\n]"
# The repeats are possessive, so that matching takes no stack however long a field is.
QUOTED_FIELD = r'^"[^"]*+(?:""[^"]*+)*+"\z'
# One field per match, each introduced by its comma (the line is read with a comma in front): a
# closed quoted field followed by a comma or the end, else anything up to the next comma.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quote_field(field: Column | str) -> Column:
    """The field as written in a record: empty for null, quoted when it needs quotes."""
    text = F.coalesce(_c(field), F.lit(""))
    return F.when(text.rlike(NEEDS_QUOTES), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def join_record(fields: Column | str) -> Column:
    """One text line from an array of fields."""
    return F.array_join(F.transform(_c(fields), quote_field), ",")


def has_line_break(fields: Column | str) -> Column:
    """True when any field holds CR or LF, which a line-oriented file cannot carry."""
    return F.exists(_c(fields), lambda f: F.coalesce(f.rlike(LINE_BREAK), F.lit(False)))


def unquote_field(field: Column) -> Column:
    """A field without its enclosing quotes and with doubled quotes made single, when it is quoted."""
    return F.when(
        field.rlike(QUOTED_FIELD),
        F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_quoted(line: Column | str) -> Column:
    """All fields of a line, quote-aware."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(FIELD), 1)
    return F.transform(raw, unquote_field)


def split_plain(line: Column | str) -> Column:
    """Fields split at every comma with trailing empty fields dropped."""
    return F.split(F.regexp_replace(_c(line), r",+\z", ""), ",", -1)


def head(fields: Column) -> Column:
    """First field (the label)."""
    return F.get(fields, 0)


def tail(fields: Column) -> Column:
    """Fields after the first (the tokens)."""
    return F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))


def line_label(line: Column | str) -> Column:
    """Text before the first comma; the whole line when it has none."""
    return F.substring_index(_c(line), ",", 1)
