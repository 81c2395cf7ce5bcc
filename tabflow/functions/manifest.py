"""Parsing and validating raw manifest CSV records as column expressions.

A record is split quote-aware (see ``records.split_quoted``).  It is valid when every quoted field
closes and is followed by a comma or the line end, it has as many fields as its file's header,
PassengerId, Pclass, SibSp, Parch and Survived (when the layout has it) are integers, Age and Fare
are empty or decimal numbers, Survived is 0 or 1, Pclass is 1 to 3, and Sex, trimmed and
lower-cased, is ``male`` or ``female``.  The first failing check names the rejection reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
UNQUOTED = r'(?:[^",][^,]*+)?'
# A line whose every field is a closed quoted field or an unquoted field.
WELL_QUOTED = rf"^(?:{QUOTED}|{UNQUOTED})(?:,(?:{QUOTED}|{UNQUOTED}))*+\z"
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

INTEGER_COLUMNS = ("PassengerId", "Survived", "Pclass", "SibSp", "Parch")
DECIMAL_COLUMNS = ("Age", "Fare")
SEXES = ("male", "female")

REASON_QUOTE = "quote"
REASON_FIELD_COUNT = "field_count"
REASON_TYPE = "type"
REASON_VALUE = "value"


def record_map(fields: Column, header: Column) -> Column:
    """Header name to field text, for a record with the header's field count (else null)."""
    return F.when(F.size(fields) == F.size(header), F.map_from_arrays(header, fields))


def field(record: Column, name: str) -> Column:
    """The field under header column ``name`` (null when absent); an empty field reads as null."""
    value = F.try_element_at(record, F.lit(name))
    return F.when(value != F.lit(""), value)


def is_integer(value: Column, type_name: str) -> Column:
    """Whether the text is an integer that fits ``type_name`` (int or bigint)."""
    return value.rlike(INTEGER) & value.try_cast(type_name).isNotNull()


def is_decimal(value: Column) -> Column:
    """Whether the text is a plain decimal number (no exponent)."""
    return value.rlike(DECIMAL)


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it.

    A column would be written out at each use when a filter on the result moves below the projection that makes it.
    """
    return F.transform(F.array(value), body).getItem(0)


def reject_reason(line: Column, fields: Column, header: Column) -> Column:
    """The first failing check of a record, or null for a valid record."""

    def check(found: Column) -> Column:
        return (
            F.when(~line.rlike(WELL_QUOTED), F.lit(REASON_QUOTE))
            .when(F.size(found) != F.size(header), F.lit(REASON_FIELD_COUNT))
            .otherwise(_once(record_map(found, header), lambda record: _bad_field(header, record)))
        )

    return _once(fields, check)


def _bad_field(header: Column, record: Column) -> Column:
    """Why a field of ``record`` (from ``record_map``) is not valid: its type comes first, then its value; null when all are."""
    def present(name: str) -> Column:
        return F.array_contains(header, F.lit(name))

    bad_int = F.lit(False)
    for name in INTEGER_COLUMNS:
        v = field(record, name)
        type_name = "bigint" if name == "PassengerId" else "int"
        bad_int = bad_int | (present(name) & ~F.coalesce(is_integer(v, type_name), F.lit(False)))
    bad_dec = F.lit(False)
    for name in DECIMAL_COLUMNS:
        v = field(record, name)
        bad_dec = bad_dec | (v.isNotNull() & ~is_decimal(v))
    survived = field(record, "Survived").try_cast("int")
    pclass = field(record, "Pclass").try_cast("int")
    sex = F.lower(F.trim(F.coalesce(field(record, "Sex"), F.lit(""))))
    bad_value = (present("Survived") & ~survived.isin(0, 1)) | ~pclass.between(1, 3) | ~sex.isin(*SEXES)
    return F.when(bad_int | bad_dec, F.lit(REASON_TYPE)).when(F.coalesce(bad_value, F.lit(True)), F.lit(REASON_VALUE))


def typed_columns(record: Column) -> list[Column]:
    """The passenger columns of a valid record, typed; Sex is stored trimmed and lower-cased."""

    def f(name: str) -> Column:
        return field(record, name)

    return [
        f("PassengerId").cast("bigint").alias("PassengerId"),
        f("Survived").cast("int").alias("Survived"),
        f("Pclass").cast("int").alias("Pclass"),
        f("Name").alias("Name"),
        F.lower(F.trim(f("Sex"))).alias("Sex"),
        f("Age").cast("double").alias("Age"),
        f("SibSp").cast("int").alias("SibSp"),
        f("Parch").cast("int").alias("Parch"),
        f("Ticket").alias("Ticket"),
        f("Fare").cast("double").alias("Fare"),
        f("Cabin").alias("Cabin"),
        f("Embarked").alias("Embarked"),
    ]
