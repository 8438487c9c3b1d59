"""Parse string columns into ids, numbers and dates. Malformed values become null and never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring, substring_index, when
from pyspark.sql.types import DataType

from shelfcast.functions.quantities import is_finite
from shelfcast.schemas import DAY, ID, NUMBER

_INTEGER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
_DECIMAL_PATTERN = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_id(text: Column) -> Column:
    """Parse a 64-bit id formatted as ``12`` or ``12.0``. Avoids casting through double, which would lose precision."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(ID)
    )


def parse_number(text: Column) -> Column:
    """Parse a plain, possibly negative decimal with no exponent, currency symbol, unit or thousands separator."""
    number = text.try_cast(NUMBER)
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_date(text: Column) -> Column:
    """A valid day written as ``2022-09-05``, ``2022-09-05 11:00:00`` or ``9/5/2022``."""
    return (
        when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10))
        .when(
            text.rlike(_US_DATE_PATTERN),
            regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast(DAY)
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` with the parser for ``data_type``, falling back to ``try_cast``. Strings are left unchanged."""
    parser = {ID: parse_id, NUMBER: parse_number, DAY: parse_date}.get(data_type)
    return parser(text) if parser else text.try_cast(data_type)
