"""Lenient parsing of raw input strings: unparseable values become null.

These functions take and return SQL expression strings. They are applied to dozens of columns at a time, and one
``selectExpr`` call is much faster to build than the equivalent Column expression trees.
"""

from collections.abc import Sequence

_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_MONTH_NAME_DATE_PATTERN = rf"\A(?:{'|'.join(_MONTHS)}) (\d\d?), (?!0000)\d{{4}}\z"
# Raw flag values that parse as true, after lowercasing.
TRUTHY_STRINGS = ("true", "1", "yes")


def bind_variable(name: str, value: str, body: str) -> str:
    """Return an expression that evaluates ``body`` with ``name`` bound to ``value``, which is computed only once.

    This also keeps the body out of Spark's generated code, where the JVM skips JIT compilation of oversized methods.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_double(text: str) -> str:
    """Parse decimal or scientific notation, optionally padded with spaces. NaN and infinities become null."""
    number = f"try_cast({text} AS double)"
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('inf') THEN {number} END"


def parse_integer(text: str, data_type: str = "bigint") -> str:
    """Parse an integer, including forms such as ``1000.0`` or ``1e3``. Fractions and overflows become null.

    The integer check inspects the digits directly, since casting to double would lose precision for 64-bit values.
    """
    significant_digits = r"length(regexp_replace(regexp_replace(written, r'[eE].*|\D', ''), r'0+\z', ''))"
    integer_digits = r"length(regexp_extract(written, r'\A *[+-]?(\d*)'))"
    exponent = (
        r"double(if(written RLIKE '[eE]', regexp_extract(written, r'[eE](\S+)'), '0'))"
    )
    fallback_expr = rf"""CASE
        WHEN written NOT RLIKE r'{_NUMBER_PATTERN}' THEN NULL
        WHEN written NOT RLIKE r'\A[^eE]*[1-9]' THEN 0
        WHEN {integer_digits} + {exponent} - {significant_digits} BETWEEN 0 AND 18
            THEN try_cast(try_cast(written AS decimal(38, 0)) AS {data_type})
    END"""
    return rf"if({text} RLIKE r'\A\d+\z', try_cast({text} AS {data_type}), {bind_variable('written', text, fallback_expr)})"


def parse_flag(text: str) -> str:
    """Parse a boolean: true for any of ``TRUTHY_STRINGS`` (case-insensitive), false otherwise, including for null."""
    return f"coalesce(lower({text}) IN {TRUTHY_STRINGS}, false)"


def _parse_iso_date(text: str) -> str:
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS date) END"


def _parse_month_name_date(text: str) -> str:
    month = f"array_position(array{_MONTHS}, left({text}, 3))"
    day = f"regexp_extract({text}, r'{_MONTH_NAME_DATE_PATTERN}')"
    date_string = f"concat_ws('-', right({text}, 4), string({month}), {day})"
    return f"CASE WHEN {text} RLIKE r'{_MONTH_NAME_DATE_PATTERN}' THEN try_cast({date_string} AS date) END"


# Parsers for the supported date formats: ``2019-03-03`` and ``Mar 3, 2019``.
DATE_FORMATS = {"iso": _parse_iso_date, "month_name": _parse_month_name_date}
ISO_ONLY = ("iso",)


def parse_date(text: str, formats: Sequence[str] = ISO_ONLY) -> str:
    """Parse a valid date from year 1 onward. The entire string must match one of the named ``DATE_FORMATS``."""
    if not formats or not set(formats) <= DATE_FORMATS.keys():
        raise ValueError(f"date formats must be some of {', '.join(DATE_FORMATS)}")
    return f"coalesce({', '.join(DATE_FORMATS[name](text) for name in formats)})"


def parse_as(text: str, data_type: str) -> str:
    """Parse text as ``data_type``, using this module's parsers for int, bigint and double, and ``try_cast`` otherwise."""
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type == "double":
        return parse_double(text)
    return f"try_cast({text} AS {data_type})"
