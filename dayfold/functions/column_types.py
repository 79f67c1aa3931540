"""Column types and detection of lossy type conversions."""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from dayfold.functions.sql_text import literal, quoted

BOOLEAN = "boolean"
NUMBER = "number"
DATE = "date"
TIMESTAMP = "timestamp"
ZONED_TIMESTAMP = "zoned_timestamp"
TEXT = "text"
OTHER = "other"

MAX_PRECISION = 38

# Column metadata keys under which Spark stores the varchar(n) or char(n) type and the default value.
_TEXT_LIMIT_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_DEFAULT_KEY = "CURRENT_DEFAULT"

# Declared string lengths at or above this value are treated as unlimited.
UNLIMITED_LENGTH = 16_777_216

# Number of digits each integer type is guaranteed to hold without overflow.
_INTEGER_DIGITS = {"tinyint": 2, "smallint": 4, "int": 9, "bigint": 18}

_FAMILIES = {
    "boolean": BOOLEAN,
    "date": DATE,
    "timestamp_ntz": TIMESTAMP,
    "timestamp": ZONED_TIMESTAMP,
    "string": TEXT,
}

# Warehouse-style type names accepted in configuration, mapped to their Spark equivalents.
_DECLARED_NAMES = {
    "number": "decimal",
    "numeric": "decimal",
    "integer": "int",
    "float": "double",
    "text": "string",
    "datetime": "timestamp_ntz",
    "timestamp": "timestamp_ntz",
    "timestamp_ltz": "timestamp",
}

_SIZED_NAME = re.compile(r"\s*(\w+)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?\s*")


@dataclass(frozen=True)
class ColumnType:
    """A Spark type with its size limits, an optional SQL default expression and an optional comment."""

    name: str
    family: str
    integer_digits: int | None = None
    scale: int | None = None
    length: int | None = None
    default: str | None = field(default=None, compare=False)
    comment: str | None = field(default=None, compare=False)

    def __str__(self) -> str:
        return self.name

    @classmethod
    def decimal(cls, precision: int, scale: int) -> ColumnType:
        if not (0 < precision <= MAX_PRECISION and scale <= precision):
            raise ValueError(f"decimal({precision},{scale}) is not a valid type.")
        return cls(f"decimal({precision},{scale})", NUMBER, precision - scale, scale)

    @classmethod
    def parse(cls, name: str) -> ColumnType:
        """Parse a Spark type name such as ``bigint``, ``decimal(14,2)`` or ``varchar(12)``."""
        match = _SIZED_NAME.fullmatch(name.lower())
        if not match:
            return cls(name, OTHER)
        base, size, scale = match.groups()
        if base == "decimal":
            return cls.decimal(int(size or MAX_PRECISION), int(scale or 0))
        if base in ("varchar", "char"):
            is_bounded = size is not None and int(size) < UNLIMITED_LENGTH
            return (
                cls(f"{base}({int(size)})", TEXT, length=int(size))
                if is_bounded
                else cls("string", TEXT)
            )
        if base in _INTEGER_DIGITS:
            return cls(base, NUMBER, _INTEGER_DIGITS[base], 0)
        return cls(base, _FAMILIES.get(base, OTHER))

    @classmethod
    def declared(cls, name: str) -> ColumnType:
        """The type that configuration means by a name such as ``NUMBER(18,2)`` or ``TIMESTAMP_NTZ(9)``."""
        return cls.parse(
            re.sub(
                r"\w+",
                lambda match: _DECLARED_NAMES.get(match[0].lower(), match[0]),
                name,
                count=1,
            )
        )

    @classmethod
    def of(cls, column: StructField) -> ColumnType:
        """Return a table column's type, including any length limit, default and comment."""
        parsed = cls.parse(
            column.metadata.get(_TEXT_LIMIT_KEY) or _type_name(column.dataType)
        )
        return replace(
            parsed,
            default=column.metadata.get(_DEFAULT_KEY),
            comment=column.metadata.get("comment"),
        )

    @property
    def is_integer(self) -> bool:
        return self.name in _INTEGER_DIGITS

    @property
    def is_decimal(self) -> bool:
        return self.family == NUMBER and not self.is_integer

    @property
    def is_nested(self) -> bool:
        return self.name.endswith(">")

    @property
    def cast_name(self) -> str:
        """The type name to use in casts. String length limits apply to tables, not to expressions."""
        return "string" if self.family == TEXT else self.name

    def widened(self, extra_digits: int) -> ColumnType:
        """A decimal with up to ``digits`` more integer digits. Other types stay as they are."""
        if not self.is_decimal:
            return self
        return self.decimal(
            min(self.integer_digits + self.scale + extra_digits, MAX_PRECISION),
            self.scale,
        )

    def loss_into(self, target: ColumnType) -> str | None:
        """Describe what a cast to ``target`` could lose, if anything, based on the types rather than the data."""
        if self.family == target.family == NUMBER:
            if self.integer_digits > target.integer_digits:
                return "integer digits"
            return "decimals" if self.scale > target.scale else None
        if (
            self.length is not None
            and target.length is not None
            and self.length > target.length
        ):
            return "characters"
        if self.family in (TIMESTAMP, ZONED_TIMESTAMP) and target.family == DATE:
            return "the time of day"
        if {self.family, target.family} == {TIMESTAMP, ZONED_TIMESTAMP}:
            return "its meaning across time zones"
        return None


STRING = ColumnType.parse("string")

ColumnTypes = dict[str, ColumnType]


def get_column_types(schema: StructType) -> ColumnTypes:
    """Return a schema's types in column order, keyed by lowercase column name."""
    return {column.name.lower(): ColumnType.of(column) for column in schema}


def parse_columns(ddl: str) -> ColumnTypes:
    """Parse column types from a DDL string such as ``"id bigint, amount decimal(14,2)"``."""
    return get_column_types(StructType.fromDDL(ddl))


def to_column_ddl(column_types: ColumnTypes) -> str:
    """Render column definitions for ``CREATE TABLE`` and ``ADD COLUMNS``."""
    return ", ".join(
        f"{quoted(name)} {column_type}"
        + (f" DEFAULT {column_type.default}" if column_type.default else "")
        + (f" COMMENT {literal(column_type.comment)}" if column_type.comment else "")
        for name, column_type in column_types.items()
    )


def _type_name(dtype: DataType) -> str:
    """Like ``simpleString``, but with field names quoted so that Spark can parse the result."""
    if isinstance(dtype, StructType):
        return (
            "struct<"
            + ",".join(
                f"{quoted(subfield.name)}:{_type_name(subfield.dataType)}"
                for subfield in dtype
            )
            + ">"
        )
    if isinstance(dtype, ArrayType):
        return f"array<{_type_name(dtype.elementType)}>"
    if isinstance(dtype, MapType):
        return f"map<{_type_name(dtype.keyType)},{_type_name(dtype.valueType)}>"
    return dtype.simpleString()
