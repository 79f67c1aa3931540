import pytest

from dayfold.functions.column_types import ColumnType


@pytest.mark.parametrize(
    ("declared", "name"),
    [
        ("NUMBER(18,2)", "decimal(18,2)"),
        ("number( 7 )", "decimal(7,0)"),
        ("NUMBER", "decimal(38,0)"),
        ("VARCHAR", "string"),
        ("VARCHAR(12)", "varchar(12)"),
        ("VARCHAR(16777216)", "string"),
        ("TIMESTAMP", "timestamp_ntz"),
        ("TIMESTAMP_NTZ(9)", "timestamp_ntz"),
        ("TIMESTAMP_LTZ", "timestamp"),
        ("VARIANT", "variant"),
        ("array<int>", "array<int>"),
    ],
)
def test_declared_types_map_to_spark_types(declared, name):
    assert ColumnType.declared(declared).name == name


@pytest.mark.parametrize(
    ("source", "target", "loss"),
    [
        ("decimal(10,2)", "decimal(12,3)", None),
        ("decimal(12,2)", "decimal(10,2)", "integer digits"),
        ("decimal(10,0)", "decimal(10,2)", "integer digits"),
        ("decimal(10,2)", "decimal(38,0)", "decimals"),
        ("decimal(18,0)", "bigint", None),
        ("decimal(19,0)", "bigint", "integer digits"),
        ("varchar(5)", "varchar(4)", "characters"),
        ("varchar(4)", "char(4)", None),
        ("char(4)", "string", None),
        ("timestamp_ntz", "date", "the time of day"),
        ("timestamp", "date", "the time of day"),
        ("timestamp", "timestamp_ntz", "its meaning across time zones"),
        ("timestamp_ntz", "timestamp", "its meaning across time zones"),
        ("date", "timestamp_ntz", None),
        ("boolean", "boolean", None),
    ],
)
def test_detects_lossy_casts(source, target, loss):
    assert ColumnType.parse(source).loss_into(ColumnType.parse(target)) == loss


def test_headroom_widens_only_decimals_up_to_max_precision():
    names = ["decimal(4,2)", "decimal(37,2)", "bigint", "date"]
    widened = [ColumnType.parse(name).widened(3).name for name in names]
    assert widened == ["decimal(7,2)", "decimal(38,2)", "bigint", "date"]


@pytest.mark.parametrize("name", ["NUMBER(39,0)", "NUMBER(2,3)", "NUMBER(0,0)"])
def test_rejects_invalid_decimal_types(name):
    with pytest.raises(ValueError, match="not a valid type"):
        ColumnType.declared(name)
