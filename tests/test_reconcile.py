from dayfold.plans.audit import AUDIT_LOG
from dayfold.plans.monitoring import get_latest_runs
from dayfold.plans.reconcile import reconcile_schema
from tests.helpers import row_multiset, type_names

# Column name -> (source type, source value, target type, expected verdict).
CASES = {
    "same_flag": ("boolean", "true", "boolean", "COMPATIBLE"),
    "narrower": ("decimal(5,2)", "1", "decimal(9,3)", "COMPATIBLE"),
    "more_decimals": ("decimal(10,2)", "1", "decimal(38,0)", "BREAKING"),
    "huge_integer": ("bigint", "9000000000000000000", "decimal(18,0)", "BREAKING"),
    "longer_limit": ("varchar(9)", "'a'", "varchar(3)", "BREAKING"),
    "short_text": ("string", "'abc'", "varchar(3)", "COMPATIBLE"),
    "long_text": ("string", "'abcd'", "varchar(3)", "BREAKING"),
    "numeric_text": ("string", "'007.25'", "decimal(2,1)", "COMPATIBLE"),
    "other_text": ("string", "'7 '", "int", "BREAKING"),
    "no_values": ("string", "NULL", "date", "COMPATIBLE"),
    "floating": ("double", "1e10", "decimal(12,0)", "COMPATIBLE"),
    "day": ("date", "DATE'2025-06-02'", "timestamp_ntz", "COMPATIBLE"),
    "moment": ("timestamp_ntz", "NULL", "date", "BREAKING"),
    "zoned": ("timestamp", "NULL", "timestamp_ntz", "BREAKING"),
    "nested": ("array<int>", "array(1)", "int", "BREAKING"),
    "extra": ("int", "1", None, "NEW"),
}


def make_table(warehouse, name: str, schema: str, values: str | None = None) -> None:
    warehouse.spark.sql(
        f"CREATE TABLE {warehouse.identifier(name)} ({schema}) USING parquet"
    )
    if values:
        warehouse.spark.sql(
            f"INSERT INTO {warehouse.identifier(name)} VALUES ({values})"
        )


def test_classifies_columns_and_blocks_schema_evolution_on_breaking_changes(warehouse):
    source_schema = ", ".join(
        f"{name.upper()} {case[0]}" for name, case in CASES.items()
    )
    make_table(
        warehouse,
        "source",
        source_schema,
        ", ".join(case[1] for case in CASES.values()),
    )
    make_table(
        warehouse,
        "target",
        ", ".join(f"{name} {case[2]}" for name, case in CASES.items() if case[2]),
    )

    result = reconcile_schema(warehouse, "source", "target", execute=True)
    assert {finding.column_name: finding.verdict for finding in result.findings} == {
        n: case[3] for n, case in CASES.items()
    }
    assert "extra" not in warehouse.types("target")
    assert row_multiset(
        get_latest_runs(warehouse.read(AUDIT_LOG)), "blocked"
    ) == row_multiset([(True,)] * (len(CASES) + 2))


def test_adds_new_columns_with_defaults_only_in_execute_mode(warehouse):
    make_table(
        warehouse,
        "source",
        "id int, code varchar(3) DEFAULT 'new', amount decimal(7,2)",
    )
    make_table(warehouse, "target", "id bigint, retired string", "1, 'x'")

    reconcile_schema(warehouse, "source", "target")
    assert list(warehouse.types("target")) == ["id", "retired"]
    reconcile_schema(warehouse, "source", "target", execute=True)
    assert list(type_names(warehouse.types("target")).values()) == [
        "bigint",
        "string",
        "varchar(3)",
        "decimal(7,2)",
    ]
    assert row_multiset(warehouse.read("target")) == row_multiset(
        [(1, "x", "new", None)]
    )

    audit_rows = (
        warehouse.read(AUDIT_LOG)
        .orderBy("log_id")
        .select("action_type", "status")
        .collect()
    )
    assert [tuple(row) for row in audit_rows] == [
        *(
            ("LOG_ONLY", status)
            for status in ("STARTED", "SUCCESS", "INFO", "INFO", "SUCCESS")
        ),
        *(
            ("EXECUTE", status)
            for status in ("STARTED", "SUCCESS", "SUCCESS", "SUCCESS", "SUCCESS")
        ),
    ]
