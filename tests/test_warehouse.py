import pytest
from pyspark.sql.functions import col, lit, raise_error

from dayfold.functions.column_types import ColumnType
from dayfold.plans.table_changes import (
    delete_where,
    merge_into,
    replace_where,
    update_where,
)
from dayfold.session import create_local_df
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS
from tests.helpers import MON, THU, TUE, WED, row_multiset

COLUMNS = "id int, amount int, calc_dt date"
ROWS = [
    (1, 10, MON),
    (1, 10, MON),
    (2, None, MON),
    (3, 30, TUE),
    (None, 40, WED),
    (5, 50, None),
]


@pytest.fixture(params=[DATE_PARTITION_COLUMNS, ()], ids=["partitioned", "flat"])
def table(request, spark, warehouse) -> str:
    warehouse.replace(
        "target", create_local_df(spark, ROWS, COLUMNS).coalesce(1), request.param
    )
    return "target"


def test_delete_keeps_rows_with_null_predicate_and_can_empty_table(warehouse, table):
    assert delete_where(warehouse, table, col("amount") != 40) == 4
    assert row_multiset(warehouse.read(table)) == row_multiset(
        [(2, None, MON), (None, 40, WED)]
    )
    assert delete_where(warehouse, table) == 2
    assert warehouse.read(table).isEmpty()


def test_replace_where_can_insert_into_dates_outside_predicate(spark, warehouse, table):
    replacement_df = create_local_df(
        spark, [(WED, 7), (THU, 8)], "calc_dt date, id int"
    )
    assert replace_where(warehouse, table, col("calc_dt") == MON, replacement_df) == (
        3,
        2,
    )
    assert row_multiset(warehouse.read(table)) == row_multiset(
        [*ROWS[3:], (7, None, WED), (8, None, THU)]
    )


def test_update_uses_original_values_and_can_move_rows_between_dates(warehouse, table):
    assignments = {"id": col("amount"), "amount": col("id"), "calc_dt": lit(WED)}
    assert update_where(warehouse, table, col("id") == 3, assignments) == 1
    assert row_multiset(warehouse.read(table)) == row_multiset(
        [*ROWS[:3], (30, 3, WED), *ROWS[4:]]
    )


def test_merge_updates_only_listed_columns_and_never_matches_null_keys(
    spark, warehouse, table
):
    source_df = create_local_df(
        spark, [(1, None, THU), (9, 90, THU), (None, 0, THU)], COLUMNS
    )
    merge_into(warehouse, table, source_df, ["id"], update=["amount"])
    assert row_multiset(warehouse.read(table)) == row_multiset(
        [(1, None, MON)] * 2 + ROWS[2:] + [(9, 90, THU), (None, 0, THU)]
    )


def test_failed_write_preserves_existing_rows(spark, warehouse, table):
    failing_df = spark.range(1).select(
        raise_error("no luck").cast("int").alias("id"), lit(MON).alias("calc_dt")
    )
    operations = [
        lambda: replace_where(warehouse, table, lit(True), failing_df),
        lambda: merge_into(warehouse, table, failing_df, ["id"]),
        lambda: update_where(
            warehouse, table, col("id") == 1, {"amount": raise_error("no luck")}
        ),
        lambda: warehouse.replace(table, failing_df),
    ]
    for operation in operations:
        with pytest.raises(Exception, match="no luck"):
            operation()
    assert row_multiset(warehouse.read(table)) == row_multiset(ROWS)
    assert warehouse.tables() == [table]


def test_replace_can_read_from_target_table_and_change_schema(warehouse, table):
    assert warehouse.replace(
        table, warehouse.read(table).drop("amount"), DATE_PARTITION_COLUMNS
    ) == len(ROWS)
    assert row_multiset(warehouse.read(table)) == row_multiset(
        [(key, day) for key, _, day in ROWS]
    )
    assert warehouse.tables() == [table]


def test_merge_rejects_duplicate_source_keys(spark, warehouse):
    warehouse.replace("target", create_local_df(spark, ROWS, COLUMNS))
    with pytest.raises(Exception, match="more than once"):
        merge_into(
            warehouse,
            "target",
            create_local_df(spark, [(3, 1, MON), (3, 2, MON)], COLUMNS),
            ["id"],
        )
    assert row_multiset(warehouse.read("target")) == row_multiset(ROWS)


def test_rejects_writes_that_would_lose_data(spark, warehouse):
    df = create_local_df(spark, ROWS[:1], COLUMNS)
    spark.sql(
        f"CREATE TABLE {warehouse.identifier('static')} ({COLUMNS}) USING parquet PARTITIONED BY (calc_dt)"
    )
    with pytest.raises(ValueError, match="would empty all of it"):
        warehouse.replace_days("static", df, [MON])

    warehouse.create("flat", {"id": ColumnType.parse("varchar(2)")})
    with pytest.raises(ValueError, match="not partitioned by exactly"):
        warehouse.replace_days("flat", df, [MON])
    with pytest.raises(ValueError, match="no column named amount, calc_dt"):
        warehouse.append("flat", df)
    with pytest.raises(Exception, match="too long"):
        warehouse.append("flat", create_local_df(spark, [("ab ",)], "id string"))


def test_table_pattern_matching_is_case_insensitive(warehouse):
    for name in ("A_HIST", "b_hist", "ahist", "b_hist_old"):
        warehouse.create(name, {"id": ColumnType.parse("int")})
    assert warehouse.tables("*_Hist") == ["a_hist", "b_hist"]


def test_populated_column_can_be_dropped_and_readded_with_different_type(
    warehouse, table
):
    warehouse.drop_columns(table, ["amount"])
    warehouse.add_columns(table, {"amount": ColumnType.parse("string")})
    assert row_multiset(warehouse.read(table), "id", "amount") == row_multiset(
        [(row[0], None) for row in ROWS]
    )
