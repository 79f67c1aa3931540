import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from dayfold.functions.column_types import parse_columns
from dayfold.plans.mappings.errors import MappingError, VariableError
from dayfold.plans.mappings.load import REJECTED_LEVELS, load_mapping, run_mapping
from dayfold.plans.mappings.placeholders import render_identifier, render_sql
from dayfold.plans.mappings.spec import parse_mapping
from dayfold.plans.mappings.store import (
    BINDINGS,
    StoredMapping,
    VariableBinding,
    fetch_mapping,
    store_mapping,
)
from dayfold.plans.mappings.variables import flatten_json, resolve_run_variables
from dayfold.queries.mappings import load_mapping_custom
from dayfold.session import create_local_df
from tests.helpers import MON, TUE, row_multiset, type_names

TERMS = VariableBinding("variables", "text", "TERMS")

# Stored JSON payloads for each level. The invalid payloads are synthetic test data.
LEVEL_TEXTS = {
    "north": ['[{"least": 15, "V_CALC_DT": "1999-01-01"}, {"least": 0}]'] * 2 + [None],
    "east": ['[{"least": null, "least": 1}]'],
    "twice": ['[{"least": 1}]', '[{"least": 2}]'],
    "nothing": [None],
    "cut_off": ['[{"least": 1'],
    "trailing": ['[{"least": 1}] x'],
    "bare": ['{"least": 1}'],
    "empty": ["[]"],
}


def mapping(load_type="INSERT", level=(), binding=None, **config) -> StoredMapping:
    columns = [{"target": "ID", "source": "s.id"}]
    defaults = {
        "source_table": "sales",
        "source_alias": "s",
        "target_table": "report",
        "columns": columns,
    }
    return StoredMapping(
        "report", load_type, json.dumps(defaults | config), *level, binding=binding
    )


def exposed(**expressions: str) -> list[dict]:
    return [{"target": name, "source": source} for name, source in expressions.items()]


@pytest.fixture
def sales(spark, warehouse):
    rows = [
        (MON, 1, "north", 10),
        (MON, 2, "north", 20),
        (MON, 3, None, 30),
        (TUE, 4, "south", 40),
    ]
    warehouse.replace(
        "sales",
        create_local_df(
            spark, rows, "calc_dt date, id int, region string, amount int"
        ).coalesce(1),
    )


@pytest.fixture
def variables(spark, warehouse):
    rows = [
        ("TERMS", MON, level, payload)
        for level, payloads in LEVEL_TEXTS.items()
        for payload in payloads
    ]
    schema = "variable_name string, calc_dt date, region string, text string"
    warehouse.replace("variables", create_local_df(spark, rows, schema).coalesce(1))


@pytest.mark.parametrize(
    ("stored", "message"),
    [
        (mapping("UPSERT"), "unknown load type"),
        (mapping("INSERT_DELETE"), "needs a delete_filter"),
        (mapping(load_fliter="false"), "Unknown mapping keys: load_fliter"),
        (mapping(load_filter="true", filter_clause="false"), "two spellings"),
        (mapping(joins=[{"table": "other"}]), "otherwise a condition"),
        (mapping(joins=[{"table": "(SELECT 1)", "on": "true"}]), "alias is missing"),
        (mapping(columns=[]), "no columns"),
        (
            mapping(columns=[{"target": "A", "source": "", "transformation": None}]),
            "source is missing",
        ),
        (mapping(load_filter="id > {{ least }}"), "least is undefined"),
        (StoredMapping("report", "INSERT", "{"), "not valid JSON"),
    ],
)
def test_rejects_malformed_mappings(stored, message):
    with pytest.raises(MappingError, match=message):
        parse_mapping(stored, {})


def test_variable_rendering_prevents_sql_injection(spark):
    # These injection payloads are synthetic test data.
    values = [
        "it's",
        'say "no"',
        "' OR true --",
        "back\\",
        "\\'; DROP TABLE x",
        "${env:HOME}",
        "{{ v }}",
        "a\nb",
    ]
    templates = ["{{ v }}", "'{{ v }}'", '"{{v}}"', "/* it's */ {{ v }}"]
    result_df = spark.range(1).selectExpr(
        *(
            render_sql(template, {"v": value})
            for value in values
            for template in templates
        )
    )
    assert list(result_df.first()) == [value for value in values for _ in templates]

    typed_sql = render_sql(
        "array(5 -{{ n }}, int(2 IN ({{ listed }})))",
        {"n": Decimal("-1.5"), "listed": [1, 2]},
    )
    assert spark.range(1).selectExpr(typed_sql).first()[0] == [Decimal("6.5"), 1]
    with pytest.raises(VariableError, match="not a plain word"):
        render_identifier("report_{{ v }}", {"v": "x; y"})
    with pytest.raises(VariableError, match="not a plain word"):
        render_sql("r'{{ v }}'", {"v": "it's"})


def test_target_schema_orders_exposed_columns_by_ordinal_then_groups_then_run_timestamp(
    warehouse, sales
):
    columns = [
        {"target": "Where", "target_type": "Extra", "source": "region"},
        {
            "target": "DOUBLED",
            "source": "id",
            "transformation": "amount * 2",
            "ordinal_position": 9,
        },
        {
            "target": "ID",
            "target_type": "exposed",
            "source": "id",
            "data_type": "VARCHAR(4)",
            "ordinal_position": 1,
        },
        {"target": "DAY", "target_type": "EXTRA", "source": "calc_dt"},
    ]
    store_mapping(warehouse, mapping())
    store_mapping(warehouse, mapping(columns=columns, load_filter="id = 3"))
    for _ in range(2):
        load_mapping(
            warehouse, "report", MON, create_table=True, now=datetime(2025, 6, 3, 4)
        )

    expected_types = [
        ("id", "varchar(4)"),
        ("doubled", "int"),
        ("extra", "variant"),
        ("run_dttm", "timestamp_ntz"),
    ]
    assert list(type_names(warehouse.types("report")).items()) == expected_types
    assert row_multiset(
        warehouse.read("report"), "id", "doubled", "to_json(extra)", "run_dttm"
    ) == row_multiset(
        [("3", 60, '{"DAY":"2025-06-02","Where":null}', datetime(2025, 6, 3, 4))]
    )


def test_load_types_append_replace_and_delete_and_invalid_mapping_leaves_target_unchanged(
    warehouse, sales
):
    daily_config = {
        "columns": exposed(calc_dt="calc_dt", id="id"),
        "partition_by": ["CALC_DT"],
        "load_filter": "calc_dt = DATE'{{ V_CALC_DT }}'",
        "delete_filter": "calc_dt = {{ V_CALC_DT }}",
    }
    with pytest.raises(MappingError, match="does not exist"):
        run_mapping(warehouse, mapping(**daily_config), MON)
    run_mapping(warehouse, mapping(**daily_config), MON, create_table=True)
    assert [
        run_mapping(warehouse, mapping(**daily_config), TUE).inserted for _ in range(2)
    ] == [1, 1]
    assert run_mapping(warehouse, mapping("INSERT_DELETE", **daily_config), TUE)[
        :2
    ] == (2, 1)

    with pytest.raises(AnalysisException):
        run_mapping(
            warehouse,
            mapping(
                "INSERT_DELETE", **daily_config | {"load_filter": "no_such_column"}
            ),
            MON,
        )
    assert row_multiset(warehouse.read("report"), "id") == row_multiset(
        [(1,), (2,), (3,), (4,)]
    )
    assert (
        run_mapping(
            warehouse,
            StoredMapping("purge", "DELETE", '{"target_table": "report"}'),
            MON,
        ).deleted
        == 4
    )


def test_join_aliases_are_preserved_through_grouping(spark, warehouse, sales):
    spark.udf.register("shout", lambda text: text and text.upper())
    joins = [
        {
            "type": "left anti",
            "table": "(SELECT id FROM sales WHERE id = 1)",
            "alias": "x",
            "on": "x.id = s.id",
        },
        {
            "join_type": "FULL",
            "table": "(VALUES ('north'), ('west'))",
            "alias": "r",
            "condition": "col1 = s.region",
        },
    ]
    columns = exposed(
        name="shout(r.col1)",
        is_total="grouping(col1)",
        amount="sum(s.amount)",
        braces="'{x}'",
    )
    run_mapping(
        warehouse,
        mapping(joins=joins, columns=columns, group_by="CUBE (r.col1)"),
        MON,
        create_table=True,
    )
    assert row_multiset(warehouse.read("report").drop("run_dttm")) == row_multiset(
        [
            ("NORTH", 0, 20, "{x}"),
            ("WEST", 0, None, "{x}"),
            (None, 0, 70, "{x}"),
            (None, 1, 90, "{x}"),
        ]
    )
    assert spark.catalog.currentDatabase() == "default"


def test_full_join_supports_variant_fields_as_join_keys(warehouse, sales):
    subquery = (
        """(SELECT parse_json(col1) AS doc FROM VALUES ('{"id": 1}'), ('{"id": 9}'))"""
    )
    joins = [
        {
            "type": "FULL",
            "table": "sales",
            "on": "variant_get(d.doc, '$.id', 'int') = sales.id",
        }
    ]
    columns = exposed(id="sales.id", doc="to_json(d.doc)")
    run_mapping(
        warehouse,
        mapping(source_table=subquery, source_alias="d", joins=joins, columns=columns),
        MON,
        True,
    )
    expected = [(1, '{"id":1}'), (None, '{"id":9}'), (2, None), (3, None), (4, None)]
    assert row_multiset(warehouse.read("report"), "id", "doc") == row_multiset(expected)


@pytest.mark.parametrize(
    ("children", "asked", "rows"),
    [(20_000, {}, 1), (20_001, {}, 1), (20_001, {"page_size": 9999}, 3)],
)
def test_nest_join_duplicates_parent_row_only_when_paginated(
    warehouse, sales, children, asked, rows
):
    subquery = f"(SELECT 1 AS of, id FROM range({children}))"
    columns = exposed(amount="amount", listed="size(n.rows)")
    nest_join = {
        "type": "NEST",
        "table": subquery,
        "alias": "n",
        "keys": {"of": "s.id"},
    }
    nested_mapping = mapping(
        joins=[nest_join | asked], columns=columns, load_filter="id = 1"
    )
    run_mapping(warehouse, nested_mapping, MON, create_table=True)
    assert row_multiset(
        warehouse.read("report"), "sum(amount)", "sum(listed)"
    ) == row_multiset([(10 * rows, children)])


def test_custom_mappings_run_against_extract(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    columns = exposed(days="count(DISTINCT calc_dt)")
    day_count_df = load_mapping_custom(
        spark, data_dir, mapping=mapping(source_table="lease_hist", columns=columns)
    )
    assert row_multiset(day_count_df) == row_multiset([(7,)])
    delete_mapping = StoredMapping("purge", "DELETE", '{"target_table": "lease_hist"}')
    assert load_mapping_custom(spark, data_dir, mapping=delete_mapping).isEmpty()


def test_single_level_run_resolves_placeholder_variables(warehouse, variables):
    def resolve_for_level(level: str) -> dict:
        return resolve_run_variables(
            warehouse, mapping(level=("region", level), binding=TERMS), MON
        )

    assert resolve_for_level("north") == {
        "least": 15,
        "region": "north",
        "V_CALC_DT": MON,
    }
    for level in LEVEL_TEXTS.keys() - {"north", "east"}:
        with pytest.raises(VariableError):
            resolve_for_level(level)


def test_runs_all_levels_in_one_job_and_reports_rejected_levels(
    warehouse, sales, variables
):
    all_levels_mapping = mapping(
        level=("region",),
        binding=TERMS,
        level_variables={"least": "INTEGER"},
        source_table="levels",
        source_alias="v",
        joins=[
            {
                "type": "LEFT",
                "table": "sales",
                "on": "sales.region = v.region AND amount >= v.least",
            }
        ],
        columns=exposed(region="v.region", sold="count(id)"),
        group_by="ALL",
    )
    assert (
        run_mapping(
            warehouse, all_levels_mapping, MON, create_table=True
        ).refused_levels
        == 6
    )
    assert row_multiset(warehouse.read("report"), "region", "sold") == row_multiset(
        [("north", 1), ("east", 0)]
    )
    rejected_levels = {
        row.level_value for row in warehouse.read(REJECTED_LEVELS).collect()
    }
    assert rejected_levels == LEVEL_TEXTS.keys() - {"north", "east"}


def test_fetch_mapping_requires_existing_mapping_with_at_most_one_binding(warehouse):
    with pytest.raises(MappingError, match="is no mapping"):
        fetch_mapping(warehouse, "report")
    store_mapping(warehouse, mapping(binding=TERMS))
    assert fetch_mapping(warehouse, "report") == mapping(binding=TERMS)
    warehouse.append(BINDINGS, warehouse.read(BINDINGS))
    with pytest.raises(VariableError, match="several variable bindings"):
        fetch_mapping(warehouse, "report")


def test_flatten_json_skips_invalid_arrays_and_nulls_type_mismatches(spark):
    valid_json = '[{"n": 6, "n": 7, "t": "\\u00fc", "x": null}, {"n": "7", "t": 7}, {"n": 7.5, "N": 1}, {}, null, [1], "{}"]'
    # The invalid payloads are synthetic test data.
    payloads = [
        valid_json,
        None,
        "",
        "[]",
        "[1",
        "[1]]",
        "[1] x",
        "[1],2",
        "{}",
        "7",
        '"[1]"',
        "[NaN]",
        "[{'n': 1}]",
    ]
    flat_df = flatten_json(
        create_local_df(spark, zip(payloads), "text string"),
        "text",
        [],
        parse_columns("n int, t string"),
    )
    non_object_rows = [(index, None, None, None) for index in (4, 5, 6)]
    assert row_multiset(flat_df) == row_multiset(
        [
            (0, 3, 7, "ü"),
            (1, 2, None, None),
            (2, 2, None, None),
            (3, 0, None, None),
            *non_object_rows,
        ]
    )
