from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from dayfold.session import create_local_df
from dayfold.sources.exports import export_history, read_export
from tests.helpers import MON, row_multiset

SPECIAL_CHAR_TEXTS = st.none() | st.text(' ,"\\\n\r\t#é😀a0', max_size=6)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '""',
    "null",
    "\\N",
    "007",
    "a\r\nb",
    "\r",
    "\x00",
    "\ufeff",
    "x" * 50_000,
]


@settings(max_examples=4, deadline=None, database=None)
@example(texts=list(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)))
@given(
    texts=st.lists(
        st.tuples(SPECIAL_CHAR_TEXTS, SPECIAL_CHAR_TEXTS),
        min_size=60,
        max_size=100,
        unique=True,
    )
)
def test_export_round_trip_preserves_history(spark, tmp_path_factory, texts):
    typed_values = (
        Decimal("-0.000000000000001"),
        date(1900, 1, 1),
        datetime(1900, 1, 1, 2, 3, 4, 56),
    )
    rows = [(first, *typed_values, MON, last) for first, last in texts] + [
        (None, None, None, None, MON, None)
    ] * 2
    schema = "first string, rate decimal(18,15), ends date, seen timestamp_ntz, calc_dt date, last string"
    history_df = create_local_df(spark, rows, schema).coalesce(2)
    export_dir = tmp_path_factory.mktemp("export") / "files"
    export_history(history_df, str(export_dir))

    assert all(
        file.read_text().startswith("CALC_DT,FIRST,RATE,ENDS,SEEN,LAST\n")
        for file in export_dir.glob("*.csv")
    )
    assert row_multiset(
        read_export(spark, str(export_dir), history_df.schema), *history_df.columns
    ) == row_multiset(rows)


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("header", "rest"), [("ID", ",x"), ("ID", ""), ("ID", ",1,2"), ("KEY", ",1")]
)
def test_rejects_malformed_files(spark, tmp_path, header, rest):
    (tmp_path / "part.csv").write_text(f"CALC_DT,{header}\n2025-06-02{rest}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_export(
            spark, str(tmp_path), StructType.fromDDL("id int, calc_dt date")
        ).collect()


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        export_history(create_local_df(spark, [(MON,)], "calc_dt date"), str(tmp_path))
