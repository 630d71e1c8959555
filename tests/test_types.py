"""Every query must preserve the output schema its consumers rely on: column names, order and types."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from rxledger.queries import all_queries

COLUMNS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("query_columns.txt").read_text().splitlines()
)


@pytest.mark.parametrize("name", all_queries())
def test_query_output_matches_expected_schema(results, name):
    results.start(all_queries())
    expected = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(COLUMNS[name])
    ]
    assert results.types(name) == expected
