"""The sort size per write task must not grow with the table, otherwise large tables spill to disk."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rxledger.schema import CURATED_TYPES

ROWS, NAME_BYTES = 24_000, 2_048
PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.mark.parametrize(
    ("asked", "most_mib"),
    [({}, 16), ({PARTITION_SIZE_KEY: "1GB"}, 16), ({PARTITION_SIZE_KEY: "4m"}, 4)],
)
def test_skewed_state_partition_is_sorted_in_bounded_tasks(
    spark, lake, asked, most_mib
):
    session = spark.newSession()
    for key, value in {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        **asked,
    }.items():
        session.conf.set(key, value)
    original_conf = session.conf.getAll
    table = replace(lake, spark=session).curated(2023)
    # The synthetic names are deliberately long and incompressible.
    name = F.concat(
        *(
            F.sha2(F.concat_ws(" ", "id", F.lit(part)), 512)
            for part in range(NAME_BYTES // 128)
        )
    )
    columns = {
        column: F.lit(None).cast(dtype) for column, dtype in CURATED_TYPES.items()
    }
    columns |= {
        "prescriber_npi": F.col("id").cast("string"),
        "prescriber_last_name": name,
    }
    columns |= {"prescriber_state": F.when(F.col("id") > 9, "CA")}
    assert (
        table.overwrite(session.range(ROWS, numPartitions=24).withColumns(columns))
        == ROWS
    )

    npis_per_file = [
        pq.ParquetFile(path).read(["prescriber_npi"])[0]
        for path in Path(table.path).glob("*/*.parquet")
    ]
    assert sorted(
        int(npi) for npis in npis_per_file for npi in npis.to_pylist()
    ) == list(range(ROWS))
    assert all(npis == npis.sort() for npis in npis_per_file)
    assert max(map(len, npis_per_file)) * NAME_BYTES < 1.25 * most_mib * 2**20
    assert session.conf.getAll == original_conf
