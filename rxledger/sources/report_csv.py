"""Write result tables as CSV so that string values round-trip unchanged."""

from pyspark.sql import DataFrame

from rxledger.sources.claim_csv import CSV_OPTIONS


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the folder ``path`` with ``report_df`` as CSV with a header, and return the data read back.

    Sort order is preserved across the numbered part files. A small report produces a single file.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    report_df.write.mode("overwrite").options(
        header=True, **whitespace_options, **CSV_OPTIONS
    ).csv(path)
    # Empty strings are written quoted and nulls as empty fields. The reader can only distinguish them
    # if nullValue is set to a non-empty token.
    reader = report_df.sparkSession.read.options(
        header=True, multiLine=True, nullValue="\0", **CSV_OPTIONS
    )
    return reader.schema(report_df.schema).csv(path)
