"""Export results as CSV or JSON. Exports never overwrite an existing directory."""

from pyspark.sql import DataFrame

from lakemart.functions.formats import LOSSLESS_JSON_OPTIONS


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files, each with a header row.

    Records match `to_csv_record`, but two more cases are quoted so that readers don't split or
    skip a record: fields containing a carriage return, and empty fields in single-column output.
    """
    empty_value = '""' if len(df.columns) == 1 else ""
    df.write.csv(
        path,
        header=True,
        escape='"',
        nullValue=empty_value,
        emptyValue=empty_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row and return a DataFrame that reads the written files."""
    df.write.options(**LOSSLESS_JSON_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
