"""Reading query results exported as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Stands for NULL, so that an empty text stays an empty text.
NULL_MARK = "\\N"


def read_csv_result(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read an exported result. Without a schema, column types are inferred from the data.

    Quoted fields may hold separators, quotes (doubled) and line breaks. Prefer passing the
    declared schema: inference needs an extra pass over the files and can turn identifiers such
    as phone numbers or tax ids into numbers.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv_result(df: DataFrame, path: str) -> None:
    """Export a result as CSV with a header (the format :func:`read_csv_result` reads).

    Surrounding spaces are kept, since they can be part of a value such as an engine name.
    """
    (
        df.write.option("header", True)
        .option("nullValue", NULL_MARK)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
