"""Reading delivered delimited files straight from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The raw municipality record: three strings bound by position.
RAW_SCHEMA = StructType(
    [
        StructField("municipio_id", StringType(), True),
        StructField("municipio_name", StringType(), True),
        StructField("state", StringType(), True),
    ]
)


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType = RAW_SCHEMA,
    sep: str = ";",
    header: bool = False,
    with_source: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited text into declared columns by position, never inferring a schema.

    Spark's CSV defaults apply: short rows are padded with NULL, extra fields dropped,
    blank lines skipped, a quoted separator is data and an empty field is NULL. Further
    reader options (encoding, quote, mode, ...) pass through. The scan splits on file blocks,
    so a large uncompressed file is read by many tasks. With ``with_source`` each row also
    carries ``source_file``, the path of the file it was read from (Spark's file metadata).
    """
    reader = spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df
