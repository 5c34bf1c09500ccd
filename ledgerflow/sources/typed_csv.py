"""Load ``;`` CSV by position into a fixed, typed schema, failing on a bad value.

The header line is skipped and columns bind by position, as a database bulk
load does. Fields are read as text and then cast strictly (ANSI casts raise on
a value that does not fit), because the CSV reader's own number parsing is
lenient: it would read ``1,5`` as the grouped number 15. :func:`validate`
forces a pass that reads every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerflow.sinks.delimited import READ_OPTIONS


def _struct(spark: SparkSession, schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema


def scan_typed_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";") -> DataFrame:
    """Rows of the headed ``;`` files at ``path`` under ``schema``, bound by position.

    An empty field is NULL and a quoted empty one an empty text; any other value that does not parse as its
    column's type fails the job when the rows are read.
    """
    typed = _struct(spark, schema)
    text_schema = StructType([f.__class__(f.name, StringType(), True) for f in typed.fields])
    text = (
        spark.read.schema(text_schema)
        .options(**READ_OPTIONS)
        .option("sep", sep)
        .option("multiLine", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return text.select(
        *[
            (F.col(f.name) if isinstance(f.dataType, StringType) else F.trim(F.col(f.name)).cast(f.dataType)).alias(f.name)
            for f in typed.fields
        ]
    )


def validate(df: DataFrame) -> int:
    """Read every column of every row (so a bad value fails now); return the row count.

    The aggregate uses the hash's value, so the optimizer cannot drop the
    column expressions as it would for a plain count.
    """
    probe = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.select(probe.alias("_h")).agg(F.count(F.lit(1)), F.max("_h")).first()[0]
