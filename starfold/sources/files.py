"""File sources: the catalogue CSV and the sale-time JSON, plus stacking of extracted fragments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.functions.rules import null_sentinels

# Texts the CSV extract uses for a missing value.
CSV_MISSING = ("N/A", "NULL")


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV extract with a header row, read with ``schema`` (a blank first header becomes the schema's
    first name). Quoted fields may hold commas, doubled quotes and line breaks. Whole values ``N/A`` and
    ``NULL`` become NULL, as the extract means them."""
    df = (spark.read.schema(schema).option("header", True).option("multiLine", True)
          .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: null_sentinels(c, CSV_MISSING) for c in text})


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON documents holding an array of records."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_json_columns(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON documents laid out by column, ``{column: {row label: value}}``: one row per (file, row label).

    Each document is parsed as one text value (so one document must fit in a task); rows are rebuilt by
    a pivot on the known column names, and row labels from different files stay separate rows.
    """
    docs = (spark.read.option("wholetext", True).text(path)
            .select(F.input_file_name().alias("_file"),
                    F.from_json("value", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())))
                    .alias("doc")))
    cells = (docs.select("_file", F.explode("doc").alias("column", "values"))
             .select("_file", "column", F.explode("values").alias("_row", "value")))
    names = [f.name for f in schema.fields]
    wide = cells.groupBy("_file", "_row").pivot("column", names).agg(F.first("value"))
    return wide.select("_file", "_row", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stack_fragments(frames: list[DataFrame]) -> DataFrame:
    """Stack fragments by column name, keeping repeats; a column missing from a fragment is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
