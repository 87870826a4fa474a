"""Delivery of tables as CSV files, and loading that sets malformed records apart.

Texts are always quoted and nulls never are, so an empty text stays different
from a null.  Quoted texts may hold line breaks; a file is therefore read by
one task, and files are kept to a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardlens.session import use_utc

ROWS_PER_FILE = 1_000_000
RECORD = "record"
# What an unquoted empty field is read as; these code points are reserved and never stand in a text.
_NULL = "﷐null﷐"


def csv_fields(schema: StructType) -> dict[str, Column]:
    """Each column as the text of a CSV field; only columns that the schema declares as texts are quoted."""
    quote = lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return {f.name: F.coalesce(quote(F.col(f.name)) if isinstance(f.dataType, StringType) else F.col(f.name).cast("string"), F.lit(""))
            for f in schema.fields}


def write_csv_records(records: DataFrame, header: list[str], path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the texts of the column ``record`` as CSV files, each under the header, into a new folder."""
    files = max(1, -(-records.count() // rows_per_file))
    rows = records.select(F.lit(1).alias("_place"), F.pmod(F.xxhash64(RECORD), F.lit(files)).alias("file"), RECORD)
    heads = records.sparkSession.range(files).select(F.lit(0).alias("_place"), F.col("id").alias("file"), F.lit(",".join(header)).alias(RECORD))
    (rows.unionByName(heads).repartition(files, "file").sortWithinPartitions("file", "_place").drop("_place")
     .write.partitionBy("file").text(path))


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records of all CSV files under ``path`` with the columns' declared types.

    ``reason`` is null for accepted records, 'field_count' for those with more or fewer fields than the header, and
    'bad_value' where a field isn't of its column's type.  ``record`` holds the text of rejected records as it stands in
    the file (a record with a bad value: as ``csv_fields`` writes it).  Their values are given as far as they can be read.
    """
    use_utc(spark)
    texts = StructType([StructField(f.name, StringType()) for f in schema.fields] + [StructField("_misfit", StringType())])
    rows = (spark.read.schema(texts).option("header", True).option("multiLine", True).option("escape", '"')
            .option("lineSep", "\n").option("nullValue", _NULL).option("emptyValue", "").option("columnNameOfCorruptRecord", "_misfit")
            .option("recursiveFileLookup", True).option("enforceSchema", False).csv(path))
    values, wrong = [], F.lit(False)
    for f in schema.fields:
        value = F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).try_cast(f.dataType)
        if f.dataType.typeName() in ("double", "float"):  # a cast would take the "d" of "12d" for a type mark
            value = F.when(~F.col(f.name).rlike("[dDfF]$"), value)
        values.append(value.alias(f.name))
        wrong |= F.col(f.name).isNotNull() & value.isNull()
    reason = F.when(F.col("_misfit").isNotNull(), "field_count").when(wrong, "bad_value")
    own = F.array_join(F.array(*csv_fields(schema).values()), ",")
    return rows.select(*values, reason.alias("reason"), F.when(reason.isNotNull(), F.coalesce("_misfit", own)).alias(RECORD))
