"""Loading the shop database's text exports.

An export is a folder of UTF-8 files with a header line and comma-separated
fields. NULL is an empty field, the empty text two double quotes; fields with
commas, quotes or line breaks are quoted, inner quotes doubled, and backslashes
are ordinary characters.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.sinks import versioned
from martlet.sinks.storage import fresh_dir, remove_own

_RECORD = "_record"


def load_export(spark: SparkSession, source: str, schema: T.StructType, table: str, rejects: str) -> DataFrame:
    """Store the records under ``source`` as the typed table ``table``; returns it.

    Records with too few or too many fields, or with a value that is not of its
    column's type, go as they were to the table ``rejects`` (``record``). Both
    tables are replaced whole, so a load can be repeated.

    Quoted fields may hold line breaks, so a file cannot be split: a large
    export should consist of many files, which are read in parallel.
    """
    # as text first: a value that does not fit its type is then told apart from NULL
    texts = T.StructType([*[T.StructField(f.name, T.StringType()) for f in schema.fields], T.StructField(_RECORD, T.StringType())])
    read = (
        spark.read.schema(texts).option("header", True).option("multiLine", True).option("lineSep", "\n").option("escape", '"')
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _RECORD)
        # what an empty field becomes before it is NULL; no text equals it, so the empty text stays
        .option("nullValue", uuid.uuid4().hex).option("emptyValue", "").csv(source)
    )
    value = lambda f: F.col(f.name).try_cast(f.dataType)
    misfit = reduce(lambda a, b: a | b, [F.col(f.name).isNotNull() & value(f).isNull() for f in schema.fields])
    field = lambda f: F.when(F.col(f.name).isNull(), "").when(F.col(f.name).rlike('[,"\r\n]|^$'), F.concat(
        F.lit('"'), F.replace(F.col(f.name), F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(F.col(f.name))
    record = F.coalesce(F.col(_RECORD), F.when(misfit, F.concat_ws(",", *[field(f) for f in schema.fields])))
    # written once, so that the files are parsed once
    stage = fresh_dir(spark, "export")
    read.select(*[value(f).alias(f.name) for f in schema.fields], record.alias(_RECORD)).withColumn(
        "_rejected", F.col(_RECORD).isNotNull()).write.partitionBy("_rejected").parquet(stage)
    staged = spark.read.schema(T.StructType([*schema.fields, texts[_RECORD], T.StructField("_rejected", T.BooleanType())])).parquet(stage)
    versioned.replace(staged.where("_rejected").select(F.col(_RECORD).alias("record")), rejects)
    loaded = versioned.replace(staged.where("NOT _rejected").select(*schema.fieldNames()), table)
    remove_own(spark, stage)
    return loaded
