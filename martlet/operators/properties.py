"""The events' page context as typed columns."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.json import long_value, object_scalars, text_value
from martlet.operators.events import first_ingested

# Ship this module's code with the UDF, so executors need not have the
# library installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONTEXT = T.StructType([
    T.StructField("page", T.StringType()), T.StructField("ref", T.StringType()),
    T.StructField("item_id", T.LongType()), T.StructField("query", T.StringType()),
])


@F.pandas_udf(_CONTEXT)
def _context(texts: pd.Series) -> pd.DataFrame:
    parsed = [object_scalars(text) for text in texts]
    text = lambda key: pd.Series([text_value(p, key) for p in parsed], dtype=object)
    return pd.DataFrame({"page": text("page"), "ref": text("ref"), "item_id": pd.array([long_value(p, "item_id") for p in parsed], "Int64"), "query": text("query")})


def flatten_properties(events: DataFrame) -> DataFrame:
    """``event_id, page, ref, item_id, query`` of each event, from its earliest-ingested row.

    ``page``, ``ref`` and ``query`` are the JSON texts of these names at the top of
    ``properties``, ``item_id`` the whole number of that name that fits 64 bits. A
    value of another type is NULL, and so are all four if ``properties`` is not one
    well-formed JSON object. Of a repeated key the last value counts.

    Spark's own JSON functions accept malformed text, round large numbers, or
    take the first of repeated keys. Texts other than ``{}`` are therefore parsed
    in Arrow batches.
    """
    text = F.when(F.col("properties") != "{}", F.col("properties"))
    return first_ingested(events, ["properties"]).select("event_id", _context(text).alias("context")).select("event_id", "context.*")
