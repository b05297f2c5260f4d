"""Strict JSON validity for text columns.

A value is well-formed when it is exactly one JSON value: blanks around it
are allowed, repeated object keys are allowed, empty text is not. Spark's
``try_parse_json`` rejects repeated keys and accepts trailing text after the
value, and the lenient ``get_json_object`` accepts single quotes, so neither
states the rule. The check therefore runs in an Arrow-batched pandas UDF, which
gets NULL for the texts that the JVM can classify: NULL and the empty object
``{}``. Neither the length of a number nor the depth of nesting matters.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the
# library installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OBJECT = "object"
VALUE = "value"
INVALID = "invalid"


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


_TOKEN = re.compile(
    r'[ \t\n\r]*(?:("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'
    r'|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)|([\[\]{},:]))[ \t\n\r]*')


def _deeply_nested_is_valid(text: str) -> bool:
    """Whether ``text`` is one JSON value, for nesting beyond the parser's recursion."""
    at, open_, want = 0, [], "value"
    while at < len(text):
        token = _TOKEN.match(text, at)
        if token is None or want == "nothing":
            return False
        at = token.end()
        mark = token[3]
        if want in ("value", "value or ]") and mark in ("[", "{"):
            open_.append(mark)
            want = "value or ]" if mark == "[" else "key or }"
            continue
        if want in ("key", "key or }") and token[1]:
            want = ":"
            continue
        if want == ":" and mark == ":":
            want = "value"
            continue
        if want == "next" and mark == ",":
            want = "value" if open_[-1] == "[" else "key"
            continue
        closes = open_ and mark == ("]" if open_[-1] == "[" else "}") and want in ("next", "value or ]", "key or }")
        if closes:
            open_.pop()
        elif mark or want not in ("value", "value or ]"):
            return False
        want = "next" if open_ else "nothing"
    return want == "nothing"


def json_kind_of(text: str | None) -> str | None:
    """``object``, ``value`` (any other JSON value) or ``invalid``; None for None."""
    if text is None:
        return None
    try:
        # numbers are checked, not converted, so they may have any length
        parsed = json.loads(text, parse_constant=_reject_constant, parse_int=len, parse_float=len)
    except ValueError:
        return INVALID
    except RecursionError:
        if not _deeply_nested_is_valid(text):
            return INVALID
        return OBJECT if text.lstrip().startswith("{") else VALUE
    return OBJECT if isinstance(parsed, dict) else VALUE


class _Number(str):
    """A JSON number as written, told apart from text."""


def _plain(value):
    """Text, or a number as written; None for all else."""
    return value if isinstance(value, str) else None


def _outer_scalars(text: str) -> dict:
    """The text and number values at the top of a well-formed object that is nested beyond the parser's recursion."""
    found, depth, key, value_next, at = {}, 0, None, False, 0
    while at < len(text):
        token = _TOKEN.match(text, at)
        at = token.end()
        if depth == 1 and value_next:
            found[key] = json.loads(token[1]) if token[1] else _Number(token[2]) if token[2] and token[2] not in ("true", "false", "null") else None
            value_next = False
        elif depth == 1 and token[1]:
            key = json.loads(token[1])
        elif depth == 1 and token[3] == ":":
            value_next = True
        depth += (token[3] in ("[", "{")) - (token[3] in ("]", "}")) if token[3] else 0
    return found


def object_scalars(text: str | None) -> dict[str, str]:
    """Top-level text and number values of a text that is one JSON object, by key; empty for any other text.

    The last value of a repeated key counts. Numbers are :class:`_Number`, as
    written, so none is rounded.
    """
    if text is None or json_kind_of(text) != OBJECT:
        return {}
    try:
        found = json.loads(text, parse_int=_Number, parse_float=_Number)
    except RecursionError:
        found = _outer_scalars(text)
    return {key: _plain(value) for key, value in found.items()}


def text_value(values: dict, key: str) -> str | None:
    """The text under ``key``. Half a surrogate pair, which is no character, becomes U+FFFD."""
    value = values.get(key)
    if value is None or isinstance(value, _Number):
        return None
    return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


_WHOLE = re.compile("-?[0-9]{1,19}")


def long_value(values: dict, key: str) -> int | None:
    """The number under ``key`` if it is written without fraction or exponent and fits 64 bits."""
    value = values.get(key)
    if not isinstance(value, _Number) or not _WHOLE.fullmatch(value):
        return None
    number = int(value)
    return number if -(2**63) <= number < 2**63 else None


@F.pandas_udf(T.StringType())
def json_kind(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`json_kind_of` over an Arrow batch."""
    return texts.map(json_kind_of, na_action="ignore")


def with_json_kind(df: DataFrame, column: str, out: str = "json_kind") -> DataFrame:
    """``df`` plus ``out``: the JSON kind of ``column`` (NULL where the text is NULL)."""
    text = F.col(column)
    parsed = json_kind(F.when(text != F.lit("{}"), text))
    return df.withColumn(out, F.when(text == F.lit("{}"), F.lit(OBJECT)).otherwise(parsed))


def is_trivially_valid(text: Column) -> Column:
    """True where the text is NULL or the empty object, which need no parsing."""
    return text.isNull() | (text == F.lit("{}"))
