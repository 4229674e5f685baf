"""Decoding JSON text columns into typed structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Field that is put behind a text, to see that the text ends where its object does.
END = "end of text"


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Struct of ``schema`` from JSON text; NULL unless the whole text is one JSON object.

    Fields missing from the object, JSON null and values that don't fit their
    type come out NULL, each on its own. Scalars, arrays, malformed text and an
    object followed by other text all give NULL, so callers can drop them with
    a single ``isNotNull`` filter.
    """
    return _object_in(_wrapped(text, schema))


def _object_in(parsed: Column) -> Column:
    return F.when(parsed[END] == 0, parsed["object"])


def _wrapped(text: Column, schema: T.StructType) -> Column:
    wrapped = F.concat(F.lit('{"object":'), text, F.lit(f',"{END}":0}}'))
    return F.from_json(wrapped, T.StructType([T.StructField("object", schema), T.StructField(END, T.IntegerType())]),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def decode_objects(df: DataFrame, text_col: str, schema: T.StructType,
                   keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` whose ``text_col`` is a JSON object, fields flattened.

    Each text is parsed once: columns that come from a generator are never put
    back into later expressions as the parsing that they came from.
    """
    objects = F.transform(F.array(_wrapped(F.col(text_col), schema)), _object_in)
    return df.select(*keep, F.inline(F.array_compact(objects)))
