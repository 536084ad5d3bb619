"""Tolerant parsing of landed JSON lines against the declared post schema.

A value whose JSON type does not fit gives NULL for that field only. Spark's
JSON reader would turn anything into a string and give up a whole array for
one bad element, so single values are read as variants and checked one by
one. On top of it we decide, per line, whether it is one complete JSON object
at all:

* blank (only white space): every field NULL, ``corrupt_record`` NULL;
* not one complete object (truncated, an array, a bare value, trailing
  junk): every field NULL, ``corrupt_record`` holds the raw line;
* otherwise the parsed fields, and ``corrupt_record`` NULL.

Each line is parsed once, whatever is asked of it. The parsed line is a row
that a generator gives out, and Spark neither moves filters below a generator
nor copies its expression into them.
"""

from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.text import strip_whitespace
from postpulse.sources.schemas import POST_SCHEMA

# Plain JSON only: no single quotes and no NaN or Infinity.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _loose(kind: T.DataType) -> T.DataType:
    """The type to read a value as: objects keep their declared fields, all else its JSON type as a variant."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType)) for f in kind.fields])
    return T.VariantType()


def _typed(value: Column, kind: T.DataType) -> Column:
    """A value read as ``_loose(kind)``, with whatever has another JSON type than ``kind`` as null."""
    if isinstance(kind, T.StructType):
        fields = [_typed(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.when(F.schema_of_variant(value).startswith("ARRAY"), F.transform(items, lambda x: _item(x, kind.elementType)))
    found = {T.StringType: "STRING", T.BooleanType: "BOOLEAN"}.get(type(kind), "BIGINT")
    return F.when(F.schema_of_variant(value) == found, F.try_variant_get(value, "$", kind.simpleString()))


def _item(value: Column, kind: T.StructType) -> Column:
    """An array's element as a struct of strings; null unless it is an object."""
    fields = [_typed(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in kind.fields]
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.struct(*fields))


def read_objects(lines: DataFrame, schema: Union[T.StructType, str] = POST_SCHEMA, line_col: str = "line") -> DataFrame:
    """``lines`` with two more columns: ``_status`` ('blank', 'malformed' or 'object') and ``_object``.

    ``_object`` has the fields of ``schema``, and is null unless the line is
    one complete JSON object (white space around it allowed). One row for each line.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    trimmed, mark = strip_whitespace(F.col(line_col)), F.xxhash64(line_col)
    # The reader stops after the first value and ignores what follows. So the line is read as the first of two
    # items. The second holds the line's hash, which nothing inside the line can stand in for.
    second = F.concat(F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]"))
    items = T.ArrayType(T.StructType([*_loose(schema).fields, T.StructField("_mark", T.LongType())]))
    read = F.struct(
        (trimmed == "").alias("blank"), mark.alias("mark"),
        F.when(
            trimmed.startswith("{") & trimmed.endswith("}"), F.from_json(F.concat(F.lit("["), trimmed, second), items, _STRICT)
        ).alias("items"),
    )
    bound = lines.select("*", F.explode(F.array(read)).alias("_read"))
    found = F.col("_read")["items"]
    whole = F.coalesce((F.size(found) == 2) & (F.get(found, F.lit(1))["_mark"] == F.col("_read")["mark"]), F.lit(False))
    status = F.when(F.coalesce(F.col("_read")["blank"], F.lit(True)), "blank").when(whole, "object").otherwise("malformed")
    return bound.select(
        *[F.col(f"`{c}`") for c in lines.columns], status.alias("_status"),
        F.when(whole, _typed(F.get(found, F.lit(0)), schema)).alias("_object"),
    )


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line into the post columns plus ``corrupt_record``.

    Keeps every input column except the raw line; one output row per input row.
    """
    fields = [F.col("_object")[f.name].alias(f.name) for f in POST_SCHEMA.fields]
    return read_objects(lines, line_col=line_col).select(
        *[F.col(f"`{c}`") for c in lines.columns if c != line_col], *fields,
        F.when(F.col("_status") == "malformed", F.col(line_col)).alias("corrupt_record"),
    )
