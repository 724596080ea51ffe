"""Readings whose senders drifted from the declared schema, read leniently.

A strict parse loses a field when a sender changes the letter case of its name, quotes
a number, or wraps the reading in an array.  The lenient parse resolves names message
by message and only fills what the strict one leaves null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from rivulet.functions import codec
from rivulet.functions.schemas import FLAT_COLUMNS, GEO_SCHEMA, READING_SCHEMA
from rivulet.operators.readings import flatten_parsed

_INTEGER = r"^-?(0|[1-9]\d*)\z"
_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def _resolved(names: Column, name: str) -> Column:
    """``name`` itself if present, or else the first of ``names`` that differs in letter case only."""
    other = F.array_min(F.filter(names, lambda n: F.lower(n) == name.lower()))
    return F.when(F.array_contains(names, name), F.lit(name)).otherwise(other)


def _fields(values: Column, schema: StructType) -> dict[str, Column]:
    """The schema's plain fields from a map of names to texts."""
    out = {}
    for f in schema:
        text = values[_resolved(F.map_keys(values), f.name)]
        if isinstance(f.dataType, LongType):
            text = F.when(text.rlike(_INTEGER), text.try_cast("long"))
        elif isinstance(f.dataType, DoubleType):
            text = F.when(text.rlike(_NUMBER), text.try_cast("double"))
        out[f.name] = text
    return out


def recover_drifted(messages: DataFrame) -> DataFrame:
    """partition, offset, recovered and the flat columns of messages that a strict parse reads in part.

    ``recovered`` names the columns that only the lenient parse fills.  It takes an
    array of exactly one object as that object; a field absent under its exact name,
    also inside the location, from the name that differs in letter case only (of
    several, the first in code-point order); and text that is exactly a JSON number for
    a number field.  Columns that the strict parse fills keep their values, and messages
    without anything to recover give no row.  Works on a stream too.
    """
    text = F.col("text")
    single = F.when(F.json_array_length(text) == 1, F.get(codec.json_objects(text), F.lit(0)))
    rows = messages.select("partition", "offset", codec.decode_body("body").alias("text"))
    rows = rows.withColumn("strict", codec.parse_body("text")).withColumn("object", F.when(codec.is_json_object(text), text).otherwise(single))
    rows = rows.withColumn("values", F.from_json("object", "map<string,string>", codec.STRICT_JSON))
    # A location must be an object, not text that looks like one.
    place = _resolved(F.map_keys("values"), "geolocation")
    kind = F.schema_of_variant(F.from_json("object", "map<string,variant>", codec.STRICT_JSON)[place])
    located = F.when(kind.startswith("OBJECT"), F.col("values")[place])
    rows = rows.withColumn("location", F.from_json(located, "map<string,string>", codec.STRICT_JSON))

    strict = F.col("strict")
    geo = F.struct(*(F.coalesce(strict["geolocation"][c], v).alias(c) for c, v in _fields(F.col("location"), GEO_SCHEMA).items()))
    found = _fields(F.col("values"), READING_SCHEMA)
    lenient = F.struct(*((geo if c == "geolocation" else F.coalesce(strict[c], v)).alias(c) for c, v in found.items()))
    both = flatten_parsed(rows.select("partition", "offset", strict.alias("r"), lenient.alias("lenient")), keep=("partition", "offset", "lenient"))
    both = both.select("partition", "offset", F.struct(*FLAT_COLUMNS).alias("strict"), F.col("lenient").alias("r"))
    both = flatten_parsed(both, keep=("partition", "offset", "strict"))
    gained = F.array_compact(F.array(*(F.when(F.col(f"strict.{c}").isNull() & F.col(c).isNotNull(), F.lit(c)) for c in FLAT_COLUMNS)))
    # A filter would be pushed below the parsed columns and parse again for each of them.
    found = F.array(F.struct(gained.alias("recovered"), *FLAT_COLUMNS))
    return both.select("partition", "offset", F.inline(F.filter(found, lambda r: F.size(r["recovered"]) > 0)))
