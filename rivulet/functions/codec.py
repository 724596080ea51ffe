"""Message codecs and time conversions, as Spark column expressions.

All of these are built-in expressions, so they run inside the JVM and stay in
whole-stage code generation (``from_json`` itself is evaluated by a projection
outside codegen, once per row however many fields are read from it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.functions.schemas import CORRUPT_COLUMN, READING_SCHEMA

# Bounds of Spark's timestamp type (0001-01-01 to 9999-12-31), in seconds and
# microseconds since the epoch.  Values outside give null instead of an error.
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799
MIN_MICROS = MIN_SECONDS * 1_000_000
MAX_MICROS = MAX_SECONDS * 1_000_000 + 999_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_body(body: Column | str = "body") -> Column:
    """Message bytes as text.  Invalid UTF-8 passes through unchanged."""
    return _col(body).cast("string")


def parse_body(text: Column | str, schema: StructType = READING_SCHEMA) -> Column:
    """Parse JSON text into a struct under a declared schema.

    Field names are case-sensitive, a wrongly typed field is null on its own,
    extra fields are ignored; text that is not exactly one JSON object gives no
    fields.
    """
    t = _col(text)
    # Whatever else the standard doesn't allow leaves the fields null.
    return F.when(_one_value(t) & F.json_object_keys(t).isNotNull(), F.from_json(t, schema, STRICT_JSON))


# Only what the JSON standard allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Whether text is one whole JSON object, with nothing missing or following; never null."""
    t = _col(text)
    # Skips all fields; unlike the JSON functions it refuses what the standard doesn't allow.
    read = F.from_json(t, f"{CORRUPT_COLUMN} string", STRICT_JSON | {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    return F.coalesce(_one_value(t) & read[CORRUPT_COLUMN].isNull(), F.lit(False))


def is_json(text: Column | str) -> Column:
    """Whether text is one whole JSON value of any kind; never null."""
    t = _col(text)
    return is_json_object(t) | F.coalesce(_one_value(t) & F.try_parse_json(t).isNotNull(), F.lit(False))


def _one_value(t: Column) -> Column:
    """Whether text can stand as one value both in an array and in an object.

    JSON functions read a value and ignore what follows it.  Text that closes the
    array around it early doesn't close an object, and the other way round.
    """
    listed = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    return listed & (F.size(F.json_object_keys(F.concat(F.lit('{"a":'), t, F.lit("}")))) == 1)


def json_objects(text: Column | str) -> Column:
    """The texts of the objects that a line holds: itself, or those in its array.

    Null where the line is neither; elements of an array that are no objects are left out.
    """
    t = _col(text)
    inside = F.arrays_zip(
        F.from_json(t, "array<string>").alias("text"), F.transform(F.try_parse_json(t).cast("array<variant>"), F.schema_of_variant).alias("kind")
    )
    inside = F.transform(F.filter(inside, lambda e: e["kind"].startswith("OBJECT")), lambda e: e["text"])
    is_array = t.rlike(r"^\s*\[") & is_json(t)
    return F.when(is_json_object(t), F.array(t)).when(is_array, inside)


def encode_row(*cols: Column | str) -> Column:
    """The whole row (or the given columns) as one JSON object.

    Null fields are omitted; timestamps are written to the millisecond.
    """
    if not cols:
        return F.to_json(F.struct(F.col("*")))
    return F.to_json(F.struct(*[_col(c) for c in cols]))


def int_div(value: Column | str, divisor: int) -> Column:
    """Exact integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", _col(value).cast("long"), F.lit(divisor).cast("long"))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Exact integer division rounding down (toward minus infinity)."""
    v = _col(value).cast("long")
    return int_div(v - F.pmod(v, F.lit(divisor).cast("long")), divisor)


def millis_to_whole_seconds(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated toward zero to whole seconds.

    Integer arithmetic, so the result never depends on the session time zone
    (no daylight-saving fold); out-of-range input gives null, not an error.
    """
    secs = int_div(ms, 1000)
    return F.when(secs.between(MIN_SECONDS, MAX_SECONDS), F.timestamp_seconds(secs))


def millis_exact(ms: Column | str) -> Column:
    """Epoch milliseconds to the exact instant, milliseconds kept."""
    m = _col(ms).cast("long")
    return F.when(
        m.between(MIN_SECONDS * 1000, MAX_SECONDS * 1000 + 999), F.timestamp_millis(m)
    )


def nanos_via_double(ns: Column | str) -> Column:
    """Epoch nanoseconds divided by 10^9 in double precision, truncated to µs.

    This is the consumer job's conversion: a double cannot hold epoch
    nanoseconds, so the result may be a microsecond off the exact value.
    """
    return F.timestamp_seconds(_col(ns).cast("double") / F.lit(1e9))


def nanos_to_micros(ns: Column | str) -> Column:
    """Epoch nanoseconds integer-divided by 1000 (truncating), as a long."""
    return int_div(ns, 1000)


def nanos_exact(ns: Column | str) -> Column:
    """Epoch nanoseconds to the exact microsecond instant (truncating)."""
    micros = nanos_to_micros(ns)
    return F.when(micros.between(MIN_MICROS, MAX_MICROS), F.timestamp_micros(micros))


def lag_ms(arrival_ms: Column | str, creation_ns: Column | str) -> Column:
    """Arrival minus creation in whole milliseconds, rounded down.

    ``arrival_ms`` is epoch milliseconds and ``creation_ns`` epoch
    nanoseconds.  Exact for any clock; null only if the milliseconds
    themselves overflow 64 bits.
    """
    # Whole milliseconds less creation rounded up: nanoseconds of arrival would overflow after 2262.
    ns = _col(creation_ns).cast("long")
    up = F.when((ns > 0) & (ns % 1_000_000 != 0), 1).otherwise(0)
    return F.try_subtract(_col(arrival_ms).cast("long"), int_div(ns, 1_000_000) + up)


def magnitude(x: Column | str = "x", y: Column | str = "y", z: Column | str = "z") -> Column:
    """Euclidean norm of a 3-axis reading; null unless all three axes are set."""
    x, y, z = _col(x), _col(y), _col(z)
    return F.sqrt(x * x + y * y + z * z)


MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def truncate_micros(micros: Column | str, unit_micros: int) -> Column:
    """Epoch microseconds rounded down to a multiple of ``unit_micros``, as an instant."""
    return F.timestamp_micros(floor_div(micros, unit_micros) * F.lit(unit_micros))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    return truncate_micros(F.unix_micros(_col(ts)), MICROS_PER_HOUR)


def exact_diff(a: Column | str, b: Column | str) -> Column:
    """``a - b`` for epoch integers, exact and never overflowing (38-digit decimal)."""
    return _col(a).cast("decimal(38,0)") - _col(b).cast("decimal(38,0)")
