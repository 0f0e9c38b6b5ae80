"""Decoding of start-up log messages (JSON object text) into typed records.

A message decodes when, apart from surrounding JSON white space, it is one JSON object.
Field names match exactly (``CH`` or ``Ts`` are not ``ch`` or ``ts``); unknown fields are
ignored. Text fields take a JSON string's text with escapes resolved, or a number's text;
missing or null gives null. ``ts`` takes a JSON integer or a string of an optional minus and
digits; missing or null gives 0; anything else rejects the message.

The JSON is parsed once, in the JVM, with a schema of the twelve fields only, so the parser
skips unknown fields (such as long traces) without building them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of a start-up log record, in record order.
STARTUP_LOG_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "logType", "vs",
                      "logDate", "logHour", "logHourMinute", "ts")
TEXT_FIELDS = STARTUP_LOG_FIELDS[:-1]

STARTUP_LOG_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [T.StructField("ts", T.LongType())])

# Strict JSON: no single quotes, no bare NaN/Infinity.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "__end"

# JSON white space: space, tab, line feed, carriage return.
JSON_WS = " \t\n\r"


def strip_json_ws(value: Column | str) -> Column:
    """The text without surrounding JSON white space."""
    value = F.col(value) if isinstance(value, str) else value
    return F.btrim(value, F.lit(JSON_WS))


def _parse_with_end(value: Column, fields: list[str]) -> Column:
    """The text parsed as the first element of a JSON array whose second is an end marker.

    Spark's JSON parser stops after one value and ignores what follows. In the array, text after
    the object breaks the parse or moves the marker. The marker holds the text's own hash, so that
    no text can bring one along.
    """
    schema = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in [*fields, _END]]))
    marker = F.concat(F.lit(f',{{"{_END}":"'), F.xxhash64(value).cast("string"), F.lit('"}]'))
    return F.from_json(F.concat(F.lit("["), value, marker), schema, _JSON_OPTIONS)


def _is_one_object(value: Column, parsed: Column) -> Column:
    ended = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[_END] == F.xxhash64(value).cast("string"))
    return F.coalesce(strip_json_ws(value).startswith("{") & ended, F.lit(False))


def _numbers_as_text(value: Column) -> Column:
    """A valid JSON text with its bare numbers in quotes, so that they are read as they were sent.

    Escaped quotes and backslashes give way to control characters, which no valid JSON text holds. Then every
    other piece between quotes lies outside of strings, and digits occur there in numbers only."""
    plain = F.replace(F.replace(value, F.lit("\\\\"), F.lit("\u0001")), F.lit('\\"'), F.lit("\u0002"))
    pieces = F.transform(F.split(plain, '"'), lambda piece, i: F.when(i % 2 == 0, F.regexp_replace(piece, "(-?[0-9][0-9.eE+-]*)", '"$1"')).otherwise(piece))
    return F.replace(F.replace(F.array_join(pieces, '"'), F.lit("\u0002"), F.lit('\\"')), F.lit("\u0001"), F.lit("\\\\"))


def is_json_object_text(value: Column | str) -> Column:
    """True when the text is one JSON object apart from surrounding white space."""
    value = F.col(value) if isinstance(value, str) else value
    return _is_one_object(value, _parse_with_end(value, ["ts"]))


def decode_startup_log(df: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                       flag: str = "decoded", fields: list[str] | tuple[str, ...] = STARTUP_LOG_FIELDS) -> DataFrame:
    """Adds the record ``fields`` (all twelve by default) and a boolean ``flag`` column (true
    if decoded).

    ``keep`` lists input columns to carry along (all input columns when None). Rows whose
    flag is false are rejects; their record fields are null. Whether a message decodes does
    not depend on ``fields``: the parser reads the whole text and ``ts`` always, but builds
    only the requested fields, so jobs that need one or two fields parse faster.

    The decoded row is produced by a one-element generator, so a later filter on ``flag``
    stays above the parse instead of being pushed below it (which would parse each message
    once per reference).
    """
    keep = list(df.columns) if keep is None else list(keep)
    fields = [name for name in STARTUP_LOG_FIELDS if name in set(fields)]
    parsed = _parse_with_end(F.col(value_col), list(dict.fromkeys([*fields, "ts"])))
    staged = (df.select(*keep, F.col(value_col).alias("__raw"), parsed.alias("__all"))
              .select(*keep, "__raw", "__all", F.get("__all", F.lit(0)).alias("__p")))
    ts_text = F.col("__p.ts")
    ts_num = F.expr("try_cast(__p.ts AS BIGINT)")
    ts_ok = ts_text.isNull() | (ts_text.rlike(r"^-?[0-9]+\z") & ts_num.isNotNull())
    ok = _is_one_object(F.col("__raw"), F.col("__all")) & F.coalesce(ts_ok, F.lit(False))
    # The parser shortens numbers such as 1.10 and 1e5; only messages that seem to hold one are parsed again.
    texts = [name for name in fields if name != "ts"]
    if texts:
        again = F.when(ok & F.col("__raw").rlike(r"[:\[,]\s*-(0|[0-9]*[.eE])|[:\[,]\s*[0-9]+[.eE]"), _numbers_as_text(F.col("__raw")))
        exact = F.from_json(again, T.StructType([T.StructField(name, T.StringType()) for name in texts]), _JSON_OPTIONS)
        staged = staged.withColumn("__exact", exact)
    kept = F.struct(*[(F.when(F.col("__exact").isNotNull(), F.col(f"__exact.{f}")).otherwise(F.col(f"__p.{f}")) if f in texts else F.col(f"__p.{f}")).alias(f)
                      for f in dict.fromkeys([*fields, "ts"])])
    checked = staged.select(*keep, kept.alias("__p"), ok.alias("__ok"))
    fenced = checked.select(F.inline(F.array(F.struct(*[F.col(c) for c in keep], "__p", "__ok"))))
    out = []
    for name in fields:
        if name == "ts":
            out.append(F.when(F.col("__ok"), F.coalesce(F.expr("try_cast(__p.ts AS BIGINT)"),
                                                        F.lit(0).cast("bigint"))).alias("ts"))
        else:
            out.append(F.when(F.col("__ok"), F.col(f"__p.{name}")).alias(name))
    return fenced.select(*keep, *out, F.col("__ok").alias(flag))


def render_startup_log(prefix: str = "StartUpLog") -> Column:
    """``StartUpLog(v1,...,v12)``: fields joined by commas, null as ``null``, no quoting."""
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in STARTUP_LOG_FIELDS]
    return F.concat(F.lit(prefix + "("), F.concat_ws(",", *parts), F.lit(")"))
