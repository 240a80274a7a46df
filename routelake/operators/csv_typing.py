"""Column types of CSV sources, inferred from their values with Spark aggregates.

A column's type is the first rule that fits its non-missing values:
no data rows -> string; rows but no values -> double; all integers -> bigint, or
string if any needs more than 64 bits, so that it keeps its digits; all decimal
or exponent numbers -> double; all true/false (any case) with nothing missing ->
boolean; otherwise string. Dates stay text.
Inference is one group-by over (source, column) of the unpivoted data
records, merged map-side, so one huge file is still spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.functions.text import UNKNOWN, null_if_missing

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

SOURCE_KEYS = ("path", "member")
# Join key for a source: member is null for loose files, and null never equals null in a join.
MEMBER_KEY = "_member_key"


def with_member_key(df: DataFrame) -> DataFrame:
    return df.withColumn(MEMBER_KEY, F.coalesce(F.col("member"), F.lit("")))


def column_names(header: Sequence[str]) -> list[str]:
    """Table column names for a header: empty names become '_c<i>', repeated names get their position."""
    seen: dict[str, int] = {}
    for h in header:
        seen[h.lower()] = seen.get(h.lower(), 0) + 1
    out = []
    for i, h in enumerate(header):
        if h == "":
            out.append(f"_c{i}")
        elif seen[h.lower()] > 1:
            out.append(f"{h}{i}")
        else:
            out.append(h)
    return out


def source_profiles(records: DataFrame) -> DataFrame:
    """One row per source: n_header, header, n_data (records after the header), has_long_row."""
    counts = records.groupBy(*SOURCE_KEYS).agg(
        (F.count(F.lit(1)) - 1).alias("n_data"), F.max(F.size("fields") > F.col("n_header")).alias("has_long_row")
    )
    headers = with_member_key(records.where(F.col("record_no") == 0).select(*SOURCE_KEYS, "n_header", "header"))
    joined = headers.join(with_member_key(counts).drop("member"), ["path", MEMBER_KEY])
    return joined.select(*SOURCE_KEYS, "n_header", "header", "n_data", "has_long_row")


def column_types(records: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """One row per source and header column: position (1-based), column, inferred_type, non_null.

    ``profiles`` are the :func:`source_profiles` of the records, if known already.
    """
    data = records.where(F.col("record_no") > 0).select(*SOURCE_KEYS, F.posexplode("fields").alias("pos0", "field"))
    values = data.select(*SOURCE_KEYS, "pos0", null_if_missing(F.col("field")).alias("value"))
    v = F.col("value")
    stats = values.groupBy(*SOURCE_KEYS, "pos0").agg(
        F.count(v).alias("non_null"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(INTEGER_PATTERN))).alias("all_int"),
        F.bool_and(F.when(v.rlike(INTEGER_PATTERN), v.try_cast("bigint").isNotNull())).alias("all_fit"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(DECIMAL_PATTERN))).alias("all_dec"),
        F.bool_and(F.when(v.isNotNull(), F.lower(v).isin("true", "false"))).alias("all_bool"),
    )
    known = source_profiles(records) if profiles is None else profiles
    headers = known.select(*SOURCE_KEYS, "n_data", F.posexplode("header").alias("pos0", "column"))
    stats = with_member_key(stats).drop("member")
    joined = with_member_key(headers).join(stats, ["path", MEMBER_KEY, "pos0"], "left")
    n_rows = F.col("n_data")
    non_null = F.coalesce(F.col("non_null"), F.lit(0))
    inferred = (
        F.when(n_rows == 0, "string")
        .when(non_null == 0, "double")
        .when(F.col("all_int"), F.when(F.col("all_fit"), "bigint").otherwise("string"))
        .when(F.col("all_dec"), "double")
        .when(F.col("all_bool") & (non_null == n_rows), "boolean")
        .otherwise("string")
    )
    return joined.select(
        *SOURCE_KEYS, (F.col("pos0") + 1).cast("int").alias("position"), "column",
        inferred.alias("inferred_type"), non_null.cast("bigint").alias("non_null"),
    )


def typed_value(position0: int, inferred_type: str, fill_text: bool = True) -> Column:
    """The typed, cleaned value of one column of a record, from its ``fields`` array."""
    raw = null_if_missing(F.get(F.col("fields"), F.lit(position0)))
    if inferred_type == "string":
        return F.coalesce(raw, F.lit(UNKNOWN)) if fill_text else raw
    if inferred_type == "bigint":
        return raw.try_cast("bigint")
    if inferred_type == "double":
        return raw.try_cast("double")
    if inferred_type == "boolean":
        return F.lower(raw) == F.lit("true")
    raise ValueError(f"unknown type {inferred_type!r}")


def value_by_name(name: str, kind: str) -> Column:
    """A record's value for header column ``name``, converted to ``kind``.

    Needs the record's ``header`` and ``fields``; files with different layouts are
    projected in one pass. Kinds: 'text' (the field as written, missing text
    'unknown', null when the source lacks the column), 'filled_text' (also
    'unknown' when the column is absent), 'nullable_text' (null where text is
    missing), 'double' and 'bigint' (parsed
    numbers, null when missing or not a number). Text never passes through the
    inferred type, so a code like '007' stays as it is.
    """
    pos = F.array_position(F.col("header"), F.lit(name))
    field = F.get(F.col("fields"), (pos - 1).cast("int"))  # null when the column is absent
    raw = null_if_missing(field)
    if kind == "nullable_text":
        return raw
    if kind == "filled_text":
        return F.coalesce(raw, F.lit(UNKNOWN))
    if kind == "text":
        return F.when(pos > 0, F.coalesce(raw, F.lit(UNKNOWN)))
    # No missing token looks like a number. Leaving that test out keeps the expression small enough to be compiled.
    number = F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    if kind == "double":
        return number
    if kind == "bigint":  # integers directly, so that large ones keep all digits
        return F.coalesce(F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint")), number.try_cast("bigint"))
    raise ValueError(f"unknown kind {kind!r}")


def source_types(records: DataFrame, infer_types: bool = True) -> DataFrame:
    """Per-source profile plus ``types``, the inferred type of each header column in header order
    (every column 'string' when ``infer_types`` is false)."""
    prof = with_member_key(source_profiles(records))
    if not infer_types:
        return prof.withColumn("types", F.transform("header", lambda _: F.lit("string")))
    types = column_types(records, prof).groupBy("path", "member").agg(
        F.sort_array(F.collect_list(F.struct("position", "inferred_type"))).alias("_t")
    )
    prof = prof.join(with_member_key(types).drop("member"), ["path", MEMBER_KEY], "left")
    return prof.withColumn(
        "types", F.transform(F.coalesce(F.col("_t"), F.array()), lambda x: x["inferred_type"])
    ).drop("_t")
