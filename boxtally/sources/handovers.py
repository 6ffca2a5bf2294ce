"""Validate and parse draft scripts delivered as JSON arrays of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

# Schema of a handover record. Field names are case-sensitive.
SCRIPT_RECORD_SCHEMA = (
    "aggregate_name string, Equation map<string,string>, SQL_Query string, "
    "REPORTING_DATE string, run_label string"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_record_array(payload: Column | str) -> Column:
    """Check whether the entire payload is a strict JSON array of objects.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array and followed by a sentinel element. The sentinel holds the payload's own
    hash, so the payload cannot forge it.
    """
    checksum = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), payload, lit(',[{"_seal":"'), checksum, lit('"}]]'))

    def is_valid(items: Column) -> Column:
        all_objects = forall(get(items, 0), lambda record: record.isNotNull())
        return (get(get(items, 1), 0)["_seal"] == checksum) & all_objects

    parsed = from_json(
        wrapped, "array<array<struct<_seal string>>>", _STRICT_JSON_OPTIONS
    )
    return coalesce(exists(array(parsed), is_valid), lit(False))


def load_records(
    df: DataFrame, json_column: str, schema: str = SCRIPT_RECORD_SCHEMA
) -> DataFrame:
    """Explode each valid payload into one typed row per record, indexed by ``pos``.

    Missing fields are null and unknown fields are ignored. An array in a string field is
    serialized as compact JSON. All other input columns are preserved.
    """
    other_columns = [name for name in df.columns if name != json_column]
    # Variants preserve Unicode without escaping, but reject duplicate keys and very long input,
    # so only leaf values are parsed as variants, never the whole payload.
    target_type = ArrayType(StructType.fromDDL(schema))
    records = from_json(json_column, _with_variant_values(target_type)).try_cast(
        target_type
    )
    return (
        df.filter(is_record_array(json_column))
        .select(*other_columns, posexplode(records).alias("pos", "record"))
        .select(*other_columns, "pos", "record.*")
    )


def _with_variant_values(dtype: DataType) -> DataType:
    match dtype:
        case StructType():
            return StructType(
                [StructField(f.name, _with_variant_values(f.dataType)) for f in dtype]
            )
        case ArrayType():
            return ArrayType(_with_variant_values(dtype.elementType))
        case MapType():
            return MapType(dtype.keyType, _with_variant_values(dtype.valueType))
    return VariantType()


def filter_invalid_payloads(df: DataFrame, json_column: str) -> DataFrame:
    """Return the rows that ``load_records`` rejects."""
    return df.filter(~is_record_array(json_column))
