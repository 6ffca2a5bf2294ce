"""Tokenize equations into tables of parts and references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, flatten, posexplode, struct, to_json, transform

from boxtally.functions import notation, parts
from boxtally.functions.sql_text import MAPPING_TABLE
from boxtally.scaling import repartition_for_parallelism


def equation_tokens(equations: DataFrame) -> DataFrame:
    """Return one row per equation part, with its index ``pos`` and its ``part_type``."""
    exploded = repartition_for_parallelism(equations, "seq").select(
        "seq",
        "aggregate_name",
        posexplode(parts.split_equation("equation")).alias("pos", "part"),
    )
    return exploded.select(
        "seq",
        "pos",
        "aggregate_name",
        "part",
        parts.classify_part(col("part")).alias("part_type"),
    )


def token_references(equations: DataFrame) -> DataFrame:
    """Return one row per reference, with its own group and suffix and the ``pos`` of its part."""

    def extract_part_references(part: Column, pos: Column) -> Column:
        return transform(
            notation.references(part),
            lambda text: struct(pos.alias("pos"), text.alias("text")),
        )

    references = flatten(
        transform(parts.split_equation("equation"), extract_part_references)
    )
    exploded = repartition_for_parallelism(equations, "seq").select(
        "seq", "aggregate_name", posexplode(references).alias("ref_no", "reference")
    )
    return exploded.select(
        "seq",
        "ref_no",
        "aggregate_name",
        "reference.pos",
        notation.reference_group("reference.text").alias("bank_group"),
        notation.extract_reference_box("reference.text").alias("box_code"),
        notation.extract_reference_suffix("reference.text").alias("suffix"),
    )


def equation_parts_json(
    equations: DataFrame, mapping_table: str = MAPPING_TABLE
) -> DataFrame:
    """Add ``parsed_dictionary``: JSON with each part's type, groups and mapping lookup."""

    def build_part_struct(part: Column) -> Column:
        return struct(
            part.alias("part"),
            parts.classify_part(part).alias("type"),
            parts.extract_part_groups(part).alias("bank"),
            parts.build_part_sql(part, mapping_table).alias("sql"),
        )

    document = struct(
        transform("parts", build_part_struct).alias("parts"),
        transform("parts", lambda _, pos: pos).alias("execution_order"),
    )
    tokenized = repartition_for_parallelism(equations, "seq").withColumn(
        "parts", parts.split_equation("equation")
    )
    return tokenized.select(
        *equations.columns,
        to_json(document, {"ignoreNullFields": "false"}).alias("parsed_dictionary"),
    )
