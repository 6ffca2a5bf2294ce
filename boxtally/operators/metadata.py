"""Extract routing metadata from equations. Every step is a projection, so none needs a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_union,
    col,
    from_json,
    size,
    sort_array,
    struct,
    to_json,
)

from boxtally.functions import notation

# The columns of the metadata table.
METADATA_COLUMNS = (
    "aggregate_name",
    "original_equation",
    "operators",
    "box_codes",
    "bank_groups",
    "execution_order",
    "aggfunction",
    "description",
    "frequency",
)


def extract_box_codes(equations: DataFrame) -> DataFrame:
    """Add ``box_codes``: the referenced boxes in order, including duplicates."""
    return equations.withColumn("box_codes", notation.box_codes("equation"))


def extract_bank_groups(equations: DataFrame) -> DataFrame:
    """Add ``bank_groups``: the distinct groups, sorted."""
    return equations.withColumn("bank_groups", notation.bank_groups("equation"))


def extract_operators(equations: DataFrame) -> DataFrame:
    """Add ``operators``: the distinct operators, sorted."""
    return equations.withColumn("operators", notation.operators("equation"))


def extract_functions(equations: DataFrame) -> DataFrame:
    """Add ``aggfunction``: the distinct function names, sorted."""
    return equations.withColumn(
        "aggfunction", notation.extract_function_names("equation")
    )


def tag_flows(equations: DataFrame) -> DataFrame:
    """Add the ``flow`` and ``BTFLOW`` tags to ``aggfunction`` where their markers occur."""
    functions_and_tags = array_union(
        "aggfunction", notation.extract_flow_tags("equation")
    )
    return equations.withColumn("aggfunction", sort_array(functions_and_tags))


def classify_equations(equations: DataFrame) -> DataFrame:
    """Add ``execution_order``: the equation class derived from ``operators``."""
    return equations.withColumn(
        "execution_order", notation.classify_equation(col("operators"))
    )


def extract_equation_metadata(equations: DataFrame, *keys: str) -> DataFrame:
    """Return each equation's identifying ``keys`` followed by its metadata columns."""
    return (
        equations.transform(extract_box_codes)
        .transform(extract_bank_groups)
        .transform(extract_operators)
        .transform(extract_functions)
        .transform(tag_flows)
        .transform(classify_equations)
        .withColumnRenamed("equation", "original_equation")
        .select(*keys, *METADATA_COLUMNS)
    )


def filter_summations(metadata: DataFrame) -> DataFrame:
    """Filter metadata to the summation route: equations with no operator other than ``+``.

    Rows with a null function list have not been preprocessed and are excluded.
    """
    is_summation = size(array_remove("operators", "+")) == 0
    return metadata.filter(is_summation & col("aggfunction").isNotNull())


def metadata_struct(equation: str) -> Column:
    """Build the metadata struct attached to a script."""
    operators = notation.operators(equation)
    return struct(
        col(equation).alias("original_equation"),
        operators.alias("operators"),
        notation.box_codes(equation).alias("box_codes"),
        notation.bank_groups(equation).alias("bank_groups"),
        notation.classify_equation(operators).alias("execution_order"),
    )


def metadata_map(equation: str) -> Column:
    """Convert ``metadata_struct`` to the script table's string map, with arrays encoded as JSON."""
    metadata_json = to_json(metadata_struct(equation), {"ignoreNullFields": "false"})
    return from_json(metadata_json, "map<string,string>")
