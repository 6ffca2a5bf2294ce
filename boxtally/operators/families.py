"""Group aggregates into families: connected components linked by shared boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, count, explode

from boxtally.functions import notation
from boxtally.operators.graphs import connected_components
from boxtally.scaling import checkpoint_to_shared_folder, skew_safe_join


def aggregate_families(definitions: DataFrame) -> DataFrame:
    """Return the family name, size and box count for each aggregate that references a box.

    A family is named after its minimum aggregate name. Graph nodes are boxes, with edges from each
    equation's minimum code to its other codes, so the graph stays small regardless of how many
    aggregates share a box.
    """
    codes = definitions.select(
        "aggregate_name", notation.box_codes("equation").alias("codes")
    )
    members = checkpoint_to_shared_folder(
        codes.withColumn("node", array_min("codes"))
    ).filter("node IS NOT NULL")
    components = connected_components(
        members.select("node", explode("codes").alias("neighbour"))
    )
    box_stats = members.groupBy("node").agg(
        F.min("aggregate_name").alias("name"), count("*").alias("size")
    )
    boxes = checkpoint_to_shared_folder(components.join(box_stats, "node", "left"))
    families = boxes.groupBy("component").agg(
        F.min("name").alias("family_name"),
        F.sum("size").alias("family_size"),
        count("*").alias("family_boxes"),
    )
    box_families = skew_safe_join(boxes, families, ["component"], spread_by="node")
    return skew_safe_join(
        members, box_families, ["node"], spread_by="aggregate_name"
    ).select("aggregate_name", "family_name", "family_size", "family_boxes")
