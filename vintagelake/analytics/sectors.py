"""Reconstruct the sector hierarchy, which the lookup file provides only as an indented list."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.codes import extract_code
from vintagelake.operators.timeline import Timeline

_TREE_SCHEMA = "sector_code string, parent_code string, root_code string, depth int, own_series bigint, total_series bigint"


def roll_up_hierarchy(lookups_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return each sector's parent, root, depth and series counts, excluding and including its descendants.

    In sort order, a sector's parent is the nearest preceding one with a smaller display level. Its root
    is therefore the most recent sector at the running minimum level, which partitions the list into
    trees that are traversed independently. Four-digit codes limit the total across all trees to 10,000 nodes.
    """
    nodes_df = (
        lookups_df.filter("kind = 'sector'")
        .select("code", "display_level", "sort_sequence")
        .dropna()
    )
    sector_order = Timeline([], ["sort_sequence", "code"], "sort_sequence DIV 1024")
    root_sort_key = F.expr(
        "struct(-bigint(display_level) AS height, sort_sequence, code)"
    )
    nodes_with_root_df = sector_order.with_earlier_max(
        nodes_df, root_sort_key, "top"
    ).withColumn("root", F.greatest("top", root_sort_key)["code"])
    series_counts_df = series_df.groupBy(extract_code("sector").alias("code")).count()

    def roll_up_tree(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by([("sort_sequence", "ascending"), ("code", "ascending")])
        levels = tree["display_level"].to_pylist()
        direct_counts = tree["count"].fill_null(0)
        ancestors, parents, depths = [], [], []
        for node, level in enumerate(levels):
            while ancestors and levels[ancestors[-1]] >= level:
                ancestors.pop()
            parents.append(ancestors[-1] if ancestors else None)
            depths.append(len(ancestors))
            ancestors.append(node)
        total_counts = direct_counts.to_pylist()
        for node in reversed(range(1, len(levels))):
            total_counts[parents[node]] += total_counts[node]
        return pa.table(
            {
                "sector_code": tree["code"],
                "parent_code": tree["code"].take(pa.array(parents, pa.int32())),
                "root_code": tree["root"],
                "depth": pa.array(depths, pa.int32()),
                "own_series": direct_counts,
                "total_series": total_counts,
            }
        )

    return (
        nodes_with_root_df.drop("top")
        .join(series_counts_df, "code", "left")
        .groupBy("root")
        .applyInArrow(roll_up_tree, _TREE_SCHEMA)
    )
