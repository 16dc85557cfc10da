"""Connected-component labelling of occupied grid tiles. The number of passes is independent of component size.

Each block of the grid is labelled by one task. Only tiles on a block's border can be adjacent to another block,
so only those are passed to the next, coarser level. Memory per task is bounded by the block's dimensions.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize

_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def connected_tiles(
    tiles: DataFrame, size: int, first_block: int = 128, growth: int = 16
) -> DataFrame:
    """Add ``root_y, root_x``: the minimum ``(y, x)`` in each tile's connected component.

    ``tiles`` has one row per ``y, x``, both from 0 to ``size - 1``. Diagonal tiles are adjacent (8-connectivity).
    """
    # Pad by one column so that the end of a grid row is not adjacent to the start of the next.
    stride = size + 1
    tiles = materialize(
        tiles.withColumn("label", F.col("y").cast("bigint") * stride + F.col("x"))
    )
    active_tiles = tiles.select("y", "x", "label")
    block_size = first_block
    while True:
        blocks = active_tiles.groupBy(
            F.floor(F.col("y") / block_size), F.floor(F.col("x") / block_size)
        )
        merged_df = materialize(
            blocks.applyInPandas(
                lambda pdf: _merge_block(pdf, stride),
                "y int, x int, label long, root long",
            )
        )
        label_map = (
            merged_df.where(F.col("label") != F.col("root"))
            .select("label", "root")
            .distinct()
        )
        tiles = (
            tiles.join(label_map, "label", "left")
            .withColumn("label", F.coalesce("root", "label"))
            .drop("root")
        )
        if block_size >= size:
            break
        on_border = (F.col("y") % block_size).isin(0, block_size - 1) | (
            F.col("x") % block_size
        ).isin(0, block_size - 1)
        active_tiles = merged_df.where(on_border).select(
            "y", "x", F.col("root").alias("label")
        )
        block_size = block_size * growth
    root_columns = {
        "root_y": F.floor(F.col("label") / stride),
        "root_x": F.col("label") % stride,
    }
    return tiles.withColumns(
        {name: value.cast("int") for name, value in root_columns.items()}
    ).drop("label")


def _merge_block(tiles: pd.DataFrame, stride: int) -> pd.DataFrame:
    """Set each tile's ``root`` to the minimum label reachable through adjacent tiles and shared labels."""
    tiles = tiles.sort_values(["y", "x"])
    tile_ids = tiles["y"].to_numpy(np.int64) * stride + tiles["x"].to_numpy(np.int64)
    labels, nodes = np.unique(tiles["label"].to_numpy(), return_inverse=True)
    neighbour_ids = np.concatenate(
        [tile_ids + dy * stride + dx for dy, dx in _FORWARD_NEIGHBOURS]
    )
    neighbour_indices = np.searchsorted(tile_ids, neighbour_ids).clip(
        max=len(tile_ids) - 1
    )
    has_neighbour = tile_ids[neighbour_indices] == neighbour_ids
    left = np.tile(nodes, len(_FORWARD_NEIGHBOURS))[has_neighbour]
    right = nodes[neighbour_indices[has_neighbour]]

    roots = np.arange(len(labels))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return tiles.assign(root=labels[roots[nodes]])
