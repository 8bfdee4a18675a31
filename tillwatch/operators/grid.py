"""Connected-component labelling of grid cells.

Label propagation needs as many shuffles as there are cells in the longest chain. This module instead
merges the components within each square tile in a single task, then merges across tile borders
using progressively larger tiles. Tile size bounds the work per task, and the number of levels is
logarithmic in the grid width, regardless of the shape of the components.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.session import materialize

FIRST_TILE_BITS = 8
TILE_GROWTH_BITS = 4

# Half of the eight directions, so that each pair of adjacent cells is found once.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

_CELL_TYPE = "struct<y: bigint, x: bigint>"


def label_regions(
    cells: DataFrame, y: str, x: str, tile_bits: int = FIRST_TILE_BITS
) -> DataFrame:
    """Add ``region``: the minimum ``(y, x)`` in each cell's 8-connected component.

    ``cells`` must be distinct and cheap to rescan.
    """
    min_y, max_y, min_x, max_x = cells.agg(
        F.min(y), F.max(y), F.min(x), F.max(x)
    ).first()
    labelled = cells.withColumn(
        "region", F.struct(F.col(y).alias("y"), F.col(x).alias("x"))
    )
    if min_y is None:
        return labelled
    grid_bits = max(max_y - min_y, max_x - min_x).bit_length()

    def get_tile(cell: str, bits: int) -> Column:
        offsets = [F.col(f"{cell}.y") - min_y, F.col(f"{cell}.x") - min_x]
        return F.array(*[F.shiftright(offset, min(bits, 63)) for offset in offsets])

    links = _find_adjacent_cells(labelled.select(F.col("region").alias("a")))
    while True:
        same_tile = get_tile("a", tile_bits) == get_tile("b", tile_bits)
        per_tile = links.filter(same_tile).groupBy(
            get_tile("a", tile_bits).alias("tile")
        )
        merges = per_tile.applyInArrow(
            _merge_components, f"piece {_CELL_TYPE}, whole {_CELL_TYPE}"
        )
        if tile_bits >= grid_bits:
            return _relabel_components(labelled, "region", merges)
        merges = materialize(merges)
        labelled = _relabel_components(labelled, "region", merges)
        cross_tile_links = _relabel_components(
            _relabel_components(links.filter(~same_tile), "piece_a", merges),
            "piece_b",
            merges,
        )
        links = materialize(cross_tile_links)
        tile_bits += TILE_GROWTH_BITS


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return pairs of adjacent cells ``a`` and ``b``, each initialized as its own component."""
    neighbours = [
        f"named_struct('y', a.y + {dy}, 'x', a.x + {dx})"
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidates = cells.selectExpr("a", f"explode(array({', '.join(neighbours)})) AS b")
    links = candidates.join(cells.selectExpr("a AS b"), "b", "left_semi")
    return links.selectExpr("a", "b", "a AS piece_a", "b AS piece_b")


def _relabel_components(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the label of each merged component in ``column`` with its root label."""
    joined = df.join(merges.withColumnRenamed("piece", column), column, "left")
    return joined.withColumn(column, F.coalesce("whole", column)).select(*df.columns)


def _merge_components(links: pa.Table) -> pa.Table:
    """Run union-find over one tile's links, using the minimum label as each component's root."""
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for link in zip(links["piece_a"].to_pylist(), links["piece_b"].to_pylist()):
        min_root, max_root = sorted(
            find((endpoint["y"], endpoint["x"])) for endpoint in link
        )
        parent[max_root] = min_root
    cell_type = pa.struct({"y": pa.int64(), "x": pa.int64()})
    roots = [find(node) for node in parent]
    return pa.table(
        {
            "piece": pa.array(list(parent), cell_type),
            "whole": pa.array(roots, cell_type),
        }
    )
