"""Many-to-many joins and pairwise comparisons, split into tiles of bounded size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from courtcast.functions.sql import exprs
from courtcast.scaling.lookup import join_lookup_on_keys
from courtcast.scaling.sizes import checkpoint_for_sizing, get_cpu_bound_partitions

_TILE_KEY = ["left_strip", "right_strip"]


class JoinSide(NamedTuple):
    """One side of a tiled join: its DataFrame, the columns that identify a row, and its target row count per tile."""

    rows: DataFrame
    row_id: str
    strip_rows: int = 1_000


def _assign_tiles(
    left: JoinSide, right: JoinSide, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the tile columns, so that a left and a right row with equal `keys` share exactly one tile.

    Each side of a group is hash-bucketed into strips by row ID. A typical group fits in one tile with no
    replication, while a hot key is spread over many tasks. Rows with no matching key on the other side are dropped.
    """
    strip_counts = checkpoint_for_sizing(
        left.rows.selectExpr(*keys, "true AS is_left")
        .unionByName(right.rows.selectExpr(*keys, "false AS is_left"))
        .groupBy(*keys)
        .agg(
            *exprs(
                f"ceil(count_if(is_left) / {left.strip_rows}) AS left_strips",
                f"ceil(count_if(NOT is_left) / {right.strip_rows}) AS right_strips",
            )
        )
        .where("left_strips > 0 AND right_strips > 0")
    )
    num_partitions = max(
        get_cpu_bound_partitions(left.rows), get_cpu_bound_partitions(right.rows)
    )

    def replicate_to_tiles(side: JoinSide, prefix: str, other_prefix: str) -> DataFrame:
        tiled = join_lookup_on_keys(side.rows, strip_counts, keys, "inner").selectExpr(
            *side.rows.columns,
            f"pmod(xxhash64({side.row_id}), {prefix}_strips) AS {prefix}_strip",
            f"explode(sequence(0, {other_prefix}_strips - 1)) AS {other_prefix}_strip",
        )
        # Re-alias the columns so both sides can share a source; Spark rejects a cogroup on identical attributes.
        return tiled.toDF(*tiled.columns).repartition(num_partitions, *keys, *_TILE_KEY)

    return replicate_to_tiles(left, "left", "right"), replicate_to_tiles(
        right, "right", "left"
    )


def tiled_join(left: JoinSide, right: JoinSide, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, adding tile columns to the join key to bound the output rows per key."""
    left_df, right_df = _assign_tiles(left, right, keys)
    return left_df.join(right_df, [*keys, *_TILE_KEY]).drop(*_TILE_KEY)


def tiled_apply(
    left: JoinSide,
    right: JoinSide,
    keys: Sequence[str],
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call `compare(left_pdf, right_pdf)` on each tile, for comparisons that keep only a few of the pairs."""
    columns = [field.split()[0] for field in schema.split(",")]

    def compare_tile(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        return (
            pd.DataFrame(columns=columns)
            if left_pdf.empty or right_pdf.empty
            else compare(left_pdf, right_pdf)
        )

    left_tiles, right_tiles = (
        df.groupBy(*keys, *_TILE_KEY) for df in _assign_tiles(left, right, keys)
    )
    return left_tiles.cogroup(right_tiles).applyInPandas(compare_tile, schema)
