"""Self-join items that share a key in tiles of bounded size, returning connected components instead of pairs.

Items are sorted so that similar ones are adjacent, then partitioned into blocks of equal weight. An item is compared
within its own block, and probes each earlier block that contains one of its keys. Every candidate pair is therefore
compared exactly once, however many keys it shares. A block with many probes is replicated across several tiles to
handle skew, so even a hot key shared by a third of all items never overloads one task. A tile emits a spanning star
for each local component rather than every link.

Unless link counts are needed, a first pass probes only nearby blocks. That is enough to connect a large group of
near-duplicates at a cost linear in its size. A second pass then probes only across group boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.frames import Workspace
from parcelscope.operators.components import connected_components
from parcelscope.operators.joins import lookup
from parcelscope.operators.ordering import running_totals

BLOCK_WEIGHT = 1 << 19
ITEM_WEIGHT = 128
NEARBY_BLOCKS = 3


class Tile:
    """The rows of one tile: the block's own ``n_residents`` items (the build side), followed by the probe items.

    ``labels`` holds each item's component given the links found so far. Build-side items are compared with each
    other only in their block's first tile (``is_first``).
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("resident", "descending"), ("item", "ascending")])
        self.n_residents = int(self.rows["resident"].to_numpy().sum())
        self.is_first = self.rows["tile"][0].as_py() == 0
        self.labels = np.arange(rows.num_rows)
        self._copies = self.rows["copies"].to_numpy()
        self._n_links = np.zeros(rows.num_rows, np.int64)

    def meets_here(self, build_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that this tile must compare with the given build-side item."""
        return (candidates >= self.n_residents) | (
            self.is_first & (candidates < build_index)
        )

    def link(self, build_index: int, matches: np.ndarray) -> None:
        self._n_links[build_index] += self._copies[matches].sum()
        self._n_links[matches] += self._copies[build_index]
        if (self.labels[matches] != self.labels[build_index]).any():
            merge_mask = np.zeros(len(self.labels), bool)
            merge_mask[self.labels[matches]] = True
            self.labels[merge_mask[self.labels]] = self.labels[build_index]

    def stars(self) -> pa.Table:
        linked = np.flatnonzero(self._n_links)
        items, hubs = (
            self.rows["item"].take(rows) for rows in (linked, self.labels[linked])
        )
        return pa.table({"item": items, "hub": hubs, "n_links": self._n_links[linked]})


LinkFinder = Callable[[Tile], Iterator[tuple[int, np.ndarray]]]


@dataclass(frozen=True)
class TiledJoin:
    """A self-join of the materialized table ``items``, where ``find_links`` yields build-side rows and their matches.

    Each row has a unique ``item``, its join ``keys``, the number of ``copies`` it represents, a sort key ``place``,
    the ``weight`` of its arrays, and any columns that ``find_links`` reads.
    """

    items: DataFrame
    find_links: LinkFinder
    work: Workspace
    block_weight: int = BLOCK_WEIGHT

    def counted_links(self) -> DataFrame:
        """Return ``item``, ``component`` and ``n_links`` (the total copies of its matches) for every linked item."""
        block_assignments = self._homes(self._entries())
        return self._connect(
            self._stars(block_assignments, _route_to_other_groups(block_assignments))
        )

    def components(self) -> DataFrame:
        """Return ``item`` and ``component`` for every linked item."""
        block_assignments = self._homes(self._entries())
        components = self._connect(
            self._stars(block_assignments, _route_to_nearby_blocks(block_assignments))
        )
        hot_keys = (
            _build_key_block_index(block_assignments)
            .groupBy("key")
            .count()
            .where(F.col("count") > NEARBY_BLOCKS + 1)
            .select("key")
        )
        if not hot_keys.isEmpty():
            block_assignments = self._homes(self._grouped_entries(hot_keys, components))
            components = self._connect(
                self._stars(
                    block_assignments, _route_to_other_groups(block_assignments)
                ).union(components)
            )
        return components.drop("n_links")

    def _entries(self) -> DataFrame:
        null_group = F.lit(None).cast(self.items.schema["item"].dataType).alias("group")
        return self.items.select(
            "item",
            "place",
            "keys",
            (F.col("weight") + ITEM_WEIGHT).alias("weight"),
            null_group,
        )

    def _grouped_entries(self, keys: DataFrame, components: DataFrame) -> DataFrame:
        """Return the items with any of ``keys``, setting ``group`` to their component if it fills a block."""
        postings = lookup(
            self._entries().withColumn("key", F.explode("keys")), keys, ["key"], "inner"
        )
        entries = postings.groupBy("item", "place", "weight").agg(
            F.collect_list("key").alias("keys")
        )
        entries = self.work.table(entries.join(components, "item", "left"))
        group = F.when(F.sum("weight") >= self.block_weight, F.col("component")).alias(
            "group"
        )
        return lookup(
            entries, entries.groupBy("component").agg(group).dropna(), ["component"]
        )

    def _homes(self, entries: DataFrame) -> DataFrame:
        cumulative_weights = running_totals(
            entries, [], ["group", "place", "item"], ["weight"]
        )
        block = F.floor(F.col("weight_before") / self.block_weight).alias("block")
        return self.work.table(
            cumulative_weights.select("item", "weight", "keys", "group", block)
        )

    def _stars(self, block_assignments: DataFrame, routes: DataFrame) -> DataFrame:
        """Compare each item with its own block and with the earlier ``blocks`` that its keys route to."""
        postings = block_assignments.withColumn("key", F.explode("keys")).drop("keys")
        earlier_blocks = F.filter(
            "blocks", lambda other_block: other_block < F.col("block")
        )
        probes = self.work.table(
            lookup(
                postings,
                routes,
                routes.drop("blocks").columns,
                "inner",
                match_nulls=True,
            )
            .groupBy("item", "weight")
            .agg(
                F.array_distinct(F.flatten(F.collect_set(earlier_blocks))).alias(
                    "blocks"
                )
            )
            .select("item", "weight", F.explode("blocks").alias("block"))
        )
        tile_assignments = _assign_tiles(block_assignments, probes, self.block_weight)
        return _compare_tiles(
            self.items.join(tile_assignments, "item").select(
                *self.items.columns, F.inline("seats")
            ),
            self.find_links,
        )

    def _connect(self, stars: DataFrame) -> DataFrame:
        """Merge stars that share an item. Most components are a single star, so the hub graph is much smaller."""
        item_hubs = stars.groupBy("item").agg(
            F.collect_set("hub").alias("hubs"), F.sum("n_links").alias("n_links")
        )
        linked = self.work.table(item_hubs).withColumn("node", F.array_min("hubs"))
        merged = lookup(
            linked,
            connected_components(linked.select("node", F.explode("hubs"))),
            ["node"],
        )
        return self.work.table(
            merged.select(
                "item", F.coalesce("component", "node").alias("component"), "n_links"
            )
        )


def _compare_tiles(tiled_items: DataFrame, find_links: LinkFinder) -> DataFrame:
    def compare_tile(rows: pa.Table) -> pa.Table:
        tile = Tile(rows)
        for build_index, matches in find_links(tile):
            tile.link(build_index, matches)
        return tile.stars()

    item_type = tiled_items.schema["item"].dataType.simpleString()
    return tiled_items.groupBy("block", "tile").applyInArrow(
        compare_tile, f"item {item_type}, hub {item_type}, n_links long"
    )


def _build_key_block_index(block_assignments: DataFrame) -> DataFrame:
    return block_assignments.select(
        F.explode("keys").alias("key"), "block", "group"
    ).distinct()


def _route_to_nearby_blocks(block_assignments: DataFrame) -> DataFrame:
    """Map each (key, block) to the nearest preceding blocks that contain the key."""
    preceding = (
        Window.partitionBy("key").orderBy("block").rowsBetween(-NEARBY_BLOCKS, -1)
    )
    routes = _build_key_block_index(block_assignments).select(
        "key", "block", F.collect_list("block").over(preceding).alias("blocks")
    )
    return routes.where(F.size("blocks") > 0)


def _route_to_other_groups(block_assignments: DataFrame) -> DataFrame:
    """Map each (key, group) to all blocks where an item outside the group has the key. Null means ungrouped."""
    key_locations = (
        _build_key_block_index(block_assignments)
        .groupBy("key")
        .agg(F.collect_list(F.struct("block", "group")).alias("held"))
    )
    by_group = key_locations.where(F.size("held") > 1).withColumn(
        "group", F.explode(F.array_distinct("held.group"))
    )
    outside_group = F.filter(
        "held",
        lambda location: F.coalesce(location["group"] != F.col("group"), F.lit(True)),
    )
    return by_group.select("key", "group", outside_group["block"].alias("blocks"))


def _assign_tiles(
    block_assignments: DataFrame, probes: DataFrame, block_weight: int
) -> DataFrame:
    """Return each item's tile assignments in ``seats``: ``block``, ``tile`` and the build-side flag ``resident``."""
    tile_counts = probes.groupBy("block").agg(
        F.ceil(F.sum("weight") / block_weight).alias("n_tiles")
    )
    block_items = block_assignments.selectExpr(
        "item", "block", "true AS resident"
    ).union(probes.selectExpr("item", "block", "false"))
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    all_tiles = F.sequence(F.lit(0), n_tiles - 1)
    hashed_tile = F.array(F.pmod(F.xxhash64("item"), n_tiles))
    tiles = F.when(F.col("resident"), all_tiles).otherwise(hashed_tile)
    tile_assignments = lookup(block_items, tile_counts, ["block"]).withColumn(
        "tile", F.explode(tiles)
    )
    return tile_assignments.groupBy("item").agg(
        F.collect_list(F.struct("block", "tile", "resident")).alias("seats")
    )
