"""An exact Jaccard self-join on word shingles, with count-vector R-trees.

1. Identical sets are deduplicated to one representative.
2. Sets that share a cell (see ``build_shingle_profiles``) are assigned to the candidate *group* of that cell's
   first set. Every matching pair has at least one group in common.
3. Each group is partitioned into *tiles* of bounded size. A task indexes a tile's count vectors in an R-tree,
   probes it with each set and verifies the pairs that the similarity bound doesn't prune.
4. In a group of several tiles, only sets that are still in different components are compared across tiles.
   The cost of a large near-duplicate cluster is therefore linear in its size rather than quadratic.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.components import connected_components
from eventlake.llm.frames import (
    broadcast_if_small,
    checkpoint_and_cleanup,
    with_group_totals,
)
from eventlake.llm.parcels import DEFAULT_BLOCK_BYTES
from eventlake.llm.shingles import build_shingle_profiles
from eventlake.llm.structures.count_tree import CountTree, meets_jaccard_threshold
from eventlake.llm.text import null_to_empty

_EDGE_SCHEMA = "left bigint, right bigint, overlap bigint, union bigint"
# Fixed cost added to each set's shingle count, which bounds the number of small sets in a tile.
_SET_OVERHEAD = 256
# About this many sets per tile are replicated to its parent, so a near-duplicate cluster connects in the first pass.
_PARENT_TILE_SAMPLES = 8


@dataclass(frozen=True)
class JoinSettings:
    """Only ``shingle_words`` and ``threshold`` affect which documents match; the other settings tune performance."""

    shingle_words: int = 5
    threshold: float = 0.8
    token_groups: int = 64
    tile_shingles: int = 1 << 19
    block_bytes: int = DEFAULT_BLOCK_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold lies above 0 and at most at 1."
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


@dataclass(frozen=True)
class JaccardJoinResult:
    """``sizes`` (id, size) has one row per input row. ``copies`` (id, representative) maps documents with duplicate
    sets to their representatives. ``links`` (left, right, overlap, union) holds verified pairs of representatives.
    """

    sizes: DataFrame
    copies: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set is its distinct word shingles, with A-Z lowercased, compared by 64-bit hashes. A document
    with too few words has a single shingle of all its words. A null or blank text has an empty set and no edges.
    A row with a null id has no edges and a null component. Rows with the same id form one node, with the edges
    of all their texts. Texts are read in full, other columns are ignored, and empty input gives empty output.
    """
    join_result = jaccard_join(
        docs, settings, every_pair=False, id_col=id_col, text_col=text_col
    )
    roots = connected_components(
        join_result.links.select("left", "right").union(join_result.copies)
    )
    return join_result.sizes.join(
        broadcast_if_small(roots), F.col("id") == F.col("node"), "left"
    ).select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "id").alias("component_id"),
    )


def jaccard_join(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    every_pair: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardJoinResult:
    """Find document pairs that meet the Jaccard threshold. See ``find_near_duplicate_groups`` for edge cases.

    Pairs that are already known to be connected aren't verified or returned unless ``every_pair`` is set.
    The connected components are the same either way.
    """
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), null_to_empty(text_col).alias("text")
    )
    profiles = checkpoint_and_cleanup(
        build_shingle_profiles(
            texts,
            settings.shingle_words,
            settings.exact_threshold,
            settings.block_bytes,
        )
    )

    # A set with shingles found nowhere else can't equal another set, even if their shared shingles are identical.
    unique_suffix = F.when(
        F.length("shared") < 8 * F.col("size"), F.concat_ws(" ", "id", "size")
    )
    candidates = profiles.where(
        (F.size("cells") > 0) & F.col("id").isNotNull()
    ).withColumn(
        "set", F.unhex(F.md5(F.concat_ws(" ", F.sha2("shared", 256), unique_suffix)))
    )
    with_representatives = with_group_totals(
        candidates.select("set", "id").distinct(),
        ["set"],
        [F.min("id").alias("representative")],
        F.col("id"),
    )
    duplicates = checkpoint_and_cleanup(
        with_representatives.where(F.col("id") != F.col("representative")).select(
            "set", "id", "representative"
        )
    )
    sets = checkpoint_and_cleanup(
        candidates.join(
            broadcast_if_small(duplicates), ["set", "id"], "left_anti"
        ).dropDuplicates(["set"])
    )

    members = checkpoint_and_cleanup(
        _assign_candidate_groups(sets, settings.tile_shingles)
    )
    edges = checkpoint_and_cleanup(
        _find_edges_in_tiles(_assign_initial_tiles(members), sets, settings, every_pair)
    )
    multi_tile_members = members.where(F.col("tiles") > 1)
    if not multi_tile_members.isEmpty():
        roots = connected_components(
            edges.select("left", "right").where(F.lit(not every_pair))
        )
        tile_pairs = _plan_tile_pairs(multi_tile_members, roots, settings.tile_shingles)
        edges = edges.union(
            _find_edges_in_tiles(tile_pairs, sets, settings, every_pair)
        )
    return JaccardJoinResult(
        profiles.select("id", "size"), duplicates.drop("set"), edges.distinct()
    )


def _tile_count(tile_shingles: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / tile_shingles), F.count("*"))


def _assign_candidate_groups(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per group and set. Only a ``stored`` set can be the smaller side of a pair in that group."""
    weight = (F.col("size") + _SET_OVERHEAD).alias("weight")
    cells = sets.select(
        "set", "id", weight, "n_stored", F.posexplode("cells").alias("place", "cell")
    )
    cells = cells.withColumn("stored", F.col("place") < F.col("n_stored")).drop(
        "place", "n_stored"
    )
    aggregates = [
        F.min(F.when(F.col("stored"), F.col("id"))).alias("group"),
        F.count("*").alias("sharers"),
    ]
    has_pair = F.col("group").isNotNull() & (F.col("sharers") > 1)
    members = checkpoint_and_cleanup(
        with_group_totals(cells, ["cell"], aggregates, F.col("set"), has_pair)
        .groupBy("group", "set", "id", "weight")
        .agg(F.max("stored").alias("stored"))
    )
    aggregates = [
        _tile_count(tile_shingles).alias("tiles"),
        F.count("*").alias("members"),
    ]
    return with_group_totals(members, ["group"], aggregates, F.col("set")).drop("salt")


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each set to a tile of its group. Tiles form a binary tree, and a sample is replicated to the parent."""
    tile = F.pmod(F.xxhash64("set"), F.col("tiles"))
    replicate_to_parent = (tile > 0) & (
        F.pmod(F.xxhash64("id", "set"), F.col("members"))
        < _PARENT_TILE_SAMPLES * F.col("tiles")
    )
    tiles = F.when(
        replicate_to_parent, F.array(tile, F.shiftright(tile - 1, 1))
    ).otherwise(F.array(tile))
    return members.withColumn("tile", F.explode(tiles)).select(
        F.struct("group", "tile").alias("meeting"),
        "set",
        F.col("id").alias("root"),
        "stored",
        F.lit(True).alias("probes"),
    )


def _plan_tile_pairs(
    members: DataFrame, roots: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign sets to tile pairs that cover every edge that a multi-tile group may still be missing.

    A group's sets are partitioned into *bands* by their ``stored`` flag and by component, with small components
    sharing a band. A pair of bands is skipped if neither is stored or both belong to the same component.
    Otherwise the smaller band is the probe side.
    """
    labelled = members.join(
        broadcast_if_small(roots), F.col("id") == F.col("node"), "left"
    ).select("group", "set", "stored", "weight", F.coalesce("root", "id").alias("root"))
    is_large_component = (F.sum("weight") * 4 > tile_shingles).alias("heavy")
    band = F.struct(
        "stored",
        "heavy",
        F.when(F.col("heavy"), F.col("root")).otherwise(0).alias("component"),
    )
    banded = with_group_totals(
        labelled, ["group", "root"], [is_large_component], F.col("set")
    )
    banded = checkpoint_and_cleanup(
        banded.select("group", band.alias("band"), "set", "root", "weight")
    )

    bands = banded.groupBy("group", "band").agg(
        F.sum("weight").alias("load"), _tile_count(tile_shingles).alias("tiles")
    )
    probe_side, build_side = (
        bands.select("group", F.struct("load", "band", "tiles").alias(name))
        for name in "ab"
    )
    probe_band = F.col("a.band")
    build_band = F.col("b.band")
    is_same_component = (
        probe_band["heavy"]
        & build_band["heavy"]
        & (probe_band["component"] == build_band["component"])
    )
    needs_comparison = (
        (F.col("a") <= F.col("b"))
        & (probe_band["stored"] | build_band["stored"])
        & ~is_same_component
    )
    band_pairs = (
        probe_side.join(build_side, "group")
        .where(needs_comparison)
        .withColumn("probes", F.explode(F.lit([True, False])))
    )
    band_pairs = band_pairs.withColumn(
        "band", F.when(F.col("probes"), probe_band).otherwise(build_band)
    )

    def explode_tiles(side: str, is_own_side: Column) -> Column:
        num_tiles = F.col(side)["tiles"]
        return F.explode(
            F.when(
                is_own_side, F.array(F.pmod(F.xxhash64("set"), num_tiles))
            ).otherwise(F.sequence(F.lit(0), num_tiles - 1))
        )

    return (
        banded.join(broadcast_if_small(band_pairs), ["group", "band"])
        .withColumn("a_tile", explode_tiles("a", F.col("probes")))
        .withColumn("b_tile", explode_tiles("b", ~F.col("probes")))
        .where((probe_band != build_band) | (F.col("a_tile") <= F.col("b_tile")))
        .select(
            F.struct("group", "a", "a_tile", "b", "b_tile").alias("meeting"),
            "set",
            "root",
            (~F.col("probes")).alias("stored"),
            "probes",
        )
    )


def _find_edges_in_tiles(
    assignments: DataFrame, sets: DataFrame, settings: JoinSettings, every_pair: bool
) -> DataFrame:
    """Join sets to their tile assignments and find edges per tile. Tile key hash collisions only add comparisons."""
    tile_rows = assignments.withColumn("meeting", F.xxhash64("meeting"))
    tile_rows = tile_rows.join(
        sets.select("set", "id", "size", "shared").hint("merge"), "set"
    ).drop("set")
    return tile_rows.groupBy("meeting").applyInArrow(
        lambda tile: _find_tile_edges(tile, settings, every_pair), _EDGE_SCHEMA
    )


def _find_tile_edges(
    tile: pa.Table, settings: JoinSettings, every_pair: bool
) -> pa.Table:
    """Query an R-tree of the stored sets with each probe set, and verify the candidates."""
    tile = tile.sort_by(
        [("id", "ascending"), ("shared", "ascending"), ("probes", "ascending")]
    )
    ids, sizes, roots = (
        tile[name].to_numpy().copy() for name in ("id", "size", "root")
    )
    stored, probes = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("stored", "probes")
    )
    data, offsets = arrays.string_bytes(tile["shared"])
    hashes, tokens, frequencies = np.unique(
        data.view("<u8"), return_inverse=True, return_counts=True
    )
    # A shingle found in only one set of the tile can't contribute to an overlap, and would only loosen the bounds.
    is_shared = frequencies[tokens] > 1
    tokens = tokens[is_shared]
    offsets = arrays.lengths_to_offsets(is_shared)[offsets // 8]
    lengths = np.diff(offsets)
    num_groups = settings.token_groups
    threshold = settings.exact_threshold

    coordinates = (
        np.repeat(np.arange(len(ids)) * num_groups, lengths)
        + (hashes % num_groups).view(np.int64)[tokens]
    )
    vectors = (
        np.bincount(coordinates, minlength=len(ids) * num_groups)
        .reshape(-1, num_groups)
        .astype(np.int32)
    )
    tree = CountTree(vectors[stored], sizes[stored])
    in_probe = np.zeros(len(hashes), bool)
    edges = []
    for probe in probes:
        candidates = stored[tree.search(vectors[probe], sizes[probe], threshold)]
        candidates = candidates[roots[candidates] != roots[probe]]
        if not len(candidates):
            continue
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_tokens] = True
        hits = in_probe[
            tokens[arrays.concat_ranges(offsets[candidates], lengths[candidates])]
        ]
        in_probe[probe_tokens] = False
        overlaps = np.add.reduceat(
            hits, arrays.lengths_to_offsets(lengths[candidates])[:-1], dtype=np.int64
        )
        matches = np.flatnonzero(
            meets_jaccard_threshold(
                threshold, overlaps, sizes[probe] + sizes[candidates]
            )
        )
        if not every_pair:
            matched_roots, first_indices = np.unique(
                roots[candidates[matches]], return_index=True
            )
            roots[np.isin(roots, matched_roots)], matches = (
                roots[probe],
                matches[first_indices],
            )
        edges.append(
            np.stack(
                [np.full(len(matches), probe), candidates[matches], overlaps[matches]]
            )
        )

    probe_rows, match_rows, overlaps = np.concatenate(
        [np.empty((3, 0), np.int64), *edges], axis=1
    )
    endpoints = {
        "left": np.minimum(ids[probe_rows], ids[match_rows]),
        "right": np.maximum(ids[probe_rows], ids[match_rows]),
    }
    return pa.table(
        endpoints
        | {
            "overlap": overlaps,
            "union": sizes[probe_rows] + sizes[match_rows] - overlaps,
        }
    )
