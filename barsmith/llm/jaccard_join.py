"""An exact Jaccard self-join on word shingles that uses set relations to prune comparisons.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(VLDB 2017).

1. Identical sets are deduplicated, and near-duplicates are grouped into families (`shingle_sets`).
2. Index-level skipping finds candidate family pairs. Posting lists are split into blocks by set
   size and sorted by position. A block is skipped if its first entry fails the positional filter;
   otherwise only the entries before the first failure are used.
3. Answer-level skipping verifies the candidates by deriving a set's overlaps from those of a very
   similar set (`set_tiles`). Families are split into tiles of bounded size. Sets near the centre of
   a large family all match by the triangle inequality, so they are never compared with each other.
4. Tasks emit link counts and spanning edges, not all pairs. The edges give the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barsmith.llm.memory import small_batches
from barsmith.llm.set_tiles import Tile, build_tile, link_tiles
from barsmith.llm.shingle_sets import build_shingle_profiles
from barsmith.llm.text import restore_passthrough_columns, alias_passthrough_columns
from barsmith.llm.word_blocks import BLOCK_BYTES, word_blocks
from barsmith.operators.components import connected_components
from barsmith.operators.small import broadcast_if_small
from barsmith.workspace import materialize, temporary_table

SHINGLES_PER_TILE = 1 << 20

# Fixed cost per set when sizing tiles, since work is quadratic in the number of sets in a tile.
_SET_OVERHEAD = 4096
_BLOCK_ENTRIES = 128
_TILE_KEY_TYPE = pa.struct(
    {"family": pa.int64(), "core": pa.bool_(), "part": pa.int64()}
)
_TILES_SCHEMA = pa.schema(
    {"tile": _TILE_KEY_TYPE, "fingerprints": pa.list_(pa.binary())}
    | dict.fromkeys(Tile._fields, pa.list_(pa.int64()))
)


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    tile_shingles: int = SHINGLES_PER_TILE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Shingles are the distinct lowercased `width`-word n-grams of the full `text`; a shorter text is
    one shingle. Returns `doc_id`, `n_shingles`, `n_links` (the number of other matching rows) and
    `component_id` (the minimum id in the row's connected component) for each input row.

    Text that is null or has no words matches nothing. Duplicate rows match each other. Ids only
    label components, so they may be null or duplicated. Empty input gives empty output, and other
    columns are ignored. `tile_shingles` and `block_bytes` bound task memory without changing results.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    with small_batches(documents.sparkSession), ExitStack() as stack:

        def write_temp_table(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(temporary_table(df, label))

        with word_blocks(documents, lit(True), block_bytes) as blocks:
            profiles = write_temp_table(
                build_shingle_profiles(blocks, width, percent), "shingle-profiles"
            )
        sets = write_temp_table(_deduplicate_sets(profiles), "shingle-sets")
        candidates = write_temp_table(
            _find_candidate_family_pairs(sets, percent), "candidate-families"
        )
        tiles = write_temp_table(
            _build_tiles(sets, candidates, percent, tile_shingles), "set-tiles"
        )
        links = _verify_candidates(tiles, candidates, percent).unionByName(
            _build_core_links(tiles)
        )
        components = _assign_components(sets, write_temp_table(links, "set-links"))

        doc_profiles = profiles.select(
            "doc_id", col("size").alias("n_shingles"), "fingerprint"
        )
        singletons = doc_profiles.where(col("fingerprint").isNull()).withColumns(
            {"component_id": col("doc_id"), "n_links": lit(0).cast("long")}
        )
        result = singletons.unionByName(
            doc_profiles.join(components, "fingerprint")
        ).drop("fingerprint")
        return materialize(result, "jaccard-join")


def keep_one_per_group(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Remove near-duplicates, keeping the full row with the minimum id per `jaccard_join` component.

    Rows with a null id cannot be identified, so all are kept. Ties between rows with the same id
    are broken by the smallest row hash.
    """
    components = jaccard_join(documents, width, percent).where(
        col("doc_id").isNotNull()
    )
    is_representative = bool_or(col("doc_id") == col("component_id"))
    id_stats = components.groupBy("doc_id").agg(
        count("*").alias("rows"), is_representative.alias("kept")
    )
    duplicate_ids = _materialize_lookup(id_stats.where("NOT kept OR rows > 1"))
    aliased_docs = alias_passthrough_columns(documents, "doc_id")
    deduplicated = aliased_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "anti"
    )
    if not duplicate_ids.where("kept").isEmpty():
        row = struct("*")
        tied_docs = aliased_docs.join(duplicate_ids.where("kept"), "doc_id", "semi")
        min_hash_row = min_by(row, xxhash64(to_json(row))).alias("row")
        deduplicated = deduplicated.unionByName(
            tied_docs.groupBy("doc_id").agg(min_hash_row).select("row.*")
        )
    return restore_passthrough_columns(deduplicated, documents, "doc_id")


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    profile_columns = ("size", "family", "oddness", "prefix", "shared")
    return (
        profiles.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            *(first(name, ignorenulls=True).alias(name) for name in profile_columns),
        )
        .withColumn("n_shared", size("shared"))
    )


def _find_candidate_family_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs of distinct families, `a` < `b`, that may contain matching sets.

    Positions are stored as `reach`, the length of the set's suffix from that position. This is an
    upper bound on its overlap with any set whose first common shingle is at that position.
    """
    postings = sets.select("family", "size", "n_shared", posexplode("prefix"))
    postings = postings.groupBy(col("col").alias("shingle"), "family", "size").agg(
        F.max(col("n_shared") - col("pos")).alias("reach")
    )
    position_window = Window.partitionBy("shingle", "size").orderBy(
        desc("reach"), "family"
    )
    blocks = (
        postings.withColumn(
            "block", floor(row_number().over(position_window) / _BLOCK_ENTRIES)
        )
        .groupBy("shingle", "size", "block")
        .agg(
            sort_array(collect_list(struct("reach", "family")), asc=False).alias(
                "entries"
            )
        )
    )
    probes = postings.groupBy("shingle", "family").agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("reach").alias("reach"),
    )

    def can_meet_threshold(max_overlap: Column) -> Column:
        combined_size = greatest("smallest", "size") + col("size")
        return (100 + percent) * max_overlap >= percent * combined_size

    head = col("entries")[0]
    has_other_family = (size("entries") > 1) | (head["family"] != col("family"))
    candidate_blocks = probes.join(blocks, "shingle").where(
        (col("size") <= col("largest"))
        & can_meet_threshold(least("reach", head["reach"]))
        & has_other_family
    )
    candidate_entries = F.filter(
        "entries", lambda entry: can_meet_threshold(entry["reach"])
    )
    pairs = candidate_blocks.select(
        "family", explode(candidate_entries["family"]).alias("other")
    )
    ordered_pair = (least("family", "other"), greatest("family", "other"))
    return (
        pairs.where("family <> other").select(*ordered_pair).toDF("a", "b").distinct()
    )


def _build_tiles(
    sets: DataFrame, candidates: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Build tiles for each family that has multiple sets or appears in a candidate pair."""
    candidate_families = candidates.select(
        explode(array("a", "b")).alias("family")
    ).distinct()
    families = (
        sets.groupBy("family")
        .agg(
            count("*").alias("members"),
            ceil(F.sum(col("size") + _SET_OVERHEAD) / tile_shingles).alias("parts"),
            F.min(struct("oddness", "fingerprint"))["fingerprint"].alias("fingerprint"),
        )
        .join(candidate_families.withColumn("paired", lit(True)), "family", "left")
        .where("members > 1 OR paired")
    )
    centres = sets.join(families.where("parts > 1"), "fingerprint", "semi").select(
        "family", struct("size", "shared").alias("centre")
    )
    tiling_plans = _materialize_lookup(
        families.select("family", "parts").join(centres, "family", "left")
    )

    # Jaccard distance is a metric, so two sets within half the distance threshold of the centre match.
    intersection_size = size(array_intersect("shared", "centre.shared")).cast("long")
    union_size = col("size") + col("centre.size") - intersection_size
    is_core = col("centre").isNotNull() & (
        200 * intersection_size >= (100 + percent) * union_size
    )
    bucket = pmod(xxhash64("fingerprint"), "parts")
    tile_key = struct("family", is_core.alias("core"), bucket.alias("part")).alias(
        "tile"
    )
    keyed_sets = sets.join(tiling_plans, "family").select(
        tile_key, "fingerprint", "size", "copies", "shared"
    )
    return keyed_sets.groupBy("tile").applyInArrow(
        _serialize_tile, from_arrow_schema(_TILES_SCHEMA)
    )


def _serialize_tile(members: pa.Table) -> pa.Table:
    shared_shingles = members["shared"].combine_chunks()
    tile = build_tile(
        members["size"].to_numpy(),
        members["copies"].to_numpy(),
        shared_shingles.flatten().to_numpy(),
        shared_shingles.value_lengths().to_numpy(),
    )
    arrays = {"fingerprints": members["fingerprint"].combine_chunks(), **tile._asdict()}
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"tile": members["tile"][:1].cast(_TILE_KEY_TYPE), **row})


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Compare tiles, returning edges from set `a` to set `b` and partial `links` counts for `a`."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield _compare_tiles(left, right, percent)

    tile_keys = tiles.select("tile.family", "tile")
    left_keys = tile_keys.toDF("a", "left_tile")
    right_keys = tile_keys.toDF("b", "right_tile")
    family_pairs = candidates.union(
        tile_keys.select("family", "family").toDF("a", "b").distinct()
    )
    tile_pairs = (
        family_pairs.join(left_keys, "a")
        .join(right_keys, "b")
        .where("left_tile < right_tile")
    )
    tile_pairs = tile_pairs.where("NOT (a = b AND left_tile.core AND right_tile.core)")

    tile_data = tiles.select(
        "tile", struct("fingerprints", *Tile._fields).alias("left")
    )
    cross_pairs = tile_pairs.join(tile_data.toDF("left_tile", "left"), "left_tile")
    cross_pairs = cross_pairs.join(tile_data.toDF("right_tile", "right"), "right_tile")
    self_pairs = tile_data.where("NOT tile.core").select("left")
    comparisons = cross_pairs.select("left", "right").unionByName(
        self_pairs, allowMissingColumns=True
    )
    return comparisons.mapInArrow(verify_batches, "a binary, b binary, links long")


def _compare_tiles(
    left: pa.StructScalar, right: pa.StructScalar, percent: int
) -> pa.RecordBatch:
    """Compare two serialized tiles, or `left` with itself if `right` is null."""
    sides = [left, right] if right.is_valid else [left]
    tiles = [
        Tile(*(side[name].values.to_numpy() for name in Tile._fields)) for side in sides
    ]
    fingerprints = [side["fingerprints"].values for side in sides]
    *counts, edges = link_tiles(tiles[0], tiles[-1], percent)
    counts = np.concatenate(counts[: len(sides)])
    matched_fingerprints = pa.concat_arrays(fingerprints).filter(counts > 0)
    null_targets = pa.nulls(len(matched_fingerprints), matched_fingerprints.type)
    return pa.record_batch(
        {
            "a": pa.concat_arrays(
                [fingerprints[0].take(edges[:, 0]), matched_fingerprints]
            ),
            "b": pa.concat_arrays([fingerprints[-1].take(edges[:, 1]), null_targets]),
            "links": np.append(np.zeros(len(edges), np.int64), counts[counts > 0]),
        }
    )


def _build_core_links(tiles: DataFrame) -> DataFrame:
    """Return link counts and spanning edges for each family's core without pairwise comparison."""
    members = tiles.where("tile.core").select(
        "tile.family", inline(arrays_zip("fingerprints", "copies"))
    )
    cores = members.groupBy("family").agg(
        F.min("fingerprints").alias("b"), F.sum("copies").alias("total")
    )
    link_count = (col("total") - col("copies")).alias("links")
    joined = members.join(_materialize_lookup(cores), "family")
    return joined.select(col("fingerprints").alias("a"), "b", link_count)


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `component_id` and `n_links` for the documents with each `fingerprint`."""
    components = connected_components(links).toDF("fingerprint", "component")
    link_counts = links.groupBy(col("a").alias("fingerprint")).agg(
        F.sum("links").alias("links")
    )
    members = (
        sets.select("fingerprint", "copies", "first_id")
        .join(components, "fingerprint", "left")
        .join(link_counts, "fingerprint", "left")
        .select(
            "fingerprint",
            "first_id",
            coalesce("component", "fingerprint").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    members = materialize(members, "set-classes")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    joined = members.join(_materialize_lookup(component_ids), "component")
    return joined.select("fingerprint", "component_id", "n_links")


def _materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize an aggregated lookup, since Spark cannot optimize a skew join with an aggregation."""
    return materialize(lookup, "totals")
