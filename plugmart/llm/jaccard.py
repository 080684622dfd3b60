"""Group near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

Candidate documents share a block (``blocking``). Blocks are split into size bands, and bands into tiles of bounded
size. Within a tile, bitmap signatures bound each pair's overlap before the sets are intersected (``shingles``).

Only connected components are needed, so documents that are already connected are not compared again. The first pass
compares documents within each slice of a block and against the block's pivot (its most typical document), which
connects even a huge group of duplicates in linear time. The second pass compares the documents that are still in
different groups, so no connection is missed.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.llm.blocking import (
    POSTINGS_PER_RANGE,
    assign_blocks,
    compute_shingle_stats,
)
from plugmart.llm.columns import sanitize_text
from plugmart.llm.shingles import merge_similar_groups, shingle_sets
from plugmart.llm.steps import BROADCAST_BYTES, stored
from plugmart.operators.components import connected_components
from plugmart.operators.joins import lookup_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target text size per slice; a tile holds two slices. Each document counts as at least _MIN_BYTES.
SLICE_BYTES = 4 << 20
_MIN_BYTES = 2 << 10

# Target document count for small slices, which are cheap when only a few documents are replicated to each.
_SMALL_SLICE_DOCUMENTS = 64


def _num_slices(total: Column, per_slice: Column | int) -> Column:
    return F.ceil(total / per_slice).cast("int")


def _assign_slice(num_slices: Column) -> Column:
    return F.pmod(F.hash("doc_id"), num_slices)


def _with_block_stats(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each block's ``pivot`` and home document stats, keeping members that could match its smallest document."""
    is_home = F.col("is_home")
    members = members.withColumn("weight", F.greatest("n_bytes", F.lit(_MIN_BYTES)))
    block_stats = members.groupBy("anchor").agg(
        F.count("*").alias("members"),
        F.min("n_shingles").alias("least_shingles"),
        F.count_if(is_home).alias("at_home"),
        F.sum(F.when(is_home, F.col("weight"))).alias("home_weight"),
        F.max(F.when(is_home, F.struct("typicality", "n_shingles", "doc_id")))[
            "doc_id"
        ].alias("pivot"),
    )
    block_stats = stored(block_stats.where(F.col("members") > 1), "blocks")
    ratio = threshold / (1 + threshold)
    can_match = (
        F.col("reach") * ratio.denominator
        >= (F.col("n_shingles") + F.col("least_shingles")) * ratio.numerator
    )
    return lookup_join(
        members, block_stats, ["anchor"], "inner", BROADCAST_BYTES
    ).where(can_match)


def _home_tiles(members: DataFrame, slice_bytes: int) -> DataFrame:
    """Assign each document to one slice of its home block, replicating the block's pivot to every slice."""
    slices_by_size = _num_slices(F.col("home_weight"), slice_bytes)
    num_slices = F.greatest(
        slices_by_size, _num_slices(F.col("at_home"), _SMALL_SLICE_DOCUMENTS)
    )
    is_pivot = F.col("doc_id") == F.col("pivot")
    slice_ids = F.when(is_pivot, F.sequence(F.lit(0), num_slices - 1)).otherwise(
        F.array(_assign_slice(num_slices))
    )
    return (
        members.where(F.col("is_home") & (F.col("at_home") > 1))
        .withColumn("slice", F.explode(slice_ids))
        .select("doc_id", F.xxhash64("anchor", "slice"), F.col("doc_id"), is_pivot)
        .toDF("doc_id", "tile", "group", "leads")
    )


def _remaining_tiles(
    members: DataFrame, links: DataFrame, threshold: Fraction, slice_bytes: int
) -> DataFrame:
    """Build tiles that cover every pair of block members with compatible sizes and different groups.

    A document is assigned to its own size band and any higher band that could contain a match. The largest group in
    a band is marked ``settled``: its slices are paired with those of the other (open) documents, but not each other.
    """
    groups = links.groupBy(F.col("group").alias("doc_id")).agg(
        F.min("leader").alias("group")
    )
    size = F.col("n_shingles")
    max_match_size = F.floor(size * threshold.denominator / threshold.numerator)
    banded = stored(
        members.join(groups, "doc_id", "left").select(
            "doc_id",
            "anchor",
            "weight",
            F.coalesce("group", "doc_id").alias("group"),
            F.explode(
                F.sequence(F.floor(F.log2(size)), F.floor(F.log2(max_match_size)))
            ).alias("band"),
        ),
        "banded",
    )
    open_weight = F.col("weight") - F.col("largest.weight")
    # Open documents are replicated to every settled slice, so make those slices four times their size where possible.
    target_bytes = F.greatest(
        4 * open_weight, F.lit(_SMALL_SLICE_DOCUMENTS * _MIN_BYTES)
    )
    band_stats = stored(
        banded.groupBy("anchor", "band", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("anchor", "band")
        .agg(
            F.max(F.struct("weight", "group")).alias("largest"),
            F.sum("weight").alias("weight"),
        )
        .where(open_weight > 0)
        .select(
            "anchor",
            "band",
            F.col("largest.group").alias("settled"),
            _num_slices(
                F.col("largest.weight"), F.least(target_bytes, F.lit(slice_bytes))
            ).alias("settled_slices"),
            _num_slices(open_weight, slice_bytes).alias("open_slices"),
        ),
        "bands",
    )
    is_settled = F.col("group") == F.col("settled")
    open_slices = F.col("open_slices")
    slice_id = F.when(
        is_settled, open_slices + _assign_slice(F.col("settled_slices"))
    ).otherwise(_assign_slice(open_slices))
    num_paired_slices = F.when(is_settled, open_slices).otherwise(
        open_slices + F.col("settled_slices")
    )
    tile_id = F.xxhash64(
        "anchor", "band", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    return (
        lookup_join(banded, band_stats, ["anchor", "band"], "inner", BROADCAST_BYTES)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_slices - 1)))
        .where(F.col("other") != slice_id)
        .select("doc_id", tile_id.alias("tile"), "group", is_settled.alias("leads"))
    )


def _links_within(
    tiles: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Merge similar groups within each tile and return each merged ``group`` with its ``leader``.

    Groups flagged with ``leads`` are preferred as leaders.
    """

    def merge_tile_groups(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("group", "ascending")])
        codes, group_ids = pd.factorize(tile["group"].to_numpy())
        sets = shingle_sets(tile["text"].combine_chunks().cast(pa.string()), width)
        non_empty = np.flatnonzero([len(shingles) for shingles in sets])
        leaders = np.arange(len(group_ids))
        leaders[codes[non_empty]] = merge_similar_groups(
            [sets[row] for row in non_empty], codes[non_empty], threshold
        )
        is_merged = group_ids[leaders] != group_ids
        return pa.table(
            {"group": group_ids[is_merged], "leader": group_ids[leaders[is_merged]]}
        )

    return (
        tiles.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(merge_tile_groups, "group long, leader long")
    )


def _find_components(
    docs: DataFrame, width: int, threshold: float, slice_bytes: int, range_postings: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle stats of all rows and the ``component_id`` of each linked ``doc_id``."""
    if width < 1 or not 0.001 <= threshold <= 1:
        raise ValueError(
            "Shingles need a word at least, and the threshold must be from 0.001 to 1."
        )
    threshold = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shingle_stats = stored(compute_shingle_stats(docs, width), "shingle-counts")
    members = stored(
        assign_blocks(docs, shingle_stats, width, threshold, range_postings),
        "block-members",
    )
    members = stored(_with_block_stats(members, threshold), "candidates")
    candidate_ids = stored(members.select("doc_id").distinct(), "candidate-ids")
    texts = lookup_join(
        docs, candidate_ids, ["doc_id"], "inner", BROADCAST_BYTES
    ).withColumn("text", sanitize_text())
    texts = stored(texts.distinct(), "candidate-texts")

    links = stored(
        _links_within(_home_tiles(members, slice_bytes), texts, width, threshold),
        "links",
    )
    remaining_tiles = _remaining_tiles(members, links, threshold, slice_bytes)
    links = links.union(
        stored(_links_within(remaining_tiles, texts, width, threshold), "links")
    )

    edges = links.select(
        F.col("leader").cast("string").alias("a"),
        F.col("group").cast("string").alias("b"),
    )
    nodes = connected_components(edges).select(
        F.col("node").cast("long").alias("doc_id"), "component"
    )
    component_ids = stored(
        nodes.groupBy("component").agg(F.min("doc_id").alias("component_id")),
        "components",
    )
    return shingle_stats, lookup_join(
        nodes, component_ids, ["component"], "inner", BROADCAST_BYTES
    ).drop("component")


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    slice_bytes: int = SLICE_BYTES,
    range_postings: int = POSTINGS_PER_RANGE,
) -> DataFrame:
    """Return each row's integer ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    The full ``text`` is split into words on ASCII whitespace, with A to Z lowercased. Its shingle set holds the
    distinct sequences of ``width`` words, or a single shingle of all its words if there are fewer. Two documents are
    linked if their Jaccard similarity is at least ``threshold``, and links are followed transitively.

    A text that is null or has no words has an empty set and matches nothing. Rows with the same ``doc_id`` count as
    one document with the links of all their texts, and every row is returned. A row with a null ``doc_id`` matches
    nothing and has no component. Other columns are ignored. ``slice_bytes`` and ``range_postings`` only affect task
    size.
    """
    shingle_stats, components = _find_components(
        docs, width, threshold, slice_bytes, range_postings
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return shingle_stats.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each group (see ``find_near_duplicate_groups``).

    Rows are returned unchanged, deduplicated on ``doc_id`` and ``text``.
    """
    _, components = _find_components(
        docs, width, threshold, SLICE_BYTES, POSTINGS_PER_RANGE
    )
    duplicate_ids = stored(
        components.where(F.col("doc_id") != F.col("component_id")).select("doc_id"),
        "copies",
    )
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .to(docs.schema)
    )
