"""Grouping near-duplicate documents by banded HyperMinHash sketches.

Two documents are candidates if they agree on every register of a band, and so share a *bucket*. A candidate
becomes a link if the collision-corrected estimate allows it and the full shingle sets confirm it. The groups
are those that checking every pair in every bucket would give, but the pairs are never listed:

1. Documents with equal sets become one node, so copies cost nothing further.
2. Every node is compared with the hub of each of its buckets, the member with the fewest shingles. That
   unites a family of near copies, however large, in linear time.
3. A bucket is still open if its other members lie in several groups. Members that share too few shingles with
   all other groups together can't link and drop out, which closes the buckets that boilerplate causes.
4. What remains is compared tile by tile. A task holds two bounded blocks and returns only a spanning forest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm import hyperminhash
from clickledger.llm.arrays import from_lists, lengths_to_offsets, to_lists
from clickledger.llm.tables import LOOKUP_BYTES
from clickledger.llm.texts import Texts, map_texts, iter_text_slices, to_struct_array
from clickledger.operators.frames import union_by_name, sum_by
from clickledger.operators.identity import connected_components
from clickledger.operators.skew import join_lookup
from clickledger.sources.workspace import broadcast_if_small, checkpoint_to_parquet

# A candidate is verified unless its estimate lies this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5
# What a document weighs in a block besides its shingles, so that blocks are bounded in documents too.
_DOCUMENT_WEIGHT = 512


@dataclass(frozen=True)
class Settings:
    """What counts as a near duplicate, and how the search is cut up.

    With five registers to a band there are 51 bands, and about one in a million pairs at a similarity of
    exactly 0.75 shares none. ``block_shingles`` bounds a task's memory and never changes the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    band_registers: int = 5
    block_shingles: int = 1 << 19

    def is_reached(self, shared, total):
        """Whether ``shared / total`` reaches the threshold, in exact integers; for arrays and columns alike."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return shared * threshold.denominator >= total * threshold.numerator


def near_duplicate_groups(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """For each row of (doc_id, text): ``n_shingles``, its group's least id ``component_id``, and ``kept``.

    A text that is null, empty or all white space has no shingles and links with nothing. Texts of any length
    are used whole. A repeated row is answered as often as it comes, and rows that share an id share a group. A
    row without an id links with nothing, has no ``component_id`` and is kept. A similarity right on the threshold
    links. Other columns are ignored, whatever their names, and an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = checkpoint_to_parquet(
        docs.select("doc_id", _sketch_column(settings).alias("set")).select(
            "doc_id", "set.*"
        )
    )
    linkable = sketches.withColumnRenamed("doc_id", "node").filter(
        F.isnotnull("node") & (F.col("n_shingles") > 0)
    )
    copied = linkable.groupBy("digest").agg(
        F.min("node").alias("parent"), F.count("*").alias("rows")
    )
    copied = broadcast_if_small(
        copied.filter(F.col("rows") > 1).drop("rows"), LOOKUP_BYTES
    )
    copies = join_lookup(linkable, copied, ["digest"])
    originals = (
        copies.filter(F.col("node") == F.col("parent")).drop("parent").distinct()
    )
    nodes = join_lookup(linkable, copied, ["digest"], "left_anti").unionByName(
        originals
    )

    members = checkpoint_to_parquet(_bucket_members(nodes, settings))
    wanted = broadcast_if_small(members.select("node").distinct(), LOOKUP_BYTES)
    texts = checkpoint_to_parquet(
        join_lookup(docs.toDF("node", "text"), wanted, ["node"], "left_semi")
        .dropna()
        .distinct()
    )
    families = connected_components(
        _compare_candidates(_build_hub_groups(members), texts, settings)
    )
    further_links = _compare_candidates(
        _build_unresolved_groups(members, families, texts, settings), texts, settings
    )
    groups = connected_components(
        union_by_name([families, further_links, copies.select("node", "parent")])
    )
    component = F.coalesce("parent", "doc_id")
    return join_lookup(
        sketches, groups.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.equal_null("doc_id", component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The one row with the least id of each of the :func:`near_duplicate_groups`, with all its columns.

    Of several rows with that id, the one with the least text stays. Rows without an id all stay.
    """
    verdicts = (
        near_duplicate_groups(docs, settings)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    verdicts = broadcast_if_small(verdicts.drop("count"), LOOKUP_BYTES)
    single = join_lookup(docs, verdicts.select("doc_id"), ["doc_id"], "left_anti")
    if verdicts.filter("kept").isEmpty():
        return single
    repeated = join_lookup(
        docs, verdicts.filter("kept").select("doc_id"), ["doc_id"], "left_semi"
    )
    first = repeated.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    )
    return single.union(first.select("row.*"))


def _sketch_column(settings: Settings) -> Column:
    def describe(texts: Texts) -> pa.StructArray:
        shingles, offsets = hyperminhash.shingle_sets(texts, settings.shingle_words)
        return to_struct_array(
            registers=pa.array(
                [row.tobytes() for row in hyperminhash.sketch(shingles, offsets)],
                pa.binary(),
            ),
            digest=hyperminhash.set_digests(shingles, offsets),
            n_shingles=np.diff(offsets),
        )

    return map_texts(
        "text",
        describe,
        "struct<registers: binary, digest: binary, n_shingles: bigint>",
    )


def _shingles_column(settings: Settings) -> Column:
    def hashes(texts: Texts) -> pa.ListArray:
        shingles, offsets = hyperminhash.shingle_sets(texts, settings.shingle_words)
        return to_lists(shingles.view(np.int64), offsets)

    return map_texts("text", hashes, "array<bigint>")


def _bucket_members(nodes: DataFrame, settings: Settings) -> DataFrame:
    """(bucket, node, n_shingles, hub) for buckets of several nodes. Buckets with the same members count once."""
    width = settings.band_registers * hyperminhash.REGISTER_BYTES
    last_band = hyperminhash.BUCKETS // settings.band_registers - 1
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(last_band)))
    ).select(
        F.xxhash64(
            "band", F.substring("registers", F.col("band") * width + 1, width)
        ).alias("bucket"),
        "node",
        "n_shingles",
    )
    # Size and id in one number keep the aggregate in a hash table; a struct would make it sort.
    size_then_id = F.col("n_shingles").cast("decimal(10)") * F.lit(str(2**64)).cast(
        "decimal(20)"
    ) + F.col("node")
    buckets = (
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
            F.min(size_then_id).alias("smallest"),
        )
        .filter(F.col("size") > 1)
        .groupBy("membership", "size", "smallest")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            F.expr(
                f"cast((smallest + {2**63}BD) % {2**64}BD - {2**63}BD as bigint)"
            ).alias("hub"),
        )
    )
    return join_lookup(banded, broadcast_if_small(buckets, LOOKUP_BYTES), ["bucket"])


def _build_hub_groups(members: DataFrame) -> DataFrame:
    """One circle for each hub, in which it alone is compared with the members of all its buckets."""
    is_hub = F.col("node") == F.col("hub")
    return members.select(
        F.col("hub").alias("circle"),
        "node",
        "n_shingles",
        F.col("node").alias("label"),
        is_hub.alias("probes"),
    ).distinct()


def _build_unresolved_groups(
    members: DataFrame, families: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """The buckets that may still hide a link, as one circle per hub in which all but the largest family probe."""
    is_mixed = (F.min("label") < F.max("label")).alias("is_mixed")
    spokes = members.filter(F.col("node") != F.col("hub")).join(
        families, "node", "left"
    )
    spokes = spokes.withColumn("label", F.coalesce("parent", "node"))
    spokes = checkpoint_to_parquet(
        join_lookup(
            spokes,
            spokes.groupBy("bucket").agg(is_mixed).filter("is_mixed"),
            ["bucket"],
            "left_semi",
        )
        .select(F.col("hub").alias("circle"), "node", "n_shingles", "label")
        .distinct()
    )

    # A family shares with the others all its shingles but those that it alone has.
    labelled_texts = texts.join(spokes.select("node", "label").distinct(), "node")
    owned = labelled_texts.select(
        "label", F.explode(_shingles_column(settings)).alias("shingle")
    ).distinct()
    private = (
        owned.groupBy("shingle")
        .agg(F.min("label").alias("label"), is_mixed)
        .filter("NOT is_mixed")
    )
    tally = owned.select("label", F.lit(1).alias("shared")).union(
        private.select("label", F.lit(-1))
    )
    hopeful = join_lookup(spokes, sum_by(tally, "label"), ["label"])
    hopeful = hopeful.filter(settings.is_reached(F.col("shared"), F.col("n_shingles")))

    largest = (
        hopeful.groupBy("circle", "label")
        .count()
        .groupBy("circle")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.count("*").alias("families"),
        )
        .filter(F.col("families") > 1)
    )
    return checkpoint_to_parquet(
        join_lookup(hopeful, largest, ["circle"]).select(
            "circle",
            "node",
            "n_shingles",
            "label",
            (F.col("label") != F.col("largest")).alias("probes"),
        )
    )


def _compare_candidates(
    circles: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Edges (node, parent) between labels, from comparing each probing member with the rest of its circle.

    The probing members of a circle fill its first blocks and the others the later ones. Every two blocks of
    which at least one probes meet in a tile.
    """

    def blocks_for(side: Column) -> Column:
        weight = F.sum(F.when(side, F.col("n_shingles") + _DOCUMENT_WEIGHT))
        return F.greatest(
            F.lit(1),
            F.least(F.count_if(side), F.ceil(weight / settings.block_shingles)),
        )

    probes = F.col("probes")
    probing = F.col("probing_blocks")
    idle = F.col("idle_blocks")
    sizes = circles.groupBy("circle").agg(
        blocks_for(probes).alias("probing_blocks"),
        blocks_for(~probes).alias("idle_blocks"),
    )
    draw = F.xxhash64("node")
    tiles = (
        join_lookup(circles, sizes, ["circle"])
        .join(texts, "node")
        .withColumn(
            "block",
            F.when(probes, F.pmod(draw, probing)).otherwise(
                probing + F.pmod(draw, idle)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(F.lit(0), probing + F.when(probes, idle).otherwise(0) - 1)
            ),
        )
        .filter(F.col("block") != F.col("other"))
        .select(
            F.xxhash64(
                "circle", F.least("block", "other"), F.greatest("block", "other")
            ).alias("tile"),
            "label",
            "probes",
            "text",
        )
    )
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _find_tile_edges(tile, settings), "node long, parent long"
    )


def _find_tile_edges(tile: pa.Table, settings: Settings) -> pa.Table:
    """Estimate, then verify, the pairs of a tile that aren't connected yet; return one edge per merged label."""
    labels = tile["label"].to_numpy()
    probes = tile["probes"].to_numpy()
    texts = iter_text_slices(tile["text"].combine_chunks())
    parts = [hyperminhash.shingle_sets(part, settings.shingle_words) for part in texts]
    shingles = np.concatenate([hashes for hashes, _ in parts])
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(bounds) for _, bounds in parts])
    )
    registers = hyperminhash.mask_densified_registers(
        hyperminhash.sketch(shingles, offsets)
    )
    numbered = pa.array(shingles).dictionary_encode()
    sets = to_lists(numbered.indices, offsets)
    sizes = np.diff(offsets)
    threshold = float(settings.threshold)
    tolerance = _ESTIMATE_MARGIN * math.sqrt(threshold * (1 - threshold))

    groups = labels.copy()
    waiting = np.ones(len(tile), bool)
    for probe in np.flatnonzero(probes & (sizes > 0)).tolist():
        waiting[probe], size = False, sizes[probe]
        fits = settings.is_reached(np.minimum(sizes, size), np.maximum(sizes, size))
        others = np.flatnonzero(waiting & fits & (groups != groups[probe]))
        estimate, buckets = hyperminhash.estimate_jaccard(
            registers[probe], size, registers[others], sizes[others]
        )
        others = others[estimate >= threshold - tolerance / np.sqrt(buckets)]
        if not len(others):
            continue
        in_probe = np.zeros(len(numbered.dictionary), bool)
        in_probe[sets[probe].values.to_numpy()] = True
        theirs, their_offsets = from_lists(sets.take(others))
        shared = np.add.reduceat(
            in_probe.take(theirs), their_offsets[:-1], dtype=np.int64
        )
        linked = others[settings.is_reached(shared, size + sizes[others] - shared)]
        groups[np.isin(groups, groups[linked])] = groups[probe]
    merged = groups != labels
    return pa.table({"node": labels[merged], "parent": groups[merged]})
