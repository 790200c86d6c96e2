"""Cluster near-duplicates by LSH band without enumerating all pairs in a bucket.

1. Deduplicate identical shingle sets into a single node.
2. Group buckets with the same minimum node (the anchor) into a neighbourhood, so each text is
   shuffled once per anchor rather than once per band.
3. Split each neighbourhood into bounded blocks that all include the anchor, and compare each block
   within one task. This is linear work and connects most of a large near-duplicate cluster.
4. Run an exact second pass on split buckets that still span multiple components: compare each
   block of nodes outside the largest component (the core) with every other block. Only this step
   is quadratic, and only in the non-core nodes that share enough shingles with their neighbourhood
   to have an edge.

A tile is the unit of comparison within a task: one block in step 3, and two in step 4.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerline.llm.arrays import lengths_to_run_ids, iter_text_chunks
from ledgerline.llm.banding import CandidateFilter, SimilarityConfig, find_tile_edges
from ledgerline.llm.collisions import filter_colliding_rows
from ledgerline.llm.words import hashed_shingle_sets
from ledgerline.operators.components import find_connected_components
from ledgerline.operators.hot_keys import HotKeys, skew_join
from ledgerline.operators.parallel import get_parallelism
from ledgerline.scratch import Stage, materialize

# Upper bounds on the average number of texts and shingles per block.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 2**19
_CALLS_PER_BLOCK = 8


def _add_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("label", coalesce("leader", "node")).drop("leader")


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("anchor", "node"), block_count_col)


@dataclass(frozen=True)
class Clustering:
    """Groups near-duplicate texts into connected components.

    `texts_of` maps distinct `place` rows to rows of `place` and its `text` as bytes.
    """

    similarity: SimilarityConfig
    texts_of: Callable[[DataFrame], DataFrame]
    stage: Stage
    screen: CandidateFilter | None = None
    block_texts: int = BLOCK_TEXTS

    def later_copies(self, signatures: DataFrame) -> DataFrame:
        """Return each duplicate's `place`, with the minimum `place` in its component as `first`.

        `signatures` is a materialized table with `place`, the `SIGNATURE_SCHEMA` fields and any
        columns the candidate filter needs.
        """
        signatures = signatures.filter("n_shingles > 0")
        passthrough_cols = signatures.drop("fingerprint", "place").columns
        nodes = self.stage(
            signatures.groupBy("fingerprint")
            .agg(
                F.min("place").alias("place"),
                *(first(name).alias(name) for name in passthrough_cols)
            )
            .withColumn("node", monotonically_increasing_id())
        )
        labels = self.stage(
            _add_component_labels(
                nodes.select("node", "fingerprint", "place"), self._leaders(nodes)
            )
        )
        first_by_label = labels.groupBy("label").agg(F.min("place").alias("first"))
        first_by_fingerprint = skew_join(
            labels.select("fingerprint", "label"), first_by_label, ["label"]
        )
        joined = skew_join(
            signatures.select("place", "fingerprint"),
            first_by_fingerprint,
            ["fingerprint"],
        )
        return materialize(
            joined.filter("place != first").select("place", "first").distinct()
        )

    def _bucket_members(self, nodes: DataFrame) -> DataFrame:
        """Return `bucket`, `node` and `anchor` rows for buckets with more than one node."""
        banded = nodes.select("node", explode("bands").alias("bucket"))
        members = self.stage(
            filter_colliding_rows(banded, HotKeys.find(banded, ["bucket"]))
        )
        anchors = members.groupBy("bucket").agg(F.min("node").alias("anchor"))
        return self.stage(skew_join(members, anchors, ["bucket"]))

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        return self.stage(
            nodes.join(self.texts_of(nodes.select("place")), "place").drop("place")
        )

    def _leaders(self, nodes: DataFrame) -> DataFrame:
        members = self._bucket_members(nodes)
        texts = self._with_texts(
            self.stage(nodes.join(members.select("node").distinct(), "node"))
        )
        neighbours = members.select("anchor", "node").distinct()
        neighbours = self.stage(
            neighbours.join(texts.select("node", "n_shingles"), "node")
        )
        block_counts = neighbours.groupBy("anchor").agg(
            self._blocks(lit(True)).alias("blocks")
        )
        components = find_connected_components(
            self._links(self._first_tiles(neighbours, block_counts), texts)
        )

        split_members = skew_join(
            members, block_counts.filter("blocks > 1"), ["anchor"], "left_semi"
        )
        unresolved = self.stage(
            self._undecided(
                self.stage(
                    _add_component_labels(split_members.drop("anchor"), components)
                )
            )
        )
        if unresolved.isEmpty():
            return components
        remaining_tiles = self._remaining_tiles(
            self.stage(self._linkable(unresolved, texts))
        )
        return find_connected_components(
            self._links(remaining_tiles, texts).union(components)
        )

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by rows matching `condition`."""
        weight = greatest("n_shingles", lit(BLOCK_SHINGLES // self.block_texts))
        capped_weight = least(weight, lit(BLOCK_SHINGLES))
        return ceil(F.sum(when(condition, capped_weight).otherwise(0)) / BLOCK_SHINGLES)

    def _first_tiles(self, neighbours: DataFrame, block_counts: DataFrame) -> DataFrame:
        all_blocks = sequence(lit(0), col("blocks") - 1)
        assigned_block = array(_block_id("blocks"))
        tile_ids = when(expr("node = anchor"), all_blocks).otherwise(assigned_block)
        return skew_join(neighbours, block_counts, ["anchor"]).select(
            "anchor",
            explode(tile_ids).alias("tile"),
            "node",
            col("node").alias("label"),
        )

    def _undecided(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, re-anchored to the largest component."""
        component_sizes = members.groupBy("bucket", "label").count()
        largest_component = F.max(struct("count", "label"))["label"].alias("anchor")
        anchors = (
            component_sizes.groupBy("bucket")
            .agg(largest_component, count("*").alias("n"))
            .filter("n > 1")
        )
        return (
            skew_join(members, anchors, ["bucket"])
            .select("anchor", "node", "label")
            .distinct()
        )

    def _linkable(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune texts sharing too few shingles with their neighbours to match. No edges are lost."""
        shingle_size = self.similarity.shingle_words

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                shingle_sets = hashed_shingle_sets(chunk["text"], shingle_size)
                exploded = chunk.select(["anchor", "node"]).take(
                    lengths_to_run_ids([len(s) for s in shingle_sets])
                )
                yield exploded.append_column(
                    "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
                )

        unshared_counts = (
            members.join(texts, "node")
            .select("anchor", "node", "text")
            .mapInArrow(explode_shingles, "anchor bigint, node bigint, shingle bigint")
            .groupBy("anchor", "shingle")
            .agg(F.min("node").alias("node"), F.max("node").alias("other"))
            .groupBy("anchor", "node")
            .agg(count_if(expr("node = other")).alias("private"))
        )
        n_shared = col("n_shingles") - coalesce("private", lit(0))
        return (
            members.join(unshared_counts, ["anchor", "node"], "left")
            .join(texts.select("node", "n_shingles"), "node")
            .filter(100 * n_shared >= self.similarity.percent * col("n_shingles"))
        )

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Pair each non-core block with every other block. Two core blocks are never paired."""
        is_non_core = expr("label != anchor")
        block_counts = members.groupBy("anchor").agg(
            self._blocks(is_non_core).alias("outer"),
            self._blocks(~is_non_core).alias("core"),
        )
        n_blocks = col("outer") + col("core")
        block_id = when(is_non_core, _block_id("outer")).otherwise(
            col("outer") + _block_id("core")
        )
        partner_ids = sequence(
            lit(0), when(is_non_core, n_blocks).otherwise(col("outer")) - 1
        )
        tile_id = sort_array(array("own", "partner")).alias("tile")
        return (
            skew_join(members, block_counts.filter(col("outer") > 0), ["anchor"])
            .select("*", block_id.alias("own"), explode(partner_ids).alias("partner"))
            .filter(expr("own != partner") | (n_blocks == 1))
            .select("anchor", tile_id, "node", "label")
        )

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Find similarity edges, batching tiles per UDF call since most have two or three nodes."""
        similarity = self.similarity
        candidate_filter = self.screen
        tiles = self.stage(tiles)
        n_batches = 1 + tiles.count() * _CALLS_PER_BLOCK // self.block_texts
        batch_id = pmod(xxhash64("anchor", "tile"), n_batches).alias("call")
        batched_nodes = tiles.select(batch_id, "node", "label").distinct()
        return (
            skew_join(batched_nodes, texts, ["node"], hot=HotKeys.find(tiles, ["node"]))
            .repartition(get_parallelism(texts.sparkSession), "call")
            .groupBy("call")
            .applyInArrow(
                lambda batch: find_tile_edges(batch, similarity, candidate_filter),
                "a bigint, b bigint",
            )
        )
