"""Groups of near-duplicate documents, found by MinHash buckets and confirmed on whole shingle sets.

1. Documents with equal sets become one node, so exact copies cost nothing further.
2. Each bucket is a star: its most central member, the hub, is compared with the others. Members rest in blocks of
   bounded size and hubs travel to the blocks, so no pair is listed and no bucket meets in one task.
3. Two members may be similar although neither is similar to the hub. Where a bucket still spans several components,
   an exact bound rules out the members that share too little with other components. Each one left outside the
   bucket's largest component is the hub of a further star.

The groups are therefore those that comparing all pairs of every bucket would give.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import unique_column_name, with_struct_fields
from locusmill.llm.components import ConnectedComponents
from locusmill.llm.minhash import MinHash
from locusmill.llm.spans import lengths_to_offsets, list_array, concat_ranges
from locusmill.llm.workers import map_texts, sanitize_text
from locusmill.runtime.arrow import map_batches, to_vector
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from locusmill.runtime.sizing import SizeLimit

# Shingles of the sets that rest together in a block.
BLOCK_SHINGLES = SizeLimit("spark.locmusill.blockShingles", 1 << 16)
# Sets that rest in a block however small they are, and hubs that visit one copy of it.
BLOCK_SETS = SizeLimit("spark.locusmill.blockSets", 160)
EDGE_BATCH_SIZE = 10_000


def group_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """A row per input row: its integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of anything but ASCII white space, with A-Z in lower case. ``component_id`` is the smallest id
    that a chain of near copies reaches, and ``kept`` marks the document with that id. A similarity exactly on the
    threshold links.

    A text that is null or has no word has no shingle and is its own group; texts of any length are read whole. A
    row without an id links with nothing, has no ``component_id`` and is kept. Repeated rows get equal results, and
    different texts under one id may share its group. An empty table gives an empty table, and no other column is
    read.
    """
    texts = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, minhash))
    linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    per_set = (
        sketches.where(linkable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    )
    copied, n_copied = materialize_with_count(per_set.where("n > 1").drop("n"))
    named = join_lookup(sketches, copied, "digest", n_copied, "doc_id", "left")
    named = named.withColumn(
        "node", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id"))
    )

    candidates = _Candidates.of(
        named.where(linkable & (F.col("node") == F.col("doc_id"))), texts, minhash
    )
    components = ConnectedComponents.of(candidates.links_to_central_hubs())
    if (further := candidates.links_across(components)) is not None:
        components = components.joined_by(further)
    kept = F.col("doc_id").eqNullSafe(F.col("component"))
    labelled = components.label(named, spread="doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows, with all their columns, whose id :func:`group_near_duplicates` keeps."""
    key = unique_column_name(documents, "id")
    verdicts = group_near_duplicates(documents, minhash, doc_id, text).groupBy(
        F.col("doc_id").alias(key)
    )
    dropped, n_dropped = materialize_with_count(
        verdicts.agg(F.max("kept").alias("kept")).where("NOT kept").select(key)
    )
    keyed = documents.withColumn(key, F.col(doc_id).cast("long"))
    return join_lookup(keyed, dropped, key, n_dropped, how="left_anti").drop(key)


@dataclass(frozen=True)
class _Candidates:
    """The nodes that share a bucket with another: a row of ``members`` per bucket, and one of ``sets`` per node."""

    members: DataFrame
    sets: DataFrame
    n_nodes: int
    n_buckets: int
    minhash: MinHash

    @classmethod
    def of(cls, nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> _Candidates:
        """A node rests with others of its largest bucket, and is central if its buckets are large."""
        entries = nodes.selectExpr(
            "node", "n_shingles", "hash(digest) AS check", "explode(buckets) AS bucket"
        )
        shared, n_buckets = materialize_with_count(
            entries.groupBy("bucket").count().where("count > 1")
        )
        per_node = join_lookup(entries, shared, "bucket", n_buckets, "node").groupBy(
            "node", "n_shingles", "check"
        )
        placed = per_node.agg(
            F.collect_set("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
            F.max(F.struct("count", "bucket")).alias("home"),
        )
        share = F.greatest(
            F.col("n_shingles") / BLOCK_SHINGLES.of(nodes),
            F.lit(1 / BLOCK_SETS.of(nodes)),
        )
        n_blocks = F.ceil(F.col("home.count") * share)
        block = F.xxhash64("home.bucket", F.pmod(F.xxhash64("node"), n_blocks))
        placed, n_nodes = materialize_with_count(
            placed.withColumn("block", block).drop("home")
        )

        # Sets are larger than their texts, so only those of the candidates are stored, by reading the texts again.
        wanted = placed.select("node", "check", "block")
        shingled = _shingles(
            join_lookup(texts.toDF("node", "text"), wanted, "node", n_nodes), minhash
        )
        sets = materialize(
            shingled.where(F.hash("digest") == F.col("check")).select(
                "node", "block", "shingles"
            )
        )
        members = placed.select(
            "node",
            "n_shingles",
            "centrality",
            "block",
            F.explode("buckets").alias("bucket"),
        )
        return cls(members, sets, n_nodes, n_buckets, minhash)

    def links_to_central_hubs(self) -> DataFrame:
        hubs = self.members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node"))["node"].alias("node")
        )
        visits = join_lookup(
            self.members.select("bucket", "block"),
            hubs,
            "bucket",
            self.n_buckets,
            "block",
        )
        return self._confirmed_links(self.sets, visits)

    def links_across(self, components: ConnectedComponents) -> DataFrame | None:
        """The links between ``components`` that the buckets still hold, or None if the bound rules out all."""
        members = components.label(self.members)
        mixed = _find_multi_component_keys(members, "bucket")
        members, n_members = materialize_with_count(
            join_lookup(members, mixed, "bucket", self.n_buckets, "node")
        )
        if not n_members:
            return None
        contenders, (n_hubs,) = materialize_with_metrics(
            self._contenders(members), "count_if(is_hub)"
        )
        if not n_hubs:
            return None
        hubs = contenders.where("is_hub").select("bucket", "node")
        visits = join_lookup(
            contenders.select("bucket", "block").distinct(),
            hubs,
            "bucket",
            n_hubs,
            "block",
        )
        resting = join_lookup(
            self.sets, contenders.select("node").distinct(), "node", self.n_nodes
        )
        return self._confirmed_links(resting, visits)

    def _contenders(self, members: DataFrame) -> DataFrame:
        """The members that could be similar to one of another component in their bucket.

        A set has in common with such a partner at most those of its shingles that any other component holds, and
        the partner is no smaller than the bucket's smallest. This dismisses texts that merely share a passage.
        """
        labelled = join_lookup(
            self.sets,
            members.select("node", "component").distinct(),
            "node",
            self.n_nodes,
        )
        shingles = labelled.select(
            "node", "component", F.explode("shingles").alias("shingle")
        )
        crossing, n_crossing = materialize_with_count(
            _find_multi_component_keys(shingles, "shingle")
        )
        overlaps = (
            join_lookup(shingles, crossing, "shingle", n_crossing, "node")
            .groupBy("node")
            .count()
        )
        n_common = F.col("n_common")
        size = F.col("n_shingles")
        bounded = join_lookup(
            members, overlaps.toDF("node", "n_common"), "node", self.n_nodes
        )
        able = materialize(
            bounded.where(self.minhash.is_similar(n_common, size, n_common))
        )

        parts = able.groupBy("bucket", "component").agg(
            F.count("*").alias("n"), F.min(size).alias("smallest")
        )
        largest = F.max(F.struct("n", "component"))["component"]
        buckets = parts.groupBy("bucket").agg(
            largest.alias("largest"), F.min("smallest").alias("smallest")
        )
        placed = join_lookup(able, buckets, "bucket", self.n_buckets, "node")
        contenders = placed.where(
            self.minhash.is_similar(n_common, size, F.col("smallest"))
        )
        return contenders.select(
            "bucket", "node", "block", F.expr("component != largest").alias("is_hub")
        )

    def _confirmed_links(self, sets: DataFrame, visits: DataFrame) -> DataFrame:
        """Send each hub's set once to each block that it visits, and compare it there with all resting sets.

        A block with many visitors is copied, and each copy receives a part of them.
        """
        visits, n_visits = materialize_with_count(
            visits.select("node", "block").distinct()
        )
        n_hubs = min(n_visits, self.n_nodes)
        hubs = join_lookup(
            sets.drop("block"), visits.select("node").distinct(), "node", n_hubs
        )
        # A set has no bound on its size, so sets are never broadcast.
        visitors = join_lookup(
            visits, hubs, "node", n_hubs, "block", row_bytes=math.inf
        )
        rows = sets.withColumn("visiting", F.lit(False)).unionByName(
            visitors.withColumn("visiting", F.lit(True))
        )

        most, minhash = BLOCK_SETS.of(sets), self.minhash
        crowded = (
            visits.groupBy("block")
            .agg(F.ceil(F.count("*") / most).alias("copies"))
            .where("copies > 1")
        )
        rows = join_lookup(
            rows, crowded, "block", n_visits // most, "node", "left"
        ).fillna(1, ["copies"])
        own_copies = F.expr(
            "if(visiting, array(pmod(hash(node), copies)), sequence(0, copies - 1))"
        )
        rows = rows.withColumn("copy", F.explode(own_copies)).withColumn(
            "block", F.xxhash64("block", "copy")
        )
        ordered = (
            rows.drop("copy", "copies")
            .repartition("block")
            .sortWithinPartitions("block", "visiting")
        )
        return map_batches(
            ordered,
            lambda batches: _find_block_edges(batches, minhash),
            "node long, parent long",
        )


def _find_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    spanned = rows.groupBy(key).agg(
        (F.min("component") != F.max("component")).alias("several")
    )
    return spanned.where("several").select(key)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch(batch: pa.Array) -> dict:
        sets = minhash.shingle_sets(batch)
        buckets = list_array(
            np.arange(len(sets) + 1) * minhash.bands, minhash.buckets(sets).ravel()
        )
        return {
            "n_shingles": list(map(len, sets)),
            "digest": _hash_sets(sets),
            "buckets": buckets,
        }

    schema = "n_shingles long, digest binary, buckets array<long>"
    return with_struct_fields(
        texts, map_texts(sketch, schema, sanitize_text("text"))
    ).drop("text")


def _shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def shingle(batch: pa.Array) -> dict:
        sets = minhash.shingle_sets(batch)
        shingles = list_array(
            lengths_to_offsets(list(map(len, sets))),
            np.concatenate(sets).view(np.int64),
        )
        return {"digest": _hash_sets(sets), "shingles": shingles}

    return with_struct_fields(
        texts,
        map_texts(
            shingle, "digest binary, shingles array<long>", sanitize_text("text")
        ),
    )


def _hash_sets(sets: list[np.ndarray]) -> list[bytes]:
    return list(map(xxhash.xxh3_128_digest, sets))


def _find_block_edges(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[dict]:
    """Rows come by block, resting sets first. Only those are held; the visitors stream past."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            shingles = to_vector(batch["shingles"].values)
            sets = (
                shingles[start:end]
                for start, end in pairwise(to_vector(batch["shingles"].offsets))
            )
            yield from zip(
                *(batch[name].to_pylist() for name in ("block", "visiting", "node")),
                sets,
                strict=True,
            )

    def links() -> Iterator[tuple[int, int]]:
        for _, block_rows in groupby(rows(), itemgetter(0)):
            parts = (
                map(itemgetter(2, 3), sets)
                for _, sets in groupby(block_rows, itemgetter(1))
            )
            yield from _ShingleIndex(next(parts)).spanning_links(
                next(parts, ()), minhash
            )

    for some in batched(links(), EDGE_BATCH_SIZE):
        yield dict(zip(("node", "parent"), np.array(some).T, strict=True))


class _ShingleIndex:
    """Some sets, indexed by shingle so that one lookup intersects a visitor with all of them."""

    def __init__(self, resting: Iterable[tuple[int, np.ndarray]]):
        nodes, sets = zip(*resting, strict=True)
        self._nodes = np.array(nodes)
        self._sizes = np.array(list(map(len, sets)))
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        self._shingles, self._holders = (
            shingles[order],
            np.repeat(np.arange(len(sets)), self._sizes)[order],
        )

    def spanning_links(
        self, visitors: Iterable[tuple[int, np.ndarray]], minhash: MinHash
    ) -> set[tuple[int, int]]:
        """A link from each node to the smallest that the confirmed pairs of this block connect it with."""
        roots, partners = self._nodes.copy(), []
        for node, shingles in visitors:
            similar = np.flatnonzero(
                minhash.is_similar(self._n_common(shingles), self._sizes, len(shingles))
            )
            if len(similar):
                roots[np.isin(roots, roots[similar])] = min(node, roots[similar].min())
                partners.append((node, similar[0]))
        partners.extend(zip(self._nodes.tolist(), range(len(roots)), strict=True))
        return {
            (node, int(roots[place]))
            for node, place in partners
            if node != roots[place]
        }

    def _n_common(self, shingles: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._shingles, shingles)
        postings = concat_ranges(
            starts, np.searchsorted(self._shingles, shingles, "right") - starts
        )
        return np.bincount(self._holders[postings], minlength=len(self._nodes))
