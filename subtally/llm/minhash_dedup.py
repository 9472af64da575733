"""Near-duplicate detection using locality-sensitive hashing (LSH) over HyperMinHash sketches.

Two sets are candidates if their sketches match in a band, that is, if they share an LSH *bin*. If the bias-corrected
estimate could reach the threshold, the pair is verified on the full sets. Bins are never capped or expanded into pairs:

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Partition the sets that share any bin into blocks of bounded size, keyed by each set's largest bin. The sets
   assigned to a block are its *resident* sets.
3. Each set probes the first block of each of its bins, with blocks of larger bins ordered first. This resolves small
   bins and connects a group of near-duplicates of any size with about one probe per member.
4. In bins that still span several components, members of the smaller components probe the blocks of the larger ones.
   A set whose rarest shingles are more selective than its bins probes by those instead (prefix filtering), since every
   similar set contains one. This avoids comparing pages that share a template and little else.

Shingles are compared by 64-bit hashes. False negatives come only from the sketches; see :class:`HyperMinHash`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtally.llm.frames import (
    shuffle_hash_join,
    map_batches,
    deduplicate_by_key,
    materialize,
    working_tables,
)
from subtally.llm.groups import KeyGroups
from subtally.llm.hyperminhash import HyperMinHash
from subtally.llm.jaccard_join import SimilarityConfig, build_shingle_sets
from subtally.llm.tokens import Bytes, offsets_to_text_indices, text_column
from subtally.operators.components import connected_components
from subtally.operators.skew import HotKeys, salted_join, get_shuffle_parallelism

_DIGEST_COLUMNS = ["high", "low"]
# For block sizing, a set's weight is max(shingle count, text bytes // _SHINGLE_BYTES) plus a fixed sketch overhead.
_SHINGLE_BYTES = 8
_SKETCH_WEIGHT = 200
# Number of low-order hash bits in a block id; the high-order bits encode the size of its bin.
_BLOCK_BITS = 28
# Blocks are hash-partitioned, so load is balanced only if each is much smaller than a task's share of the sets.
_BLOCKS_PER_TASK = 8
_BOUND_AGGREGATES = {
    "top_rank": "max(rank)",
    "least_size": "min(size)",
    "most_reach": "max(reach)",
}
_SIZE_FILTER_SQL = "least_size <= reach AND size <= most_reach"


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    sketcher: HyperMinHash = HyperMinHash(),
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Words are compared after ASCII lowercasing, and texts are never truncated. A text shorter than the shingle width
    yields one shingle; a null or blank text yields none, matches nothing and is kept. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored. Empty input produces no rows.
    """
    with working_tables(docs.sparkSession) as keep:
        search = BandedSearch.of(docs, config, sketcher)
        roots = _resolve_components(search.links(search.first_visits()))
        remaining_links = search.links(search.remaining_visits(roots), roots)
        if not remaining_links.isEmpty():
            roots = _resolve_components(remaining_links.unionByName(roots))
        components = roots.withColumnRenamed("doc_id", "class_id").hint("shuffle_hash")
        labeled_docs = salted_join(
            search.members, components, ["class_id"], "left", search.hot_classes
        )
        component = F.coalesce("other_id", "class_id")
        is_kept = (component == F.col("doc_id")).alias("kept")
        return keep(
            labeled_docs.select(
                "doc_id", "n_shingles", component.alias("component_id"), is_kept
            )
        )


@dataclass(frozen=True)
class BandedSearch:
    """The materialized state of an LSH search.

    ``members`` maps each document to ``class_id``, the representative of its set. ``residents`` holds the
    representatives that share a bin, with their ``block``, text and registers. ``seats`` holds their postings, one row
    per set and shared bin.
    """

    similarity: SimilarityConfig
    sketcher: HyperMinHash
    members: DataFrame
    hot_classes: HotKeys
    residents: DataFrame
    seats: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, config: SimilarityConfig, sketcher: HyperMinHash
    ) -> BandedSearch:
        """Compute sketches and band keys, and partition the documents that share a bin into blocks."""
        docs = deduplicate_by_key(docs)
        schema = (
            "doc_id long, size long, weight long, high long, low long, registers binary"
        )
        sketches = materialize(
            map_batches(docs, _sketches, schema, width=config.width, sketcher=sketcher)
        )
        classes = KeyGroups(sketches, _DIGEST_COLUMNS, first_id="min(doc_id)")
        class_id = "if(size > 0, first_id, doc_id) AS class_id"
        members = classes.annotate(sketches.drop("registers")).selectExpr(
            "doc_id", "size AS n_shingles", class_id
        )
        sets = sketches.filter("size > 0").drop(*_DIGEST_COLUMNS)
        weight_per_task = (
            sets.agg(F.sum("weight")).first()[0] or 0
        ) // get_shuffle_parallelism(docs.sparkSession)
        block_weight = min(
            config.block_shingles, weight_per_task // _BLOCKS_PER_TASK + 1
        )

        with working_tables(docs.sparkSession) as keep:
            representatives = shuffle_hash_join(
                sets, classes.summary.selectExpr("first_id AS doc_id"), "semi"
            )
            band_keys = materialize(
                map_batches(
                    representatives, _bands, "doc_id long, key long", sketcher=sketcher
                )
            )
            doc_bins = (
                KeyGroups(band_keys, ["key"], least_rows=2)
                .annotate(band_keys)
                .groupBy("doc_id")
                .agg(
                    F.collect_list("key").alias("bins"),
                    F.max(F.struct("rows", "key")).alias("fullest"),
                )
            )
            # Salt across as many blocks as the bin would fill with sets of this weight, to bound expected block weight.
            salt = (
                f"pmod(xxhash64(doc_id), ceil(fullest.rows * weight / {block_weight}))"
            )
            block = f"pmod(xxhash64(fullest.key, {salt}), {1 << _BLOCK_BITS}) - shiftleft(fullest.rows, {_BLOCK_BITS})"
            assignments = (
                shuffle_hash_join(sets, doc_bins, "inner")
                .withColumn("block", F.expr(block))
                .drop("fullest")
            )
            residents = keep(shuffle_hash_join(docs, assignments, "inner"))

        postings = residents.select(
            "doc_id", "size", "weight", "block", F.explode("bins").alias("key")
        )
        postings = materialize(
            KeyGroups(postings, ["key"], first_block="min(block)")
            .annotate(postings)
            .drop("rows")
        )
        config = replace(config, block_shingles=block_weight)
        return cls(
            config,
            sketcher,
            members,
            classes.hot_under(["first_id"]),
            residents,
            postings,
        )

    def first_visits(self) -> DataFrame:
        """Return the initial probes: each set's ``doc_id`` and ``weight`` with the first ``block`` of each bin."""
        return self.seats.selectExpr(
            "doc_id", "weight", "first_block AS block"
        ).distinct()

    def remaining_visits(self, roots: DataFrame) -> DataFrame:
        """Return the probes needed to find all remaining links, given each set's current component as ``other_id``.

        Components are ranked by size, and the lower-ranked set of a pair probes for the other. Its join keys are either
        its bins or its rarest shingles, whichever are shared by fewer sets.
        """
        postings = self.seats.filter("block > first_block").drop("first_block")
        empty_probes = self.first_visits().limit(0)
        if postings.isEmpty():
            return empty_probes
        components = KeyGroups(roots, ["other_id"])
        sizes = components.annotate(roots).unionByName(
            components.summary.withColumn("doc_id", F.col("other_id"))
        )
        rank = f"CAST(coalesce(rows, 0) AS decimal(17)) * {1 << 64} + coalesce(other_id, doc_id) AS rank"
        max_size = f"size * {self.similarity.ratio.denominator} div {self.similarity.ratio.numerator} AS reach"
        bin_postings, hot_bins = _filter_candidate_postings(
            shuffle_hash_join(postings, sizes, "left").selectExpr(
                *postings.columns, rank, max_size
            )
        )
        if bin_postings.filter("rank < top_rank").isEmpty():
            return empty_probes

        shingle_postings, hot_shingles = _filter_candidate_postings(
            self._rarest_shingles(bin_postings)
        )
        combined = bin_postings.withColumn("way", F.lit(1)).unionByName(
            shingle_postings.withColumn("way", F.lit(-1))
        )
        best_strategy = F.expr(
            "if(sum(way * rows) OVER (PARTITION BY doc_id) > 0, -1, 1)"
        )
        probe_postings = (
            combined.filter("rank < top_rank")
            .withColumn("cheaper", best_strategy)
            .filter("way = cheaper")
        )
        block_stats = combined.groupBy("key", "block").agg(
            *(F.expr(sql).alias(name) for name, sql in _BOUND_AGGREGATES.items())
        )
        hot_keys = HotKeys({**hot_bins.pieces, **hot_shingles.pieces})
        probes = salted_join(
            probe_postings.drop("block", "top_rank"),
            block_stats.hint("shuffle_hash"),
            ["key"],
            "inner",
            hot_keys,
        )
        return (
            probes.filter(f"rank < top_rank AND {_SIZE_FILTER_SQL}")
            .select(*empty_probes.columns)
            .distinct()
        )

    def links(self, probes: DataFrame, roots: DataFrame | None = None) -> DataFrame:
        """Match probes against their target blocks, returning edges from ``doc_id`` to an ``other_id`` in its component.

        A block's probes are split into roughly block-sized chunks (``wave``), and its resident sets are replicated to
        each. Sets already connected in ``roots`` are not compared, and new edges join the components' smallest ids.
        """
        probe_rows = materialize(probes)
        if probe_rows.isEmpty():
            return probe_rows.selectExpr("doc_id", "doc_id AS other_id")
        block_stats = KeyGroups(
            probe_rows,
            ["block"],
            waves=f"ceil(sum(weight) / {self.similarity.block_shingles})",
        )
        resident_rows = self.residents.selectExpr(
            "doc_id", "block", "false AS visiting"
        )
        chunk_ids = F.expr(
            "if(visiting, array(pmod(xxhash64(block, doc_id), waves)), sequence(0, waves - 1))"
        )
        assignments = (
            block_stats.annotate(
                resident_rows.union(probe_rows.selectExpr("doc_id", "block", "true"))
            )
            .withColumn("wave", F.explode(chunk_ids))
            .groupBy("doc_id", "block", "wave")
            .agg(
                F.max("visiting").alias("visiting"),
                (~F.min("visiting")).alias("resident"),
            )
        )
        config, sketcher = self.similarity, self.sketcher

        def verify_chunk(rows):
            return _verify_candidates(
                rows.combine_chunks().to_batches()[0], config, sketcher
            )

        sets = self.residents.selectExpr(
            "doc_id", "text", "registers", "doc_id AS label"
        )
        if roots is not None:
            sets = shuffle_hash_join(sets, roots, "left").withColumn(
                "label", F.coalesce("other_id", "label")
            )
        block_rows = shuffle_hash_join(sets, assignments, "inner")
        return materialize(
            block_rows.groupBy("block", "wave").applyInArrow(
                verify_chunk, "doc_id long, other_id long"
            )
        )

    def _rarest_shingles(self, postings: DataFrame) -> DataFrame:
        """Return prefix postings, whose ``key`` could be the rarest shingle shared by two similar sets in ``postings``.

        The overlap is then at most the number of shingles from that position onward, which limits the other set's size
        to ``reach``.
        """
        ratio = self.similarity.ratio
        doc_ranks = postings.groupBy("doc_id").agg(F.max("rank").alias("rank"))
        sets = shuffle_hash_join(
            self.residents.drop("registers", "bins"), doc_ranks, "inner"
        )
        schema = sets.drop("text").withColumn("key", F.col("doc_id")).schema
        shingles = materialize(
            map_batches(sets, _shingles, schema, width=self.similarity.width)
        )
        max_overlap = (
            F.row_number()
            .over(Window.partitionBy("doc_id").orderBy(F.desc("rows"), "key"))
            .cast("long")
        )
        shared = (
            KeyGroups(shingles, ["key"], least_rows=2)
            .annotate(shingles)
            .withColumn("rest", max_overlap)
            .drop("rows")
        )
        max_size = F.expr(
            f"rest * {ratio.numerator + ratio.denominator} div {ratio.numerator} - size"
        )
        prefix_filter = f"rest * {ratio.denominator} >= size * {ratio.numerator}"
        return shared.filter(prefix_filter).withColumn("reach", max_size).drop("rest")


def _filter_candidate_postings(postings: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return postings that could match another component, with per-key ``rows`` and ``top_rank``, and the hot keys."""
    postings = materialize(postings)
    key_stats = KeyGroups(
        postings,
        ["key"],
        least_rows=2,
        mixed="min(rank) < max(rank)",
        **_BOUND_AGGREGATES,
    )
    candidates = key_stats.annotate(postings).filter(f"mixed AND {_SIZE_FILTER_SQL}")
    return (
        materialize(candidates.select(*postings.columns, "rows", "top_rank")),
        key_stats.hot,
    )


def _resolve_components(links: DataFrame) -> DataFrame:
    """Map each linked set directly to the smallest id in its connected component."""
    return connected_components(links, "doc_id", "other_id", exact_hubs=True).toDF(
        "doc_id", "other_id"
    )


def _sketches(
    batch: pa.RecordBatch, width: int, sketcher: HyperMinHash
) -> Iterator[pa.RecordBatch]:
    shingles, offsets = build_shingle_sets(batch["text"], width)
    digests = b"".join(map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1])))
    registers = sketcher.sketch(shingles, offsets)
    sizes = np.diff(offsets)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "weight": np.maximum(
                sizes, np.diff(Bytes(batch["text"]).offsets) // _SHINGLE_BYTES
            )
            + _SKETCH_WEIGHT,
            **dict(
                zip(_DIGEST_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T)
            ),
            "registers": text_column(
                registers.ravel(), np.arange(len(offsets)) * registers[0].nbytes
            ),
        }
    )


def _unpack_registers(batch: pa.RecordBatch) -> np.ndarray:
    return Bytes(batch["registers"]).data.view(np.uint16).reshape(batch.num_rows, -1)


def _bands(batch: pa.RecordBatch, sketcher: HyperMinHash) -> Iterator[pa.RecordBatch]:
    keys = sketcher.band_keys(_unpack_registers(batch))
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].to_numpy().repeat(keys.shape[1]),
            "key": keys.ravel(),
        }
    )


def _shingles(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    shingles, offsets = build_shingle_sets(batch["text"], width)
    yield batch.drop_columns("text").take(
        offsets_to_text_indices(offsets)
    ).append_column("key", pa.array(shingles))


def _verify_candidates(
    rows: pa.RecordBatch, config: SimilarityConfig, sketcher: HyperMinHash
) -> pa.Table:
    """Verify each probe against the unconnected resident sets in its bins, highest estimated similarity first.

    Labels connected by verified links all map to the first resident set's label, which is the same in every chunk.
    """
    rows = rows.sort_by([("resident", "descending"), ("label", "ascending")])
    labels = rows["label"].to_numpy()
    registers = _unpack_registers(rows)
    ratio = config.ratio
    probes, residents = (
        np.flatnonzero(rows[flag].to_numpy(False)) for flag in ("visiting", "resident")
    )
    keys = sketcher.band_keys(registers)
    resident_keys = keys[residents]
    shingles, offsets = build_shingle_sets(rows["text"], config.width)
    sets = np.split(np.unique(shingles, return_inverse=True)[1], offsets[1:-1])
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    sizes = np.diff(offsets)
    in_probe = np.zeros(len(shingles), bool)
    roots = first_indices[inverse]
    for probe in probes:
        unconnected = np.flatnonzero(roots[residents] != roots[probe])
        candidates = residents[
            unconnected[(resident_keys[unconnected] == keys[probe]).any(axis=1)]
        ]
        if not len(candidates):
            continue
        estimates, n_used = sketcher.estimate(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        to_verify = np.flatnonzero(
            sketcher.may_reach(config.threshold, estimates, n_used)
        )
        in_probe[sets[probe]] = True
        for candidate in candidates[
            to_verify[np.argsort(-estimates[to_verify])]
        ].tolist():
            if roots[candidate] != roots[probe]:
                overlap = np.count_nonzero(in_probe[sets[candidate]])
                if (
                    overlap * ratio.denominator
                    >= (len(sets[probe]) + len(sets[candidate]) - overlap)
                    * ratio.numerator
                ):
                    min_root, max_root = sorted(roots[[probe, candidate]])
                    roots[roots == max_root] = min_root
        in_probe[sets[probe]] = False
    return pa.table({"doc_id": labels, "other_id": labels[roots]}).filter(
        labels != labels[roots]
    )
