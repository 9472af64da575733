"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Prune sets with too many unique shingles to match any other. Counting all occurrences within a fixed part of the
   hash range is enough to rule out most sets.
3. Count all shingles of the remaining sets and apply prefix filtering. Two similar sets share the posting list of one
   of their rarest shingles, their *prefix*, so the long posting lists of common passages are never scanned.
4. Assign each set a *leader*, the most typical set on its prefix posting lists. Partition each leader's sets into
   blocks of bounded size, replicate the leader to each, and search every block with DivideSkip. The sets assigned to
   a block are flagged ``resident``.
5. A set that shares a prefix shingle with another block becomes a *probe* of that block. It searches the block in the
   same way unless its parity bitmap rules out every set there, as happens for texts that only share passages.

When only groups are needed, sets already known to be connected are not compared, so a group of near-duplicates of any
size costs about one search per member. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtally.llm.bitmaps import compute_candidate_mask, parity_bitmaps
from subtally.llm.divide_skip import InvertedIndex
from subtally.llm.frames import (
    shuffle_hash_join,
    map_batches,
    deduplicate_by_key,
    materialize,
    working_tables,
)
from subtally.llm.groups import KeyGroups
from subtally.llm.tokens import (
    RollingHash,
    Words,
    list_column,
    list_values,
    offsets_to_text_indices,
    prefix_sums,
)
from subtally.operators.components import connected_components
from subtally.operators.merge import union_by_name
from subtally.operators.skew import HotKeys, salted_join

# Fraction of the hash range to screen, as a multiple of the largest fraction of unique shingles in a matching set.
_SCREEN_MARGIN = Fraction(3, 2)
# Per-set overhead, in shingles, used when sizing blocks. It bounds the number of tiny sets per block.
_SET_OVERHEAD = 100
_BLOCK = ["leader", "piece"]
_DIGEST = ["high", "low"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and inclusive Jaccard ``threshold``; ``block_shingles`` does not affect results."""

    width: int = 5
    threshold: float = 0.8
    block_shingles: int = 200_000

    def __post_init__(self):
        if not 0 < self.ratio <= 1 or min(self.width, self.block_shingles) < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the sizes positive."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are compared after ASCII lowercasing. A text shorter than the shingle width yields one shingle; a null or
    blank text yields none and matches nothing. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.
    """
    with working_tables(docs.sparkSession) as keep:
        members, results = _join(docs, config, every_link=False)
        roots = connected_components(results, "label", "root").withColumnRenamed(
            "node", "class_id"
        )
        component = F.coalesce("component", "class_id").alias("component_id")
        return keep(
            salted_join(members, roots, ["class_id"], "left").select(
                "doc_id", "n_shingles", component
            )
        )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Each set is identified by its smallest document id. The first DataFrame holds ``class_id``, the larger ``other_id``
    and their ``overlap`` in shingles; the second holds ``doc_id``, ``n_shingles`` and ``class_id``. The number of pairs
    is quadratic in the size of a near-duplicate group. Edge cases are handled as in :func:`find_similar_groups`.
    """
    members, results = _join(docs, config, every_link=True)
    links = results.select("doc_id", F.inline("links")).select(
        F.least("doc_id", "other_id").alias("class_id"),
        F.greatest("doc_id", "other_id").alias("other_id"),
        "overlap",
    )
    return links.distinct(), members


def count_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other similar documents, to the members from :func:`find_similar_pairs`.

    Exact duplicates are included. Links are weighted by class size, so duplicates are never expanded into pairs.
    Blank texts have no links.
    """
    with working_tables(members.sparkSession) as keep:
        sizes = materialize(
            members.groupBy("class_id").agg(F.count("*").alias("documents"))
        )
        edges = materialize(
            links.selectExpr(
                "stack(2, class_id, other_id, other_id, class_id) AS (class_id, other_id)"
            )
        )
        neighbors = salted_join(edges, sizes, ["class_id"]).selectExpr(
            "other_id AS class_id", "documents"
        )
        duplicates = sizes.withColumn("documents", F.col("documents") - 1)
        totals = (
            union_by_name([neighbors, duplicates])
            .groupBy("class_id")
            .agg(F.sum("documents").alias("n_links"))
        )
        return keep(
            salted_join(members, totals, ["class_id"]).select(
                *members.columns, "n_links"
            )
        )


def _join(
    docs: DataFrame, config: SimilarityConfig, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Run the self-join and return the documents with their ``class_id``, and all :func:`_search_blocks` results."""
    docs = deduplicate_by_key(docs)
    with working_tables(docs.sparkSession) as keep:
        members = keep(_screen_candidates(docs, config))
    candidates = shuffle_hash_join(docs, members.filter("suspect"), "semi")
    schema = "doc_id long, size long, shingles array<long>, bitmap array<long>"
    sets = materialize(map_batches(candidates, _whole_sets, schema, width=config.width))

    postings = materialize(_build_prefix_postings(sets, config.ratio))
    hot_keys = KeyGroups(postings, ["shingle"], least_rows=2).hot
    assignments = _add_chunk_id(
        materialize(_assign_leaders(postings, hot_keys)), ["leader"], "piece", config
    )
    block_rows = (
        assignments.select(
            *_BLOCK, F.posexplode(F.array("doc_id", "leader")).alias("seat", "doc_id")
        )
        .groupBy(*_BLOCK, "doc_id")
        .agg((F.min("seat") == 0).alias("resident"))
        .withColumn("label", F.col("doc_id"))
    )
    within_block = materialize(
        _search_blocks(block_rows, sets, _BLOCK, config, every_link, visit=False)
    )

    residents = within_block.filter("resident").select(
        *_BLOCK, "doc_id", F.col("root").alias("label"), "resident"
    )
    probes = materialize(
        _find_cross_block_probes(
            materialize(postings.join(residents, "doc_id")), hot_keys
        )
    )
    if probes.isEmpty():
        return members.drop("suspect"), within_block
    probes = materialize(_add_chunk_id(probes, _BLOCK, "wave", config).drop("size"))
    probes = materialize(
        _hopeful(_replicate_blocks_for_probes(probes, residents), sets, config.ratio)
    )
    if probes.isEmpty():
        return members.drop("suspect"), within_block
    block_rows = _replicate_blocks_for_probes(probes, residents)
    cross_block = materialize(
        _search_blocks(
            block_rows, sets, [*_BLOCK, "wave"], config, every_link, visit=True
        )
    )
    return members.drop("suspect"), within_block.unionByName(cross_block)


def _screen_candidates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's ``n_shingles``, ``class_id`` and ``suspect`` (true for representatives that may match)."""
    ratio = config.ratio
    cutoff = int(min(1, (1 - ratio) * _SCREEN_MARGIN) * (2**64 - 1)) - 2**63
    schema = "doc_id long, n_shingles long, high long, low long, screened array<long>"
    sketches = materialize(
        map_batches(docs, _sketches, schema, width=config.width, cutoff=cutoff)
    )
    # Exact duplicates share a digest, so a shingle seen with only one digest is unique to that set.
    unique_shingles = (
        sketches.select(*_DIGEST, F.explode("screened").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *(
                F.when(F.min(column) == F.max(column), F.min(column)).alias(column)
                for column in _DIGEST
            )
        )
        .dropna()
        .select(*_DIGEST, F.lit(1).alias("unshared"))
    )
    classes = materialize(
        union_by_name(
            [
                sketches.filter("n_shingles > 0").select(*_DIGEST, "doc_id"),
                unique_shingles,
            ]
        )
        .groupBy(*_DIGEST)
        .agg(F.min("doc_id").alias("class_id"), F.count("unshared").alias("unshared"))
    )
    is_candidate = F.expr("class_id <=> doc_id") & _can_reach_threshold(
        F.expr("n_shingles - unshared"), "n_shingles", ratio
    )
    return salted_join(sketches.drop("screened"), classes, _DIGEST, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        is_candidate.alias("suspect"),
    )


def _can_reach_threshold(overlap: Column, size: str, ratio: Fraction) -> Column:
    return overlap * ratio.denominator >= F.col(size) * ratio.numerator


def _build_prefix_postings(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return a posting for each shingle that could be the rarest one its set shares with a similar set.

    The overlap is then bounded by ``rest``, the number of shingles from that position onward, which limits the other
    set's size to ``reach``. The ``typical`` score is the mean log frequency of the set's shingles.
    """
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("length"), "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = salted_join(postings, frequencies, ["shingle"]).select(
        *postings.columns,
        F.row_number().over(frequency_window).cast("long").alias("rest"),
        (F.sum(F.log("length")).over(full_window) / F.col("size")).alias("typical"),
    )
    max_size = F.expr(
        f"rest * {ratio.numerator + ratio.denominator} div {ratio.numerator} - size"
    )
    return (
        ranked.filter(_can_reach_threshold(F.col("rest"), "size", ratio))
        .withColumn("reach", max_size)
        .drop("rest")
    )


def _assign_leaders(postings: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the ``size`` and ``leader`` of each set that shares a prefix shingle with another."""
    best = F.min(F.struct(-F.col("typical"), "doc_id")).alias("best")
    shingle_leaders = (
        postings.groupBy("shingle")
        .agg(best, F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    return (
        salted_join(
            postings.select("shingle", "doc_id", "size"),
            shingle_leaders,
            ["shingle"],
            hot_left=hot,
        )
        .groupBy("doc_id", "size")
        .agg(F.min("best")["doc_id"].alias("leader"))
    )


def _add_chunk_id(
    rows: DataFrame, keys: Sequence[str], name: str, config: SimilarityConfig
) -> DataFrame:
    """Add a column ``name`` that hash-partitions each key's sets into chunks of about one block."""
    n_chunks = F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / config.block_shingles)
    oversized_keys = (
        rows.groupBy(*keys).agg(n_chunks.alias("pieces")).filter("pieces > 1")
    )
    chunk_id = F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1)))
    return salted_join(rows, oversized_keys, keys, "left").select(
        *rows.columns, chunk_id.alias(name)
    )


def _find_cross_block_probes(postings: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the sets that must probe another block, with the target block and their own ``size`` and ``label``.

    Sets with the same label are already connected. On each posting list, sets with the most frequent label do not
    probe, since any link they need is found from the other side.
    """
    size_bounds = [
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    ]
    size_filter = (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("most_reach")
    )
    multi_label_shingles = (
        postings.groupBy("shingle", "label")
        .agg(
            F.count("*").alias("sets"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.max(F.struct("sets", "label"))["label"].alias("main"),
            F.count("*").alias("labels"),
            *size_bounds,
        )
        .filter("labels > 1")
    )
    postings = materialize(
        salted_join(postings, multi_label_shingles, ["shingle"], hot_left=hot).filter(
            size_filter
        )
    )
    block_stats = postings.groupBy("shingle", *_BLOCK).agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
        *size_bounds,
    )
    probe_postings = postings.filter("label != main").select(
        "shingle", "doc_id", "size", "reach", "label", F.struct(*_BLOCK).alias("home")
    )
    needs_probe = (F.struct(*_BLOCK) != F.col("home")) & ~F.col(
        "only_label"
    ).eqNullSafe(F.col("label"))
    probes = salted_join(probe_postings, block_stats, ["shingle"], hot_left=hot).filter(
        needs_probe & size_filter
    )
    return probes.select(*_BLOCK, "doc_id", "size", "label").distinct()


def _replicate_blocks_for_probes(
    visitors: DataFrame, residents: DataFrame
) -> DataFrame:
    """Union each chunk of probes (``wave``) with a replica of its target block's resident sets."""
    replicas = visitors.select(*_BLOCK, "wave").distinct().join(residents, _BLOCK)
    return replicas.unionByName(visitors.withColumn("resident", F.lit(False)))


def _hopeful(seated: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep the probes that pass the bitmap filter for any set in their target block, without shuffling full sets."""
    output_columns = [*_BLOCK, "wave", "doc_id", "label"]

    def filter_probes(rows):
        bitmaps = rows["bitmap"].combine_chunks()
        is_probe = ~rows["resident"].to_numpy()
        return rows.select(output_columns).filter(
            compute_candidate_mask(bitmaps, rows["size"].to_numpy(), is_probe, ratio)
        )

    chunks = shuffle_hash_join(sets.drop("shingles"), seated, "inner").groupBy(
        *_BLOCK, "wave"
    )
    return chunks.applyInArrow(
        filter_probes, ", ".join(f"{name} long" for name in output_columns)
    )


def _search_blocks(
    seated: DataFrame,
    sets: DataFrame,
    keys: Sequence[str],
    config: SimilarityConfig,
    every_link: bool,
    visit: bool,
) -> DataFrame:
    """Self-join each block's sets or, if ``visit`` is true, match its probes against its resident sets.

    Each set is returned with the ``links`` its search found and the ``root`` its label is now connected to. Sets
    connected to their block's leader have the leader as their root.
    """
    columns = [*_BLOCK, "doc_id", "resident", "label"]
    link_type = pa.list_(pa.struct({"other_id": pa.int64(), "overlap": pa.int64()}))
    ratio = config.ratio

    def search_block(rows):
        ids = rows["doc_id"].to_numpy()
        is_resident = rows["resident"].to_numpy()
        rows = rows.take(
            np.lexsort(
                (ids, is_resident if visit else ids != rows["leader"][0].as_py())
            )
        )
        roots, links = _link_sets(
            rows, np.count_nonzero(~is_resident) if visit else 0, ratio, every_link
        )
        return pa.table(
            {name: rows[name] for name in columns}
            | {"root": roots, "links": pa.array(links, link_type)}
        )

    schema = """leader long, piece long, doc_id long, resident boolean, label long, root long,
        links array<struct<other_id: long, overlap: long>>"""
    return (
        shuffle_hash_join(sets.drop("bitmap"), seated, "inner")
        .groupBy(*keys)
        .applyInArrow(search_block, schema)
    )


def _link_sets(
    rows: pa.Table, visitors: int, ratio: Fraction, every_link: bool
) -> tuple[np.ndarray, list[list]]:
    """Match the first ``visitors`` sets against the rest or, if that is 0, each set against all later ones."""
    ids, labels, sizes = (rows[name].to_numpy() for name in ("doc_id", "label", "size"))
    index = InvertedIndex(*list_values(rows["shingles"].combine_chunks()))
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    links = [[] for _ in ids]
    for query in range(visitors or len(ids) - 1):
        min_overlap = -(
            -(sizes + sizes[query])
            * ratio.numerator
            // (ratio.numerator + ratio.denominator)
        )
        eligible = (
            np.minimum(index.shared_sizes, index.shared_sizes[query]) >= min_overlap
        ) & (roots != roots[query])
        eligible[: visitors or query] = False
        if not eligible.any():
            continue
        for candidate, overlap in index.search(
            query, int(min_overlap[eligible].min()), eligible
        ):
            if overlap >= min_overlap[candidate]:
                links[query].append((ids[candidate], overlap))
                if not every_link:
                    merge_mask = (roots == roots[query]) | (roots == roots[candidate])
                    roots[merge_mask], eligible[merge_mask] = (
                        min(roots[query], roots[candidate]),
                        False,
                    )
    return labels[roots], links


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets."""
    words = Words(texts, fold_case=True)
    word_counts = np.diff(words.offsets)
    offsets = prefix_sums(np.maximum(word_counts - width + 1, word_counts > 0))
    text_indices = offsets_to_text_indices(offsets)
    starts = np.arange(len(text_indices)) + (words.offsets - offsets)[text_indices]
    shingles = (
        RollingHash(words.hashes())
        .at(starts, np.minimum(word_counts, width)[text_indices])
        .view(np.int64)
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = np.ones(len(shingles), bool)
    distinct_mask[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[distinct_mask], prefix_sums(distinct_mask)[offsets]


def _sketches(
    batch: pa.RecordBatch, width: int, cutoff: int
) -> Iterator[pa.RecordBatch]:
    shingles, offsets = build_shingle_sets(batch["text"], width)
    sample_mask = shingles <= cutoff
    digests = b"".join(map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1])))
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            **dict(zip(_DIGEST, np.frombuffer(digests, np.int64).reshape(-1, 2).T)),
            "screened": list_column(
                shingles[sample_mask], prefix_sums(sample_mask)[offsets]
            ),
        }
    )


def _whole_sets(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    shingles, offsets = build_shingle_sets(batch["text"], width)
    sets = list_column(shingles, offsets)
    bitmaps = parity_bitmaps(shingles, offsets)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": np.diff(offsets),
            "shingles": sets,
            "bitmap": bitmaps,
        }
    )
