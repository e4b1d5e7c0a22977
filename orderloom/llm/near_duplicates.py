"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketch registers, verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated to the lowest id, regardless of how many there are.
2. Registers are split into bands. Documents that match on a band share a bucket.
3. Oversized buckets are pruned in linear time without losing any edges. Documents with too many unique shingles,
   such as pages that share only boilerplate, are removed. Each remaining document is compared with one hub, so a
   large cluster of near duplicates becomes one known group that needs no internal comparisons.
4. All other pairs in a bucket are compared in cells of two tiles, so no task holds more than a few hundred
   documents. The joint estimate of two sketches filters out most pairs; only documents in a remaining candidate pair
   are joined to their texts. Each cell emits a spanning forest of its edges rather than every matching pair.
5. The groups are the connected components of the resulting graph.

Nothing is capped. Work is quadratic only in the bucket members that are neither pruned nor in its largest group.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from orderloom.llm.arrays import (
    from_lists,
    from_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64_hash,
    iter_sorted_groups,
    to_lists,
)
from orderloom.llm.set_sketch import JointEstimate, SetSketcher
from orderloom.llm.text import (
    hash_strings,
    split_words,
    iter_text_slices,
    sanitize_text,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import matching, prepare_for_skew_join
from orderloom.sources.scratch import materialize

_ASKS, _ANSWERS = 1, 2
_CANDIDATES_SCHEMA = "cell long, doc_id long, group long, partners array<long>"
_PAIRS_PER_BATCH = 4096
_SHINGLES_PER_SHARD = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Two texts match if the Jaccard similarity of their word shingle sets is at least `threshold`.

    Each band has `band_rows` registers. The number of bands is chosen so that a pair exactly at the threshold shares
    no band with probability at most `miss_rate`. Buckets are split into tiles of about `tile` documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 2e-7
    tile: int = 256

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an exact fraction."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log(max(1 - self.threshold**self.band_rows, self.miss_rate))
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `width` words produces a
    single shingle of all its words, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Append zeros to each text to keep shingles from spanning texts and to pad short ones.
    hashes = np.insert(
        hash_strings(words.distinct)[words.codes],
        np.repeat(words.offsets[1:], width),
        0,
    )
    shingles = np.zeros(len(hashes) - width + 1, np.uint64)
    for pos, weight in enumerate(splitmix64_hash(np.arange(1, width + 1)) | 1):
        shingles += hashes[pos : pos + len(shingles)] * weight
    shingles = splitmix64_hash(shingles)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    mask = np.zeros(len(shingles), bool)
    for start, stop in zip(starts.tolist(), stops.tolist()):
        shingles[start:stop].sort()
        mask[start:stop] = True
    mask[1:] &= ~mask[:-1] | (shingles[1:] != shingles[:-1])
    return shingles[mask], np.append(lengths_to_offsets(mask)[starts], mask.sum())


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs` (doc_id, text), where `component_id` is
    the lowest id in the document's connected component.

    Null texts and texts with no words never match. Neither do rows with a null id, whose component is null.
    Each id must identify a single text; duplicate rows are preserved in the result. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    sketches = materialize(_compute_sketches(texts, similarity))
    eligible = sketches.filter(col("fingerprint").isNotNull())
    deduped = eligible.groupBy("fingerprint").agg(
        F.min(struct("doc_id", "n_shingles", "registers")).alias("first")
    )
    canonical = materialize(deduped.select("fingerprint", "first.*"))

    members = materialize(_find_shared_buckets(canonical, similarity))
    texts = materialize(matching(texts.dropDuplicates(["doc_id"]), members, ["doc_id"]))

    def find_edges(cells: DataFrame) -> DataFrame:
        candidates = _map_cells(
            cells.join(canonical.drop("fingerprint"), "doc_id"),
            _filter_candidates,
            similarity,
            _CANDIDATES_SCHEMA,
        )
        return materialize(
            _map_cells(
                candidates.join(texts, "doc_id"),
                _verify_candidates,
                similarity,
                "doc_id long, partner long",
            )
        )

    large, small = members.filter(col("size") > similarity.tile), members.filter(
        col("size") <= similarity.tile
    )
    if large.isEmpty():
        edges = find_edges(
            _build_bucket_cells(small.withColumn("group", col("doc_id")))
        )
    else:
        large_bucket_docs = materialize(
            matching(texts.join(canonical, "doc_id"), large, ["doc_id"]).drop(
                "registers"
            )
        )
        large = materialize(
            large.join(
                _find_isolated_docs(large_bucket_docs, similarity),
                "doc_id",
                "left_anti",
            )
        )
        hub_edges = find_edges(_build_hub_cells(large, similarity.tile))
        small, large = (_with_known_groups(df, hub_edges) for df in (small, large))
        edges = find_edges(
            _build_bucket_cells(small).union(_build_tiled_cells(large, similarity.tile))
        ).union(hub_edges)

    components = connected_components(edges).select(
        col("node").alias("doc_id"), "group_id"
    )
    labels = canonical.join(components, "doc_id", "left").select(
        "fingerprint", coalesce("group_id", "doc_id")
    )
    labelled = eligible.join(labels.toDF("fingerprint", "component_id"), "fingerprint")
    ineligible = sketches.filter(col("fingerprint").isNull()).select(
        "doc_id", "n_shingles", "doc_id"
    )
    return labelled.select("doc_id", "n_shingles", "component_id").union(ineligible)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each group, with all its columns. Rows with a null id are all kept."""
    canonical = find_near_duplicate_groups(docs, similarity).filter(
        col("doc_id") == col("component_id")
    )
    return docs.filter(col("doc_id").isNull()).unionByName(
        matching(docs.dropDuplicates(["doc_id"]), canonical, ["doc_id"])
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit `fingerprint` and sketch `registers` of each document's shingle set.

    The fingerprint is null for documents that can't be matched because they have no shingles or no id.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = SetSketcher(similarity.bands * similarity.band_rows)
        for batch in batches:
            for rows, chunk in iter_text_slices(batch["text"]):
                doc_ids, (shingles, offsets) = batch["doc_id"][
                    rows
                ], compute_shingle_sets(chunk, similarity.shingle_words)
                ineligible = (np.diff(offsets) == 0) | doc_ids.is_null().to_numpy(
                    zero_copy_only=False
                )
                fingerprints = [
                    xxhash.xxh3_128_digest(hashes)
                    for hashes in np.split(shingles, offsets[1:-1])
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "n_shingles": np.diff(offsets),
                        "fingerprint": pa.array(
                            fingerprints, pa.binary(), mask=ineligible
                        ),
                        "registers": [
                            row.tobytes() for row in sketcher.sketch(shingles, offsets)
                        ],
                    }
                )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, n_shingles long, fingerprint binary, registers binary",
    )


def _find_shared_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `bucket`, `band`, `doc_id` and the bucket `size` for LSH buckets with at least two documents."""
    band_bytes = 2 * similarity.band_rows
    bands = sketches.select(
        "doc_id", "registers", explode(lit(list(range(similarity.bands)))).alias("band")
    )
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket.alias("bucket"), "band", "doc_id")
    sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return members.join(prepare_for_skew_join(sizes), "bucket")


def _find_isolated_docs(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ids of documents with too many unique shingles to match any other document in `docs`.

    Shingles are counted in shards of bounded size. Each slice of texts emits every distinct shingle once, along
    with the id of its document if only one document in the slice contains it.
    """
    numerator, denominator = similarity.ratio
    num_shards = math.ceil(
        docs.agg(F.sum("n_shingles")).first()[0] / _SHINGLES_PER_SHARD
    )

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                shingles, offsets = compute_shingle_sets(
                    texts, similarity.shingle_words
                )
                distinct, first_idx, counts = np.unique(
                    shingles, return_index=True, return_counts=True
                )
                doc_ids = batch["doc_id"][rows].take(
                    pa.array(
                        offsets_to_parent_indices(offsets)[first_idx], mask=counts > 1
                    )
                )
                shard_ids, sizes = np.unique(
                    (distinct >> 32) * num_shards >> 32, return_counts=True
                )
                columns = (
                    to_lists(values, lengths_to_offsets(sizes))
                    for values in (distinct.view(np.int64), doc_ids)
                )
                yield pa.record_batch(
                    [shard_ids.view(np.int64), *columns],
                    ["shard", "shingles", "holders"],
                )

    def count_unique_shingles(shard: pa.Table) -> pa.Table:
        _, first_idx, counts = np.unique(
            from_lists(shard["shingles"])[0], return_index=True, return_counts=True
        )
        counts_by_doc = (
            pc.list_flatten(shard["holders"])
            .take(first_idx[counts == 1])
            .drop_null()
            .value_counts()
        )
        return pa.table(counts_by_doc.flatten(), ["doc_id", "own"])

    sharded = docs.select("doc_id", "text").mapInArrow(
        shard_shingles, "shard long, shingles array<long>, holders array<long>"
    )
    partial_counts = sharded.groupBy("shard").applyInArrow(
        count_unique_shingles, "doc_id long, own long"
    )
    totals = (
        partial_counts.groupBy("doc_id")
        .agg(F.sum("own").alias("own"))
        .join(docs, "doc_id")
    )
    return totals.filter(
        denominator * (col("n_shingles") - col("own")) < numerator * col("n_shingles")
    ).select("doc_id")


def _with_known_groups(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Add a `group` column with the id of the hub that a document matched, defaulting to its own id."""
    grouped = members.join(hub_edges.toDF("group", "doc_id"), "doc_id", "left")
    return grouped.withColumn("group", coalesce("group", "doc_id"))


def _build_cells(
    members: DataFrame, key_cols: Sequence[Column | str], role: Column
) -> DataFrame:
    """Build rows for `_filter_candidates`, which compares each `_ASKS` row with each `_ANSWERS` row in a `cell`.

    Pairs in the same `group` are skipped because they are already known to be connected. Pairs that match on a band
    before `band` are also skipped because that band's bucket handles them.
    """
    return members.select(
        xxhash64(*key_cols).alias("cell"), "band", "doc_id", "group", role.alias("role")
    )


def _build_bucket_cells(members: DataFrame) -> DataFrame:
    return _build_cells(members, ["bucket"], lit(_ASKS | _ANSWERS))


def _build_hub_cells(members: DataFrame, tile_size: int) -> DataFrame:
    """Pair each document with one hub: the member of its buckets with the highest count of oversized buckets."""
    centrality = members.groupBy("doc_id").agg(count("*").alias("buckets"))
    ranked = members.join(centrality, "doc_id").select(
        "bucket", struct("buckets", "doc_id").alias("hub")
    )
    candidate_hubs = members.join(
        prepare_for_skew_join(ranked.groupBy("bucket").agg(F.max("hub").alias("hub"))),
        "bucket",
    )
    assignments = materialize(
        candidate_hubs.groupBy("doc_id").agg(F.max("hub")["doc_id"].alias("hub"))
    )
    tile_counts = assignments.groupBy("hub").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    spokes = assignments.join(prepare_for_skew_join(tile_counts), "hub").select(
        "hub",
        pmod(xxhash64("doc_id"), "tiles").alias("tile"),
        "doc_id",
        lit(_ANSWERS).alias("role"),
    )
    hubs = tile_counts.select(
        "hub", explode(sequence(lit(0), col("tiles") - 1)), "hub", lit(_ASKS)
    )
    rows = spokes.union(hubs).withColumns({"band": lit(0), "group": col("doc_id")})
    return _build_cells(rows, ["hub", "tile"], col("role"))


def _build_tiled_cells(members: DataFrame, tile_size: int) -> DataFrame:
    """Build a cell for each pair of tiles in a bucket.

    The bucket's largest group occupies the last tiles, which don't need to be compared with each other.
    """
    group_sizes = members.groupBy("bucket", "group").count()
    stats = group_sizes.groupBy("bucket").agg(
        F.sum("count").alias("members"),
        F.max(struct("count", "group")).alias("largest"),
    )
    pending_tiles = ceil((col("members") - col("largest.count")) / tile_size)
    resolved_tiles = ceil(col("largest.count") / tile_size)
    in_largest = col("group") == col("largest.group")
    doc_hash = xxhash64("doc_id")
    tile = when(in_largest, pending_tiles + pmod(doc_hash, resolved_tiles)).otherwise(
        pmod(doc_hash, pending_tiles)
    )
    other_tiles = sequence(
        lit(0),
        when(in_largest, pending_tiles).otherwise(pending_tiles + resolved_tiles) - 1,
    )
    rows = (
        members.join(prepare_for_skew_join(stats), "bucket")
        .filter(pending_tiles > 0)
        .withColumn("other", explode(other_tiles))
    )
    other_tile = col("other")
    role = (
        when(tile < other_tile, _ASKS)
        .when(tile > other_tile, _ANSWERS)
        .otherwise(_ASKS | _ANSWERS)
    )
    return _build_cells(
        rows, ["bucket", least(tile, other_tile), greatest(tile, other_tile)], role
    )


def _map_cells(
    df: DataFrame, func: Callable, similarity: SimilarityConfig, schema: str
) -> DataFrame:
    """Apply `func` to partitions sorted by cell. Output batches are combined because there are many tiny cells."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(pa.concat_batches, batched(func(batches, similarity), 64))

    return (
        df.repartition("cell")
        .sortWithinPartitions("cell", "doc_id")
        .mapInArrow(process_partition, schema)
    )


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the documents of candidate pairs that pass the sketch filter. The `_ASKS` side lists its `partners`."""
    weights = splitmix64_hash(np.arange(1, similarity.band_rows + 1))
    for cell in iter_sorted_groups(batches, "cell"):
        ids, groups, roles, sizes = (
            cell[name].to_numpy() for name in ("doc_id", "group", "role", "n_shingles")
        )
        registers = from_strings(cell["registers"])[0].view("<u2").reshape(len(ids), -1)
        pair_mask = np.outer(roles & _ASKS, roles & _ANSWERS).astype(bool) & (
            groups[:, None] != groups
        )
        pair_mask &= ~pair_mask.T | (ids[:, None] < ids)
        earlier_bands = (
            registers.reshape(len(ids), -1, len(weights))[:, : cell["band"][0].as_py()]
            @ weights
        ).T.copy()
        pair_mask &= ~(earlier_bands[:, :, None] == earlier_bands[:, None, :]).any(
            axis=0
        )
        pairs = np.argwhere(pair_mask)
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            left, right = pairs[start : start + _PAIRS_PER_BATCH].T
            estimate = JointEstimate(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            pair_mask[left, right] = estimate.may_reach(similarity.threshold)
        if pair_mask.any():
            partners = to_lists(
                ids[np.nonzero(pair_mask)[1]], lengths_to_offsets(pair_mask.sum(axis=1))
            )
            candidates = cell.select(["cell", "doc_id", "group"]).append_column(
                "partners", partners
            )
            yield candidates.filter(pair_mask.any(axis=0) | pair_mask.any(axis=1))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact Jaccard similarity and yield the edges that merge two groups in a cell."""
    numerator, denominator = similarity.ratio
    with_sets = (
        batch[rows]
        .drop_columns("text")
        .append_column(
            "set", to_lists(*compute_shingle_sets(texts, similarity.shingle_words))
        )
        for batch in batches
        for rows, texts in iter_text_slices(batch["text"])
    )
    for cell in iter_sorted_groups(with_sets, "cell"):
        ids = cell["doc_id"].to_numpy()
        groups = cell["group"].to_numpy().copy()
        (shingles, set_offsets), (partners, offsets) = from_lists(
            cell["set"]
        ), from_lists(cell["partners"])
        sets = np.split(shingles, set_offsets[1:-1])
        edges = []
        for left, right in zip(
            offsets_to_parent_indices(offsets).tolist(),
            np.searchsorted(ids, partners).tolist(),
        ):
            if groups[left] != groups[right]:
                merged = np.sort(
                    np.concatenate([sets[left], sets[right]]), kind="stable"
                )
                intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
                if denominator * intersection_size >= numerator * (
                    len(merged) - intersection_size
                ):
                    groups[groups == groups[right]] = groups[left]
                    edges.append((left, right))
        if edges:
            yield pa.record_batch(
                list(ids[np.array(edges).T]), names=["doc_id", "partner"]
            )
