"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

When all sets are sorted in the same rarest-first order, two similar sets must share a token in their
short *prefixes*. Documents are therefore joined on prefix tokens, and a candidate pair must pass three
filters before its full sets are fetched and verified, once per pair:

- length: the smaller set must be large enough;
- position: enough tokens must remain after the shared one;
- suffix: with both suffixes hashed into the same buckets, their histograms must overlap enough.

Exact duplicates are first reduced to one representative. To limit skew, documents that share a hot token
are not all paired up: each is compared with one pivot document, and then only with documents outside its
connected component. That step splits each group into tiles and runs the filters within each pair of
tiles, so only the surviving candidates are emitted. Sets are compared by 64-bit shingle fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.llm.arrays import (
    binary_array,
    changes,
    flatten_strings,
    lengths_to_offsets,
    segment_ids,
    ranges,
    find_runs,
    segment_sums,
)
from seismark.llm.frames import (
    join_doc_column,
    select_id_and_text,
    deduplicate_by_id,
    unique_column_name,
    with_batch_columns,
    materialize,
)
from seismark.llm.shingles import (
    CELL_BITS,
    rank_by_rarity,
    compute_rarity_levels,
    shingle_sets,
)
from seismark.llm.texts import bounded_slices, byte_lengths, rebatch_by_bytes
from seismark.operators.components import connected_components
from seismark.operators.keys import join_lookup, filter_by_keys
from seismark.session import empty_dataframe

# A token is hot if it appears in the prefixes of more than this many documents.
HOT_TOKEN_THRESHOLD = 24
TILE = 256

_PAIR_SCHEMA = "a long, b long"
_SKETCH_SCHEMA = (
    "doc_id long, size long, digest binary, prefix array<long>, parts binary"
)
_TOKENS_PER_PART = 4
_SATURATED_PART_COUNT = 255
_MAX_SUFFIX_PARTS = 512
_PAIRS_PER_BATCH = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match when ``100 * intersection >= percent * union`` for their ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        return np.minimum(size, size + (-self.percent * size) // 100 + 1)

    def reached(self, overlap, size, other_size):
        """Return whether ``overlap`` meets the threshold for these set sizes. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    cell_bits: int = CELL_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns one row per id with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the cluster.

    Words are split on spaces and U+0009 to U+000D, and only A to Z are lowercased. A text shorter than
    a shingle forms a single shingle. A text with no words matches nothing, not even another such text.
    Rows are deduplicated by id, and rows with a null id are ignored. ``cell_bits`` sizes the shingle
    count table and does not affect the result.
    """
    texts = select_id_and_text(
        deduplicate_by_id(docs, id_column, text_column), id_column, text_column
    )
    join = _SimilarityJoin(texts, similarity, cell_bits)
    components = materialize(
        connected_components(join.first_links.select("a", "b")), "components"
    )
    # Verifying each document's best candidate first merges most components, leaving few pairs for the full pass.
    for likeliest_only in (True, False):
        candidates = join.candidates_between(components, likeliest_only)
        if candidates.isEmpty():
            break
        new_edges = materialize(join.verify_untried(candidates), "links")
        if not new_edges.isEmpty():
            known_edges = components.selectExpr("node AS a", "component AS b").filter(
                "a != b"
            )
            components = materialize(
                connected_components(known_edges.union(new_edges.select("a", "b"))),
                "components",
            )
    lookup = components.selectExpr("node AS class_id", "component")
    return join_lookup(join.members, lookup, ["class_id"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component, class_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    cell_bits: int = CELL_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's exact-duplicate class.

    The pairs have class ids ``a < b`` and their ``jaccard`` similarity. The class members have ``doc_id``,
    ``n_shingles`` and ``class_id``, the smallest id with the same set. A group of n near-duplicates yields
    about n^2/2 pairs, so prefer ``cluster_documents`` when only the clusters are needed.
    """
    texts = select_id_and_text(
        deduplicate_by_id(docs, id_column, text_column), id_column, text_column
    )
    join = _SimilarityJoin(texts, similarity, cell_bits)
    empty_components = join.first_links.selectExpr("a AS node", "b AS component").limit(
        0
    )
    return (
        join.first_links.union(
            join.verify_untried(join.candidates_between(empty_components))
        ),
        join.members,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows with a null id are all kept."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    clusters = cluster_documents(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    temp_column = unique_column_name(docs, "_original")
    flagged = join_doc_column(
        docs,
        id_column,
        clusters.filter("component_id != doc_id"),
        "component_id",
        temp_column,
    )
    return flagged.filter(F.col(temp_column).isNull()).drop(temp_column)


class _SimilarityJoin:
    """Intermediate tables of a similarity join. Construction verifies the non-hot-token pairs and the pivot pairs."""

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig, cell_bits: int):
        self._similarity = similarity
        levels = texts.sparkSession.sparkContext.broadcast(
            compute_rarity_levels(texts, similarity.words, cell_bits)
        )

        def sketch_batches(
            batches: Iterator[pa.RecordBatch], with_sets: bool
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                yield _build_sketches(batch, similarity, levels.value, with_sets)

        sketches = materialize(
            texts.mapInArrow(partial(sketch_batches, with_sets=False), _SKETCH_SCHEMA),
            "sketches",
        )
        non_empty = sketches.filter("size > 0")
        digest_groups = non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("copies")
        )
        representatives = digest_groups.filter("copies > 1").drop("copies")
        members = join_lookup(
            sketches.select("doc_id", "size", "digest"),
            representatives,
            ["digest"],
            "left",
        )
        self.members = materialize(
            members.selectExpr(
                "doc_id", "size AS n_shingles", "coalesce(original, doc_id) AS class_id"
            ),
            "classes",
        )

        deduplicated = filter_by_keys(
            non_empty,
            self.members.filter("class_id != doc_id"),
            ["doc_id"],
            "left_anti",
        )
        postings = deduplicated.selectExpr(
            "doc_id", "size", "posexplode(prefix) AS (place, token)"
        )
        ordered = postings.repartitionByRange("token", "doc_id").sortWithinPartitions(
            "token", "doc_id"
        )
        schema = "a long, b long, token long, size long, place long"
        matches = materialize(
            ordered.mapInArrow(
                partial(_generate_candidates, similarity=similarity), schema
            ),
            "prefix-matches",
        )

        self._tried = (
            matches.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        self._crowds = matches.filter("token IS NOT NULL").selectExpr(
            "token", "a AS doc_id", "size", "place"
        )
        candidates = materialize(
            self._suffix_filter(self._tried, non_empty), "candidates"
        )

        hot_tokens = self._crowds.groupBy("token").count().filter("count > 1")
        hot_doc_ids = join_lookup(
            self._crowds, hot_tokens, ["token"], "left_semi"
        ).select("doc_id")
        needed_ids = materialize(
            candidates.selectExpr("explode(array(a, b)) AS doc_id")
            .union(hot_doc_ids)
            .distinct(),
            "needed",
        )
        needed_texts = filter_by_keys(texts, needed_ids, ["doc_id"])
        self._sets = materialize(
            needed_texts.mapInArrow(
                partial(sketch_batches, with_sets=True),
                f"{_SKETCH_SCHEMA}, shingles binary",
            ),
            "sets",
        )
        self.first_links = materialize(self._verify(candidates, self._sets), "links")

    def candidates_between(
        self, components: DataFrame, likeliest_only: bool = False
    ) -> DataFrame:
        """Return the pairs that share a hot token, span different ``components`` and pass all three filters."""
        labels = components.selectExpr("node AS doc_id", "component")
        labelled = self._crowds.join(labels, "doc_id", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
        # A cross-component pair has at least one document outside the token's largest component. Tokens with the
        # same outside documents form one group (``crowd``), where each document appears once, at its earliest token.
        cross_component_tokens = (
            labelled.groupBy("token", "component")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("bit_xor(xxhash64(doc_id)) AS members"),
            )
            .groupBy("token")
            .agg(
                F.expr("max(struct(size, component, members)) AS most"),
                F.expr("bit_xor(members) AS members"),
                F.expr("count(*) AS components"),
            )
            .filter("components > 1")
            .selectExpr(
                "token",
                "most.component AS largest",
                "xxhash64(members ^ most.members, largest) AS crowd",
            )
        )
        group_docs = join_lookup(
            labelled, cross_component_tokens, ["token"]
        ).selectExpr("*", "component != largest AS outside")
        group_docs = group_docs.groupBy("crowd", "doc_id", "component", "outside").agg(
            F.min("place").alias("place")
        )
        group_docs = materialize(group_docs, "crowds")
        if group_docs.isEmpty():
            return empty_dataframe(group_docs.sparkSession, _PAIR_SCHEMA)

        tile_counts = group_docs.groupBy("crowd").agg(
            F.ceil(F.count_if("outside") / TILE).alias("asking_tiles"),
            F.ceil(F.count("*") / TILE).alias("tiles"),
        )
        entry = F.struct(
            "crowd", "place", "component", "outside", "asking_tiles", "tiles"
        )
        doc_entries = (
            join_lookup(group_docs, tile_counts, ["crowd"])
            .groupBy("doc_id")
            .agg(F.collect_list(entry).alias("entries"))
        )
        sketches = filter_by_keys(self._sets, group_docs, ["doc_id"]).select(
            "doc_id", "size", "prefix", "parts"
        )
        sketches_with_entries = sketches.join(doc_entries, "doc_id")
        inputs = F.col("parts"), F.col("prefix"), F.col("entries.place")
        entries = (
            with_batch_columns(
                sketches_with_entries,
                "tail array<binary>",
                _suffix_histograms,
                *inputs,
                batch_bytes=2**16,
            )
            .selectExpr("doc_id", "size", "inline(arrays_zip(entries, tail))")
            .selectExpr("doc_id", "size", "tail", "entries.*")
        )

        # Replicate rows so each tile of outside documents (the probe side, ``asks``) is paired with every tile
        # of its group (the build side). Each tile pair (``meeting``) is a separate unit of work.
        probe_keys = "transform(sequence(0L, tiles - 1), tile -> (pmod(hash, asking_tiles) * tiles + tile, true))"
        build_keys = "transform(sequence(0L, asking_tiles - 1), tile -> (tile * tiles + pmod(hash, tiles), false))"
        tiled = entries.withColumn("hash", F.xxhash64("doc_id")).selectExpr(
            "* EXCEPT (hash, asking_tiles, tiles)",
            f"inline(if(outside, concat({probe_keys}, {build_keys}), {build_keys})) AS (meeting, asks)",
        )
        ordered = tiled.repartition("crowd", "meeting").sortWithinPartitions(
            "crowd", "meeting", "asks"
        )
        filter_pairs = partial(
            _filter_tile_pairs,
            similarity=self._similarity,
            likeliest_only=likeliest_only,
        )
        return materialize(
            ordered.mapInArrow(filter_pairs, _PAIR_SCHEMA).distinct(),
            "crowd-candidates",
        )

    def verify_untried(self, pairs: DataFrame) -> DataFrame:
        """Verify the ``pairs`` that have not been checked yet and return those that meet the threshold."""
        new_pairs, self._tried = pairs.join(
            self._tried, ["a", "b"], "left_anti"
        ), self._tried.union(pairs)
        doc_ids = pairs.selectExpr("explode(array(a, b)) AS doc_id")
        return self._verify(new_pairs, filter_by_keys(self._sets, doc_ids, ["doc_id"]))

    def _suffix_filter(self, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
        joined = _join_pair_values(pairs, sketches, F.struct("size", "prefix", "parts"))
        with_bounds = with_batch_columns(
            joined,
            "overlap long",
            _overlap_bounds,
            F.col("x.parts"),
            F.col("x"),
            F.col("y"),
        )
        return self._reaching(with_bounds).select("a", "b")

    def _verify(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        joined = _join_pair_values(pairs, sets, F.struct("size", "shingles"))
        with_overlaps = with_batch_columns(
            joined,
            "overlap long",
            _exact_overlaps,
            F.col("x.shingles"),
            F.col("y.shingles"),
        )
        return self._reaching(with_overlaps).selectExpr(
            "a", "b", "overlap / (x.size + y.size - overlap) AS jaccard"
        )

    def _reaching(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(
            self._similarity.reached(F.col("overlap"), F.col("x.size"), F.col("y.size"))
        )


def _join_pair_values(pairs: DataFrame, table: DataFrame, value: Column) -> DataFrame:
    """Join the ``value`` of ``a`` as ``x`` and that of ``b`` as ``y``. Both joins reuse one shuffle of ``table``."""
    for join_key, alias in (("a", "x"), ("b", "y")):
        pairs = pairs.join(
            table.select(F.col("doc_id").alias(join_key), value.alias(alias)), join_key
        )
    return pairs


def _build_sketches(
    batch: pa.RecordBatch,
    similarity: SimilarityConfig,
    levels: np.ndarray,
    with_sets: bool,
) -> pa.RecordBatch:
    """Compute each text's shingle set digest, prefix, and histogram of suffix tokens over 2^k buckets (``parts``)."""
    shingles, offsets = shingle_sets(batch["text"], similarity.words)
    sizes = np.diff(offsets)
    tokens = rank_by_rarity(shingles, offsets, levels)
    prefix_lengths = similarity.prefix_length(sizes)
    prefixes = tokens[ranges(offsets[:-1], prefix_lengths)]
    suffixes = tokens[ranges(offsets[:-1] + prefix_lengths, sizes - prefix_lengths)]
    doc_idx = segment_ids(sizes - prefix_lengths)

    part_counts = 2 ** np.ceil(np.log2(np.maximum(sizes / _TOKENS_PER_PART, 1))).astype(
        np.int64
    )
    part_offsets = lengths_to_offsets(part_counts)
    parts = np.bincount(
        part_offsets[doc_idx] + (suffixes & (part_counts[doc_idx] - 1)),
        minlength=part_offsets[-1],
    )
    digests = [
        hashlib.blake2b(shingles[start:end], digest_size=16).digest()
        for start, end in zip(offsets, offsets[1:])
    ]
    columns = {
        "doc_id": batch["doc_id"],
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
        ),
        "parts": binary_array(
            np.minimum(parts, _SATURATED_PART_COUNT).astype(np.uint8), part_offsets
        ).cast(pa.binary()),
    }
    if with_sets:
        columns["shingles"] = binary_array(shingles.view(np.uint8), 8 * offsets).cast(
            pa.binary()
        )
    return pa.record_batch(columns)


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that pass the length and position filters, given prefix postings sorted by token.

    A token that is hot, or may span a batch boundary, yields one row per posting instead, paired with a
    pivot: the posting with the fewest rarer tokens, which is therefore closest to the group's shared content.
    """
    for batch in batches:
        doc_id, size, position, token = (
            batch[name].to_numpy() for name in ("doc_id", "size", "place", "token")
        )
        if not len(token):
            continue
        starts, counts = find_runs(changes(token))
        group = segment_ids(counts)
        is_hot = (
            (counts > HOT_TOKEN_THRESHOLD)[group] | (group == 0) | (group == group[-1])
        )

        def passes_filters(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            # The remaining token count never exceeds the smaller set size, so this also applies the length filter.
            return similarity.reached(
                np.minimum(size[x] - position[x], size[y] - position[y]),
                size[x],
                size[y],
            )

        num_preceding = np.where(is_hot, 0, np.arange(len(token)) - starts[group])
        x, y = segment_ids(num_preceding), ranges(starts[group], num_preceding)
        mask = passes_filters(x, y)
        nulls = pa.nulls(int(mask.sum()), pa.int64())
        yield pa.record_batch(
            {
                "a": doc_id[x[mask]],
                "b": doc_id[y[mask]],
                "token": nulls,
                "size": nulls,
                "place": nulls,
            }
        )

        x = np.flatnonzero(is_hot)
        by_position = x[np.lexsort((position[x], group[x]))]
        hot_starts, hot_counts = find_runs(changes(group[x]))
        pivot = np.repeat(by_position[hot_starts], hot_counts)
        paired_id = doc_id[np.where(passes_filters(x, pivot), pivot, x)]
        posting_columns = {
            "token": token[x],
            "size": size[x],
            "place": position[x].astype(np.int64),
        }
        yield pa.record_batch({"a": doc_id[x], "b": paired_id, **posting_columns})


def _suffix_histograms(
    parts: pa.Array, prefixes: pa.Array, places: pa.Array
) -> dict[str, list]:
    """For each prefix position in ``places``, count the tokens per bucket from there to the end of the set."""
    histograms = []
    for packed, prefix, positions in zip(
        parts.to_pylist(), prefixes.to_numpy(False), places.to_pylist()
    ):
        width = min(len(packed), _MAX_SUFFIX_PARTS)
        counts, end, by_position = (
            np.frombuffer(packed, np.uint8)
            .reshape(-1, width)
            .sum(axis=0, dtype=np.int64),
            None,
            {},
        )
        for position in sorted(set(positions), reverse=True):
            counts += np.bincount(prefix[position:end] & width - 1, minlength=width)
            by_position[position], end = (
                np.minimum(counts, _SATURATED_PART_COUNT).astype(np.uint8).tobytes(),
                position,
            )
        histograms.append([by_position[position] for position in positions])
    return {"tail": histograms}


def _filter_tile_pairs(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    likeliest_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the document pairs that pass the filters, given rows sorted by tile pair (``meeting``).

    With ``likeliest_only``, keep only the best candidate for each probe row. The overlap bounds count
    from the shared token onward, so they are valid for the first token that a pair shares.
    """
    for batch in _rebatch_by_group(batches):
        doc_id, size, position, component, is_outside, is_probe = (
            batch[name].to_numpy(False)
            for name in ("doc_id", "size", "place", "component", "outside", "asks")
        )
        starts, counts = find_runs(
            changes(batch["crowd"].to_numpy(), batch["meeting"].to_numpy())
        )
        probe_rows = np.flatnonzero(is_probe)
        tile_pair = segment_ids(counts)[probe_rows]
        build_counts = segment_sums(~is_probe, lengths_to_offsets(counts))[tile_pair]
        for chunk in bounded_slices(build_counts, _PAIRS_PER_BATCH):
            x = np.repeat(probe_rows[chunk], build_counts[chunk])
            y = ranges(starts[tile_pair[chunk]], build_counts[chunk])
            keep = ~is_outside[y] | (component[x] < component[y])
            keep &= similarity.reached(
                np.minimum(size[x] - position[x], size[y] - position[y]),
                size[x],
                size[y],
            )
            x, y = x[keep], y[keep]
            bounds = _suffix_overlap_bounds(batch["tail"], size - position, x, y)
            keep = np.flatnonzero(similarity.reached(bounds, size[x], size[y]))
            if likeliest_only:
                keep = keep[
                    np.lexsort(
                        (-bounds[keep] / (size[x[keep]] + size[y[keep]]), x[keep])
                    )
                ]
                keep = keep[changes(x[keep])]
            pair_ids = doc_id[x[keep]], doc_id[y[keep]]
            yield pa.record_batch(
                {"a": np.minimum(*pair_ids), "b": np.maximum(*pair_ids)}
            )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry the last tile pair of each batch over to the next, so no tile pair is split across batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        last_group_start = np.flatnonzero(
            changes(batch["crowd"].to_numpy(), batch["meeting"].to_numpy())
        )[-1]
        yield batch[:last_group_start]
        carryover = [batch[last_group_start:]]
    yield from carryover


def _suffix_overlap_bounds(
    histograms: pa.Array, suffix_sizes: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Upper-bound the overlap of suffixes ``x`` and ``y`` by bucket. Tokens that overflow a bucket count as shared."""
    widths = byte_lengths(histograms)
    bounds = np.zeros(len(x), np.int64)
    pair_widths = np.minimum(widths[x], widths[y])
    for width in np.flatnonzero(np.bincount(pair_widths)).tolist():
        pairs = np.flatnonzero(pair_widths == width)
        is_used = np.zeros(len(histograms), bool)
        is_used[x[pairs]] = is_used[y[pairs]] = True
        data, offsets = flatten_strings(histograms.filter(is_used))
        merged_counts = segment_sums(
            data.reshape(-1, width).astype(np.int32), offsets // width
        )
        counts = np.minimum(merged_counts, _SATURATED_PART_COUNT).astype(np.uint8)
        row_idx = np.cumsum(is_used) - 1
        overflow = suffix_sizes[is_used] - counts.sum(axis=1, dtype=np.int64)
        for chunk in np.array_split(pairs, len(pairs) * width // 2**20 + 1):
            x_rows = row_idx[x[chunk]]
            y_rows = row_idx[y[chunk]]
            min_counts = np.minimum(
                counts.take(x_rows, axis=0), counts.take(y_rows, axis=0)
            )
            bounds[chunk] = (
                min_counts.sum(axis=1, dtype=np.int32)
                + overflow[x_rows]
                + overflow[y_rows]
            )
    return bounds


def _overlap_bounds(_: pa.Array, xs: pa.Array, ys: pa.Array) -> dict[str, list[int]]:
    def unpack_sketches(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tokens = column.field("prefix").flatten().to_numpy()
        lengths = column.field("prefix").value_lengths().to_numpy()
        prefixes = np.split(tokens, np.cumsum(lengths)[:-1])
        for size, prefix, packed in zip(
            column.field("size").to_pylist(),
            prefixes,
            column.field("parts").to_pylist(),
        ):
            parts = np.frombuffer(packed, np.uint8).astype(np.int64)
            parts[parts == _SATURATED_PART_COUNT] = size
            yield prefix, parts

    return {
        "overlap": [
            _overlap_bound(*x, *y)
            for x, y in zip(unpack_sketches(xs), unpack_sketches(ys))
        ]
    }


def _overlap_bound(
    x: np.ndarray, x_parts: np.ndarray, y: np.ndarray, y_parts: np.ndarray
) -> int:
    """Count shared tokens exactly until either prefix ends, then upper-bound the remaining overlap by bucket."""
    if x[-1] > y[-1]:
        x, x_parts, y, y_parts = y, y_parts, x, x_parts
    cutoff = np.searchsorted(y, x[-1], "right")
    width = min(len(x_parts), len(y_parts))
    x_counts = x_parts.reshape(-1, width).sum(axis=0)
    y_counts = y_parts.reshape(-1, width).sum(axis=0) + np.bincount(
        y[cutoff:] & (width - 1), minlength=width
    )
    return _intersection_size(x, y[:cutoff]) + int(np.minimum(x_counts, y_counts).sum())


def _exact_overlaps(xs: pa.Array, ys: pa.Array) -> dict[str, list[int]]:
    sets = zip(xs.to_pylist(), ys.to_pylist())
    return {
        "overlap": [
            _intersection_size(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
            for x, y in sets
        ]
    }


def _intersection_size(x: np.ndarray, y: np.ndarray) -> int:
    """Count the values of sorted ``y`` that appear in sorted ``x``. ``x`` must not be empty."""
    return int(np.count_nonzero(x.take(np.searchsorted(x, y), mode="clip") == y))
