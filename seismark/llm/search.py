"""Exact top-k BM25 search over K^2-treaps of the term-document matrix.

Documents are indexed within their existing partitions, in shards of bounded size. A shard's matrix has
one row per term and one column per document, and stores *impacts*: the query-independent part of a BM25
score. A query traverses the treap for all of its terms at once. The weighted sum of their cells' maxima
is an upper bound on the scores in a range of documents, so the ranges with the highest bounds are split
first, and any range that cannot beat the query's k-th best hit is pruned.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and are compared
bytewise. Let N be the number of documents with at least one term, and L their total term count. A term
with document frequency df has weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``. Everything else uses
integer arithmetic, so scores and ties are reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismark.llm import saved
from seismark.llm.arrays import (
    changes,
    lengths_to_offsets,
    segment_ids,
    find_runs,
    segment_sums,
)
from seismark.llm.frames import (
    select_id_and_text,
    iter_item_blocks,
    deduplicate_by_id,
    shared,
    text_bytes,
    materialize,
)
from seismark.llm.texts import (
    TextBuffer,
    bounded_slices,
    byte_lengths,
    rebatch_by_bytes,
)
from seismark.llm.treap import (
    COLUMNS,
    HEIGHT,
    K2Treap,
    TraversalState,
    build_treap_nodes,
)
from seismark.session import empty_dataframe

_SHARD_SCHEMA = "first_doc long, terms binary, documents binary, nodes binary"
_HIT_SCHEMA = "item_id long, doc_id long, score long"
_RANKED_SCHEMA = "item_id long, rank int, doc_id long, score long"

# Each shard is a multi-megabyte row, so Parquet row groups must be flushed every few rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}

# One in this many shards is searched first. The resulting score thresholds prune most ranges in the rest.
_WARMUP_COUNT = 16
_TERMS_PER_BATCH = 2048


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with k1 in tenths and b in percent.

    A term with frequency tf in a document of n terms has impact ``10^9 tf div (1000 tf + k1 m)``,
    where ``m = 100 - b + (b n N div L)``.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b must be from 0 to 100 percent"
            )

    def dampings(
        self, lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return ``k1 m`` for each document length, using Python ints to avoid int64 overflow on large corpora."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * num_docs) // total_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)


@dataclass(frozen=True)
class SearchIndex:
    """The index ``shards`` of a corpus, with its total counts of ``documents`` and ``terms``."""

    shards: DataFrame
    documents: int
    terms: int

    def search(
        self, items: DataFrame, k: int = 10, *, block_bytes: int = 2**21
    ) -> DataFrame:
        """Return the top ``k`` documents (``rank``, ``doc_id``, ``score``) for each item (``item_id``, ``text``).

        The score is the sum of weight times impact over the item's distinct terms. Only positive scores are
        returned, so an item with null, empty or out-of-vocabulary text produces no rows. Ties are broken by
        the smaller id. Items are deduplicated by ``item_id``, including null, keeping the maximum text. Other
        columns are dropped. Items are broadcast one block at a time, sized by ``block_bytes``.
        """
        if k < 1:
            raise ValueError("At least one document must be asked for")
        distinct_items = items.groupBy(
            F.col("item_id").cast("long").alias("item_id")
        ).agg(F.max(text_bytes("text")).alias("text"))
        ranked = [
            self._search_block(block, k)
            for block in iter_item_blocks(distinct_items, block_bytes, row_bytes=16 * k)
        ]
        return reduce(
            DataFrame.union, ranked, empty_dataframe(items.sparkSession, _RANKED_SCHEMA)
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder without collecting the shards to the driver."""
        corpus_stats = {"documents": self.documents, "terms": self.terms}
        saved.write(
            path, "search-index", self.shards, corpus_stats, **_SMALL_ROW_GROUP_OPTIONS
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SearchIndex:
        """Load a saved index. Searching it does not require the source documents."""
        shards, corpus_stats = saved.read(spark, path, "search-index")
        return cls(shards, **corpus_stats)

    def _search_block(self, items: pa.Table, k: int) -> DataFrame:
        spark = self.shards.sparkSession
        matrix = _TermDocumentMatrix.of(items["text"].combine_chunks())
        block = {
            "item_ids": items["item_id"].combine_chunks(),
            "vocabulary": matrix.vocabulary,
            "weights": self._weights(matrix.vocabulary),
            "item": matrix.text,
            "term": matrix.term,
        }

        def find_top_hits(
            shards: DataFrame, floors: np.ndarray, previous_hits: DataFrame
        ) -> DataFrame:
            rank = F.row_number().over(
                Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
            )
            with shared(spark, block | {"floors": floors}) as queries:
                hits = shards.mapInArrow(
                    partial(_search_shards, queries=queries, k=k), _HIT_SCHEMA
                )
                ranked = hits.union(previous_hits.drop("rank")).select(
                    "item_id", rank.alias("rank"), "doc_id", "score"
                )
                return materialize(ranked.filter(F.col("rank") <= k), "hits")

        is_warmup = F.pmod(F.xxhash64("first_doc"), F.lit(_WARMUP_COUNT)) == 0
        warmup_hits = find_top_hits(
            self.shards.filter(is_warmup),
            np.ones(len(items), np.int64),
            empty_dataframe(spark, _RANKED_SCHEMA),
        )
        kth_scores = dict(
            warmup_hits.filter(F.col("rank") == k).select("item_id", "score").collect()
        )
        floors = np.array(
            [kth_scores.get(item_id, 1) for item_id in items["item_id"].to_pylist()]
        )
        return find_top_hits(self.shards.filter(~is_warmup), floors, warmup_hits)

    def _weights(self, vocabulary: pa.Array) -> np.ndarray:
        """Compute each term's IDF weight across all shards, reading only their term dictionaries."""
        with shared(self.shards.sparkSession, vocabulary) as query_terms:
            counts = self.shards.select("terms").mapInArrow(
                partial(_document_frequencies, asked=query_terms), "term long, df long"
            )
            totals = counts.groupBy("term").agg(F.sum("df").alias("df")).toArrow()
        weights = np.zeros(len(vocabulary), np.int64)
        weights[totals["term"].to_numpy()] = [
            math.floor(1000 * math.log((2 * self.documents + 2) / (2 * doc_freq + 1)))
            for doc_freq in totals["df"].to_pylist()
        ]
        return weights


def build_index(
    docs: DataFrame,
    scoring: Bm25 = Bm25(),
    *,
    shard_bytes: int = 6 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SearchIndex:
    """Index all terms in ``docs`` and materialize the index in the shared folder. No text is shuffled.

    A shard covers at most ``shard_bytes`` of text, or a single larger document; shard size does not affect
    results. Documents with null, empty or termless text never match and are excluded from corpus statistics.
    Rows are deduplicated by id, and rows with a null id are dropped.
    """
    texts = select_id_and_text(
        deduplicate_by_id(docs, id_column, text_column), id_column, text_column
    )

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            lengths = TextBuffer.of(batch["text"]).terms().counts
            yield pa.record_batch(
                {"documents": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}
            )

    batch_stats = texts.select("text").mapInArrow(
        compute_batch_stats, "documents long, terms long"
    )
    num_docs, total_terms = batch_stats.agg(
        *(F.zeroifnull(F.sum(name)) for name in batch_stats.columns)
    ).first()

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Apply a minimum size per text so that a shard never has more documents than a treap has columns.
            padded_sizes = np.maximum(
                byte_lengths(batch["text"]), shard_bytes // COLUMNS + 1
            )
            for rows in bounded_slices(padded_sizes, shard_bytes):
                yield from _build_shard(
                    batch[rows].sort_by("doc_id"), scoring, num_docs, total_terms
                )

    return SearchIndex(
        materialize(
            texts.mapInArrow(build_shards, _SHARD_SCHEMA),
            "index",
            **_SMALL_ROW_GROUP_OPTIONS,
        ),
        num_docs,
        total_terms,
    )


class _TermDocumentMatrix(NamedTuple):
    """A sparse matrix of sorted, distinct (``text``, ``term``) pairs, with their ``counts`` and the text ``lengths``."""

    vocabulary: pa.Array
    text: np.ndarray
    term: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TermDocumentMatrix:
        terms = TextBuffer.of(texts).ascii_lower().terms()
        encoded = terms.spellings().dictionary_encode()
        pairs = np.sort(segment_ids(terms.counts) << 32 | encoded.indices.to_numpy())
        run_starts, counts = find_runs(changes(pairs))
        return cls(
            encoded.dictionary,
            pairs[run_starts] >> 32,
            pairs[run_starts] & 0xFFFFFFFF,
            counts,
            terms.counts,
        )


def _build_shard(
    batch: pa.RecordBatch, scoring: Bm25, num_docs: int, total_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shard for a batch of documents sorted by id, or nothing if they contain no terms."""
    matrix = _TermDocumentMatrix.of(batch["text"])
    if not len(matrix.term):
        return
    impacts = (
        10**9
        * matrix.counts
        // (
            1000 * matrix.counts
            + scoring.dampings(matrix.lengths, num_docs, total_terms)[matrix.text]
        )
    )
    # Order terms by document frequency: grouping rare terms makes their cells empty out early in a traversal.
    doc_freqs = np.bincount(matrix.term)
    by_frequency = np.argsort(doc_freqs, kind="stable")
    parts = {
        "terms": {
            "term": matrix.vocabulary.take(by_frequency),
            "df": doc_freqs[by_frequency],
        },
        "documents": {"doc_id": batch["doc_id"]},
        "nodes": build_treap_nodes(
            np.argsort(by_frequency)[matrix.term], matrix.text, impacts
        ),
    }
    yield pa.record_batch(
        {
            "first_doc": batch["doc_id"][:1],
            **{name: [_serialize_columns(columns)] for name, columns in parts.items()},
        }
    )


def _serialize_columns(columns: Mapping[str, object]) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


def _lookup_term_rows(vocabulary: pa.Array, terms: pa.RecordBatch) -> np.ndarray:
    """Return each term's row index in a shard, or -1 if it is absent."""
    return (
        pc.index_in(vocabulary, terms["term"]).fill_null(-1).to_numpy().astype(np.int64)
    )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch], asked: Broadcast
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(asked.value), np.int64)
    for batch in batches:
        for terms in map(_deserialize_batch, batch["terms"]):
            rows = _lookup_term_rows(asked.value, terms)
            totals += np.where(rows >= 0, terms["df"].to_numpy()[rows], 0)
    yield pa.record_batch({"term": np.flatnonzero(totals), "df": totals[totals > 0]})


class _TopK:
    """The running top ``k`` documents for each item, subject to its minimum score in ``floors``."""

    def __init__(self, floors: np.ndarray, k: int):
        # Empty slots hold floor - 1 and win every tie, so only a score of at least the floor can fill one.
        self._floors = floors
        self._scores = np.repeat(floors[:, None] - 1, k, axis=1)
        self._doc_ids = np.full(self._scores.shape, np.iinfo(np.int64).min)

    def admit(
        self, item: np.ndarray, doc_id: np.ndarray, score: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the documents that would enter their item's top k."""
        kth_score = self._scores[item, -1]
        return (score > kth_score) | (score == kth_score) & (
            doc_id < self._doc_ids[item, -1]
        )

    def enter(self, item: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        updated_items = np.unique(item)
        k = self._scores.shape[1]
        item = np.append(item, np.repeat(updated_items, k))
        doc_id = np.append(doc_id, self._doc_ids[updated_items])
        score = np.append(score, self._scores[updated_items])
        order = np.lexsort((doc_id, -score, item))
        top_indices = order[
            np.searchsorted(item[order], updated_items)[:, None] + np.arange(k)
        ]
        self._doc_ids[updated_items], self._scores[updated_items] = (
            doc_id[top_indices],
            score[top_indices],
        )

    def hits(self, item_ids: pa.Array) -> pa.RecordBatch:
        is_filled = self._scores >= self._floors[:, None]
        return pa.record_batch(
            {
                "item_id": item_ids.take(is_filled.nonzero()[0]),
                "doc_id": self._doc_ids[is_filled],
                "score": self._scores[is_filled],
            }
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k hits for one partition. Hits from earlier shards are used to prune later ones."""
    block = queries.value
    top_k = _TopK(block["floors"], k)
    for batch in batches:
        for shard in zip(batch["terms"], batch["documents"], batch["nodes"]):
            terms, documents, nodes = map(_deserialize_batch, shard)
            treap = K2Treap(*(column.to_numpy() for column in nodes.columns))
            doc_ids = documents[0].to_numpy()
            rows = _lookup_term_rows(block["vocabulary"], terms)[block["term"]]
            weights = block["weights"][block["term"]]
            can_score = (rows >= 0) & (weights > 0)
            item = block["item"][can_score]
            rows = rows[can_score]
            weights = weights[can_score]
            _, counts = find_runs(changes(item))
            offsets = lengths_to_offsets(counts)
            for group in bounded_slices(counts, _TERMS_PER_BATCH):
                term_slice = slice(offsets[group.start], offsets[group.stop])
                _best_first_search(
                    treap,
                    doc_ids,
                    item[term_slice],
                    rows[term_slice],
                    weights[term_slice],
                    top_k,
                )
    yield top_k.hits(block["item_ids"])


def _best_first_search(
    treap: K2Treap,
    doc_ids: np.ndarray,
    items: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    top_k: _TopK,
) -> None:
    """Run a best-first search of one shard for a batch of items, updating ``top_k`` in place.

    Each span of documents tracks its ``item``, ``first_col``, ``side_bits`` and the ``upper_bound`` on its
    scores, which is exact for a single document. Each iteration splits the top half of every item's spans,
    ranked by upper bound.
    """

    def compute_upper_bounds(state: TraversalState, num_spans: int) -> np.ndarray:
        is_run_start = changes(state.span, state.slot)
        return segment_sums(
            state.weight * weights[state.slot] * is_run_start,
            np.searchsorted(state.span, np.arange(num_spans + 1)),
        )

    item = items[changes(items)]
    state = treap.roots(np.cumsum(changes(items)) - 1, rows)
    spans = np.stack(
        [
            item,
            np.zeros_like(item),
            np.full_like(item, HEIGHT),
            compute_upper_bounds(state, len(item)),
        ]
    )
    while spans.size:
        item, first_col, side_bits, upper_bound = spans
        # Columns are sorted by id, so a span's first document is its best case for tie-breaking.
        min_doc_id = doc_ids.take(first_col, mode="clip")
        is_hit = top_k.admit(item, min_doc_id, upper_bound) & (side_bits == 0)
        top_k.enter(item[is_hit], min_doc_id[is_hit], upper_bound[is_hit])
        is_candidate = top_k.admit(item, min_doc_id, upper_bound) & (side_bits > 0)

        queue = np.flatnonzero(is_candidate)
        queue = queue[np.lexsort((first_col[queue], -upper_bound[queue], item[queue]))]
        run_starts, counts = find_runs(changes(item[queue]))
        should_split = np.zeros(len(item), bool)
        should_split[queue] = np.arange(len(queue)) <= np.repeat(
            run_starts + counts // 2, counts
        )

        left = spans[:, should_split]
        right = spans[:, should_split]
        right[1] += 1 << side_bits[should_split] - 1
        children = np.hstack([left, right])
        child_state = treap.halves(
            state.within(should_split), rows, side_bits[should_split]
        )
        children[2] -= 1
        children[3] = compute_upper_bounds(child_state, children.shape[1])
        is_deferred = is_candidate & ~should_split
        spans, state = np.hstack([spans[:, is_deferred], children]), state.within(
            is_deferred
        ).followed_by(child_state, is_deferred.sum())
