"""A BM25 inverted index over one shard, queried with whole documents from that shard."""

from typing import NamedTuple

import numpy as np

from flowwarden.llm.kernels.arrays import (
    lengths_to_offsets,
    distinct,
    parent_indices,
    expand_ranges,
)
from flowwarden.llm.kernels.words import EncodedWords

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Terms in more than 1 / _DENSE_TERM_DIVISOR of the documents are stored as dense rows, which are faster to sum.
_DENSE_TERM_DIVISOR = 12


class CorpusStats(NamedTuple):
    """Corpus-wide statistics. `holders` is the corpus document frequency of each term in the shard."""

    documents: int
    mean_length: float
    holders: np.ndarray


def document_frequencies(terms: EncodedWords) -> np.ndarray:
    """Count the documents that contain each term."""
    term_doc_pairs = distinct(
        terms.symbols.astype(np.int64) << 32 | parent_indices(terms.bounds)
    )
    return np.bincount(term_doc_pairs >> 32, minlength=len(terms.vocabulary))


class Bm25Index:
    """BM25-weighted posting lists by term. Uses the shard's own statistics if `corpus_stats` is omitted."""

    def __init__(self, terms: EncodedWords, corpus_stats: CorpusStats | None = None):
        self._terms = terms
        self._size = len(terms.bounds) - 1
        doc_lengths = np.diff(terms.bounds)
        term_doc_pairs = terms.symbols.astype(np.int64) * self._size + parent_indices(
            terms.bounds
        )
        term_doc_pairs, term_freqs = np.unique(term_doc_pairs, return_counts=True)
        term_ids, doc_ids = (
            ids.astype(np.int32) for ids in np.divmod(term_doc_pairs, self._size)
        )

        doc_freqs = np.bincount(term_ids, minlength=len(terms.vocabulary))
        corpus_stats = corpus_stats or CorpusStats(
            self._size, doc_lengths.mean(), doc_freqs
        )
        idf = np.log1p(
            (corpus_stats.documents - corpus_stats.holders + 0.5)
            / (corpus_stats.holders + 0.5)
        ).astype(np.float32)
        length_norms = (
            K1 * (1 - B + B * doc_lengths / (corpus_stats.mean_length or 1))
        ).astype(np.float32)
        term_freqs = term_freqs.astype(np.float32)
        weights = (
            idf[term_ids] * term_freqs * (K1 + 1) / (term_freqs + length_norms[doc_ids])
        )

        self._is_dense = doc_freqs * _DENSE_TERM_DIVISOR > self._size
        self._dense_row = np.cumsum(self._is_dense) - 1
        self._dense = np.zeros(
            (np.count_nonzero(self._is_dense), self._size), np.float32
        )
        dense_mask = self._is_dense[term_ids]
        self._dense[self._dense_row[term_ids[dense_mask]], doc_ids[dense_mask]] = (
            weights[dense_mask]
        )
        self._holders = doc_freqs
        self._starts = lengths_to_offsets(doc_freqs)
        self._documents = doc_ids
        self._weights = weights

    def scores(self, query_doc_id: int) -> np.ndarray:
        """Score every document, using the distinct terms of document `query_doc_id` as the query."""
        query_terms = distinct(
            self._terms.symbols[
                self._terms.bounds[query_doc_id] : self._terms.bounds[query_doc_id + 1]
            ]
        )
        is_dense = self._is_dense[query_terms]
        sparse_terms = query_terms[~is_dense]
        postings = expand_ranges(
            self._starts[sparse_terms], self._holders[sparse_terms]
        )
        sparse_scores = np.bincount(
            self._documents[postings], self._weights[postings], self._size
        )
        return sparse_scores + self._dense[self._dense_row[query_terms[is_dense]]].sum(
            axis=0
        )
