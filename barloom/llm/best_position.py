"""The Best Position Algorithm (Akbarinia, Pacitti and Valduriez 2007) over one shard's impact-ordered posting lists.

Each term's posting list is sorted by descending impact. Scoring a document looks it up in all lists and marks its
position in each as seen. A list's *best position* is the end of its contiguous prefix of seen positions, and is
usually well past the last position read directly. No unseen document can outscore the entries that follow the best
positions, so their weighted sum is the stopping threshold, and direct access resumes there. No document is scored
twice.
"""

from __future__ import annotations

import numpy as np

from barloom.llm.batches import lengths_to_offsets, expand_ranges

# Initial batch size for direct accesses to each list. It doubles every iteration.
FIRST_ACCESSES = 16


class TopKDocuments:
    """The running top ``k`` positive-scoring documents for one query, by descending score, then ascending id."""

    def __init__(self, k: int) -> None:
        self._k = k
        self.ids = self.scores = np.empty(0, np.int64)

    @property
    def kth(self) -> int:
        """The minimum score with which a new document could enter the top k."""
        return int(self.scores[-1]) if len(self.scores) == self._k else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored documents into the top k."""
        is_candidate = scores >= self.kth
        ids = np.append(self.ids, ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        top_indices = np.lexsort((ids, -scores))[: self._k]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


class ImpactLists:
    """A shard's posting lists, built from postings sorted by document and term. ``sizes`` counts them per document."""

    def __init__(
        self,
        ids: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
    ) -> None:
        order = np.argsort(terms * (impacts.max(initial=0) + 1) - impacts)
        self._documents = np.repeat(np.arange(len(ids)), sizes)[order]
        self._impacts = impacts[order]
        self._starts = lengths_to_offsets(np.bincount(terms, minlength=n_terms))
        self._ids = ids
        self._sizes = sizes
        self._firsts = lengths_to_offsets(sizes)
        self._terms = terms
        self._positions = np.empty_like(order)
        self._positions[order] = np.arange(len(order))

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_k: TopKDocuments
    ) -> int:
        """Update ``top_k`` with every document that could qualify, and return the number of documents scored.

        The search stops only when the threshold is strictly below the k-th score, because a document that ties with
        that score may have a smaller id.
        """
        seen = bytearray(len(self._impacts))
        seen_mask = np.frombuffer(seen, bool)
        term_weights = np.zeros(len(self._starts), np.int64)
        term_weights[terms] = weights
        terms = terms[weights > 0]
        cursors, ends = self._starts[terms], self._starts[terms + 1]
        n_scored, batch_size = 0, FIRST_ACCESSES
        while True:
            # Drop exhausted lists, which cannot contain unseen documents.
            terms, cursors, ends = (
                array[cursors < ends] for array in (terms, cursors, ends)
            )
            if term_weights[terms] @ self._impacts[cursors] < top_k.kth:
                return n_scored
            batch_positions = expand_ranges(
                cursors, np.minimum(ends - cursors, batch_size)
            )
            documents = np.unique(
                self._documents[batch_positions[~seen_mask[batch_positions]]]
            )
            positions, scores = self._look_up(documents, term_weights)
            seen_mask[positions] = True
            top_k.offer(self._ids[documents], scores)
            next_unseen = np.array(
                [seen.find(0, *span) for span in zip(cursors.tolist(), ends.tolist())]
            )
            cursors, n_scored, batch_size = (
                np.where(next_unseen < 0, ends, next_unseen),
                n_scored + len(documents),
                2 * batch_size,
            )

    def _look_up(
        self, documents: np.ndarray, term_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents' positions in the query's posting lists, and their scores, by random access.

        Each document must appear in at least one list with a positive weight. Only the documents' own postings are
        scanned, so the cost is bounded by the shard size regardless of query length.
        """
        sizes = self._sizes[documents]
        postings = expand_ranges(self._firsts[documents], sizes)
        weights = term_weights.take(self._terms.take(postings))
        matches = np.flatnonzero(weights > 0)
        positions = self._positions.take(postings.take(matches))
        contributions = self._impacts.take(positions) * weights.take(matches)
        return positions, np.add.reduceat(
            contributions, matches.searchsorted(lengths_to_offsets(sizes)[:-1])
        )
