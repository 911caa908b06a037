"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, with the neighbours returned as evidence.

Similarity is the exact cosine of TF-IDF vectors. With the full vocabulary it would mostly measure topic and language,
so only terms that discriminate between the labels are used as features (Yang and Pedersen, 1997). The rest of a text
is treated as one extra term unique to that text, so a single match weighs less in a long text than in a short one.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)

from tillcast.llm.arrays import (
    bounds_to_row_indices,
    split_normalized_words,
    shingle_hashes,
    chunk_text_batches,
    text_chunk_slices,
)
from tillcast.llm.block_max import BlockMaxIndex
from tillcast.sources.scratch import materialize

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
MAX_TERMS = 50_000

# A term's rates in the two classes must differ by at least this factor and reach this G statistic (p < 0.0001).
_MIN_RATE_RATIO = 3
_MIN_G_STATISTIC = 15.14
_MAX_TERM_CHARS = 64
_MINHASH_SHINGLE_WORDS = 5
# Weight of the prior vote for "clean", so that a few distant neighbours cannot dominate a score.
_PRIOR_WEIGHT = 1.0

_EVIDENCE_TYPE = pa.list_(
    pa.struct(
        [("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.bool_())]
    )
)
_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"


@dataclass(frozen=True)
class TermSpace:
    """The alphabetically sorted vocabulary and its inverse document frequencies."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalized sparse TF-IDF vectors. Text ``i`` has the terms and weights ``bounds[i]:bounds[i + 1]``."""
        rows, term_ids, counts, lengths = _term_counts(texts, self.terms)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        residual_weights = 1 + np.log(np.maximum(lengths, 1))
        norms = np.sqrt(np.bincount(rows, weights**2, len(texts)) + residual_weights**2)
        return (
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            term_ids,
            weights / norms[rows],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples and a sigmoid that maps their weighted vote to the probability of "toxic"."""

    space: TermSpace
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        neighbours: int = 10,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> "ToxicityModel":
        """Train on the ``docs`` that have a ``(doc_id, toxic)`` row in ``labels``.

        The model is sent to every task, so it is limited to a sample of ``max_examples`` documents and the top
        ``max_terms`` terms. Document frequencies are computed over all ``docs``. Duplicates and near duplicates count
        as one example. Null labels and ids are ignored, and conflicting labels resolve to "toxic". If no term is
        discriminative, every text scores the smoothed fraction of toxic examples, or 0.5 if there are no examples.
        """
        examples = _sample_examples(docs, labels, max_examples)
        terms = _select_discriminative_terms(examples, max_terms)
        space = TermSpace(terms, _compute_idf(docs, terms))
        vectors = _vectorize_examples(examples, space)
        postings = [
            pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
        ]
        index = BlockMaxIndex(
            pc.list_parent_indices(vectors["terms"]).to_numpy(), *postings, len(terms)
        )
        model = cls(
            space,
            index,
            vectors["doc_id"].to_numpy(),
            vectors["toxic"].to_numpy(),
            neighbours,
        )
        return model._calibrated(examples)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, evidence)`` per row, including duplicates and null ids. Other columns are ignored.

        ``evidence`` lists the neighbours, nearest first, with ties broken by their texts. A text that is null, empty
        or shares no term with any example has no evidence and is scored as a vote of 0.
        """
        return docs.select("doc_id", self.verdict("text").alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return docs.filter(self.verdict("text")["score"] < threshold)

    def verdict(self, text: str | Column) -> Column:
        """Return the prediction for a text column as a ``(score, evidence)`` struct."""

        def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (
                column[span] for column in columns for span in text_chunk_slices(column)
            ):
                votes, evidence = self._consult(texts)
                scores = _sigmoid(self.slope * votes + self.intercept)
                yield pa.StructArray.from_arrays(
                    [scores, pa.array(evidence, _EVIDENCE_TYPE)], ["score", "evidence"]
                )

        return arrow_udf(predict, _PREDICTION_SCHEMA)(text)

    def _consult(
        self, texts: pa.Array, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's toxic vote share, weighted by squared cosine similarity, and its nearest neighbours.

        ``exclude_ids`` holds one example id to skip per text, so that an example does not vote for itself.
        """
        bounds, terms, weights = self.space.vectors(texts)
        votes = np.zeros(len(texts))
        evidence = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(bounds)):
            span = slice(bounds[row], bounds[row + 1])
            nearest, cosines = self.index.top(
                terms[span], weights[span], self.neighbours + (exclude_ids is not None)
            )
            if exclude_ids is not None:
                keep_idx = np.flatnonzero(
                    self.example_ids[nearest] != exclude_ids[row]
                )[: self.neighbours]
                nearest = nearest[keep_idx]
                cosines = cosines[keep_idx]
            is_toxic = self.example_toxic[nearest]
            votes[row] = np.sum(cosines[is_toxic] ** 2) / (
                np.sum(cosines**2) + _PRIOR_WEIGHT
            )
            evidence[row] = list(
                zip(
                    self.example_ids[nearest].tolist(),
                    cosines.tolist(),
                    is_toxic.tolist(),
                )
            )
        return votes, evidence

    def _calibrated(self, examples: DataFrame) -> "ToxicityModel":
        """Return a copy of the model with the sigmoid fitted to the examples' leave-one-out votes."""

        def compute_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunk_text_batches(batches):
                votes, _ = self._consult(batch["text"], batch["doc_id"].to_numpy())
                yield pa.record_batch({"vote": votes, "toxic": batch["toxic"]})

        labelled_votes = examples.mapInArrow(
            compute_votes, "vote double, toxic boolean"
        ).toArrow()
        labelled_votes = labelled_votes.sort_by(
            [("vote", "ascending"), ("toxic", "ascending")]
        )
        slope, intercept = platt_scaling(
            labelled_votes["vote"].to_numpy(), labelled_votes["toxic"].to_numpy()
        )
        return replace(self, slope=slope, intercept=intercept)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to smoothed labels (Platt, 1999), using bounded Newton steps."""
    positives = np.count_nonzero(is_toxic)
    targets = np.where(
        is_toxic, (positives + 1) / (positives + 2), 1 / (len(is_toxic) - positives + 2)
    )
    features = np.stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(200):
        probs = _sigmoid(coefs @ features)
        hessian = (features * probs * (1 - probs)) @ features.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (targets - probs))
        coefs += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0]), float(coefs[1])


def _term_counts(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term indices and counts, sorted by text then term, plus the word count of each text."""
    words, bounds = split_normalized_words(texts)
    term_ids = pc.index_in(words, value_set=terms).fill_null(-1).to_numpy()
    in_vocab = term_ids >= 0
    pairs, counts = np.unique(
        bounds_to_row_indices(bounds)[in_vocab] << 32 | term_ids[in_vocab],
        return_counts=True,
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts, np.diff(bounds)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents as ``(doc_id, text, toxic, text_hash)``, deduplicated by MinHash and label.

    The ``family`` column holds the MinHash, a text's lowest shingle hash. Without deduplication, every word of a
    repeated text would look predictive of its label, and duplicates would leak labels to each other in calibration.
    """

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            hashes, bounds = shingle_hashes(
                *split_normalized_words(batch["text"]), _MINHASH_SHINGLE_WORDS
            )
            nonempty_rows = np.flatnonzero(np.diff(bounds))
            minhashes = np.zeros(len(batch), np.int64)
            minhashes[nonempty_rows] = np.minimum.reduceat(
                hashes.view(np.int64), bounds[nonempty_rows]
            )
            yield batch.append_column("family", pa.array(minhashes))

    valid_labels = labels.filter("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sample = resolved_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").join(
        broadcast(sample), "doc_id"
    )
    hashed = texts.mapInArrow(
        add_minhash, "doc_id long, text string, toxic boolean, family long"
    )
    representative = F.min(
        struct(xxhash64("text").alias("text_hash"), "doc_id", "text")
    ).alias("first")
    return materialize(
        hashed.groupBy("family", "toxic").agg(representative).select("first.*", "toxic")
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms whose document rates differ significantly between toxic and clean examples."""

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            words, bounds = split_normalized_words(batch["text"])
            dict_array = words.dictionary_encode()
            pairs, _ = np.unique(
                bounds_to_row_indices(bounds) << 32 | dict_array.indices.to_numpy(),
                return_counts=True,
            )
            term_ids, is_toxic = (
                pairs & 0xFFFFFFFF,
                batch["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32],
            )
            counts = [
                np.bincount(term_ids[mask], minlength=len(dict_array.dictionary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [dict_array.dictionary, *counts], ["term", "toxic", "clean"]
            )

    total_toxic, total_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not total_toxic or not total_clean:
        return pa.array([], pa.string())
    partial_counts = examples.mapInArrow(
        count_by_label, "term string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    rates = [toxic / total_toxic, clean / total_clean]
    cells = [
        (toxic, pooled_rate * total_toxic),
        (total_toxic - toxic, (1 - pooled_rate) * total_toxic),
    ]
    cells += [
        (clean, pooled_rate * total_clean),
        (total_clean - clean, (1 - pooled_rate) * total_clean),
    ]
    g = sum(
        coalesce(2 * observed * log(try_divide(observed, expected)), lit(0))
        for observed, expected in cells
    )
    is_discriminative = (col("g") >= _MIN_G_STATISTIC) & (
        greatest(*rates) >= _MIN_RATE_RATIO * least(*rates)
    )
    selected = counts.withColumn("g", g).filter(
        is_discriminative & (length("term") <= _MAX_TERM_CHARS)
    )
    return (
        selected.orderBy(desc("g"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .combine_chunks()
        .sort()
    )


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all ``docs``. The total document count is aggregated as one extra term."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in chunk_text_batches(batches):
            counts += np.bincount(
                _term_counts(batch["text"], terms)[1], minlength=len(counts)
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_docs, "term long, count long")
        .groupBy("term")
        .sum("count")
        .toArrow()
    )
    frequencies = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(terms) + 1
    )
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _vectorize_examples(examples: DataFrame, space: TermSpace) -> pa.Table:
    """Return the non-empty example vectors, sorted by top-weighted term so that similar ones share index blocks."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            bounds, *columns = space.vectors(batch["text"])
            lists = [
                pa.ListArray.from_arrays(bounds.astype(np.int32), column)
                for column in columns
            ]
            yield batch.drop_columns("text").append_column(
                "terms", lists[0]
            ).append_column("weights", lists[1])

    schema = "text_hash long, doc_id long, toxic boolean, terms array<long>, weights array<double>"
    vectors = (
        examples.select("text_hash", "doc_id", "toxic", "text")
        .mapInArrow(vectorize, schema)
        .filter("size(terms) > 0")
    )
    top_term = expr(
        "element_at(terms, int(array_position(weights, array_max(weights))))"
    )
    sort_keys = [(name, "ascending") for name in ("heaviest", "text_hash", "toxic")]
    return vectors.withColumn("heaviest", top_term).toArrow().sort_by(sort_keys)
