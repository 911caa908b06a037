"""Cross-entropy difference scoring (Moore and Lewis, 2010): similarity to a target relative to the background corpus.

Two n-gram models with the same order, smoothing and vocabulary are trained, one on the target texts and one on the
full corpus. Both are stored in one table with a row per n-gram, which grows with the corpus and needs a shuffle join.
Only frequent n-grams, which would be hot keys in that join, are broadcast and scored map-side. The vocabulary is also
a table: its most frequent words are broadcast, and the rest are resolved by a join.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tillcast.llm.arrays import (
    map_distinct,
    bounds_to_row_indices,
    split_normalized_words,
    release_freed_memory,
    chunk_text_batches,
)
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import materialize

# Token ids for out-of-vocabulary words, text boundaries (start and end), and the first broadcast word.
# If the vocabulary is only partly broadcast, all other words use their hash, which is negative, as their id.
_UNKNOWN, _EDGE, _FIRST_WORD = range(3)
_TOKENS_PER_FLUSH = 3_000_000
_ROWS_PER_BATCH = 100_000
_MODELS = ("target", "background")
# Maps each per-token loss to its model and the number of occurrences subtracted from its counts (leave-one-out).
_LOSSES = {
    "outsider": ("target", 0),
    "member": ("target", 1),
    "background": ("background", 1),
}
_LOSS_COLUMNS = [f"{loss}_loss" for loss in _LOSSES]


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    members: DataFrame | None = None,
    order: int = 2,
    discount: float = 0.7,
    min_word_count: int = 2,
    frequent_share: float = 2.5e-7,
    broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Score documents by cross-entropy difference. Lower scores mean greater similarity to ``target``.

    Returns ``(doc_id, n_tokens, target_entropy, background_entropy, score)``.

    Entropies are mean bits per token, and ``score`` is ``target_entropy - background_entropy``. Tokens are the
    lower-cased alphanumeric runs in ``text``, plus an end-of-text token. The shared vocabulary has no size limit and
    contains the words that occur at least ``min_word_count`` times in ``target``; all others map to a single unknown
    token in both models. Words are identified by a 63-bit hash. Both models use interpolated absolute discounting,
    without pruning. The ``broadcast_words`` most frequent words are broadcast, as are the n-grams that make up at
    least ``frequent_share`` of the corpus (at most ``1 / frequent_share`` of them). Neither setting affects the result.

    Models overfit to rare phrases in their training texts, so scoring is leave-one-out: each token is excluded from
    the background counts, and also from the target counts if ``members`` lists its ``doc_id`` as a target text.

    Null or empty text yields only the end token, and an empty target gives a uniform model. Rows with the same id,
    including null, are scored as one document. Other columns are ignored.
    """
    if (
        not 1 <= order <= 3
        or not 0 < discount < 1
        or min_word_count < 1
        or broadcast_words < 1
    ):
        raise ValueError(
            "expected an order of 1 to 3, a discount within (0, 1) and word counts of at least 1"
        )
    token_cols = [f"token_{i}" for i in range(order)]
    vocabulary = _build_vocabulary(target, min_word_count)
    n_words = vocabulary.count()
    top_words = (
        vocabulary.orderBy(desc("count"), "word")
        .limit(min(n_words, broadcast_words))
        .select("word")
    )
    vocab_size = n_words + _FIRST_WORD
    few_words = n_words <= broadcast_words
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        (top_words.toArrow()["word"].to_numpy(), few_words)
    )

    target_counts = _partial_ngram_counts(target, vocab_bc, token_cols).selectExpr(
        *token_cols, "count AS target", "0L AS background"
    )
    counts = _aggregate_counts(
        target_counts.union(
            _partial_ngram_counts(docs, vocab_bc, token_cols).selectExpr(
                *token_cols, "0L", "count"
            )
        ),
        token_cols,
    )
    if few_words:
        with_losses = _make_scorer(counts, token_cols, discount, vocab_size, few_words)
        losses = with_losses(counts.where("background > 0")).select(
            *token_cols, "background", *_LOSS_COLUMNS
        )
    else:
        losses = _compute_losses_with_join(
            counts, vocabulary, token_cols, discount, vocab_size
        )

    is_frequent = F.col("background") >= frequent_share * (
        counts.agg(F.sum("background")).first()[0] or 0
    )
    partials = _score_frequent_ngrams(
        docs,
        vocab_bc,
        token_cols,
        losses.where(is_frequent).drop("background").toArrow(),
    )
    # Give already-scored rows salted join keys that match nothing, to avoid skew.
    salt = pmod(xxhash64("doc_id"), lit(1 << 30))
    if few_words and order == 2:
        # Here losses can be derived from counts without a shuffle. Counts are much smaller, and most bigrams occur once.
        key = expr(f"token_0 * {vocab_size} + token_1")
        repeated = counts.where(~is_frequent).where(
            "background > 0 AND target + background > 1"
        )
        partials = partials.withColumn("key", coalesce(key, -1 - salt)).drop(
            *token_cols
        )
        partials = partials.join(
            repeated.select(key.alias("key"), *_MODELS), "key", "left"
        )
        bigram_cols = {
            "token_0": expr(f"key DIV {vocab_size}"),
            "token_1": F.col("key") % vocab_size,
        }
        scored = with_losses(
            partials.withColumns(bigram_cols).fillna({"target": 0, "background": 1})
        )
    else:
        partials = partials.withColumns(
            {col: coalesce(col, vocab_size + salt) for col in token_cols}
        )
        scored = partials.join(
            losses.where(~is_frequent).drop("background"), token_cols, "left"
        )
    mean_losses = [
        expr(f"sum(coalesce({loss}_sum, {loss}_loss)) / sum(tokens) AS {loss}")
        for loss in _LOSSES
    ]
    entropies = scored.groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"), *mean_losses
    )
    member_ids = (
        (docs.limit(0) if members is None else members)
        .selectExpr("doc_id", "true AS is_member")
        .distinct()
    )
    return (
        entropies.join(member_ids, "doc_id", "left")
        .withColumn("target_entropy", expr("if(is_member, member, outsider)"))
        .selectExpr(
            "doc_id", "n_tokens", "target_entropy", "background AS background_entropy"
        )
        .withColumn("score", expr("target_entropy - background_entropy"))
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to a negative int64."""
    digests = map(
        xxhash.xxh64_intdigest,
        words.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
    )
    return (
        np.fromiter(digests, np.uint64, len(words)).view(np.int64)
        | np.iinfo(np.int64).min
    )


def _build_vocabulary(target: DataFrame, min_word_count: int) -> DataFrame:
    """Return the shared vocabulary as ``(word, count)``, where ``word`` is the word's hash."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            words, counts = pc.value_counts(
                split_normalized_words(batch["text"])[0]
            ).flatten()
            yield pa.record_batch([_hash_words(words), counts], ["word", "count"])

    partial_counts = target.select("text").mapInArrow(
        count_words, "word long, count long"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return materialize(counts.where(F.col("count") >= min_word_count))


def _word_ids(
    top_words: np.ndarray, is_full_vocab: bool
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps words to token ids using the broadcast part of the vocabulary."""
    index = pd.Index(top_words)

    def encode(words: pa.Array) -> pa.Array:
        hashes = _hash_words(words)
        positions = index.get_indexer(hashes)
        return pa.array(
            np.where(
                positions >= 0,
                positions + _FIRST_WORD,
                _UNKNOWN if is_full_vocab else hashes,
            )
        )

    return encode


def _extract_ngrams(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram ending at each token, as one id array per position, and the row index of its text."""
    words, word_bounds = split_normalized_words(texts)
    ngrams = [np.insert(map_distinct(encode, words).to_numpy(), word_bounds[1:], _EDGE)]
    bounds = word_bounds + np.arange(len(word_bounds))
    for _ in range(1, order):
        prev_ids = np.roll(ngrams[0], 1)
        prev_ids[bounds[:-1]] = _EDGE
        ngrams.insert(0, prev_ids)
    return ngrams, bounds_to_row_indices(bounds)


def _flush_ngram_counts(
    buffer: list[list[np.ndarray]], token_cols: list[str]
) -> list[pa.RecordBatch]:
    """Return the distinct n-grams in ``buffer`` with their ``count``. Empties the buffer to free memory."""
    shape = (1 + max(int(ids.max()) for ngrams in buffer for ids in ngrams),) * len(
        token_cols
    )
    if math.prod(shape) < 2**63 and all(
        ids.min() >= 0 for ngrams in buffer for ids in ngrams
    ):
        # Packing each n-gram into one integer saves memory, and the sorted output compresses better in the shuffle.
        keys = np.concatenate(
            [np.ravel_multi_index(buffer.pop(), shape) for _ in range(len(buffer))]
        )
        keys, counts = np.unique(keys, return_counts=True)
        columns = [*np.unravel_index(keys, shape), counts]
    else:
        ngrams = pa.concat_tables(
            [pa.table(buffer.pop(), token_cols) for _ in range(len(buffer))]
        )
        ngrams = ngrams.group_by(token_cols, use_threads=False).aggregate(
            [([], "count_all")]
        )
        columns = ngrams.select([*token_cols, "count_all"]).columns
    return pa.table(columns, [*token_cols, "count"]).to_batches(_ROWS_PER_BATCH)


def _partial_ngram_counts(
    docs: DataFrame, vocab_bc: Broadcast, token_cols: list[str]
) -> DataFrame:
    """Return ``token_cols`` and ``count`` for all n-grams, pre-aggregated map-side a few million tokens at a time."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, buffer = _word_ids(*vocab_bc.value), []
        for batch in chunk_text_batches(batches):
            if sum(len(ngrams[0]) for ngrams in buffer) >= _TOKENS_PER_FLUSH:
                yield from _flush_ngram_counts(buffer, token_cols)
                release_freed_memory()
            buffer.append(_extract_ngrams(batch["text"], encode, len(token_cols))[0])
        if buffer:
            yield from _flush_ngram_counts(buffer, token_cols)
            release_freed_memory()

    return docs.select("text").mapInArrow(
        count_ngrams, ", ".join(f"{name} long" for name in [*token_cols, "count"])
    )


def _aggregate_counts(counts: DataFrame, token_cols: list[str]) -> DataFrame:
    return materialize(
        counts.groupBy(*token_cols).agg(
            *[F.sum(model).alias(model) for model in _MODELS]
        )
    )


def _compute_losses_with_join(
    counts: DataFrame,
    vocabulary: DataFrame,
    token_cols: list[str],
    discount: float,
    vocab_size: int,
) -> DataFrame:
    """Return each n-gram's ``background`` count and losses, resolving non-broadcast words with a vocabulary join."""
    original_cols = {f"written_{col}": F.col(col) for col in token_cols}
    ngrams = counts.withColumns({**original_cols, "spread": F.hash(*token_cols)})
    for col in token_cols:
        known_words = vocabulary.selectExpr(f"word AS {col}", "true AS is_known")
        resolved_id = expr(f"if({col} >= 0 OR is_known, {col}, {_UNKNOWN})")
        joined = join_lookup(ngrams, known_words, col, spread_by="spread")
        ngrams = materialize(joined.withColumn(col, resolved_id).drop("is_known"))
    model = _aggregate_counts(ngrams, token_cols)
    with_losses = _make_scorer(model, token_cols, discount, vocab_size, few_words=False)
    losses = materialize(with_losses(model).select(*token_cols, *_LOSS_COLUMNS))
    scored = join_lookup(
        ngrams.where("background > 0"), losses, token_cols, spread_by="spread"
    )
    restored_cols = [
        F.col(name).alias(col) for name, col in zip(original_cols, token_cols)
    ]
    return materialize(scored.select(*restored_cols, "background", *_LOSS_COLUMNS))


def _make_scorer(
    counts: DataFrame,
    token_cols: list[str],
    discount: float,
    vocab_size: int,
    few_words: bool,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds the last token's probabilities and losses (in bits) to a table of n-gram counts."""
    context_cols = token_cols[:-1]
    suffix_cols = token_cols[1:]
    totals = [F.sum(model).alias(f"{model}_total") for model in _MODELS]
    distinct_counts = [
        count_if(F.col(model) > 0).alias(f"{model}_kinds") for model in _MODELS
    ]
    contexts = materialize(counts.groupBy(*context_cols).agg(*totals, *distinct_counts))
    if suffix_cols:
        suffixes = _aggregate_counts(counts, suffix_cols)
        suffixes = _make_scorer(suffixes, suffix_cols, discount, vocab_size, few_words)(
            suffixes
        )
        lower_order = materialize(
            suffixes.selectExpr(
                *suffix_cols, *[f"{loss}_chance AS {loss}_lower" for loss in _LOSSES]
            )
        )
    else:
        lower_order = contexts.select(
            *[lit(1 / vocab_size).alias(f"{loss}_lower") for loss in _LOSSES]
        )

    def with_losses(ngrams: DataFrame) -> DataFrame:
        ngrams = _join_ngram_table(
            ngrams.withColumn("spread", F.hash(*token_cols)),
            contexts,
            context_cols,
            few_words,
        )
        ngrams = _join_ngram_table(ngrams, lower_order, suffix_cols, few_words).select(
            "*", *[_chance(loss, discount) for loss in _LOSSES]
        )
        return ngrams.withColumns(
            {f"{loss}_loss": -log2(f"{loss}_chance") for loss in _LOSSES}
        )

    return with_losses


def _chance(loss: str, discount: float) -> Column:
    """Return the smoothed conditional probability of an n-gram's last token for one of the ``_LOSSES``."""
    model, n_held_out = _LOSSES[loss]
    held_out = least(F.col(model), lit(n_held_out))
    lower_order_prob = F.col(f"{loss}_lower")
    count = F.col(model) - held_out
    n_distinct = F.col(f"{model}_kinds") - when(count == 0, held_out).otherwise(0)
    mass = greatest(count - discount, lit(0)) + discount * n_distinct * lower_order_prob
    return coalesce(
        try_divide(mass, F.col(f"{model}_total") - held_out), lower_order_prob
    ).alias(f"{loss}_chance")


def _join_ngram_table(
    ngrams: DataFrame, lookup: DataFrame, join_keys: list[str], few_words: bool
) -> DataFrame:
    """Join ``lookup`` to ``ngrams``.

    The lookup is broadcast if it has no join keys, or if it has one and the full vocabulary is broadcast. Otherwise
    the join strategy depends on its size.
    """
    if not join_keys:
        return ngrams.crossJoin(broadcast(lookup))
    if few_words and len(join_keys) == 1:
        return ngrams.join(broadcast(lookup), join_keys, "left")
    return join_lookup(ngrams, lookup, join_keys, spread_by="spread")


def _hash_ngrams(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    keys = ngrams[0]
    for ids in ngrams[1:]:
        keys = pd.util.hash_array(keys).view(np.int64) ^ ids
    return keys


def _score_frequent_ngrams(
    docs: DataFrame, vocab_bc: Broadcast, token_cols: list[str], frequent: pa.Table
) -> DataFrame:
    """Score the ``frequent`` n-grams map-side.

    Emits one row per document with their summed losses, plus one unscored row of token ids for every other n-gram.
    """
    columns = [column.to_numpy() for column in frequent.columns]
    order = len(token_cols)
    losses_bc = docs.sparkSession.sparkContext.broadcast(
        [_hash_ngrams(columns[:order]), *columns[order:]]
    )
    fields = {name: "long" for name in ["doc_id", *token_cols, "tokens"]} | {
        f"{loss}_sum": "double" for loss in _LOSSES
    }
    names = list(fields)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_hashes, *losses = losses_bc.value
        encode = _word_ids(*vocab_bc.value)
        index = pd.Index(frequent_hashes)
        for batch in chunk_text_batches(batches):
            ngrams, row_indices = _extract_ngrams(batch["text"], encode, order)
            positions = index.get_indexer(_hash_ngrams(ngrams))
            found = positions >= 0
            frequent_rows, positions, rare_rows = (
                row_indices[found],
                positions[found],
                row_indices[~found],
            )
            sums = [
                np.bincount(frequent_rows, loss[positions], len(batch)).astype(float)
                for loss in losses
            ]
            counts = np.bincount(frequent_rows, minlength=len(batch))
            null_ids = [pa.nulls(len(batch), pa.int64())] * order
            yield pa.record_batch([batch["doc_id"], *null_ids, counts, *sums], names)
            rare_ids = [ids[~found] for ids in ngrams]
            null_sums = [pa.nulls(len(rare_rows), pa.float64())] * len(losses)
            yield pa.record_batch(
                [
                    batch["doc_id"].take(rare_rows),
                    *rare_ids,
                    np.ones_like(rare_rows),
                    *null_sums,
                ],
                names,
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        score_batches, ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    )
