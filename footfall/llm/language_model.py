"""Score documents with a hidden Markov language model trained on the corpus itself.

Each text is tokenized into words, with ASCII letters lowercased, followed by an end token. The hidden
states emit frequent tokens directly. For a less frequent word they emit its suffix class, which then
emits the word in proportion to its count, or an unknown word in proportion to the number of singletons
(words seen only once).

The full vocabulary is counted and kept as a DataFrame. Only its head (a bounded number of the most
frequent words) is broadcast; the remaining words are looked up with a join, so counts are exact at any scale.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_binary_array,
    coalesce_batches,
    mix64,
    lengths_to_offsets,
    get_bytes_and_offsets,
    segment_sums,
)
from footfall.llm.cluster import prepare_workers, stored
from footfall.llm.corpus import sanitize_text
from footfall.llm.hidden_markov import MAX_SYMBOLS, HiddenMarkovModel, baum_welch
from footfall.llm.words import TokenizedTexts
from footfall.operators.joins import look_up

# Words never contain whitespace, so the end token cannot collide with one.
END = "\n"

_SUFFIX_BYTES = 3
_MAX_HEAD_WORD_BYTES = 64
_COUNT_MERGE_ROWS = 1_000_000
_SCORE_SUMS_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model hyperparameters, including the number of Baum-Welch iterations (`passes`).

    Up to `word_symbols` tokens that occur at least `min_count` times are emitted directly, and the rest
    through one of `ending_classes` suffix classes. `head_words` limits how much of the vocabulary is
    broadcast; it affects the query plan, but not the scores.
    """

    states: int = 8
    passes: int = 5
    word_symbols: int = 16_384
    min_count: int = 5
    ending_classes: int = 1024
    head_words: int = 262_144
    seed: int = 0

    def __post_init__(self) -> None:
        if self.word_symbols + self.ending_classes > MAX_SYMBOLS:
            raise ValueError(f"a model has at most {MAX_SYMBOLS} symbols")
        if self.head_words < self.word_symbols:
            raise ValueError(
                "the head of the vocabulary must hold all words that are symbols"
            )


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent `words` with their `counts` and `symbols`, plus statistics for each suffix class.

    Suffix classes take the lowest symbol IDs. `totals` is the total emission weight of each symbol, and
    `unknown` is the weight of out-of-vocabulary words in each class.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    totals: np.ndarray
    unknown: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the (`doc_id`, `text`) rows that are not `held_out`, then score every row.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (how many of those tokens occur in the training
    data), `train_tokens` (the total training token count), and two log10 probabilities of the text: `score`
    under the hidden Markov model, and `base_score` under a unigram baseline with add-one smoothing.

    A null or empty text yields only the end token. A null `held_out` is treated as false. IDs are passed
    through and may be null. Duplicate rows are each counted and each produce an output row. When assigning
    symbols, frequency ties are broken by byte order. If there are no training rows, every token is unknown.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    is_training = ~F.col("held_out")
    vocabulary = stored(
        _build_vocabulary(texts.filter(is_training), config),
        "vocabulary",
        tokens=F.sum("count"),
    )
    train_tokens = vocabulary.measures["tokens"] or 0
    lexicon = _build_lexicon(vocabulary.rows, config)

    encode = partial(_encode_batches, spark.sparkContext.broadcast(lexicon))
    encoded = texts.mapInArrow(
        encode, f"{_SCORE_SUMS_SCHEMA}, symbols binary, rare array<string>"
    )
    # Sort so that sequences of similar length are processed in the same batch.
    with_row_ids = encoded.sortWithinPartitions("n_tokens").withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    sequences = stored(with_row_ids, "sequences")
    frequencies = lexicon.totals / lexicon.totals.sum()
    markov = baum_welch(
        sequences.rows.filter(is_training),
        frequencies,
        config.states,
        config.passes,
        config.seed,
    )

    scored = sequences.rows.drop("rare").mapInArrow(
        partial(_add_likelihood, markov), f"{_SCORE_SUMS_SCHEMA}, row_id bigint"
    )
    adjustments = _compute_rare_word_adjustments(
        sequences.rows, vocabulary.rows, lexicon
    )
    scored = scored.join(adjustments, "row_id", "left").fillna(
        0, ["known_gain", "base_gain", "gain"]
    )
    base_log_normalizer = F.col("n_tokens") * math.log10(
        train_tokens + vocabulary.row_count + 1
    )
    result = scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("known_gain")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("base_gain") - base_log_normalizer).alias(
            "base_score"
        ),
        (F.col("score") + F.col("gain")).alias("score"),
    )
    scores = stored(result, "scores")
    sequences.discard()
    vocabulary.discard()
    return scores.rows


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words and append the end token."""
    words = TokenizedTexts.of(texts)
    distinct = pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)])
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return TokenizedTexts(
        distinct, codes, words.offsets + np.arange(len(words.offsets))
    )


def _compute_suffix_classes(words: pa.Array, classes: int) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    suffixes = np.zeros(len(words), np.uint64)
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        positions = offsets[1:] - offset_from_end
        suffixes = suffixes << np.uint64(8) | data.take(positions, mode="clip") * (
            positions >= offsets[:-1]
        )
    return (mix64(suffixes) % np.uint64(classes)).astype(np.int64)


def _build_vocabulary(texts: DataFrame, config: LanguageModelConfig) -> DataFrame:
    """Return each distinct `word` with its `count` and suffix class (`ending`)."""
    count_words = partial(_count_words, config.ending_classes)
    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, count bigint, ending bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.min("ending").alias("ending")
    )


def _count_words(
    classes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_tokens(texts: pa.Array) -> pa.RecordBatch:
        tokens = _tokenize(texts)
        counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
        return pa.record_batch({"word": tokens.distinct, "count": counts}).filter(
            counts > 0
        )

    for partial_counts in coalesce_batches(
        (count_tokens(batch["text"]) for batch in batches), _COUNT_MERGE_ROWS
    ):
        words = pc.dictionary_encode(partial_counts["word"])
        counts = np.bincount(
            words.indices.to_numpy(), partial_counts["count"].to_numpy()
        ).astype(np.int64)
        suffix_classes = _compute_suffix_classes(words.dictionary, classes)
        yield pa.record_batch(
            {"word": words.dictionary, "count": counts, "ending": suffix_classes}
        )


def _build_lexicon(vocabulary: DataFrame, config: LanguageModelConfig) -> _Lexicon:
    short_words = vocabulary.filter(F.octet_length("word") <= _MAX_HEAD_WORD_BYTES)
    head = (
        short_words.orderBy(F.desc("count"), "word").limit(config.head_words).toArrow()
    )
    counts = head["count"].to_numpy()
    suffix_classes = head["ending"].to_numpy()
    n_word_symbols = min(
        config.word_symbols, np.count_nonzero(counts >= config.min_count)
    )

    known_weights = np.zeros(config.ending_classes)
    unknown_weights = np.ones(config.ending_classes)
    class_stats = vocabulary.groupBy("ending").agg(
        F.sum("count"), F.count_if(F.col("count") == 1)
    )
    for suffix_class, total, n_singletons in class_stats.collect():
        known_weights[suffix_class] = total
        unknown_weights[suffix_class] += n_singletons
    known_weights -= np.bincount(
        suffix_classes[:n_word_symbols], counts[:n_word_symbols], config.ending_classes
    )
    symbols = np.concatenate(
        [
            config.ending_classes + np.arange(n_word_symbols),
            suffix_classes[n_word_symbols:],
        ]
    )
    totals = np.concatenate([known_weights + unknown_weights, counts[:n_word_symbols]])
    return _Lexicon(
        head["word"].combine_chunks(), counts, symbols, totals, unknown_weights
    )


def _encode_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as symbols with partial scores, treating `rare` words (not in the lexicon) as unknown."""
    for batch in batches:
        lexicon: _Lexicon = shared.value
        tokens = _tokenize(batch["text"])
        token_indices = (
            pc.index_in(lexicon.words, tokens.distinct).fill_null(-1).to_numpy()
        )
        in_batch = token_indices >= 0
        symbols = _compute_suffix_classes(tokens.distinct, len(lexicon.unknown))
        counts = np.zeros(len(symbols), np.int64)
        weights = lexicon.unknown[symbols]
        counts[token_indices[in_batch]] = weights[token_indices[in_batch]] = (
            lexicon.counts[in_batch]
        )
        symbols[token_indices[in_batch]] = lexicon.symbols[in_batch]

        is_known = (counts > 0)[tokens.codes]
        n_known = segment_sums(is_known, tokens.offsets)
        rare_words = tokens.distinct.take(tokens.codes[~is_known])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": tokens.counts,
                "n_known": n_known,
                "base_score": segment_sums(
                    np.log10(counts + 1)[tokens.codes], tokens.offsets
                ),
                "score": segment_sums(
                    np.log10(weights / lexicon.totals[symbols])[tokens.codes],
                    tokens.offsets,
                ),
                "symbols": to_binary_array(
                    symbols.astype("<u2")[tokens.codes], tokens.offsets
                ),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(tokens.counts - n_known), rare_words
                ),
            }
        )


def _add_likelihood(
    markov: HiddenMarkovModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = batch["score"].to_numpy() + markov.log10_likelihoods(batch["symbols"])
        yield batch.set_column(
            batch.schema.get_field_index("score"), "score", pa.array(scores)
        ).drop_columns("symbols")


def _compute_rare_word_adjustments(
    sequences: DataFrame, vocabulary: DataFrame, lexicon: _Lexicon
) -> DataFrame:
    """Compute per-row adjustments to `n_known` and both scores for rare words found in the full vocabulary."""
    unknown_weight = F.lit(lexicon.unknown)[F.col("ending").cast("int")]
    word_adjustments = vocabulary.select(
        "word", "count", F.log10(F.col("count") / unknown_weight).alias("gain")
    )
    matched = look_up(
        sequences.select("row_id", F.explode("rare").alias("word")),
        word_adjustments,
        ["word"],
    )
    return matched.groupBy("row_id").agg(
        F.count("*").alias("known_gain"),
        F.sum(F.log10(F.col("count") + 1)).alias("base_gain"),
        F.sum("gain").alias("gain"),
    )
