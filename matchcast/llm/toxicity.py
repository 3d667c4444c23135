"""Toxicity scoring for deobfuscated text.

Features are deobfuscated words and their stems. Spark counts them per class to select those
associated with toxic text, and a sparse logistic regression is fitted on the selected features.
Weights are constrained to be non-negative so that benign words cannot offset toxic ones.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.batches import (
    Batches,
    TokenizedTexts,
    add_text_features,
    filter_by_text,
    list_sizes,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    iter_text_chunks,
    text_or_empty,
)
from matchcast.llm.deobfuscation import CharacterModel
from matchcast.llm.sampling import bounded_sample
from matchcast.session import run_concurrently
from matchcast.sources.scratch import materialize_measured

STEM_LENGTHS = (3, 4, 5, 6, 7)

# Feature selection tests for odds of occurring in toxic text that are this many times the baseline.
_ODDS_RATIO = 50.0
_MIN_TOXIC_EXAMPLES = 2

# Length normalization: feature values are divided by (word count / _TYPICAL_WORD_COUNT) ** 0.25.
_TYPICAL_WORD_COUNT = 300
_MIN_WORD_COUNT = 20

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicitySettings:
    """Limits on training examples and features, and the L1 and L2 regularization strengths."""

    examples_per_class: int = 20_000
    max_features: int = 2_048
    lasso: float = 0.15
    ridge: float = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and a logistic regression over word and stem features."""

    characters: CharacterModel
    features: pa.Array
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
        key_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> "ToxicityModel":
        """Fit the character model on all of `docs`, and the classifier on a sample of `labels`.

        Labels other than 0 and 1, and labels with no matching document, are ignored. Identical
        texts are deduplicated into one example, which is toxic if any of their labels is 1. If
        there are no toxic examples, the model scores every text as 0.
        """
        spark = docs.sparkSession
        labels_df = labels.select(
            F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("toxic")
        )
        labels_df = labels_df.filter(F.col("toxic").isin(0, 1))
        sampled_df = bounded_sample(labels_df, settings.examples_per_class, "toxic")
        texts_df = docs.select(
            F.col(key_col).alias("key"), text_or_empty(text_col).alias("text")
        )
        examples = texts_df.join(F.broadcast(sampled_df), "key").groupBy("text")
        text_size = F.length("text") + 1
        char_model, (examples, metrics) = run_concurrently(
            spark,
            lambda: CharacterModel.fit(docs, text_col),
            lambda: materialize_measured(
                examples.agg(F.max("toxic").alias("toxic")),
                toxic_share=F.sum(text_size * F.col("toxic")) / F.sum(text_size),
            ),
        )
        if not metrics["toxic_share"]:
            return cls(char_model, pa.array([], pa.string()), np.zeros(0), -np.inf)

        char_model_bc = spark.sparkContext.broadcast(char_model)
        features = _select_features(
            examples, char_model_bc, metrics["toxic_share"], settings.max_features
        )
        encoded_df = add_text_features(
            examples,
            "text",
            "present array<int>, strengths array<float>",
            lambda texts: _encode_features(
                char_model_bc.value.restored_words(texts), len(texts), features
            ),
        )
        train_data = encoded_df.select(
            F.xxhash64("text").alias("draw"), "toxic", "present", "strengths"
        )
        train_data = (
            train_data.orderBy("draw").limit(2 * settings.examples_per_class).toArrow()
        )
        weights, intercept = fit_logistic(train_data, len(features), settings)
        nonzero_ids = np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]
        return cls(
            char_model, features.take(nonzero_ids), weights[nonzero_ids], intercept
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a toxicity `score` from 0 to 1 for each row's full text, and its `evidence`.

        `evidence` lists the deobfuscated words and stems (ending in `*`) that raised the score, by
        descending weight. Null or empty text gets no evidence and the intercept-only score.
        Existing columns with these names are replaced.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return add_text_features(
            docs,
            text_col,
            "score double, evidence array<string>",
            lambda texts: model_bc.value.predict(texts),
        )

    def keep_clean(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows whose toxicity score is below `threshold`, without adding columns."""
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return filter_by_text(
            docs,
            text_col,
            lambda texts: pc.less(model_bc.value.predict(texts)[0], threshold),
        )

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the score and evidence for each text."""
        words = self.characters.restored_words(texts)
        id_lists, value_lists = _encode_features(words, len(texts), self.features)
        feature_ids = id_lists.flatten().to_numpy()
        row_ids = pc.list_parent_indices(id_lists).to_numpy()
        contributions = self.weights[feature_ids] * value_lists.flatten().to_numpy()
        logits = self.intercept + np.bincount(row_ids, contributions, len(texts))
        evidence = to_list_array(self.features.take(feature_ids), list_sizes(id_lists))
        return [pa.array(_sigmoid(logits)), evidence]


def fit_logistic(
    examples: pa.Table, num_features: int, settings: ToxicitySettings
) -> tuple[np.ndarray, float]:
    """Fit non-negative elastic-net weights and an intercept using coordinate-wise Newton steps.

    Each example has a `toxic` label and a sparse feature vector, with indices in `present` and
    values in `strengths`. The L1 penalty keeps a weight at zero once other features explain its
    examples, so benign words in a frequently duplicated toxic text do not gain weight.
    """
    labels = examples["toxic"].to_numpy()
    id_lists = examples["present"].combine_chunks()
    feature_ids = id_lists.flatten().to_numpy()
    order = np.argsort(feature_ids, kind="stable")
    row_ids = pc.list_parent_indices(id_lists).to_numpy()[order]
    feature_values = pc.list_flatten(examples["strengths"]).to_numpy()[order]
    bounds = pairwise(
        sizes_to_offsets(np.bincount(feature_ids, minlength=num_features))
    )
    columns = [
        (row_ids[start:stop], feature_values[start:stop]) for start, stop in bounds
    ]
    weights = np.zeros(num_features)
    intercept = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    logits = np.full(len(labels), intercept)

    def newton_step(
        rows: np.ndarray | slice, values: np.ndarray, penalty: float
    ) -> float:
        probs = _sigmoid(logits[rows])
        gradient = penalty + (probs - labels[rows]) @ values
        hessian = settings.ridge + (probs * (1 - probs)) @ values**2
        return min(max(-gradient / hessian, -1.0), 1.0)

    for _ in range(_MAX_ITERATIONS):
        prev_logits = logits.copy()
        for feature_id, (rows, values) in enumerate(columns):
            penalty = settings.lasso + settings.ridge * weights[feature_id]
            step = max(newton_step(rows, values, penalty), -weights[feature_id])
            weights[feature_id] += step
            logits[rows] += step * values
        step = newton_step(
            slice(None), np.ones(len(labels)), settings.ridge * intercept
        )
        intercept += step
        logits += step
        if np.abs(logits - prev_logits).max() < _TOLERANCE:
            break
    return weights, float(intercept)


def _select_features(
    examples: DataFrame, char_model_bc: Broadcast, toxic_share: float, limit: int
) -> pa.Array:
    """Return the features most associated with toxic text, by descending log-likelihood ratio."""

    def count_features(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches, "text"):
            words = char_model_bc.value.restored_words(texts)
            vocab_size = len(words.vocabulary)
            row_ids, codes, _ = _count_pairs(words.owners, words.codes, vocab_size)
            is_toxic = chunk["toxic"].to_numpy()[row_ids] == 1
            names, word_ids = _extract_features(words.vocabulary)
            counts = {
                "feature": names,
                "toxic": np.bincount(codes[is_toxic], minlength=vocab_size)[word_ids],
                "clean": np.bincount(codes[~is_toxic], minlength=vocab_size)[word_ids],
            }
            groups = pa.table(counts).group_by("feature", use_threads=False)
            sums = groups.aggregate([("toxic", "sum"), ("clean", "sum")])
            yield from sums.rename_columns(list(counts)).to_batches()

    counts_df = map_batches(
        examples, count_features, "feature string, toxic long, clean long"
    )
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    log_normalizer = float(np.log(1 + toxic_share * (_ODDS_RATIO - 1)))
    log_ratio = (
        toxic_count * float(np.log(_ODDS_RATIO))
        - (toxic_count + clean_count) * log_normalizer
    )
    candidates_df = counts_df.groupBy("feature").agg(
        toxic_count.alias("toxic"), log_ratio.alias("ratio")
    )
    candidates_df = candidates_df.filter(
        (F.col("toxic") >= _MIN_TOXIC_EXAMPLES) & (F.col("ratio") > 0)
    )
    top_rows = candidates_df.orderBy(F.desc("ratio"), "feature").take(limit)
    return pa.array([row.feature for row in top_rows], pa.string())


def _extract_features(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the alphabetic terms of each word and their stems, with the source word indices."""
    term_lists = pc.split_pattern_regex(vocabulary, r"[^\pL\pM]+")
    terms = term_lists.flatten()
    word_ids = pc.list_parent_indices(term_lists).to_numpy()
    lengths = pc.utf8_length(terms).to_numpy()
    names = [terms.filter(lengths > 0)]
    source_ids = [word_ids[lengths > 0]]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            terms.filter(lengths > stem_length), 0, stem_length
        )
        names.append(pc.binary_join_element_wise(stems, "*", ""))
        source_ids.append(word_ids[lengths > stem_length])
    return pa.concat_arrays(names), np.concatenate(source_ids)


def _encode_features(
    words: TokenizedTexts, num_texts: int, features: pa.Array
) -> tuple[pa.ListArray, pa.ListArray]:
    """Encode each text as a sparse vector of indices into `features` and their values."""
    names, word_ids = _extract_features(words.vocabulary)
    positions = pc.index_in(names, features).fill_null(-1).to_numpy()
    word_ids = word_ids[positions >= 0]
    positions = positions[positions >= 0]
    sizes = np.bincount(word_ids, minlength=len(words.vocabulary))
    has_features = sizes[words.codes] > 0
    matches = to_list_array(positions[np.argsort(word_ids)], sizes).take(
        words.codes[has_features]
    )
    row_ids = np.repeat(words.owners[has_features], list_sizes(matches))
    row_ids, feature_ids, term_freqs = _count_pairs(
        row_ids, matches.flatten().to_numpy(), len(features)
    )
    word_counts = np.maximum(
        np.bincount(words.owners, minlength=num_texts), _MIN_WORD_COUNT
    )
    values = (
        np.log2(1 + term_freqs) * (_TYPICAL_WORD_COUNT / word_counts[row_ids]) ** 0.25
    )
    sizes = np.bincount(row_ids, minlength=num_texts)
    return to_list_array(feature_ids.astype(np.int32), sizes), to_list_array(
        values.astype(np.float32), sizes
    )


def _count_pairs(
    row_ids: np.ndarray, values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row ID, value) pairs and counts. Values must be below `upper_bound`."""
    pairs, counts = np.unique(row_ids * upper_bound + values, return_counts=True)
    return *np.divmod(pairs, max(upper_bound, 1)), counts


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
