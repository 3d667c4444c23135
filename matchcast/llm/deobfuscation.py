"""Text deobfuscation (leetspeak, inserted spaces, repeated letters) with a noisy-channel model.

An obfuscated word is represented as a lattice: each run of characters has a few candidate
decodings, each with a channel cost. Viterbi search finds the path that minimises the sum of the
channel cost and the cost under a character language model trained on the corpus.
"""

import string
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.batches import (
    Batches,
    TokenizedTexts,
    add_text_features,
    to_list_array,
    map_batches,
    split_words,
    iter_text_chunks,
    text_or_empty,
)

# Maps digits and symbols to the letters they commonly replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " *-._"

# Channel costs in nats for each type of obfuscation, and for leaving a non-letter unchanged.
LEET_COST = 2.0
REPETITION_COST = 2.5
SPACING_COST = 1.0
PUNCTUATION_COST = 0.5
UNMAPPED_SYMBOL_COST = 5.0

# The model predicts a symbol from the previous three in the same word. Symbol 0 is any non-letter,
# 1 to 26 are a to z, and all other letters are bucketed into the remaining five.
NGRAM_ORDER = 4
ALPHABET_SIZE = 32
_NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)

_MIN_SPACED_RUN = 3
_WORD_CACHE_SIZE = 100_000

_SINGLE_CHAR_PATTERN = r"^[^\pL\pN]*[\pL\pN!$+@][^\pL\pN]*$"
_OBFUSCATED_PATTERN = "|".join(
    [
        r"\pL[0-9$+@|]",
        r"[0-9!$+@|]\pL",
        r"\pL[ *\-._]+[\pL0-9!$+@|]",
        r"[0-9!$+@|][ *\-._]+\pL",
        *(letter * 3 for letter in string.ascii_lowercase),
        *(
            chr(code) * 3
            for code in range(ord("ß"), ord("ÿ") + 1)
            if chr(code).isalpha()
        ),
    ]
)

Lattice = list[list[tuple[str, float]]]


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model with costs in nats, indexed by `context * ALPHABET_SIZE + symbol`."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> "CharacterModel":
        """Fit on character n-gram counts. At most `ALPHABET_SIZE ** NGRAM_ORDER` are collected."""
        partial_counts = map_batches(
            docs.select(text_or_empty(text)), _count_ngrams, "gram int, n long"
        )
        totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER)
        counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
        return cls(_smoothed_costs(counts))

    def __reduce__(self):
        return CharacterModel, (self.costs,)

    def restore(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a `restored` column with the lowercased, deobfuscated words joined by single spaces.

        Null text yields an empty string. An existing `restored` column is overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def restore_batch(texts: pa.Array) -> list[pa.Array]:
            words = broadcast_model.value.restored_words(texts)
            word_counts = np.bincount(words.owners, minlength=len(texts))
            return [
                pc.binary_join(
                    to_list_array(words.vocabulary.take(words.codes), word_counts), " "
                )
            ]

        return add_text_features(docs, text, "restored string", restore_batch)

    def restored_words(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts into lowercase words and decode those that look obfuscated."""
        words = _join_spaced_runs(split_words(pc.utf8_lower(texts)))
        is_obfuscated = pc.match_substring_regex(words.vocabulary, _OBFUSCATED_PATTERN)
        decoded = map(
            self._remembered, words.vocabulary.filter(is_obfuscated).to_pylist()
        )
        vocabulary = pc.replace_with_mask(
            words.vocabulary, is_obfuscated, pa.array(decoded, pa.string())
        )
        return words._replace(vocabulary=vocabulary)

    def decode(self, word: str) -> str:
        """Return the word's lowest-cost decoding, keeping the best path per context (Viterbi)."""
        costs = self.costs.data
        symbols = symbol_table().data
        paths = {0: (0.0, None)}
        for candidates in [*build_lattice(word), [(" ", 0.0)]]:
            next_paths = {}
            for prev_context, (path_cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    context = prev_context
                    cost = path_cost + channel_cost
                    for character in candidate:
                        symbol = symbols[ord(character)]
                        ngram = context * ALPHABET_SIZE + symbol
                        cost += costs[ngram]
                        context = ngram % _NUM_CONTEXTS if symbol else 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, (candidate, backpointer))
            paths = next_paths
        _, (_, backpointer) = paths[0]
        best_path = []
        while backpointer:
            candidate, backpointer = backpointer
            best_path.append(candidate)
        return "".join(reversed(best_path))

    @cached_property
    def _remembered(self) -> Callable[[str], str]:
        return lru_cache(_WORD_CACHE_SIZE)(self.decode)


def build_lattice(word: str) -> Lattice:
    """Return the candidate decodings and channel costs for each run of identical characters."""
    return [_decoding_candidates("".join(run)) for _, run in groupby(word)]


@cache
def symbol_table() -> np.ndarray:
    """Return the lookup table from Unicode code point to model symbol."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = (27 + code_points % (ALPHABET_SIZE - 27)) * np.char.isalpha(
        code_points.view("U1")
    )
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table.astype(np.uint8)


@lru_cache(4096)
def _decoding_candidates(run: str) -> list[tuple[str, float]]:
    character, length = run[0], len(run)
    shortened = [(count, REPETITION_COST) for count in (1, 2) if count < length]
    if character.isalpha():
        return [(run, 0.0), *((character * count, cost) for count, cost in shortened)]
    is_leet_symbol = character in LEET_SUBSTITUTIONS and character != "!"
    candidates = [(run, UNMAPPED_SYMBOL_COST if is_leet_symbol else PUNCTUATION_COST)]
    if character in SEPARATORS:
        candidates.append(("", SPACING_COST))
    for letter in LEET_SUBSTITUTIONS.get(character, ""):
        for count, cost in [(length, 0.0), *shortened]:
            candidates.append((letter * count, LEET_COST + cost))
    return candidates


def _join_spaced_runs(words: TokenizedTexts) -> TokenizedTexts:
    """Merge each run of single-character words, such as `b a d`, into one word, keeping spaces."""
    single_char_mask = pc.match_substring_regex(words.vocabulary, _SINGLE_CHAR_PATTERN)
    is_single_char = single_char_mask.to_numpy(zero_copy_only=False)[words.codes]
    joins_next = (
        is_single_char[:-1]
        & is_single_char[1:]
        & (words.owners[:-1] == words.owners[1:])
    )
    runs = np.flatnonzero(np.diff(joins_next, prepend=False, append=False)).reshape(
        -1, 2
    ) + [0, 1]
    runs = runs[runs[:, 1] - runs[:, 0] >= _MIN_SPACED_RUN]
    in_run = np.zeros(len(is_single_char), bool)
    for start, stop in runs:
        in_run[start:stop] = True
    run_words = to_list_array(
        words.vocabulary.take(words.codes[in_run]), runs[:, 1] - runs[:, 0]
    )
    codes = words.codes.copy()
    codes[runs[:, 0]] = len(words.vocabulary) + np.arange(len(runs))
    in_run[runs[:, 0]] = False
    vocabulary = pa.concat_arrays([words.vocabulary, pc.binary_join(run_words, " ")])
    return TokenizedTexts(vocabulary, codes[~in_run], words.owners[~in_run])


def _count_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
    for _, texts in iter_text_chunks(batches, 0):
        joined = " ".join([" " * NGRAM_ORDER, *pc.utf8_lower(texts).to_pylist(), ""])
        symbols = symbol_table()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        ngrams = symbols[NGRAM_ORDER:].astype(np.int32)
        in_word = True
        for lag in range(1, NGRAM_ORDER):
            prev_symbols = symbols[NGRAM_ORDER - lag : -lag] * in_word
            ngrams += prev_symbols * np.int32(ALPHABET_SIZE**lag)
            in_word = prev_symbols > 0
        np.add.at(counts, ngrams, 1)
    observed = np.flatnonzero(counts)
    yield pa.record_batch([observed.astype(np.int32), counts[observed]], ["gram", "n"])


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to negative log probabilities with Witten-Bell interpolation.

    A non-letter after a non-letter costs 0 here, so only the channel costs apply to it.
    """
    counts[0] = 0
    probs = np.full((1, ALPHABET_SIZE), 1 / ALPHABET_SIZE)
    for context_length in range(NGRAM_ORDER):
        ngram_counts = counts.reshape(
            -1, ALPHABET_SIZE**context_length, ALPHABET_SIZE
        ).sum(axis=0)
        num_types = np.maximum(np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1)
        backoff = np.tile(probs, (len(ngram_counts) // len(probs), 1))
        probs = (ngram_counts + num_types * backoff) / (
            ngram_counts.sum(axis=1, keepdims=True) + num_types
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[0] = 0
    return costs
