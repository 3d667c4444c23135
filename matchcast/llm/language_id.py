"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. Each
phrase costs the logarithm of the reference's length, so the total estimates the cross-entropy. The
language with the lowest cost is predicted.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.llm.batches import (
    add_text_features,
    to_utf8_buffers,
    filter_by_text,
    map_groups,
    sizes_to_offsets,
    text_or_empty,
)
from matchcast.llm.sampling import bounded_sample
from matchcast.llm.suffix_automaton import ROOT, SuffixAutomaton
from matchcast.operators.ordering import get_top_n_per_key
from matchcast.session import get_shuffle_partitions

UNDETERMINED = "und"

# Parsing restarts after this many bytes, so it can be vectorized across all segments of a chunk.
SEGMENT_BYTES = 256

# At this many phrases per byte, a text is equally likely to be in an unknown language.
_FOREIGN_PHRASE_RATE = 2 / 3

_PASSAGE_CHARS = 128
_SPACE = ord(" ")
_PADDING = 0
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageSettings:
    """Training limits for the language model.

    For each language, `sample_rows` distinct texts are sampled, and passages from anywhere in them
    form a reference of at most `reference_chars` characters. Training fails if there are more than
    `max_languages` labels.
    """

    sample_rows: int = 1_000
    reference_chars: int = 65_536
    max_languages: int = 256


@dataclass(frozen=True)
class ReferenceAutomaton:
    """Suffix automaton of one language's reference text, as (state, byte, next state) rows."""

    language: str
    size: int
    moves: np.ndarray

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each segment (column). An unseen byte counts as one phrase."""
        byte_to_column, table = self._table()
        state_offsets = np.zeros(segments.shape[1], np.int32)
        counts = np.zeros_like(state_offsets)
        for current_bytes in segments:
            entry = table.take(state_offsets + byte_to_column.take(current_bytes))
            counts += entry & 1
            state_offsets = entry >> 1
        return counts

    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column mapping and the flattened transition table.

        Each entry packs the next state's table offset with a flag in bit 0 marking a new phrase.
        """
        states, symbols, targets = self.moves.T
        from_root = states == ROOT
        # Column 0 is for unseen bytes and column 1 for the padding after the end of a text.
        width = int(from_root.sum()) + 2
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[[_PADDING, *symbols[from_root]]] = np.arange(1, width)
        restart_row = np.concatenate(
            [[1, 0], 2 * width * targets[from_root] + 1]
        ).astype(np.int32)
        table = np.tile(restart_row, (targets.max() + 1, 1))
        table[states[~from_root], byte_to_column[symbols[~from_root]]] = (
            2 * width * targets[~from_root]
        )
        return byte_to_column, table.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one reference automaton per language, sorted by language name."""

    references: tuple[ReferenceAutomaton, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        settings: LanguageSettings = LanguageSettings(),
        text: str = "text",
        language: str = "lang",
    ) -> "LanguageModel":
        """Build the reference automata, one task per language.

        Rows with no language label or no letters are ignored, and texts are deduplicated.
        """
        examples = labelled_df.select(
            F.col(language).cast("string").alias("language"),
            text_or_empty(text).alias("text"),
        ).filter(F.col("text").rlike(r"\p{L}"))
        passage_array = F.regexp_extract_all(
            "text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0
        )
        passages = bounded_sample(examples, settings.sample_rows, "language").select(
            "language", F.explode(passage_array).alias("passage")
        )
        sampled_passages = get_top_n_per_key(
            passages.filter(F.col("passage").rlike(r"\p{L}")).distinct(),
            ["language"],
            [F.xxhash64("passage")],
            max(1, settings.reference_chars // _PASSAGE_CHARS),
        )
        automata_df = map_groups(
            sampled_passages.repartition(
                get_shuffle_partitions(labelled_df.sparkSession), "language"
            ),
            "language",
            _build_reference,
            "language string, size long, moves binary",
        )
        rows = automata_df.orderBy("language").take(settings.max_languages + 1)
        if len(rows) > settings.max_languages:
            raise InputError(
                f"column {language} names over {settings.max_languages} languages"
            )
        return cls(
            tuple(
                ReferenceAutomaton(
                    name, size, np.frombuffer(transitions, np.int32).reshape(-1, 3)
                )
                for name, size, transitions in rows
            )
        )

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the predicted language `lang_pred` and a `score` from 0 to 1, using the full text.

        The score is the top language's softmax probability, where each extra phrase divides a
        language's odds by e. It is near 0 for a text that matches no reference. Ties are broken by
        language name. Texts that are null or have no letters get `und` and 0, as do all texts if
        the model has no references. Existing columns with these names are overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return add_text_features(
            docs,
            text,
            "lang_pred string, score double",
            lambda texts: broadcast_model.value.predict(texts),
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float, text: str = "text"
    ) -> DataFrame:
        """Filter to rows that `identify` assigns a language with a score of at least `min_score`."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def is_identified(texts: pa.Array) -> pa.Array:
            languages, scores = broadcast_model.value.predict(texts)
            is_known = pc.not_equal(languages, UNDETERMINED)
            return pc.and_(is_known, pc.greater_equal(scores, min_score))

        return filter_by_text(docs, text, is_identified)

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the predicted language and score for each text."""
        if not self.references:
            return [pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))]
        weights = np.array([math.log(reference.size) for reference in self.references])
        contents = normalise_texts(texts)
        costs = self.phrase_counts(contents) * (weights / weights.max())
        unknown_costs = _FOREIGN_PHRASE_RATE * np.array(
            [len(content) for content in contents]
        )
        log_normalizer = np.logaddexp.reduce(
            -np.column_stack([costs, unknown_costs]), axis=1
        )
        scores = np.exp(-costs.min(axis=1) - log_normalizer)
        languages = pa.array([reference.language for reference in self.references])
        has_letters = pc.match_substring_regex(texts, r"\pL")
        return [
            pc.if_else(has_letters, languages.take(costs.argmin(axis=1)), UNDETERMINED),
            pc.if_else(has_letters, scores, 0.0),
        ]

    def phrase_counts(self, contents: list[bytes]) -> np.ndarray:
        """Return the phrase count of each normalised text (row) under each reference (column)."""
        segment_counts = [
            math.ceil(len(content) / SEGMENT_BYTES) for content in contents
        ]
        padded = b"".join(
            content.ljust(count * SEGMENT_BYTES, bytes([_PADDING]))
            for content, count in zip(contents, segment_counts, strict=True)
        )
        segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
        offsets = sizes_to_offsets(segment_counts)[:-1]
        return np.column_stack(
            [
                np.add.reduceat(reference.phrases(segments), offsets)
                for reference in self.references
            ]
        )


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Return space-padded lowercase UTF-8, collapsing each run of ASCII non-letters to one space."""
    content, offsets = to_utf8_buffers(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    content = _BYTE_NORMALIZATION_TABLE.take(content)
    keep_mask = content != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    end_offsets = np.cumsum(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32))
    return [part.tobytes() for part in np.split(content[keep_mask], end_offsets[:-1])]


def _build_reference(passages: pa.Table) -> pa.Table:
    contents = sorted(
        normalise_texts(passages["passage"].combine_chunks().cast(pa.string()))
    )
    transitions = [
        (state, byte, target)
        for state, outgoing in enumerate(SuffixAutomaton(contents).moves)
        for byte, target in outgoing.items()
    ]
    return pa.table(
        {
            "language": passages["language"][:1],
            "size": [sum(map(len, contents))],
            "moves": [np.array(transitions, np.int32).tobytes()],
        }
    )
