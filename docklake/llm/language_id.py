"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that also occur in a language's sample text. The sample's suffix
automaton finds them with one transition per byte. The number of phrases per byte, multiplied by the logarithm of the
sample length, estimates the cross entropy. The language with the lowest estimate is selected.
"""

import math
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.llm.arrays import lengths_to_offsets, sum_per_row
from docklake.llm.text import encode_utf8_lines, with_text_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Texts are split into chunks of this size for vectorised parsing. Phrases never cross a chunk boundary.
CHUNK_BYTES = 512
_SPACE, _PADDING = ord(" "), 0
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)
)
# Transition tables are cached per task if their total size is within this limit, and otherwise rebuilt per slice.
_CACHED_TABLE_BYTES = 128 << 20


@dataclass(frozen=True, eq=False)
class Automaton:
    """The suffix automaton of a sample of ``length`` bytes. ``edges`` has three rows: state, byte and next state."""

    length: int
    edges: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "Automaton":
        """Build the automaton online (Blumer et al., 1985). Paths from state 0 are exactly the sample's substrings."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte], state = last, suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[last] = suffix_links[target] = len(transitions) - 1
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte], state = (
                        len(transitions) - 1,
                        suffix_links[state],
                    )
        edges = [
            (state, byte, target)
            for state, outgoing in enumerate(transitions)
            for byte, target in outgoing.items()
        ]
        return cls(len(sample), np.array(edges, np.int32).reshape(-1, 3).T.copy())

    def table_bytes(self) -> int:
        """Estimate the size of :meth:`table` in bytes."""
        return 4 * int(self.edges[2].max(initial=0)) * len(np.unique(self.edges[1]))

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte-to-column mapping and the flattened transition table.

        Each entry is twice the offset of the next state's row, plus 1 if the transition starts a new phrase.
        """
        states, symbols, targets = self.edges
        alphabet = np.unique(symbols)
        columns = np.ones(256, np.uint8)
        columns[_PADDING], columns[alphabet] = 0, np.arange(len(alphabet)) + 2
        transitions = np.zeros(
            (targets.max(initial=0) + 1, len(alphabet) + 2), np.int32
        )
        transitions[0, columns[symbols[states == 0]]] = (
            2 * transitions.shape[1] * targets[states == 0]
        )
        # A byte that cannot extend the current match starts a new phrase, as it does in state 0.
        transitions[:, 1:] = transitions[0, 1:] + 1
        transitions[states[states > 0], columns[symbols[states > 0]]] = (
            2 * transitions.shape[1] * targets[states > 0]
        )
        return columns, transitions.ravel()


def fit_languages(
    docs: DataFrame, max_excerpts: int = 400, excerpt_chars: int = 200
) -> dict[str, Automaton]:
    """Build one automaton per ``lang``, each in a separate task.

    Each sample is limited to ``excerpt_chars`` characters, taken at a deterministic pseudo-random offset, from up to
    ``max_excerpts`` documents. Rows with a null language or no letters are ignored, and excerpts are deduplicated.
    """
    doc_hash = F.xxhash64("doc_id", "text")
    labelled = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct(doc_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"cannot tell more than {MAX_LANGUAGES} languages apart")
    if not doc_counts:
        return {}
    # Shuffle and rank only about twice the documents needed, so a dominant language does not become a hot key.
    expected_rank = (doc_hash / 2.0**64 + 0.5) * F.create_map(
        *map(F.lit, chain(*doc_counts.items()))
    )[F.col("lang")]
    start = (
        F.pmod(
            doc_hash, F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    excerpt = F.substr("text", start, F.lit(excerpt_chars)).alias("text")
    sample = (
        labelled.filter(expected_rank <= 2 * max_excerpts + 20)
        .select("lang", doc_hash.alias("lot"), excerpt)
        .distinct()
    )

    def build_automaton(rows: pa.Table) -> pa.Table:
        automaton = Automaton.of(
            letters(rows.sort_by("lot")["text"].unique()[:max_excerpts])[0].tobytes()
        )
        return pa.table(
            {
                "lang": rows["lang"][:1],
                "length": [automaton.length],
                "edges": [automaton.edges.tobytes()],
            }
        )

    models = (
        sample.groupBy("lang")
        .applyInArrow(build_automaton, "lang string, length bigint, edges binary")
        .collect()
    )
    return {
        lang: Automaton(length, np.frombuffer(edges, np.int32).reshape(3, -1))
        for lang, length, edges in models
    }


def with_language(docs: DataFrame, automata: dict[str, Automaton]) -> DataFrame:
    """Add the ``language`` of each full text and a ``language_score`` from 0 to 1, without a shuffle.

    The score is the selected language's normalised likelihood. If k languages tie, the score is 1 / k and the first
    by name is selected. A text that is null or has no letters gets ``und`` with score 0, as does every text if
    ``automata`` is empty. Duplicate rows get identical results.
    """
    languages = sorted(automata)
    cache_tables = (
        sum(automaton.table_bytes() for automaton in automata.values())
        <= _CACHED_TABLE_BYTES
    )
    table_cache = {}

    def detect_language(texts: pa.Array) -> dict:
        data, offsets = letters(texts)
        chunks, chunk_offsets = to_padded_chunks(data, offsets)
        bits = np.zeros((len(languages), len(texts)))
        for row, lang in enumerate(languages):
            table = table_cache.get(lang) or automata[lang].table()
            if cache_tables:
                table_cache[lang] = table
            bits[row] = sum_per_row(
                count_phrases(chunks, *table), chunk_offsets
            ) * math.log2(automata[lang].length + 256)
        # Estimation noise grows with the square root of the text length, so scale the differences by that factor.
        likelihoods = np.exp2(
            (bits.min(axis=0) - bits) / np.sqrt(np.maximum(np.diff(offsets), 1))
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return {
            "language": pc.if_else(
                has_letter, pa.array(languages).take(bits.argmin(axis=0)), UNDETERMINED
            ),
            "language_score": pc.if_else(has_letter, 1 / likelihoods.sum(axis=0), 0.0),
        }

    if not languages:
        return docs.withColumns(
            {"language": F.lit(UNDETERMINED), "language_score": F.lit(0.0)}
        )
    return with_text_columns(
        docs,
        "language string, language_score double",
        detect_language,
        slice_bytes=1 << 22,
    )


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, normalised to one space after each run of letters."""
    data, offsets = encode_utf8_lines(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    is_space = data == _SPACE
    is_extra_space = is_space & np.append(True, is_space[:-1])
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def to_padded_chunks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded chunks. Return a matrix with one column per chunk, and each text's chunk offsets."""
    lengths = np.diff(offsets)
    padding = -lengths % CHUNK_BYTES
    is_text = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([lengths, padding]).ravel(),
    )
    padded = np.full(len(is_text), _PADDING, np.uint8)
    padded[is_text] = data
    return padded.reshape(-1, CHUNK_BYTES).T.copy(), lengths_to_offsets(
        (lengths + padding) // CHUNK_BYTES
    )


def count_phrases(
    chunks: np.ndarray, columns: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Count the phrases in each chunk. A byte that is missing from the sample counts as its own phrase."""
    transition, phrase_counts = np.zeros((2, chunks.shape[1]), np.int32)
    for column in np.frombuffer(
        chunks.tobytes().translate(columns.tobytes()), np.uint8
    ).reshape(chunks.shape):
        transition = transitions.take((transition >> 1) + column)
        phrase_counts += transition & 1
    return phrase_counts
