"""Licence notice detection using a positional index of rare words.

The index maps each template word to its postings: the templates and positions where it occurs. Only the words with
the highest inverse document frequency (IDF) in each key phrase are looked up first. Each hit gives a candidate start
position, and the phrase is verified word for word only where all its rare words align. A template matches when all
its key phrases occur near their expected relative positions. Its other words add to the score if found near theirs.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.llm.arrays import to_list_array
from docklake.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from docklake.llm.text import NOT_ALPHANUMERIC, TokenizedTexts, with_text_columns

_ANCHORS_PER_PHRASE = 2
_MATCHES_SCHEMA = (
    "array<struct<position: bigint, label: string, template: string, score: double>>"
)


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template encoded as word ids. Each key phrase is stored as its word positions, rarest word first."""

    template: Template
    words: np.ndarray
    phrases: list[np.ndarray]


@dataclass(frozen=True)
class LicenseIndex:
    """The licence vocabulary (sorted hashes, indexed by word id), each word's corpus IDF, and the indexed templates."""

    vocabulary: np.ndarray
    idf: np.ndarray
    entries: list[_IndexedTemplate]


def build_license_index(
    docs: DataFrame, templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES
) -> LicenseIndex:
    """Index the templates, computing each word's IDF over all documents.

    IDF affects scan speed and scores but not which templates match, so an index can be reused for other corpora.
    """
    parsed = [_parse_template(template) for template in templates]
    vocabulary = np.unique(np.concatenate([hashes for hashes, _ in parsed]))

    def find_distinct_word_ids(texts: pa.Array) -> dict:
        words = _tokenize(texts)
        token_indices, word_ids = _lookup_vocabulary(words, vocabulary)
        text_indices = np.searchsorted(words.bounds, token_indices, side="right") - 1
        text_indices, word_ids = np.divmod(
            np.unique(text_indices * len(vocabulary) + word_ids), len(vocabulary)
        )
        return {
            "words": to_list_array(
                word_ids, np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
        }

    # Append the sentinel word id -1 to every document to get the document count in the same pass.
    doc_words = with_text_columns(
        docs.select("text"), "words array<bigint>", find_distinct_word_ids
    )
    counts = dict(
        doc_words.select(F.explode(F.array_append("words", -1)).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    doc_frequencies = np.array(
        [counts.get(word_id, 0) for word_id in range(len(vocabulary))]
    )
    idf = 1 + np.log((counts.get(-1, 0) + 1) / (doc_frequencies + 1))

    entries = []
    for template, (hashes, phrases) in zip(templates, parsed):
        word_ids = np.searchsorted(vocabulary, hashes)
        rarest_first = [
            phrase[np.argsort(-idf[word_ids[phrase]], kind="stable")]
            for phrase in phrases
        ]
        entries.append(_IndexedTemplate(template, word_ids, rarest_first))
    return LicenseIndex(vocabulary, idf, entries)


def with_licenses(docs: DataFrame, index: LicenseIndex, slop: int = 6) -> DataFrame:
    """Add ``n_words`` and ``licenses`` (all matches in the full text, ordered by position), without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match has the
    ``position`` of its first key phrase (a zero-based word offset), its ``label`` and ``template``, and a ``score``:
    the IDF-weighted fraction of template words found. Words may be up to ``slop`` positions from where they are
    expected, except within a key phrase. Matches may overlap. Null or empty texts have no matches, and duplicate rows
    get identical results.
    """

    def match_licenses(texts: pa.Array) -> dict:
        words = _tokenize(texts)
        postings = _Postings(words, index.vocabulary)
        matches = [[] for _ in range(len(texts))]
        for entry in index.entries:
            for text_index, position, score in _find_matches(
                entry, postings, index.idf, slop
            ):
                matches[text_index].append(
                    (position, entry.template.label, entry.template.text, score)
                )
        return {
            "n_words": words.counts,
            "licenses": [sorted(text_matches) for text_matches in matches],
        }

    return with_text_columns(
        docs,
        f"n_words bigint, licenses {_MATCHES_SCHEMA}",
        match_licenses,
        slice_bytes=1 << 21,
    )


class _Postings:
    """Postings lists of the licence words in a batch of texts, encoded as text index * 2**32 + word position."""

    def __init__(self, words: TokenizedTexts, vocabulary: np.ndarray) -> None:
        token_indices, word_ids = _lookup_vocabulary(words, vocabulary)
        text_indices = np.searchsorted(words.bounds, token_indices, side="right") - 1
        order = np.argsort(word_ids, kind="stable")
        self._places = (
            (text_indices << 32) + token_indices - words.bounds[text_indices]
        )[order]
        self._bounds = np.searchsorted(word_ids[order], np.arange(len(vocabulary) + 1))

    def of(self, word_id: int) -> np.ndarray:
        """Return the sorted postings list for a word."""
        return self._places[self._bounds[word_id] : self._bounds[word_id + 1]]


def _find_matches(
    entry: _IndexedTemplate, postings: _Postings, idf: np.ndarray, slop: int
) -> Iterator[tuple[int, int, float]]:
    """Return each match's text index, position and score. An alignment is the template's implied start position."""
    alignments = _find_phrase_alignments(entry, entry.phrases[0], postings)
    for phrase in entry.phrases[1:]:
        alignments = alignments[
            _is_near(alignments, _find_phrase_alignments(entry, phrase, postings), slop)
        ]
    if not len(alignments):
        return iter(())
    hits = [
        _is_near(alignments + position, postings.of(word_id), slop)
        for position, word_id in enumerate(entry.words)
    ]
    scores = sum(idf[word_id] * hit for word_id, hit in zip(entry.words, hits)) / sum(
        idf[entry.words].tolist()
    )
    text_indices, positions = np.divmod(alignments + entry.phrases[0].min(), 1 << 32)
    return zip(text_indices.tolist(), positions.tolist(), scores.round(6).tolist())


def _find_phrase_alignments(
    entry: _IndexedTemplate, phrase: np.ndarray, postings: _Postings
) -> np.ndarray:
    """Intersect the postings of the phrase's rarest words by relative position, then verify the remaining words."""
    alignments = postings.of(entry.words[phrase[0]]) - phrase[0]
    for position in phrase[1:_ANCHORS_PER_PHRASE]:
        alignments = np.intersect1d(
            alignments,
            postings.of(entry.words[position]) - position,
            assume_unique=True,
        )
    for position in phrase[_ANCHORS_PER_PHRASE:]:
        alignments = alignments[
            _is_near(alignments + position, postings.of(entry.words[position]), 0)
        ]
    return alignments


def _is_near(expected: np.ndarray, positions: np.ndarray, slop: int) -> np.ndarray:
    return np.searchsorted(positions, expected + slop, side="right") > np.searchsorted(
        positions, expected - slop
    )


def _lookup_vocabulary(
    words: TokenizedTexts, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and word ids of the tokens that are in the vocabulary."""
    word_ids = (
        pc.index_in(words.hashes(), value_set=pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    token_indices = np.flatnonzero(word_ids >= 0)
    return token_indices, word_ids[token_indices]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _parse_template(template: Template) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the template's word hashes and the word positions of each key phrase."""
    parts = _tokenize(pa.array(re.split(r"\[([^\]]*)\]", template.text)))
    phrases = [
        np.arange(start, end)
        for start, end in zip(parts.bounds[1::2], parts.bounds[2::2])
    ]
    if not phrases or not all(map(len, phrases)):
        raise ValueError(
            f"the template for {template.label} needs key phrases in square brackets"
        )
    return parts.hashes(), phrases
