"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

The lexicon contains words and stems that are predictive of the toxic label. Every distinct word in a text is matched
against it with Levenshtein automata. A hit is downweighted if its context window indicates quoted or reported speech,
and upweighted if it addresses someone. Logistic regression converts the summed hit weights into a probability.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.llm.arrays import to_list_array, lengths_to_offsets, flag_run_starts
from docklake.llm.fuzzy import MAX_TERM_LETTERS, WILDCARD, Trie
from docklake.llm.scratch import working_tables
from docklake.llm.text import (
    NOT_ALPHANUMERIC,
    WordCache,
    TokenizedTexts,
    iter_batch_slices,
    with_text_columns,
)
from docklake.llm.training import fit_logistic, sample_labelled_documents, sigmoid

# English, French, German and Spanish cues for reported speech or word mentions, and for addressing the reader.
REPORTING_CUES = frozenset(
    """said says wrote writes called calls quote quoted quotes word term slur insult reported
    dit écrit cité mot terme insulte traité sagte schrieb nannte zitiert wort begriff schimpfwort
    dijo escribió llamó citó palabra término insulto""".split()
)
SECOND_PERSON_CUES = frozenset(
    "you your yourself tu toi vous dich dein bist euch tú usted eres".split()
)
# Maps leetspeak digits to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
_STEM_LENGTHS = range(4, 9)
_MAX_CANDIDATES = 20_000
# Minimum log-likelihood ratio of a candidate being associated with toxic texts versus occurring in them by chance.
_MIN_LOG_LIKELIHOOD = 5.0
# Decay factor on a toxic text's weight for each selected term it supports, and the minimum support for a term.
_FADING, _MIN_SUPPORT = 0.7, 2.2
_SLICE_BYTES = 1 << 21
_HITS_SCHEMA = "array<struct<position: bigint, word: string, term: string, edits: int, context: double, weight: double>>"


@dataclass(frozen=True)
class Context:
    """Multipliers for a hit with enclosing quotes, a reporting cue or a second-person cue within ``window`` words."""

    window: int = 6
    quoted: float = 0.2
    reported: float = 0.5
    addressed: float = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """Term ``weights`` and the coefficients that map their sum to a probability. Can be fitted or defined manually.

    Each edit multiplies a term's weight by its ``trust`` factor (default 0.8). ``ordinary`` is an allowlist of words
    never treated as misspellings. The log odds are the dot product of ``curve`` and (1, log(1 + sum), log(1 + words)).
    """

    weights: Mapping[str, float]
    trust: Mapping[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-4.0, 7.0, 0.0)
    context: Context = Context()

    def weight(self, word: str, term: str, edits: int) -> float:
        """Return the weight of one occurrence of ``word`` in a neutral context."""
        return (
            0.0
            if word in self.ordinary
            else self.weights[term] * self.trust.get(term, 0.8) ** edits
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_terms: int = 1000,
    context: Context = Context(),
) -> ToxicityModel:
    """Fit up to ``max_terms`` terms on up to ``max_examples`` full texts, using ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored. With no labels every text scores 0.5, and with a single class scores are near that class.
    """
    with working_tables(docs.sparkSession) as checkpoint:
        sample_df = checkpoint(
            sample_labelled_documents(docs, labels, "toxic", max_examples)
        )
        model = ToxicityModel(
            _select_terms(_find_candidate_terms(sample_df), max_terms), context=context
        )
        hits_df = with_toxicity(sample_df, model).selectExpr(
            "lot", "label", "n_words", "inline_outer(toxic_hits)"
        )
        grouped_hits = hits_df.groupBy(
            "lot", "label", "n_words", "word", "term", "edits"
        )
        rows = sorted(grouped_hits.agg(F.sum("context").alias("context")).collect())

    false_positives = Counter(
        (row.word, row.term) for row in rows if row.edits and not row.label
    )
    # Good-Turing: fuzzy matches seen in just one clean text estimate a term's unseen false positives (Good, 1953).
    singleton_counts = Counter(
        term for (_, term), doc_count in false_positives.items() if doc_count == 1
    )
    trust = {term: 0.8 / (1 + count) for term, count in singleton_counts.items()}
    model = replace(
        model, trust=trust, ordinary=frozenset(word for word, _ in false_positives)
    )

    totals = Counter()
    for row in rows:
        weight = (
            row.context * model.weight(row.word, row.term, row.edits)
            if row.term
            else 0.0
        )
        totals[row.lot, row.label, row.n_words] += weight
    targets, word_counts = (
        np.array([key[index] for key in totals], np.int64) for index in (1, 2)
    )
    coefficients = fit_logistic(
        np.log1p(np.column_stack([list(totals.values()), word_counts])), targets
    )
    return replace(model, curve=tuple(coefficients.tolist()))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` probability and the ``n_words`` and ``toxic_hits`` it is based on, without a shuffle.

    Words are lowercased alphanumeric runs. Each hit records its word ``position``, the matched ``term``, the edit
    distance (``edits``), its ``context`` factor and its final ``weight``. Texts are not truncated. Null and empty
    texts are scored as having no hits. Duplicate rows get identical scores.
    """
    terms = sorted(model.weights, key=lambda term: (-model.weights[term], term))
    trie = Trie(terms)

    def match_words(words: list[str]) -> pa.Array:
        normalised = [
            (
                word
                if word.isalpha() or word.isdigit()
                else word.translate(_LEETSPEAK_TABLE)
            )
            for word in words
        ]
        term_indices, edits = trie.closest(normalised)
        weights = np.zeros(len(words))
        for index in np.flatnonzero(term_indices >= 0).tolist():
            weights[index] = model.weight(
                words[index], terms[term_indices[index]], edits[index]
            )
        columns = {
            "term": term_indices.astype(np.int32),
            "edits": edits.astype(np.int8),
            "weight": weights,
        }
        return pa.record_batch(columns).to_struct_array()

    match_cache = WordCache(match_words)

    def score_texts(texts: pa.Array) -> dict:
        words = _tokenize(texts)
        matches, match_indices = match_cache(words)
        hit_indices = np.flatnonzero(matches.field("weight").to_numpy()[match_indices])
        text_indices = np.searchsorted(words.bounds, hit_indices, side="right") - 1
        positions = hit_indices - words.bounds[text_indices]
        factors = _context_factors(words, hit_indices, text_indices, model.context)
        hit_matches = matches.take(match_indices[hit_indices]).to_pylist()
        hits = [
            (
                position,
                word,
                terms[hit["term"]],
                hit["edits"],
                factor,
                factor * hit["weight"],
            )
            for position, word, factor, hit in zip(
                positions, words.strings(hit_indices), factors, hit_matches
            )
        ]
        totals = np.bincount(text_indices, [hit[-1] for hit in hits], len(texts))
        return {
            "n_words": words.counts,
            "toxic_hits": [
                hits[start:end]
                for start, end in pairwise(np.searchsorted(hit_indices, words.bounds))
            ],
            "toxicity": sigmoid(
                model.curve[0]
                + np.log1p(np.column_stack([totals, words.counts])) @ model.curve[1:]
            ),
        }

    schema = f"n_words bigint, toxic_hits {_HITS_SCHEMA}, toxicity double"
    return with_text_columns(docs, schema, score_texts, slice_bytes=_SLICE_BYTES)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase and tokenize the texts, normalising quotation marks to ``"`` and other non-ASCII symbols to spaces."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    return TokenizedTexts(
        pc.replace_substring_regex(normalised, r"[^\x00-\x7f\pL\pM\pN]", " "),
        NOT_ALPHANUMERIC,
    )


def _context_factors(
    words: TokenizedTexts,
    hit_indices: np.ndarray,
    text_indices: np.ndarray,
    context: Context,
) -> np.ndarray:
    """Return the context multiplier for each hit. Quoted hits are not treated as addressing the reader."""
    offsets = np.arange(-context.window, context.window + 1)
    window = np.clip(
        hit_indices[:, None] + offsets,
        words.bounds[text_indices, None],
        words.bounds[text_indices + 1, None] - 1,
    )
    context_word_sets = list(
        map(set, batched(words.strings(window.ravel()), len(offsets)))
    )
    is_reported, is_addressed = (
        np.array([bool(cues & word_set) for word_set in context_word_sets], bool)
        for cues in (REPORTING_CUES, SECOND_PERSON_CUES)
    )

    quote_offsets = np.flatnonzero(words.data == ord('"'))
    quotes_before = np.searchsorted(quote_offsets, words.starts[hit_indices])
    has_opening_quote = (
        quotes_before - np.searchsorted(quote_offsets, words.byte_bounds[text_indices])
    ) % 2 == 1
    has_closing_quote = quotes_before < np.searchsorted(
        quote_offsets, words.byte_bounds[text_indices + 1]
    )
    # Index of the word after each quotation mark. A distant unmatched quote must not downweight every later hit.
    next_word = np.append(np.searchsorted(words.starts, quote_offsets), len(words))
    distance = np.minimum(
        hit_indices - next_word[quotes_before - 1],
        next_word[quotes_before] - 1 - hit_indices,
    )
    is_quoted = has_opening_quote & has_closing_quote & (distance <= context.window)
    return (
        np.select([is_quoted, is_addressed], [context.quoted, context.addressed], 1.0)
        * context.reported**is_reported
    )


def _find_candidate_terms(sample_df: DataFrame) -> list[tuple[str, list[int], int]]:
    """Return (term, toxic text ids, clean text count) for words and stems that occur mostly in toxic texts."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"], 2 * _SLICE_BYTES)
        ):
            yield from _count_terms(chunk)

    base_rate = (
        sample_df.agg((F.sum("label") + 1) / (F.count("*") + 2)).first()[0] or 0.5
    )
    counts_df = sample_df.mapInArrow(
        count_partition_terms, "term string, toxic array<bigint>, clean bigint"
    )
    terms_df = counts_df.groupBy("term").agg(
        F.flatten(F.collect_list("toxic")).alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_count = F.size("toxic")
    clean_count = F.col("clean")
    precision = toxic_count / (toxic_count + clean_count)
    clean_log_ratio = F.when(
        clean_count > 0, clean_count * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = toxic_count * F.log(precision / base_rate) + clean_log_ratio
    candidates_df = terms_df.filter(
        (toxic_count > clean_count)
        & (precision > base_rate)
        & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD)
    )
    return candidates_df.orderBy(log_likelihood_ratio.desc(), "term").take(
        _MAX_CANDIDATES
    )


def _count_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the toxic text ids and clean text count per term, first for words and then for stems of each length.

    A text counts once per distinct word with a given stem, so a stem's support is the sum over all its word forms.
    """
    words = _tokenize(batch["text"])
    _, word_indices, inverse = words.vocabulary()
    vocabulary = pa.array(words.strings(word_indices), pa.string())
    word_text_keys = np.sort(inverse * len(batch) + words.text_numbers())
    vocab_indices, text_indices = np.divmod(
        word_text_keys[flag_run_starts(word_text_keys)], len(batch)
    )
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    forms = [(vocabulary, word_lengths <= MAX_TERM_LETTERS)] + [
        (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary, 0, length), WILDCARD, ""
            ),
            word_lengths >= length,
        )
        for length in _STEM_LENGTHS
    ]
    for form, is_eligible in forms:
        terms = form.dictionary_encode()
        term_text_keys = (
            terms.indices.to_numpy().astype(np.int64)[vocab_indices] * len(batch)
            + text_indices
        )
        term_indices, row_indices = np.divmod(
            np.sort(term_text_keys[is_eligible[vocab_indices]]), len(batch)
        )
        is_toxic = batch["label"].to_numpy()[row_indices] == 1
        toxic_counts, clean_counts = (
            np.bincount(term_indices[mask], minlength=len(terms.dictionary))
            for mask in (is_toxic, ~is_toxic)
        )
        toxic_ids = to_list_array(
            batch["lot"].take(row_indices[is_toxic]), lengths_to_offsets(toxic_counts)
        )
        counts = pa.record_batch(
            {"term": terms.dictionary, "toxic": toxic_ids, "clean": clean_counts}
        )
        yield counts.filter(toxic_counts + clean_counts > 0)


def _select_terms(
    candidates: list[tuple[str, list[int], int]], max_terms: int
) -> dict[str, float]:
    """Greedily select the terms with the highest support, weighting each by its squared smoothed precision.

    A toxic text's contribution decays with each selected term it supports. Otherwise every rare word in a heavily
    duplicated text would be selected as toxic. Ties between terms matching the same words go to the most specific.
    """
    usage_counts, weights = Counter(), {}
    heap = sorted(
        (-math.inf, term.endswith(WILDCARD), -len(term), term, *counts)
        for term, *counts in candidates
    )
    while heap and len(weights) < max_terms:
        _, *entry = heapq.heappop(heap)
        term, toxic_ids, clean_count = entry[2:]
        support = (
            math.fsum(_FADING ** usage_counts[text_id] for text_id in toxic_ids)
            - clean_count
        )
        if support < _MIN_SUPPORT:
            continue
        if heap and (-support, *entry) > heap[0]:
            heapq.heappush(heap, (-support, *entry))
        elif not any(
            _stem_covers_term(term, other) or _stem_covers_term(other, term)
            for other in weights
        ):
            weights[term] = (len(toxic_ids) / (len(toxic_ids) + clean_count + 1)) ** 2
            usage_counts.update(toxic_ids)
    return weights


def _stem_covers_term(stem: str, term: str) -> bool:
    return stem.endswith(WILDCARD) and term.startswith(stem.removesuffix(WILDCARD))
