"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LICENCES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def words(text):
    return WORD.findall(text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def ngrams(sequence, n):
    return list(zip(*(sequence[offset:] for offset in range(n))))


def find_connected_components(ids, edges):
    parent = {node: node for node in ids}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in ids}


def shingles(text):
    tokens = words(ascii_lower(text))
    return set(ngrams(tokens, min(5, len(tokens))))


def find_near_duplicate_groups(texts):
    """Map each document ID to its shingle count and component ID. Only documents sharing a shingle can be similar."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(set)
    overlaps = {}
    for a, doc_shingles in shingle_sets.items():
        overlaps |= {
            (a, b): len(doc_shingles & shingle_sets[b])
            for b in set().union(*(inverted_index[shingle] for shingle in doc_shingles))
        }
        for shingle in doc_shingles:
            inverted_index[shingle].add(a)
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(
            shingle_sets, edges
        ).items()
    }


def find_embedding_groups(rows, min_cosine=0.93):
    """Map each vector ID to its degree and component ID in the cosine similarity graph."""
    blocks, edges = defaultdict(dict), []
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            blocks[label, len(vector)][vec_id] = np.array(vector) / np.linalg.norm(
                vector
            )
    for block in blocks.values():
        ids, matrix = list(block), np.array(list(block.values()))
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(np.triu(matrix @ matrix.T >= min_cosine, 1))
        ]
    degrees = Counter(node for edge in edges for node in edge)
    return {
        node: (degrees[node], component_id)
        for node, component_id in find_connected_components(
            [row[0] for row in rows], edges
        ).items()
    }


def find_repeated_ngram_positions(tokens, n):
    """Return the token positions covered by n-grams that occur more than once."""
    grams = ngrams(tokens, n)
    counts = Counter(grams)
    return {
        start + offset
        for start, gram in enumerate(grams)
        if counts[gram] > 1
        for offset in range(n)
    }


def find_repeated_lines(text):
    line_counts = Counter(line for line in (text or "").split("\n") if words(line))
    return [line for line, count in line_counts.items() for _ in range(count - 1)]


def compute_text_counts(text):
    """Count words, characters in words, symbols, repeated lines, and words in repeated 5-grams."""
    tokens = words(text)
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(find_repeated_lines(text)),
        len(find_repeated_ngram_positions(tokens, 5)),
    )


def find_licence_names(text):
    """Return the word count and the position and label of each licence name in the text."""
    tokens = ALPHANUMERIC_WORD.findall(ascii_lower(text))
    matches = [
        (start, label)
        for name, label in LICENCES.items()
        for start, gram in enumerate(ngrams(tokens, len(name.split())))
        if " ".join(gram) == name
    ]
    return len(tokens), sorted(matches)


def remove_duplicate_spans(
    texts, min_line_words=5, passage_words=50, common_line_count=5
):
    """Map each document ID to the words left after deduplicating texts, passages, long lines and common lines.

    The first occurrence of each span is kept.
    """

    def iter_lines(text):
        doc_tokens = tuple(words((text or "").lower()))
        start = 0
        lines = [
            line
            for line in map(tuple, map(words, (text or "").lower().split("\n")))
            if line
        ]
        for line in lines:
            yield start, line
            start += len(line)
        if len(lines) > 1 and len(doc_tokens) < passage_words:
            yield 0, doc_tokens

    line_counts = Counter(
        line for text in texts.values() for _, line in iter_lines(text)
    )
    seen_lines = set()
    seen_passages = set()
    remaining_words = {}
    for doc_id, text in sorted(texts.items()):
        tokens = words((text or "").lower())
        dup_line_positions = set()
        dup_passage_positions = set()
        for start, line in iter_lines(text):
            if line in seen_lines and (
                len(line) >= min(min_line_words, len(tokens))
                or line_counts[line] >= common_line_count
            ):
                dup_line_positions.update(range(start, start + len(line)))
            seen_lines.add(line)
        for start, passage in enumerate(ngrams(tokens, passage_words)):
            positions = range(start, start + passage_words)
            if not dup_line_positions.issuperset(positions):
                if passage in seen_passages:
                    dup_passage_positions.update(positions)
                seen_passages.add(passage)
        removed_positions = dup_line_positions | dup_passage_positions
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        ]
    return remaining_words
