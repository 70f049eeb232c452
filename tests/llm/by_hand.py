"""Naive reference implementations of the operators, working on lists of (doc_id, text)."""

import re
from collections import Counter

import numpy as np
import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _find_duplicate_positions(sequences, window_size, within_documents):
    """Map each doc_id to the positions covered by a repeat of an earlier window."""
    seen, dup_positions = set(), {}
    for doc_id, sequence in sorted(sequences):
        seen_in_doc, dup_positions[doc_id] = set(), set()
        for start in range(len(sequence) - window_size + 1):
            window = sequence[start : start + window_size]
            if window in seen or (within_documents and window in seen_in_doc):
                dup_positions[doc_id].update(range(start, start + window_size))
            seen_in_doc.add(window)
        seen |= seen_in_doc
    return dup_positions


def deduplicate_words(docs, window_size):
    sequences = [(doc_id, tuple(split_words(text))) for doc_id, text in docs]
    dup_positions = _find_duplicate_positions(
        sequences, window_size, within_documents=True
    )
    return {
        i: " ".join(
            word for pos, word in enumerate(tokens) if pos not in dup_positions[i]
        )
        for i, tokens in sequences
    }


def deduplicate_bytes(docs, window_size):
    """Map each doc_id to its deduplicated bytes and the number of spans removed."""
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    dup_positions = _find_duplicate_positions(
        sequences, window_size, within_documents=False
    )
    return {
        i: (
            bytes(byte for pos, byte in enumerate(data) if pos not in dup_positions[i]),
            sum(pos - 1 not in dup_positions[i] for pos in dup_positions[i]),
        )
        for i, data in sequences
    }


def get_non_blank_lines(text):
    return tuple(line for line in (text or "").split("\n") if split_words(line))


def _find_boilerplate_lines(texts, min_docs):
    """Return lines that are too frequent for their length, or that mostly occur as a document's first or last line."""
    doc_freq = Counter(line for lines in texts for line in set(lines))
    boundary_freq = Counter(
        line for lines in texts if len(lines) > 1 for line in {lines[0], lines[-1]}
    )
    frequent_lines = {
        line
        for line, n in doc_freq.items()
        if n - min_docs >= len(texts) * 0.5 ** len(line)
    }
    return frequent_lines | {
        line
        for line, n in boundary_freq.items()
        if n >= min_docs and 2 * n > doc_freq[line]
    }


def kept_lines(docs, window_size, min_chars, min_docs=3):
    sequences = [(doc_id, get_non_blank_lines(text)) for doc_id, text in docs]
    run_dups, line_dups = (
        _find_duplicate_positions(sequences, n_lines, within_documents=True)
        for n_lines in (window_size, 1)
    )
    boilerplate = _find_boilerplate_lines(
        [lines for _, lines in sequences if lines], min_docs
    )

    def should_keep(doc_id, pos, line):
        dedup_individually = len(line) >= min_chars or line in boilerplate
        return pos not in run_dups[doc_id] and not (
            dedup_individually and pos in line_dups[doc_id]
        )

    return {
        i: tuple(line for pos, line in enumerate(lines) if should_keep(i, pos, line))
        for i, lines in sequences
    }


def maximal_repeats(docs, min_length):
    """Map each cross-document repeat that cannot be extended left or right to its (doc_id, start) occurrences."""
    occurrences_by_substring = {}
    for doc_id, text in docs:
        data = text.encode()
        for start in range(len(data)):
            for stop in range(start + min_length, len(data) + 1):
                before = data[start - 1 : start] or (doc_id,)
                after = data[stop : stop + 1] or (doc_id,)
                occurrences_by_substring.setdefault(data[start:stop], []).append(
                    (doc_id, start, before, after)
                )
    return {
        substring: sorted(occurrence[:2] for occurrence in occurrences)
        for substring, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[field] for occurrence in occurrences}) > 1
            for field in (0, 2, 3)
        )
    }


def fingerprint(text):
    tokens = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    """Map each key of `fingerprints` to the smallest key in its connected component."""
    keys = sorted(fingerprints)
    values = np.array([fingerprints[key] for key in keys], np.uint64)
    component = {}
    for root in keys:
        stack = [root]
        while stack:
            if (key := stack.pop()) not in component:
                component[key] = root
                is_neighbor = (
                    np.bitwise_count(values ^ np.uint64(fingerprints[key]))
                    <= max_distance
                )
                stack += [keys[index] for index in np.flatnonzero(is_neighbor)]
    return component


def compute_base_signals(text):
    tokens = split_words(text)
    lines = get_non_blank_lines(text)
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    }


def best_fit_decreasing(lengths, capacity):
    """Return the remaining capacity of each sequence after best-fit decreasing packing, in ascending order."""
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((capacity if best_fit is None else best_fit) - length)
    return sorted(free_capacities)
