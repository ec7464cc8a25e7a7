"""Brute-force Python reference implementations of the training-data operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _count_digits(match):
    return len(re.findall("[0-9]", match[0]))


def _passes_luhn(match):
    digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= _count_digits(match) <= 19 and _passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= _count_digits(match) <= 15,
    ),
}


def find_pattern_spans(text, rules):
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m)
    ]
    return sorted(spans, key=lambda span: span[1])


def summarize_spans(text, rules):
    """Return the span count for each rule, followed by the SHA-256 digest of the serialized spans."""
    spans = find_pattern_spans(text, rules)
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in rules), sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def compute_bitwise_majority(hashes):
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_simhash_groups(text, shingle_words=4):
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
    return compute_bitwise_majority(
        [
            xxhash.xxh64(
                " ".join(words[i : i + shingle_words]).encode(), 42
            ).intdigest()
            for i in starts
        ]
    )


def simhash_groups(rows, max_distance=4):
    fingerprints = [find_simhash_groups(text) for _, text in rows]
    close_pairs = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )
    roots = find_connected_components(fingerprints, close_pairs)
    ids_by_root = defaultdict(set)
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        ids_by_root[roots[fingerprint]] |= {doc_id} - {None}
    return [
        (row[0], simhash, min(ids_by_root[roots[simhash]], default=None))
        for row, simhash in zip(rows, fingerprints, strict=True)
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def normal_line(line):
    lowered = "".join(char.lower()[0] for char in line)
    return " ".join(re.findall("[a-z0\x80-\U0010ffff]+", re.sub("[0-9]", "0", lowered)))


def line_simhash(normal):
    def mix64(value):
        value = value * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    data = normal.encode()
    ngrams = {data[i : i + 4] for i in range(max(len(data) - 3, min(len(data), 1)))}
    return compute_bitwise_majority(
        [mix64(int.from_bytes(ngram, "little")) for ngram in ngrams]
    )


def find_duplicate_lines(rows, max_distance=5, is_similar=None):
    """Return ``(doc_id, line_no)`` for all but the first line in each duplicate group. Null ids map to infinity."""
    is_similar = is_similar or (
        lambda a, b: 10 * edit_distance(a, b) <= max(len(a), len(b))
    )
    lines = sorted(
        (math.inf if doc_id is None else doc_id, line_no, normalized)
        for doc_id, text in set(rows)
        for line_no, normalized in enumerate(map(normal_line, (text or "").split("\n")))
        if normalized
    )
    fingerprints = {
        normalized: line_simhash(normalized)
        for normalized in {normalized for _, _, normalized in lines}
    }
    pairs = combinations(fingerprints.items(), 2)
    roots = find_connected_components(
        fingerprints,
        (
            (a, b)
            for (a, x), (b, y) in pairs
            if (x ^ y).bit_count() <= max_distance and is_similar(a, b)
        ),
    )
    first_line_by_root = {roots[line[2]]: line for line in reversed(lines)}
    return {line[:2] for line in lines if first_line_by_root[roots[line[2]]] != line}


def find_duplicate_passages(texts, window):
    """Return the maximal duplicate byte ranges of each text and the bytes left after removing them."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window]
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining_bytes))
    return results


def compute_mix_targets(sizes, weights, total, max_repeats=3):
    targets = {}
    while remaining_weight := sum(
        weight for source, weight in weights.items() if source not in targets
    ):
        size_per_weight = (total - sum(targets.values())) / remaining_weight
        allocations = {
            source: weight * size_per_weight
            for source, weight in weights.items()
            if source not in targets
        }
        limits = {source: max_repeats * sizes[source] for source in allocations}
        targets |= {
            source: limit
            for source, limit in limits.items()
            if allocations[source] > limit
        } or allocations
    return dict.fromkeys(sizes, 0) | targets


def top_k(vectors, queries, k):
    rows = []
    for query_id, query in queries.items():
        scores = [
            (-sum(map(int.__mul__, query, vector)), vector_id)
            for vector_id, vector in vectors.items()
            if vector_id != query_id
        ]
        rows += [
            (query_id, rank, vector_id, -score)
            for rank, (score, vector_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_contamination(texts, items, window=10):
    """Return the word count, contaminated word count and matching benchmark item ids for each text."""
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, terms(text)) for item_id, text in items):
        for i in range(max(len(words) - window + 1, min(len(words), 1))):
            ngram_index[tuple(words[i : i + window])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    results = []
    for words in map(terms, texts):
        spans = [
            range(i, i + n) for n in ngram_lengths for i in range(len(words) - n + 1)
        ]
        matches = {
            span: item_ids
            for span in spans
            if (item_ids := ngram_index.get(tuple(words[span.start : span.stop])))
        }
        results.append(
            (
                len(words),
                len(set().union(*matches)),
                sorted(set().union(*matches.values()) - {None}),
            )
        )
    return results
