"""Brute-force reference implementations of the corpus operators, over ``{doc_id: text}`` dicts."""

import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict

import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def in_fold(doc_id, n_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def compute_repeat_masks(texts, length):
    """Return each text's bytes with two masks: all repeated spans, and later occurrences only."""
    encoded = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    masks = {
        n: (bytearray(len(data)), bytearray(len(data))) for n, data in encoded.items()
    }
    first_seen, ones = {}, b"\1" * length
    for doc_id, data in encoded.items():
        for pos in range(len(data) - length + 1):
            first_id, first_pos = first_seen.setdefault(
                data[pos : pos + length], (doc_id, pos)
            )
            if (first_id, first_pos) != (doc_id, pos):
                masks[first_id][0][first_pos : first_pos + length] = ones
                masks[doc_id][0][pos : pos + length] = masks[doc_id][1][
                    pos : pos + length
                ] = ones
    return {doc_id: (data, *masks[doc_id]) for doc_id, data in encoded.items()}


def drop_masked_bytes(data, mask):
    return bytes(byte for byte, masked in zip(data, mask, strict=True) if not masked)


def repeated_passages(texts):
    for doc_id, (data, repeat_mask, copy_mask) in compute_repeat_masks(
        texts, 200
    ).items():
        n_spans = len(re.findall(b"\1+", repeat_mask))
        yield doc_id, len(data), sum(repeat_mask), n_spans, sha256(
            drop_masked_bytes(data, repeat_mask)
        ), sum(copy_mask)


def passes_luhn(digits):
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def personal_data(texts):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in detectors.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        counts = Counter(kind for kind, _, _ in spans)
        spans.sort(key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        yield doc_id, *(counts[kind] for kind in detectors), sha256(serialized)


def match_url_rule(url, rules):
    """Return the URL's host and path, and the longest matching ``host/path`` rule."""
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (match[1].translate(_ASCII_LOWERCASE_TABLE), match[2]) if match else ("", "")
    )
    matching_rules = [
        rule
        for rule in rules
        for domain, slash, prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + prefix)
    ]
    return host, path, max(matching_rules, key=len, default=None)


def fingerprint(text):
    words = re.findall(_WORD_PATTERN, (text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(majority_bits) or "0", 2)


def hamming_components(fingerprints, radius):
    """Map each key to the smallest key in its connected component.

    Two keys are adjacent if their fingerprints are within Hamming distance ``radius``.
    """
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for key in queue:
            for other, value in fingerprints.items():
                if (
                    value ^ fingerprints[key]
                ).bit_count() <= radius and other not in components:
                    components[other] = root
                    queue.append(other)
    return components


def near_duplicates(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    components = hamming_components(fingerprints, 3)
    return [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def benchmark_overlap(texts, items):
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").translate(_ASCII_LOWERCASE_TABLE),
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(len(words) - 9, bool(words))):
            ngram_index[words[pos : pos + 10]].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for pos in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[pos : pos + size]):
                    hit_positions.update(range(pos, pos + size))
                    matched_ids |= item_ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        )


def pieces(texts, tokenizer, capacity=2048):
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            chunk = ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            yield doc_id, index, end - len(chunk), len(chunk), checksum


def best_fit_remaining_capacity(lengths, capacity):
    """Return the sorted remaining capacities of the bins after best-fit-decreasing packing."""
    remaining = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in remaining if space >= length), default=None)
        if best_fit is not None:
            remaining.remove(best_fit)
        remaining.append((best_fit or capacity) - length)
    return sorted(remaining)


def text_counts(texts):
    for doc_id, text in texts.items():
        words = re.findall(_WORD_PATTERN, text := text or "")
        lines = [line for line in text.split("\n") if re.search(_WORD_PATTERN, line)]
        trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
        counts = Counter(trigrams)
        repeats = {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        yield (
            doc_id,
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(repeats),
            len(words) < 50 or 100 * len(repeats) > 50 * len(words),
        )
