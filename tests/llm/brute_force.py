"""Brute-force reference implementations that compute the expected operator outputs."""

import base64
import hashlib
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def shingles(text: str | None, width: int) -> frozenset[tuple[bytes, ...]]:
    lowercase_words = (text or "").encode().lower().split()
    starts = range(max(len(lowercase_words) - width + 1, 1)) if lowercase_words else []
    return frozenset(tuple(lowercase_words[start : start + width]) for start in starts)


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def similarity_components(
    texts: dict[int, str | None], width: int, threshold_percent: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) per document, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            left
            and 100 * len(left) >= threshold_percent * len(right)
            and components[a] is not components[b]
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in components.items()
    ]


def mix_targets(
    sizes: dict[str | None, int], weights: dict[str | None, int], max_rate: int
) -> dict[str | None, float]:
    """Allocate the total word count by weight, redistributing any excess over a source's cap."""
    targets: dict[str | None, Fraction] = {}
    while uncapped := [source for source in sizes if source not in targets]:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            s: Fraction(remaining * weights[s], sum(weights[o] for o in uncapped) or 1)
            for s in uncapped
        }
        capped = {
            s: Fraction(max_rate * sizes[s])
            for s in uncapped
            if shares[s] > max_rate * sizes[s]
        }
        targets |= capped or shares
    return {source: float(target) for source, target in targets.items()}


def base_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def archived_pages(
    pages: dict[int, str | None], min_revisit_bytes: int = 0
) -> list[tuple]:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) per page."""
    page_ids_by_payload = defaultdict(list)
    for page_id, html in pages.items():
        page_ids_by_payload[(html or "").encode()].append(page_id)
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("revisit", max(ids))
            if page_id < max(ids) and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        for payload, ids in page_ids_by_payload.items()
        for page_id in ids
    ]


def apply_url_rules(
    url: str | None, rules: list[tuple[str, str, str]]
) -> tuple[str, str, str | None, str | None]:
    """Return (host, path, rule, verdict) for a URL, using the longest matching (verdict, host, path) rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    raw_host, slash, tail = host_and_path.partition("/")
    host = raw_host.encode().lower().decode()
    path = slash + tail
    matching_rules = [
        (rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )
