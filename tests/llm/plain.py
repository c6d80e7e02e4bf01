"""Brute-force reference implementations that follow the operators' definitions directly."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

from xxhash import xxh64_intdigest

from tests.support.graphs import find_connected_components


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> list[str]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return [" ".join(tokens[start : start + width]) for start in starts]


def simhash(text: str | None) -> int:
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 3)]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def hamming_groups(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    """Map each key to the smallest key in its connected component.

    Two keys are connected if their fingerprints are within Hamming distance ``radius``.
    """
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return {key: key for key in fingerprints} | find_connected_components(edges)


def repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        b[i : i + length] for b in encoded for i in range(len(b) - length + 1)
    )
    spans = []
    for text in encoded:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    remaining = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del remaining[start:stop]
    return bytes(remaining)


class KneserNey:
    """Recursive implementation of the interpolated modified Kneser-Ney trigram model."""

    def __init__(self, sequences: list[list[int]], vocab_size: int):
        self._uniform = 1 / (vocab_size + 1)
        self._following = defaultdict(dict)
        self._discounts = {}
        counts = Counter(gram for ids in sequences for gram in self._trigrams(ids))
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self._discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for gram, count in counts.items():
                self._following[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)
        self._sums = {
            context: (
                sum(token_counts.values()),
                sum(self._discount(context, n) for n in token_counts.values()),
            )
            for context, token_counts in self._following.items()
        }

    def probability(self, gram: tuple) -> float:
        if not gram:
            return self._uniform
        context = gram[:-1]
        lower_order_prob = self.probability(gram[1:])
        if context not in self._sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self._following[context].get(gram[-1], 0),
            self._sums[context],
        )
        return (
            count - self._discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, ids: list[int]) -> float:
        log_probs = [math.log(self.probability(gram)) for gram in self._trigrams(ids)]
        return math.exp(-sum(log_probs) / len(log_probs))

    def _discount(self, context: tuple, count: int) -> float:
        return self._discounts[len(context) + 1][min(count, 3)]

    @staticmethod
    def _trigrams(ids: list[int]) -> list[tuple]:
        padded = ["start", "start", *ids, "end"]
        return list(zip(padded, padded[1:], padded[2:]))
