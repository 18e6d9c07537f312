"""Licences that documents state, by similarity to known wordings.

Full texts, headers and short notices are looked for anywhere in a text, across line
breaks: stretches of words are compared with each wording by the Dice coefficient over
word pairs. Only stretches of about a wording's size can be similar enough, and only
texts that share enough pairs with it have any, so most are passed over unsearched.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.license_wordings import known_wordings
from meterline.llm.texts import documents, whole_text

Pair = tuple[str, str]
_words = re.compile(r"\w+(?:\.\d+)*").findall
# Other spellings of the same words.
SPELLINGS = {
    "licence": "license", "non-commercial": "noncommercial", "share-alike": "sharealike",
    "share alike": "sharealike", "noderivs": "noderivatives", "no derivatives": "noderivatives",
}


def word_pairs(text: str) -> list[Pair]:
    """Neighbouring words, in lower case and with one spelling of each."""
    text = text.lower()
    for other, usual in SPELLINGS.items():
        text = text.replace(other, usual)
    words = _words(text)
    return list(zip(words, words[1:]))


class Wording:
    """The word pairs of one wording, and those without which it names another licence."""

    def __init__(self, name: str, text: str):
        self.name = name
        pairs = word_pairs(text)
        self.counts, self.size = Counter(pairs), len(pairs)
        lead, _, rest = text.partition("{")
        named = len(_words(lead)), len(_words(lead + rest.partition("}")[0]))
        self.must = set(pairs[max(named[0] - 1, 0) : named[1] - 1]) if rest else set()

    def stretches(self, hits: list[tuple[int, Pair]], least: float) -> Iterator[tuple[float, int, int]]:
        """Score, first and last pair of the best similar stretch up to each shared pair.

        The score, 2 x shared pairs - ``least`` x pairs of both, is 0 or more if the Dice
        coefficient is ``least`` or more, and grows with the length of what is alike.
        """
        hits = [(at, pair) for at, pair in hits if pair in self.counts]
        places = np.array([at for at, _ in hits])
        # Longer stretches are too long for any overlap.
        begins = np.searchsorted(places, places - self.size * (2 - least) / least)
        gains = places * least
        seen = defaultdict(list)
        for i, (at, pair) in enumerate(hits):
            before = seen[pair]
            before.append(i)
            spare = len(before) - self.counts[pair]  # a pair counts as often as the wording has it
            gains[before[spare - 1] + 1 if spare > 0 else 0 : i + 1] += 2
            if not all(p in seen for p in self.must):
                continue
            end = min((seen[p][-1] for p in self.must), default=i) + 1
            part = gains[begins[i] : end][::-1]
            if len(part):
                best = int(part.argmax())
                score = part[best] - least * (self.size + at + 1)
                if score > -1e-9:
                    yield round(float(score), 6), int(places[end - 1 - best]), at


class Scanner:
    """All wordings, found by the pairs that they share with a text."""

    def __init__(self, wordings: tuple[tuple[str, str], ...], least: float):
        self.least = least
        self.wordings = [Wording(name, text) for name, text in dict.fromkeys(wordings)]
        self.known = {pair for w in self.wordings for pair in w.counts}
        # Wordings that name their licence are looked up by that, others by all their pairs.
        self.named, self.owners = defaultdict(list), defaultdict(list)
        for w in self.wordings:
            if w.must:
                self.named[max(w.must)].append(w)
            else:
                for pair, count in w.counts.items():
                    self.owners[pair].append((w, count))

    def candidates(self, found: Counter) -> Iterator[Wording]:
        """Wordings that share enough pairs with a text to be in it."""
        shared = Counter()
        for pair, count in found.items():
            for w in self.named.get(pair, ()):
                if all(p in found for p in w.must):
                    yield w
            for w, own in self.owners.get(pair, ()):
                shared[w] += min(own, count)
        yield from (w for w, n in shared.items() if (2 - self.least) * n >= self.least * w.size - 1e-9)

    def names(self, text: str) -> list[str]:
        """Sorted names of the licences in a text; where wordings overlap, the most alike count."""
        known = self.known
        hits = [(at, pair) for at, pair in enumerate(word_pairs(text)) if pair in known]
        stretches = [
            (-score, first, last, w.name)
            for w in self.candidates(Counter(pair for _, pair in hits))
            for score, first, last in w.stretches(hits, self.least)
        ]
        chosen: list[tuple[float, int, int, str]] = []
        for stretch in sorted(stretches):
            score, first, last, _ = stretch
            if all(score == s or last < a or b < first for s, a, b, _ in chosen):
                chosen.append(stretch)
        return sorted({name for *_, name in chosen})


@lru_cache(maxsize=2)
def _scanner(wordings: tuple[tuple[str, str], ...] | None, least: float) -> Scanner:
    return Scanner(tuple(known_wordings()) if wordings is None else wordings, least)


def scan_licenses(
    docs: DataFrame, wordings: list[tuple[str, str]] | None = None, least: float = 0.8,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``key`` and ``licenses`` (sorted names found anywhere) of every row's whole text.

    ``wordings`` are pairs of name and wording, by default ``known_wordings()``. One row per
    input row, repeated rows included; other columns are left out. NULL and empty texts have
    none, an empty table gives no rows. Of equally similar wordings all count.
    """
    chosen = None if wordings is None else tuple(wordings)

    @F.arrow_udf("array<string>")
    def licenses(texts: pa.Array) -> pa.Array:
        names = _scanner(chosen, least).names
        return pa.array([names(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    return docs.select(F.col(key), licenses(whole_text(text)).alias("licenses"))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Name the licences that every stored document states, to sort out what may be used."""
    return scan_licenses(documents(spark, folder))
