"""Find license notices in documents by patience alignment.

A notice's words are aligned with a stretch of the text: words that occur once
in both are anchors, the longest run of anchors in the same order stays, and
the gaps between them are aligned in the same way. Coverage is the share of the
notice's words that end up aligned, so missing, changed and added words cost
only themselves, unless they are words or versions that tell licenses apart.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.common import read, with_computed
from lamina.llm.license_templates import LICENSE_TEMPLATES, TELLING_WORDS

_WORD = regex.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def align(template: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, increasing in both lists."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:  # equal ends need no anchor
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        once = {w for w, n in Counter(template[a:b]).items() if n == 1}
        here = Counter(text[c:d])
        place = {text[j]: j for j in range(c, d) if text[j] in once and here[text[j]] == 1}
        anchors = _longest_rising([(i, place[template[i]]) for i in range(a, b) if template[i] in place])
        pairs += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second values rise, by patience sorting."""
    tops: list[int] = []
    chain: list[tuple] = []
    for i, j in pairs:
        pile = bisect_left(tops, j)
        link = (i, j, chain[pile - 1] if pile else None)
        tops[pile:pile + 1] = [j]
        chain[pile:pile + 1] = [link]
    out, link = [], chain[-1] if chain else None
    while link:
        out.append(link[:2])
        link = link[2]
    return out[::-1]


def _plain(word: str) -> str:
    """Versions in one form: v2.0 and 2.0 are 2."""
    if word[0] == "v" and word[1:2].isdigit():
        word = word[1:]
    return word.removesuffix(".0")


def _telling(words: list[str]) -> list[str]:
    return [w for w in words if w in TELLING_WORDS]


class LicenseScanner:
    def __init__(self, templates: list[tuple[str, str]], min_coverage: float) -> None:
        self.min_coverage = min_coverage
        self.templates = [(name, words, {w for w in words if w in TELLING_WORDS or w[0].isdigit()}, Counter(words))
                          for name, text in templates if (words := [_plain(w) for w in _WORD.findall(text.lower())])]
        self.known = {w for _, words, _, _ in self.templates for w in words}

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, coverage, first character, end) of every notice; where some overlap, of the best-aligned one."""
        words, spans = [], []
        places: dict[str, list[int]] = defaultdict(list)
        for m in _WORD.finditer(text.lower()):
            word = _plain(m[0])
            if word in self.known:
                places[word].append(len(words))
            words.append(word)
            spans.append(m.span())
        found = []
        for name, template, needed, counts in self.templates:
            if not needed <= places.keys():
                continue
            # A notice may lack some words, so it holds at least one of any more than that.
            lacking = int((1 - self.min_coverage) * len(template) + 1e-9)
            rare, left = [], lacking + 1
            for word, n in sorted(counts.items(), key=lambda x: (len(places.get(x[0], ())), -x[1])):
                rare.append(word)
                left -= n
                if left <= 0:
                    break
            slack = lacking + 2
            tried = -1
            for at, offset in sorted((p, template.index(w)) for w in rare for p in places.get(w, ())):
                start = max(0, at - offset - slack)
                if at <= tried:
                    continue
                stretch = words[start:at + len(template) - offset + slack]
                pairs = align(template, stretch)
                if (len(pairs) >= self.min_coverage * len(template) and pairs[-1][1] - pairs[0][1] < len(template) + slack
                        and needed <= {template[i] for i, _ in pairs}
                        and _telling(stretch[pairs[0][1]:pairs[-1][1] + 1]) == _telling(template)):
                    first, tried = start + pairs[0][1], start + pairs[-1][1]
                    found.append((len(pairs), (name, len(pairs) / len(template), spans[first][0], spans[tried][1])))
        best: list[tuple[str, float, int, int]] = []
        for _, hit in sorted(found, key=lambda h: (-h[0], -h[1][1], h[1][2], h[1][0])):
            if not any(hit[2] < b[3] and b[2] < hit[3] for b in best):
                best.append(hit)
        return sorted(best, key=lambda h: (h[2], h[0]))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = LICENSE_TEMPLATES,
                  min_coverage: float = 0.8) -> DataFrame:
    """Add ``notices``: an array of (license, coverage, start, end), by position in the text.

    A notice counts if at least ``min_coverage`` of its words are aligned. Case
    and punctuation don't matter; start and end are characters of the lower-cased
    text. Where notices overlap, the one with most aligned words counts, and
    every repeat of a notice is reported. NULL and empty texts have none. An
    existing column ``notices`` is replaced, others pass through.
    """
    fields = [("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]

    def make():
        scanner = LicenseScanner(templates, min_coverage)

        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            return {"notices": [[dict(zip(("license", "coverage", "start", "end"), hit)) for hit in scanner.scan(t or "")]
                                for t in batch.column("text").to_pylist()]}
        return compute

    return with_computed(docs, {"notices": (
        "array<struct<license:string,coverage:double,start:int,end:int>>", pa.list_(pa.struct(fields)))}, make)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices of every document."""
    found = scan_licenses(read(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    return found.withColumn("licenses", F.array_sort(F.array_distinct("notices.license")))
