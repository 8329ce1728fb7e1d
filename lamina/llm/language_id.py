"""Tell a text's language with a small convolutional network over its bytes.

The input of the convolution is one-hot bytes, so a filter of width w is w
tables with one number per byte value, and its response at a position is a sum
of w lookups. Each filter's largest response in a window of 256 bytes feeds a
softmax over the languages; a document's result is the mean over its windows.
Training and inference are numpy; Spark deals out the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.llm.common import read, with_computed
from lamina.sources.tables import bounded_broadcast

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteNetwork:
    """``tables[j]`` has shape (width, 256, filters); ``weights`` (all filters + 1, languages)."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each width, tables by two bytes at once: half as many lookups."""
        out = []
        for table in self.tables:
            steps = [(table[k][:, None] + table[k + 1][None, :]).reshape(65536, -1)
                     for k in range(0, len(table) - 1, 2)]
            out.append(steps + ([np.repeat(table[-1], 256, axis=0)] if len(table) % 2 else []))
        return out

    def pooled(self, windows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        """Largest response of each filter in each window, rectified, and a constant 1."""
        padded = np.zeros((len(windows), WINDOW + 1), np.uint16)
        padded[:, :WINDOW] = windows
        codes = (padded[:, :-1] << 8) | padded[:, 1:]
        parts = []
        for width, steps in zip(WIDTHS, pairs):
            n = WINDOW - width + 1
            response = steps[0][codes[:, :n]]
            for k, step in enumerate(steps[1:], 1):
                response += step[codes[:, 2 * k:2 * k + n]]
            parts.append(response.max(axis=1))
        return np.hstack([np.maximum(np.hstack(parts), 0), np.ones((len(windows), 1), np.float32)])

    def probabilities(self, windows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        # Small slices keep the responses in the processor's cache.
        scores = np.vstack([self.pooled(windows[i:i + 64], pairs) for i in range(0, len(windows), 64)]) @ self.weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled with zeros, and each text's number of windows."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    joined = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), counts


def train(samples: list[tuple[str, str]], epochs: int = 12, batch: int = 64, rate: float = 0.01,
          seed: int = 7) -> ByteNetwork:
    """Fit the network to (language, text) samples by Adam on the cross-entropy.

    Each sample is cut to a random length in each epoch, so that the network
    also learns short texts.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in samples})
    target = np.array([languages.index(lang) for lang, _ in samples], int)
    texts = [text.encode().lower()[:WINDOW] for _, text in samples]
    net = ByteNetwork(languages,
                      [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(languages))).astype(np.float32))
    params = [*net.tables, net.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs if samples else 0):
        for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            lengths = np.where(rng.random(len(chosen)) < 0.5, WINDOW, rng.integers(8, WINDOW, len(chosen)))
            x, _ = cut_windows([texts[i][:n] for i, n in zip(chosen, lengths)])
            rows, own = np.arange(len(x))[:, None], np.arange(FILTERS)[None, :]
            places, tops = [], []
            for table, width in zip(net.tables, WIDTHS):
                n = WINDOW - width + 1
                response = sum(table[k][x[:, k:k + n]] for k in range(width))
                places.append(response.argmax(axis=1))
                tops.append(response.max(axis=1))
            pooled = np.hstack([np.maximum(np.hstack(tops), 0), np.ones((len(x), 1), np.float32)])
            scores = pooled @ net.weights
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(x)), target[chosen]] -= 1
            p /= len(x)
            down = (p @ net.weights.T)[:, :-1] * (pooled[:, :-1] > 0)
            gradients = []
            for j, (table, width) in enumerate(zip(net.tables, WIDTHS)):
                g = np.zeros_like(table)
                for k in range(width):
                    np.add.at(g[k], (x[rows, places[j] + k], own), down[:, j * FILTERS:(j + 1) * FILTERS])
                gradients.append(g)
            gradients.append(pooled.T @ p)
            step += 1
            for value, g, (m, v) in zip(params, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """Up to ``per_language`` documents of each language: a piece from the start and one from the middle."""
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    chance = F.xxhash64(F.lit("sample"), "doc_id", F.length("text"))
    # Thin out first, so that no language is sorted as a whole.
    share = F.least(F.lit(1.0), F.lit(2.0 * per_language) / F.col("n"))
    counts = bounded_broadcast(labelled.groupBy("lang").agg(F.count("*").alias("n")), 10_000)
    pieces = (labelled.select("lang", chance.alias("chance"), F.substring("text", 1, WINDOW).alias("head"),
                              F.substring(F.col("text"), F.floor(F.length("text") / 2).cast("int") + 1,
                                          F.lit(WINDOW)).alias("middle"))
              .join(counts, "lang").where(F.pmod("chance", F.lit(1_000_000)) < share * 1_000_000)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("chance", "head")))
              .where(F.col("rank") <= per_language))
    return [(r.lang, text) for r in pieces.orderBy("lang", "rank").collect() for text in (r.head, r.middle) if text]


def fit_language_network(docs: DataFrame, per_language: int = 1500) -> ByteNetwork:
    """Learn from ``lang`` and ``text`` of at most ``per_language`` documents of each language.

    Rows with NULL in either, and empty texts, teach nothing.
    """
    return train(labelled_sample(docs, per_language))


def identify_language(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), from all of ``text`` and nothing else.

    NULL texts and texts without a letter get ``und`` with score 0, as does
    every text if the network knows no language. Columns of these names are
    replaced, others pass through.
    """
    def make():
        pairs = net.pair_tables()

        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            names, scores = [UNKNOWN] * len(batch), [0.0] * len(batch)
            texts = batch.column("text").to_pylist()
            known = [i for i, t in enumerate(texts) if net.languages and t and _LETTER.search(t)]
            at = 0
            while at < len(known):  # about 4 MB of text at once, or one long text
                some, size = [], 0
                while at < len(known) and (not some or size < 4_000_000):
                    some.append(known[at])
                    size += len(texts[known[at]])
                    at += 1
                windows, counts = cut_windows([texts[i].encode().lower() for i in some])
                mean = np.add.reduceat(net.probabilities(windows, pairs), np.cumsum(counts) - counts) / counts[:, None]
                for i, row in zip(some, mean):
                    best = int(row.argmax())
                    names[i], scores[i] = net.languages[best], min(1.0, float(row[best]))
            return {"lang_pred": names, "score": scores}
        return compute

    return with_computed(docs, {"lang_pred": ("string", pa.string()), "score": ("double", pa.float64())}, make)


def held_out() -> Column:
    """True for the quarter of documents that is kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; the network never saw those held out."""
    docs = read(spark, sf_dir, "documents")
    net = fit_language_network(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), net).drop("text")
