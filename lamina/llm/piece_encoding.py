"""Encode a table's texts to SentencePiece ids, and decode ids to texts."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.common import read, with_computed
from lamina.llm.piece_model import PieceModel, piece_model
from lamina.llm.word_hashes import text_blocks

MODEL_FILE = "piece_bpe_32k.model"
BATCH_CHARS = 16_000_000
IDS = ("array<int>", pa.list_(pa.int32()))


def default_model() -> bytes:
    """The model in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


class EncodedBlock:
    """The ids of a block of texts; each distinct word is encoded once."""

    def __init__(self, pieces: PieceModel, texts: list[str | None]) -> None:
        self.pieces, self.texts = pieces, texts
        number: dict[str, int] = {}
        self.words = [np.array([number.setdefault(w, len(number)) for w in pieces.words(t or "")], np.int64) for t in texts]
        order = sorted(number)
        self.ids_of: list[list[int]] = [[]] * len(number)
        for word, own in zip(order, pieces.encode_words(order)):
            self.ids_of[number[word]] = own

    def ids(self) -> pa.Array:
        sizes = np.array([len(x) for x in self.ids_of] + [0], np.int64)
        flat = np.array([i for own in self.ids_of for i in own], np.int32)
        starts = np.cumsum(sizes) - sizes
        # Copy each word's run of ids to the places where the word stands.
        words = np.concatenate([*self.words, np.array([], np.int64)])
        runs = sizes[words]
        ends = np.cumsum(runs)
        values = flat[np.arange(runs.sum()) + np.repeat(starts[words] - ends + runs, runs)]
        borders = np.concatenate([[0], ends])[np.cumsum([0] + [len(x) for x in self.words])]
        return pa.ListArray.from_arrays(
            pa.array(borders, pa.int32()), pa.array(values, pa.int32()),
            mask=pa.array([t is None for t in self.texts], pa.bool_()))

    def restored(self) -> list[bool]:
        """Whether decoding the ids of each text gives it again; each distinct word is decoded once."""
        surface = [self.pieces.surface_of(own) for own in self.ids_of]
        return [text is None or self.pieces.text_of(b"".join(map(surface.__getitem__, own.tolist()))) == text
                for text, own in zip(self.texts, self.words)]


def encode_texts(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids", restored: str | None = None) -> DataFrame:
    """Add column ``ids`` with the ids of ``text``, as the SentencePiece library gives them.

    NULL stays NULL, an empty text has no ids. Any text can be encoded:
    characters without a piece become bytes. With ``restored``, a column of that name
    says whether decoding the ids gives the text again. Existing columns of these names
    are replaced, others pass through. Words are encoded once for every sixteen million
    characters, however often they occur there.
    """
    def make():
        pieces = piece_model(model)

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            found, same = [pa.array([], IDS[1])], [pa.array([], pa.bool_())]
            for block in text_blocks(batch.column(text), BATCH_CHARS):
                encoded = EncodedBlock(pieces, block)
                found.append(encoded.ids())
                if restored:
                    same.append(pa.array(encoded.restored(), pa.bool_()))
            return {ids: pa.concat_arrays(found)} | ({restored: pa.concat_arrays(same)} if restored else {})
        return compute

    return with_computed(df, {ids: IDS} | ({restored: ("boolean", pa.bool_())} if restored else {}), make)


def decode_ids(df: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add column ``text`` with the text that ``ids`` stand for; NULL stays NULL.

    A NULL id counts as nothing. An existing column of that name is replaced.
    """
    def make():
        pieces = piece_model(model)

        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            return {text: [None if own is None else pieces.decode([i for i in own if i is not None])
                           for own in batch.column(ids).to_pylist()]}
        return compute

    return with_computed(df, {text: ("string", pa.string())}, make)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ids of every document, and whether decoding them gives its text again.

    It does unless the text itself holds U+2581, which the model uses for spaces.
    """
    model = default_model()
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, model, restored="restored").select(
        "doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"), "restored")
