"""Encode words with the pieces of a SentencePiece model by one forward pass over a trie.

The model's pieces form a lattice over a word. A BPE model allows exactly one
path: the one in which each piece follows a piece that it doesn't merge with.
So the best path to each prefix is known as soon as its last piece is, and as
with any Viterbi pass, it depends on shorter prefixes alone. Words that start
alike share that work: sorted, they are the leaves of a trie in depth-first
order, and each keeps the forward states of the prefix it shares with the word
before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import regex
import sentencepiece

SPACE = "▁"
#: A word with the marks before it. No piece has a mark after another character.
_MARKED = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class _Answers(dict):
    """Answers of a function, kept for the most recent 500,000 questions or fewer."""

    def __init__(self, function: Callable[[tuple[str, str]], bool]) -> None:
        self.function = function

    def __missing__(self, question: tuple[str, str]) -> bool:
        if len(self) >= 500_000:
            self.clear()
        answer = self[question] = self.function(question)
        return answer


class PieceModel:
    """Pieces of a BPE model with byte fallback, read from the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.surface = [b""] * len(ids)  # the bytes that each id stands for
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes = [0] * 256
        for i in ids:
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(piece[1:-1], 16)])
            elif not (source.is_control(i) or source.is_unknown(i)):
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece!r} goes over the start of a word")
                self.ids[piece], self.scores[piece] = i, source.get_score(i)
                self.surface[i] = piece.replace(SPACE, " ").encode()
        # Lengths of the pieces that end in the same two characters, longest first.
        tails: dict[str, set[int]] = {}
        for piece in self.ids:
            tails.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {tail: sorted(own - {1}, reverse=True) for tail, own in tails.items()}
        self.stable = _Answers(self._stays)

    def _stays(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of both pieces gives these two pieces again."""
        left, right = pair
        parts, border = [*left, *right], len(left)
        scores, never = self.scores, -1e30
        gains = [scores.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > never:
            at = gains.index(best)
            if at == border - 1:
                return False
            border -= at < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = scores.get(parts[at - 1] + parts[at], never)
            if at < len(gains):
                gains[at] = scores.get(parts[at] + parts[at + 1], never)
        return parts == [left, right]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each of the distinct, sorted ``words``."""
        known, lengths, stable = self.ids, self.lengths, self.stable.__getitem__
        out: list[list[int]] = []
        last: list[str] = [""]  # last[i] is the last piece of the first i characters
        before = ""
        for word in words:
            keep, limit = 0, min(len(before), len(word), len(last) - 1)
            while keep < limit and before[keep] == word[keep]:
                keep += 1
            del last[keep + 1:]
            for end in range(keep + 1, len(word) + 1):
                for size in lengths.get(word[end - 2:end] if end > 1 else word[0], ()):
                    if size > end:
                        continue
                    piece = word[end - size:end]
                    if piece in known and (size == end or stable((last[end - size], piece))):
                        last.append(piece)
                        break
                else:  # a character by itself, which may have no piece
                    last.append(word[end - 1])
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            ids: list[int] = []
            for piece in reversed(pieces):
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:
                    ids += (self.bytes[b] for b in piece.encode())
            out.append(ids)
            before = word
        return out

    def words(self, text: str) -> list[str]:
        return _MARKED.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``. Bytes that aren't valid UTF-8 become U+FFFD."""
        return self.text_of(self.surface_of(ids))

    def surface_of(self, ids: list[int]) -> bytes:
        return b"".join(map(self.surface.__getitem__, ids))

    def text_of(self, surface: bytes) -> str:
        return surface.decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The model, kept between the tasks of a worker."""
    return PieceModel(model)
