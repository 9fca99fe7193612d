"""Token ids of whole text columns, with each distinct piece of text encoded once."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from retailcast.llm.words import WHITE_SPACE, ByteHashes, text_bytes

# The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_PIECES = 1 << 18


class Encoder:
    """Encodes texts piece by piece and remembers the pieces.

    ``_cuts`` finds places that no token runs across, so a text can be cut
    there and the ids of its pieces put in a row.  ``tokens`` holds the
    bytes of each id.
    """

    tokens: list[bytes]

    def __init__(self) -> None:
        self.forget()

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = self.length = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids = self._ids([x.decode("utf-8", "replace") for x in pieces])
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.pool) + np.cumsum(length) - length
        self.pool = np.concatenate([self.pool, np.fromiter((x for y in ids for x in y), np.uint32, length.sum())])
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.at, self.length = np.insert(self.at, place, at), np.insert(self.length, place, length)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the offset of each text's first; null is empty."""
        data, offsets = text_bytes(texts)
        start = np.union1d(self._cuts(data), offsets[:-1][np.diff(offsets) > 0])
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        end = np.append(start[1:], len(data))
        distinct, first, piece = np.unique(ByteHashes(data).of(start, end), return_index=True, return_inverse=True)
        if len(self.known) > MOST_PIECES:
            self.forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[start[i]:end[i]] for i in first[new]])
        slot = np.searchsorted(self.known, distinct)[piece]
        length = self.length[slot]
        ends = np.cumsum(length)
        ids = self.pool[np.repeat(self.at[slot] - (ends - length), length) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(start, offsets)]


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others are numbered from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


class ByteLevelEncoder(Encoder):
    """A byte-level vocabulary from a JSON file of the tokenizers library.

    With ``added``, the strings of added tokens, such as an end mark,
    become those tokens; otherwise they are ordinary text.
    """

    def __init__(self, vocabulary: str, added: bool = True):
        super().__init__()
        with open(vocabulary, encoding="utf-8") as file:
            content = json.load(file)
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): rank for token, rank in content["model"]["vocab"].items()}
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.tokens = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, rank in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
            self.tokens[rank] = token
        self.bpe = tiktoken.Encoding(
            "corpus", pat_str=PATTERN, mergeable_ranks={k: v for k, v in ranks.items() if v not in special.values()},
            special_tokens=special if added else {})

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Where white space follows a visible character."""
        white = WHITE_SPACE[data]
        cut = np.flatnonzero(white[1:] & ~white[:-1]) + 1
        a, b, c = (data[np.maximum(cut - i, 0)] for i in (3, 2, 1))
        # Not behind a character that may be white space beyond ASCII.
        spaces = (b == 0xC2) & ((c == 0x85) | (c == 0xA0)) | (a == 0xE2) & ((b == 0x80) | (b == 0x81)) | ((a == 0xE1) | (a == 0xE3)) & (c == 0x80)
        return cut[~spaces]

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        return [self.bpe.encode(x, allowed_special="all", disallowed_special=()) for x in pieces]


class SpacedPieceEncoder(Encoder):
    """A sentencepiece vocabulary whose pieces hold spaces only in front.

    The model itself puts a space before a text.  Texts given here must
    have that space already, and are encoded as the model encodes them
    without it.
    """

    SPACE = "\u2581"

    def __init__(self, model: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        self.tokens = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if self.SPACE in piece.lstrip(self.SPACE):
                raise ValueError(f"piece {piece!r} has a space behind other characters")
            self.tokens.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(self.SPACE, " ").encode())

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Where a space follows another character."""
        return np.flatnonzero((data[1:] == 0x20) & (data[:-1] != 0x20)) + 1

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        space = [self.model.piece_to_id(self.SPACE)]
        return [ids or space for ids in self.model.encode([x[1:] for x in pieces], num_threads=1)]


@lru_cache(maxsize=4)
def encoder_for(kind: type[Encoder], *options: object) -> Encoder:
    """The encoder that all tasks of a worker process share."""
    return kind(*options)
