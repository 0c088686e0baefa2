"""Encoding whole texts with a ``tokenizers`` file, each distinct piece of text once.

Byte-level and word-level BPE never merge across certain places, such as the
gap between a word and the white space after it.  Texts are cut at such places,
every distinct piece is encoded once per process, and the ids are put together
again.  Pieces repeat so often that this saves most of the encoder's work.

A text that holds one of the tokenizer's added tokens, such as an end mark, is
encoded as a whole, since such a token stands for itself wherever it occurs.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillstone.llm.text import IS_SPACE, LOWER, ragged_ranges, resident, spans_as_array, text_bytes

#: Distinct pieces that a process remembers before it starts afresh.
REMEMBERED_PIECES = 600_000

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True

IS_MARK = np.zeros(256, bool)
IS_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True


def piece_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Byte positions at which no token can span both sides.

    These are the bounds of the texts, and within them the places after a
    character that surely isn't white space and before white space, between a
    letter and a punctuation mark, and after a lone line feed.
    """
    if len(data) == 0:
        return text_bounds[:1]
    before = [np.concatenate([np.zeros(k, np.uint8), data[:-k]]) if k < len(data)
              else np.zeros(len(data), np.uint8) for k in (1, 2, 3)]
    space, solid = IS_SPACE[data], (before[0] > 0x20) & (before[0] < 0x7F)
    # Characters of two bytes are solid but for U+0080 to U+00BF, those of three but for
    # U+1000 to U+3FFF, where all other white space lies.
    wide = before[0] >= 0x80
    solid |= wide & (before[1] >= 0xC3) & (before[1] < 0xE0)
    solid |= wide & (before[2] >= 0xE4) & (before[2] < 0xF0)
    letter = IS_LETTER[before[0]] | ((before[1] == 0xC3) & (before[0] != 0x97) & (before[0] != 0xB7) & wide)
    cut = solid & space
    cut |= letter & IS_MARK[data]
    cut |= (before[0] == 0x0A) & np.concatenate([[False], cut[:-1]]) & (data > 0x20) & (data != 0x7F) & (data < 0x80)
    cut[text_bounds[text_bounds < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data))


class PieceEncoder:
    """Encodes texts to ids, remembering the ids of pieces met before."""

    def __init__(self, path: str):
        # A task has one core; threads would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added_tokens = "|".join(map(re.escape, added))
        #: Whether the tokenizer lower-cases texts itself, so that "The" and "the" are one piece.
        self.uncased = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        self.forget()

    def forget(self) -> None:
        """Piece k of ``known`` has ids ``ids[bounds[k]:bounds[k + 1]]``."""
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces that aren't known yet, many in one text with commas between them."""
        plain = [p for p in pieces if b"," not in p and (p[0] == 0x20 or IS_LETTER[p[0]])]
        plain_set = set(plain)
        ids, sizes = [self.ids], []
        joined = [b" ,".join([b"", *plain[k:k + 256], b""]).decode() for k in range(0, len(plain), 256)]
        encoded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        for k, encoding in enumerate(encoded):
            part = np.array(encoding.ids, np.uint32)
            commas = np.flatnonzero(part == part[0])
            if len(commas) != len(plain[256 * k:256 * k + 256]) + 1:
                plain_set.difference_update(plain[256 * k:256 * k + 256])
                continue
            ids.append(part[part != part[0]])
            sizes.append(np.diff(commas) - 1)
        done = [p for p in plain if p in plain_set]
        rest = [p for p in pieces if p not in plain_set]
        for encoding in self.tokenizer.encode_batch_fast([p.decode() for p in rest],
                                                         add_special_tokens=False):
            ids.append(np.array(encoding.ids, np.uint32))
            sizes.append([len(ids[-1])])
        self.known.update(zip(done + rest, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.concatenate(ids)
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the bounds of each text's ids."""
        whole = []
        if self.added_tokens:
            marked = pc.fill_null(pc.match_substring_regex(texts, self.added_tokens), False)
            whole = np.flatnonzero(marked.to_numpy(zero_copy_only=False)).tolist()
        if not whole:
            return self.encode_pieces(texts, end_id)
        ids, sizes, done = [], [], 0
        for k in [*whole, len(texts)]:
            found, bounds = self.encode_pieces(texts.slice(done, k - done), end_id)
            ids.append(found)
            sizes.append(np.diff(bounds))
            if k < len(texts):
                found = self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids
                ids.append(np.array([*found, end_id], np.uint32))
                sizes.append([len(found) + 1])
            done = k + 1
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)

    def encode_pieces(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for texts without added tokens."""
        data, text_bounds = text_bytes(texts)
        if self.uncased:
            data = LOWER[data]
        bounds = piece_bounds(data, text_bounds)
        pieces = spans_as_array(data, bounds).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        if new := [piece for piece in distinct if piece not in self.known]:
            self.learn(new)
        slots = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        slots = slots[pieces.indices.to_numpy()]
        starts, lengths = self.bounds[slots], self.bounds[slots + 1] - self.bounds[slots]

        # One place after each text's own ids stays free for the end id.
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(bounds[:-1], text_bounds)]
        out_bounds = ends + np.arange(len(ends))
        out = np.full(out_bounds[-1], end_id, np.uint32)
        own = np.ones(len(out), bool)
        own[out_bounds[1:] - 1] = False
        out[own] = self.ids[ragged_ranges(starts, lengths)]
        return out, out_bounds


def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file."""
    return resident(PieceEncoder, path)
