"""Token ids of whole texts, by way of their distinct words.

The tokenizer parts texts at white space and where punctuation follows a
letter, so a text's ids are those of its pieces in a row.  Most pieces of a
corpus repeat: each distinct one is tokenized once per worker and looked up
from then on.
"""

from __future__ import annotations

import os
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts with these are tokenized as a whole: separators that Arrow takes for
#: white space and the tokenizer does not, and the start of special tokens.
_WHOLE = r"[\x1c-\x1f]|<\|"
_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_PUNCTUATION = np.isin(_BYTES, np.frombuffer(string.punctuation.encode(), np.uint8))
_ALNUM = np.isin(_BYTES, np.frombuffer((string.ascii_letters + string.digits).encode(), np.uint8))
#: Second bytes of the Latin-1 letters from 0xC0 on (all but the signs for times and division).
_LATIN = (_BYTES >= 0x80) & (_BYTES <= 0xBF) & ~np.isin(_BYTES, (0x97, 0xB7))


def _byte_letters() -> dict[int, str]:
    """The visible character by which a byte-level vocabulary writes each byte:
    its own Latin-1 character, or one from 256 on for bytes without a visible one."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_LETTER_OF = _byte_letters()


class WordEncoder:
    """Tokenizes piece by piece, for byte-level tokenizers that lower-case and
    whose units never join over white space or from a letter to punctuation.

    Remembers at most about ``max_pieces`` distinct pieces, then starts afresh.
    """

    def __init__(self, path: str, max_pieces: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        from tokenizers import Tokenizer
        self.tokenizer, self.max_pieces = Tokenizer.from_file(path), max_pieces
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _learn(self, pieces: list[str]) -> None:
        # a run of letters or of punctuation is one unit of the model, which is much faster without the steps before it
        split, other = self.tokenizer.model.tokenize, []
        for piece in pieces:
            if piece.isascii() and piece.isalpha() or not piece.strip(string.punctuation):
                self._add(piece, [t.id for t in split(piece)])
            elif piece.isalpha() and max(piece) <= "\xff" and piece.islower():
                self._add(piece, [t.id for t in split("".join(map(_LETTER_OF.get, piece.encode())))])
            else:
                other.append(piece)
        for piece, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self._add(piece, found.ids)

    def _add(self, piece: str, ids: list[int]) -> None:
        self.number[piece] = len(self.ends) - 1
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32), and where each text's ids start and the
        last ones end.  A null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ids, ends = self._encode_pieces(texts)
        whole = pc.match_substring_regex(texts, _WHOLE).to_pylist()
        if any(whole):
            own = [np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
                   if alone else ids[ends[i]:ends[i + 1]] for i, alone in enumerate(whole)]
            ids, ends = np.concatenate(own), np.concatenate([[0], np.cumsum([len(x) for x in own])])
        return ids, ends

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.number) > self.max_pieces:
            self._forget()
        lists = pc.utf8_split_whitespace(_part_punctuation(texts))
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if missing := [x for x in distinct if x not in self.number]:
            self._learn(missing)
        entry = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        ids, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        start, size = ends[entry], ends[entry + 1] - ends[entry]
        piece = coded.indices.to_numpy()
        sizes = size[piece]
        until = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(start[piece] - until[:-1], sizes)
        at += np.arange(len(at))
        offsets = lists.offsets.to_numpy()
        return ids[at] if len(ids) else np.empty(0, np.uint32), until[offsets - offsets[0]]


def _part_punctuation(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """The texts with A-Z in lower case and a space between a letter or digit
    and the ASCII punctuation behind it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    codes = _LOWER[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data else np.empty(0, np.uint8)
    letter = _ALNUM[codes]
    letter[1:] |= (codes[:-1] == 0xC3) & _LATIN[codes[1:]]
    gaps = np.flatnonzero(letter[:-1] & _PUNCTUATION[codes[1:]]) + 1
    offsets = offsets - offsets[0]
    offsets = offsets + np.searchsorted(gaps, offsets)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(np.insert(codes, gaps, 32)))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one for each worker process."""
    return WordEncoder(path)
