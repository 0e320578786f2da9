"""Encoding texts into subword pieces and decoding them, by a table of last pieces.

For byte-pair vocabularies every prefix of a text has one last piece.  The table
is filled from left to right: an automaton gives the pieces that end at a
position, and the one piece that the encoding of the text before it can be
followed by, without a merge across the border, is the last one there.  Ids are
read from the end backwards.

Where no piece holds a space mark after another character, or a line feed, a text
falls into segments that begin at those and are encoded by themselves; segments
that occur often are kept in memory.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
SEGMENT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
KEPT_SEGMENTS = 400_000
KEPT_PAIRS = 1_000_000
NONE = -1
SLICE = 2_500  # texts encoded together


class Pieces(dict):
    """A piece vocabulary; as a mapping, each segment's ids as bytes of 32-bit integers."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.shown = [p.replace(MARK, " ") for p in self.pieces]
        for i in ids:
            if model.is_control(i):
                self.shown[i] = ""
        for b, i in self.byte_ids.items():  # bytes beyond ASCII stand as lone surrogates until they are read together
            self.shown[i] = chr(b) if b < 128 else chr(0xDC00 + b)
        self.shown[self.unknown] = " ⁇ "
        self.in_segments = not any(MARK in p.lstrip(MARK) for p in self.ids)
        self.in_lines = not any("\n" in p for p in self.ids)
        self.borders = {MARK, "\n"} if self.in_lines else {MARK}
        self.width = [len(p) for p in self.pieces]
        self.follows: list[dict[int, bool]] = [{} for _ in ids]  # by right piece, then by left piece
        self.pairs = 0
        self.earlier: dict[str, bytes] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for p, i in self.ids.items():
            found.add_word(p, (i, len(p), self.follows[i].get))
        found.make_automaton()
        return found

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by repeatedly merging the best pair, the leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.score[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.score]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stays(self, left: int, right: int) -> bool:
        """Whether the piece ``right`` stays one of its own after ``left`` (or at the start, if that is NONE)."""
        if self.pairs > KEPT_PAIRS:
            self.pairs = 0
            for known in self.follows:
                known.clear()
        before, piece = "" if left == NONE else self.pieces[left], self.pieces[right]
        self.pairs += 1
        self.follows[right][left] = stays = self.merge(before + piece) == [before, piece][not before:]
        return stays

    def last_pieces(self, segment: str) -> list[int]:
        """The last piece of each prefix; NONE for the empty one and after a character outside the vocabulary."""
        last, filled = [NONE], 0
        for end, (piece, width, follows) in self.automaton.iter(segment):
            if end < filled:  # its piece is known
                continue
            while filled < end:  # only a character outside the vocabulary has no piece
                last.append(NONE)
                filled += 1
            before = last[-width]
            known = follows(before)
            if known or known is None and self.stays(before, piece):
                last.append(piece)
                filled += 1
        return last + [NONE] * (len(segment) - filled)

    def encode_segment(self, segment: str) -> list[int]:
        last, width, ids, end = self.last_pieces(segment), self.width, [], len(segment)
        while end:
            piece = last[end]
            if piece != NONE:
                ids.append(piece)
                end -= width[piece]
                continue
            end -= 1
            if self.byte_ids:
                ids.extend(self.byte_ids[b] for b in reversed(segment[end].encode()))
            else:
                ids.append(self.unknown)
        ids.reverse()
        return ids

    def __missing__(self, key: str) -> bytes:
        """A key that begins with a space mark or line feed is a segment as it stands; others lack their mark."""
        if len(self) > KEPT_SEGMENTS:
            self.earlier = dict(self)  # what is asked for again moves back from here
            self.clear()
        ids = self.earlier.pop(key, None)
        if ids is None:
            ids = array("i", self.encode_segment(key if key[:1] in self.borders else MARK + key)).tobytes()
        if len(key) < 64:
            self[key] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as bytes of 32-bit integers."""
        if not text:
            return b""
        marked = MARK + text.replace(" ", MARK)
        return b"".join(map(self.__getitem__, SEGMENT.findall(marked))) if self.in_segments else self[marked]

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Ids of many texts; each different word of theirs is looked up once."""
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, f"^$|^ |  |{MARK}") if self.in_segments else pa.array([True] * len(texts))
        plain = texts.filter(pc.invert(odd))
        words = pc.split_pattern(pc.replace_substring(plain, "\n", " \n") if self.in_lines else plain, " ")
        different = words.flatten().dictionary_encode()
        coded = [self[w] for w in different.dictionary.to_pylist()]
        n_words = len(coded)
        coded += [self.encode(t) for t in texts.filter(odd).to_pylist()]
        table = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(c) // 4 for c in coded)]), pa.int32()),
                                         pa.array(np.frombuffer(b"".join(coded), np.int32)))
        ids = table.take(pa.concat_arrays([different.indices, pa.array(range(n_words, len(coded)), pa.int32())]))
        ends = np.cumsum([0, *words.value_lengths().to_pylist(), *[1] * (len(coded) - n_words)])
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(ends)), ids.values).take(
            pa.array(np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"))))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; byte pieces in a row are read as UTF-8."""
        text = "".join(map(self.shown.__getitem__, ids))
        if not text.isascii():
            text = text.encode(errors="surrogateescape").decode(errors="replace")
        return text[1:] if text[:1] == " " and self.pieces[ids[0]][:1] == MARK else text


@lru_cache(2)
def load(path: str) -> Pieces:
    return Pieces(path)


def encode(text: Column, model: str) -> Column:
    """Piece ids of each text, as an array of integers; null and empty texts have none.

    ``model`` is the path of a piece model, readable on every machine.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        pieces = load(model)
        return pa.concat_arrays([pieces.encode_all(texts.slice(at, SLICE)) for at in range(0, max(len(texts), 1), SLICE)])

    return ids(text)


def decode(ids: Column, model: str) -> Column:
    """The text of each array of piece ids; null and empty arrays give an empty text."""
    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        pieces, values = load(model), arrays.values.to_numpy(zero_copy_only=False)
        ends, known = arrays.offsets.to_numpy(), arrays.is_valid().to_numpy(zero_copy_only=False)
        return pa.array([pieces.decode(values[a:b].tolist() if k else []) for a, b, k in zip(ends[:-1], ends[1:], known)], pa.string())

    return texts(ids)
