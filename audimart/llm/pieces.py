"""SentencePiece text-to-ids and ids-to-text for merge-type (BPE) models.

Merge-type models are defined by repeated merging: of all neighbouring pieces
whose concatenation is in the vocabulary, the best-scored one (leftmost on a
tie) is joined, until none is left. The same ids come out of a search that
never merges the whole text. Every pair of neighbours in the result must
survive merging on its own, and just one split into pieces has that property;
so pieces are taken from the left, longest first, as long as each goes with
the one before it, and the search steps back where nothing fits. An
Aho-Corasick automaton finds the pieces that start at each position, pairs are
tested by merging the two again (and remembered), and a field of failed
positions keeps the search from trying one twice.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.llm.rows import free_name

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"

# Words and pairs each task remembers at most; the memory is emptied when full.
REMEMBERED = 800_000

# Longer words are encoded each time they occur.
LONGEST_REMEMBERED = 40

# Characters of text per Arrow batch handed back to Spark.
BATCH_CHARS = 2_000_000

_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def model_bytes(path: str | None = None) -> bytes:
    """The model file's content; by default the 32k model in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class _Remembered(dict):
    """Results of ``make`` by argument, emptied when full."""

    def __init__(self, make, longest: int | None = None):
        super().__init__()
        self._make, self._longest = make, longest

    def __missing__(self, key):
        value = self._make(key)
        if self._longest is None or len(key) <= self._longest:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class PieceCodec:
    """Encoder and decoder of one merge-type model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        text, training = proto.normalizer_spec, proto.trainer_spec
        if (
            training.model_type != training.BPE
            or not training.byte_fallback
            or training.treat_whitespace_as_suffix
            or text.precompiled_charsmap
            or text.remove_extra_whitespaces
            or not (text.add_dummy_prefix and text.escape_whitespaces)
            or {p.type for p in proto.pieces} - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError("only merge-type models with byte fallback and unchanged text are supported")
        self.end_id = training.eos_id
        self._id = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self._score = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self._byte_id = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self._spaced = {i for p, i in self._id.items() if p[0] == SPACE}
        self._surface = [self._shown(p, training.unk_surface) for p in proto.pieces]
        self._automaton = ahocorasick.Automaton()
        for piece in self._id:
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self._automaton.add_word(piece, len(piece))
        self._automaton.make_automaton()
        # No piece crosses from a word into the space before the next one, or a
        # line end; such texts are encoded word by word.
        crossing = any(SPACE in p.lstrip(SPACE) or "\n" in p and len(p) > 1 for p in self._id)
        self._words = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", re.S).findall
        self._word_ids = _Remembered(self._encode_word, LONGEST_REMEMBERED)
        self._fits = _Remembered(lambda pair: self.merge(pair[0] + pair[1]) == [*pair])

    def forget(self) -> None:
        """Give back the memory that remembered words and pairs take up."""
        self._word_ids.clear()
        self._fits.clear()

    @staticmethod
    def _shown(piece, unknown: str) -> str:
        if piece.type == _BYTE:
            value = int(piece.piece[3:5], 16)
            return chr(value) if value < 0x80 else chr(0xDC00 + value)
        return {_CONTROL: "", _UNKNOWN: unknown}.get(piece.type, piece.piece.replace(SPACE, " "))

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging it outright."""
        parts, score = list(text), self._score
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = score.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or found > best):
                    best, at = found, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _encode_word(self, word: str) -> tuple[int, ...]:
        # Lengths of the pieces that start at each position, shortest first; a
        # single character is always possible.
        lengths: dict[int, list[int]] = {}
        for end, length in self._automaton.iter(word):
            lengths.setdefault(end - length + 1, [1]).append(length)
        fits, size = self._fits, len(word)
        failed = bytearray(size // 8 + 1)
        taken: list[str] = []
        before, at = "", 0
        while at < size:
            options = lengths.get(at)
            if options is None:
                options = lengths[at] = [1]
            while options:
                end = at + options.pop()
                piece = word[at:end]
                if not failed[end >> 3] >> (end & 7) & 1 and (not at or fits[before, piece]):
                    taken.append(piece)
                    before, at = piece, end
                    break
            else:
                # Nothing fits here after the piece before: mark the place and step back.
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(taken.pop())
                before = taken[-1] if taken else ""
        ids: list[int] = []
        for piece in taken:
            known = self._id.get(piece)
            ids.extend([known] if known is not None else [self._byte_id[b] for b in piece.encode()])
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text and the end id; null and empty texts have the end id alone."""
        if not text:
            return [self.end_id]
        words = self._words(SPACE + text.replace(" ", SPACE))
        ids = list(chain.from_iterable(map(self._word_ids.__getitem__, words)))
        ids.append(self.end_id)
        return ids

    def decode(self, ids) -> str:
        """The text of ``ids``; bytes that form no character come back as replacement characters."""
        text = "".join(map(self._surface.__getitem__, ids))
        if not text.isascii() and re.search("[\udc80-\udcff]", text):
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "each-byte")
        # The space that encoding put in front of the text goes again.
        first = next((i for i in ids if self._surface[i]), self.end_id)
        return text[1:] if first in self._spaced else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut a batch so that no part has many more than ``BATCH_CHARS`` characters."""
    start = chars = 0
    for i, size in enumerate(pc.utf8_length(texts).to_pylist(), 1):
        chars += size or 0
        if chars >= BATCH_CHARS:
            yield start, i
            start, chars = i, 0
    if start < len(texts):
        yield start, len(texts)


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the ids of each whole text (end id included) and the text decoded from them.

    The text column itself is replaced by the decoded one unless the two names
    differ from every column of ``docs``; all other columns pass unchanged.
    Null and empty texts have the end id alone and decode to the empty text.
    """
    kept = [c for c in docs.columns if c.lower() not in (text_col.lower(), ids_col.lower(), decoded_col.lower())]
    source = free_name(docs, "source_text")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # One vocabulary file of fixed size.

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = batch.column(source)
            rest = batch.select(kept)
            for start, end in _slices(texts):
                flat, ends, decoded = array("i"), [0], []
                for text in texts.slice(start, end - start).to_pylist():
                    ids = codec.encode(text)
                    flat.extend(ids)
                    ends.append(len(flat))
                    decoded.append(codec.decode(ids))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))
                part = rest.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(decoded, pa.string())], [*kept, ids_col, decoded_col])
        codec.forget()  # The worker may serve other work next.

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), f"`{ids_col}` array<int>", f"`{decoded_col}` string"])
    return docs.select(*kept, F.col(text_col).alias(source)).mapInArrow(encoded, schema)
