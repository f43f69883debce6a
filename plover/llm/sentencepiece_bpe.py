"""SentencePiece BPE encoding with a prefix table, and decoding.

For merge-type vocabularies every prefix of a text has one encoding, so it has
one last token, and the encoding of the whole text can be read off those last
tokens from the end backwards. The last token of a prefix is the vocabulary
piece that ends there and can follow the last token of what is left before it.
An automaton finds all pieces that end at a position; whether one token can
follow another is settled by merging the two once and kept.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from plover.session import ship_package

SPACE = "▁"
# No piece has a space mark after another character, nor letters next to
# anything else but leading space marks (² counts as a sign), so texts can be cut there and the
# parts encoded on their own.
_LETTER = r"[^\W\d_²]"
_OTHER = rf"(?:[\W\d_²](?<!{SPACE}))"
_PART = re.compile(f"{SPACE}*(?:{_LETTER}+|{_OTHER}+)|{SPACE}+")
# Encoded parts kept by a worker; the memory is emptied when it is full.
CACHED_PARTS = 250_000
CACHED_LENGTH = 40
CACHED_PAIRS = 400_000
# Texts encoded or decoded before their results leave the worker.
TEXTS_AT_ONCE = 200
_NORMAL = 1


class PrefixEncoder:
    """Encodes texts with a SentencePiece BPE model of identity normalisation."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        rules, trainer = proto.normalizer_spec, proto.trainer_spec
        if (trainer.model_type != model_pb2.TrainerSpec.BPE or rules.precompiled_charsmap or not trainer.byte_fallback
                or rules.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix):
            raise ValueError("only BPE models with byte fallback and without text normalisation are supported")
        self.dummy_prefix = rules.add_dummy_prefix
        self.end_id = trainer.eos_id
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        if not all(_PART.fullmatch(p) for p in self.ids):
            raise ValueError("pieces that span several words, or letters and signs, are not supported")
        byte_ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == model_pb2.ModelProto.SentencePiece.BYTE}
        self.byte_ids = [byte_ids[f"<0x{b:02X}>"] for b in range(256)]
        self.follows: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            # A run of space marks has no unique merge order; see encode_part.
            if (len(piece) == 1 or piece.strip(SPACE)) and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text by plain merging, best score first, then leftmost."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int) -> None:
            if 0 <= left and after[left] < len(parts):
                pair = parts[left] + parts[after[left]]
                if pair in self.scores:
                    heapq.heappush(queue, (-self.scores[pair], left, after[left], pair))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, left, right, pair = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != pair or after[left] != right:
                continue
            parts[left], parts[right] = pair, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def tokens(self, word: str) -> list[str]:
        """The tokens of a word with at most one space mark, by its prefix table."""
        last: list[str | None] = [None] * len(word)
        follows = self.follows
        for end, piece in self.automaton.iter(word):  # longest first at each end
            if last[end] is None:
                start = end - len(piece)
                if start < 0:
                    last[end] = piece
                    continue
                pair = (last[start] or word[start], piece)
                fits = follows.get(pair)
                if fits is None:
                    if len(follows) >= CACHED_PAIRS:
                        follows.clear()
                    fits = follows[pair] = self.merge(pair[0] + piece) == [*pair]
                if fits:
                    last[end] = piece
        found, end = [], len(word) - 1
        while end >= 0:
            piece = last[end] or word[end]  # a character that is no piece stands alone
            found.append(piece)
            end -= len(piece)
        return found[::-1]

    def encode_part(self, part: str) -> bytes:
        """Ids of a run of space marks with the word behind it, as int32 bytes.

        Merges of space marks with each other come after all others, so the
        word takes the last mark if it can, and the rest of the run is merged.
        """
        word = part.lstrip(SPACE)
        marks = len(part) - len(word)
        found = self.tokens(SPACE * min(marks, 1) + word) if word else []
        rest = marks - 1 if word and marks else marks
        if rest and found and found[0] == SPACE:
            found, rest = found[1:], marks
        if rest:
            found = self.merge(SPACE * rest) + found
        ids: list[int] = []
        for piece in found:
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode("utf-8")]
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text with the end id, as int32 bytes."""
        end = np.int32(self.end_id).tobytes()
        if not text:
            return end
        marked = (SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE)
        parts, encoded = self.parts, []
        for part in _PART.findall(marked):
            ids = parts.get(part)
            if ids is None:
                ids = self.encode_part(part)
                if len(part) <= CACHED_LENGTH:
                    if len(parts) >= CACHED_PARTS:
                        parts.clear()
                    parts[part] = ids
            encoded.append(ids)
        encoded.append(end)
        return b"".join(encoded)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PrefixEncoder:
    return PrefixEncoder(model)


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    """A model file's content; it travels to the tasks with the functions below."""
    with open(path, "rb") as file:
        return file.read()


def _id_lists(encoded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def in_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in parts of ``TEXTS_AT_ONCE`` rows.

    Spark sends thousands of texts in a batch. Their ids and decoded texts take
    several times their memory, in the worker and in the executor.
    """
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def encode_column(text: Column, model: bytes) -> Column:
    """Token ids of whole texts as ``array<int>``; null and empty texts have the end id only."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for texts in in_pieces(batches):
            yield _id_lists([encoder.encode(t.as_py()) for t in texts])

    return encode(text)


def decode_column(ids: Column, model: bytes) -> Column:
    """Texts of token ids; a null list gives a null text."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(model)
        for lists in in_pieces(batches):
            yield pa.array([decoder.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists],
                           pa.string())

    return decode(ids)


def round_trip_column(text: Column, model: bytes) -> Column:
    """``struct<ids, text>``: each text's token ids, and what they decode to.

    Both come from one function: as two, the planner would encode every text
    once for its ids and once more for the decoder.
    """
    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(model), _decoder(model)
        for texts in in_pieces(batches):
            encoded = [encoder.encode(t.as_py()) for t in texts]
            decoded = [decoder.decode(np.frombuffer(x, np.int32).tolist()) for x in encoded]
            yield pa.StructArray.from_arrays([_id_lists(encoded), pa.array(decoded, pa.string())], ["ids", "text"])

    return encode_and_decode(text)


def tokenize(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every document's whole text; all rows and columns stay.

    A column already named ``ids_col`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(ids_col, encode_column(F.col(text_col), model))


def detokenize(docs: DataFrame, model: bytes, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the ids of every row stand for; all rows and columns stay."""
    ship_package(docs.sparkSession)
    return docs.withColumn(text_col, decode_column(F.col(ids_col), model))


def round_trip(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "token_ids",
               decoded_col: str = "decoded") -> DataFrame:
    """``tokenize`` and ``detokenize`` in one pass over the texts."""
    ship_package(docs.sparkSession)
    both = docs.withColumn("_both", round_trip_column(F.col(text_col), model))
    return both.withColumns({ids_col: F.col("_both.ids"), decoded_col: F.col("_both.text")}).drop("_both")
