"""SentencePiece encoding and decoding with a ready-made vocabulary.

An Aho-Corasick automaton over all pieces reads a text once. At each character
it reports every piece that ends there, the longest first and the others along
its output links, and each of them may improve the best score of that position:
a Viterbi search in a single pass. A character without a piece of its own is
written as its bytes.

No piece has a space or line break after another character, so a text falls
into independent parts, mostly words, and frequent parts are encoded once.

Vocabularies made by merging pairs have ranks instead of probabilities; a rank
then scores as its frequency under Zipf's law. The segmentation is the best
path under these scores, not the order of merges. Decoding gives back the exact
text, whatever the segmentation.
"""

from __future__ import annotations

import math
import os
import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmart.llm.tables import slices

SPACE = "▁"
PART = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
BYTES_PENALTY = 10.0
# Memory for the parts that a task keeps, and the longest part that it keeps.
CACHE_BYTES, CACHED_LENGTH = 32 << 20, 40
ENTRY_BYTES = 100


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores, and the ids of the 256 single bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    own = [k for k in range(model.get_piece_size())
           if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    byte_ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    scores = {k: model.get_score(k) for k in own}
    if all(s == int(s) for s in scores.values()):
        scores = {k: -math.log(2 - s) for k, s in scores.items()}
    return Vocabulary({model.id_to_piece(k): (k, scores[k]) for k in own}, byte_ids)


class _Parts(dict):
    """Ids of text parts as bytes, worked out when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.bytes = encode, 0

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part)
        if len(part) <= CACHED_LENGTH:
            self.bytes += sys.getsizeof(part) + sys.getsizeof(ids) + ENTRY_BYTES
            if self.bytes > CACHE_BYTES:
                self.clear()
                self.bytes = 0
            self[part] = ids
        return ids


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


class Codec:
    """Encodes texts to ids and decodes them; ids are handled as the bytes of 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in vocabulary.pieces.items():
            if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                raise ValueError(f"a piece goes on after a space or line break: {piece!r}")
            self.automaton.add_word(piece, (len(piece), score, _as_bytes([number])))
        self.automaton.make_automaton()
        self.single = {p for p in vocabulary.pieces if len(p) == 1}
        self.byte_ids = vocabulary.byte_ids
        self.penalty = min((s for _, s in vocabulary.pieces.values()), default=0.0) - BYTES_PENALTY
        self.parts = _Parts(self.best_path)
        self.texts = {number: piece.replace(SPACE, " ").encode() for piece, (number, _) in vocabulary.pieces.items()}
        self.texts.update({number: bytes([b]) for b, number in enumerate(self.byte_ids)})

    def spelled(self, character: str) -> bytes:
        """Ids of a character's bytes."""
        return _as_bytes([self.byte_ids[b] for b in character.encode()])

    def best_path(self, part: str) -> bytes:
        """Ids of the segmentation with the highest total score."""
        best = [0.0] + [-math.inf] * len(part)
        step: list = [None] * (len(part) + 1)
        bare = [] if self.single.issuperset(part) else [
            k for k in range(len(part), 0, -1) if part[k - 1] not in self.single]

        def spell(end: int) -> None:
            """Let a character without a piece be written as bytes, once all pieces that end there are seen."""
            if best[end - 1] + self.penalty > best[end]:
                best[end] = best[end - 1] + self.penalty
                step[end] = (1, self.penalty, self.spelled(part[end - 1]))

        for end, entry in self.automaton.iter(part):
            while bare and bare[-1] <= end:
                spell(bare.pop())
            size, score, _ = entry
            end += 1
            score += best[end - size]
            if score > best[end]:
                best[end] = score
                step[end] = entry
        while bare:
            spell(bare.pop())
        ids, end = [], len(part)
        while end:
            size, _, number = step[end]
            ids.append(number)
            end -= size
        ids.reverse()
        return b"".join(ids)

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        # A text that has the space mark itself keeps it as bytes.
        mark = self.spelled(SPACE)
        own = [b"".join(map(self.parts.__getitem__, PART.findall(piece.replace(" ", SPACE))))
               for piece in f" {text}".split(SPACE)]
        return np.frombuffer(mark.join(own), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode()[1:]


def default_vocabulary_path() -> str:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, token_ids and n_tokens of every row of ``docs`` (doc_id, text).

    Null texts have null ids and no tokens; empty texts have an empty list.
    Other columns are ignored; no rows give no rows.
    """

    def encode(batches):
        codec = Codec(vocabulary)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            ids = [codec.encode(t.as_py() or "") for t in batch.column(1)]
            sizes = np.array([len(i) for i in ids], np.int64)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)),
                                             mask=pa.array(np.array(batch.column(1).is_null())))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(sizes)],
                                             names=["doc_id", "token_ids", "n_tokens"])
        # Python workers outlive their tasks.
        codec.parts.clear()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>, n_tokens long")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (doc_id, token_ids, n_tokens) with the decoded ``text``; null ids give a null text."""

    def decode(batches):
        codec = Codec(vocabulary)
        for batch in batches:
            lists = batch.column(1)
            texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "token_ids", "n_tokens", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids", "n_tokens").mapInArrow(
        decode, f"doc_id {kind}, token_ids array<int>, n_tokens long, text string")
