"""Exact SentencePiece encoding of merge-type (BPE) models by backtracking.

The encoder reads a word from the left and takes the longest piece that can
follow the piece before it.  Two pieces can stand side by side exactly when
merging their joined text from scratch gives the same two pieces again.  Where
nothing fits, it goes back one piece and tries a shorter one, and a field of flags
remembers positions from which the word cannot be finished.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Words and pairs of pieces that a worker remembers; beyond that it starts anew.
REMEMBERED = 500_000


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class PieceEncoder:
    """Encodes texts with the pieces and scores of one merge-type model that
    keeps all spaces and puts one before the text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        plain = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        self.ids = {self.model.id_to_piece(i): i for i in plain}
        self.score = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = self.model.eos_id()
        if any(SPACE in p.lstrip(SPACE) or p.startswith(SPACE * 2) and p.strip(SPACE) for p in self.ids):
            raise ValueError("pieces with a space after their start or with several before a word are not supported")
        if not {c for p in self.ids for c in p} <= self.ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self.finder = ahocorasick.Automaton()
        reachable = {p for p in self.ids if self.merged(p) == [p]}  # others can never come out of merging
        for piece in reachable:
            self.finder.add_word(piece, (len(piece) - 1, piece))
        self.finder.make_automaton()
        self.reach = max(map(len, reachable))
        starts = {p: [p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in reachable] for p in reachable}
        self.shorter = {p: found[0] if found else None for p, found in starts.items()}
        self.words: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a text by merging the best-scored adjacent pair, the
        leftmost of equal ones, until none is left."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else len(parts)
            if j < len(parts) and (score := self.score.get(parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (-score, i, parts[i], parts[j]))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging leaves two pieces side by side as they are."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def longest(self, word: str, at: int) -> str | None:
        """The longest piece that starts at a place of a word, if any does.
        Only as much of the word is searched as a piece can cover."""
        for end, (back, piece) in self.finder.iter_long(word[at : at + self.reach]):
            return piece if end == back else None
        return None

    def split(self, word: str) -> list[str]:
        """Pieces of a word; characters without a piece stand alone."""
        pairs, shorter, size = self.pairs, self.shorter, len(word)
        out: list[str] = []
        at, failed, last = 0, bytearray(size + 1), None
        piece = self.longest(word, 0)
        while at < size:
            if word[at] not in shorter:  # merging never crosses a character without a piece
                out.append(word[at])
                at, last = at + 1, None
                piece = self.longest(word, at)
                continue
            while piece and (
                failed[at + len(piece)]
                or last and not (fits if (fits := pairs.get((last, piece))) is not None else self.fits(last, piece))
            ):
                piece = shorter[piece]
            if piece:
                out.append(piece)
                at, last = at + len(piece), piece
                piece = self.longest(word, at)
            else:
                failed[at] = 1
                dropped = out.pop()
                at -= len(dropped)
                last = out[-1] if out and out[-1] in shorter else None
                piece = shorter[dropped]
        return out

    def ids_of(self, word: str) -> tuple[int, ...]:
        """Ids of a run of spaces and the word behind it."""
        found = self.words.get(word)
        if found is None:
            spaces = len(word) - len(word.lstrip(SPACE))
            pieces = self.split(word[max(0, spaces - 1) :]) if spaces < len(word) else []
            # Spaces that the word does not take merge among themselves; equal scores are taken from the left.
            if pieces and pieces[0] == SPACE:
                pieces = pieces[1:]
            elif pieces and spaces:
                spaces -= 1
            if spaces:
                pieces = self.merged(SPACE * spaces) + pieces
            try:
                found = tuple([self.ids[p] for p in pieces])
            except KeyError:
                found = tuple(i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()]))
            if len(word) <= 64:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        """All ids of a text, the end id last."""
        ids: list[int] = []
        if text:
            for word in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE)):
                ids += self.words.get(word) or self.ids_of(word)
        ids.append(self.end)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids."""
        return self.model.decode(ids)


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a model, made once per worker process."""
    return PieceEncoder(path)


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``(doc_id, ids, decoded)`` per document: the ids of its text, the end id
    last, and the text they decode to.  A NULL text counts as empty and gives
    the end id alone; repeated rows are encoded alike."""
    return _per_text(docs, model, "ids array<int>, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids, in
    decimal with single spaces, and of the decoded text, to compare runs."""

    def digest(ids: list[int], text: str) -> tuple:
        joined = " ".join(map(str, ids))
        return len(ids), sha256(joined.encode()).hexdigest(), sha256(text.encode()).hexdigest()

    return _per_text(docs, model, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _per_text(docs: DataFrame, model: str | None, columns: str, make) -> DataFrame:
    path = model or default_model()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(path)
        types = None
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                rows = []
                for text in part.column(1):
                    ids = pieces.encode(text.as_py() or "")
                    rows.append(make(ids, pieces.decode(ids)))
                types = types or _types(columns)
                arrays = [pa.array([r[k] for r in rows], t) for k, (_, t) in enumerate(types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=["doc_id", *[n for n, _ in types]])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {columns}")


def _types(columns: str) -> list[tuple[str, pa.DataType]]:
    known = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    return [(name, known[kind]) for name, kind in (c.split() for c in columns.split(", "))]
