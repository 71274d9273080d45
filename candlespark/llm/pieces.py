"""SentencePiece encoding and decoding with a byte-pair model, for texts of any length.

A text's encoding is the one sequence of pieces in which no two neighbours would
have merged differently. So it is the best path through a lattice of pieces: a
piece scores 0 after a neighbour it can follow and minus infinity after any
other, and a path scores the sum of its pieces. No piece reaches from a word into
the space after it, so all paths meet where a word starts, and words are encoded
by the library, each distinct one once per worker.

A giant text is read by many tasks at once, cut anywhere. Where a chunk's first piece starts
depends on the chunk before, so each chunk is read from every piece that could
cross its left edge. That gives a matrix with the score from each such piece to each piece that could
cross the right edge. Matrices of neighbouring chunks combine into that of both
(the best sum over the pieces between them), in any grouping. Once the pieces
that cross the edges are known, each chunk finds its own pieces alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F, types as T

from candlespark.llm.giants import GIANT, chunks, giant_texts, joined_back
from candlespark.llm.token_counts import REMEMBERED, SPACE, segments, splits_at_spaces
from candlespark.session import stage

WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
#: (start, end) of a piece in a text.
Place = tuple[int, int]


class Lattice:
    """Pieces of a model and which of them can follow each other."""

    def __init__(self, model: bytes) -> None:
        self.model = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        if not splits_at_spaces(sp):
            raise ValueError("a byte-pair model without normalisation whose pieces end at spaces is needed")
        size = range(sp.get_piece_size())
        special = {i for i in size if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)}
        self.ids = {sp.id_to_piece(i): i for i in size if i not in special}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def can_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, best score and leftmost first, gives just these two pieces."""
        if (known := self.follows.get((left, right))) is None:
            parts, scores = list(left + right), self.scores
            while True:
                found = [(-scores[x], i) for i in range(len(parts) - 1) if (x := parts[i] + parts[i + 1]) in scores]
                if not found:
                    break
                i = min(found)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(self.follows) >= REMEMBERED:
                self.follows.clear()
            self.follows[left, right] = known = parts == [left, right]
        return known

    def ends(self, text: str, start: int, before: str, stop: int) -> list[int]:
        """For each position, the start of the piece that ends there on the best path from ``start``; -1 without one.

        ``before`` is the piece that ends at ``start``, or empty. Positions count from ``start``; those up to ``stop`` are read.
        """
        scores, last = self.scores, [-1] * (stop - start + 1)
        for end in range(start + 1, stop + 1):
            for at in range(max(start, end - self.longest), end):
                if (piece := text[at:end]) not in scores and end - at > 1:
                    continue
                if at == start:
                    left = before
                elif (from_ := last[at - start]) >= 0:
                    left = text[from_:at]
                else:
                    continue
                if not left or self.can_follow(left, piece):
                    last[end - start] = at
                    break
        return last

    def path(self, text: str, start: int, before: str, end: int) -> list[str]:
        """The pieces from ``start`` to ``end``, found backwards."""
        last, pieces = self.ends(text, start, before, end), []
        while end > start:
            at = last[end - start]
            pieces.append(text[at:end])
            end = at
        return pieces[::-1]

    def numbers(self, pieces: list[str]) -> bytes:
        """Piece ids as 32-bit numbers; characters that the model lacks as their UTF-8 bytes."""
        ids: list[int] = []
        for piece in pieces:
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode("utf-8", "replace")]
        return np.array(ids, np.int32).tobytes()

    def word(self, word: str) -> bytes:
        if (known := self.words.get(word)) is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = known = np.array(self.model.encode(word) if word else [self.ids[SPACE]], np.int32).tobytes()
        return known

    def trace(self, text: str, start: int, before: str, end: int) -> bytes:
        """The piece ids from ``start`` to ``end``, where a piece ends, after the piece ``before``."""
        starts = [m.start() for m in WORD_START.finditer(text, start + 1, end)]
        if not starts:
            return self.numbers(self.path(text, start, before, end))
        head = self.numbers(self.path(text, start, before, starts[0]))
        words = (self.word(text[a + 1 : b].replace(SPACE, " ")) for a, b in zip(starts, starts[1:]))
        return b"".join([head, *words, self.numbers(self.path(text, starts[-1], "", end))])

    def crossing(self, text: str, edge: int) -> list[Place]:
        """Pieces that could hold the character before ``edge``: they end there or later."""
        reach = range(1, self.longest + 1)
        places = [(edge - a, edge - a + n) for a in reach for n in range(a, self.longest + 1) if a <= edge and edge - a + n <= len(text)]
        return [(s, e) for s, e in places if e - s == 1 or text[s:e] in self.scores]

    def transfer(self, text: str, left: int, right: int) -> list[tuple[Place, Place]]:
        """Pairs of a piece that crosses ``left`` and one that crosses ``right`` with a path of score 0 between them.

        All other pairs score minus infinity. The text starts at ``left`` 0 and ends at ``right`` ``len(text)``.
        """
        entries = [(0, 0)] if left == 0 else self.crossing(text, left)
        exits = [x for x in self.crossing(text, right) if right < len(text) or x[1] == right]
        pairs: list[tuple[Place, Place]] = []
        # Paths from all entries meet at the first word, and part again after the last.
        words = [m.start() for m in WORD_START.finditer(text, left + self.longest + 1, right - self.longest)]
        shared = self.ends(text, words[-1], "", right) if words else []
        for entry in entries:
            before = text[slice(*entry)]
            if left and entry[1] >= right:  # it crosses a short last chunk as a whole
                pairs.append((entry, entry))
                continue
            if not words:
                last, start = self.ends(text, entry[1], before, right), entry[1]
            elif self.ends(text, entry[1], before, words[0])[-1] < 0:
                continue
            else:
                last, start, before = shared, words[-1], ""
            for s, e in exits:
                at_start = s == start
                if s < start or (not at_start and last[s - start] < 0):
                    continue
                neighbour = before if at_start else text[last[s - start] : s]
                if not neighbour or self.can_follow(neighbour, text[s:e]):
                    pairs.append((entry, (s, e)))
        return pairs


@lru_cache(maxsize=1)
def lattice(model: bytes) -> Lattice:
    return Lattice(model)


def combined(left: set[tuple[Place, Place]], right: set[tuple[Place, Place]]) -> set[tuple[Place, Place]]:
    """The matrix of two neighbouring stretches; only pairs of score 0 are held."""
    onward: dict[Place, list[Place]] = {}
    for entry, exit_ in right:
        onward.setdefault(entry, []).append(exit_)
    return {(entry, exit_) for entry, middle in left for exit_ in onward.get(middle, ())}


def crossings(matrices: list[set[tuple[Place, Place]]]) -> list[tuple[Place, Place]]:
    """For each chunk, the pieces that cross its edges on the best path of the whole text.

    Halves are combined first, then entered with what is known of their edges.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        m = levels[-1]
        levels.append([combined(*m[i : i + 2]) if i + 1 < len(m) else m[i] for i in range(0, len(m), 2)])
    (edges,) = ([pair] for pair in levels[-1][0])
    for m in reversed(levels[:-1]):
        found: list[tuple[Place, Place]] = []
        for i, (entry, exit_) in enumerate(edges):
            if 2 * i + 1 == len(m):
                found.append((entry, exit_))
                continue
            (middle,) = {b for a, b in m[2 * i] if a == entry} & {a for a, b in m[2 * i + 1] if b == exit_}
            found += [(entry, middle), (middle, exit_)]
        edges = found
    return edges


def encode(docs: DataFrame, model: bytes, giant: int = GIANT) -> DataFrame:
    """``docs`` with ``pieces`` (array of int), the piece ids of ``text`` without begin and end.

    They equal those of the SentencePiece library for the same byte-pair model,
    whose file content is ``model``. NULL gives NULL, an empty text an empty
    array. Other columns are kept, one named ``pieces`` is replaced; repeated
    rows are encoded alike.
    """
    docs = docs.drop("pieces")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = lattice(model)
        for batch in batches:
            texts = batch.column("text")
            found = [b"".join(map(words.word, segments(t.as_py() or ""))) for t in texts]
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)), mask=texts.is_null())
            yield batch.append_column("pieces", ids)

    schema = T.StructType([*docs.schema, T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    small = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= giant).mapInArrow(encoded, schema)
    return small.unionByName(joined_back(docs, giant_pieces(giant_texts(docs, giant), model, giant), "pieces", giant))


def giant_pieces(texts: DataFrame, model: bytes, size: int) -> DataFrame:
    """key and pieces of each giant text."""
    # As the model sees it: with a space in front, spaces as their own sign.
    texts = texts.withColumn("text", F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE)))).withColumn("length", F.col("length") + 1)
    margin = 64
    parts = chunks(texts, size, margin, margin)
    right = lambda row: min(row["start"] + size, row["length"]) - row["first"]

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.to_dict("records")
            pairs = [lattice(model).transfer(r["text"], r["start"] - r["first"], right(r)) for r in rows]
            flat = [[x + r["first"] for entry, exit_ in found for x in (*entry, *exit_)] for r, found in zip(rows, pairs)]
            yield pd.DataFrame({"key": batch["key"], "chunk": batch["chunk"], "pairs": flat})

    def edges(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        path = crossings([{((a, b), (c, d)) for a, b, c, d in np.reshape(x, (-1, 4)).tolist()} for x in group["pairs"]])
        return pd.DataFrame({"key": group["key"], "chunk": group["chunk"], "edges": [[*a, *b] for a, b in path]})

    def traced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = lattice(model)
        for batch in batches:
            found = []
            for r in batch.to_dict("records"):
                begin, start, last, end = (int(x) - r["first"] for x in r["edges"])
                # A piece that crosses both edges was counted with the chunk before.
                ids = b"" if last < start else words.trace(r["text"], start, r["text"][begin:start], last) + words.numbers([r["text"][last:end]])
                found.append(np.frombuffer(ids, np.int32))
            yield pd.DataFrame({"key": batch["key"], "chunk": batch["chunk"], "ids": found})

    known = stage(
        parts.mapInPandas(matrices, "key string, chunk int, pairs array<long>")
        .groupBy("key")
        .applyInPandas(edges, "key string, chunk int, edges array<long>"),
        texts.sparkSession,
        "piece-edges",
    )
    ids = parts.join(known, ["key", "chunk"]).mapInPandas(traced, "key string, chunk int, ids array<int>")
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return ids.groupBy("key").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("pieces"))


def decode(encoded: DataFrame, model: bytes, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text of ``pieces`` in ``column``, which is replaced if present.

    It equals the encoded text, but that the sign U+2581, which stands for a
    space in the model, comes back as a space. NULL gives NULL; bytes that are no UTF-8 give the replacement character.
    """
    encoded = encoded.drop(column)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = lattice(model).model
        pieces = [sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(sp.get_piece_size())]
        for b, i in enumerate(lattice(model).bytes):
            pieces[i] = bytes([b])
        table = pa.array(pieces, pa.binary())
        for batch in batches:
            ids = batch.column("pieces")
            texts = []
            for i in range(0, len(ids), 256):  # so that the pieces of few texts are held at a time
                part = ids.slice(i, 256)
                lengths = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths], dtype=np.int32)), table.take(part.flatten()))
                texts += [x.as_py()[1:].decode("utf-8", "replace") for x in pc.binary_join(lists, b"")]
            yield batch.append_column(column, pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)))

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema, T.StructField(column, T.StringType())]))
