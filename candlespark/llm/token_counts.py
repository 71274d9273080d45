"""Token counts of whole texts, equal to those of a SentencePiece BPE model.

Giant texts are encoded in overlapping chunks, each with the place of every
piece. Two neighbouring chunks are spliced at a piece that both found at the
same place. Such a splice is proven: a byte-pair encoding is the only sequence
of pieces of its text in which no two neighbours would have merged differently,
and each neighbourhood of the spliced sequence comes from one of the encodings.
Where an overlap holds no common piece, the text is encoded again with wider
chunks and overlaps, in the end as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window as W, functions as F

from candlespark.llm.giants import GIANT, chunks, giant_texts, joined_back
from candlespark.session import stage

SPACE = "▁"
#: A word with the spaces before it, or spaces at the end.
SEGMENT = re.compile(" *[^ ]+| +$")
#: Distinct words that a Python worker remembers from one task to the next.
REMEMBERED = 200_000


def segments(text: str) -> list[str]:
    """The words of a text, each with the spaces before it but one.

    The model adds a space before a text, so every word has one. A single space
    at the end gives an empty string. A piece may hold a word's leading spaces, but
    none reaches from a word into the space after it, so each part is encoded alone.
    """
    text = text.replace(SPACE, " ")
    if text[:1] == " " or "  " in text:
        return [s[1:] for s in SEGMENT.findall(" " + text)]
    return text.split(" ") if text else []


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def splits_at_spaces(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece of the model reaches from a word into a following space and texts are not normalised."""
    probe = "A  ﬁ é \t"
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return model.normalize(probe) == SPACE + probe.replace(" ", SPACE) and not any(SPACE in p.lstrip(SPACE) for p in pieces)


class WordCounts(dict):
    """Number of pieces of each word met so far."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        self.model = model

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = len(self.model.encode(word)) if word else 1
        return n


@lru_cache(maxsize=1)
def word_counts(model: bytes) -> WordCounts:
    return WordCounts(sentencepiece.SentencePieceProcessor(model_proto=model))


def count_tokens(docs: DataFrame, model: bytes, giant: int = GIANT, overlap: int = 256) -> DataFrame:
    """``docs`` with ``n_tokens`` (long), the number of pieces of ``text``, in place of ``text``.

    No begin or end pieces are added. NULL and empty texts count 0. Other
    columns are kept, one named ``n_tokens`` is replaced; repeated rows are
    counted alike. ``model`` is the content of a SentencePiece BPE model file.
    """
    docs = docs.drop("n_tokens")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_counts(model)
        at_spaces = splits_at_spaces(words.model)
        for batch in batches:
            texts = (x.as_py() or "" for x in batch.column("text"))
            n = [sum(map(words.__getitem__, segments(t))) if at_spaces else len(words.model.encode(t)) for t in texts]
            yield batch.select([c for c in batch.schema.names if c != "text"]).append_column("n_tokens", pa.array(n, pa.int64()))

    small = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= giant)
    small = small.mapInArrow(counted, docs.drop("text").withColumn("n_tokens", F.lit(0).cast("long")).schema)
    texts = giant_texts(docs, giant)
    return small.unionByName(joined_back(docs, giant_counts(texts, model, giant, overlap), "n_tokens", giant).drop("text"))


def giant_counts(texts: DataFrame, model: bytes, size: int, overlap: int) -> DataFrame:
    """key and n_tokens of each giant text."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for row in batch.to_pylist():
                pieces = processor.encode(row["text"], return_type="proto").pieces
                places, end = [], row["first"]
                for i, piece in enumerate(pieces):
                    end += len(piece.surface)
                    # The first piece has the space that the model adds; it proves nothing. Nor do bytes within a character.
                    places.append(end * 64 + min(63, len(piece.surface)) if i and piece.surface else -1)
                lead = [x if x // 64 <= row["start"] + overlap else -1 for x in places[: 2 * overlap]]
                tail_from = next((i for i, x in enumerate(places) if x // 64 > row["start"] + size), len(places))
                yield pa.RecordBatch.from_pylist(
                    [{"key": row["key"], "chunk": row["chunk"], "n": len(pieces), "lead": lead, "tail": places[tail_from:], "tail_from": tail_from}],
                    schema=pa.schema([("key", pa.string()), ("chunk", pa.int32()), ("n", pa.int64()), ("lead", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64())), ("tail_from", pa.int64())]),
                )

    schema = "key string, chunk int, n long, lead array<long>, tail array<long>, tail_from long"
    done = None
    while True:
        parts = chunks(texts, size, 0, overlap).mapInArrow(encoded, schema)
        order = W.partitionBy("key").orderBy("chunk")
        common = F.get(F.array_remove(F.array_intersect(F.lag("tail").over(order), F.col("lead")), -1), F.lit(0))
        seams = parts.withColumn("left_tail", F.lag("tail").over(order)).withColumn("left_from", F.lag("tail_from").over(order)).withColumn("place", common)
        # Pieces up to the common one come from the left chunk, those after it from the right.
        surplus = F.when(F.col("chunk") == 0, 0).otherwise(
            F.array_position("lead", F.col("place")) + F.lag("n").over(order) - F.col("left_from") - F.array_position("left_tail", F.col("place"))
        )
        counts = seams.withColumn("surplus", surplus).groupBy("key").agg(
            F.when(F.count("surplus") == F.count("*"), F.sum(F.col("n") - F.col("surplus"))).alias("n_tokens")
        )
        counts = stage(counts, texts.sparkSession, "token-counts")
        found = counts.where("n_tokens IS NOT NULL")
        done = found if done is None else done.unionByName(found)
        open_texts = counts.where("n_tokens IS NULL").select("key")
        if open_texts.isEmpty():
            return done
        texts = texts.join(open_texts, "key", "left_semi")
        size, overlap = size * 8, overlap * 8
