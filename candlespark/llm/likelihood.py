"""Log-likelihood of texts under a log-bilinear neural language model.

The model predicts the class of each token from the classes of the tokens before
it: their vectors, each scaled by its distance, add up to a query vector, and a
class scores its own vector times that plus a bias. The commonest words are
classes of their own, all others belong to the class of their last letters, so
the number of classes is fixed while the vocabulary grows with the corpus.
Within a class, a word has its share of the class's tokens, counted over the
whole corpus, and one share is left for words never seen. Together that is a
probability for every token, and those of all tokens sum to one.

Training never normalises: noise-contrastive estimation learns to tell the next
class from classes drawn at random. Tasks train on their own documents from
common parameters, and the means of what they return are the next parameters.
Every training document is used once. Scoring normalises exactly, by one product
of all contexts of a text with all classes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candlespark.llm.byte_words import spaced_words
from candlespark.session import stage

#: The token after the last word; no word is empty.
END = b""
#: Words with classes of their own, and classes for endings. Two more are for all other words and for the start of a text.
COMMON_WORDS, ENDINGS = 160, 94
#: Every task knows the counts of words that make up at least one in so many tokens, so no more words than this; those of others are joined.
LISTED = 500_000
#: Distinct words that a task holds at a time.
HELD = 200_000
CONTEXT, DIMENSIONS = 4, 16
#: Tokens and noise classes of one training step; tokens scored at a time, so few that their scores stay in the processor's cache.
STEP, NOISE, SCORED = 2_048, 32, 512
#: Steps of a task at least: one with few documents goes over them again.
LEAST_STEPS = 64
#: Shares of the training documents, in sixteenths, after which the tasks' parameters are averaged.
ROUNDS = (1, 3, 12)


def word_counts(docs: DataFrame) -> DataFrame:
    """word (binary) and n, its number in all texts; END counts once for each."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                counts.update(spaced_words(text.as_py()))
                counts[END] += 1
                if len(counts) >= HELD:
                    yield rows()
        yield rows()

    return docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Counts over the training texts, and the classes of all words."""

    tokens: int
    words: int
    listed: dict[bytes, int]
    #: Class of each common word and of each ending of two bytes or fewer.
    common: dict[bytes, int]
    endings: dict[bytes, int]
    #: Tokens and distinct words of each class.
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def classes(self) -> int:
        return len(self.class_tokens)

    def class_of(self, word: bytes) -> int:
        if (own := self.common.get(word)) is not None:
            return own
        return self.endings.get(word[-2:], self.classes - 2)


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of all ``counts``; only the commonest words leave the cluster."""
    all_tokens = counts.agg(F.sum("n")).first()[0] or 0
    top = [(bytes(r["word"]), r["n"]) for r in counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()]
    often = [(bytes(r["word"]), r["n"]) for r in counts.where(F.col("n") * LISTED >= all_tokens).collect()]
    common = {w: k for k, (w, _) in enumerate(top)}
    common.setdefault(END, len(common))
    rest = counts.where(~F.col("word").isin([bytearray(w) for w in common]))
    # Two bytes have 65,536 values at most.
    last = rest.groupBy(F.substring("word", -2, 2).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    last = last.assign(ending=last["ending"].map(bytes)).sort_values(["n", "ending"], ascending=[False, True])
    endings = {e: len(common) + k for k, e in enumerate(last["ending"][:ENDINGS])}
    size = len(common) + len(endings) + 2
    tokens, words = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for word, n in top:
        tokens[common[word]], words[common[word]] = n, 1
    for ending, n, distinct in last.itertuples(index=False):
        k = endings.get(ending, size - 2)
        tokens[k] += n
        words[k] += distinct
    return Vocabulary(int(tokens.sum()), int(words.sum()), dict(top) | dict(often), common, endings, tokens, words)


class Codes(dict):
    """A number for each word: its place among listed words, or their number plus its class."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.listed = {w: k for k, w in enumerate(vocabulary.listed)}
        self.classes = np.array([*map(vocabulary.class_of, self.listed), *range(vocabulary.classes)], np.int16)
        self.update(self.listed)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD:
            self.clear()
            self.update(self.listed)
        self[word] = code = len(self.listed) + self.vocabulary.class_of(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@dataclass
class Model:
    """Vectors of classes as context and as target, factors by distance, and biases."""

    context: np.ndarray
    target: np.ndarray
    factors: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, vocabulary: Vocabulary) -> Model:
        draw = np.random.default_rng(1)
        size = (vocabulary.classes, DIMENSIONS)
        share = (vocabulary.class_tokens + 0.5) / (vocabulary.tokens + 0.5 * vocabulary.classes)
        context, target = (draw.normal(0, 0.1, size).astype(np.float32) for _ in range(2))
        return cls(context, target, np.full((CONTEXT, DIMENSIONS), 1 / CONTEXT, np.float32), np.log(share).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.context.ravel(), self.target.ravel(), self.factors.ravel(), self.bias])

    def filled(self, flat: np.ndarray) -> Model:
        parts, at = [], 0
        for part in (self.context, self.target, self.factors, self.bias):
            parts.append(flat[at : at + part.size].reshape(part.shape).astype(np.float32))
            at += part.size
        return Model(*parts)

    def queries(self, before: np.ndarray) -> np.ndarray:
        """A vector for each row of ``before``, the classes at distance 1, 2, ..."""
        scaled = [self.context * factor for factor in self.factors]
        queries = scaled[0].take(before[:, 0], axis=0)
        for k in range(1, CONTEXT):
            queries += scaled[k].take(before[:, k], axis=0)
        return queries

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Natural logarithm of each class's probability after those before it, in one text."""
        queries, out = self.queries(contexts(classes, len(self.bias) - 1)), np.zeros(len(classes))
        for at in range(0, len(classes), SCORED):
            part = slice(at, at + SCORED)
            scores = queries[part] @ self.target.T
            scores += self.bias
            scores[:, -1] = -np.inf  # a text doesn't start again
            own = scores[np.arange(len(scores)), classes[part]]
            highest = scores.max(axis=1)
            scores -= highest[:, None]
            out[part] = own - highest - np.log(np.exp(scores, out=scores) @ np.ones(len(self.bias), np.float32))
        return out


def contexts(classes: np.ndarray, start: int) -> np.ndarray:
    """The classes at distance 1, 2, ... before each token of a text; ``start`` before its first."""
    padded = np.concatenate([np.full(CONTEXT, start, classes.dtype), classes])
    return np.stack([padded[CONTEXT - k : len(padded) - k] for k in range(1, CONTEXT + 1)], axis=1)


class Trainer:
    """Noise-contrastive steps with a rate for each parameter that falls as its gradients add up."""

    def __init__(self, model: Model, noise: np.ndarray, rate: float = 0.1) -> None:
        self.model, self.noise, self.rate = model, noise, rate
        self.draw = np.random.default_rng(2)
        self.seen = [np.full(p.shape, 1e-3, np.float32) for p in (model.context, model.target, model.factors, model.bias)]

    def step(self, before: np.ndarray, classes: np.ndarray) -> None:
        m, size = self.model, len(self.noise)
        queries, own = m.queries(before), m.target.take(classes, axis=0)
        drawn = self.draw.choice(size, NOISE, p=self.noise)
        log_noise = np.log(NOISE * self.noise + 1e-30).astype(np.float32)
        likely = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        # How wrong each guess is: real tokens should be called real, drawn ones drawn.
        real = 1 - likely(np.einsum("ij,ij->i", queries, own) + m.bias[classes] - log_noise[classes])
        fake = -likely(queries @ m.target[drawn].T + m.bias[drawn] - log_noise[drawn])
        pull = real[:, None] * own + fake @ m.target[drawn]
        target = summed(classes, real[:, None] * queries, size)
        bias = np.bincount(classes, real, size).astype(np.float32)
        np.add.at(target, drawn, fake.T @ queries)
        np.add.at(bias, drawn, fake.sum(axis=0))
        context, factors = np.zeros_like(m.context), np.zeros_like(m.factors)
        for k in range(CONTEXT):
            pulls = summed(before[:, k], pull, size)
            context += pulls * m.factors[k]
            factors[k] = (pulls * m.context).sum(axis=0)
        for value, change, seen in zip((m.context, m.target, m.factors, m.bias), (context, target, factors, bias), self.seen):
            change /= len(classes)
            seen += change * change
            value += self.rate * change / np.sqrt(seen)


def summed(classes: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each class."""
    order = np.argsort(classes, kind="stable")
    found = classes[order]
    first = np.flatnonzero(np.diff(found, prepend=-1))
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[found[first]] = np.add.reduceat(rows.take(order, axis=0), first)
    return out


def trained(docs: DataFrame, vocabulary: Vocabulary, model: Model) -> Model:
    """The mean of what all tasks make of ``model`` with their documents, by their tokens."""
    noise = (vocabulary.class_tokens + 1.0) / (vocabulary.class_tokens + 1.0).sum()

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, trainer, tokens = Codes(vocabulary), Trainer(model.filled(model.flat()), noise), 0
        held: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = taken = 0

        def steps(least: int = 1) -> int:
            before, classes = (np.concatenate(x) for x in zip(*held))
            n = -(-len(classes) // STEP)
            for _ in range(-(-least // n)):
                for some in np.array_split(trainer.draw.permutation(len(classes)), n):
                    trainer.step(before[some], classes[some])
            held.clear()
            return n

        for batch in batches:
            for text in batch.column("text"):
                classes = codes.classes[codes.of([*spaced_words(text.as_py()), END])]
                held.append((contexts(classes, vocabulary.classes - 1), classes))
                tokens, waiting = tokens + len(classes), waiting + len(classes)
                if waiting >= 32 * STEP:
                    taken += steps()
                    waiting = 0
        if held:
            steps(max(LEAST_STEPS - taken, 1))
        if tokens:
            flat = trainer.model.flat().astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * tokens), pa.array(np.full(len(flat), tokens))], ["place", "value", "tokens"])

    sums = docs.select("text").mapInArrow(learned, "place long, value double, tokens long").groupBy("place")
    found = sums.agg((F.sum("value") / F.sum("tokens")).alias("value")).toPandas()  # as many rows as the model has parameters
    if found.empty:
        return model
    flat = np.zeros(len(found))
    flat[found["place"].to_numpy(int)] = found["value"]
    return model.filled(flat)


@dataclass(frozen=True)
class Likelihoods:
    """What training leaves: all word counts (a table), the vocabulary and the neural model."""

    counts: DataFrame
    vocabulary: Vocabulary
    model: Model


def learn_likelihoods(docs: DataFrame) -> Likelihoods:
    """Learns from the whole texts of all ``docs``. Without any, every class is as likely as any other."""
    counts = stage(word_counts(docs), docs.sparkSession, "word-counts")
    vocabulary = learn_vocabulary(counts)
    model, share, start = Model.fresh(vocabulary), F.pmod(F.xxhash64("text"), F.lit(sum(ROUNDS))), 0
    for part in ROUNDS:
        model = trained(docs.where((share >= start) & (share < start + part)), vocabulary, model)
        start += part
    return Likelihoods(counts, vocabulary, model)


def log_likelihood(docs: DataFrame, learned: Likelihoods) -> DataFrame:
    """``docs`` with n_tokens, n_known, base_score and score in place of ``text``.

    Tokens are words (between white space, A-Z lower-cased) and the end of the
    text; known ones occur in the training texts. ``score`` is the model's log10
    probability of the whole text, ``base_score`` that of single tokens by their
    counts plus one. NULL counts as an empty text, which has only its end. Other
    columns are kept; those with the names of results are replaced.
    """
    added = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    docs = docs.drop(*added)
    vocabulary, model = learned.vocabulary, learned.model

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n_listed = Codes(vocabulary), len(vocabulary.listed)
        alone = np.isin(np.arange(vocabulary.classes), list(vocabulary.common.values()))
        # log10 of a word's count plus one, where it is listed, and of all shares of its class and of the vocabulary.
        shares = np.concatenate([np.log10(np.array(list(vocabulary.listed.values()), float) + 1), np.zeros(vocabulary.classes)])
        of_class = np.where(alone, 0, np.log10(vocabulary.class_tokens + vocabulary.class_words + 1))
        of_all = np.log10(vocabulary.tokens + vocabulary.words + 1)
        for batch in batches:
            found, others = [], []
            for text in batch.column("text"):
                words = [*spaced_words(text.as_py()), END]
                code = codes.of(words)
                classes = codes.classes[code]
                listed = code < n_listed
                base = shares[code].sum() - len(words) * of_all
                score = model.log_probabilities(classes).sum() / np.log(10) + (shares[code] * ~alone[classes]).sum() - of_class[classes].sum()
                found.append((len(words), int(listed.sum()), base, score))
                others.append([words[k] for k in np.flatnonzero(~listed)])
            out = batch.select([c for c in batch.schema.names if c != "text"])
            for name, values, kind in zip(added, zip(*found) if found else [()] * 4, (pa.int64(), pa.int64(), pa.float64(), pa.float64())):
                out = out.append_column(name, pa.array(values, kind))
            yield out.append_column("_others", pa.array(others, pa.list_(pa.binary())))

    schema = docs.drop("text").withColumn("_row", F.lit(0).cast("long")).withColumns({c: F.lit(0).cast(t) for c, t in added.items()})
    schema = schema.withColumn("_others", F.array().cast("array<binary>")).schema
    rows = docs.select(*(c for c in docs.columns if c != "text"), F.monotonically_increasing_id().alias("_row"), "text")
    rows = stage(rows.mapInArrow(scored, schema), docs.sparkSession, "text-scores")
    # Words that tasks don't know by heart: their counts come from the table, where they have one.
    others = rows.select("_row", F.explode("_others").alias("word")).join(learned.counts, "word")
    others = others.groupBy("_row").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_shares"))
    more = lambda c: F.coalesce(c, F.lit(0))
    return rows.join(others, "_row", "left").select(
        *(c for c in docs.columns if c != "text"),
        "n_tokens",
        (F.col("n_known") + more("_known")).alias("n_known"),
        (F.col("base_score") + more("_shares")).alias("base_score"),
        (F.col("score") + more("_shares")).alias("score"),
    )
