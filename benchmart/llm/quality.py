"""Score the quality of texts with a classifier over learned subword vectors.

A text becomes the average of learned vectors: one for every word, for every run of 3 to 5
characters within a word, and for every pair of neighbouring words. Vectors are shared by hash,
so a new word still has those of its parts. A softmax layer turns the average into a score.

Vectors and layer are trained together by stochastic gradient descent on labelled texts. In every
pass the tasks train on their own texts from the same start; the next pass starts from the average.
As a text's logit is the average of what its parts add to it, scoring needs one number per part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, release
from .batches import map_batches, read_table, texts_of
from .word_hashes import combine

# Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 8_000
# Passes over the tasks' texts, tasks, and steps of each task in a pass: few texts are repeated.
PASSES, TASKS, STEPS = 4, 4, 2_000
RATE = 2.0
BUCKETS, SIZE = 1 << 17, 8
GRAMS = (3, 4, 5)
# Words remembered per task, and texts read at a time.
CACHE_WORDS = 200_000
SLICE = 1_000
SAME, END = np.uint64(3), np.uint64(5)


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (combine(hashes, np.uint64(0)) % np.uint64(BUCKETS)).astype(np.int32)


class Words(dict):
    """Numbers the distinct words of texts and keeps the buckets of each word's parts."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []
        self.starts, self.parts = np.zeros(1, np.int64), np.empty(0, np.int32)
        self.hashes = np.empty(0, np.uint64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def read(self, text: str) -> np.ndarray:
        """The numbers of a text's words."""
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_in(self) -> None:
        """Find the parts of the words that are new since the last call."""
        if not self.new:
            return
        lengths = np.array([len(word) + 2 for word in self.new])
        letters = np.frombuffer("".join(f"<{word}>" for word in self.new).encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(len(letters))  # letters from here to the word's end
        value, owner = letters.astype(np.uint64), np.repeat(np.arange(len(lengths)), lengths)
        whole = np.add.reduceat(combine(value, left.astype(np.uint64)), ends - lengths)
        found, owners = [bucket(whole)], [np.arange(len(lengths))]
        for n in range(1, max(GRAMS)):
            value = combine(value[:-1], letters[n:].astype(np.uint64))
            if n + 1 in GRAMS:
                inside = np.flatnonzero(left[:len(value)] > n)
                found.append(bucket(value[inside]))
                owners.append(owner[inside])
        owners = np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        self.parts = np.append(self.parts, np.concatenate(found)[order])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.bincount(owners, minlength=len(lengths))))
        self.hashes = np.append(self.hashes, whole)
        self.new = []

    def pairs(self, words: np.ndarray) -> np.ndarray:
        """The buckets of neighbouring words; all words that follow themselves share one."""
        left, right = self.hashes[words[:-1]], self.hashes[words[1:]]
        return bucket(np.where(left == right, SAME, combine(left, right)))

    def features(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct buckets of a text, and the share of each. The last part marks the text's end."""
        counts = self.starts[words + 1] - self.starts[words]
        at = np.repeat(self.starts[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found = np.concatenate([self.parts[at], self.pairs(words), bucket(np.array([END]))])
        distinct, times = np.unique(found, return_counts=True)
        return distinct, (times / len(found)).astype(np.float32)


@dataclass
class Model:
    """A vector per bucket, and the softmax layer."""

    vectors: np.ndarray
    layer: np.ndarray

    @classmethod
    def new(cls) -> Model:
        start = np.random.default_rng(0).uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE))
        return cls(start.astype(np.float32), np.zeros((SIZE, 2), np.float32))

    def learn(self, buckets: np.ndarray, share: np.ndarray, label: int, rate: float) -> None:
        """One step of gradient descent."""
        average = share @ self.vectors[buckets]
        error = softmax(average @ self.layer)
        error[label] -= 1
        back = self.layer @ error
        self.layer -= rate * np.outer(average, error)
        self.vectors[buckets] -= rate * np.outer(share, back)

    def votes(self) -> np.ndarray:
        """What each bucket adds to the logit of label 1, before averaging."""
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0])


def softmax(values: np.ndarray) -> np.ndarray:
    weights = np.exp(values - values.max())
    return weights / weights.sum()


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(doc_id, text, label) of at most ``limit`` labelled documents, chosen by a hash of their id.

    Rows without a label are left out; of several labels or texts of one id, the least counts.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``limit`` rows at most
            .groupBy("doc_id", "label").agg(F.min(F.coalesce("text", F.lit(""))).alias("text")))


def train(labelled: DataFrame) -> np.ndarray:
    """Learn from (doc_id, text, label 0 or 1) and return the votes of all buckets.

    Without labelled texts, every text scores one half.
    """
    texts = materialize(labelled, "labelled")
    model = Model.new()
    for number in range(PASSES):
        start = labelled.sparkSession.sparkContext.broadcast((model, number))

        def one_pass(batches):
            model, number = start.value
            words, read, label = Words(), [], []
            for batch in batches:
                read += [words.read(text) for text in batch["text"].to_pylist()]
                label += batch["label"].to_pylist()
            words.take_in()
            features = [words.features(text) for text in read]
            model = Model(model.vectors.copy(), model.layer.copy())
            order = np.random.default_rng(number).permutation(len(read))
            for step, k in enumerate(np.resize(order, STEPS) if read else ()):
                model.learn(*features[k], label[k], RATE * (1 - (number + step / STEPS) / PASSES))
            yield {"vectors": [model.vectors.tobytes()], "layer": [model.layer.tobytes()]}

        trained = map_batches(texts.repartition(TASKS), one_pass, "vectors binary,layer binary").collect()  # a row per task
        start.destroy()
        model = Model(np.mean([np.frombuffer(row["vectors"], np.float32) for row in trained], 0).reshape(BUCKETS, SIZE),
                      np.mean([np.frombuffer(row["layer"], np.float32) for row in trained], 0).reshape(SIZE, 2))
    release(texts)
    return model.votes()


def score_quality(docs: DataFrame, votes: np.ndarray) -> DataFrame:
    """A row per input row: doc_id and score, from 0 to 1; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    def logits(words: Words, texts: list[str]) -> np.ndarray:
        votes = shared.value
        read = [words.read(text) for text in texts]
        words.take_in()
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in read])
        read = np.concatenate(read)
        total, parts = votes[bucket(np.array([END]))] + np.zeros(len(texts)), np.ones(len(texts))
        if len(read):
            own = np.add.reduceat(votes[words.parts], words.starts[:-1])
            inside = owner[:-1] == owner[1:]
            total += np.bincount(owner, own[read], len(texts))
            total += np.bincount(owner[1:][inside], votes[words.pairs(read)][inside], len(texts))
            parts += np.bincount(owner, np.diff(words.starts)[read] + 1, len(texts))
            parts -= np.bincount(owner, minlength=len(texts)) > 0  # one pair less than words
        return total / parts

    def score(batches):
        words = Words()
        for whole in batches:
            for at in range(0, len(whole), SLICE):
                batch = whole.slice(at, SLICE)
                if len(words) > CACHE_WORDS:
                    words = Words()
                yield {"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-logits(words, texts_of(batch))))}

    return map_batches(docs.select("doc_id", "text"), score, "doc_id bigint,score double")


def held_out(doc_id: str) -> Column:
    """A fifth of the ids, kept from training to measure accuracy."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, train(labelled_texts(docs, labels))).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
