"""Score texts for toxicity with a weighted finite-state grammar over clauses.

Insults are learned from labelled documents: words, and stems that stand for all their
forms, which toxic documents hold far more often than clean ones and in varied
surroundings. The grammar reads one clause at a time. Its transducers mark insults,
threats, targets, negation and reported speech, and the path through them sets the weight
of the clause: an insult aimed at someone weighs more than a bare one, a denied or quoted
one less. A document's score follows from the weights of its matched clauses.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_batches, read_table, start_task, texts_of

# Labelled documents that the insults are learned from, at most.
TRAINING_DOCUMENTS = 10_000
STEMS = (4, 5, 6)
# Least log-likelihood ratio, and least distinct words seen before an insult.
EVIDENCE, SURROUNDINGS = 25.0, 4
# An insult is this many times likelier in a toxic document than in a clean one.
ODDS = 30.0

# Small closed classes of the grammar, in English, German, French and Spanish.
TARGETS = frozenset("you your he she they them him her these those du dich ihr euch sie er "
                    "tu toi vous il elle ils tú usted ustedes él ella ellos".split())
NEGATIONS = frozenset("not no never isn't aren't nicht kein keine nie pas jamais nunca".split())
REPORTS = frozenset("said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
THREATS = frozenset("kill hurt destroy stab strangle töten umbringen verletzen tuer frapper "
                    "poignarder matar herir apuñalar".split())

WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
CLAUSE = re.compile(r"[.!?;:\n]+")


def stems(word: str) -> list[str]:
    """The beginnings that may stand for all forms of a word, marked with a star."""
    return [word[:n] + "*" for n in STEMS if len(word) > n]


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """The weights of words and stems typical of toxic documents, from rows of (text, toxic).

    A word that clean documents hold too weighs half. A stem is taken only if it covers far
    more toxic documents than any single word does.

    Document counts are gathered per task and then summed. Surroundings are counted in a
    64-bit sketch, so that copies of one document do not turn its rare words into insults.
    """

    def count(batches):
        for batch in batches:
            seen = defaultdict(lambda: [0, 0, 0])
            for text, toxic in zip(texts_of(batch), batch.column("toxic").to_pylist()):
                words, own = WORD.findall(text.lower()), defaultdict(int)
                for before, word in set(zip(["", *words], words)):
                    own[word] |= 1 << (len(before) * 31 + sum(map(ord, before[:3]))) % 63
                for word, bits in list(own.items()):
                    for stem in stems(word):
                        own[stem] |= bits
                own[""] = 0
                for feature, bits in own.items():
                    entry = seen[feature]
                    entry[toxic] += 1
                    entry[2] |= bits if toxic else 0
            yield {"feature": list(seen), **{name: [entry[k] for entry in seen.values()]
                                             for k, name in enumerate(("clean", "toxic", "around"))}}

    counts = (map_batches(labelled.select("text", "toxic"), count,
                          "feature string,clean bigint,toxic bigint,around bigint")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                                      F.bit_count(F.bit_or("around")).alias("around")))
    total = counts.where("feature = ''").first()
    if not total or not total["clean"] or not total["toxic"]:
        return {}
    rate = total["toxic"] / (total["toxic"] + total["clean"])
    toxic, clean = F.col("toxic"), F.col("clean")
    ratio = 2 * (toxic * F.log(toxic / ((toxic + clean) * rate))
                 + F.when(clean > 0, clean * F.log(clean / ((toxic + clean) * (1 - rate)))).otherwise(0.0))
    typical = (toxic / total["toxic"]) > ODDS * (clean / total["clean"])
    chosen = counts.where((toxic > 0) & typical & (ratio >= EVIDENCE) & (F.col("around") >= SURROUNDINGS)
                          & (F.col("feature") != ""))
    found = {row["feature"]: row for row in chosen.toLocalIterator()}
    covered = defaultdict(int)
    for word, row in found.items():
        for stem in stems(word) if not word.endswith("*") else ():
            covered[stem] = max(covered[stem], row["toxic"])
    return {feature: 0.6 if row["clean"] else 1.2 for feature, row in found.items()
            if not feature.endswith("*") or row["toxic"] > 1.5 * covered[feature]}


class Grammar:
    """Weighs the clauses of a text."""

    def __init__(self, insults: dict[str, float]):
        self.words = {w: weight for w, weight in insults.items() if not w.endswith("*")}
        self.stems = {w[:-1]: weight for w, weight in insults.items() if w.endswith("*")}
        self.lengths = sorted({len(stem) for stem in self.stems})

    def insult(self, word: str) -> float:
        """The weight of a word as an insult, 0 for any other word."""
        return self.words.get(word) or max((self.stems.get(word[:n], 0.0) for n in self.lengths if len(word) > n),
                                           default=0.0)

    def clause(self, words: list[str]) -> float:
        """The weight of one clause: a pass over its words with the state of each transducer."""
        weight, denied, aimed, reported, threat = 0.0, 0, False, False, False
        for word in words:
            if word in NEGATIONS:
                denied = 3  # a negation reaches the next two words
            elif word in REPORTS:
                reported = True
            elif word in THREATS:
                threat = threat or not denied
            else:
                weight += self.insult(word) * (0.5 if denied else 1.0)
            aimed = aimed or word in TARGETS
            denied = max(0, denied - 1)
        weight *= 1.25 if aimed else 1.0
        weight += 1.2 if threat and aimed else 0.0
        return weight * (0.6 if reported else 1.0)

    def score(self, text: str) -> float:
        """0 for a text without matched clauses, 0.5 for the weight of one, near 1 for many."""
        lower = text.lower()
        found = set(WORD.findall(lower))
        if (THREATS.isdisjoint(found) and found.isdisjoint(self.words)
                and all(self.stems.keys().isdisjoint({word[:n] for word in found}) for n in self.lengths)):
            return 0.0  # the grammar has nothing to match
        return 1.0 - 2.0 ** -math.fsum(self.clause(WORD.findall(part)) for part in CLAUSE.split(lower))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Texts and labels of at most ``limit`` documents, chosen by a hash of their id.

    A document with several labels counts as toxic if any says so.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``limit`` rows at most


def score_toxicity(docs: DataFrame, insults: dict[str, float]) -> DataFrame:
    """A row per input row: doc_id and score, from 0 (clean) to 1; null texts score 0."""
    grammar = docs.sparkSession.sparkContext.broadcast(Grammar(insults))

    def score(batches):
        for batch in batches:
            yield {"doc_id": batch.column("doc_id"), "score": [grammar.value.score(t) for t in texts_of(batch)]}

    return map_batches(docs.select("doc_id", "text"), score, "doc_id bigint,score double")


def drop_toxic(docs: DataFrame, insults: dict[str, float]) -> DataFrame:
    """``docs`` without those that score 0.5 or more; all columns stay."""
    grammar = docs.sparkSession.sparkContext.broadcast(Grammar(insults))

    @F.pandas_udf("double")
    def score(texts):
        start_task()
        return texts.map(lambda text: grammar.value.score(text or "")).astype(float)

    return docs.where(score("text") < 0.5)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; a fifth of the ids is held out to measure accuracy."""
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id):
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    insults = learn_insults(labelled_sample(docs, training_labels(read_table(spark, root, "labels"))))
    return score_toxicity(docs, insults).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
