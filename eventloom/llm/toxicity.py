"""Toxic passages in texts, found by a linear-chain conditional random field over their words.

Training starts from documents that are labelled as a whole. Words and word beginnings that stand in many more toxic than
clean documents are evidence, and the words of toxic documents that carry strong evidence are the labelled tokens. The
field has two states, toxic and clean, with weights for a word's evidence and its neighbours' and for the change of state.
Forward-backward marginals give each word's probability; their largest value and their sum, weighed by a logistic model,
give the document's score.

Executors read the texts of the training sample. The driver gets the evidence and, of sentences that hold some, one byte for
each word, from which it learns the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.scratch import stored
from eventloom.llm.wordarrays import hash_words, shingle_sets, slices, split_words
from eventloom.sources import read_table

#: At most about this many labelled documents of each class are used for training.
SAMPLE = 3000
#: Lengths of the word beginnings that count as features beside the word itself.
BEGINNINGS = (4, 5, 6)
#: Evidence is a log ratio of document shares; it falls into classes at these values.
LEVELS = np.array([1.5, 2.5, 3.5, 4.5])
#: Documents in which a feature must stand, and the class of evidence from which a toxic document's word is a toxic token.
LEAST_DOCS, TOXIC_LEVEL = 5, 2
_EDGES = ".,;:!?\"'()[]{}|*#$%&<>-"


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    evidence: np.ndarray
    emission: np.ndarray  # by evidence class, then by the larger class of the neighbours
    change: np.ndarray  # 2 x 2, log weights from state to state
    document: np.ndarray  # logistic weights: constant, log odds of the largest marginal, log of their sum


def _features(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Feature hashes of each distinct word, the words' codes, and which of them end a sentence."""
    coded = words.dictionary_encode()
    raw = coded.dictionary
    plain = pc.utf8_lower(pc.utf8_trim(raw, characters=_EDGES))
    size = pc.utf8_length(plain).to_numpy(zero_copy_only=False)
    hashes = [np.where(size > 1, hash_words(plain), 0)]
    for n in BEGINNINGS:
        begins = hash_words(pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, n), f"{n}", "\t"))
        hashes.append(np.where(size > n, begins, 0).astype(np.uint64))
    ends = pc.match_substring_regex(raw, r"[.!?]['\")]*$").to_numpy(zero_copy_only=False)
    return hashes, coded.indices.to_numpy(zero_copy_only=False), ends


def _levels(model_features: np.ndarray, evidence: np.ndarray, hashes: list[np.ndarray]) -> np.ndarray:
    """The class of the strongest evidence of each distinct word."""
    best = np.zeros(len(hashes[0]))
    for h in hashes:
        at = np.minimum(np.searchsorted(model_features, h), max(len(model_features) - 1, 0))
        if len(model_features):
            best = np.maximum(best, np.where(model_features[at] == h, evidence[at], 0))
    return np.searchsorted(LEVELS, best, side="right")


class _Chains:
    """Sentences as word sequences of different length, for steps over all of them at once.

    Their words are held place by place, longest sentences first, so that each step works on neighbouring entries.
    """

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.starts, self.lengths = starts[order], lengths[order]
        alive = np.searchsorted(-self.lengths, -np.arange(int(lengths.max(initial=0))), side="left")
        self.cuts = np.concatenate([[0], np.cumsum(alive)]).astype(np.int64)
        sentence = np.arange(self.cuts[-1]) - np.repeat(self.cuts[:-1], alive)
        self.words = self.starts[sentence] + np.repeat(np.arange(len(alive)), alive)
        self.later = np.arange(self.cuts[:2][-1], self.cuts[-1])
        self.former = self.later - np.repeat(alive[:-1], alive[1:])

    def marginals(self, scores: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of the toxic state, and the expected number of each change of state.

        Messages are held as odds of the toxic against the clean state. Words outside the sentences get 0.
        """
        weight = np.exp(np.clip(scores[self.words], -30, 30))
        (stay, enter), (leave, remain) = np.exp(change)
        ahead, behind = weight.copy(), np.ones_like(weight)
        steps = list(zip(self.cuts.tolist(), self.cuts[1:].tolist(), self.cuts[2:].tolist()))
        for a, b, c in steps:
            before = ahead[a : a + c - b]
            ahead[b:c] *= (enter + before * remain) / (stay + before * leave)
        for a, b, c in reversed(steps):
            onward = weight[b:c] * behind[b:c]
            behind[a : a + c - b] = (leave + onward * remain) / (stay + onward * enter)
        before, onward = ahead[self.former], (weight * behind)[self.later]
        pairs = np.stack([np.full(len(before), stay), enter * onward, leave * before, remain * before * onward])
        p = np.zeros(len(scores))
        p[self.words] = 1 - 1 / (1 + ahead * behind)
        return p, (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


def _sentences(starts: np.ndarray, ends: np.ndarray, level: np.ndarray) -> _Chains:
    """The sentences that hold evidence; words elsewhere can't be toxic. ``ends`` marks last words of sentences."""
    ends = ends.copy()
    ends[starts[1:][starts[1:] > starts[:-1]] - 1] = True
    last = np.flatnonzero(ends)
    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    found = np.concatenate([[0], np.cumsum(level > 0)])
    held = found[last + 1] > found[first]
    return _Chains(first[held], (last - first + 1)[held])


def _near(starts: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The larger evidence class of each word's two neighbours in its text."""
    before, after = np.roll(level, 1), np.roll(level, -1)
    full = starts[1:] > starts[:-1]
    before[starts[:-1][full]] = after[starts[1:][full] - 1] = 0
    return np.maximum(before, after)


def _summary(starts: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Document inputs of the logistic model."""
    rows = np.zeros((len(starts) - 1, 3))
    full = starts[1:] > starts[:-1]
    top, total = np.zeros(len(full)), np.zeros(len(full))
    if full.any():
        top[full], total[full] = np.maximum.reduceat(p, starts[:-1][full]), np.add.reduceat(p, starts[:-1][full])
    top = np.clip(top, 1e-4, 1 - 1e-4)
    rows[:, 0], rows[:, 1], rows[:, 2] = 1, np.log(top / (1 - top)), np.log(total + 0.01)
    return rows


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each text's smallest shingle hash, which near copies share."""
    for batch in batches:
        for rows in slices(batch):
            starts, words = split_words(rows.column("text"), lower=False)
            cuts, values = shingle_sets(starts, hash_words(words), 5)
            low = np.zeros(rows.num_rows, np.uint64)
            full = cuts[1:] > cuts[:-1]
            low[full] = np.minimum.reduceat(values, cuts[:-1][full]) if full.any() else 0
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(low.view(np.int64))], [*rows.schema.names, "mark"])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and in how many clean documents each feature stands."""
    for batch in batches:
        for rows in slices(batch):
            toxic = rows.column("toxic").to_numpy() == 1
            starts, words = split_words(rows.column("text"), lower=False)
            hashes, codes, _ = _features(words)
            n = rows.num_rows
            uses = np.unique(codes.astype(np.int64) * n + np.repeat(np.arange(n), np.diff(starts)))  # each document's distinct words
            for h in hashes:
                names, feature = np.unique(h, return_inverse=True)
                seen = np.unique(feature[uses // n] * n + uses % n)
                bad = np.bincount(seen // n, toxic[seen % n], minlength=len(names)).astype(np.int64)
                good = np.bincount(seen // n, minlength=len(names)) - bad
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(bad), pa.array(good)], ["feature", "bad", "good"])


def _sentence_levels(names: np.ndarray, weights: np.ndarray):
    """For each text the words of the sentences that hold evidence, one byte each: their evidence class, their neighbours'
    and whether the sentence ends there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                starts, words = split_words(rows.column("text"), lower=False)
                hashes, codes, ends = _features(words)
                level = _levels(names, weights, hashes)[codes]
                chains, kept, last = _sentences(starts, ends[codes], level), np.zeros(len(level), bool), np.zeros(len(level), bool)
                kept[chains.words] = last[chains.starts + chains.lengths - 1] = True
                raw = (level + _WIDTH * _near(starts, level) + _LAST * last).astype("u1")[kept].tobytes()
                cuts = np.concatenate([[0], np.cumsum(kept)])[starts].tolist()
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["toxic", "levels"])

    return run


_WIDTH, _LAST = len(LEVELS) + 1, 128


def _fit(names: np.ndarray, weights: np.ndarray, toxic: np.ndarray, levels: list[bytes]) -> ToxicityModel:
    """The model from the evidence and the texts' labels and levels."""
    starts = np.concatenate([[0], np.cumsum([len(x) for x in levels], dtype=np.int64)]).astype(np.int64)
    code = np.frombuffer(b"".join(levels), "u1").astype(np.int64)
    ends, own, side = code >= _LAST, code % _LAST % _WIDTH, code % _LAST // _WIDTH
    chains = _sentences(starts, ends, own)
    emission, change = _train(chains, own, side, (np.repeat(toxic, np.diff(starts)) & (own >= TOXIC_LEVEL)).astype(float))
    inputs = _summary(starts, chains.marginals(emission[0][own] + emission[1][side], change)[0])
    document = np.zeros(3)
    for _ in range(30):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-np.clip(inputs @ document, -30, 30)))
        slope = inputs.T @ (toxic - p) - 0.1 * document
        document += np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(3), slope)
    return ToxicityModel(names, weights, emission, change, document)


def _train(chains: _Chains, own: np.ndarray, side: np.ndarray, truth: np.ndarray, steps: int = 80, longest: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights that maximise the likelihood of the labelled tokens, by gradient steps of adapted size.

    ``own`` and ``side`` are the evidence classes of the words and their neighbours. Sentences of more than ``longest`` words
    are learned in consecutive pieces, which keeps the steps over places few.
    """
    pieces = -(-chains.lengths // longest)
    skipped = longest * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    chains = _Chains(np.repeat(chains.starts, pieces) + skipped, np.minimum(np.repeat(chains.lengths, pieces) - skipped, longest))
    width = _WIDTH
    emission, change = np.zeros((2, width)), np.zeros((2, 2))
    if not len(chains.starts):
        return emission, change
    at = np.concatenate([np.arange(a, a + n) for a, n in zip(chains.starts, chains.lengths)])
    packed = _Chains(np.cumsum(chains.lengths) - chains.lengths, chains.lengths)
    own, side, y = own[at], side[at], truth[at]
    first = np.zeros(len(at), bool)
    first[packed.starts] = True
    pairs = np.flatnonzero(~first)
    seen = np.bincount((2 * y[pairs - 1] + y[pairs]).astype(int), minlength=4).reshape(2, 2)
    squares = np.full(2 * width + 4, 1e-8)
    for _ in range(steps):
        p, moved = packed.marginals(emission[0][own] + emission[1][side], change)
        slope = np.concatenate([np.bincount(own, y - p, minlength=width), np.bincount(side, y - p, minlength=width), (seen - moved).ravel()])
        slope = slope / len(at) - 1e-5 * np.concatenate([emission.ravel(), change.ravel()])
        squares += slope**2
        move = 0.7 * slope / np.sqrt(squares)
        emission += move[: 2 * width].reshape(2, width)
        change += move[2 * width :].reshape(2, 2)
    return emission, change


def _judged(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's score, where its words start, and each word's probability of being toxic."""
    starts, words = split_words(texts, lower=False)
    hashes, codes, ends = _features(words)
    level = _levels(model.features, model.evidence, hashes)[codes]
    scores = model.emission[0][level] + model.emission[1][_near(starts, level)]
    p = _sentences(starts, ends[codes], level).marginals(scores, model.change)[0]
    return 1 / (1 + np.exp(-np.clip(_summary(starts, p) @ model.document, -30, 30))), starts, p


def _scored(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                score, starts, p = _judged(model, rows.column("text"))
                bad = np.flatnonzero(p >= 0.5)
                owner = np.searchsorted(starts, bad, side="right") - 1
                counts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(starts) - 1))])
                places = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(bad - starts[owner], pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score), places], ["doc_id", "score", "toxic_words"])

    return run


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from labelled documents: ``docs`` has doc_id and text, ``labels`` doc_id and toxic (1 or 0; null is unlabelled).

    About ``sample`` documents of each class are used, picked by a hash of doc_id; only their ids are broadcast. Of near
    copies only one counts, so that their other words are no evidence. Unless documents of both classes are labelled, nothing
    tells toxic texts apart, and the model finds none.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, sample / max(counts.get(1, 0), 1))).otherwise(min(1.0, sample / max(counts.get(0, 0), 1)))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", F.coalesce("text", F.lit("")).alias("text"))
    marked = rows.mapInArrow(_marked, "doc_id long, toxic int, text string, mark long")
    once = marked.groupBy("mark").agg(F.min(F.struct("doc_id", "toxic", "text")).alias("one"), F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    texts = stored(once.select("one.*", "bad", "n"), "toxicity-sample")
    kept_bad, kept, bad, n = texts.agg(F.sum("toxic"), F.count("*"), F.sum("bad"), F.sum("n")).first()
    if not kept_bad or kept_bad == kept:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), np.zeros((2, _WIDTH)), np.zeros((2, 2)), np.array([-30.0, 0, 0]))
    features = texts.select("toxic", "text").mapInArrow(_feature_counts, "feature long, bad long, good long")
    features = features.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    ratio = F.log((F.col("bad") + 0.1) / F.lit(kept_bad)) - F.log((F.col("good") + 1.5) / F.lit(kept - kept_bad))
    found = features.select("feature", "bad", ratio.alias("ratio")).filter((F.col("bad") >= LEAST_DOCS) & (F.col("ratio") > float(LEVELS[0])) & (F.col("feature") != 0)).toPandas()
    names = found["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    names, weights = names[order], found["ratio"].to_numpy(float)[order]
    levels = texts.select("toxic", "text").mapInArrow(_sentence_levels(names, weights), "toxic int, levels binary").toPandas().sort_values(["toxic", "levels"])
    model = _fit(names, weights, levels["toxic"].to_numpy() == 1, levels["levels"].tolist())
    model.document[0] += np.log((counts[1] + 0.5) / (counts[0] + 0.5)) - np.log((bad + 0.5) / (n - bad + 0.5))  # the sample holds more toxic documents
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs``: doc_id (long), score from 0 to 1, and toxic_words, the places of toxic words from 0.

    Only ``doc_id`` and ``text`` are used. A null or empty text has no toxic word and the lowest score. Equal texts score alike.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scored(model), "doc_id long, score double, toxic_words array<int>")


def clean_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns; ``text`` is the only one that is read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield rows.filter(pa.array(_judged(model, rows.column("text"))[0] < 0.5))

    return docs.mapInArrow(run, docs.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels whose documents aren't held out for testing."""
    return labels.filter(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every stored document by a model that has not seen the held-out ones."""
    docs = read_table(spark, tables, "documents")
    model = train_toxicity(docs, training_labels(read_table(spark, tables, "labels")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_words")
