"""Toxicity score from a convolutional text classifier.

Words are hashed into a fixed number of embedding rows; the embedding of a word is the sum of its own
row and that of its first letters, so inflected forms are known by their stem. Filters of one, two and
three words slide over the text, the strongest response of each filter is kept, and a logistic layer
turns those into a score. Every word of a text is read, however long the text is.

The classifier is trained in numpy on a bounded sample of labelled texts (``Settings.sample`` of each
label, taken by hash). A part of the sample is left out of training: it scales the scores to chances,
and sets a threshold for each language.

Spark splits and hashes the words; numpy reads the hashes straight from Arrow batches.

Defined cases: a NULL text is an empty one. A text without letters gets the score of an empty text,
which is low. Labelled rows without a text or a label are not used for training. If one of the labels
is missing, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.text import full_text

WIDTHS = (1, 2, 3)
STEM = 5


@dataclass(frozen=True)
class Settings:
    """Size of the model and of its training sample."""

    rows: int = 2**15  # embedding rows that words are hashed into
    size: int = 8  # numbers in an embedding
    filters: int = 4  # filters of each width
    sample: int = 2000  # labelled texts of each label at most
    epochs: int = 6
    batch: int = 32
    rate: float = 0.05
    seed: int = 7


@dataclass
class Model:
    """Embeddings, filters (one array of (width, size, filters) for each width), the logistic layer and the scaling."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offset: float
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)


def hashed_words(text: Column) -> Column:
    """One long per word: the hash of the word above that of its first letters. Words are runs of letters, in lower case."""
    return F.transform(F.split(F.lower(full_text(text)), "[^\\p{L}]+"), lambda word: F.shiftleft(F.xxhash64(word), 32).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(F.substring(word, 1, STEM)), 32)))


def _rows(hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of the word and of its stem; the two halves share the table."""
    unsigned = hashes.view(np.uint64)
    half = np.uint64(rows // 2)
    return ((unsigned >> np.uint64(32)) % half).astype(np.int64), ((unsigned & np.uint64(0xFFFFFFFF)) % half + half).astype(np.int64)


def _tables(model: Model) -> list[list[np.ndarray]]:
    """What each embedding row adds to each filter at each place of its window."""
    return [[model.embeddings @ taps for taps in filters] for filters in model.filters]


def _respond(tables: list[list[np.ndarray]], own: np.ndarray, stem: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Response of each filter at each word. A window that reaches past its text sees nothing there.

    ``starts`` are the offsets of the texts; every text has at least one word.
    """
    responses = []
    for taps in tables:
        total = taps[0][own] + taps[0][stem]
        for k, by_row in enumerate(taps[1:], 1):
            part = by_row[own] + by_row[stem]
            for opening in range(k):  # the first words of a text are not in reach of the text before it
                part[np.minimum(starts + opening, len(own) - 1)] = 0
            total[:-k] += part[k:]
        responses.append(total)
    return responses


def _pooled(model: Model, responses: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
    return np.concatenate([np.maximum(np.maximum.reduceat(r, starts, axis=0) + bias, 0)
                           for r, bias in zip(responses, model.biases)], axis=1)


def _texts(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(h) for h in hashes])
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


def _logits(model: Model, tables: list[list[np.ndarray]], hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    responses = _respond(tables, *_rows(hashes, len(model.embeddings)), starts)
    return (_pooled(model, responses, starts) @ model.weights + model.offset).astype(float)


def _first_model(texts: list[np.ndarray], labels: np.ndarray, s: Settings) -> Model:
    """Random weights, but for one number of each embedding: how much more often its words stand in toxic texts."""
    rng = np.random.default_rng(s.seed)
    counts = np.full((2, s.rows), 0.0)
    for text, label in zip(texts, labels):
        counts[int(label), np.unique(np.concatenate(_rows(text, s.rows)))] += 1
    totals = np.maximum([(labels == 0).sum(), (labels == 1).sum()], 1)
    seen = counts.sum(axis=0)
    odds = np.log((counts[1] + 0.5) / (totals[1] + 1)) - np.log((counts[0] + 0.5) / (totals[0] + 1))
    embeddings = rng.normal(0, 0.05, (s.rows, s.size)).astype(np.float32)
    embeddings[:, 0] = np.where(seen > 0, odds * seen / (seen + 8), 0)
    filters = [rng.normal(0, 0.2, (w, s.size, s.filters)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0, :] = np.abs(f[0, 0, :]) + 0.3
    return Model(embeddings, filters, [np.full(s.filters, -0.1, np.float32) for _ in WIDTHS],
                 np.full(len(WIDTHS) * s.filters, 0.1, np.float32), -1.0)


def train(texts: list[np.ndarray], labels: np.ndarray, s: Settings = Settings()) -> Model:
    """Fit by gradient steps; only the word windows that won the pooling pass a gradient on."""
    model, rng = _first_model(texts, labels, s), np.random.default_rng(s.seed)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for epoch in range(s.epochs):
        rate, order = s.rate / (1 + epoch), rng.permutation(len(texts))
        for at in range(0, len(order), s.batch):
            chosen = order[at: at + s.batch]
            hashes, starts = _texts([texts[i] for i in chosen])
            own, stem = _rows(hashes, s.rows)
            text_of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(own))))
            used = np.unique(np.concatenate([own, stem]))  # the tables are only needed for the batch's words
            place = np.zeros(s.rows, dtype=np.int64)
            place[used] = np.arange(len(used))
            batch_tables = [[model.embeddings[used] @ taps for taps in filters] for filters in model.filters]
            responses = _respond(batch_tables, place[own], place[stem], starts)
            pooled = _pooled(model, responses, starts)
            error = balance[chosen] * (1 / (1 + np.exp(-(pooled @ model.weights + model.offset))) - labels[chosen])
            back = (error[:, None] * model.weights[None, :] * (pooled > 0)).astype(np.float32)
            model.weights -= (rate * pooled.T @ error / len(chosen)).astype(np.float32)
            model.offset -= rate * float(error.mean())
            for w, response in enumerate(responses):
                grad = back[:, w * s.filters: (w + 1) * s.filters]
                best = np.maximum.reduceat(response, starts, axis=0)
                which, spot = np.nonzero((response == best[text_of]).T)
                _, first = np.unique(which * len(starts) + text_of[spot], return_index=True)
                which, spot = which[first], spot[first]
                g = grad[text_of[spot], which]
                for k, taps in enumerate(model.filters[w]):
                    reach = np.minimum(spot + k, len(own) - 1)
                    inside = (g != 0) & (spot + k < len(own)) & (text_of[reach] == text_of[spot])
                    rows, f, gi = reach[inside], which[inside], g[inside, None]
                    seen = model.embeddings[own[rows]] + model.embeddings[stem[rows]]
                    step = rate * gi * taps[:, f].T
                    np.subtract.at(taps.T, f, rate / len(chosen) * gi * seen)
                    np.subtract.at(model.embeddings, own[rows], step)
                    np.subtract.at(model.embeddings, stem[rows], step)
                model.biases[w] -= rate * grad.mean(axis=0)
    return model


def calibrate(model: Model, texts: list[np.ndarray], labels: np.ndarray, languages: list[str | None]) -> Model:
    """Scale scores so that 0.5 means even odds between the labels, and set each language's threshold (best F1)."""
    logits = _logits(model, _tables(model), *_texts(texts))
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    inputs, fitted = np.stack([logits, np.ones_like(logits)]), np.array([1.0, 0.0])
    for _ in range(30):  # Newton steps of a logistic regression on the score, held near its start by a small penalty
        chance = 1 / (1 + np.exp(-np.clip(fitted @ inputs, -30, 30)))
        gradient = inputs @ (weight * (chance - labels)) + 0.5 * (fitted - [1.0, 0.0])
        curvature = (inputs * (weight * chance * (1 - chance))) @ inputs.T + 0.5 * np.eye(2)
        fitted = fitted - np.clip(np.linalg.solve(curvature, gradient), -1, 1)
    model.scale = (max(float(fitted[0]), 0.1), float(fitted[1]))
    scores = 1 / (1 + np.exp(-np.clip(model.scale[0] * logits + model.scale[1], -30, 30)))

    def best(of: np.ndarray) -> float:
        grid = np.linspace(0.05, 0.95, 19)
        quality = np.array([2 * (labels * (scores >= t))[of].sum() / max((labels + (scores >= t))[of].sum(), 1) for t in grid])
        top = np.nonzero(quality >= quality.max() - 1e-9)[0]
        return float(grid[top[len(top) // 2]])

    model.thresholds[""] = best(np.ones(len(labels), bool))
    for language in {x for x in languages if x}:
        of = np.array([x == language for x in languages])
        if labels[of].min() != labels[of].max():
            model.thresholds[language] = best(of)
    return model


def sampled(labels: DataFrame, label: str = "toxic", s: Settings = Settings()) -> DataFrame:
    """At most ``s.sample`` rows of each label, chosen by a hash of the doc_id, so that only their texts need to be fetched."""
    taken = [labels.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(s.sample) for value in (0, 1)]
    return taken[0].unionByName(taken[1])


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", language: str = "lang", s: Settings = Settings()) -> Model | None:
    """Train on at most ``s.sample`` texts of each label. None if a label has no texts."""
    ready = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(text, label, language)
    taken = [ready.where(F.col(label) == value).orderBy(F.xxhash64(text)).limit(s.sample) for value in (0, 1)]
    rows = taken[0].unionByName(taken[1]).select(hashed_words(F.col(text)).alias("words"), label, language).toArrow()
    labels = rows.column(label).to_numpy().astype(float)
    if len(set(labels)) < 2:
        return None
    texts = [np.asarray(x.values, dtype=np.int64) for x in rows.column("words")]
    languages = rows.column(language).to_pylist()
    order = np.random.default_rng(s.seed).permutation(len(texts))
    held, kept = order[: len(order) // 4], order[len(order) // 4:]
    if len(set(labels[held])) < 2:
        held = kept = order
    model = train([texts[i] for i in kept], labels[kept], s)
    return calibrate(model, [texts[i] for i in held], labels[held], [languages[i] for i in held])


def score(docs: DataFrame, model: Model | None, text: str = "text", words_at_once: int = 200_000) -> DataFrame:
    """Every input row without its text, with ``score`` between 0 and 1."""
    kept = [c for c in docs.columns if c not in (text, "score")]
    if model is None:
        return docs.select(*kept, F.lit(0.0).alias("score"))
    (scale, offset), tables = model.scale, _tables(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("__words")
            ends = np.asarray(words.offsets, dtype=np.int64)
            hashes, scores, at = np.asarray(words.values, dtype=np.int64), np.zeros(len(words)), 0
            while at < len(words):  # whole texts, about ``words_at_once`` words together
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + words_at_once, side="right")) - 1)
                logits = _logits(model, tables, hashes[ends[at]: ends[to]], ends[at:to] - ends[at])
                scores[at:to] = 1 / (1 + np.exp(-np.clip(scale * logits + offset, -30, 30)))
                at = to
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(scores)], names=[*kept, "score"])

    hashed = docs.select(*kept, hashed_words(F.col(text)).alias("__words"))
    schema = docs.select(*kept, F.lit(0.0).alias("score")).schema
    return hashed.mapInArrow(scored, schema)


def flagged(scores: Column, language: Column, model: Model | None) -> Column:
    """Whether a score reaches the threshold of its language; other languages take the common one."""
    thresholds = dict(model.thresholds) if model else {"": 0.5}
    common = F.lit(thresholds.pop(""))
    own = F.when(F.lit(False), common)
    for name, threshold in sorted(thresholds.items()):
        own = own.when(language == name, F.lit(threshold))
    return scores >= own.otherwise(common)
