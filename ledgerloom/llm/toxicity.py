"""Score texts for toxicity with a subsequence string kernel.

Two words are alike if they share many subsequences of three characters, each
weighted less the further its characters lie apart.  Insults with inserted
characters or changed endings therefore stay close to the insult itself.  A
support vector machine separates insults from other words in the space that
this kernel spans over a set of landmark words (the Nyström method).

Labels are known for texts, not for words.  Training starts from the words that
occur in toxic sentences only, and then repeats: the worst word of each toxic
sentence stands for it, the other words drop out, and the machine is fitted
again.  A text scores as its worst sentence, that is, as its worst word.

The kernel is linear in the subsequences, so after training each subsequence
has one weight and scoring a word is a sum of table look-ups.
"""

from __future__ import annotations

import dataclasses
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import filter_texts, map_texts

SPAN = 6  # most characters from the first to the last of a subsequence
DECAY = 0.6  # weight factor for each character skipped
CLASSES = 64  # characters are told apart in so many classes; a to z are all different
# Offsets of the second and third character of a subsequence, with its weight.
SHAPES = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]
# Word scores a task keeps between batches; this bounds memory, not results.
KEPT_WORDS = 400_000


def _classes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of the words, each after a start mark, and the word each belongs to."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    points = np.frombuffer(("\0" + "\0".join(words)).encode("utf-32-le"), np.uint32) if words else np.zeros(0, np.uint32)
    letters = (points >= 97) & (points <= 122)
    classes = np.where(letters, points - 96, np.where(points == 0, 0, 27 + points % (CLASSES - 27)))
    return classes.astype(np.int64), np.repeat(np.arange(len(words)), lengths)


def _subsequences(words: list[str]):
    """For each shape: word, subsequence number and weight of all its occurrences, scaled to unit words."""
    classes, word = _classes(words)
    length = np.bincount(word, minlength=len(words))
    norm = np.sqrt(sum(np.maximum(length - b, 0) * w * w for _, b, w in SHAPES))
    scale = 1 / np.maximum(norm, 1.0)
    for a, b, weight in SHAPES:
        inside = np.flatnonzero(word[b:] == word[:-b]) if len(word) > b else np.zeros(0, np.int64)
        number = (classes[inside] * CLASSES + classes[inside + a]) * CLASSES + classes[inside + b]
        yield word[inside], number, weight * scale[word[inside]]


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """A weight for each subsequence, and the line that turns the worst word's value into a logit."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def values(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word from the separating plane; above 0 on the toxic side."""
        total = np.full(len(words), self.bias)
        for word, number, weight in _subsequences(words):
            total += np.bincount(word, self.weights[number] * weight, len(words))
        return total

    def probability(self, value: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * value + self.intercept, -30, 30))))


def sentence_words(text: str) -> list[list[str]]:
    """Lower-case words of each sentence, without punctuation at their ends.

    Letters spelled out one by one also count as the word they make up.
    """
    sentences = []
    for part in re.split(r"[.!?]+\s+|\n+", text):
        words = words_of(part)
        if words:
            sentences.append(words)
    return sentences


def words_of(text: str) -> list[str]:
    words = [w for w in (x.strip(".,;:!?\"'()") for x in text.lower().split()) if w]
    return words + ["".join(m[0].split()) for m in re.finditer(r"(?<!\S)\w(?:\s+\w(?!\S)){2,}", text.lower())]


def _kernel(words: list[str], landmarks: list[str], step: int = 2_000) -> np.ndarray:
    """Kernel of every word with every landmark."""
    owner, number, weight = (np.concatenate(x) for x in zip(*_subsequences(landmarks)))
    numbers, column = np.unique(number, return_inverse=True)
    table = np.zeros((len(numbers) + 1, len(landmarks)), np.float32)
    np.add.at(table, (column, owner), weight)
    place = np.full(CLASSES ** 3, len(numbers))
    place[numbers] = np.arange(len(numbers))
    kernel = np.zeros((len(words), len(landmarks)))
    for at in range(0, len(words), step):
        for word, number, weight in _subsequences(words[at:at + step]):
            if len(word):
                first = np.flatnonzero(np.diff(word, prepend=-1))
                rows = table[place[number]] * weight[:, None].astype(np.float32)
                kernel[at + word[first]] += np.add.reduceat(rows, first)
    return kernel


def _fit_svm(x: np.ndarray, toxic: np.ndarray, texts: np.ndarray, cost: float = 20_000.0, rounds: int = 25) -> np.ndarray:
    """Weights (the last is the bias) of a linear SVM with squared hinge loss, by Newton steps.

    A word counts as often as there are texts with it; both classes count equally.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, texts / max(texts[toxic].sum(), 1), texts / max(texts[~toxic].sum(), 1)) * cost
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        near = y * (x @ w) < 1
        weighted = x[near] * share[near, None]
        new = np.linalg.solve(weighted.T @ x[near] + ridge, weighted.T @ y[near])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w


def _fit_line(values: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept of a slightly smoothed logistic regression."""
    x = np.column_stack([values, np.ones(len(values))])
    goal = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (goal - p) - 1e-3 * w)
    return float(w[0]), float(w[1])


def fit_model(texts: list[str], labels: list[int], landmarks: int = 100, rounds: int = 5,
              spread_words: int = 8_000, common_words: int = 6_000) -> ToxicityModel:
    """Fit the model on labelled texts.  Without both labels every text scores 0.

    Words of clean sentences are the negative examples.  The fit takes the
    ``common_words`` most frequent ones and up to twice ``spread_words`` others, evenly
    spread over the alphabet.  More of them flag fewer clean texts but also
    catch fewer toxic ones.
    """
    toxic = np.array(labels, bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(CLASSES ** 3), 0.0, 0.0, -30.0)
    # Copies of a text say nothing new, so each different sentence counts once.
    # One that also occurs in a clean text is clean.
    texts_words = [sentence_words(t) for t in texts]
    sentences: dict[tuple[str, ...], bool] = {}
    for label, text in zip(toxic, texts_words):
        for sentence in map(tuple, text):
            sentences[sentence] = bool(label) and sentences.get(sentence, True)
    clean: dict[str, int] = {}
    suspect: dict[str, int] = {}
    for sentence, label in sentences.items():
        counts = suspect if label else clean
        for word in set(sentence):
            counts[word] = counts.get(word, 0) + 1
    suspect = {w: n for w, n in suspect.items() if w not in clean and len(w) > 2}
    often = sorted(suspect, key=lambda w: (-suspect[w], w))
    negatives = sorted(w for w in clean if len(w) > 2)
    every = max(1, len(negatives) // spread_words)
    negatives = negatives[::every]
    common = sorted((w for w in clean if len(w) > 1), key=lambda w: (-clean[w], w))[:common_words]
    words = often + sorted({*negatives, *common})
    texts_with = np.array([suspect.get(w, 0) or clean[w] for w in words], float)
    # A word is an insult beyond doubt if chance would hardly put all its sentences,
    # nor those of any other word, on the toxic side.
    evidence = np.log(len(sentences) / max(sum(sentences.values()), 1)) * np.array([suspect.get(w, 0) for w in words])
    certain = evidence > np.log(20 * len(words))
    known = np.arange(len(words)) >= len(often)
    place = {w: i for i, w in enumerate(often)}
    bags = [[place[w] for w in {w for s in text for w in s} if w in place]
            for text, label in zip(texts_words, toxic) if label]
    bags = [bag for bag in bags if bag and not certain[bag].any()]
    positive, weights, bias = certain, np.zeros(CLASSES ** 3), 0.0
    row = {word: i for i, word in enumerate(words)}
    chosen: list[str] = []
    kernel = np.zeros((len(words), 0))
    value = np.where(known, texts_with, texts_with * 1e3)
    for _ in range(rounds):
        if not positive.any():
            break
        # New landmarks: the insults and the clean words that the last fit got most wrong.
        wrong = np.where(known, 1 + value, np.where(positive, 1 - value, 0)) if chosen else value
        fresh = [words[i] for i in np.argsort(-wrong * np.sqrt(texts_with), kind="stable")[:2 * landmarks]]
        fresh = [word for word in fresh if word not in set(chosen)][:landmarks]
        kernel = np.hstack([kernel, _kernel(words, fresh)])
        chosen += fresh
        size, axes = np.linalg.eigh(kernel[[row[word] for word in chosen]])
        good = size > 1e-5 * size.max()
        root = axes[:, good] / np.sqrt(size[good])
        used = np.flatnonzero(positive | known)
        w = _fit_svm(kernel[used] @ root, positive[used], texts_with[used])
        value, bias = kernel @ (root @ w[:-1]) + w[-1], float(w[-1])
        strength = root @ w[:-1]
        settled = (value[known] < -0.1).all() and (value[certain] > 0.1).all()
        positive = certain.copy()
        positive[[worst for bag in bags if value[worst := max(bag, key=value.__getitem__)] > 0]] = True
        if settled:
            break
    if chosen:
        for word, number, weight in _subsequences(chosen):
            np.add.at(weights, number, weight * strength[word])
    model = ToxicityModel(weights, bias, 1.0, 0.0)
    worst = np.array([max(model.values(sorted({w for s in text for w in s})), default=model.bias) for text in texts_words])
    return dataclasses.replace(model, **dict(zip(("slope", "intercept"), _fit_line(worst, toxic))))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 2_400, spread_words: int = 8_000,
                   common_words: int = 6_000) -> ToxicityModel:
    """Fit on a sample of at most ``most_rows`` labelled texts, half of them toxic if there are enough.

    ``labels`` has (doc_id, toxic); rows with a NULL label are left out.  The
    sample follows a hash of doc_id, so a rerun takes the same rows.  For
    ``spread_words`` and ``common_words`` see :func:`fit_model`.
    """
    order = F.xxhash64("doc_id")
    wanted = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(order).limit(most_rows // 2)
              for label in (1, 0)]
    sample = wanted[0].union(wanted[1]).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(sample, "doc_id").where("text is not null").orderBy("doc_id").collect()
    return fit_model([r["text"] for r in rows], [r["toxic"] for r in rows], spread_words=spread_words,
                     common_words=common_words)


def _scorer(model: ToxicityModel):
    """A function from UTF-8 texts to their scores, which keeps the words it has seen."""
    known: dict[str, float] = {}

    def score(texts: list) -> list[float]:
        if len(known) > KEPT_WORDS:
            known.clear()
        words = [words_of(text.decode()) for text in texts]
        new = sorted({w for text in words for w in text if w not in known})
        known.update(zip(new, model.values(new).tolist()))
        return [model.probability(max(map(known.__getitem__, text), default=-1.0)) for text in words]

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) per document: the probability that the text is toxic.

    An empty or NULL text has no worst word and gets the score of a word on the
    clean side.  Repeated rows are scored once each; columns other than doc_id
    and text are ignored.
    """

    def make():
        score = _scorer(model)
        return lambda ids, texts: [ids, score(texts)]

    return map_texts(docs, "doc_id long, score double", make)


def drop_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score below ``toxic_from``."""

    def make():
        score = _scorer(model)
        return lambda texts: [s < toxic_from for s in score(texts)]

    return filter_texts(docs, make)
