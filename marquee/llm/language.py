"""Tell the language of texts, also mixed ones, with a linear-chain conditional random field.

Every word gets a label.  Its affixes, letter n-grams and place in a lexicon of known words speak for
one language or another, and learned transitions tie it to its neighbours.  Forward-backward over the
whole text gives each word's probabilities; their mean over the text is the text's.

The chain of a long text is cut into blocks of equal length whose transfer matrices are multiplied
first, so many blocks advance together and the result is exactly that of one long chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import beside_text, restored
from marquee.llm.words import RollingHash, mix, slices

UNKNOWN = "und"
_BLOCK = 64
_REMEMBERED = 200_000
_FEATURE_BITS = 18
# Words whose features are in memory at once.
_WORDS = 16384
# Products of probabilities are scaled back to one after so many words.
_RESCALE = 8


def letters(word: str) -> str:
    """The word's letters in lower case; numbers and marks say nothing about a language."""
    return word.lower() if word.isalpha() else "".join(c for c in word.lower() if c.isalpha())


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, end to end, and where each word's begin.

    A word's features are the runs of two and three characters, the affixes of three and four letters and
    the word itself, each with a mark where the word starts or ends.  A run's hash is its number.
    """
    marked = "".join(f"^{w}$" for w in words)
    values = mix(np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64))
    rolling = RollingHash(values)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(values))
    runs = [(place[place + n <= ends[word]], n) for n in (2, 3)]
    runs += [(where(sizes > n), n) for n in (4, 5) for where in (lambda k: (ends - sizes)[k], lambda k, n=n: (ends - n)[k])]
    starts = np.concatenate([r for r, _ in runs] + [ends - sizes])
    stops = np.concatenate([r + n for r, n in runs] + [ends])
    order = np.argsort(word[starts], kind="stable")
    numbers = (rolling.runs(starts, stops) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
    counts = np.bincount(word[starts], minlength=len(words))
    return numbers[order], np.cumsum(counts) - counts


@dataclass
class Model:
    """Feature weights, one row per feature, and transition scores from one label to the next."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def likelihoods(self, words: list[str]) -> np.ndarray:
        """How much each word speaks for every label; the most likely one has 1."""
        likely = np.zeros((len(words), len(self.labels)))
        for at in range(0, len(words) if self.labels else 0, _WORDS):
            numbers, begins = features(words[at : at + _WORDS])
            scores = np.add.reduceat(self.weights[numbers], begins).astype(np.float64)
            likely[at : at + _WORDS] = np.exp(scores - scores.max(axis=1, keepdims=True))
        return likely


def fit(samples: pd.DataFrame, rounds: int = 40, rate: float = 0.15) -> Model:
    """Learn from ``words`` (a list) and ``label`` columns.

    Samples are spliced end to end and cut anew, so that the chains switch languages as mixed texts do.
    """
    labels = sorted(samples["label"].unique())
    words, truth = [], []
    for row in samples.itertuples():
        kept = [w for w in map(letters, row.words) if w]
        words += kept
        truth += [labels.index(row.label)] * len(kept)
    if not words:
        return Model([], np.zeros((0, 0)), np.zeros((0, 0)))
    distinct, place = np.unique(np.array(words, dtype=object), return_inverse=True)
    numbers, begins = features(distinct.tolist())
    used, flat = np.unique(numbers, return_inverse=True)
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.append(begins, len(numbers))))
    steps = min(_BLOCK, len(words))
    chains = len(words) // steps
    place = place[: chains * steps].reshape(chains, steps)
    truth = np.array(truth[: chains * steps]).reshape(chains, steps)
    n = len(labels)
    target = np.eye(n)[truth]
    pairs = np.einsum("cti,ctj->ij", target[:, :-1], target[:, 1:])
    parts = [np.zeros((len(used), n)), np.zeros((n, n))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, rounds + 1):
        scores = np.add.reduceat(parts[0][flat], begins)[place]
        likely = np.exp(scores - scores.max(axis=2, keepdims=True))
        moves = np.exp(parts[1])
        ahead, behind = np.empty_like(likely), np.ones_like(likely)
        for t in range(steps):
            ahead[:, t] = likely[:, t] * (ahead[:, t - 1] @ moves if t else 1)
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * likely[:, t + 1]) @ moves.T
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        chance = ahead * behind
        chance /= chance.sum(axis=2, keepdims=True)
        after = behind[:, 1:] * likely[:, 1:]
        whole = np.einsum("cti,ij,ctj->ct", ahead[:, :-1], moves, after)
        both = moves * np.einsum("cti,ctj->ij", ahead[:, :-1] / whole[..., None], after)
        missed = (target - chance).reshape(-1, n)
        by_word = np.stack([np.bincount(place.ravel(), missed[:, k], len(distinct)) for k in range(n)], axis=1)
        slopes = [
            np.stack([np.bincount(flat, by_word[owner, k], len(used)) for k in range(n)], axis=1) - 0.05 * parts[0],
            pairs - both - 0.05 * parts[1],
        ]
        for part, slope, (mean, square) in zip(parts, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros((1 << _FEATURE_BITS, n), dtype=np.float32)
    weights[used] = parts[0]
    return Model(labels, weights, parts[1])


def marginals(likely: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The sum of the words' label probabilities for each chain; ``likely`` has the chains end to end."""
    n = transitions.shape[0]
    moves = np.exp(transitions - transitions.max())
    one = np.ones((n, 1))
    blocks = -(-sizes // _BLOCK)
    owner = np.repeat(np.arange(len(sizes)), blocks)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = (np.cumsum(sizes) - sizes)[owner] + number * _BLOCK
    length = np.minimum(sizes[owner] - number * _BLOCK, _BLOCK)
    # Long blocks first: those still running at any step are then the leading ones.
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    running = np.searchsorted(-length, -np.arange(_BLOCK), side="left")
    transfer = np.tile(np.eye(n), (len(order), 1, 1))
    for t in range(_BLOCK):
        k = running[t]
        transfer[:k] = (transfer[:k].reshape(-1, n) @ moves).reshape(k, n, n) * likely[start[:k] + t][:, None]
        if t % _RESCALE == 0:
            transfer[:k] /= transfer[:k].sum(axis=(1, 2), keepdims=True)
    # What each block receives from the blocks before and after it.
    at = np.empty(len(order), dtype=np.int64)
    at[order] = np.arange(len(order))
    before, after = np.full((len(order), n), 1 / n), np.full((len(order), n), 1 / n)
    ranked = np.argsort(number, kind="stable")
    cuts = np.searchsorted(number[ranked], np.arange(1, int(blocks.max(initial=0)) + 1))
    by_number = [ranked[a:b] for a, b in zip(cuts, cuts[1:])]
    for later in by_number:
        here, prior = at[later], at[later - 1]
        state = np.einsum("bi,bij->bj", before[prior], transfer[prior])
        before[here] = state / state.sum(axis=1, keepdims=True)
    for later in reversed(by_number):
        here, prior = at[later], at[later - 1]
        state = np.einsum("bij,bj->bi", transfer[here], after[here])
        after[prior] = state / state.sum(axis=1, keepdims=True)
    ahead = np.zeros((_BLOCK, len(order), n))
    for t in range(_BLOCK):
        k = running[t]
        state = ((ahead[t - 1, :k] if t else before[:k]) @ moves) * likely[start[:k] + t]
        ahead[t, :k] = state / (state @ one) if t % _RESCALE == 0 else state
    total = np.zeros((len(order), n))
    for t in range(_BLOCK - 1, -1, -1):
        k = running[t]
        chance = ahead[t, :k] * after[:k]
        total[:k] += chance / (chance @ one)
        state = (after[:k] * likely[start[:k] + t]) @ moves.T
        after[:k] = state / (state @ one) if t % _RESCALE == 0 else state
    summed = np.zeros((len(sizes), n))
    np.add.at(summed, owner[order], total)
    return summed


def learn_languages(
    labelled: DataFrame, text_col: str = "text", label_col: str = "lang", most_texts: int = 4000, most_words: int = 60
) -> Model:
    """Fit a model on at most ``most_texts`` labelled texts, drawn by a hash of the row.

    Of each, ``most_words`` consecutive words from a hashed place are used.  Rows without text or label
    are left out.  The sample is collected to the driver, so these two numbers bound its memory.
    """
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    # About twice as many rows as needed pass the first draw, so few are sorted.
    share = 2 * most_texts / max(rows.count(), 1)
    draw = F.xxhash64(*labelled.columns)
    first = F.pmod("draw", F.greatest(F.size("words") - most_words, F.lit(0)) + 1).cast("int") + 1
    chosen = (
        rows.select(draw.alias("draw"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
        .filter(F.pmod("draw", F.lit(1 << 20)) <= share * (1 << 20))
        .select("draw", "label", F.split(F.trim("text"), r"\s+").alias("words"))
        .select("draw", "label", F.slice("words", first, most_words).alias("words"))
    )
    return fit(chosen.orderBy("draw", "label").limit(most_texts).toPandas())


def identify_languages(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text's words in that language (0 to 1).

    Both replace columns of the same name.  Null texts and texts without a letter are ``und`` with score
    zero, as is every text if nothing was learned.  Of equal shares the first label counts.
    """
    new = ("lang_pred", "score")
    rows = documents.select(beside_text(documents, text_col, new), F.col(text_col).alias("text"))
    schema = rows.select("*").schema.add("lang_pred", "string").add("score", "double")
    names = np.array([*model.labels, UNKNOWN], dtype=object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] = {}
        table = np.zeros((0, len(model.labels)))
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = [(t or "").split() for t in batch.column("text").to_pylist()]
            if len(places) > _REMEMBERED:
                places, table = {}, table[:0]
            fresh = list(set(chain.from_iterable(texts)) - places.keys())
            spelled = list(map(letters, fresh))
            rows = {w: len(table) + i for i, w in enumerate(dict.fromkeys(filter(None, spelled)))}
            table = np.concatenate([table, model.likelihoods(list(rows))])
            rows[""] = -1
            places.update(zip(fresh, map(rows.__getitem__, spelled)))
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            at = np.fromiter(map(places.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
            kept = at >= 0
            sizes = np.bincount(np.repeat(np.arange(len(texts)), sizes)[kept], minlength=len(texts))
            best, score = np.full(len(texts), len(model.labels)), np.zeros(len(texts))
            some = np.flatnonzero(sizes) if model.labels else np.zeros(0, np.int64)
            if len(some):
                shares = marginals(table[at[kept]], sizes[some], model.transitions) / sizes[some, None]
                best[some], score[some] = shares.argmax(axis=1), np.clip(shares.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(names[best], pa.string()), pa.array(score)],
                names=["row", "text", "lang_pred", "score"],
            )

    return rows.mapInArrow(identify, schema).select(*restored(documents, text_col, new), *new)
