"""Count the tokens of every text under a unigram vocabulary.

A word's best segmentation follows from those of its prefixes.  The distinct words of a batch, in
sorted order, are a trie walked depth first: the forward scores of the path to the current node stay
on a stack, so each shared prefix is scored once.  The token count at a word's last node answers for
all its occurrences, also in later batches of the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import beside_text, restored
from marquee.llm.words import slices

_REMEMBERED = 400_000
_SPACE = "▁"


def read_pieces(model_file: str) -> dict[str, float]:
    """The pieces of a ``sentencepiece`` model with log probabilities.

    BPE models score a piece by the negative number of its merge.  Zipf's law turns that rank into a
    probability.  The entry for the empty string is the score of one byte that no piece covers.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    harmonic = math.log(sum(1 / rank for rank in range(1, size + 1)))
    pieces = {"": -math.log(size) - harmonic}
    for i in range(size):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.get_score(i) < -size):
            pieces[model.id_to_piece(i)] = -math.log(1 - model.get_score(i)) - harmonic
    return pieces


class PrefixScores:
    """Token counts of words, scored prefix by prefix."""

    def __init__(self, pieces: dict[str, float]):
        self._unknown = pieces[""]
        # Every end of a piece is listed, so the search for pieces that end here can stop early.
        self._ends: dict[str, float | None] = {p[i:]: None for p in pieces for i in range(len(p))}
        self._ends.update((p, score) for p, score in pieces.items() if p)
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Find the number of tokens of each word."""
        new = set(words) - self.counts.keys()
        if len(self.counts) + len(new) > _REMEMBERED:
            self.counts.clear()
            new = set(words)
        ends, unknown = self._ends, self._unknown
        scores, sizes, before = [0.0], [0], ""
        for word in sorted(new):
            marked = _SPACE + word
            shared = 0
            for a, b in zip(before, marked):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], sizes[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                width = len(marked[end - 1].encode("utf-8", "surrogatepass"))
                best, count = scores[end - 1] + width * unknown, sizes[end - 1] + width
                for start in range(end - 1, -1, -1):
                    piece = marked[start:end]
                    if piece not in ends:
                        break
                    score = ends[piece]
                    if score is not None and scores[start] + score >= best:
                        best, count = scores[start] + score, sizes[start] + 1
                scores.append(best)
                sizes.append(count)
            self.counts[word] = sizes[-1]
            before = marked


def count_tokens(documents: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` (both replacing any column of that name).

    Words are separated by any Unicode white space, which itself costs nothing; of equally likely
    segmentations the one that ends in the longest piece counts.  Null and blank texts have no tokens.
    """
    pieces = read_pieces(model_file)
    new = ("n_words", "n_tokens")
    rows = documents.select(beside_text(documents, text_col, new), F.col(text_col).alias("text"))
    schema = rows.select("*").schema.add("n_words", "long").add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PrefixScores(pieces)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = [(t or "").split() for t in batch.column("text").to_pylist()]
            known.learn([w for words in texts for w in words])
            tokens = [sum(map(known.counts.__getitem__, words)) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(w) for w in texts], pa.int64()), pa.array(tokens, pa.int64())],
                names=[*batch.schema.names, *new],
            )

    return rows.mapInArrow(count, schema).select(*restored(documents, text_col, new), *new)
