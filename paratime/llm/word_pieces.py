"""Word-piece token counts by a linear longest-match automaton.

Greedy longest-match tokenisation of a word is run as one pass over its
characters: a trie of the vocabulary, where each node has a failure link (the
node to go on from when no edge fits) and the number of pieces that are settled
when that link is taken. Pieces are counted without ever being built.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.llm.texts import documents, text_job

PIECE_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
CACHED_WORDS = 500_000
CACHED_LENGTH = 64


@dataclass
class LongestMatch:
    """Trie edges by (node, character), and by node its failure link and settled pieces."""

    edges: dict[tuple[int, str], int]
    link: list[int | None]
    settled: list[int]
    inner: int  # the node from which pieces inside a word are matched

    def count(self, word: str) -> int | None:
        """Number of pieces of a word, None if no sequence of longest matches covers it."""
        node, pieces = 0, 0
        for char in WORD_START + word:
            while (after := self.edges.get((node, char))) is None:
                pieces += self.settled[node]
                if (node := self.link[node]) is None:
                    return None
            node = after
        while node != self.inner:
            pieces += self.settled[node]
            if (node := self.link[node]) is None:
                return None
        return pieces


def longest_match(vocabulary: Iterable[str]) -> LongestMatch:
    """Build the automaton. Pieces that begin a word start with the word-start mark."""
    edges: dict[tuple[int, str], int] = {}
    ends, above = {}, [(0, ""), (0, "")]
    root, inner = 0, 1
    for piece in vocabulary:
        node = root if piece.startswith(WORD_START) else inner
        for char in piece:
            if (node, char) not in edges:
                edges[node, char] = len(above)
                above.append((node, char))
            node = edges[node, char]
        ends[node] = True
    link: list[int | None] = [None] * len(above)
    settled = [0] * len(above)
    level = [x for (node, _), x in edges.items() if node in (root, inner)]
    below: dict[int, list[int]] = {}
    for (node, _), x in edges.items():
        below.setdefault(node, []).append(x)
    while level:  # by depth, since links lead to shallower nodes
        for node in level:
            parent, char = above[node]
            if node in ends:
                link[node], settled[node] = inner, 1
                continue
            pieces, back = settled[parent], link[parent]
            while back is not None and (back, char) not in edges:
                pieces += settled[back]
                back = link[back]
            if back is not None:
                link[node], settled[node] = edges[back, char], pieces
        level = [x for node in level for x in below.get(node, ())]
    return LongestMatch(edges, link, settled, inner)


def piece_vocabulary(folder: str | None = None) -> list[str]:
    """Text pieces of the vocabulary file, without control and byte pieces."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class _Counts(dict):
    """Piece counts of the words seen so far; very long words and overflow aren't kept."""

    def __init__(self, automaton: LongestMatch):
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        pieces = self.automaton.count(word) or -1  # -1: unknown
        if len(word) <= CACHED_LENGTH and len(self) < CACHED_WORDS:
            self[word] = pieces
        return pieces


def count_pieces(docs: DataFrame, vocabulary: Iterable[str], text: str = "text", to: str = "pieces") -> DataFrame:
    """Add a struct of the long counts ``n_words``, ``n_tokens`` and ``n_unknown``.

    Words are separated by Unicode white space. A word that the vocabulary
    can't cover counts as one unknown token. Null and empty texts have zeros.
    """
    shared = docs.sparkSession.sparkContext.broadcast(longest_match(vocabulary))

    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint,n_unknown:bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _Counts(shared.value)
        for texts in batches:
            words, tokens, unknown = [], [], []
            for t in texts:
                found = [counts[w] for w in (t.as_py() or "").split()]
                words.append(len(found))
                unknown.append(found.count(-1))
                tokens.append(sum(found) + 2 * unknown[-1])
            yield pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (words, tokens, unknown)],
                                             ["n_words", "n_tokens", "n_unknown"])

    return docs.withColumn(to, count(text))


@text_job
def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, greedy word-piece tokens, and words outside the vocabulary."""
    return count_pieces(documents(spark, root), piece_vocabulary()).select("doc_id", "pieces.*")
