"""Count tokens under a unigram language model (Kudo, 2018), without producing the tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie, computes each node's forward score once on creation, and caches
the token count of each pre-token. The corpus is scanned once, without a shuffle.
"""

import math
import re
from array import array
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import temp_column_names, text_or_empty
from tillwatch.llm.vocabularies import SPACE_MARKER

# Matches a word with its leading spaces, a run of trailing spaces, or a newline.
PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")
# An out-of-vocabulary character scores this far below the rarest piece.
UNKNOWN_PENALTY = 10.0
# About 150 MB. A full trie is reset, which costs time but does not affect the counts.
MAX_TRIE_NODES = 1_000_000

_CODE_POINTS = 0x110000


class UnigramTrie(dict):
    """Maps a pre-token to its token count, inserting it into the trie on first lookup."""

    def __init__(
        self, piece_scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES
    ):
        super().__init__()
        # Include the suffixes of each piece so that the backward scan can stop at the first miss.
        suffixes = {
            piece[i:]: -math.inf for piece in piece_scores for i in range(len(piece))
        }
        self._scores = suffixes | dict(piece_scores)
        self._unknown = min(piece_scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._start_afresh()

    @property
    def n_nodes(self) -> int:
        """The number of distinct prefixes with a cached forward score."""
        return len(self._children)

    def __missing__(self, word: str) -> int:
        if self.n_nodes > self._max_nodes:
            self._start_afresh()
        path = [0]
        for character in word:
            edge = path[-1] * _CODE_POINTS + ord(character)
            if edge not in self._children:
                self._children[edge] = self._add_node(word, path)
            path.append(self._children[edge])
        self[word] = self._counts[path[-1]]
        return self[word]

    def _add_node(self, word: str, path: list[int]) -> int:
        """Score the prefix of ``word`` one character past ``path`` and return its new node id."""
        scores = self._scores
        forward = self._forward
        counts = self._counts
        end = len(path)
        best_score, best_count = -math.inf, 0
        if scores.get(word[end - 1], best_score) == best_score:
            best_score = forward[path[-1]] + self._unknown
            best_count = counts[path[-1]] + len(word[end - 1].encode())
        for start in range(end - 1, -1, -1):
            if (piece_score := scores.get(word[start:end])) is None:
                break
            score = forward[path[start]] + piece_score
            if score > best_score or (
                score == best_score and counts[path[start]] < best_count
            ):
                best_score = score
                best_count = counts[path[start]] + 1
        forward.append(best_score)
        counts.append(best_count)
        return len(counts) - 1

    def _start_afresh(self) -> None:
        self.clear()
        self._children: dict[int, int] = {}
        self._forward, self._counts = array("d", [0.0]), array("q", [0])


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the length of the text's most likely segmentation.

    As in SentencePiece, a space is prepended to the text, and an out-of-vocabulary character falls
    back to one token per UTF-8 byte. Ties go to the shortest segmentation. Rows are counted
    independently, including duplicates. Null or empty text has no tokens, and empty input returns
    an empty result. Invalid UTF-8 bytes are read as the replacement character.

    Args:
        piece_scores: The log probability of each piece, using literal spaces instead of markers.
    """

    @F.arrow_udf("n_pre_tokens bigint, n_tokens bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = UnigramTrie(piece_scores)
        for texts in batches:
            n_pre_tokens, n_tokens = [], []
            for text in texts:
                words = pre_tokens(text.as_py())
                n_pre_tokens.append(len(words))
                n_tokens.append(sum(map(trie.__getitem__, words)))
            columns = [
                pa.array(values, pa.int64()) for values in (n_pre_tokens, n_tokens)
            ]
            yield pa.StructArray.from_arrays(columns, ["n_pre_tokens", "n_tokens"])

    [counts_col] = temp_column_names(docs, "counts")
    with_counts = docs.withColumn(
        counts_col, count_tokens_udf(F.make_valid_utf8(text_or_empty(text_column)))
    )
    fields = {name: F.col(counts_col)[name] for name in ("n_pre_tokens", "n_tokens")}
    return with_counts.withColumns(fields).drop(counts_col)


def pre_tokens(text: str) -> list[str]:
    """Split text into pre-tokens. A piece never crosses a pre-token boundary."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE_MARKER, " ")) if text else []
