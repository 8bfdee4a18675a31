"""Byte-level BPE as a monoid: encode each half of a text, then combine the encodings.

A text is split recursively at its midpoint until the parts are short. Tokens never span matches of
the split pattern, so halves split between two matches are simply concatenated. A split inside a
match is repaired by re-encoding a window of tokens around it.

The window doubles until its outermost tokens are unchanged, at which point the tokens outside it
are provably correct. A token sequence is the BPE encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes: the first merge to cross a boundary in the full
sequence would also cross it in that pair alone. Pairs inside the window have just been encoded, and
all other pairs are unchanged from the halves.

Spark distributes the documents, and each is reduced within a single task, so there is no shuffle.
"""

import heapq
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.names import exact_column
from tillwatch.llm.arrays import to_lists
from tillwatch.llm.frames import temp_column_names, text_or_empty

# The split pattern that the published byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_CHARS = 1_024
LEAF_TOKENS = 4_096
# Each task caches the encodings of up to this many short matches, using about 100 MB.
MAX_CACHE_ENTRIES = 500_000
CHUNK_BYTES = 2**20

_SHORT_BYTES = 64
_NO_RANK = 2**31
_ID_BYTES = array("i").itemsize


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full text without special tokens.

    Rows are encoded independently, including duplicates. Null or empty text produces no ids, and
    empty input produces an empty result. Invalid UTF-8 is read as the replacement character.

    Args:
        ranks: Maps each token to its rank, which is also its id. The lowest-ranked pair is merged
            first, with ties going to the leftmost pair.
        pattern: Regex whose matches are encoded separately. Unmatched text is dropped.
    """
    _require_all_bytes(ranks)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(TreeEncoder(ranks, pattern).encode_all, _iter_chunks(batches))

    return docs.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8(text_or_empty(text_column)))
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the decoded bytes, which are valid UTF-8 if the ids encode a complete text.

    A null or empty list decodes to empty bytes. A null or out-of-vocabulary id gives a null result.
    """

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(TreeDecoder(ranks).decode_all, _iter_chunks(batches))

    return df.withColumn("decoded", decode_udf(exact_column(ids_column)))


def round_trip(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Combine ``encode`` and ``decode``, using one Python worker per task instead of two.

    Also adds ``packed_ids``: the ids as little-endian uint32, which training loaders memory-map.
    """
    _require_all_bytes(ranks)
    fields = ["token_ids", "packed_ids", "decoded"]

    @F.arrow_udf("token_ids array<int>, packed_ids binary, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TreeEncoder(ranks, pattern)
        decoder = TreeDecoder(ranks)
        for ids in map(encoder.encode_all, _iter_chunks(batches)):
            rows = _unflatten(ids.flatten().to_numpy().astype("<u4"), ids)
            packed = pa.array([row.tobytes() for row in rows], pa.binary())
            yield pa.StructArray.from_arrays(
                [ids, packed, decoder.decode_all(ids)], fields
            )

    [result_col] = temp_column_names(docs, "both_ways")
    df = docs.withColumn(
        result_col, round_trip_udf(F.make_valid_utf8(text_or_empty(text_column)))
    )
    return df.withColumns({name: F.col(result_col)[name] for name in fields}).drop(
        result_col
    )


class TreeEncoder(dict):
    """Tree-reduction BPE encoder. As a dict, it caches the ids of full or partial pattern matches.

    A monoid element is a list of the packed ids of each match that overlaps a character range.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_chars: int = LEAF_CHARS,
    ):
        super().__init__()
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._leaf_chars = leaf_chars
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups.")

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in a batch."""
        return to_lists([self.encode(text.as_py()) for text in texts], np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for a complete text."""
        matches = self._pattern.findall(text, concurrent=False)
        bounds = list(accumulate(map(len, matches), initial=0))

        def encode_range(start: int, stop: int) -> list[bytes]:
            if stop - start <= self._leaf_chars:
                first = bisect_right(bounds, start) - 1
                last = bisect_left(bounds, stop) - 1
                parts = matches[first : last + 1]
                parts[-1] = parts[-1][: stop - bounds[last]]
                parts[0] = parts[0][start - bounds[first] :]
                return list(map(self.__getitem__, parts))
            middle = (start + stop) // 2
            left = encode_range(start, middle)
            right = encode_range(middle, stop)
            if bounds[bisect_left(bounds, middle)] != middle:
                right[0] = self.join(left.pop(), right[0])
            return left + right

        return np.frombuffer(
            b"".join(encode_range(0, bounds[-1]) if bounds[-1] else []), np.intc
        )

    def join(self, left: bytes, right: bytes) -> bytes:
        """Combine the encodings of two adjacent parts of a match, re-encoding around the split."""
        n_left = n_right = 2 * _ID_BYTES
        while True:
            window = left[-n_left:] + right[:n_right]
            reencoded = self._merged(
                b"".join(map(self._tokens.__getitem__, array("i", window)))
            )
            left_ok = n_left >= len(left) or reencoded[:_ID_BYTES] == window[:_ID_BYTES]
            right_ok = (
                n_right >= len(right) or reencoded[-_ID_BYTES:] == window[-_ID_BYTES:]
            )
            if left_ok and right_ok:
                return left[:-n_left] + reencoded + right[n_right:]
            n_left = n_left if left_ok else 2 * n_left
            n_right = n_right if right_ok else 2 * n_right

    def __missing__(self, part: str) -> bytes:
        ids = self._merged(data := part.encode())
        if len(data) <= _SHORT_BYTES:
            if len(self) >= MAX_CACHE_ENTRIES:
                self.clear()
            self[part] = ids
        return ids

    def _merged(self, data: bytes) -> bytes:
        merge = _merge_by_scanning if len(data) <= _SHORT_BYTES else _merge_by_heap
        bounds = merge(data, self._ranks.get)
        return array(
            "i", [self._ranks[data[a:b]] for a, b in zip(bounds, bounds[1:])]
        ).tobytes()


class TreeDecoder:
    """BPE decoder that recursively decodes each half of an id list and concatenates the results."""

    def __init__(self, ranks: Mapping[bytes, int]):
        vocab = {rank: token for token, rank in ranks.items()}
        self._unknown = max(vocab) + 1
        self._tokens = pa.array(
            [vocab.get(i) for i in range(self._unknown + 1)], pa.binary()
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list to bytes, or to null if it contains an unknown id."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        return pa.array(map(self._decode, _unflatten(ids, id_lists)), pa.binary())

    def _decode(self, ids: np.ndarray) -> bytes | None:
        if len(ids) > LEAF_TOKENS:
            halves = [self._decode(half) for half in np.array_split(ids, 2)]
            return None if None in halves else b"".join(halves)
        leaf = pa.ListArray.from_arrays(
            np.array([0, len(ids)], np.int32), self._tokens.take(ids)
        )
        return pc.binary_join(leaf, pa.scalar(b"", pa.binary()))[0].as_py()


def _merge_by_scanning(data: bytes, rank_of) -> list[int]:
    """Return the token boundaries after all merges. Quadratic, but fastest on word-sized input."""
    bounds = list(range(len(data) + 1))
    pair_ranks = [rank_of(data[i : i + 2], _NO_RANK) for i in range(len(data) - 1)]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_RANK:
        i = pair_ranks.index(min_rank)
        del bounds[i + 1], pair_ranks[i]
        if i > 0:
            pair_ranks[i - 1] = rank_of(data[bounds[i - 1] : bounds[i + 1]], _NO_RANK)
        if i < len(pair_ranks):
            pair_ranks[i] = rank_of(data[bounds[i] : bounds[i + 2]], _NO_RANK)
    return bounds


def _merge_by_heap(data: bytes, rank_of) -> list[int]:
    """Return the token boundaries in O(n log n), for the wide windows caused by repetitive text."""
    size = len(data)
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int, stop: int) -> None:
        if (
            start >= 0
            and stop <= size
            and (rank := rank_of(data[start:stop])) is not None
        ):
            heapq.heappush(heap, (rank, start, middle, stop))

    for start in range(size):
        push_candidate(start, start + 1, start + 2)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == stop:
            ends[start], ends[middle], starts[stop] = stop, 0, start
            push_candidate(starts[start], start, stop)
            push_candidate(start, stop, ends[stop])
    return [position for position, end in enumerate(ends) if end]


def _require_all_bytes(ranks: Mapping[bytes, int]) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")


def _iter_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches on row boundaries into chunks of about ``CHUNK_BYTES`` to keep copies small."""
    for batch in batches:
        rows_per_chunk = max(len(batch) * CHUNK_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), rows_per_chunk):
            yield batch[start : start + rows_per_chunk]


def _unflatten(values: np.ndarray, lists: pa.Array) -> list[np.ndarray]:
    """Split flat ``values`` to match the lengths in ``lists``, treating null lists as empty."""
    return np.split(values, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))[
        :-1
    ]
