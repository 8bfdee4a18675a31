"""Read the vocabularies of published tokenizers.

Files are read on the driver and their contents are sent to the executors with the tasks. Relative
paths are resolved against the directory in the TOKENIZER_DIR environment variable.
"""

import base64
import math
import os
from pathlib import Path

import sentencepiece

from tillwatch.errors import MissingInputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


def read_merge_ranks(file: str | Path) -> dict[bytes, int]:
    """Map each token in a ``.tiktoken`` file to its merge rank, which is also its id."""
    lines = filter(None, _resolve_path(file).read_bytes().splitlines())
    pairs = (line.rpartition(b" ") for line in lines)
    return {base64.b64decode(token): int(rank) for token, _, rank in pairs}


def read_piece_scores(file: str | Path) -> dict[str, float]:
    """Return the log probability of each non-special piece in a SentencePiece model.

    A unigram model stores these directly. A BPE model stores only integer ranks, so probabilities
    are derived from each piece's position in the vocabulary using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(_resolve_path(file)))
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        harmonic_sum = math.fsum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic_sum) for rank in ranks]
    return {
        model.id_to_piece(i).replace(SPACE_MARKER, " "): score
        for i, score in zip(ids, scores)
    }


def _resolve_path(file: str | Path) -> Path:
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / file
    if not path.is_file():
        raise MissingInputError(
            f"No vocabulary at {path}. Give its path or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return path
