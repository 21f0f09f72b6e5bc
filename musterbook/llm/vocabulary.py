"""A byte-level BPE vocabulary, read from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from musterbook.llm.ragged import RaggedArray

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Limit the tokenizer file size because the vocabulary is copied to every task.
MAX_FILE_BYTES = 2**26

NO_MERGE = np.iinfo(np.int32).max
OTHER, LETTER, NUMBER, SPACE = range(4)

# Tokenizer files map these bytes to their own code points. The rest map, in order, to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CODE_POINT = [
    byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte)
    for byte in range(256)
]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE tokens and merge rules stored as flat arrays.

    Attributes:
        tokens: the bytes of each token, indexed by token id.
        specials: the id of each special token. These are matched anywhere in a text.
        byte_ids: the token id of each single byte.
        pairs: sorted keys of the mergeable pairs, ``left * len(tokens) + right``, followed by a sentinel.
        pair_ranks: the merge rank of each entry in ``pairs``. Lower ranks merge first.
        merged_ids: the token id produced by each merge, indexed by rank.
        character_classes: for each code point, ``OTHER``, ``LETTER``, ``NUMBER`` or ``SPACE``.
    """

    tokens: RaggedArray
    specials: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    character_classes: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_MERGE`` if the pair has no merge rule."""
        pair_keys = left.astype(np.int64) * len(self.tokens) + right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], NO_MERGE
        )


def bytes_to_token_string(data: bytes) -> str:
    """Convert bytes to the string representation used in tokenizer files, one character per byte."""
    return (
        np.array(_BYTE_TO_CODE_POINT, "<u2")[np.frombuffer(data, np.uint8)]
        .tobytes()
        .decode("utf-16-le")
    )


def read_tokenizer_json(path: str | None = None) -> str:
    """Read a tokenizer file as a JSON string. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to send to every task")
    return file.read_text(encoding="utf-8")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file's vocabulary. Raises ``ValueError`` if any setting deviates from plain byte-level BPE."""
    config = json.loads(read_tokenizer_json(path))
    _require_plain_byte_level(config)
    token_to_id = config["model"]["vocab"]
    code_point_to_byte = {
        code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
    }
    specials = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: token.translate(code_point_to_byte).encode("latin-1")
        for token, token_id in token_to_id.items()
    }
    id_to_bytes |= {token_id: content for content, token_id in specials.items()}
    tokens = RaggedArray.of_texts(
        pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
    )

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    left, right, merged = (
        np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in merges],
            np.int64,
        )
        .reshape(-1, 3)
        .T
    )
    created_at_rank = np.full(len(tokens), -1)
    np.maximum.at(created_at_rank, merged, np.arange(len(merges)))
    if np.any(
        np.maximum(created_at_rank[left], created_at_rank[right])
        >= np.arange(len(merges))
    ):
        raise ValueError("a merge uses a token that a later merge makes")

    pairs = np.append(left * len(tokens) + right, np.iinfo(np.int64).max)
    order = np.argsort(pairs).astype(np.int32)
    byte_ids = np.array(
        [token_to_id[chr(code_point)] for code_point in _BYTE_TO_CODE_POINT], np.int32
    )
    return Vocabulary(
        tokens,
        specials,
        byte_ids,
        pairs[order],
        order,
        merged.astype(np.int32),
        _character_classes(),
    )


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using ``tokenizers``, whose Unicode version may differ from Python's."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    characters = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        splitter = Split(Regex(pattern), "removed", invert=True)
        for plane_start in range(0, len(code_points), 0x10000):
            for _, (start, stop) in splitter.pre_tokenize_str(
                characters[plane_start : plane_start + 0x10000]
            ):
                classes[plane_start + start : plane_start + stop] = char_class
    return classes


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = [
        model.get(key)
        for key in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    ]
    options += [
        token.get(key)
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    options += [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, affixes, dropout or stripping tokens is supported"
        )
