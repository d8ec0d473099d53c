"""Cutting texts into pieces that a tokenizer treats independently, so that each distinct piece is handled once.

A text is cut wherever ASCII white space follows a character that isn't white space. No pre-token of the
supported tokenizers spans such a place, and no normaliser looks across it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import Any, Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from aftercare.llm.ragged import sizes_to_offsets

Value = TypeVar("Value")

# The more text is cut at a time, the fewer of its pieces are distinct.
PIECE_CHUNK_BYTES = 2 << 20

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32

# The last byte but one of each white-space character beyond ASCII, in UTF-8.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# Letters, digits, signs and white space in many orders, for trying a tokenizer out.
_PROBE_TEXT = "It's  a test.\n\nOf 12 3,4 \t(é) café\N{NO-BREAK SPACE}  and of the -\r\n END!\n 'd  "


class Pieces(NamedTuple):
    """The pieces of text ``i`` are ``distinct[j]`` for each ``j`` in ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Pieces:
        data = b"".join(texts)
        bounds = sizes_to_offsets(np.fromiter(map(len, texts), np.int64))
        byte = np.frombuffer(data, np.uint8)
        space = (byte == 0x20) | ((byte >= 0x09) & (byte <= 0x0D))
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = space[1:] & (byte[:-1] > 0x20)
        after_wide = np.flatnonzero(is_cut[1:] & (byte >= 0x80)) + 1
        is_cut[after_wide] = ~np.isin(byte[after_wide - 2], _WIDE_SPACE_BYTES)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(distinct, coded.indices.to_numpy(), np.searchsorted(cuts, bounds))


class PieceCache(Generic[Value]):
    """The results of ``compute`` for the first few hundred thousand pieces, which include all frequent ones."""

    def __init__(self, compute: Callable[[list[str]], list[Value]]) -> None:
        self._compute = compute
        self._known: dict[bytes, Value] = {}

    def __call__(self, pieces: list[bytes]) -> list[Value]:
        values = list(map(self._known.get, pieces))
        new = [index for index, value in enumerate(values) if value is None]
        has_room = len(self._known) < _MAX_CACHED_PIECES
        for index, value in zip(
            new,
            self._compute([pieces[index].decode(errors="replace") for index in new]),
        ):
            values[index] = value
            if has_room and len(pieces[index]) <= _MAX_CACHED_PIECE_BYTES:
                self._known[pieces[index]] = value
        return values


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def load_tokenizer(definition: str) -> Any:
    """A ``tokenizers.Tokenizer`` that neither truncates nor pads, and leaves the other cores to other tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_tokenizer_definition(path: str) -> str:
    """The JSON of a BPE tokenizer, which then travels with the tasks. One that can't work on pieces is refused."""
    definition = Path(path).read_text(encoding="utf-8")
    document = json.loads(definition)
    tokenizer = load_tokenizer(definition)
    if document["model"]["type"] != "BPE" or document["model"].get("dropout"):
        raise ValueError(f"{path} is not a deterministic BPE tokenizer")
    for token in document["added_tokens"]:
        takes_context = any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if takes_context or token["content"].split() != [token["content"]]:
            raise ValueError(
                f"The added token {token['content']!r} of {path} depends on the text around it"
            )

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe = Pieces.of([_PROBE_TEXT.encode()])
    if [
        token for code in probe.codes for token in ids(probe.distinct[code].decode())
    ] != ids(_PROBE_TEXT):
        raise ValueError(f"{path} forms tokens across the ends of words")
    return definition
