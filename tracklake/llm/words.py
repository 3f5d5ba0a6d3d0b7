"""Word tokenisation into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tracklake.llm import ragged
from tracklake.llm.texts import to_binary_array, wrap_texts, to_utf8_bytes

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CASE_FOLD_TABLE = bytes(
    0 if byte in _SEPARATORS else byte for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with their byte spans in ``data`` and per-text ``offsets``."""

    data: bytes
    text_offsets: np.ndarray
    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = to_utf8_bytes(wrap_texts(texts, "", " "))
        starts, ends = ragged.nonzero_runs(
            np.frombuffer(data.translate(_CASE_FOLD_TABLE), np.uint8)
        )
        tokens = to_binary_array(
            data.translate(_CASE_FOLD_TABLE, _SEPARATORS),
            ragged.lengths_to_offsets(ends - starts),
        )
        offsets = np.searchsorted(starts, text_offsets)
        return cls(data, text_offsets, tokens, starts, ends, offsets)
