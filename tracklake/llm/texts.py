"""Helpers for applying vectorised functions to a text column in bounded-size slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tracklake.llm import ragged
from tracklake.llm.columns import unused_column_name

MEGABYTE = 1 << 20

_PIECE_CHARACTERS = 1_000_000


def clean_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def with_text_results(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = MEGABYTE,
    slice_rows: int = 10_000,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func``, replacing any with the same name.

    ``func`` takes a slice of complete texts as an Arrow array and returns one array per column. Its
    memory use scales with ``slice_bytes`` or the longest text, whichever is larger. There is no
    shuffle, and only the text column leaves the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in text_slices(texts, slice_bytes, slice_rows):
            results = func(texts[row_slice])
            arrays = [
                pa.array(values, field.type) for values, field in zip(results, fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Mark as nondeterministic, or Spark inlines the UDF into filters on it and evaluates it twice.
    batch_udf = arrow_udf(compute_batch, result_type).asNondeterministic()
    result_col = unused_column_name(docs, "result")
    return (
        docs.withColumn(result_col, batch_udf(clean_text()))
        .withColumns({name: col(result_col)[name] for name in result_type.names})
        .drop(result_col)
    )


def text_slices(texts: pa.Array, slice_bytes: int, slice_rows: int) -> Iterator[slice]:
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), slice_bytes // slice_rows)
    return ragged.slices(sizes, slice_bytes)


def split_long_text(
    texts: pa.Array, separator: str, characters: int = MEGABYTE
) -> Iterator[pa.Array]:
    """Yield a slice unchanged, or in chunks if it consists of a single very long text.

    The text is split at occurrences of ``separator``, which are excluded from both adjacent chunks.
    Callers computing expensive metrics can lower ``characters`` to get smaller chunks.
    """
    if len(texts) > 1:
        yield texts
        return
    text, start = texts[0].as_py(), 0
    while (
        end := text.find(separator, start + min(characters, _PIECE_CHARACTERS))
    ) >= 0:
        yield pa.array([text[start:end]])
        start = end + len(separator)
    yield pa.array([text[start:]])


def to_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``data`` split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and the offsets of each text."""
    code_points = np.frombuffer(
        to_utf8_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32
    )
    return code_points.astype(np.int64), ragged.lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def wrap_texts(texts: pa.Array, before: str, after: str) -> pa.Array:
    return pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")


def map_characters(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map each character through ``func``, calling it only once per distinct character."""
    lookup_table = np.bincount(code_points)
    distinct = np.flatnonzero(lookup_table)
    lookup_table[distinct] = [func(chr(code_point)) for code_point in distinct.tolist()]
    return lookup_table.take(code_points)


def small_letter(character: str) -> int:
    """Return the lowercase code point of a letter, or 0 for any other character."""
    return ord(character.lower()[0]) if character.isalpha() else 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Deterministically hash ``values`` to 64 bits with the SplitMix64 finaliser."""
    bits = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


class SpanHasher:
    """Compute 64-bit polynomial hashes of arbitrary spans of an array using prefix sums."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray) -> None:
        powers = np.full(len(values), self._BASE, np.uint64).cumprod()
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.view(np.uint64) * powers, out=self._prefixes[1:])
        # Dividing a span's sum by its first power makes the hash independent of its position.
        self._inverses = np.full(
            len(values), pow(self._BASE, -1, 2**64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]
        )
