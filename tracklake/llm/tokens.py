"""Token counting with SentencePiece or byte-level BPE vocabularies.

Texts are split into pre-tokens whose boundaries no piece can cross. BPE merges run on each batch's
distinct pre-tokens in one ragged array, and the resulting token counts are summed per text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from pathlib import PurePath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tracklake.llm import ragged
from tracklake.llm.bpe import MergeRules
from tracklake.llm.byte_vocabulary import (
    ByteVocabulary,
    load_rank_file,
    load_tokenizer_json,
)
from tracklake.llm.texts import (
    MEGABYTE,
    to_binary_array,
    to_code_points,
    wrap_texts,
    map_characters,
    to_utf8_bytes,
    with_text_results,
)

_SPACE_MARK = "▁"

# Texts whose token counts change if a model normalises input, trims spaces or lacks byte fallback.
_PROBE_TEXTS = (
    "Counting isn't guesswork.",
    "  two  spaces ",
    "ﬁ ① Ａ\t\r\n",
    "\U0001f9ea͸͹ 1984",
)


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece BPE vocabulary.

    Out-of-vocabulary characters map to the last symbol, which never merges and counts as one token
    per byte. ``space_run`` is the piece length used to split long runs of spaces, or 0 if disabled.
    """

    characters: dict[str, int]
    merges: MergeRules
    space_run: int = 0

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = to_utf8_bytes(
            wrap_texts(pc.replace_substring(texts, _SPACE_MARK, " "), " ", "")
        )
        boundaries = self._pre_token_offsets(np.frombuffer(data, np.uint8), offsets)
        pre_tokens = to_binary_array(data, boundaries).dictionary_encode()
        counts = self._count_pre_tokens(pre_tokens.dictionary.cast(pa.large_string()))
        totals = ragged.segment_sums(
            counts[pre_tokens.indices.to_numpy()], np.searchsorted(boundaries, offsets)
        )
        return np.where(np.diff(offsets) > 1, totals, 0)

    def _pre_token_offsets(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the offsets of each word with its leading spaces, splitting long runs of spaces."""
        is_space = data == ord(" ")
        is_run_start = ragged.run_starts(is_space)
        is_run_start[text_offsets[:-1]] = True
        starts = is_run_start & is_space
        if self.space_run:
            runs = ragged.run_offsets(is_run_start)
            long_runs = np.flatnonzero(
                (np.diff(runs) > 3 * self.space_run) & is_space[runs[:-1]]
            )
            for run in long_runs:
                starts[
                    runs[run] : runs[run + 1] - 2 * self.space_run : self.space_run
                ] = True
        return ragged.run_offsets(starts)

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        code_points, offsets = to_code_points(pre_tokens)
        unknown_id = self.merges.size - 1
        symbols = map_characters(
            code_points, lambda character: self.characters.get(character, unknown_id)
        )
        continuation_bytes = (
            (code_points >= 0x80).astype(np.int32)
            + (code_points >= 0x800)
            + (code_points >= 0x10000)
        )
        fallback_counts = ragged.segment_sums(
            continuation_bytes * (symbols == unknown_id), offsets
        )
        return (
            self.merges.surviving_symbols(symbols.astype(np.int32), np.diff(offsets))
            + fallback_counts
        )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each text without surrounding special tokens.

    ``model_path`` is any file supported by ``load_vocabulary`` and is only needed on the driver.
    Special tokens follow the source library's defaults: added tokens in a ``.json`` file count as
    one token each, while the other formats treat strings such as ``<s>`` as plain text.

    Null or empty texts have 0 tokens. Texts and words are never truncated, and duplicate rows are
    counted independently. An existing ``n_tokens`` column is replaced; other columns are preserved.
    """
    vocabulary = load_vocabulary(model_path)
    return with_text_results(
        docs,
        lambda texts: [vocabulary.count(texts)],
        "n_tokens bigint",
        slice_bytes=8 * MEGABYTE,
    )


def load_vocabulary(model_path: str) -> PieceVocabulary | ByteVocabulary:
    """Load a SentencePiece ``.model``, a ``.tiktoken`` rank file or a byte-level ``.json``."""
    loaders = {
        ".model": _load_sentencepiece,
        ".tiktoken": load_rank_file,
        ".json": load_tokenizer_json,
    }
    if not (loader := loaders.get(PurePath(model_path).suffix)):
        raise ValueError(f"{model_path} ends in none of {', '.join(loaders)}")
    return loader(model_path)


def _load_sentencepiece(model_path: str) -> PieceVocabulary:
    """Load a SentencePiece BPE model with byte fallback and no input normalisation.

    Raises ``ValueError`` for other model types, which would produce incorrect counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    vocabulary = PieceVocabulary(
        characters={
            piece: piece_id for piece, piece_id in pieces.items() if len(piece) == 1
        },
        merges=MergeRules.of_pieces(
            pieces, lambda piece_id: -model.get_score(piece_id), len(model) + 1
        ),
    )
    expected = [
        len(tokens) for tokens in model.encode(list(_PROBE_TEXTS), num_threads=1)
    ]
    spans_words = any(" " in piece[1:] and piece.strip(" ") for piece in pieces)
    if spans_words or vocabulary.count(pa.array(_PROBE_TEXTS)).tolist() != expected:
        raise ValueError(
            f"{model_path} is not a plain word-by-word BPE model with byte fallback"
        )
    return replace(vocabulary, space_run=_space_run_length(model, pieces))


def _space_run_length(
    model: sentencepiece.SentencePieceProcessor, pieces: dict[str, int]
) -> int:
    """Return the longest all-space piece's length if every long space run starts with it, else 0.

    All-space pieces may share a merge rank, so an unsplit run could take one merge pass per space.
    """
    longest = max((piece for piece in pieces if not piece.strip(" ")), key=len)
    runs = (" " * count for count in range(2 * len(longest) - 1, 4 * len(longest)))
    return (
        len(longest)
        if all(model.encode(run)[0] == pieces[longest] for run in runs)
        else 0
    )
