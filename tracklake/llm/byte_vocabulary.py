"""Byte-level BPE vocabularies loaded from tiktoken and Hugging Face tokenizers files."""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tracklake.llm import ragged
from tracklake.llm.bpe import MergeRules
from tracklake.llm.texts import to_utf8_bytes

# The GPT-2 pre-tokenization pattern.
_PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Unsupported model and added-token options in tokenizer JSON; these would change token counts.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-to-symbol mapping and its BPE merge rules.

    Pre-tokens in ``whole`` and matches of ``special`` each count as one token, regardless of merges.
    """

    byte_symbols: np.ndarray
    merges: MergeRules
    whole: pa.Array | None = None
    special: regex.Pattern | None = None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments = [self._stretches(text) for text in texts.to_pylist()]
        pre_tokens = [_pre_tokenize(parts) for parts in segments]
        encoded = (
            pa.chunked_array(pre_tokens, pa.large_binary())
            .combine_chunks()
            .dictionary_encode()
        )
        counts = self._count_pre_tokens(encoded.dictionary)[encoded.indices.to_numpy()]
        ordinary_counts = ragged.segment_sums(
            counts,
            ragged.lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64)),
        )
        return ordinary_counts + [len(parts) - 1 for parts in segments]

    def _stretches(self, text: str) -> list[str]:
        """Split ``text`` on special tokens and return the ordinary text segments."""
        return self.special.split(text) if self.special else [text]

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_bytes(pre_tokens)
        symbols = self.byte_symbols[np.frombuffer(data, np.uint8)]
        counts = self.merges.surviving_symbols(symbols, np.diff(offsets))
        if self.whole is not None:
            counts[pc.is_in(pre_tokens, self.whole).to_numpy(zero_copy_only=False)] = 1
        return counts


def load_rank_file(path: str) -> ByteVocabulary:
    """Load a tiktoken rank file, with one Base64-encoded token and its rank per line.

    The format does not specify a pre-tokenizer. The file must be built for GPT-2 pre-tokenization.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    return ByteVocabulary(
        byte_symbols=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        merges=MergeRules.of_pieces(ranks, float, max(ranks.values()) + 1),
        whole=pa.array(list(ranks), pa.large_binary()),
    )


def load_tokenizer_json(path: str) -> ByteVocabulary:
    """Load a byte-level BPE tokenizer with GPT-2 pre-tokenization and no normalisation.

    Raises ``ValueError`` for other tokenizers, since their token counts would be wrong.
    """
    tokenizer = json.loads(Path(path).read_bytes())
    if not _is_supported_tokenizer(tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab, rules = tokenizer["model"]["vocab"], []
    for rank, pair in enumerate(tokenizer["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        rules.append((vocab[left], vocab[right], vocab[left + right], rank))
    added_tokens = sorted(
        (token["content"] for token in tokenizer["added_tokens"]), key=len, reverse=True
    )
    return ByteVocabulary(
        byte_symbols=np.array([vocab[char] for char in _bytes_to_unicode()], np.int32),
        merges=MergeRules.of_rules(rules, max(vocab.values()) + 1),
        special=(
            regex.compile("|".join(map(regex.escape, added_tokens)))
            if added_tokens
            else None
        ),
    )


def _pre_tokenize(segments: list[str]) -> pa.Array:
    pre_tokens = [
        pre_token
        for segment in segments
        for pre_token in _PRE_TOKEN_PATTERN.findall(segment)
    ]
    return pa.array(pre_tokens, pa.large_binary())


def _is_supported_tokenizer(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (tokenizer["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, _MODEL_OPTIONS))
        and not any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in _TOKEN_OPTIONS
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Return the GPT-2 byte alphabet: visible bytes map to themselves, others to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
