import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpus import run_on_edge_cases
from tests.support import read_table_rows
from tracklake.llm.tokens import count_tokens, load_vocabulary

VOCABULARY_FILES = [
    "byte_bpe_50k.json",
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
]
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ALPHABETS = [
    "ab",
    "-=*. \r\n",
    "it's 'll 19",
    "é😀中ж ²",
    "a \x00\x1c\x85\xa0\xad\u2028\u200b",
    ["<|endoftext|>", "<|", " ", "a"],
]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=VOCABULARY_FILES)
def model_path(request):
    return _path(request.param)


@pytest.fixture(scope="module")
def library_count(model_path):
    if model_path.endswith(".json"):
        tokenizer = Tokenizer.from_file(model_path)
        return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
    lines = map(bytes.split, Path(model_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_token_counts_match_reference_tokenizer(model_path, library_count, data_dir):
    rng = random.Random(0)
    run_lengths = [1, 1, 1, 2, 3, 17, 70]
    texts = [
        "".join(rng.choice(alphabet) * rng.choice(run_lengths) for _ in range(size))
        for alphabet in ALPHABETS
        for size in range(60)
    ]
    texts += [
        "ab" * 10_000,
        *(doc["text"] for doc in read_table_rows(data_dir, "documents")),
    ]
    vocabulary = load_vocabulary(model_path)
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(library_count, texts))
    assert vocabulary.count(pa.array([""])).tolist() == [0]


def test_count_tokens_handles_edge_cases(spark, model_path, library_count):
    rows = run_on_edge_cases(
        spark, lambda docs: count_tokens(docs, model_path), ["n_tokens"]
    )
    assert all(row.n_tokens == library_count(row.text) for row in rows.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "README.md"])
def test_rejects_unsupported_vocabulary_files(name):
    with pytest.raises(ValueError, match=name):
        load_vocabulary(_path(name))
