import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import run_on_edge_cases
from tests.support import assert_same_rows, read_table_rows
from tracklake.llm.queries import token_counts
from tracklake.llm.tokens import count_tokens, load_vocabulary


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return load_vocabulary(model_path)


@pytest.fixture(scope="module")
def library_count(model_path):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return lambda text: len(model.encode(text or ""))


@pytest.mark.parametrize(
    "alphabet", ["ab", " a", "-=*. \r\n", "the▁ ", "é😀͸ 1s", "aeinrst"]
)
def test_repeated_characters_and_tied_ranks_match_sentencepiece(
    vocabulary, library_count, alphabet
):
    rng = random.Random(alphabet)
    run_lengths = [1, 1, 1, 2, 3, 17, 70]
    texts = [
        "".join(rng.choice(alphabet) * rng.choice(run_lengths) for _ in range(size))
        for size in range(40)
        for _ in range(12)
    ]
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(library_count, texts))


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.sampled_from(["<s>", "a</s> <unk>", "<0x41>"]), min_size=1
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(
    vocabulary, library_count, texts
):
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_counts_match_sentencepiece_for_very_long_words_and_whitespace(
    vocabulary, library_count
):
    letters = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    texts = [" " * 300_001 + "x", "a" * 300_001, "ab" * 100_000, "=" * 77_777, letters]
    texts += [" " * size for size in range(120)]
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_count_tokens_handles_edge_cases(spark, model_path, library_count):
    rows = run_on_edge_cases(
        spark, lambda docs: count_tokens(docs, model_path), ["n_tokens"]
    )
    assert all(row.n_tokens == library_count(row.text) for row in rows.values())


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, model_path, library_count
):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT cast(x'61FF62' AS string) AS text")
    assert count_tokens(docs, model_path).first().n_tokens == library_count("a�b")


def test_counts_match_sentencepiece_for_sample_documents(
    spark, data_dir, library_count
):
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 4096)
        for doc in read_table_rows(data_dir, "documents")
        for count in [library_count(doc["text"])]
    ]
    assert_same_rows(token_counts(spark, data_dir).collect(), expected)
