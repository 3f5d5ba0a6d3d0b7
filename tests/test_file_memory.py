"""Tests for memory usage when reading or writing a large file."""

import tracemalloc

import pyarrow as pa

from tracklake.sources import files


def test_text_with_emoji_is_copied_once_on_write():
    text = "🎶" + "x" * 20_000_000
    batch = pa.record_batch({"path": ["small", "large"], "text": ["x", text]})
    chunks = files._iter_text_by_path(batch)
    next(chunks)
    tracemalloc.start()
    try:
        chunk = next(chunks)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * len(text)
    assert chunk == ("large", text.encode())


def test_to_binary_array_is_zero_copy():
    content = pa.py_buffer(b"text")
    assert files._to_binary_array(content).buffers()[2].address == content.address
    values = [
        files._to_binary_array(value)[0].as_py()
        for value in (content, pa.py_buffer(b""), None)
    ]
    assert values == [b"text", b"", None]


def test_coalesces_small_batches_without_copying_large_batch():
    contents = [b"a", None, b"b", b"x" * 2_000_000, b"c", b"d"]
    batches = [
        pa.record_batch({"content": pa.array([content], pa.binary())})
        for content in contents
    ]
    coalesced = list(files.coalesce_batches(batches))
    assert [
        value for batch in coalesced for value in batch["content"].to_pylist()
    ] == contents
    assert list(map(len, coalesced)) == [3, 1, 2] and coalesced[1] is batches[3]
