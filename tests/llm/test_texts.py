import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_prose
from tracklake.llm import texts
from tracklake.llm.language import text_profiles
from tracklake.llm.quality import extract_line_features
from tracklake.llm.toxicity import hashed_terms

TEXTS = [f"{generate_prose(1, lines=5)}\n\n{'12 ' * 30}é\n" * 2, "1 \n" * 20]


def _extract_line_features(text):
    shapes, lengths, offsets = zip(
        *(vars(chunk).values() for chunk in extract_line_features(text))
    )
    return np.concatenate(shapes), np.concatenate(lengths), sum(offsets)


FEATURE_EXTRACTORS = {
    "lines": _extract_line_features,
    "terms": hashed_terms,
    "profile": lambda text: [text_profiles(text, 256)],
}


@pytest.mark.parametrize("name", FEATURE_EXTRACTORS)
@pytest.mark.parametrize("text", TEXTS, ids=len)
def test_chunking_does_not_change_features(monkeypatch, name, text):
    expected = FEATURE_EXTRACTORS[name](pa.array([text]))
    monkeypatch.setattr(texts, "_PIECE_CHARACTERS", 7)
    assert len(list(texts.split_long_text(pa.array([text]), "\n"))) > 5
    assert all(
        map(np.array_equal, FEATURE_EXTRACTORS[name](pa.array([text])), expected)
    )


def test_slices_respect_byte_and_row_limits_and_isolate_oversized_text():
    array = pa.array(["é" * 20, "b" * 60, "c", "d" * 500, *[""] * 12])
    bounds = [
        (row_slice.start, row_slice.stop)
        for row_slice in texts.text_slices(array, 100, 10)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 4), (4, 14), (14, 16)]
