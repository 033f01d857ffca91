"""Test the batch helpers against pure Python reference implementations."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.arrays import unique_counts_per_row, iter_batch_slices, word_hashes

TEXTS = st.lists(
    st.none() | st.text("aAb \n\t\0é ", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashed = word_hashes(pa.array([None, *texts], pa.string())[1:])
    expected_words = [
        re.findall(rb"\S+", (text or "").encode().lower()) for text in texts
    ]
    assert hashed.lengths.tolist() == [len(words) for words in expected_words]
    pairs = set(
        zip(
            hashed.values.tolist(), (word for words in expected_words for word in words)
        )
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )

    distinct, counts = unique_counts_per_row(hashed)
    actual_counts = dict(
        zip(zip(distinct.owners.tolist(), distinct.values.tolist()), counts.tolist())
    )
    assert actual_counts == Counter(zip(hashed.owners.tolist(), hashed.values.tolist()))


def test_slices_cover_batch_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "cd", "x" * 9, "", "e"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in iter_batch_slices(texts, 4)
    ] == [["ab", None, "cd"], ["x" * 9], ["", "e"]]
