import tracemalloc

import pyarrow as pa

from trailwatch.llm.word_arrays import words_by_slice


def test_splitting_many_texts_takes_little_memory():
    texts = pa.array(["some words of a text that stands here many times"] * 80_000)
    tracemalloc.start()
    words = sum(len(w.hashes) for _, _, w in words_by_slice(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 10 * len(texts) and peak < 30e6
