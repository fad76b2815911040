import os
import random

import numpy as np
from tokenizers import Tokenizer

from trailwatch.llm.packing import Encoder, choose_cuts, pack_documents, vocabulary_file


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def odd_texts():
    rng = random.Random(2)
    parts = ["it's", "Don't", "é à", "\n", "\n\n", "  ", "\t", " ", " ", " x", "12345", "日本語", "a,b", "...", "!", "😀", "\r\n", "x\x1cy", "'s", " 'll"]
    return ["", " ", "\n", " lead", "trail ", "a\n", "\nb"] + ["".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.randrange(30))) for _ in range(300)]


def test_encoder_equals_the_tokenizers_library():
    texts = odd_texts()
    encoder = Encoder(vocabulary_file())
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == reference_ids(texts)


def test_long_runs_of_white_space_and_letters():
    texts = [" " * 1_000_000, "\n" * 1_000_000, "a" + " " * 300_000 + "b c" + "\n" * 20_000 + " d" + "\t \n" * 9_000 + "x", "ab" * 1_000_000]
    encoder = Encoder(vocabulary_file())
    assert all(np.array_equal(encoder.ids(t), ids) for t, ids in zip(texts, reference_ids(texts)))


def test_every_id_lies_in_one_piece_and_little_is_padded(table):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["word", "other", "end.", "étude"]) for _ in range(rng.choice([1, 5, 60, 3000]))) for _ in range(150)] + odd_texts() + [None]
    rows = [(k, t, 9) for k, t in enumerate(texts)]
    pieces = pack_documents(table("doc_id long, text string, start int", rows, 1), vocabulary_file()).collect()
    want = {k: ids + [0] for k, ids in enumerate(reference_ids([t or "" for t in texts]))}
    got, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = got.setdefault(p.doc_id, [])
        assert p.start == len(own) and p.doc_tokens == len(want[p.doc_id])
        own += np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert got == want
    for spans in sequences.values():
        spans.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *spans], spans)) and sum(spans[-1]) <= 1024
    assert 1024 * (len(sequences) - 1) < 1.02 * sum(map(len, want.values()))


def test_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(40):
        positions = np.cumsum([0] + [rng.randrange(1, 8) for _ in range(rng.randrange(1, 9))])
        penalties = np.array([rng.randrange(6) for _ in positions])
        n = len(positions)

        def cost(cuts):
            gaps = np.diff(positions[cuts])
            return 10**9 if (gaps > 10).any() else int((10 - gaps).sum() + penalties[cuts[1:]].sum())

        every = [[0, *(k for k in range(1, n - 1) if chosen >> k & 1), n - 1] for chosen in range(1 << n)]
        assert cost(choose_cuts(positions, penalties, 10)) == min(map(cost, every))


def test_empty_table(table):
    assert pack_documents(table("doc_id long, text string", []), vocabulary_file()).count() == 0
