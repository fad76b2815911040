import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.test_packing import odd_texts
from trailwatch.llm.packing import vocabulary_file
from trailwatch.llm.token_alignment import align_tokenizers, aligned_documents, merge_ends, piece_borders, piece_model_file
from trailwatch.tables import load


def byte_characters():
    """The character that a byte-level vocabulary writes for each byte, and back."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def brute_force(texts):
    """Every figure from a comparison of all tokens of a text with one another."""
    a_tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_tok.encode_special_tokens = True
    b_tok, back = sentencepiece.SentencePieceProcessor(model_file=piece_model_file()), byte_characters()
    spell_b = lambda i: bytes([int(b_tok.id_to_piece(i)[3:5], 16)]) if b_tok.is_byte(i) else b_tok.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        want = (" " + (text or "")).encode()
        a = a_tok.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tok.encode(text or "")
        parts_a, parts_b = [bytes(back[c] for c in a_tok.id_to_token(i)) for i in a], [spell_b(i) for i in b]
        if not text or b"".join(parts_a) != want or b"".join(parts_b) != want:
            found.append((0, 0, 0, "", []))
            continue
        ends_a, ends_b = (np.cumsum([len(p) for p in parts]).tolist() for parts in (parts_a, parts_b))
        links, j = [], 0
        for i, end in enumerate(ends_a):
            start = end - len(parts_a[i])
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(b) and ends_b[k] - len(parts_b[k]) < end:
                links.append((a[i], b[k]))
                k += 1
        counts.update(links)
        shared, groups, x, y = sorted(set(ends_a) & set(ends_b)), [], 0, 0
        for cut in shared:
            x2, y2 = ends_a.index(cut) + 1, ends_b.index(cut) + 1
            groups.append(",".join(map(str, a[x:x2])) + "|" + ",".join(map(str, b[y:y2])))
            x, y = x2, y2
        found.append((len(a), len(b), len(shared), ";".join(groups), links))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(n_a, n_b, n_groups, len(links), groups, sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links))
            for n_a, n_b, n_groups, groups, links in found]


def test_pieces_of_any_size_find_the_same_links():
    rng = np.random.default_rng(5)
    for _ in range(80):
        n = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(n) < rng.random()) + 1, n + 1) for _ in range(2))
        want = [(i, j) for i, end in enumerate(a) for j, other in enumerate(b)
                if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(end, other)]
        for work in (1, 2, 3, 7, 1000):
            of_a, of_b = piece_borders(a, b, work)
            assert set(np.diff(of_a + of_b)[:-1]) <= {work}
            in_a, in_b, closes = merge_ends(a, b, work)
            assert list(zip(in_a, in_b)) == want and sum(closes) == len(set(a) & set(b))


def test_odd_texts(table):
    rng = random.Random(3)
    texts = odd_texts() + [None, "", " ", "same text", "same text", "a▁b", "<s> </s> <0x41> <|endoftext|>", "\x00\x01", "éﬁ", "word " * 5000,
                           " " * 50_000, "".join(rng.choice("abc \n日") for _ in range(3000))]
    rows = [(k if k % 7 else None, t, "x") for k, t in enumerate(texts)]
    got = align_tokenizers(table("doc_id long, text string, groups string", rows), vocabulary_file(), piece_model_file()).collect()
    want = sorted((k if k % 7 else -1, *w) for k, w in enumerate(brute_force(texts)))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in got) == want


def test_sample_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = load(spark, folder, "documents").select("doc_id", "text").collect()
    want = {r.doc_id: (n_a, n_b, n_groups, n_links, groups and hashlib.sha256(groups.encode()).hexdigest(), n_best, total)
            for r, (n_a, n_b, n_groups, n_links, groups, n_best, total) in zip(docs, brute_force([r.text for r in docs]))}
    got = aligned_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in got} == want


def test_empty_table(table):
    assert align_tokenizers(table("doc_id long, text string", []), vocabulary_file(), piece_model_file()).count() == 0
