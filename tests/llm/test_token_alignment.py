"""Alignment of two tokenizers against the libraries' own tokens, cut and counted one by one. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from rentflow.llm.common import stored
from rentflow.llm.token_alignment import BYTE_PIECE, BYTE_VOCABULARY, PIECE_MODEL, Aligner, align, byte_ranks, link_counts

PARTS = ["a", "bc", " ", "  ", "\n\n", "'s", "é", "中文", "12", "!?", "\x1c", "😀", "▁", "the", "-" * 16, "-", "<s>", "<0x41>", "\t", "ﬁ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def files():
    def read(name: str) -> bytes:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return read(BYTE_VOCABULARY), read(PIECE_MODEL)


def expected(texts, files):
    """Per text: both numbers of tokens, the groups in writing, and how often each pair of ids is linked."""
    own = tokenizers.Tokenizer.from_str(files[0].decode())
    own.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    names = Aligner(byte_ranks(files[0]), files[1])
    for text in texts:
        a = own.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        pieces = [other.id_to_piece(k) for k in b]
        raw = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        if text and b"".join(raw) != (" " + text).encode():
            a, b, raw = [], [], []
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in ([names.first.tokens[k] for k in a], raw)]
        groups, links, before = [], Counter(), (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            now = ends[0].index(end) + 1, ends[1].index(end) + 1
            one, two = a[before[0] : now[0]], b[before[1] : now[1]]
            groups.append(f"{','.join(map(str, one))}|{','.join(map(str, two))}")
            links.update((x, y) for x in one for y in two)
            before = now
        yield len(a), len(b), ";".join(groups), links


def test_alignment_and_counts_equal_brute_force(spark, files):
    pick = random.Random(4)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 30))) for _ in range(300)]
    texts += [None, "", " ", "  ", "x ", "the same text", "the same text", "-" * 700 + " ", "word " * 20_000]
    rows = [(k, text, "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    found = {r.doc_id: r for r in link_counts(stored(align(docs, *files), "aligned")).collect()}
    right = list(expected(texts, files))
    counts = Counter(pair for *_, links in right for pair in links)
    best: dict[int, int] = {}
    for (a, _), count in counts.items():
        best[a] = max(best.get(a, 0), count)
    for k, (n_a, n_b, groups, links) in enumerate(right):
        row = found[k]
        assert (row.n_a, row.n_b, row.groups, row.n_groups, row.n_links) == (n_a, n_b, groups, groups.count("|"), links.total())
        assert row.count_sum == sum(times * counts[pair] for pair, times in links.items())
        assert row.n_best == sum(times for pair, times in links.items() if counts[pair] == best[pair[0]])
    assert len(found) == len(texts)
    assert link_counts(stored(align(docs.limit(0), *files), "aligned")).count() == 0
    bare = spark.createDataFrame([(None, None), (None, "▁")], "doc_id long, text string")
    assert [(r.n_links, r.n_best, r.count_sum) for r in link_counts(stored(align(bare, *files), "aligned")).collect()] == [(0, 0, 0)] * 2
