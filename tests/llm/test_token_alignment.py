"""Token alignment against a plain walk over both tokenizers' ends."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm import token_alignment

TEXTS = [None, "", " ", "Hello world", "Hello world", "  two  spaces\n\nand lines ", "naïve café über", "日本語のテキスト", "<s> </s> <|endoftext|>",
         "a▁b", "x" * 3000, "tabs\tand blanks", "🙂 emoji 🙂", "word " * 4000, "1234567890 3.14"]


def byte_letters():
    """The byte behind each character by which byte-level vocabularies write bytes."""
    plain = [c for c in range(256) if 33 <= c < 127 or 161 <= c < 256 and c != 173]
    others = [c for c in range(256) if c not in plain]
    letters = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(others)}
    assert set(letters) == set(ByteLevel.alphabet())
    return letters


def expected(text):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = byte_letters()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
    if not text or b"".join(bytes_a) != b"".join(bytes_b) or b"".join(bytes_a) != (" " + text).encode():
        return 0, 0, "", {}
    ends_a, ends_b = (np.cumsum(list(map(len, x))).tolist() for x in (bytes_a, bytes_b))
    groups, links, x, y = [], Counter(), 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(",".join(map(str, a[x:i])) + "|" + ",".join(map(str, b[y:j])))
        links[a[i - 1], b[j - 1]] += 1
        x, y = i, j
    return len(a), len(b), ";".join(groups), links


def test_groups_and_links(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    aligned = token_alignment.align_tokens(docs).persist()
    rows, corpus = aligned.collect(), Counter()
    want = {i: expected(t or "") for i, t in enumerate(TEXTS)}
    for row in rows:
        n_a, n_b, groups, links = want[row.doc_id]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups), row.text
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert {(x.a, x.b): x.n for x in row.links} == links
        corpus.update(links)
    assert sum(not want[i][0] for i in want) == 3

    pairs = token_alignment.linked_pairs(aligned)
    highest = {b: max(n for (_, other), n in corpus.items() if other == b) for _, b in corpus}
    assert {(r.a, r.b, r.linked, r.best) for r in pairs.collect()} == {(a, b, n, n == highest[b]) for (a, b), n in corpus.items()}
    for row in token_alignment.link_support(aligned, pairs, "doc_id").collect():
        links = want[row.doc_id][3]
        assert row.n_links == sum(links.values())
        assert row.n_best == sum(n for (a, b), n in links.items() if corpus[a, b] == highest[b])
        assert row.count_sum == sum(n * corpus[pair] for pair, n in links.items())
    aligned.unpersist()
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0


def test_cuts_far_from_the_middle():
    draw = np.random.default_rng(0)
    for density in (1, 0.3, 0.02):
        for _ in range(100):
            size = int(draw.integers(1, 400))
            one, two = (np.union1d(np.flatnonzero(draw.random(size) < density) + 1, [size]) for _ in range(2))
            ends, other = np.concatenate([one, one + size]), np.concatenate([two, two + size])
            cuts = token_alignment.shared_cuts(ends, other, np.array([len(one) - 1, 2 * len(one) - 1]))
            assert (cuts == np.isin(ends, other)).all()
