"""Token alignment against a plain merge of the libraries' tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tallyboard.llm import token_alignment
from tallyboard.llm.bpe import Codec, vocabulary_path

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_groups(texts):
    """Groups of (A ids, B ids) of each text: a group ends where both sides have spelt the same bytes."""
    a, b = Tokenizer.from_file(vocabulary_path()), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    a.encode_special_tokens = True
    strings = Codec(open(vocabulary_path(), encoding="utf-8").read()).strings

    def piece(i):
        return bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    result = []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        spelt = [[strings[i] for i in ids[0]], [piece(i) for i in ids[1]]]
        groups = []
        if text and all(b"".join(s) == (" " + text).encode() for s in spelt):
            ends = [np.cumsum([len(x) for x in s]).tolist() for s in spelt]
            done = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                upto = [e.index(end, d) + 1 for e, d in zip(ends, done)]
                groups.append(tuple(i[d:u] for i, d, u in zip(ids, done, upto)))
                done = upto
        result.append(groups)
    return result


def written(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


def test_groups_equal_the_plain_merge(docs, no_docs, rows_of, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLAB_CHARS", 5_000)
    rows = docs.select("doc_id", "text").collect()
    expected = [(r.doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), written(g))
                for r, g in zip(rows, plain_groups([r.text for r in rows]))]
    found = token_alignment.align(docs, vocabulary_path(), MODEL)
    assert rows_of(found, "doc_id", "n_a", "n_b", "n_links", "groups") == sorted(expected, key=repr)
    assert found.filter("length(links) != 8 * n_links").count() == 0
    assert token_alignment.align(no_docs, vocabulary_path(), MODEL).count() == 0


def test_blanks_by_the_million():
    aligner = token_alignment.Aligner(open(vocabulary_path(), encoding="utf-8").read(), open(MODEL, "rb").read())
    text = "a" + " " * 3_000_000 + "<|endoftext|>"
    library = Tokenizer.from_file(vocabulary_path())
    library.encode_special_tokens = True
    assert aligner.encode_a(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_common_ends_of_many_texts():
    random = np.random.default_rng(2)
    for _ in range(50):
        borders = np.cumsum(np.concatenate([[0], random.integers(1, 60, 8)]))
        a, b = (np.union1d(random.choice(np.arange(1, borders[-1] + 1), borders[-1] // 3), borders[1:]) for _ in range(2))
        found = token_alignment.common_ends(a, b, borders[:-1], borders[1:])
        assert a[found[0]].tolist() == b[found[1]].tolist() == np.intersect1d(a, b).tolist()


def test_registered_columns(spark, docs, no_docs, tmp_path):
    for name, table in (("some", docs), ("none", no_docs)):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert token_alignment.tokenizer_agreement(spark, f"{tmp_path}/none").count() == 0
    rows = docs.select("doc_id", "text").collect()
    groups = plain_groups([r.text for r in rows])
    links = [[(a[-1], b[-1]) for a, b in g] for g in groups]
    counts = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = [(r.doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own),
                 sum(counts[pair] == highest[pair[1]] for pair in own), sum(counts[pair] for pair in own),
                 hashlib.sha256(written(g).encode()).hexdigest() if g else "")
                for r, g, own in zip(rows, groups, links)]
    found = token_alignment.tokenizer_agreement(spark, f"{tmp_path}/some")
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
