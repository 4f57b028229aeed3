"""Token counts and byte-pair coding against the tokenizer libraries."""

import os
from pathlib import Path

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tallyboard.llm import bpe, token_counts


def test_counts_equal_the_library(docs, no_docs, rows_of):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = sorted(((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "")))
                       for r in docs.select("doc_id", "text").collect()), key=repr)
    assert rows_of(token_counts.count_tokens(docs, path), "doc_id", "n_bytes", "n_tokens") == expected
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_texts_without_word_starts_are_not_replayed_chunk_by_chunk(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(list(letters), 30_000)) for letters in ("etaoinshrdlu", "ab", "漢字かな")] + ["two words"]
    transducer, calls = token_counts._transducer(Path(path).read_bytes()), []
    advance = transducer._advance
    monkeypatch.setattr(transducer, "_advance", lambda *x: calls.append(1) or advance(*x))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert transducer.count(texts).tolist() == [len(library.encode(t)) for t in texts]
    assert len(calls) < 5_000        # one after another, they take about 90,000


def test_state_maps_compose_like_single_steps():
    """Every chunk is entered in the state that reading all characters before it leads to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    transducer, random = token_counts.Transducer(Path(path).read_bytes()), np.random.default_rng(11)
    for letters, width in (("aaab", 37), ("the cat", 64), ("漢字", 1), ("0", 5)):
        text = "".join(random.choice(list(letters), width * 9)).replace(" ", token_counts.BLANK)
        kinds = transducer._kinds(np.frombuffer(text.encode("utf-32-le"), np.uint32)).reshape(width, 9).T
        left, state, expected = np.zeros(width, np.int64), np.zeros(1, np.int64), []
        for row in kinds:
            left = transducer._advance(left, row) >> 6
        for chunk in kinds.T:
            expected.append(int(state[0]))
            for kind in chunk:
                state = transducer._advance(state, np.array([kind])) >> 6
        assert transducer._entry_states(left, np.ones(width, dtype=bool), kinds).tolist() == expected


def test_large_alphabets_need_little_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    transducer = token_counts.Transducer(Path(path).read_bytes())
    singles = [piece for piece in transducer.scores if len(piece) == 1]
    text = "".join(np.random.default_rng(5).choice(singles, 3_000_000))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert transducer.count([text, "plain words"]).tolist() == [len(library.encode(t)) for t in (text, "plain words")]
    assert len(singles) > 3000 and transducer.table.nbytes < 300 << 20


def test_ids_and_decoded_texts_equal_the_library(docs, no_docs, rows_of):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    encoded = bpe.encode(docs, bpe.vocabulary_path(), keep=("source", "line"))
    found = [(i, np.frombuffer(ids, "<u4").tolist(), text) for i, ids, text in
             rows_of(encoded, "doc_id", "token_ids", "decoded_text")]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert encoded.filter("n_tokens * 4 != length(token_ids)").count() == 0
    assert bpe.encode(no_docs, bpe.vocabulary_path()).count() == 0
