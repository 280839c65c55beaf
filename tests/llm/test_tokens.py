"""Token ids, token files and packed sequences, against the tokenizer itself."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm.huffman import Code, code_lengths, read_tokens, write_tokens
from vitrine.llm.packing import LEAST_PIECE, HarmonicPacker, pack_documents
from vitrine.llm.tokens import text_encoder, word_bpe_path


def direct(text: str | None) -> list[int]:
    return text_encoder(word_bpe_path()).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(max_codepoint=0x180), st.sampled_from("'stre |<>ſİΣς́\x1c\x85"))))
def test_word_by_word_equals_whole_text(text):
    assert np.frombuffer(text_encoder(word_bpe_path())(text), "<u4").tolist() == direct(text)


def test_special_tokens_in_texts():
    text = "a <|endoftext|> b's <|startoftext|>"
    assert np.frombuffer(text_encoder(word_bpe_path())(text), "<u4").tolist() == direct(text)


@pytest.mark.parametrize("limit", [4, 6, 16])
def test_code_lengths_are_limited_and_optimal(limit):
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 0, 55])
    lengths = code_lengths(counts, limit)
    used = lengths[counts > 0]
    assert lengths[0] == lengths[10] == 0 and used.max() <= limit
    assert sum(2.0 ** -used.astype(int)) == 1
    if limit == 16:  # sum of all merges of the plain Huffman tree
        heap, cost = sorted(counts[counts > 0].tolist()), 0
        while len(heap) > 1:
            merged = heap.pop(0) + heap.pop(0)
            cost += merged
            heap = sorted([*heap, merged])
        assert int((counts * lengths).sum()) == cost


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 5000])
def test_code_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.02, n), 999) if n != 1 else np.array([7])
    code = Code(code_lengths(np.bincount(ids, minlength=1000), 12))
    bits, checkpoints = code.encode(ids)
    assert code.decode(bits, checkpoints, n).tolist() == ids.tolist()


def test_token_files_give_back_every_document(spark, odd_docs, odd_rows, scratch):
    write_tokens(odd_docs, word_bpe_path(), 1, scratch + "/t")
    got = read_tokens(spark, scratch + "/t").orderBy("start").collect()
    assert len(got) == len(odd_rows)
    assert [r.doc_id for r in got] == sorted((r[0] for r in odd_rows), key=lambda i: -1 if i is None else i)
    texts = {r[0]: r[1] for r in odd_rows}
    start = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (start, len(ids)) and ids == [*direct(texts[r.doc_id]), 1]
        start += r.n_tokens


def test_token_files_of_nothing(spark, no_docs, scratch):
    write_tokens(no_docs, word_bpe_path(), 1, scratch + "/t")
    assert read_tokens(spark, scratch + "/t").count() == 0


@pytest.mark.parametrize("capacity", [256, 1024])
def test_sequences_hold_every_id_once_with_little_padding(odd_docs, odd_rows, capacity):
    pieces = pack_documents(odd_docs, word_bpe_path(), 2, capacity).collect()
    sequences, documents = {}, {}
    for p in pieces:
        assert p.length * 4 == len(p.ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        documents.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert capacity - LEAST_PIECE < end <= capacity or end & end - 1 == 0
    for doc_id, text in {r[0]: r[1] for r in odd_rows}.items():
        copies = 2 if doc_id == 27 else 1
        want = [*direct(text), 2]
        got = sorted(documents[doc_id])
        assert sorted(i for _, ids, _ in got for i in ids) == sorted(want * copies)
        if copies == 1:
            assert [i for _, ids, _ in got for i in ids] == want
        assert {n for _, _, n in got} == {len(want)}


def test_most_documents_stay_whole():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(6.3, 1, 5000).astype(int) + 1, 60_000)
    packer = HarmonicPacker(4096, 0)
    for doc_id, n in enumerate(lengths.tolist()):
        packer.add(doc_id, np.full(n, 7, "<u4").tobytes())
    packer.finish()
    doc, start, length, _, total, sequence, offset = (np.array(c) for c in zip(*[(*p[:3], 0, *p[4:]) for p in packer.packed]))
    assert length.sum() == lengths.sum() and np.bincount(doc, length).tolist() == lengths.tolist()
    short = lengths <= 4096
    assert (np.bincount(doc)[short] == 1).mean() > 0.85
    used = np.bincount(sequence, length)
    padding = np.where(used.astype(int) & used.astype(int) - 1, 4096 - used, 0)
    assert padding.sum() < 0.001 * lengths.sum()
    # Sequences of whole documents of one class have its fixed number of them.
    k = 4096 // lengths[doc]
    whole = (length == total) & (k >= 1)
    for s in np.unique(sequence[whole & (offset == 0)])[:200]:
        own = k[whole & (sequence == s)]
        assert (own == own[0]).sum() <= own[0] + 1


def test_packing_nothing(no_docs):
    assert pack_documents(no_docs, word_bpe_path(), 2).count() == 0


def test_packing_needs_a_power_of_two(odd_docs):
    with pytest.raises(Exception, match="power of two"):
        pack_documents(odd_docs, word_bpe_path(), 2, 1000).count()
