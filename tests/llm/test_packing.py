from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from llm_texts import prose
from portolan.llm.packing import WordEncoder, best_fit, filled_sequences, packed_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoders():
    with open(TOKENIZER, encoding="utf-8") as file:
        return WordEncoder(file.read()), Tokenizer.from_file(TOKENIZER)


@settings(max_examples=400, deadline=None)
@given(text=st.text() | st.text("aAzZéÉßÿªº²½'stvelmrd0123.,!%<|>\n\t   ΣσİǺ") | st.just("x <|endoftext|>Y I'LL"))
def test_words_encode_like_the_whole_text(encoders, text):
    encoder, whole = encoders
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def sequences_one_by_one(lengths: list[int], size: int) -> int:
    """The number of sequences when each piece looks through all open ones."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, n) for n, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(size - length)
    return len(rooms)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=120), st.integers(20, 33))
def test_groups_pack_like_single_pieces(lengths, size):
    counts, filled, order = Counter(lengths), defaultdict(list), best_fit(Counter(lengths), size)
    for number, (length, rank, first, each, offset) in enumerate(order):
        following = [r for own, r, *_ in order[number + 1 :] if own == length]
        for past in range((following[0] if following else counts[length]) - rank):
            filled[first + past // each].append((offset + past % each * length, length))
    assert Counter(length for pieces in filled.values() for _, length in pieces) == counts
    for pieces in filled.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= size
    assert len(filled) == sequences_one_by_one(lengths, size)


def test_documents_fill_sequences(spark, make_docs, odd_rows, encoders):
    """Long documents are cut, short ones stay whole, and each sequence decodes to its documents."""
    rows = odd_rows + [(100 + n, prose(n, 5 + n * 7 % 90)) for n in range(60)]
    packed = packed_documents(spark, make_docs(rows), TOKENIZER, size=64, keep_ids=True)
    found = packed.collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = encoders[1].encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            expected[doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    wholes = {r.sequence_id: r.ids for r in filled_sequences(packed).collect()}
    for r in found:
        assert wholes[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    assert sum(map(len, wholes.values())) == 4 * sum(r.length for r in found)
    assert len(wholes) == sequences_one_by_one([r.length for r in found], 64)


def test_no_documents(spark, make_docs):
    assert packed_documents(spark, make_docs([]), TOKENIZER).collect() == []
