import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargetally.llm import encoding
from chargetally.llm.encoding import Encoder
from chargetally.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_documents,
    plan_best_fit,
)
from tests.builders import to_multiset
from tests.llm import by_hand
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)

FRAGMENTS = [
    *" \n\x0b\x1c\xa0̸́'.,!<=1²sSaÉİΣß𝄞",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def load_tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def expected_pieces(docs, max_length):
    tokenizer = load_tokenizer()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece_index, start, len(
                piece := ids[start : start + max_length]
            ), piece.tobytes()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 50)
    tokenizer = load_tokenizer(name)
    encoder = Encoder(load_tokenizer(name))

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def check(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            encoded.ids
            for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected

    check()


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12)))
def test_packing_plan_matches_naive_best_fit_decreasing(histogram):
    sequence_lengths = defaultdict(int)
    assigned_counts = Counter()
    for slots in plan_best_fit(histogram, 20):
        assert slots.first_rank == assigned_counts[slots.length]
        assigned_counts[slots.length] += slots.sequences * slots.each
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert sequence_lengths[sequence_id] == slots.first_offset
            sequence_lengths[sequence_id] += slots.each * slots.length

    assert assigned_counts == histogram
    assert sorted(
        20 - size for size in sequence_lengths.values()
    ) == by_hand.best_fit_decreasing(assigned_counts.elements(), 20)


def test_packing_plan_stays_small_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 2048).tolist()

    assert len(plan_best_fit(dict(enumerate(counts, start=1)), 2048)) < 10 * 2048


def test_packed_pieces_are_contiguous_and_round_trip(spark):
    docs = [(n, generate_text(n, n % 45)) for n in range(120)] + [
        (n, "a copy") for n in range(120, 300)
    ]

    packed_df = pack_documents(make_corpus(spark, docs), max_length=64)

    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        expected_pieces(docs, 64)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        == row.ids
        for row in pieces
    )
    remaining_capacities = sorted(64 - len(ids) // 4 for ids in sequences.values())
    assert remaining_capacities == by_hand.best_fit_decreasing(
        [row.length for row in pieces], 64
    )


def test_handles_edge_case_rows(spark):
    packed_df = pack_documents(make_edge_case_corpus(spark))

    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        expected_pieces(EDGE_CASE_DOCS, 2048)
    )
    assert max(to_multiset(packed_df.select("sequence_id", "offset")).values()) == 1
    assert pack_documents(make_corpus(spark, [])).isEmpty()
