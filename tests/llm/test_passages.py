"""The sieve's tasks, wired together by hand so that very many small corpora can be tried."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from chargetally.llm import passages
from chargetally.llm.passages import Bytes, RepeatPrefilter

NUM_BLOCKS = 3
ROWS = st.lists(
    st.tuples(
        st.integers(-1, 2), st.text("ab", max_size=30), st.integers(0, NUM_BLOCKS - 1)
    ),
    min_size=1,
)


def filter_rows(table, column, value):
    return table.filter(pc.equal(table[column], value))


def collect_passages(sieve, rows):
    names = ("doc_id", "version", "start", "content", "block")
    texts = [
        dict(zip(names, (doc_id, n, 0, text.encode(), block)))
        for n, (doc_id, text, block) in enumerate(rows)
    ]
    blocks = {
        block: filter_rows(pa.Table.from_pylist(texts), "block", block)
        for _, _, block in rows
    }
    anchors = pa.concat_tables(
        sieve.report_anchors(block, NUM_BLOCKS) for block in blocks.values()
    )
    homes = pa.concat_tables(
        sieve.find_homes(filter_rows(anchors, "bucket", bucket))
        for bucket in range(NUM_BLOCKS)
    )
    return [
        row
        for n, block in blocks.items()
        for row in sieve.passages(block, filter_rows(homes, "block", n)).to_pylist()
    ]


def test_every_copy_of_a_repeated_window_lies_in_one_passage_of_one_home(monkeypatch):
    monkeypatch.setattr(passages, "_WINDOWS_PER_STEP", 7)

    @settings(deadline=None, max_examples=600)
    @given(ROWS, st.integers(1, 6), st.integers(0, 4), st.booleans())
    def check(rows, anchor_length, slack, within_documents):
        length = anchor_length + slack
        places = defaultdict(list)
        found = defaultdict(list)
        homes = defaultdict(set)
        at_home = set()
        for n, (doc_id, text, _) in enumerate(rows):
            for start in range(len(text) - length + 1):
                places[text[start : start + length].encode()].append((doc_id, n, start))

        for passage in collect_passages(
            RepeatPrefilter(Bytes, length, anchor_length, within_documents, 9, 0), rows
        ):
            for offset in range(passage["size"] - length + 1):
                window = passage["content"][offset : offset + length]
                found[window].append(
                    (passage["doc_id"], passage["version"], passage["start"] + offset)
                )
                homes[window].add((passage["home_doc"], passage["home_part"]))
                at_home.update([window] * passage["at_home"])

        for window, copies in places.items():
            if (
                len(copies if within_documents else {doc_id for doc_id, _, _ in copies})
                > 1
            ):
                assert (
                    sorted(found[window]) == sorted(copies) and len(homes[window]) == 1
                )
                assert slack or (
                    window in at_home and min(homes[window])[0] == min(copies)[0]
                )

    check()
