import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from railtide.llm import jobs
from railtide.llm.batches import resolve_tokenizer_path
from railtide.llm.packing import PackingLayout, assemble_sequences, pack_documents
from railtide.llm.tiers import Piece, TierBuffers
from railtide.llm.tokenizing import DocumentEncoder
from tests.llm.corpora import (
    make_edge_case_df,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)

ROWS = [(i, generate_text(i, 3 + i * i % 700), "en", "web") for i in range(400)]


def load(name="word_bpe_49k.json"):
    return Tokenizer.from_file(str(resolve_tokenizer_path(None, name)))


def encode_token_bytes(tokenizer, text, end=(1,)):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *end], "<u4").tobytes()


def group_pieces(pieces, group_col, sort_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_col]):
        groups[piece[group_col]].append(piece)
    return list(groups.values())


def is_contiguous(pieces, offset_col):
    return [p[offset_col] for p in pieces] == [
        0,
        *accumulate(p.length for p in pieces[:-1]),
    ]


@pytest.fixture(scope="module")
def packed(spark):
    docs = make_edge_case_df(spark, ROWS).coalesce(2)
    return pack_documents(docs, PackingLayout(ranks=2, pool_tokens=50_000))


@pytest.fixture(scope="module")
def pieces(packed):
    return packed.collect()


def test_pieces_reconstruct_every_document(pieces):
    tokenizer = load()
    by_row = group_pieces(pieces, "row_id", "start")
    assert all(is_contiguous(group, "start") for group in by_row)
    assert all(
        group[0].doc_tokens == sum(piece.length for piece in group) for group in by_row
    )
    restored = Counter(
        (group[0].doc_id, b"".join(piece.ids for piece in group)) for group in by_row
    )
    input_rows = ROWS + make_edge_case_rows()
    assert restored == Counter(
        (doc_id, encode_token_bytes(tokenizer, text)) for doc_id, text, *_ in input_rows
    )


def test_at_most_one_partial_sequence_per_partition(pieces):
    sequences = group_pieces(pieces, "sequence_id", "offset")
    assert all(is_contiguous(seq, "offset") for seq in sequences)
    gaps = [seq[0].tier - sum(piece.length for piece in seq) for seq in sequences]
    assert min(gaps) == 0 and np.count_nonzero(gaps) <= 2


def test_steps_have_single_tier_and_balanced_ranks(pieces):
    steps = group_pieces(pieces, "step_id", "rank")
    imbalances = []
    for step in steps:
        assert len({piece.tier for piece in step}) == 1
        costs = [sum(p.length**2 for p in step if p.rank == rank) for rank in (0, 1)]
        imbalances.append(1 - min(costs) / max(costs))
    assert len({step[0].tier for step in steps}) > 1 and np.median(imbalances) < 0.05


def test_duplicates_share_a_step_no_more_often_than_random_baseline(spark):
    docs = make_documents_df(spark, [row[1] for row in ROWS])
    pieces = pack_documents(
        docs.union(docs).union(docs).coalesce(1), PackingLayout(ranks=2)
    ).collect()

    def count_colliding_docs(step_ids):
        assignments = {
            (step, piece.doc_id, piece.row_id) for step, piece in zip(step_ids, pieces)
        }
        return len(
            {
                key[0]
                for key, count in Counter(entry[:2] for entry in assignments).items()
                if count > 1
            }
        )

    step_ids = [piece.step_id for piece in pieces]
    assert count_colliding_docs(step_ids) <= count_colliding_docs(
        np.random.default_rng(0).permutation(step_ids)
    )


def test_assembled_sequences_preserve_piece_order(packed, pieces):
    sequences = group_pieces(pieces, "sequence_id", "offset")
    expected = {
        seq[0].sequence_id: b"".join(piece.ids for piece in seq) for seq in sequences
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == expected


def test_fills_gaps_from_shorter_tiers_before_splitting():
    buffers = TierBuffers(
        (4, 8), [Piece(n, n, n, 0, n, bytes(4 * n)) for n in (1, 3, 4, 5, 6)]
    )
    windows = [
        [(p.doc_id, p.length) for p in window]
        for t in (8, 4)
        for window in buffers.windows(t)
    ]
    assert windows == [[(6, 6), (1, 1), (3, 1)], [(5, 5), (3, 2), (4, 1)], [(4, 3)]]


def test_job_reports_checksums_and_ignores_row_order(spark, tmp_path):
    docs = make_documents_df(spark, [row[1] for row in ROWS[:30]]).coalesce(1)
    docs.sortWithinPartitions(desc("doc_id")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (*p[:3], zlib.crc32(p.ids), *p[4:]) for p in pack_documents(docs).collect()
    ]
    assert jobs.sequence_packing(spark, str(tmp_path)).collect() == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer(name):
    tokenizer = load(name)
    texts = [
        "",
        "It's  Á ' s ́x",
        "ΟΔΟΣ ΟΔΟΣ ß ¶ a¶",
        "a<|endoftext|>b 12",
        generate_text(1),
    ]
    texts += [f"A{letter}B. {letter}, I{letter}." for letter in map(chr, range(0x500))]
    expected = [encode_token_bytes(tokenizer, text, end=()) for text in texts]
    encoder = DocumentEncoder(tokenizer.to_str())
    assert (
        encoder.encode(pa.array(texts)) == encoder.encode(pa.array(texts)) == expected
    )
