"""Pack documents into training sequences of several context sizes.

Each task tokenises its own documents and packs them in bounded pools, so there is no shuffle and
each text is encoded once. Pieces from incomplete steps carry over to the next pool; only the last
sequence of a partition may need padding.
"""

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from railtide.llm.batches import (
    map_batches,
    cache_per_worker,
    slice_batches,
    resolve_tokenizer_path,
)
from railtide.llm.documents import select_texts
from railtide.llm.tiers import (
    PackedWindow,
    Piece,
    TierBuffers,
    build_balanced_steps,
    assign_rank,
)
from railtide.llm.tokenizing import ID_TYPE, DocumentEncoder

_PIECE_SCHEMA = """doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,
    offset long, tier int, step_id long, rank int, row_id long"""
_IDS_PER_PARTITION = 1 << 32

TrainingStep = tuple[int, list[PackedWindow]]


@dataclass(frozen=True)
class PackingLayout:
    """Configuration for the context sizes and the shape of a training step.

    A step contains sequences from a single tier. Each of its ``ranks`` data-parallel workers
    receives ``max(tiers)`` tokens. ``end_id`` is the end-of-document token appended to every
    document, and ``pool_tokens`` is the number of tokens to buffer before packing.
    """

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    ranks: int = 8
    end_id: int = 1
    pool_tokens: int = 1 << 22

    def __post_init__(self):
        if min(self.tiers, default=0) < 1 or self.ranks < 1:
            raise ValueError("tiers and ranks must be positive")

    def step_size(self, tier: int) -> int:
        return self.ranks * (max(self.tiers) // tier)


def pack_documents(
    docs: DataFrame,
    layout: PackingLayout = PackingLayout(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset, tier,
    step_id, rank, row_id``. ``ids`` are little-endian unsigned 32-bit integers. ``start`` is their
    position in the document and ``offset`` their position in the sequence of ``tier`` tokens.

    Null or empty text produces only the end token, and long text spans several sequences. All rows
    are packed, including duplicates and rows with null ids; ``row_id`` distinguishes their pieces,
    and duplicates go to different steps where the pool allows. Empty input returns no rows, and
    extra columns are ignored. Equal-length pieces are ordered by hash, so the result depends on
    partitioning but not on row order, and task retries are deterministic.
    """
    tokenizer_json = resolve_tokenizer_path(
        tokenizer_path, "word_bpe_49k.json"
    ).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: DocumentEncoder(tokenizer_json)
    )
    end_token = np.array(layout.end_id, ID_TYPE).tobytes()

    def encode_documents(
        batches: Iterable[pa.RecordBatch], row_ids: Iterator[int]
    ) -> Iterator[Piece]:
        for batch in slice_batches(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"])
            ):
                num_tokens = len(ids) // ID_TYPE.itemsize + 1
                yield Piece(
                    doc_id, next(row_ids), num_tokens, 0, num_tokens, ids + end_token
                )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
        first_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
        step_ids = count(first_id)
        sequence_ids = count(first_id)
        for steps in _steps_by_pool(encode_documents(batches, count(first_id)), layout):
            yield list(_iter_piece_rows(steps, step_ids, sequence_ids, layout.ranks))

    sorted_df = select_texts(docs).sortWithinPartitions(
        xxhash64("doc_id", "text_hash"), "doc_id"
    )
    return map_batches(sorted_df, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Assemble training sequences: ``step_id, rank, sequence_id, tier, ids, piece_lengths``.

    ``piece_lengths`` gives the document boundaries for masking cross-document attention.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces_df.groupBy("step_id", "rank", "sequence_id", "tier")
        .agg(sorted_pieces.alias("pieces"))
        .withColumns({"ids": concatenated_ids, "piece_lengths": col("pieces.length")})
        .drop("pieces")
    )


def _steps_by_pool(
    documents: Iterable[Piece], layout: PackingLayout
) -> Iterator[list[TrainingStep]]:
    pool, num_new_tokens = [], 0
    for document in documents:
        pool.append(document)
        num_new_tokens += document.length
        if num_new_tokens >= layout.pool_tokens:
            steps = _steps(pool, layout)
            yield [step for step in steps if _is_full_step(step, layout)]
            carryover = (step[1] for step in steps if not _is_full_step(step, layout))
            pool = [
                piece for windows in carryover for window in windows for piece in window
            ]
            num_new_tokens = 0
    yield _steps(pool, layout)


def _steps(pool: list[Piece], layout: PackingLayout) -> list[TrainingStep]:
    """Build the pool's steps in a seeded random order so that training interleaves the tiers."""
    buffers = TierBuffers(layout.tiers, pool)
    steps = [
        (tier, windows)
        for tier in sorted(layout.tiers, reverse=True)
        for windows in build_balanced_steps(
            buffers.windows(tier), layout.step_size(tier)
        )
    ]
    random.Random(len(pool)).shuffle(steps)
    return steps


def _is_full_step(step: TrainingStep, layout: PackingLayout) -> bool:
    tier, windows = step
    num_tokens = sum(piece.length for window in windows for piece in window)
    return num_tokens == tier * layout.step_size(tier)


def _iter_piece_rows(
    steps: list[TrainingStep],
    step_ids: Iterator[int],
    sequence_ids: Iterator[int],
    num_ranks: int,
) -> Iterator[dict]:
    for (tier, windows), step_id in zip(steps, step_ids):
        for window_index, (window, sequence_id) in enumerate(
            zip(windows, sequence_ids)
        ):
            assignment = {
                "tier": tier,
                "step_id": step_id,
                "rank": assign_rank(window_index, num_ranks),
            }
            offset = 0
            for piece in window:
                yield {
                    **piece._asdict(),
                    **assignment,
                    "sequence_id": sequence_id,
                    "offset": offset,
                }
                offset += piece.length
