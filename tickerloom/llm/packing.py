"""Pack examples into training sequences using three-dimensional vector bin packing.

Each sequence has limits on its tokens, segments and loss-bearing tokens. It is filled using the
dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011): among the
pieces that still fit, pick the one whose demand vector best aligns with the remaining capacity.

Each task tokenizes and packs its own partition through a bounded pool, so there is no shuffle and a
retried task produces the same sequences.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.batches import split_batches_by_bytes
from tickerloom.llm.columns import doc_id, text_or_empty
from tickerloom.llm.tokenizing import ID_TYPE, SLICE_BYTES, Encoder, TokenizerFile

_SEGMENT_FIELDS = ("doc_id", "start", "length", "loss_tokens", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "input_ids": pa.binary(),
        "n_tokens": pa.int64(),
        "segments": pa.list_(pa.struct({name: pa.int64() for name in _SEGMENT_FIELDS})),
    }
)
_SEQUENCES_PER_BATCH = 256
# A full cache uses about 90 MB per Python worker.
_WORD_CACHE_SIZE = 690_000


class PackingLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A contiguous chunk of an example's token ids; the last `loss_tokens` count toward loss."""

    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    examples: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    prompt: str | None = None,
    pad_id: int = 0,
    pool_size: int = 4096,
    keep_encoder: bool = False,
) -> DataFrame:
    """Pack `examples` into rows of `sequence_id`, `input_ids`, unpadded `n_tokens` and `segments`.

    An example consists of the token ids of the optional `prompt` column (excluded from the loss),
    then those of `text`, then `end_id`. Nulls are treated as empty strings. Every row is a separate
    example, even with a null or duplicate `doc_id`. An example is split only if it exceeds a limit
    on its own. It is always tokenized in full, so it must fit in a task's memory. Duplicate rows go
    to different sequences. Ties between pieces are broken in FIFO order, and each task reads its
    examples sorted by the hash of `doc_id`.

    `input_ids` holds little-endian uint32 values, padded to the token limit unless their count is a
    power of two. Each segment records its `doc_id`, its `start` within the example's `doc_tokens`,
    its `length`, its number of trailing `loss_tokens`, and its `offset` in the sequence. Sequence
    ids are unique but not consecutive.

    With `keep_encoder`, each Python worker reuses its cache of encoded words across tasks. This
    saves about a third of the runtime, but retains the memory for the lifetime of the worker.
    """
    if min(*limits, pool_size) < 1:
        raise ValueError("the limits and the pool size must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(tokenizer) if keep_encoder else Encoder(tokenizer)
        bins = fill_bins(
            _tokenize_into_pieces(batches, encoder, end_id, limits), limits, pool_size
        )
        while bin_batch := list(islice(bins, _SEQUENCES_PER_BATCH)):
            rows = [
                _build_sequence(pieces, limits.tokens, pad_id) for pieces in bin_batch
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    prompts = F.coalesce(prompt, F.lit("")) if prompt else F.lit("")
    return (
        examples.select(doc_id(), prompts.alias("prompt"), text_or_empty())
        .sortWithinPartitions(F.xxhash64("doc_id"), "prompt", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
        .select(F.monotonically_increasing_id().alias("sequence_id"), "*")
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment of `sequences`, with its `sequence_id` and token `ids`."""

    def with_ids(segment: Column) -> Column:
        bytes_per_id = ID_TYPE.itemsize
        ids = F.col("input_ids").substr(
            segment.offset * bytes_per_id + 1, segment.length * bytes_per_id
        )
        return segment.withField("ids", ids)

    return sequences.select("sequence_id", F.inline(F.transform("segments", with_ids)))


@lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer: TokenizerFile) -> Encoder:
    return Encoder(tokenizer, _WORD_CACHE_SIZE)


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    limits: PackingLimits,
) -> Iterator[Piece]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in split_batches_by_bytes(
        split_batches_by_bytes(batches, "prompt", SLICE_BYTES), "text", SLICE_BYTES
    ):
        encoded = [encoder.encode(batch[column]) for column in ("prompt", "text")]
        prompts, texts = (np.split(ids, bounds[1:-1]) for ids, bounds in encoded)
        for example_id, prompt, text in zip(
            batch["doc_id"].to_pylist(), prompts, texts
        ):
            ids = np.concatenate([prompt, text, end_token], dtype=ID_TYPE)
            start = 0
            while start < len(ids):
                loss_start = max(start, len(prompt))
                stop = min(
                    len(ids), start + limits.tokens, loss_start + limits.loss_tokens
                )
                loss_tokens = max(0, stop - loss_start)
                yield Piece(
                    example_id,
                    start,
                    stop - start,
                    loss_tokens,
                    len(ids),
                    ids[start:stop].tobytes(),
                )
                start = stop


def fill_bins(
    pieces: Iterable[Piece], limits: PackingLimits, pool_size: int
) -> Iterator[list[Piece]]:
    """Pack `pieces` into bins, refilling the pool after each bin to maximize the candidate set."""
    pool = _PiecePool(limits, pool_size)
    for piece in pieces:
        if piece.length == limits.tokens:
            yield [piece]
            continue
        pool.add(piece)
        if len(pool.pieces) == pool_size:
            yield pool.take_bin()
    while pool.pieces:
        yield pool.take_bin()


class _PiecePool:
    """A fixed-size buffer of unpacked pieces, backed by slot-indexed parallel arrays."""

    def __init__(self, limits: PackingLimits, size: int) -> None:
        self.pieces: dict[int, Piece] = {}
        self._limits = limits
        self._vacant = list(range(size))
        self._tickets = count()
        self._is_filled = np.zeros(size, bool)
        self._demands = np.zeros((2, size))
        self._arrivals, self._contents = np.zeros((2, size), np.int64)

    def add(self, piece: Piece) -> None:
        slot = self._vacant.pop()
        self.pieces[slot], self._is_filled[slot] = piece, True
        self._demands[:, slot] = piece.length, piece.loss_tokens
        self._arrivals[slot], self._contents[slot] = next(self._tickets), hash(piece)

    def take_bin(self) -> list[Piece]:
        """Pop one bin of pieces. Each uses one segment, so that dimension is not scored."""
        (tokens_left, max_segments, loss_tokens_left), (lengths, loss_counts) = (
            self._limits,
            self._demands,
        )
        fits, selected = self._is_filled.copy(), []
        while len(selected) < max_segments:
            fits &= (lengths <= tokens_left) & (loss_counts <= loss_tokens_left)
            if not fits.any():
                break
            # Normalize both vectors by the limits so that neither dimension's scale dominates.
            scaled_capacity = (
                tokens_left / self._limits.tokens**2,
                loss_tokens_left / self._limits.loss_tokens**2,
            )
            scores = np.dot(scaled_capacity, self._demands) * fits
            [best_slots] = (scores == scores[scores.argmax()]).nonzero()
            slot = int(best_slots[self._arrivals[best_slots].argmin()])
            fits &= self._contents != self._contents[slot]
            selected.append(self.pieces.pop(slot))
            tokens_left = tokens_left - selected[-1].length
            loss_tokens_left = loss_tokens_left - selected[-1].loss_tokens
            self._is_filled[slot] = False
            self._vacant.append(slot)
        return selected


def _build_sequence(pieces: list[Piece], max_length: int, pad_id: int) -> dict:
    segments, n_tokens = [], 0
    for *fields, ids in pieces:
        segments.append((*fields, n_tokens))
        n_tokens += len(ids) // ID_TYPE.itemsize
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else max_length - n_tokens, pad_id, ID_TYPE
    )
    input_ids = b"".join(piece.ids for piece in pieces) + padding.tobytes()
    return {"input_ids": input_ids, "n_tokens": n_tokens, "segments": segments}
