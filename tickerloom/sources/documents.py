"""Decode and parse a column of binary documents with an Arrow UDF."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Parsed documents are many times larger than their raw bytes. To bound memory use, each Arrow batch
# is processed in slices of at most this many bytes, and each result is emitted before the next.
_MAX_SLICE_BYTES = 128 << 10


def decode_and_parse(
    parse: Callable[[str], object],
    return_type: pa.DataType,
    content: Column,
    charset: Column,
) -> Column:
    """Decode each document and apply `parse`; null if `content` is null or invalid in `charset`.

    Decoding is done in Python because Spark does not support any Big5 charset by default.
    """

    def parse_document(raw_bytes: bytes | None, encoding: str) -> object:
        try:
            return None if raw_bytes is None else parse(raw_bytes.decode(encoding))
        except UnicodeDecodeError:
            return None

    @F.arrow_udf(from_arrow_type(return_type))
    def parse_documents(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for contents, encodings in batches:
            for row_slice in _iter_slices(contents):
                inputs = (
                    column[row_slice].to_pylist() for column in (contents, encodings)
                )
                yield pa.array(list(map(parse_document, *inputs)), return_type)

    return parse_documents(content, charset)


def _iter_slices(contents: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most `_MAX_SLICE_BYTES`. An oversized document gets its own slice."""
    start = slice_bytes = 0
    for row_idx, size in enumerate(pc.binary_length(contents).fill_null(0).to_pylist()):
        if row_idx > start and slice_bytes + size > _MAX_SLICE_BYTES:
            yield slice(start, row_idx)
            start, slice_bytes = row_idx, 0
        slice_bytes += size
    yield slice(start, len(contents))
