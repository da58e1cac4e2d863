"""Tokenize full texts, producing the same token ids as the underlying tokenizer library."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tickerloom.llm.batches import unflatten_bytes, flatten_bytes

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Target input size for each `Encoder.encode` call.
SLICE_BYTES = 4 << 20

_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 64

# Tokenizer pipeline steps for which no token crosses a boundary from `_find_word_boundaries`.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_SPLITTERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
]


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer file contents, serialized with each task so executors need no local copy."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a tokenizers `.json` or sentencepiece `.model`, by default from `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    def version(self) -> str:
        """Return a hash of the file contents and the installed library version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def keeps_words_apart(self) -> bool:
        """Return whether encoding word by word is guaranteed to match encoding the full text."""
        if self.library != "tokenizers":
            return False
        spec = json.loads(self.content)
        return (
            all(
                step in _LOCAL_NORMALIZERS
                for step in _get_pipeline_steps(spec["normalizer"], "normalizers")
            )
            and _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
            in _LOCAL_SPLITTERS
            and not any(
                set(token["content"]) & set(" \n.,")
                or any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
                for token in spec["added_tokens"]
            )
        )

    def special_token(self) -> tuple[str, int] | None:
        """Return the string and id of a special token matched before normalization, if any."""
        tokens = json.loads(self.content)["added_tokens"]
        candidates = (
            token for token in tokens if token["special"] and not token["normalized"]
        )
        return next(((token["content"], token["id"]) for token in candidates), None)

    def whole_words(self) -> list[str]:
        """Return the words of a vocabulary with an end-of-word suffix, most frequent first."""
        model = json.loads(self.content)["model"]
        suffix = model["end_of_word_suffix"]
        vocab = model["vocab"]
        suffixed_tokens = (
            token for token in sorted(vocab, key=vocab.get) if token.endswith(suffix)
        )
        words = (token.removesuffix(suffix) for token in suffixed_tokens)
        return [word for word in words if word.isascii() and word.isalpha()]


def _get_pipeline_steps(step: dict | None, children_key: str) -> list[dict]:
    return [] if step is None else step.get(children_key, [step])


class Encoder:
    """Encodes texts inside a task, without special tokens, truncation or padding.

    If the tokenizer supports word-by-word encoding, words are deduplicated and cached so the
    library encodes each distinct word once. The resulting ids are the same either way.
    """

    def __init__(
        self, tokenizer_file: TokenizerFile, cache_size: int = _WORD_CACHE_SIZE
    ) -> None:
        self._file = tokenizer_file
        self._room = cache_size
        self._by_word = tokenizer_file.keeps_words_apart()
        self._separator = tokenizer_file.special_token() if self._by_word else None
        self._library: Callable[[str], list[int]] | None = None
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null `texts` and their n + 1 offsets."""
        data, text_offsets = flatten_bytes(texts)
        offsets = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        segments = unflatten_bytes(data, offsets).dictionary_encode()
        dictionary_ids = self._ids_of(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(dictionary_ids, pa.large_binary()).take(segments.indices)
        )
        id_offsets = id_offsets[np.searchsorted(offsets, text_offsets)]
        return ids.view(ID_TYPE), id_offsets // ID_TYPE.itemsize

    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, segments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._ask_for_each([segments[i] for i in batch_indices])
            ):
                encoded[i] = ids
                if (
                    len(self._known) < self._room
                    and len(segments[i]) < _MAX_CACHED_WORD_BYTES
                ):
                    self._known[segments[i]] = ids
        return encoded

    def _ask_for_each(self, segments: list[bytes]) -> list[bytes]:
        """Encode segments in one library call, using a special token as the separator.

        Falls back to one call per segment if there is no separator or a segment contains it.
        """
        if self._separator:
            separator, separator_id = self._separator
            ids = self._ask(separator.encode().join(segments))
            splits = (np.flatnonzero(ids == separator_id) * ID_TYPE.itemsize).tolist()
            if len(splits) == len(segments) - 1:
                data = ids.tobytes()
                starts = (split + ID_TYPE.itemsize for split in splits)
                return [
                    data[start:stop]
                    for start, stop in zip([0, *starts], [*splits, len(data)])
                ]
        return [self._ask(segment).tobytes() for segment in segments]

    def _ask(self, text: bytes) -> np.ndarray:
        self._library = self._library or _load_encode_fn(self._file)
        return np.array(self._library(text.decode(errors="replace")), ID_TYPE)


def _load_encode_fn(tokenizer_file: TokenizerFile) -> Callable[[str], list[int]]:
    """Load the library's encode function, single-threaded because each task has one core."""
    if tokenizer_file.library == "sentencepiece":
        return sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer_file.content
        ).encode
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
        0
    ].ids


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets in UTF-8 `data` that no token spans, regardless of surrounding context.

    Boundaries fall before whitespace that follows a visible character, after a single line feed
    between visible characters, and between a letter and a period or comma. No boundary is added
    where the character class cannot be determined from the raw bytes.
    """
    visible_ascii = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 upward are never whitespace.
    visible_lead = (data >= 0xC3) & (data <= 0xDF)
    ends_visible = visible_ascii.copy()
    ends_visible[1:] |= visible_lead[:-1]
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_line_feed = data == ord("\n")

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (is_line_feed | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[2:-1] |= (
        ends_visible[:-2] & is_line_feed[1:-1] & (visible_ascii | visible_lead)[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
