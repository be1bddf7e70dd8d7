"""Encode batches of texts to the same token ids that the ``tokenizers`` library produces for each full text.

The library spends most of its time re-encoding words it has already seen. If a tokenizer's definition
guarantees that no token spans a word boundary, texts are split at those boundaries and each distinct
segment is encoded once. All other tokenizers receive full texts.
"""

import json
import os
import string
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from brewline.llm.batches import (
    concat_with_offsets,
    slice_by_size,
    prefix_sums,
    sorted_distinct,
)

# Normalizers and pre-tokenizers that process each side of a word boundary independently.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}

# These limits cap an encoder's cache at about 150 MB. They do not affect results.
REMEMBERED_PIECES = 2**20
MAX_CACHED_LENGTH = 32
BYTES_PER_CALL = 2**16


def _byte_flags(*byte_classes: bytes) -> bytes:
    """Build a translation table that maps each byte to a bitmask of the classes it belongs to."""
    return bytes(
        sum((byte in members) << bit for bit, members in enumerate(byte_classes))
        for byte in range(256)
    )


# A boundary lies between a visible character and whitespace, or between an ASCII letter or digit and one of ".,;:!?".
_BEFORE_BOUNDARY_FLAGS = _byte_flags(
    bytes(range(33, 256)), (string.ascii_letters + string.digits).encode()
)
_AFTER_BOUNDARY_FLAGS = _byte_flags(b" \t\r\n", b".,;:!?")
# The last two bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x10000)
    if chr(code).isspace()
]


def word_ends(data: bytes) -> np.ndarray:
    """Return the byte offsets in UTF-8 text that no token from a word-splitting tokenizer can span."""
    before, after = (
        np.frombuffer(data.translate(flags), np.uint8)
        for flags in (_BEFORE_BOUNDARY_FLAGS, _AFTER_BOUNDARY_FLAGS)
    )
    boundaries = np.flatnonzero((before[:-1] & after[1:]) != 0) + 1
    values = np.frombuffer(data, np.uint8)
    return boundaries[
        ~np.isin(
            values[boundaries - 2].astype(np.uint16) << 8 | values[boundaries - 1],
            _MULTIBYTE_SPACES,
        )
    ]


def splits_at_word_ends(definition: dict) -> bool:
    """Return whether a tokenizer produces the same ids when a text is first split at ``word_ends``."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            definition[stage].get(steps_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    def matches_any(step: dict, allowed: list[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in allowed)

    def is_split_safe(token: dict) -> bool:
        content = token["content"].encode()
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            not depends_on_context
            and content.split() == [content]
            and not len(word_ends(content))
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            matches_any(step, LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and matches_any(first_step, WORD_PRE_TOKENIZERS)
        and all(
            matches_any(step, [BYTE_LEVEL_PRE_TOKENIZER]) for step in remaining_steps
        )
        and all(map(is_split_safe, definition["added_tokens"]))
    )


class Encoder:
    """Tokenizer built from a JSON ``definition`` that appends ``end_id`` to every text and adds no other tokens.

    Truncation, padding and dropout are disabled, so that texts are encoded in full and a retried task
    produces the same ids. A special token in a text maps to its id unless ``specials_as_text`` is set.
    """

    def __init__(self, definition: str, end_id: int, specials_as_text: bool = False):
        if not 0 <= end_id < 2**31:
            raise ValueError("end_id must be a token id")
        settings = json.loads(definition) | {"truncation": None, "padding": None}
        settings["model"].pop("dropout", None)
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(json.dumps(settings))
        self._tokenizer.encode_special_tokens = specials_as_text
        self._known: dict[bytes, bytes] = {}
        self.end_id = end_id
        self.cuts_words = splits_at_word_ends(settings)
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary UTF-8 texts and return the concatenated ids and the token count of each text."""
        data, text_offsets = concat_with_offsets(texts)
        boundaries = sorted_distinct(
            np.concatenate([text_offsets, word_ends(data)])
            if self.cuts_words
            else text_offsets
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        packed = self._packed_ids(segments.dictionary.to_pylist())
        counts = (
            np.fromiter(map(len, packed), np.int64, len(packed)) // self.dtype.itemsize
        )
        token_lookup = pa.LargeListArray.from_arrays(
            prefix_sums(counts), np.frombuffer(b"".join(packed), self.dtype)
        )
        segment_tokens = token_lookup.take(segments.indices)
        token_offsets = segment_tokens.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        return (
            np.insert(segment_tokens.values.to_numpy(), token_offsets[1:], self.end_id),
            np.diff(token_offsets) + 1,
        )

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, segments))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        for chunk in slice_by_size(
            np.array([len(segments[i]) for i in misses], np.int64), BYTES_PER_CALL
        ):
            texts = [segments[i].decode() for i in misses[chunk]]
            for i, encoding in zip(
                misses[chunk],
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
            ):
                packed[i] = np.array(encoding.ids, self.dtype).tobytes()
                if len(segments[i]) <= MAX_CACHED_LENGTH:
                    self._known[segments[i]] = packed[i]
            if len(self._known) > REMEMBERED_PIECES:
                # Frequent words are cached early, so keep the older half and evict the rest.
                self._known = dict(islice(self._known.items(), REMEMBERED_PIECES // 2))
        return packed
