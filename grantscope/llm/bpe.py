"""Byte-level byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file."""

import json
import re
import string
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.batches import (
    WHITE_SPACE,
    to_list_array,
    chunk_by_size,
    flatten_text_bytes,
)
from grantscope.llm.frames import map_texts_streaming, text_or_empty, with_struct_fields
from grantscope.workspace import ship_package

# Letters and digits assigned after Unicode 16. The tokenizers library treats them as non-alphanumeric.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_CHARS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
)
_LETTER = rf"[a-zA-Z[\p{{L}}--[{_POST_UNICODE_16_CHARS}]]]"
_DIGIT = rf"[\p{{N}}--[{_POST_UNICODE_16_CHARS}]]"

# Matches the pre-tokens that merges are applied within: contractions, words, numbers, symbols and whitespace.
_PRETOKENIZER_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_DIGIT}+| ?[^\s{_LETTER}{_DIGIT}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)

# In the vocabulary, printable bytes map to themselves and all other bytes map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# UTF-8 lead bytes of non-ASCII whitespace, such as U+00A0 and U+3000.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SPLIT_PUNCTUATION = b".,"

# Limits of the per-worker token id cache: maximum number of words and maximum word length in bytes.
_CACHED_WORDS, _CACHED_BYTES = 2**19, 48
_MERGED_SENTINEL = -1


class BytePairCodec:
    """A byte-level BPE tokenizer, loaded from the ``tokenizers`` JSON file at ``path``."""

    def __init__(self, path: str) -> None:
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_definition(definition)
        vocab = definition["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        ]
        # Merge ranks, indexed by left symbol, then right symbol. The extra last entry is for _MERGED_SENTINEL.
        self._ranks = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left]][vocab[right]] = rank
        self._results = [vocab[left + right] for left, right in merges]
        self._byte_ids = [
            vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]

        self._special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_bytes = {
            token_id: _token_to_bytes(token)
            for token, token_id in (vocab | self._special_ids).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        self._cache: dict[bytes, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to one pre-token in ``O(n log n)``, lowest rank first and leftmost on ties.

        The symbols form a doubly linked list, and a heap holds the rank and position of each
        mergeable pair. Stale entries, whose pair changed after they were pushed, are skipped when popped.
        """
        ranks = self._ranks
        merged_ids = self._results
        size = len(piece)
        # A sentinel that never merges terminates the list at both ends.
        symbols = [*map(self._byte_ids.__getitem__, piece), _MERGED_SENTINEL]
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 2)]
        heap = [
            (rank, i)
            for i in range(size)
            if (rank := ranks[symbols[i]].get(symbols[i + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            merged = symbols[pos] = merged_ids[rank]
            symbols[second_pos] = _MERGED_SENTINEL
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(merged)) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[merged].get(symbols[right])) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word is looked up once, and Arrow copies its ids."""
        words, word_offsets = _split_into_words(
            texts, bytes(token.encode()[0] for token in self._special_ids)
        )
        dict_encoded = words.dictionary_encode()
        packed_ids = self._remembered_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        id_bytes, byte_offsets = flatten_text_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return to_list_array(
            id_bytes.view(np.int32), np.diff(byte_offsets[word_offsets]) // 4
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text by concatenating the tokens' bytes."""
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for chunk in chunk_by_size(sizes, 2**20):
            ids = pc.list_flatten(id_lists[chunk]).fill_null(-1).to_numpy()
            valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
            joined = pc.binary_join(
                to_list_array(
                    self._spellings.take(valid_ids).fill_null(b""), sizes[chunk]
                ),
                b"",
            )
            texts.append(
                pa.array(
                    [text.decode(errors="replace") for text in joined.to_pylist()],
                    pa.string(),
                )
            )
        return pa.concat_arrays(texts)

    def _remembered_ids(self, words: Iterable[bytes]) -> list[bytes]:
        """Return :meth:`_packed_ids` for each word, with caching. A full cache is cleared; common words soon refill it."""
        cache, results = self._cache, []
        for word in words:
            if (ids := cache.get(word)) is None:
                if len(cache) >= _CACHED_WORDS:
                    cache.clear()
                ids = self._packed_ids(word)
                if len(word) <= _CACHED_BYTES:
                    cache[word] = ids
            results.append(ids)
        return results

    def _packed_ids(self, word: bytes) -> bytes:
        """Encode a word as packed 32-bit token ids, splitting on special tokens first and then into pre-tokens."""
        text = word.decode()
        if text in self._special_ids:
            return array("i", [self._special_ids[text]]).tobytes()
        if (
            len(parts := self._specials.split(text)) == 1
            and len(parts := _PRETOKENIZER_PATTERN.findall(text)) <= 1
        ):
            return array("i", self.merge(word)).tobytes()
        return b"".join(self._remembered_ids(map(str.encode, parts)))


def _split_into_words(
    texts: pa.Array, special_lead_bytes: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries: the last space before a word, and a period or comma after one.

    Returns the words, which together cover every input byte, and the offset of each text in the word array.
    """
    data, byte_offsets = flatten_text_bytes(texts)
    raw = data.tobytes()

    def byte_mask(values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(byte in values for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[:-2] = (
        byte_mask(WHITE_SPACE)[:-1]
        & ~byte_mask(WHITE_SPACE + _UNICODE_SPACE_LEAD_BYTES + special_lead_bytes)[1:]
    )
    is_boundary[1:-1] |= (
        byte_mask(string.ascii_letters.encode())[:-1]
        & byte_mask(_SPLIT_PUNCTUATION)[1:]
    )
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(raw)],
    )
    return words, np.searchsorted(boundaries, byte_offsets)


def encode_documents(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids``, the encoding of the full text. Special token strings are encoded as those tokens.

    No tokens are added and there is no truncation or padding, so null and empty texts have no ids. Rows are
    encoded independently, regardless of document id, and empty input returns no rows.
    Other columns pass through, unless their names collide with an output column.
    """
    ship_package(documents.sparkSession)
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)
    text = F.make_valid_utf8(text_or_empty())
    token_ids = map_texts_streaming(
        lambda texts: broadcast_codec.value.encode(texts), "array<int>", text
    )
    return documents.withColumn("token_ids", token_ids)


def decode_documents(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Long lists are not truncated, and duplicate rows decode identically. Empty input returns no rows. Other
    columns pass through, unless named ``decoded``.
    """
    ship_package(documents.sparkSession)
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def byte_pair_decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(id_lists)

    return documents.withColumn(
        "decoded", F.arrow_udf(byte_pair_decode, "string")("token_ids")
    )


def round_trip_documents(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine :func:`encode_documents` and :func:`decode_documents` in one pass, to verify that encoding is lossless."""
    ship_package(documents.sparkSession)
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def byte_pair_round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_codec.value.decode(ids)], ["token_ids", "decoded"]
        )

    text = F.make_valid_utf8(text_or_empty())
    return with_struct_fields(
        documents,
        map_texts_streaming(
            byte_pair_round_trip, "token_ids array<int>, decoded string", text
        ),
    )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer_definition(definition: dict) -> None:
    """Reject unsupported options, since ignoring them would produce different ids than the ``tokenizers`` library."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        ),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(name)
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
