"""Vectorised byte-level BPE encoding and decoding.

Each task pre-tokenizes a slice of texts into words and concatenates the distinct words into one symbol array.
Each iteration merges the lowest-ranked pair in every word, then looks up the ranks of the new pairs by binary
search over the sorted pair keys. An iteration therefore takes a few numpy calls regardless of the word count.
"""

from __future__ import annotations

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_starts,
    to_lists,
)
from clickledger.llm.texts import SLICE_BYTES, Texts, slice_bounds, text_udf

DEFAULT_FILE = "byte_bpe_50k.json"

_NO_MERGE = np.iinfo(np.int32).max
# A character's kind is the index of the capture group it matches.
_CHARACTER_KIND = regex.compile(r"(\p{L})|(\p{N})|(\s)|")
_OTHER, _SPACE = 0, 3
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Letters and numbers assigned after Unicode 16, which the tokenizer file format still treats as symbols.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_UNSUPPORTED_CODE_POINT_RANGES = [
    [int(code, 16) for code in block.split("-")] for block in _AFTER_UNICODE_16.split()
]


class Vocabulary(NamedTuple):
    """A byte-level BPE model. Merge pairs are sorted by their key, ``left id * size + right id``."""

    tokens: Texts
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added_ids: dict[bytes, int]
    special_ids: list[int]

    @property
    def size(self) -> int:
        """The maximum token id plus one."""
        return len(self.tokens.offsets) - 1


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer JSON file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Truncation, padding and post-processing settings are ignored. Any other setting that would change the
    ids of a plain byte-level model raises a ValueError.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
        encoding="utf-8",
    ) as file:
        config = json.load(file)
    _require_plain_byte_level(config)
    ids = config["model"]["vocab"]
    added_tokens = config["added_tokens"]
    # Tokens are stored as visible characters: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_byte = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    added_ids = {token["content"].encode(): token["id"] for token in added_tokens}
    base_ids = {
        token.translate(to_byte).encode("latin-1", "replace"): token_id
        for token, token_id in ids.items()
    }
    id_to_token = {
        token_id: token for token, token_id in [*base_ids.items(), *added_ids.items()]
    }
    tokens = [
        id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
    ]

    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    left, right, merged = (
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64)
        .reshape(-1, 3)
        .T
    )
    token_ranks = np.full(len(tokens), -1)
    token_ranks[merged] = np.arange(len(merged))
    if (
        np.maximum(token_ranks[left], token_ranks[right]) >= np.arange(len(merged))
    ).any():
        raise ValueError(
            "every merge must rank after the merges that make its two parts"
        )
    keys = left * len(tokens) + right
    ranks = np.argsort(keys)
    return Vocabulary(
        tokens=Texts(
            b"".join(tokens),
            lengths_to_offsets(np.array([len(token) for token in tokens])),
        ),
        byte_ids=np.array([base_ids[bytes([byte])] for byte in range(256)], np.int32),
        pair_keys=np.append(keys[ranks], len(tokens) ** 2),
        pair_ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
        merged_ids=merged.astype(np.int32),
        added_ids=added_ids,
        special_ids=[token["id"] for token in added_tokens if token["special"]],
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each text as token ids, without truncation. Null or empty text yields an empty array.

    Added tokens such as ``<|endoftext|>`` are encoded where they appear in the text, but never appended.
    Ties between pairs merge leftmost first, and duplicate rows get identical ids. No other column is read, so
    column names cannot conflict. Empty input produces empty output.
    """
    encoder = text_udf(
        lambda texts: encode_texts(texts, vocabulary), "array<int>", 2 * SLICE_BYTES
    )
    # Mark as nondeterministic so the optimiser doesn't inline the encoder into every Python UDF that reads the ids.
    return encoder.asNondeterministic()(text)


def decode(
    ids: Column | str, vocabulary: Vocabulary, skip_special_tokens: bool = False
) -> Column:
    """Decode token ids to text. Null and unknown ids are skipped, and a null array yields an empty string.

    Invalid UTF-8, such as a truncated multi-byte character, is replaced with U+FFFD.
    """
    skip_ids = vocabulary.special_ids if skip_special_tokens else []

    def decode_batch(batch: pa.Array) -> pa.Array:
        bounds = slice_bounds(
            lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy()),
            SLICE_BYTES // 4,
        )
        results = [
            _decode_lists(batch[start:end], vocabulary, skip_ids)
            for start, end in bounds
        ]
        return pa.chunked_array(results, pa.string()).combine_chunks()

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_texts(texts: Texts, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a slice of texts as token ids, running BPE once per distinct word."""
    added_starts, added_ends, added_ids = _find_added_tokens(texts, vocabulary)
    word_offsets = _word_offsets(texts, added_starts, added_ends)
    words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
    _, offsets, data = words.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words.dictionary) + 1)
    symbols = vocabulary.byte_ids[np.frombuffer(data, np.uint8, offsets[-1])]
    ids, offsets = _apply_merges(symbols, offsets, vocabulary)

    word_ids = words.indices.to_numpy()
    starts = offsets[word_ids]
    counts = np.diff(offsets)[word_ids]
    added_idx = np.searchsorted(word_offsets, added_starts)
    starts[added_idx], counts[added_idx] = len(ids) + np.arange(len(added_idx)), 1
    ids = np.append(ids, added_ids.astype(np.int32))
    return to_lists(
        ids[ranges(starts, counts)],
        lengths_to_offsets(counts)[np.searchsorted(word_offsets, texts.offsets)],
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    unsupported = [
        model["type"] != "BPE",
        config["normalizer"],
        splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE models are supported")


def _find_added_tokens(texts: Texts, vocabulary: Vocabulary) -> np.ndarray:
    """Return the starts, ends and ids of added tokens in the texts, using leftmost-longest matching."""
    candidates = [
        token
        for token in sorted(vocabulary.added_ids, key=len, reverse=True)
        if token in texts.data
    ]
    occurrences = []
    if candidates:
        pattern = regex.compile(b"|".join(map(regex.escape, candidates)))
        for start, end in zip(texts.offsets.tolist(), texts.offsets[1:].tolist()):
            matches = pattern.finditer(texts.data, start, end)
            occurrences += [
                (*match.span(), vocabulary.added_ids[match[0]]) for match in matches
            ]
    return np.array(occurrences, np.int64).reshape(-1, 3).T


def _character_kinds(code_points: np.ndarray) -> np.ndarray:
    kinds = np.zeros(code_points.max() + 1, np.uint8)
    kinds[code_points] = 1
    for code in np.flatnonzero(kinds).tolist():
        kinds[code] = _CHARACTER_KIND.match(chr(code)).lastindex or _OTHER
    for block in _UNSUPPORTED_CODE_POINT_RANGES:
        kinds[block[0] : block[-1] + 1] = _OTHER
    return kinds.take(code_points)


def _word_offsets(
    texts: Texts, added_starts: np.ndarray, added_ends: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of word boundaries under byte-level pre-tokenization.

    A word is an added token, a contraction, or a run of letters, numbers, symbols or whitespace. The last
    whitespace character before a run is split from the rest, and is attached to that run if it is a space.
    """
    padded = texts.data + bytes(3)
    byte_offsets = np.flatnonzero(np.frombuffer(padded, np.uint8) >> 6 != 2)
    code_points = np.frombuffer(padded.decode().encode("utf-32-le"), "<u4")
    kinds = _character_kinds(code_points)
    added_starts = np.searchsorted(byte_offsets, added_starts)
    added_ends = np.searchsorted(byte_offsets, added_ends)
    is_hard_boundary = np.zeros(len(code_points), bool)
    is_hard_boundary[
        np.concatenate(
            [np.searchsorted(byte_offsets, texts.offsets), added_starts, added_ends]
        )
    ] = True

    is_boundary = is_hard_boundary.copy()
    is_last_space = (
        (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_hard_boundary[1:]
    )
    is_boundary[1:] |= (kinds[1:] != kinds[:-1]) & ~(
        is_last_space & (code_points[:-1] == ord(" "))
    )
    is_boundary[:-1] |= is_last_space
    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for step, letter in enumerate(contraction[1:], 1):
            starts = starts[
                (code_points[starts + step] == ord(letter))
                & ~is_hard_boundary[starts + step]
            ]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True
    is_boundary[ranges(added_starts + 1, added_ends - added_starts - 1)] = False
    return byte_offsets.compress(is_boundary)


def _get_merge_ranks(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    keys = left.astype(np.int64) * vocabulary.size + right
    idx = np.searchsorted(vocabulary.pair_keys, keys)
    return np.where(
        vocabulary.pair_keys[idx] == keys, vocabulary.pair_ranks[idx], _NO_MERGE
    )


def _apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges until no mergeable pair remains, dropping finished words from the working arrays."""
    output_ids = np.full(len(symbols), -1, np.int32)
    word_ids, positions = segment_ids(offsets).astype(np.int32), np.arange(
        len(symbols), dtype=np.int32
    )
    ranks, changed = np.full(len(symbols), _NO_MERGE, np.int32), positions[:-1]
    while len(symbols):
        pair_idx = changed[word_ids[changed] == word_ids[changed + 1]]
        ranks[pair_idx] = _get_merge_ranks(
            symbols[pair_idx], symbols[pair_idx + 1], vocabulary
        )
        starts = run_starts(word_ids, offsets[:1])
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word_ids))
        )
        is_active = min_ranks != _NO_MERGE
        finished = np.flatnonzero(~is_active)
        output_ids[positions[finished]] = symbols[finished]

        merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
        # Pairs overlap in a run such as "aaa", so merge alternate pairs starting from the left.
        run_start = np.maximum.accumulate(
            np.where(np.diff(merge_idx, prepend=-2) == 1, 0, merge_idx)
        )
        merge_idx = merge_idx[(merge_idx - run_start) & 1 == 0]
        symbols[merge_idx] = vocabulary.merged_ids[ranks[merge_idx]]
        ranks[merge_idx], is_active[merge_idx + 1] = _NO_MERGE, False
        is_new = np.zeros(len(symbols), bool)
        is_new[merge_idx] = True
        active = np.flatnonzero(is_active)
        symbols, word_ids, positions, ranks, is_new = (
            a[active] for a in (symbols, word_ids, positions, ranks, is_new)
        )
        changed = np.flatnonzero(is_new[:-1] | is_new[1:])
    output_idx = np.flatnonzero(output_ids >= 0)
    return output_ids[output_idx], np.searchsorted(output_idx, offsets)


def _decode_lists(
    id_lists: pa.ListArray, vocabulary: Vocabulary, skip_ids: list[int]
) -> pa.Array:
    ids, offsets = from_lists(id_lists)
    is_valid = (ids >= 0) & (ids < vocabulary.size) & ~np.isin(ids, skip_ids)
    tokens = vocabulary.tokens.to_arrow().take(
        ids[is_valid].astype(np.int32, copy=False)
    )
    _, token_offsets, data = tokens.buffers()
    bounds = np.frombuffer(token_offsets, np.int64)[
        lengths_to_offsets(is_valid)[offsets]
    ].tolist()
    return pa.array(
        [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(bounds, bounds[1:])
        ],
        pa.string(),
    )
