"""Encode Arrow text columns with a Hugging Face ``tokenizers`` tokenizer."""

import json
import os
import string
import struct
import zlib
from collections.abc import Iterator
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vintagelake.llm.documents import iter_arrow_values

_REMEMBERED_BYTES = 32 << 20
_POSITION_BITS = 32
_WORDS_PER_CALL = 256
_SEPARATOR = b"\x01"
_SPACING_PROBE = " Two  words,\nit's 42\tcafés . ".encode()

# Latin, Greek and Cyrillic letters, except U+0130, which gains a combining dot when lowercased.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x180), *range(0x386, 0x460)]))
).replace("İ", "")
_LETTER_RUN_PATTERN = f"^[{_LETTERS}]+$"
_PUNCTUATION = string.punctuation

# CLIP's preprocessing steps. They make each letter run one pre-token, regardless of case or trailing punctuation.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER_RUN_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def load_encoder(
    tokenizer_path: str, eos_token_id: int, by_word: bool
) -> SimpleNamespace:
    """Load the state a worker needs for :func:`encode`, including a cache of ``words`` and their token ``ids``.

    ``index`` is the cache's sorted lookup index. Each entry packs a word's checksum followed by its position.
    The encoder references no classes from this package, so it can be broadcast to executors without it installed.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    width = 2 if max(eos_token_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    empty_array = pa.array([], pa.binary())
    cache = {"words": empty_array, "ids": empty_array, "index": np.empty(0, np.uint64)}
    run_end_mask = _build_run_end_mask(tokenizer) if by_word else None
    encoder = SimpleNamespace(
        tokenizer=tokenizer,
        width=width,
        by_word=by_word,
        ends_run=run_end_mask,
        **cache,
    )
    if by_word and _packed(encoder, _SPACING_PROBE) != b"".join(
        _packed(encoder, w) for w in _SPACING_PROBE.split()
    ):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot be applied word by word"
        )
    return encoder


def encode(encoder: SimpleNamespace, texts: pa.Array) -> Iterator[bytes]:
    """Encode each UTF-8 text as token IDs, packed as little-endian integers of ``encoder.width`` bytes."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if not encoder.by_word:
        return (_packed(encoder, text) for text in iter_arrow_values(texts))
    return iter_arrow_values(_encode_by_word(encoder, texts))


def _build_run_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of the token IDs that end a letter run, or None unless runs are known to encode independently."""
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = [
        *normalizer.get("normalizers", ()),
        *pre_tokenizer.get("pretokenizers", ()),
    ]
    suffix = config["model"].get("end_of_word_suffix")
    vocab = tokenizer.get_vocab()
    marks_word_ends = suffix == "</w>" and all(
        byte + suffix in vocab for byte in ByteLevel.alphabet()
    )
    if steps != _LETTER_RUN_STEPS or not marks_word_ends:
        return None
    # Added tokens are matched before those steps, so none may match within a letter run and its punctuation.
    if any(
        token["normalized"]
        or not token["content"].lstrip(_LETTERS).rstrip(_PUNCTUATION)
        for token in config["added_tokens"]
    ):
        return None
    mask = np.zeros(max(vocab.values()) + 1, bool)
    mask[[token_id for token, token_id in vocab.items() if token.endswith(suffix)]] = (
        True
    )
    return mask


def _encode_by_word(encoder: SimpleNamespace, texts: pa.Array) -> pa.Array:
    """Split texts on whitespace, encode each distinct word once, and concatenate the token IDs for each text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    dict_array = word_lists.flatten().dictionary_encode()
    ids = (_encode_with_cache if encoder.ends_run is None else _encode_by_stem)(
        encoder, dict_array.dictionary
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, ids.take(dict_array.indices)), b""
    )


def _encode_by_stem(encoder: SimpleNamespace, words: pa.Array) -> pa.Array:
    """Encode like :func:`_encode_with_cache`, reusing the token IDs of "word" for "Word", "word," and "word."."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_letter_run = pc.match_substring_regex(stems, _LETTER_RUN_PATTERN)
    prefixes = pc.if_else(is_letter_run, pc.ascii_lower(stems), words)
    suffixes = pc.utf8_ltrim(pc.if_else(is_letter_run, words, ""), _LETTERS)
    parts = pa.concat_arrays([prefixes, suffixes]).dictionary_encode()
    ids = _encode_with_cache(encoder, parts.dictionary).take(parts.indices)
    return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")


def _encode_with_cache(encoder: SimpleNamespace, words: pa.Array) -> pa.Array:
    """Return the token IDs for each of the distinct ``words``, calling the tokenizer only on cache misses."""
    is_run = np.asarray(pc.match_substring_regex(words, _LETTER_RUN_PATTERN)) & (
        encoder.ends_run is not None
    )
    words = words.cast(pa.binary())
    word_bytes = words.to_numpy(zero_copy_only=False)
    keys = (
        np.fromiter(map(zlib.crc32, word_bytes), np.uint64, len(words))
        << _POSITION_BITS
    )
    positions = _find_cached_words(encoder, words, keys)
    run_misses = np.flatnonzero((positions < 0) & is_run)
    other_misses = np.flatnonzero((positions < 0) & ~is_run)
    encoded = [
        _encode_letter_runs(encoder, batch)
        for batch in batched(word_bytes[run_misses], _WORDS_PER_CALL)
    ]
    encoded += [
        _encode_words(encoder, batch)
        for batch in batched(word_bytes[other_misses], _WORDS_PER_CALL)
    ]
    misses = np.concatenate([run_misses, other_misses])
    positions[misses] = len(encoder.words) + np.arange(len(misses))
    new_words = words.take(misses)
    ids = pa.concat_arrays([encoder.ids, *encoded])
    # Frequent words are cached early, so a full cache stops accepting entries instead of evicting.
    if encoder.words.nbytes + new_words.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
        entries = np.sort(keys[misses] | positions[misses].astype(np.uint64))
        index = np.insert(
            encoder.index, np.searchsorted(encoder.index, entries), entries
        )
        encoder.words, encoder.ids, encoder.index = (
            pa.concat_arrays([encoder.words, new_words]),
            ids,
            index,
        )
    return ids.take(positions)


def _find_cached_words(
    encoder: SimpleNamespace, words: pa.Array, keys: np.ndarray
) -> np.ndarray:
    """Return each word's position in the cache, or -1 if the checksum lookup finds nothing or a different word."""
    positions = np.full(len(words), -1)
    if not len(encoder.index):
        return positions
    # Sort the keys so the index is read sequentially rather than randomly.
    order = np.argsort(keys)
    entries = encoder.index.take(
        np.searchsorted(encoder.index, keys[order]), mode="clip"
    )
    positions[order] = entries % (1 << _POSITION_BITS)
    return np.where(pc.equal(encoder.words.take(positions), words), positions, -1)


def _encode_letter_runs(encoder: SimpleNamespace, runs: tuple[bytes, ...]) -> pa.Array:
    """Encode letter runs in one call and split on end-of-word tokens, as a separator costs nearly as much as a word."""
    packed_ids = _packed(encoder, b" ".join(runs))
    run_ends = (
        np.flatnonzero(
            encoder.ends_run[np.frombuffer(packed_ids, f"<u{encoder.width}")]
        )
        + 1
    )
    if len(run_ends) != len(runs):
        return _encode_words(encoder, runs)
    offsets = (np.concatenate([[0], run_ends]) * encoder.width).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(runs), [None, pa.py_buffer(offsets), pa.py_buffer(packed_ids)]
    )


def _encode_words(encoder: SimpleNamespace, words: tuple[bytes, ...]) -> pa.Array:
    """Encode separator-delimited words in one call to halve the cost, or one by one if the split is ambiguous."""
    separator = _packed(encoder, _SEPARATOR)
    packed_ids = _packed(encoder, (b" " + _SEPARATOR + b" ").join(words))
    ids = np.frombuffer(packed_ids, f"<u{encoder.width}")
    separator_positions = np.flatnonzero(
        ids == int.from_bytes(separator[: encoder.width], "little")
    )
    if len(separator) != encoder.width or len(separator_positions) != len(words) - 1:
        return pa.array([_packed(encoder, word) for word in words], pa.binary())
    bounds = (
        np.concatenate([[-1], separator_positions, [len(ids)]]) * encoder.width
    ).tolist()
    return pa.array(
        [
            packed_ids[start + encoder.width : end]
            for start, end in zip(bounds, bounds[1:])
        ],
        pa.binary(),
    )


def _packed(encoder: SimpleNamespace, text: bytes) -> bytes:
    ids = encoder.tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )[0].ids
    return struct.pack(f"<{len(ids)}{'H' if encoder.width == 2 else 'I'}", *ids)
