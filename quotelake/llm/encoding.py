"""Encode text as token ids using a `tokenizers` file."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern for byte-level BPE. Merges never cross pre-token boundaries.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Latin, Cyrillic, punctuation, currency signs, kana, ideographs and Hangul have stable character
# classes across recent Unicode versions. Regex engines may disagree on other characters.
TIKTOKEN_SAFE_RANGES = (
    (0x0000, 0x036F),
    (0x0400, 0x04FF),
    (0x2000, 0x205F),
    (0x20A0, 0x20B9),
    (0x3000, 0x30FF),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
_UNSAFE_CHAR_PATTERN = re.compile(
    "[^"
    + "".join(f"{chr(first)}-{chr(last)}" for first, last in TIKTOKEN_SAFE_RANGES)
    + "]"
)
# tiktoken can take quadratic time and use a deep stack on a single long pre-token.
_LONG_RUN_LENGTH = 500


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    For plain byte-level BPE, typical text is encoded by tiktoken with the same vocabulary, which is
    five times as fast. The tokenizer file is broadcast, and each worker lazily builds and caches its engines.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        config = json.loads(definition)
        self.is_byte_level = _is_plain_byte_level(config)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._shared = spark.sparkContext.broadcast((definition, {}))

    def ids(self, text: str) -> list[int]:
        """Return the token ids of `text`."""
        return self.encoder_for(text)(text)

    def encoder_for(self, text: str) -> Callable[[str], list[int]]:
        """Return the fastest function that correctly encodes `text` and any of its substrings."""
        needs_fallback = (
            _UNSAFE_CHAR_PATTERN.search(text)
            or _has_long_run(text)
            or any(token in text for token in self._added)
        )
        return (
            self._engine(_as_tiktoken).encode_ordinary
            if self.is_byte_level and not needs_fallback
            else self._exact_ids
        )

    def _exact_ids(self, text: str) -> list[int]:
        return self._engine(_as_tokenizer).encode(text, add_special_tokens=False).ids

    def _engine(self, factory: Callable):
        definition, engine_cache = self._shared.value
        if factory.__name__ not in engine_cache:
            engine_cache[factory.__name__] = factory(definition)
        return engine_cache[factory.__name__]


def split_at_token_boundaries(text: str, min_length: int) -> list[str]:
    """Split `text` into chunks that a byte-level BPE can encode independently.

    All chunks but the last have at least `min_length` characters. Regardless of context, a pre-token ends
    where whitespace follows a non-whitespace character, or clause-ending punctuation follows a letter or digit.
    """
    boundary = r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-z一-龥])(?=[,.;:!?、。，])"
    return re.findall(rf".{{{min_length},}}?(?:{boundary})|.+", text, re.DOTALL)


def _has_long_run(text: str) -> bool:
    """Check whether `text` contains a long run of only whitespace or only non-whitespace characters."""
    chunks = (
        text[start : start + _LONG_RUN_LENGTH]
        for start in range(0, len(text) - _LONG_RUN_LENGTH, _LONG_RUN_LENGTH)
    )
    return any(len(chunk.split(maxsplit=1)) < 2 for chunk in chunks)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE with no normalizer, standard pre-tokenization and token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            split_at_token_boundaries(token["content"], 1)[1:],
        ]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"].get("".join(pair), -1) for pair in pairs]
    return not any(unsupported_options) and merged_ids == sorted(merged_ids)


def _as_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _as_tiktoken(definition: str) -> tiktoken.Encoding:
    config = json.loads(definition)
    vocabulary = config["model"]["vocab"]
    added_tokens = {token["content"] for token in config["added_tokens"]}
    non_printable_bytes = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
