"""Pre-tokenization for byte-pair encoding, configured by a tokenizer.json file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF_LETTER = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}

# The split pattern of a ByteLevel pre-tokenizer with `use_regex` enabled.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_CHAR = re.compile("[^\x00-˿]")


class Pretokenizer:
    """The added tokens, normalizer and pre-tokenizer of a byte-level tokenizer."""

    def __init__(self, config: dict):
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[option] for token in config["added_tokens"] for option in options):
            raise ValueError("added tokens must match literally")
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self._added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._normalizers = [
            _build_normalizer(step) for step in _flatten_steps(config["normalizer"])
        ]
        self._words = regex.compile(
            _word_pattern(_flatten_steps(config["pre_tokenizer"]))
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        fallback_config = config | {"model": empty_model, "added_tokens": []}
        self._library = Tokenizer.from_str(json.dumps(fallback_config))

    def split(self, text: str) -> list[list[str] | int]:
        """Split `text` into alternating word lists and added-token ids."""
        parts = self._added.split(text)
        return [
            self.added[part] if i % 2 else self._split_plain(part)
            for i, part in enumerate(parts)
        ]

    def _split_plain(self, text: str) -> list[str]:
        if any(map(_depends_on_unicode_version, set(_NON_LATIN_CHAR.findall(text)))):
            return self._split_by_library(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._words.findall(text)

    def _split_by_library(self, text: str) -> list[str]:
        """Split with `tokenizers`: several times slower, but uses the expected Unicode tables."""
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        words = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(map(BYTE_OF_LETTER.get, word)).decode() for word, _ in words]


def _depends_on_unicode_version(char: str) -> bool:
    """Return whether `char` is a combining mark added after Unicode 3.2, or unknown to Python."""
    is_recent = unicodedata.ucd_3_2_0.category(char) == "Cn"
    return is_recent and unicodedata.category(char) in ("Mn", "Mc", "Cn")


def _flatten_steps(component: dict | None) -> list[dict]:
    if component and component["type"] == "Sequence":
        return component.get("normalizers", component.get("pretokenizers"))
    return [component] if component else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return lambda text: unicodedata.normalize("NFC", text)
        case {"type": "Lowercase"}:
            # `tokenizers` lowercases per character, so sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return lambda text: regex.sub(pattern, content.replace("\\", r"\\"), text)
    raise ValueError(f"unsupported normalizer: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORDS
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
