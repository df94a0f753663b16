"""Encode text as token IDs using a `tokenizers` file, tokenizing each distinct word only once."""

import json
import re
import struct

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stockloom.llm.tasks import as_bytes, as_text, kept_between_tasks
from stockloom.llm.words import WordEncodingCache, encode_with_dedup, encode_word_lists

ID_BYTES = 4

# Per-word encoding requires these tokenizer settings, which lowercase the text, drop whitespace,
# and encode each run of letters or punctuation independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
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

# Latin letters, whose composition and lowercasing are stable across Unicode versions.
_LATIN = "".join(filter(str.isalpha, map(chr, range(0x17F)))).replace("İ", "")
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LATIN}]+[{_PUNCTUATION}]*$"

# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {
    byte: 0x100 + position for position, byte in enumerate(_UNPRINTABLE)
}


def pack_ids(token_ids: list[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


class TextEncoder:
    """Produces the same IDs as tokenizing the full text, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._runs = WordEncodingCache(self._encode_run)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs for each text. A null text produces no IDs."""
        if not self._by_word:
            return [self._encode_whole(as_text(text)) for text in as_bytes(texts)]
        word_lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        return encode_word_lists(word_lists, self._encode_words)

    def _encode_whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode a plain word's letters and trailing punctuation separately, and other words whole."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        plain_words = pc.if_else(is_plain, words, "")
        base_words = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION)), words
        )
        punctuation = pc.utf8_ltrim(plain_words, _LATIN)
        token_ids = encode_with_dedup(
            pa.concat_arrays([base_words, punctuation]), self._runs
        )
        return pc.binary_join_element_wise(
            token_ids[: len(words)], token_ids[len(words) :], b""
        )

    def _encode_run(self, word: bytes) -> bytes:
        text = as_text(word)
        if not text.islower() or text.strip(_LATIN):
            return self._encode_whole(text)
        # No normalization or pre-tokenization is needed, saving two thirds of the tokenizer's work.
        byte_level_text = (
            text
            if text.isascii()
            else word.decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        return pack_ids([token.id for token in self._tokenize(byte_level_text)])


def _supports_per_word_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


@kept_between_tasks
def text_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder for a tokenizer, reusing its word cache across tasks."""
    return TextEncoder(definition)
