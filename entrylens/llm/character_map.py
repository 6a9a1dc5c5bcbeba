"""SentencePiece normalization rules, such as NFKC, applied by longest match.

The tokenizers library reads the same rules but applies them per grapheme. That drops a combining mark after a
replaced letter and leaves decomposed Korean and Japanese uncomposed, so it would produce different token ids.
"""

import re
import struct
from functools import lru_cache

# A double-array trie unit is either a value or a node with a byte label and an end-of-rule flag.
_IS_VALUE = 1 << 31
_ENDS_RULE = 1 << 8
_LABEL = 1 << 31 | 0xFF

_SPACE = 0x20
_WORD = re.compile(rb" ?[^ ]+| ")
_CACHED_WORDS, _CACHED_WORD_BYTES = 1 << 17, 64


class CharacterMap:
    """Precompiled rules as serialized in a model file: the trie size, the trie, and null-terminated replacements."""

    def __init__(self, data: bytes) -> None:
        (trie_size,) = struct.unpack_from("<I", data)
        self._units = struct.unpack_from(f"<{trie_size // 4}I", data, 4)
        self._replacements = data[4 + trie_size :]
        self._bases = [
            node ^ _child_offset(unit) for node, unit in enumerate(self._units)
        ]
        internal_nodes = (
            node
            for node, unit in enumerate(self._units)
            if node and not unit & _IS_VALUE and _child_offset(unit)
        )
        self._by_word = all(
            self._child(node, _SPACE) is None for node in internal_nodes
        )
        self._cached = lru_cache(_CACHED_WORDS)(self._replaced)

    def apply(self, text: str) -> str:
        """Normalize the text from left to right, applying the longest matching rule at each position."""
        parts = _WORD.findall(text.encode()) if self._by_word else [text.encode()]
        normalized = (
            (
                self._cached(part)
                if len(part) <= _CACHED_WORD_BYTES
                else self._replaced(part)
            )
            for part in parts
        )
        return b"".join(normalized).decode()

    def _replaced(self, text: bytes) -> bytes:
        result, position = bytearray(), 0
        while position < len(text):
            replacement, position = self._longest_rule(text, position)
            result += replacement
        return bytes(result)

    def _longest_rule(self, text: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement and end offset of the longest match at `start`. An unmatched byte maps to itself."""
        longest_match = (text[start : start + 1], start + 1)
        node = 0
        for position in range(start, len(text)):
            if (node := self._child(node, text[position])) is None:
                break
            if self._units[node] & _ENDS_RULE:
                offset = self._units[self._bases[node]] ^ _IS_VALUE
                longest_match = (
                    self._replacements[offset : self._replacements.index(0, offset)],
                    position + 1,
                )
        return longest_match

    def _child(self, node: int, byte: int) -> int | None:
        child = self._bases[node] ^ byte
        return child if self._units[child] & _LABEL == byte else None


def _child_offset(unit: int) -> int:
    """Decode the offset of a node's children. If bit 9 is set, the stored offset is multiplied by 256."""
    return unit >> 10 << (8 if unit >> 9 & 1 else 0)
