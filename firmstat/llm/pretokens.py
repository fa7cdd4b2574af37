"""Splitting text into pre-tokens at dictionary speed.

Byte-level tokenizers first cut a text into pre-tokens with a pattern and
encode each by itself.  Running the pattern over every character is the slow
part, while most words repeat.  :class:`WordCache` therefore cuts the text at
single blanks and line breaks, where the pattern always cuts too, looks up
each distinct word of a group of texts once, and remembers its packed ids.  Texts where that shortcut does
not hold (runs of white space) are cut by the pattern.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Contractions, words, numbers, other signs (each with one leading blank), white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(PATTERN)
_MARKS = frozenset(".,;:!?")
_CUT = "\x01"
_WORDS = pa.large_list(pa.large_string())
# Texts that the pattern has to cut: white space in a row, or at an end.
_SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
_ODD = rf"{_CUT}|{_SPACE}{_SPACE}|^{_SPACE}|{_SPACE}$"

# Words remembered per Python worker; about 200 bytes each.
CACHED_WORDS = 900_000
# Characters of text whose new words are encoded together.
GROUP_CHARS = 4_000_000
# Characters of text whose words are looked up together, at most, beside the last text.
LOOKUP_CHARS = 4 * GROUP_CHARS


def _is_letters(text: str) -> bool:
    """Whether the text is letters only, with or without a blank before them."""
    return text.isalpha() or (text[:1] == " " and text[1:].isalpha())


def split(text: str) -> list[str]:
    """The pre-tokens of a text."""
    if _is_letters(text):
        return [text]
    if text[-1:] in _MARKS and _is_letters(text[:-1]):
        return [text[:-1], text[-1]]
    return _SPLIT.findall(text)


def _cut(texts: list[str]) -> pa.LargeListArray:
    """The words of each text, each with the blank or line break before it."""
    marked = pa.array(texts, pa.large_string())
    for space in " \n":
        marked = pc.replace_substring(marked, space, _CUT + space)
    words = pc.split_pattern(marked, _CUT)
    return words.cast(_WORDS)


def _groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts, null as empty, in groups of about ``LOOKUP_CHARS`` characters."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= LOOKUP_CHARS:
            yield group
            group, chars = [], 0
    yield group


class WordCache:
    """Packed little-endian int32 ids of texts, by remembered words.

    ``encode`` gives the packed ids of many pre-tokens at once.  When more than
    ``limit`` words are kept, only those of the present group of texts stay, so
    frequent words are hardly ever forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = CACHED_WORDS):
        self._encode = encode
        self._known: dict[str, bytes] = {"": b""}
        self._limit = limit

    def ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The packed ids of each whole text; a null text counts as empty."""
        for group in _groups(texts):
            odd = pc.match_substring_regex(pa.array(group, pa.large_string()), _ODD).to_pylist()
            plain = self._joined(_cut([text for text, by_pattern in zip(group, odd) if not by_pattern]))
            others = self._joined(pa.array([split(text) for text, by_pattern in zip(group, odd) if by_pattern], _WORDS))
            yield from (next(others if by_pattern else plain) for by_pattern in odd)

    def _joined(self, words: pa.LargeListArray) -> Iterator[bytes]:
        """The packed ids of each list of words."""
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in distinct if word not in self._known])
        packed = [self._known[word] for word in distinct]
        if len(self._known) > self._limit:
            self._known = {"": b"", **dict(zip(distinct, packed))}
        ids = np.frombuffer(b"".join(packed), "<i4")
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        places = found.indices.to_numpy()
        # Each word's ids are taken from their place among those of the distinct words.
        ends = np.concatenate(([0], np.cumsum(sizes[places])))
        shifts = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
        joined = ids[np.repeat(shifts, sizes[places]) + np.arange(ends[-1])].tobytes()
        bounds = (4 * ends[words.offsets.to_numpy()]).tolist()
        return (joined[start:end] for start, end in zip(bounds, bounds[1:]))

    def _learn(self, words: list[str]) -> None:
        known = self._known
        whole = [word for word in words if _is_letters(word)]
        known.update(zip(whole, self._encode(whole)))
        cut = {word: split(word) for word in words if word not in known}
        pieces = {piece for parts in cut.values() for piece in parts}
        new = [piece for piece in pieces if piece not in known]
        packed = {piece: known[piece] for piece in pieces.difference(new)} | dict(zip(new, self._encode(new)))
        known.update((word, b"".join([packed[part] for part in parts])) for word, parts in cut.items())
