"""Pre-tokenization for byte-level BPE: split text into the pieces within which merges apply.

Token ids depend on which characters count as letters and numbers. These classes are pinned to
Unicode 16.0 to match the tokenizers library, although ``regex`` supports later versions.
"""

import re
import sys
from functools import cache

import regex

# Code points of the letters and numbers that Unicode added after version 16.0.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_BASIC_PLANE = 0x10000
_BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")
_LETTER_OR_NUMBER = regex.compile(r"[\p{L}\p{N}]")


def pretokenize(text: str) -> list[str]:
    """Split text losslessly into contractions and runs of letters, numbers, symbols or whitespace.

    A character class within the Basic Multilingual Plane compiles to a bitmap, which is several
    times faster than the range list the other planes need. Emoji are not letters, so they can
    still use the fast path.
    """
    if not text.isascii() and _LETTER_OR_NUMBER.search(
        "".join(_BEYOND_BASIC_PLANE.findall(text))
    ):
        return _compile_piece_pattern(sys.maxunicode + 1).findall(text)
    return _compile_piece_pattern(_BASIC_PLANE).findall(text)


@cache
def _compile_piece_pattern(code_points: int) -> re.Pattern[str]:
    """Compile the pre-tokenizer regex, treating code points >= ``code_points`` as symbols."""
    supported_ranges, start = [], 0
    for span in _NEWER_UNICODE_RANGES.split():
        first, _, last = span.partition("-")
        supported_ranges.append(range(start, min(int(first, 16), code_points)))
        start = int(last or first, 16) + 1
    segments = [
        "".join(map(chr, span))
        for span in (*supported_ranges, range(start, code_points))
    ]

    def build_char_class(prop: str) -> str:
        runs = (
            run
            for segment in segments
            for run in regex.findall(rf"\p{{{prop}}}+", segment)
        )
        return "".join(f"{run[0]}-{run[-1]}" for run in runs)

    letter, number, space = map(build_char_class, ("L", "N", "White_Space"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )
