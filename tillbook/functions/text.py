"""Normalize manually entered product names so that spelling variants compare equal.

Spark has no built-in Unicode normalization, but applying NFKD and dropping non-ASCII characters
works on each character independently. The mapping can therefore be precomputed and applied with
Spark's string functions, which keeps normalization within Spark's generated code.
"""

import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII codes 9-13 and 28-32.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "

# Latin-1, Latin Extended-A, combining accents and Latin ligatures cover nearly all point-of-sale input.
_COMMON_NON_ASCII_CHARS = "".join(
    map(chr, [*range(0x80, 0x180), *range(0x300, 0x370), *range(0xFB00, 0xFB07)])
)

# Higher Unicode planes contain only ideographs, tags and private-use characters.
_DECOMPOSABLE_CODES = range(0x80, 0x20000)

# A code point that Unicode reserves for internal use. It separates a name from a lookup table.
_LOOKUP_SENTINEL = "\uffff"


def normalize_text(name: str) -> str:
    """Normalize a Python string with the same rules that `fold_name` applies to a column."""
    return _ascii_part(name).lower().strip(WHITE_SPACE)


def fold_name(name: Column) -> Column:
    """Apply NFKD decomposition, drop non-ASCII characters, lowercase and trim whitespace.

    Inner spaces and nulls are preserved, and the result may be empty. ASCII names skip translation,
    and the more expensive full mapping is used only for names with uncommon characters.
    """
    fast_path = F.when(_is_ascii(name), name).otherwise(
        _translate(name, _COMMON_NON_ASCII_CHARS)
    )
    ascii_name = F.when(_is_ascii(fast_path), fast_path).otherwise(_to_ascii(name))
    return F.btrim(F.lower(ascii_name), F.lit(WHITE_SPACE))


def folds_to_empty(name: Column) -> Column:
    """Check whether a name normalizes to an empty string, short-circuiting on any visible ASCII character."""
    return F.when(name.rlike("[!-~]"), F.lit(False)).otherwise(fold_name(name) == "")


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def _ascii_part(text: str) -> str:
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))


@cache
def ascii_forms() -> dict[str, str]:
    """Map non-ASCII characters to the ASCII part of their decomposition, omitting those with none."""
    decomposable = filter(unicodedata.decomposition, map(chr, _DECOMPOSABLE_CODES))
    return {
        char: ascii_form for char in decomposable if (ascii_form := _ascii_part(char))
    }


def _translate(text: Column, chars: Iterable[str]) -> Column:
    """Replace the ``chars`` that map to a single ASCII character, and drop those with no ASCII form."""
    mapping = {char: ascii_forms().get(char, "") for char in chars}
    replacements = {
        char: ascii_form for char, ascii_form in mapping.items() if len(ascii_form) == 1
    }
    deletions = [char for char, ascii_form in mapping.items() if not ascii_form]
    return F.translate(
        text, "".join([*replacements, *deletions]), "".join(replacements.values())
    )


def _to_ascii(text: Column) -> Column:
    """Convert arbitrary text to ASCII.

    ``translate`` does not support the one-to-many replacements needed for ligatures and fractions.
    Instead, a lookup table of these characters, each followed by its expansion, is appended to the
    text. A smaller table is used if only common characters need expanding. A single regex then looks
    up the expansions and removes the table and all remaining non-ASCII characters.
    """
    entries = {
        char: char + ascii_form
        for char, ascii_form in ascii_forms().items()
        if len(ascii_form) > 1
    }
    common_lookup = "".join(
        entries[char] for char in _COMMON_NON_ASCII_CHARS if char in entries
    )
    needs_full_lookup = text.rlike(
        _build_char_class(entries.keys() - set(_COMMON_NON_ASCII_CHARS))
    )
    text_with_lookup = F.concat(
        _translate(text, [*ascii_forms(), _LOOKUP_SENTINEL]),
        F.lit(_LOOKUP_SENTINEL),
        F.when(needs_full_lookup, "".join(entries.values())).otherwise(common_lookup),
    )
    lookup_pattern = (
        rf"({_build_char_class(entries)})(?=[^{_LOOKUP_SENTINEL}]*+.*?\1(\p{{ASCII}}+))"
    )
    return F.regexp_replace(
        text_with_lookup,
        rf"(?s){_LOOKUP_SENTINEL}.*|{lookup_pattern}|\P{{ASCII}}",
        "$2",
    )


def _build_char_class(chars: Iterable[str]) -> str:
    """Build a regex character class for the given non-ASCII characters.

    Consecutive code points are collapsed into ranges because Java tests class members one at a time.
    """
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(chars)), lambda item: ord(item[1]) - item[0]
        )
    ]
    ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    return rf"(?=\P{{ASCII}})[{ranges}]"
