"""SQL expressions that normalize user-entered team names and ids in the JVM."""

from functools import cache

from courtcast.functions.sql import string

# The code points with the Unicode White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)

# All cased scripts are in the first two Unicode planes.
_CASED_CODE_POINTS = range(0x20000)


def strip(text: str) -> str:
    return f"btrim({text}, {string(WHITE_SPACE)})"


def is_digits(text: str) -> str:
    return rf"({text} RLIKE r'\A[0-9]+\z')"


def casefold(text: str) -> str:
    """Apply full Unicode case folding, so that sharp s (U+00DF) matches ss and both forms of sigma match.

    No combination of `lower` and `upper` does this, so Python's case folding table is applied instead:
    `translate` handles single-character mappings, and a per-character map lookup handles the rare strings
    that need a multi-character expansion.
    """
    single_char, multi_char = _build_case_fold_maps()
    expansions = f"map_from_arrays(split('{','.join(multi_char)}', ','), split('{','.join(multi_char.values())}', ','))"
    expanded = f"array_join(transform(split({text}, ''), c -> coalesce({expansions}[c], c)), '')"
    # The lookbehind avoids testing ASCII characters against the large character class.
    needs_expansion = rf"{text} RLIKE r'\P{{ASCII}}(?<=[{''.join(multi_char)}])'"
    return f"translate(if({needs_expansion}, {expanded}, {text}), '{''.join(single_char)}', '{''.join(single_char.values())}')"


@cache
def _build_case_fold_maps() -> tuple[dict[str, str], dict[str, str]]:
    single_char, multi_char = {}, {}
    for char in map(chr, _CASED_CODE_POINTS):
        folded = char.casefold()
        if folded != char:
            (single_char if len(folded) == 1 else multi_char)[char] = folded
    return single_char, multi_char
