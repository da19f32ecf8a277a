"""SQL expressions for parsing CSV text stored in a column.

`from_csv` maps fields by position to a fixed schema and tolerates malformed quoting. Delivered files each
have their own header and must be validated line by line, so they are parsed with these expressions instead.
"""

# Tokens that represent a missing value in delivered files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Skips an optional byte-order mark, then captures leading empty lines (group 1) and the header (group 2).
_HEADER_PATTERN = r"\A\x{FEFF}?+((?:\r?\n)*+)((?:[^\r\n]++|\r(?!\n))*+)"


def lines(text: str) -> str:
    """Split file contents on LF or CRLF, keeping empty lines."""
    return rf"split({text}, r'\r?\n')"


def extract_header_line(text: str) -> str:
    """Extract the first non-empty line, or null if there is none."""
    return f"nullif(regexp_extract({text}, r'{_HEADER_PATTERN}', 2), '')"


def header_line_no(text: str) -> str:
    return rf"regexp_count(regexp_extract({text}, r'{_HEADER_PATTERN}', 1), r'\n') + 1"


def fields(line: str) -> str:
    """Split a line into unquoted fields. Evaluates to null if the quoting is malformed."""
    unquote_expr = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN concat({line}, ',') RLIKE r'\A(?:{_FIELD_PATTERN},)++\z'
        THEN transform(regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),', 1), f -> {unquote_expr})
    END"""
