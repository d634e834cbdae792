"""Spark SQL expressions for parsing lines, tokens, numbers and file names consistently across text formats."""

# A cast also accepts ``1.5f``, ``nan``, hexadecimal and padding. Restricting the characters allows decimals only.
_DECIMAL_CHARACTERS = r"r'\A[-+.0123456789eE]*+\z'"


def normalize_line_endings(text: str) -> str:
    """Convert CRLF and CR to LF. Most files contain neither and skip the regular expression."""
    return (
        rf"if(contains({text}, '\r'), regexp_replace({text}, r'\r\n?', '\n'), {text})"
    )


def normalize_whitespace(text: str) -> str:
    """Replace all ASCII whitespace except line endings with spaces."""
    has_other_whitespace = " OR ".join(
        f"contains({text}, chr({ord(char)}))" for char in "\t\v\f"
    )
    return rf"if({has_other_whitespace}, regexp_replace({text}, r'[\t\x0B\f]', ' '), {text})"


def split_lines(text: str) -> str:
    """Split text into lines on LF, CRLF or CR."""
    return rf"split({normalize_line_endings(text)}, '\n')"


def tokens(line: str) -> str:
    """Tokenize a line that has been normalized with :func:`normalize_whitespace`."""
    return f"array_remove(split({line}, ' '), '')"


def trim(text: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return rf"btrim({text}, ' \t\n\r\u000B\u000C')"


def unquote(text: str) -> str:
    """Strip one pair of matching single or double quotes."""
    return rf"regexp_replace({text}, r'(?s)\A([\x22\x27])(.*)\1\z', '$2')"


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above all numbers."""
    return f"abs({value}) < double('inf')"


def finite_double(value: str) -> str:
    """Cast to a double, returning null unless the result is finite."""
    number = f"try_cast({value} AS DOUBLE)"
    return f"if({is_finite(number)}, {number}, NULL)"


def to_number(text: str) -> str:
    """Parse a finite decimal with optional sign, decimal point and exponent. Return null for any other text."""
    return f"if({text} RLIKE {_DECIMAL_CHARACTERS}, {finite_double(text)}, NULL)"


def to_numbers(token_array: str) -> str:
    """Cast an array of tokens to doubles in one step. Validate the result with :func:`all_numbers`."""
    return f"if(concat_ws('', {token_array}) RLIKE {_DECIMAL_CHARACTERS}, try_cast({token_array} AS ARRAY<DOUBLE>), NULL)"


def all_numbers(values: str) -> str:
    """Check that every token passed to :func:`to_numbers` was a finite decimal."""
    return f"(forall({values}, parsed -> {is_finite('parsed')}) IS TRUE)"


def first_non_number(token_array: str) -> str:
    return f"get(filter({token_array}, token -> {to_number('token')} IS NULL), 0)"


def to_count(text: str) -> str:
    """Parse one to nine ASCII digits as an integer. Return null for any other text."""
    return rf"if({text} RLIKE r'\A[0-9]{{1,9}}\z', try_cast({text} AS INT), NULL)"


def stem(file_name: str) -> str:
    """Strip the last extension from a file name."""
    return rf"regexp_replace({file_name}, r'\.[^.]*\z', '')"


def sanitize_path_segment(name: str) -> str:
    """Sanitize a name for use as one path segment. Safe names are kept; others get a hash suffix to avoid collisions."""
    slug = f"left(regexp_replace({name}, '[^A-Za-z0-9]', '-'), 60)"
    return rf"if({name} RLIKE r'\A[A-Za-z0-9][\w.-]{{0,119}}\z', {name}, concat({slug}, '~', md5({name})))"
