"""Expressions for labels and flags that the source systems store as strings."""

from collections.abc import Mapping, Sequence

from stockloom.functions.sql import Scalar, literal

# Matches an escape sequence such as _x0020_, or any single character.
_LABEL_TOKEN = r"(?s)_x[0-9A-Fa-f]{4}_|."
# Matches an escape outside the surrogate range, since surrogates are not valid characters.
_CHARACTER_ESCAPE = r"^_x(?![Dd][89A-Fa-f])"


def recode(label: str, mapping: Mapping[str, Scalar], otherwise: str = "NULL") -> str:
    """Map a label to its value in `mapping`, falling back to the `otherwise` expression."""
    if not mapping:
        return otherwise
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {label} {branches} ELSE {otherwise} END"


def label_index(label: str, labels: Sequence[str]) -> str:
    """Return the zero-based index of a label in `labels`, or null if it is not found."""
    return recode(label, {name: index for index, name in enumerate(labels)})


def flag_to_label(flag: str, when_true: str, when_false: str) -> str:
    """Map the exact strings 'True' and 'False' to labels, and any other value to null."""
    return recode(flag, {"True": when_true, "False": when_false})


def unescape_spaces(label: str) -> str:
    """Replace _x0020_ escapes with spaces, leaving other escapes unchanged."""
    return f"replace({label}, '_x0020_', ' ')"


def decode_escapes(label: str) -> str:
    """Decode each _xHHHH_ escape to its character in a single left-to-right pass."""
    return f"""array_join(
        transform(
            regexp_extract_all({label}, {literal(_LABEL_TOKEN)}, 0),
            token -> if(
                token RLIKE {literal(_CHARACTER_ESCAPE)},
                decode(unhex(substring(token, 3, 4)), 'UTF-16BE'),
                token)),
        '')"""
