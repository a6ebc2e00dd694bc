"""Column expressions and small per-row helpers shared by the operators."""

from grackle.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TOKEN_SEPARATORS,
    control_trim,
    tokens,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "TOKEN_SEPARATORS",
    "control_trim",
    "tokens",
]
