"""String normalization and display labels for coded values."""

from tillworks.domain import PAYMENT_NAMES
from tillworks.functions.expressions import translate

CATEGORY_LABEL_WIDTH = 20


def trim_lower(text: str) -> str:
    """Trim spaces and convert to lowercase, preserving tabs and accents."""
    return f"lower(trim({text}))"


def trim_upper(text: str) -> str:
    """Trim spaces and convert to uppercase, preserving tabs and accents."""
    return f"upper(trim({text}))"


def payment_label(payment_type: str) -> str:
    """Return the display name of a payment type; unknown types pass through unchanged."""
    return translate(payment_type, PAYMENT_NAMES, otherwise=payment_type)


def category_label(category: str) -> str:
    """A chart label: ``home_textiles`` becomes ``Home Textiles``; null or empty is ``Unknown``.

    Only ASCII letters that begin a word change, so ``initcap`` would not do: it lowers the rest
    of the word and starts words only after spaces.
    """
    segments = f"split(replace({category}, '_', ' '), '(?<=[^A-Za-z0-9])(?=[a-z])')"
    capitalised = (
        "if(left(p, 1) BETWEEN 'a' AND 'z', upper(left(p, 1)) || substr(p, 2), p)"
    )
    label = f"array_join(transform({segments}, p -> {capitalised}), '')"
    return f"if({category} <> '', left({label}, {CATEGORY_LABEL_WIDTH}), 'Unknown')"
