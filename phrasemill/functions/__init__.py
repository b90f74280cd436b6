"""Column-level text functions."""

from phrasemill.functions.text import (
    HTML_MARKUP,
    clean_description,
    clean_text,
    concat_text,
    drop_non_ascii,
    flatten_newlines,
    keep_word,
    normalize_city,
    normalize_word,
    replace_commas,
    strip_html,
    strip_ws,
)

__all__ = [
    "HTML_MARKUP",
    "clean_description",
    "clean_text",
    "concat_text",
    "drop_non_ascii",
    "flatten_newlines",
    "keep_word",
    "normalize_city",
    "normalize_word",
    "replace_commas",
    "strip_html",
    "strip_ws",
]
