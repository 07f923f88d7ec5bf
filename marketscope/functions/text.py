"""Regex patterns, tokenization and composite keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketscope.functions.numeric import ColumnOrName, as_column

# An app id is two or more dot-separated segments that each start with a letter. Java's \w is ASCII. Possessive
# quantifiers stop a valid prefix of an invalid id from matching, and cannot overflow the stack on long input.
_APP_ID_PATTERN = r"[A-Za-z]\w*+(?:\.[A-Za-z]\w*+)++"
# The prefix of an app id in a store page: a details link, or an equals sign escaped inside a script.
_LINK_PREFIX_PATTERN = r"(?:/store/apps/details\?id=|\\u003d)"
# A Unicode word character: letter, number or underscore.
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"


def is_app_id(text: ColumnOrName) -> Column:
    """Return whether the entire string is a valid app id."""
    return as_column(text).rlike(rf"\A{_APP_ID_PATTERN}\z")


def extract_linked_app_ids(page: ColumnOrName) -> Column:
    """Extract the valid app ids that a page links to, in order of appearance and including duplicates."""
    return F.regexp_extract_all(
        page, F.lit(rf"{_LINK_PREFIX_PATTERN}({_APP_ID_PATTERN})(?!\.\w)"), 1
    )


def build_composite_key(*parts: ColumnOrName) -> Column:
    """Concatenate the parts with ``|``, treating nulls as empty strings."""
    return F.array_join(
        F.array(*[as_column(part).cast("string") for part in parts]), "|", ""
    )


def build_literal_pattern(literals: Sequence[str], whole_word: bool = False) -> str:
    """Build a regex that matches any of the literals, optionally only as whole words."""
    if not literals:
        return "(?!)"
    # Java tries every alternative at every position. A lookahead on character classes for the leading characters
    # rejects nearly all positions early.
    prefix_classes = "".join(
        f"[{''.join(map(re.escape, sorted(set(chars))))}]" for chars in zip(*literals)
    )
    alternation = f"(?:{'|'.join(map(re.escape, sorted(literals)))})"
    if whole_word:
        alternation = f"(?<!{WORD_CHAR_PATTERN}){alternation}(?!{WORD_CHAR_PATTERN})"
    return f"(?={prefix_classes}){alternation}"


def tokenize(
    text: ColumnOrName, min_length: int, stop_words: Sequence[str] = ()
) -> Column:
    """Extract lowercased a-z tokens of at least ``min_length`` letters, keeping duplicates and dropping stop words."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(f"[a-z]{{{min_length},}}"), 0)
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))
