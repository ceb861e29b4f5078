"""Whitespace normalisation, tokenization and capitalised phrase extraction."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName

# In free text, the four ASCII separator control characters also count as whitespace.
_TEXT_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"
_TEXT_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WORD_CHARACTERS = r"\p{L}\p{N}_"

# Words allowed inside a keyword phrase, but not at its start or end.
STOPWORDS = ("the", "of", "when", "in")


def split_literal(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator, preserving empty parts."""
    return F.split(text, re.escape(separator))


def split_part_literal(text: ColumnOrName, separator: str, part_num: int) -> Column:
    """Split on a literal separator and return part `part_num` (1-based), or "" if it is missing.

    Unlike Spark's `split_part`, this does not compile a regex for every row.
    """
    for _ in range(part_num - 1):
        prefix_length = F.length(F.substring_index(text, separator, 1))
        text = F.substr(text, prefix_length + (len(separator) + 1))
    return F.substring_index(text, separator, 1)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(_TEXT_SPACE_CHARACTERS))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of Unicode whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def _extract_character_runs(text: ColumnOrName, char_class: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[{char_class}]+"), 0)


def space_tokens(text: ColumnOrName) -> Column:
    """Split on ASCII spaces and drop empty tokens; other whitespace stays inside tokens."""
    return F.array_remove(F.split(text, " "), "")


def whitespace_tokens(text: ColumnOrName) -> Column:
    """Split the text into whitespace-delimited tokens."""
    return _extract_character_runs(text, "^" + _TEXT_SPACE)


def word_tokens(text: ColumnOrName) -> Column:
    """Extract tokens made of letters, numbers and underscores."""
    return _extract_character_runs(text, _WORD_CHARACTERS)


def word_tokens_with_apostrophes(text: ColumnOrName) -> Column:
    """Extract tokens of letters, numbers, underscores and apostrophes, so `don't` is one token."""
    return _extract_character_runs(text, _WORD_CHARACTERS + "'")


@dataclass(frozen=True)
class Tokenizer:
    """A function that tokenizes a stripped line, and a flag for lowercasing the tokens."""

    cut: Callable[[ColumnOrName], Column]
    lower_case: bool


TOKENIZERS = {
    "space": Tokenizer(space_tokens, lower_case=False),
    "regex": Tokenizer(word_tokens_with_apostrophes, lower_case=True),
    "whitespace": Tokenizer(whitespace_tokens, lower_case=True),
}


def _case_insensitive_pattern(word: str) -> str:
    return "".join(f"[{re.escape(letter.lower() + letter.upper())}]" for letter in word)


def capitalised_spans(
    text: ColumnOrName,
    stopwords: Iterable[str] = STOPWORDS,
    *,
    keep_trailing_stopwords: bool = False,
) -> Column:
    """Extract spans of two or more consecutive capitalised words.

    Stopwords and punctuation are allowed between the words; a full stop or any other word ends
    the span. All unbounded quantifiers are possessive, so matching takes linear time and
    constant stack space regardless of span length.
    """
    word_char = f"[{_WORD_CHARACTERS}]"
    separator = f"[^{_WORD_CHARACTERS}.]++"
    stopword = f"(?:{'|'.join(map(_case_insensitive_pattern, stopwords)) or '(?!)'})(?!{word_char})"
    # Java lookbehind counts UTF-16 code units, and a character may be a surrogate pair.
    capitalised = rf"(?=\p{{Lu}})(?<!{word_char}{{1,2}})(?!{stopword}){word_char}++"
    if keep_trailing_stopwords:
        continuation = f"{separator}(?:{stopword}|{capitalised})"
    else:
        continuation = f"(?:{separator}{stopword})*+{separator}{capitalised}"
    return F.regexp_extract_all(text, F.lit(f"{capitalised}(?:{continuation})++"), 0)


def words_only(span: ColumnOrName) -> Column:
    """Extract the word tokens and join them with single spaces."""
    return F.array_join(word_tokens(span), " ")
