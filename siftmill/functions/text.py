"""Text cleaning and tokenization. Every function returns null for null input."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    call_function,
    concat,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    zip_with,
)

from siftmill.functions.literals import sql_string

# Character classes and patterns that define mentions, punctuation, whitespace and token boundaries.
USER_NAME = r"[\p{L}\p{N}_]*"
AMPERSAND_ENTITY = "&amp;"
PUNCTUATION = r"?!.;:,#@\-"
NON_ASCII = r"\x{80}-\x{10FFFF}"
ASCII_SPACE = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F "
UNICODE_SPACE = ASCII_SPACE + r"\x85\p{Z}"
STANDALONE_MARKS = r'()\[\]{}<>"$%&*'
CONTRACTIONS = "n't|'ll|'re|'ve|'s|'m|'d|'"
MARKS_EXCEPT_APOSTROPHE = r'!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~'

# Combines the four strip functions below into one pass: match a candidate character, then branch on it by lookbehind.
# Removing a mention can form a new "&amp;", but only when the mention directly precedes the semicolon.
_NOISE = f"[&{PUNCTUATION}{NON_ASCII}](?:(?<=@){USER_NAME}|(?<=&)amp(?:@{USER_NAME})*+;|(?<!&))"

Text = Column | str
# Splits text into an array of words. It must handle space-separated chunks independently, as all splitters here do.
Splitter = Callable[[Text], Column]


def _extract_matches(text: Text, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def strip_mentions(text: Text) -> Column:
    """Remove each ``@`` and the username that follows it, including inside email addresses."""
    return regexp_replace(text, f"@{USER_NAME}", "")


def strip_ampersand_entity(text: Text) -> Column:
    """Remove the literal ``&amp;``. Other HTML entities are left unchanged."""
    return replace(text, lit(AMPERSAND_ENTITY))


def strip_punctuation(text: Text) -> Column:
    """Remove sentence punctuation, ``#``, ``@`` and hyphens without inserting a space."""
    return regexp_replace(text, f"[{PUNCTUATION}]+", "")


def strip_non_ascii(text: Text) -> Column:
    """Remove every character above U+007F."""
    return regexp_replace(text, f"[{NON_ASCII}]+", "")


def split_words(text: Text) -> Column:
    """Split on Unicode whitespace. Blank text yields an empty array."""
    return _extract_matches(text, f"[^{UNICODE_SPACE}]+")


def drop_short_words(words: Text, min_length: int = 4) -> Column:
    """Drop words shorter than ``min_length`` characters."""
    return F.filter(words, lambda word: length(word) >= min_length)


def remove_stop_words(words: Text, stop_words: Collection[str]) -> Column:
    """Remove ``stop_words``, preserving the order and duplicates of the remaining words."""
    stop_words_sql = ", ".join(map(sql_string, stop_words))
    return call_function(
        "filter",
        words,
        expr(
            f"word -> word NOT IN ({stop_words_sql})"
            if stop_words_sql
            else "word -> true"
        ),
    )


def tokenize(text: Text) -> Column:
    """Tokenize space-separated text, emitting brackets, quotes and contraction suffixes as separate tokens."""
    word_char = f"[^ {STANDALONE_MARKS}]"
    without_apostrophe = f"[^ '{STANDALONE_MARKS}]++(?!')"
    before_contraction = f"{word_char}+?(?=(?:{CONTRACTIONS})?(?!{word_char}))"
    return _extract_matches(
        text, f"{without_apostrophe}|[{STANDALONE_MARKS}]|{before_contraction}"
    )


def split_at_marks(text: Text) -> Column:
    """Split on spaces and all ASCII punctuation except apostrophes, discarding the delimiters."""
    return _extract_matches(text, f"[^ {MARKS_EXCEPT_APOSTROPHE}]+")


def word_pairs(words: Text) -> Column:
    """Build bigrams by joining adjacent words with a space."""
    next_words = F.slice(words, 2, size(words))
    return array_compact(
        zip_with(words, next_words, lambda left, right: concat(left, lit(" "), right))
    )


@dataclass(frozen=True)
class TextCleaner:
    """Normalize raw text into lowercase ASCII words.

    Mentions are removed first, then ``&amp;``, then punctuation and non-ASCII characters; the order matters because
    each step removes characters that the previous step relies on. The length and stop word filters are applied last.
    With ``letters_only``, digits and the remaining symbols are also removed.
    """

    stop_words: Sequence[str] = ()
    min_length: int = 4
    letters_only: bool = False

    def words(self, text: Text) -> Column:
        """Return the cleaned words, preserving order and duplicates."""
        normalized = lower(regexp_replace(text, _NOISE, ""))
        if self.letters_only:
            normalized = regexp_replace(
                normalized, f"[^{ascii_lowercase}{ASCII_SPACE}]", ""
            )
        candidate_words = _extract_matches(
            normalized, f"[^{ASCII_SPACE}]{{{max(self.min_length, 1)},}}"
        )
        return remove_stop_words(
            candidate_words,
            [word for word in self.stop_words if len(word) >= self.min_length],
        )

    def text(self, text: Text) -> Column:
        """Return the cleaned words joined by single spaces."""
        return array_join(self.words(text), " ")

    def tokens(self, text: Text) -> Column:
        """Tokenize the cleaned text, splitting off brackets, quotes and contraction suffixes."""
        return tokenize(self.text(text))

    def terms(self, text: Text) -> Column:
        """Split the cleaned text on spaces and symbols to produce the terms for a word index."""
        return split_at_marks(self.text(text))
