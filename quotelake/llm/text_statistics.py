"""Document-level text quality statistics for any language with whitespace-delimited words."""

import math
import operator
import unicodedata
from collections import Counter
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from quotelake.llm.frames import text_or_empty, with_computed_columns

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _CLASSES = range(6)
_PROSE_PUNCTUATION = ".,;:'\"()-?¿«»‘’“”–—。、，"
_SENTENCE_ENDS = (".", "?", "!", '"', "”", "。")
_SHORT_WORD_LENGTH = 3
# The type-token ratio drops as a text gets longer, so distinct words are counted per segment of this many words.
_SEGMENT_LENGTH = 200
_BMP_SIZE = 0x10000


class TextStatistics(NamedTuple):
    """Quality metrics for one text. Shares range from 0 to 1, and a metric is 0 when there is nothing to count."""

    log_words: float
    mean_word_length: float
    words_per_line: float
    short_word_share: float
    distinct_word_share: float
    vocabulary_growth: float
    top_word_share: float
    stutter_share: float
    distinct_line_share: float
    finished_line_share: float
    letter_share: float
    upper_case_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` struct column with the fields of `TextStatistics`."""
    fields = ", ".join(f"{name}: double" for name in TextStatistics._fields)
    classes = np.array(
        [_classify_character(chr(code_point)) for code_point in range(_BMP_SIZE)],
        np.uint8,
    )
    return with_computed_columns(
        docs,
        partial(_compute_statistics, classes),
        f"statistics struct<{fields}>",
        text_or_empty(),
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _compute_statistics(classes: np.ndarray, text: str) -> tuple[TextStatistics]:
    # Code points outside the BMP are clipped to the last lookup table entry, so they count as symbols.
    char_classes = classes.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    class_counts = np.bincount(char_classes, minlength=len(_CLASSES)).tolist()
    words = text.split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    num_distinct_words = sum(
        len(set(words[start : start + _SEGMENT_LENGTH]))
        for start in range(0, len(words), _SEGMENT_LENGTH)
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    num_letters = class_counts[_LOWER] + class_counts[_UPPER]
    num_chars = len(text) or 1
    num_words = len(words) or 1
    num_lines = len(lines) or 1
    statistics = TextStatistics(
        log_words=math.log1p(len(words)),
        mean_word_length=(len(text) - class_counts[_SPACE]) / num_words,
        words_per_line=len(words) / num_lines,
        short_word_share=np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH)
        / num_words,
        distinct_word_share=num_distinct_words / num_words,
        vocabulary_growth=math.log1p(len(word_counts)) / math.log1p(num_words),
        top_word_share=max(word_counts.values(), default=0) / num_words,
        stutter_share=sum(map(operator.eq, words, words[1:])) / num_words,
        distinct_line_share=len(set(lines)) / num_lines,
        finished_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / num_lines,
        letter_share=num_letters / num_chars,
        upper_case_share=class_counts[_UPPER] / (num_letters or 1),
        digit_share=class_counts[_DIGIT] / num_chars,
        punctuation_share=class_counts[_PUNCTUATION] / num_chars,
        symbol_share=class_counts[_SYMBOL] / num_chars,
    )
    return (statistics,)
