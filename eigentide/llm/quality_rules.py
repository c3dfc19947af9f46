"""Line-level quality filtering: remove low-quality lines and reject documents that lose too much text as a result.

The line rules are inspired by those of C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.llm.batches import (
    Columns,
    add_computed_columns,
    to_list_array,
    lengths_to_offsets,
    unpack_binary,
)
from eigentide.llm.words import Words, split_words, window_codes

SYMBOLS = b"#*$%&|<>"

# Sentence-ending punctuation in Latin, Chinese, Arabic and Indic scripts, and separators between menu items.
SENTENCE_END_PATTERN = "[.!?…。！？؟।]"
MENU_SEPARATORS = ("|", ">", ">>", "»", "›", "•", "·", "/")

# Site navigation text (matched as a whole line), and phrases from legal and technical notices.
NAVIGATION_PATTERN = (
    r"^\W*(home|menu|search|log ?in|sign (in|up)|next( page)?|previous( page)?|back to top|read more|click here"
    r"|skip to (main )?content|share (this|on \w+)|(https?://|www\.)\S+)\W*$"
)
BOILERPLATE_PATTERN = (
    r"all rights reserved|©|copyright (\(c\) )?\d{4}|(licensed|released) under|privacy policy|terms of (use|service)"
    r"|cookie (policy|settings)|(uses?|accept( all)?) cookies|enable javascript|subscribe to our|lorem ipsum"
)

_RESULT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, n_punctuation_lines bigint, n_navigation_lines bigint,
    n_boilerplate_lines bigint, lost_share double, clean_text string"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. The ``*_share`` fields are fractions of non-whitespace characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_symbol_share: float = 0.15
    max_notice_words: int = 25
    min_repeated_line_words: int = 5


def clean_lines(
    documents: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add ``clean_text`` (``text`` with failing lines removed), a ``kept`` flag, and the underlying quality metrics.

    A non-blank line is removed by the first of these rules that it fails:

    - navigation: it is a menu of short items, a bare URL, or a phrase such as "Back to top";
    - boilerplate: it is a short legal or technical notice, or duplicates an earlier line of several words;
    - punctuation: it has no sentence-ending punctuation, a high symbol ratio, or more ! and ? than words.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in repeated trigrams)
    describe the original text. ``base_failed`` flags texts with too few words or too many repeated words. Other
    texts are kept unless their ``lost_share`` is too high; a text exactly at a threshold passes.

    A null or empty text has all-zero metrics and is not kept; null stays null. Each row is evaluated independently,
    regardless of length. Other columns pass through unless overwritten by a result column of the same name.
    """
    return add_computed_columns(
        documents, partial(_evaluate_rules, rules), _RESULT_SCHEMA
    )


def clean_and_filter_documents(
    documents: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the documents kept by ``clean_lines``, with ``text`` cleaned and all other columns unchanged."""

    def clean_batch(texts: pa.Array) -> Columns:
        result = _evaluate_rules(rules, texts)
        return {"text": pc.if_else(result["kept"], result["clean_text"], None)}

    filtered_docs = add_computed_columns(documents, clean_batch, "text string").where(
        F.col("text").isNotNull()
    )
    return filtered_docs.to(documents.schema.toNullable())


def _evaluate_rules(rules: QualityThresholds, texts: pa.Array) -> Columns:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    words = split_words(lines)
    words_per_line = np.bincount(words.owners, minlength=len(lines))
    chars_per_line = _sum_per_line(words, pc.utf8_length(words.vocabulary), len(lines))
    symbols_per_line = _count_bytes(lines, SYMBOLS)
    dedup_keys = (
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = pd.Index(dedup_keys).duplicated() & (words_per_line > 0)

    is_navigation = _is_navigation(lines, words, words_per_line)
    is_notice = _matches_pattern(
        lines, BOILERPLATE_PATTERN, words_per_line <= rules.max_notice_words
    )
    is_boilerplate = ~is_navigation & (
        is_notice | (is_duplicate & (words_per_line >= rules.min_repeated_line_words))
    )
    lacks_sentence_end = (words_per_line > 0) & ~_matches_pattern(
        lines, SENTENCE_END_PATTERN, words_per_line > 0
    )
    has_excess_symbols = symbols_per_line > np.maximum(
        2, rules.max_symbol_share * chars_per_line
    )
    has_excess_punctuation = _count_bytes(lines, b"!?") > np.maximum(3, words_per_line)
    fails_punctuation = (
        ~is_navigation
        & ~is_boilerplate
        & (lacks_sentence_end | has_excess_symbols | has_excess_punctuation)
    )
    is_removed = is_navigation | is_boilerplate | fails_punctuation

    n_words = sum_per_text(words_per_line)
    word_chars = sum_per_text(chars_per_line)
    n_repeat_words = _count_repeated_words(
        words._replace(owners=text_indices[words.owners]), len(texts)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = sum_per_text(chars_per_line * is_removed) / np.maximum(word_chars, 1)
    remaining_lines = to_list_array(
        lines.filter(~is_removed), lengths_to_offsets(sum_per_text(~is_removed))
    )
    return dict(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=sum_per_text(symbols_per_line),
        n_dup_lines=sum_per_text(is_duplicate),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (n_words > 0) & (lost_share <= rules.max_lost_share),
        n_punctuation_lines=sum_per_text(fails_punctuation),
        n_navigation_lines=sum_per_text(is_navigation),
        n_boilerplate_lines=sum_per_text(is_boilerplate),
        lost_share=lost_share,
        clean_text=pc.if_else(
            texts.is_valid(),
            pc.binary_join(remaining_lines, pa.scalar("\n", lines.type)),
            None,
        ),
    )


def _is_navigation(
    lines: pa.Array, words: Words, words_per_line: np.ndarray
) -> np.ndarray:
    n_separators = _sum_per_line(
        words, pc.is_in(words.vocabulary, pa.array(MENU_SEPARATORS)), len(lines)
    )
    is_menu = (n_separators >= 2) & (
        words_per_line - n_separators <= 3 * (n_separators + 1)
    )
    return is_menu | _matches_pattern(lines, NAVIGATION_PATTERN, words_per_line <= 6)


def _count_repeated_words(words: Words, n_texts: int) -> np.ndarray:
    starts, codes = window_codes(words, 3)
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    in_repeated_trigram = np.zeros(len(words.ids), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[in_repeated_trigram], minlength=n_texts)


def _sum_per_line(
    words: Words, values_by_word_id: pa.Array, n_lines: int
) -> np.ndarray:
    return np.bincount(
        words.owners, np.asarray(values_by_word_id, np.float64)[words.ids], n_lines
    )


def _count_bytes(lines: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = unpack_binary(lines)
    is_target = data.tobytes().translate(
        bytes(byte in target_bytes for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(is_target, bool)), offsets)
    )


def _matches_pattern(lines: pa.Array, pattern: str, mask: np.ndarray) -> np.ndarray:
    matches = np.zeros(len(lines), bool)
    matches[mask] = pc.match_substring_regex(
        lines.filter(mask), pattern, ignore_case=True
    )
    return matches
