"""Line splitting and language-agnostic line features for separating prose from low-quality text."""

import string

import numpy as np

from patentloom.llm.arrays import row_sums, offsets_to_row_indices, run_start_mask
from patentloom.llm.texts import Texts, shingle_sets, words_of

# Byte classes whose frequencies are used as features. All other bytes, mostly lowercase letters,
# fall into one additional class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_SENTENCE_TERMINATORS = np.frombuffer(b'.!?"', np.uint8)
_SHORT_WORD, _LONG_WORD = 3, 20

NUM_FEATURES = len(_BYTE_CLASSES) + 7


def split_lines(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts into lines, keeping newlines, and return them with each text's line offsets."""
    line_breaks = np.flatnonzero(texts.data == ord("\n")) + 1
    boundaries = np.union1d(line_breaks, texts.offsets)
    return Texts(texts.data, boundaries), np.searchsorted(boundaries, texts.offsets)


def line_features(lines: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's :data:`NUM_FEATURES` features (0 to about 1) and its total word bytes."""
    byte_to_class = np.full(256, len(_BYTE_CLASSES))
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    line_lengths = np.diff(lines.offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    flat_indices = (
        offsets_to_row_indices(lines.offsets) * num_classes + byte_to_class[lines.data]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(line_lengths) * num_classes
    ).reshape(-1, num_classes)

    words = words_of(lines)
    word_counts = np.diff(words.offsets)
    repeats_previous_word = ~run_start_mask(words.hashes)
    repeats_previous_word[words.offsets[:-1][word_counts > 0]] = False
    distinct_trigrams = np.diff(shingle_sets(words, 3)[1])
    last_indices = lines.offsets[1:] - 1
    last_indices -= (lines.data[last_indices] == ord("\n")) & (line_lengths > 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return row_sums(mask, words.offsets) / np.maximum(word_counts, 1)

    short_word_counts = row_sums(words.lengths <= _SHORT_WORD, words.offsets)
    features = np.column_stack(
        [
            np.sqrt(class_counts[:, :-1] / (line_lengths[:, None] + 10)),
            (short_word_counts + 1) / (word_counts + 3),
            word_fraction(words.lengths >= _LONG_WORD),
            word_fraction(repeats_previous_word),
            np.maximum(word_counts - 2 - distinct_trigrams, 0)
            / np.maximum(word_counts, 1),
            np.isin(lines.data[last_indices], _SENTENCE_TERMINATORS) / 4,
            np.log(line_lengths) / 16,
            np.ones(len(line_lengths)),
        ]
    )
    return features, row_sums(words.lengths, words.offsets)
