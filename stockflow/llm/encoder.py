"""Text encoding that matches the ``tokenizers`` library's ids, without adding special tokens."""

from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from stockflow.llm.arrays import (
    WordCache,
    split_texts,
    from_byte_buffer,
    counts_to_offsets,
    slices_by_weight,
    to_byte_buffer,
)

BYTES_PER_CALL = 4 << 10

# Leading UTF-8 bytes of all characters that may be whitespace.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PROBE_TEXT = "It's one of the 12.5 tests,  isn't it...\n\n Yes.\tÉté, e.g. a.b ( x ) 's 中文 \n end "


class Encoder:
    """A caching tokenizer, loaded once from a ``tokenizers`` JSON file and serialized to tasks.

    Most words in a corpus are repeats, so texts are split before each word and before a trailing
    comma or period, and each distinct segment is encoded once. Byte-level and word-level BPE never
    merge across these boundaries. A tokenizer that does so on a probe text is rejected.
    """

    def __init__(self, path: str | Path) -> None:
        self.tokenizer = Tokenizer.from_file(str(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.longest_added_token = max(map(len, added_tokens), default=0)
        self._memo = WordCache(self._encode_segments)
        if not self._survives_cutting(_PROBE_TEXT + " a ".join(added_tokens)):
            raise ValueError(f"{path} does not encode a text word by word")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and each text's offset into them."""
        data, offsets = to_byte_buffer(texts)
        return self._memo.concatenated(
            split_texts(data, offsets, _safe_split_mask(data))
        )

    def _survives_cutting(self, text: str) -> bool:
        """Return whether whole-text encoding, per-segment encoding and :meth:`encode` all agree."""
        data, offsets = to_byte_buffer(pa.array([text]))
        segments = split_texts(data, offsets, _safe_split_mask(data)).values.cast(
            pa.large_string()
        )
        segment_ids = self._encode_apart(segments).ids
        expected_ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return expected_ids == segment_ids == self.encode(pa.array([text]))[0].tolist()

    def _encode_apart(self, strings: pa.Array) -> Encoding:
        words = strings.to_pylist()
        return self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment.

        The library's per-string overhead exceeds the cost of a word's BPE merges, so segments are
        concatenated wherever their boundary is a safe split point. Each token is then assigned to
        the segment in which it ends.
        """
        data, offsets = to_byte_buffer(segments)
        byte_lengths = np.diff(offsets)
        char_offsets = counts_to_offsets(
            pc.utf8_length(segments.cast(pa.large_string())).to_numpy()
        )
        continues_run = _safe_split_mask(data)[offsets[:-1]] & (byte_lengths > 1)
        ids = [np.empty(0, np.uint32)]
        token_counts = np.zeros(len(segments), np.int64)
        for chunk in slices_by_weight(byte_lengths, BYTES_PER_CALL):
            continues_run[chunk.start] = False
            run_starts = chunk.start + np.flatnonzero(~continues_run[chunk])
            runs = from_byte_buffer(
                data, offsets[np.append(run_starts, chunk.stop)]
            ).cast(pa.large_string())
            encoding = self._encode_apart(runs)
            token_ends = np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
            token_ends += char_offsets[run_starts][
                np.array(encoding.word_ids, np.int64)
            ]
            segment_indices = np.searchsorted(char_offsets[1:][chunk], token_ends)
            ids.append(np.array(encoding.ids, np.uint32))
            token_counts[chunk] = np.bincount(
                segment_indices, minlength=chunk.stop - chunk.start
            )
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(token_counts), np.concatenate(ids)
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that precede a word and commas or periods after an ASCII letter."""
    mask = np.zeros(len(data), bool)
    mask[:-1] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]
    lowercased = data[:-1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    mask[1:] |= after_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return mask
