"""Subword tokenization with a public byte-pair encoding (BPE) vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tillstream.llm.words import Words, run_indices, run_starts, run_sums

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Runs of letters, digits and other characters are tokenized separately.
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load BPE ranks from a tiktoken file, defaulting to the one in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a rank file, or set TOKENIZER_DIR to a folder with {DEFAULT_RANKS_FILE}"
        )
    ranks_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )
    entries = map(bytes.split, ranks_file.read_bytes().splitlines())
    return {base64.b64decode(subword): int(rank) for subword, rank in entries}


class Subwords:
    """BPE tokenizer that prefixes words with a space. The highest id, ``end``, is end-of-text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.end = max(ranks.values()) + 1
        # No word contains this special token. Without one, tiktoken's search stops at every byte.
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={"\n": self.end},
        )
        self.opens_word = np.zeros(self.end + 1, bool)
        self.opens_word[
            [rank for subword, rank in ranks.items() if subword[:1] == b" "]
        ] = True

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words, returning the concatenated token ids and the token count per word."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        ids = self._encoding.encode_to_numpy(
            f" {joined}", disallowed_special=()
        ).astype(np.int32)
        return ids, np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts, returning the concatenated token ids and the token count per text."""
        return next(self.encode_in_parts(words, len(words.ids) + 1))

    def encode_in_parts(
        self, words: Words, part_words: int = 2**16
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode texts in chunks to limit memory use. Each distinct word is tokenized once."""
        split_indices = (
            np.flatnonzero(np.diff(run_starts(words.counts) // part_words)) + 1
        )
        return self.encode_between(words, split_indices)

    def encode_between(
        self, words: Words, split_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode texts in chunks, starting a new chunk at each text index in ``split_indices``."""
        vocab_tokens, vocab_lengths = self.spell(words.vocabulary)
        vocab_offsets = run_starts(vocab_lengths)
        text_offsets = run_starts(words.counts)
        for word_ids, word_counts in zip(
            np.split(words.ids, text_offsets[split_indices]),
            np.split(words.counts, split_indices),
        ):
            lengths = vocab_lengths.take(word_ids)
            token_ids = vocab_tokens.take(
                run_indices(vocab_offsets.take(word_ids), lengths)
            )
            token_counts = run_sums(lengths, word_counts)
            yield np.insert(
                token_ids, np.cumsum(token_counts), self.end
            ), token_counts + 1
