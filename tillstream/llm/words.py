"""Word tokenization and rolling hashes for batches of texts, using flat NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: word ``i`` is ``vocabulary[ids[i]]``, from text ``owners[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        if not non_empty.all():
            tokens = tokens.filter(non_empty)
            text_indices = text_indices[non_empty]
        encoded = tokens.dictionary_encode()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.ids))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return run_sums(values, self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


class RollingHash:
    """Polynomial rolling hash over 64-bit values that hashes any window in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_ODD_BASE, len(values)), out=self._sums[1:])
        self._shift_back = _powers(pow(_ODD_BASE, -1, 2**64), len(values))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._shift_back[
            starts
        ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective mixer of 64-bit integers with pseudorandom output."""
    mixed = values.astype(np.uint64) + np.uint64(_ODD_BASE)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all runs."""
    indices = np.repeat(starts - run_starts(lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of values using a 64-bit dtype. Empty runs sum to 0."""
    dtype = {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, np.int64)
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_starts(lengths)[non_empty], dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run of values."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def pack_by_range(range_ids: np.ndarray, columns: dict) -> pa.RecordBatch:
    """Pack values into one row of lists per ``range``, as lists shuffle much faster than rows."""
    order = np.argsort(range_ids)
    unique_ids, lengths = np.unique_counts(range_ids)
    lists = {
        name: to_list_array(values.take(order), lengths)
        for name, values in columns.items()
    }
    return pa.record_batch({"range": unique_ids.astype(np.int64)} | lists)
