"""Per-task random walk probabilities, stored as a sparse account-by-candidate matrix."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_PARQUET_ENCODINGS = {
    "uid": "DELTA_BINARY_PACKED",
    "rec_uid": "BYTE_STREAM_SPLIT",
    "score": "BYTE_STREAM_SPLIT",
}


class Chances(NamedTuple):
    """A sparse score matrix in coordinate (COO) format: three equal-length arrays with 32-bit account ids."""

    uid: np.ndarray
    rec_uid: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Chances"]) -> "Chances":
        """Concatenate the entries of all parts and sort them by ``uid``."""
        combined = cls(*map(np.concatenate, zip(*parts, strict=True)))
        return combined.take(np.argsort(combined.uid, kind="stable"))

    @classmethod
    def unpacked(cls, payloads: pa.ChunkedArray) -> "Chances":
        """Deserialize one or more Parquet payloads into a single matrix sorted by ``uid``."""
        tables = (
            pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
            for payload in payloads
        )
        return cls.joined(
            cls(*(column.to_numpy() for column in table.columns)) for table in tables
        )

    def packed(self) -> bytes:
        """Serialize the entries losslessly to Parquet, which is much smaller to shuffle than individual rows."""
        table = pa.table(self._asdict())
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            use_dictionary=False,
            column_encoding=_PARQUET_ENCODINGS,
        )
        return sink.getvalue().to_pybytes()

    def take(self, indexer: np.ndarray) -> "Chances":
        """Select entries by index array or boolean mask."""
        return Chances(*(column[indexer] for column in self))

    def along(
        self, src_ids: np.ndarray, dst_ids: np.ndarray, weights: np.ndarray
    ) -> "Chances":
        """Propagate entries along each edge, scaled by its weight. Entries must be sorted by ``uid``."""
        starts = np.searchsorted(self.uid, src_ids)
        lengths = np.searchsorted(self.uid, src_ids, "right") - starts
        idx = np.arange(lengths.sum()) + np.repeat(
            starts + lengths - np.cumsum(lengths), lengths
        )
        return Chances(
            np.repeat(dst_ids, lengths),
            self.rec_uid[idx],
            self.score[idx] * np.repeat(weights, lengths),
        )

    def summed(self) -> "Chances":
        """Sum the scores per ``(uid, rec_uid)`` pair and return them sorted by pair."""
        pair_keys = self.uid.astype(np.int64) << 32 | self.rec_uid
        order = np.argsort(pair_keys, kind="stable")
        starts, _ = _find_key_runs(pair_keys[order])
        return self.take(order[starts])._replace(
            score=np.add.reduceat(self.score[order], starts)
        )

    def worth_keeping(self, floor: float, n_best: int) -> "Chances":
        """Prune to each account's top ``n_best`` entries, plus any that score at least ``floor``.

        Expects the output of ``summed``. Ties are broken by candidate id.
        """
        # A single sort on float32-rounded scores decides every entry except those tied at an account's cutoff.
        sort_keys = (self.uid.astype(np.int64) << 32) - self.score.astype(
            np.float32
        ).view(np.int32)
        sorted_keys, (starts, lengths) = np.sort(sort_keys), _find_key_runs(self.uid)
        last_keys = sorted_keys[starts + np.minimum(lengths, n_best) - 1]
        n_slots = n_best - (np.searchsorted(sorted_keys, last_keys) - starts)
        cutoffs = np.repeat(last_keys, lengths)
        tied = np.flatnonzero(sort_keys == cutoffs)
        tied = tied[np.lexsort((-self.score[tied], self.uid[tied]))]
        tie_starts, n_tied = _find_key_runs(self.uid[tied])
        keep_mask = (sort_keys < cutoffs) | (self.score >= floor)
        keep_mask[
            tied[np.arange(len(tied)) < np.repeat(tie_starts + n_slots, n_tied)]
        ] = True
        return self.take(keep_mask)


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys. Keys must be non-negative."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return starts, np.diff(starts, append=len(keys))
