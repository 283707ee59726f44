"""Executor-side steps of substring deduplication: splitting texts into pieces and comparing them.

A window is a substring of the minimum duplicate length. Its anchor is its minimizer: the position
with the lowest hash among its first few. Its core is the byte range covered by every window with
that anchor. Both depend only on the window's bytes. A piece is a run of consecutive windows with
the same anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from grantmill.llm.batches import (
    to_byte_buffer,
    chunks,
    factorize_rows,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from grantmill.llm.corpus import DOC_KEY
from grantmill.llm.suffix_sorting import build_permuted_lcp_array, build_suffix_array

SYMBOL_BYTES = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 16
_PIECES_PER_ARRAY = 500


@dataclass(frozen=True)
class Pieces:
    """Splits and compares texts using ``window``-byte windows and ``choices`` anchor candidates."""

    window: int
    choices: int

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per piece of each text, with hashes of its ``core`` and full ``content``.

        Consecutive identical pieces, as in periodic text, are collapsed into one row with the last
        piece's ``end``. ``copies`` is the run length multiplied by the text's own ``copies``.
        """
        for chunk in chunks(batches):
            data, offsets = to_byte_buffer(chunk["text"])
            if np.diff(offsets).max() < self.window:
                continue
            row, start, anchor, end = self._bounds(data, offsets)
            content_hashes = _hash_slices(data, start, end)
            run_starts = np.flatnonzero(
                run_start_mask(row) | run_start_mask(content_hashes)
            )
            run_lengths = np.diff(run_starts, append=len(row))
            row, start, anchor = row[run_starts], start[run_starts], anchor[run_starts]
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row) for name in DOC_KEY},
                    "core": _hash_slices(
                        data, anchor, anchor + self.window - self.choices + 1
                    ),
                    "content": content_hashes[run_starts],
                    "copies": run_lengths * chunk["copies"].to_numpy()[row],
                    "start": start - offsets[row],
                    "end": end[run_starts + run_lengths - 1] - offsets[row],
                    "length": end[run_starts] - start,
                    "anchor": anchor - start,
                }
            )

    @staticmethod
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per piece listed in ``wanted``, with the piece's bytes as ``text``."""
        for chunk in chunks(batches):
            data, offsets = to_byte_buffer(chunk["text"])
            pieces = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
            start = (
                offsets[pc.list_parent_indices(chunk["wanted"])]
                + pieces["start"].to_numpy()
            )
            texts = pa.array(
                _iter_slices(data, start, start + pieces["length"].to_numpy()),
                pa.binary(),
            )
            yield pieces.drop_columns(["start", "length"]).append_column("text", texts)

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the bytes before (``lead``) and after (``trail``) each piece's repeated windows.

        The input must be sorted by core. A piece is shorter than two windows, so its repeated
        windows cover one contiguous interval. Pieces with no repeated windows are omitted.
        """
        for pieces in rebatch_by_key(batches, "core", _PIECES_PER_ARRAY):
            data, offsets = to_byte_buffer(pieces["text"].combine_chunks())
            piece, start, class_ids = self._window_kinds(
                data, offsets, pieces["anchor"].to_numpy()
            )
            is_repeated = (
                np.bincount(class_ids, pieces["copies"].to_numpy()[piece])[class_ids]
                > 1
            )
            piece, start = piece[is_repeated], start[is_repeated]
            is_first = run_start_mask(piece)
            is_last, piece = np.roll(is_first, -1), piece[is_first]
            yield pa.record_batch(
                {
                    **{
                        name: pieces[name].to_numpy()[piece]
                        for name in ("core", "content")
                    },
                    "lead": start[is_first] - offsets[piece],
                    "trail": offsets[piece + 1] - start[is_last] - self.window,
                }
            )

    def _bounds(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row index, start, anchor and end of each piece in the concatenated texts."""
        n_windows = len(data) - self.window + 1
        anchors = np.concatenate(
            [
                self._anchors(
                    data, batch_start, min(_WINDOWS_PER_BATCH, n_windows - batch_start)
                )
                for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH)
            ]
        )
        is_piece_start = run_start_mask(anchors)
        is_piece_start[offsets[offsets < n_windows]] = True
        start = np.flatnonzero(is_piece_start)
        row = np.searchsorted(offsets, start, side="right") - 1
        end = np.minimum(
            np.append(start[1:], n_windows) + self.window - 1, offsets[row + 1]
        )
        valid = end - start >= self.window
        return (
            row[valid],
            start[valid],
            anchors[start[valid]].astype(np.int64),
            end[valid],
        )

    def _anchors(self, data: np.ndarray, start: int, n_windows: int) -> np.ndarray:
        """Find anchors with a sliding minimum over packed values (high: hash, low: position)."""
        n_positions = n_windows + self.choices - 1
        byte_ngrams = np.ndarray(n_positions, "<u8", data, start, strides=1)
        minima = byte_ngrams * _HASH_MULTIPLIER >> np.uint64(32) << np.uint64(32)
        minima |= np.arange(start, start + n_positions, dtype=np.uint64)
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.uint32)

    def _window_kinds(
        self, data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each window's piece index, start and a class ID shared only by identical windows.

        Symbols are aligned to the anchor, so identical windows split into the same symbols and fall
        in the same suffix-array interval. Only the leftover head and tail bytes can still differ.
        """
        lengths = np.diff(offsets)
        phase = anchors % SYMBOL_BYTES
        counts = (lengths - phase) // SYMBOL_BYTES
        origin = offsets[:-1] + phase - (np.cumsum(counts) - counts) * SYMBOL_BYTES
        symbol_starts = (
            np.repeat(origin, counts) + np.arange(counts.sum()) * SYMBOL_BYTES
        )
        symbols = factorize_rows(sliding_window_view(data, SYMBOL_BYTES)[symbol_starts])
        depth = (self.window + 1) // SYMBOL_BYTES - 1
        interval_ids = _assign_interval_ids(symbols.tolist(), depth)

        n_windows = lengths - self.window + 1
        piece = np.repeat(np.arange(len(lengths)), n_windows)
        start = concat_ranges(offsets[:-1], n_windows)
        head_length = (origin[piece] - start) % SYMBOL_BYTES
        middle_key = (
            interval_ids[(start + head_length - origin[piece]) // SYMBOL_BYTES]
            * SYMBOL_BYTES
            + head_length
        )
        edge_view = sliding_window_view(data, self.window - depth * SYMBOL_BYTES)
        in_head = np.tri(SYMBOL_BYTES, edge_view.shape[1], -1, bool)[head_length]
        edges = np.where(
            in_head, edge_view[start], edge_view[start + depth * SYMBOL_BYTES]
        )
        return (
            piece,
            start,
            factorize_rows(np.hstack([middle_key[:, None].view(np.uint8), edges])),
        )


def _assign_interval_ids(symbols: list[int], depth: int) -> np.ndarray:
    """Return suffix-array interval IDs by position, grouping on the first ``depth`` symbols."""
    suffix_array = build_suffix_array(symbols)
    plcp = np.array(build_permuted_lcp_array(symbols, suffix_array))
    suffix_array = np.array(suffix_array)
    interval_ids = np.empty(len(symbols), np.int64)
    interval_ids[suffix_array] = np.cumsum(plcp[suffix_array] < depth)
    return interval_ids


def _iter_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    buffer = data.tobytes()
    return (buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = map(xxh3_64_intdigest, _iter_slices(data, starts, ends))
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)
