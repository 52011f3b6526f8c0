"""Vector-approximation files (VA-files): a block of integer vectors stored in both quantised and exact form.

``<name>.cells`` holds the ids, a cell index of a few bits per component, and the minimum and maximum value of
each cell. It is always read in full. ``<name>.vectors`` holds the exact vectors in the narrowest integer type
that fits, and is read page by page, only when the score bounds cannot rule out a vector.
"""

from __future__ import annotations

import io

import numpy as np

from tracklake.sources.task_files import TaskFileSystem

PAGE_BYTES = 1 << 16


def write_vector_file(
    path: str,
    files: TaskFileSystem,
    ids: np.ndarray,
    vectors: np.ndarray,
    cell_bits: int,
) -> None:
    """Write a VA-file with one row of ``vectors`` for each of the ``ids``."""
    fs, path = files.locate(path)
    dtype = np.min_scalar_type(-int(np.abs(vectors).max()) - 1).newbyteorder("<")
    cells, lows, highs = _quantise(vectors, 1 << cell_bits)
    bit_planes = np.packbits([cells >> bit & 1 for bit in range(cell_bits)], axis=2)
    approximations = io.BytesIO()
    np.savez(
        approximations,
        ids=ids,
        bit_planes=bit_planes,
        lows=lows.astype(dtype),
        highs=highs.astype(dtype),
    )
    for suffix, content in (
        ("vectors", vectors.astype(dtype).tobytes()),
        ("cells", approximations.getvalue()),
    ):
        with fs.open_output_stream(f"{path}.{suffix}") as stream:
            stream.write(content)


class VectorFile:
    """Reader for one block of vectors. Pages of exact vectors are loaded lazily and cached."""

    def __init__(self, path: str, files: TaskFileSystem, page_bytes: int = PAGE_BYTES):
        fs, path = files.locate(path)
        with fs.open_input_stream(f"{path}.cells") as stream:
            arrays = dict(np.load(io.BytesIO(stream.read())))
        self.ids = arrays["ids"]
        bit_planes = np.unpackbits(arrays["bit_planes"], axis=2, count=len(self.ids))
        cells = sum(plane << bit for bit, plane in enumerate(bit_planes))
        lows, highs = (
            np.take_along_axis(arrays[key].astype(float), cells, axis=1)
            for key in ("lows", "highs")
        )
        self._middles = (lows + highs) / 2
        # Cell half-widths, padded well beyond the floating-point rounding error of an inner product.
        self._reaches = (highs - lows) / 2 + 1e-9 * np.maximum(
            np.abs(lows), np.abs(highs)
        )

        self._exact = np.empty(cells.T.shape, arrays["lows"].dtype)
        self._page_rows = max(page_bytes // self._exact[0].nbytes, 1)
        self.fetched_pages = np.zeros((len(self.ids) - 1) // self._page_rows + 1, bool)
        self._file = fs.open_input_file(f"{path}.vectors")

    def __enter__(self) -> VectorFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def score_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product for each query (row) and vector (column)."""
        estimates = queries.astype(float) @ self._middles
        errors = np.abs(queries).astype(float) @ self._reaches
        return estimates - errors, estimates + errors

    def read(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the exact vectors at the given row indices."""
        pages = row_indices // self._page_rows
        for page in set(pages[~self.fetched_pages[pages]].tolist()):
            first_row = page * self._page_rows
            vectors = self._exact[first_row : first_row + self._page_rows]
            content = self._file.read_at(vectors.nbytes, first_row * vectors[0].nbytes)
            vectors[:] = np.frombuffer(content, vectors.dtype).reshape(vectors.shape)
            self.fetched_pages[page] = True
        return self._exact[row_indices].astype(np.int64)


def _quantise(
    vectors: np.ndarray, cell_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per dimension, each vector's cell index and the minimum and maximum value of each cell."""
    cells = np.empty(vectors.T.shape, np.uint8)
    lows, highs = np.empty((2, len(cells), cell_count), np.int64)
    for dimension, values in enumerate(vectors.T):
        sorted_values = np.sort(values)
        lows[dimension] = edges = sorted_values[
            np.arange(cell_count) * len(sorted_values) // cell_count
        ]
        highs[dimension] = sorted_values[
            np.append(np.searchsorted(sorted_values, edges[1:]), len(sorted_values)) - 1
        ]
        cells[dimension] = np.searchsorted(edges, values, side="right") - 1
    return cells, lows, highs
