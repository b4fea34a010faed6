"""Pack unsigned integer arrays into compact binary cells of a Spark table.

Each cell uses only as many bytes per value as the largest value needs, and Spark transfers it as a
single value rather than element by element.
"""

import numpy as np
import pyarrow as pa

from lapwise.llm.arrays import bounds_of
from lapwise.llm.text import load_bytes, utf8_buffers

PACKED_TYPE = pa.struct({"width": pa.int8(), "data": pa.binary()})
# Parquet write options for tables with a few very large cells.
LARGE_CELL_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def pack(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Pack ``values`` into one cell per entry in ``lengths``, or a single cell by default."""
    values = np.ascontiguousarray(values, "<u8")
    lengths = [len(values)] if lengths is None else lengths
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    low_bytes = np.ndarray(len(values), f"V{width}", values, strides=(8,))
    buffers = [
        None,
        pa.py_buffer(bounds_of(lengths) * width),
        pa.py_buffer(low_bytes.tobytes()),
    ]
    data = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    widths = pa.array(np.full(len(lengths), width, np.int8))
    return pa.StructArray.from_arrays([widths, data], fields=list(PACKED_TYPE))


def unpack(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack all cells into one flat array of signed 64-bit integers."""
    cells = _combine_chunks(cells)
    data, _ = utf8_buffers(cells.field("data"))
    widths = np.repeat(cells.field("width").to_numpy(), cell_lengths(cells))
    return load_bytes(data, bounds_of(widths)[:-1], widths).view(np.int64)


def cell_lengths(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of values in each cell."""
    cells = _combine_chunks(cells)
    return (
        np.diff(utf8_buffers(cells.field("data"))[1]) // cells.field("width").to_numpy()
    )


def _combine_chunks(cells: pa.Array | pa.ChunkedArray) -> pa.Array:
    return cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
