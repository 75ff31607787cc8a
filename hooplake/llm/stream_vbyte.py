"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): stores unsigned 32-bit integers in one to four bytes each.

Byte lengths are stored separately from the data, two bits per value, least significant bits first. Each control
byte determines which of the 16 bytes of four values are stored, and a 256-row lookup table maps it to a byte mask.
"""

import numpy as np

_WIDTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
STORED_BYTES = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4))
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, padded.view(np.uint8)[STORED_BYTES.take(control, axis=0).ravel()]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the control and data bytes and return the first ``count`` values."""
    is_stored = STORED_BYTES.take(control, axis=0).ravel()
    expanded = np.zeros(len(is_stored), np.uint8)
    expanded[is_stored] = data
    return expanded.view("<u4")[:count]
