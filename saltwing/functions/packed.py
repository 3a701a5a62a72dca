"""Vectorised Arrow UDFs for decompressing payloads and decoding packed numeric arrays.

Spark has no built-in function for either operation.
"""

import binascii
import string
import sys
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_URL_SAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")
_NON_BASE64_BYTES = bytes(
    set(range(256)) - set(f"{string.ascii_letters}{string.digits}+/-_".encode())
)


def _inflate(payload: bytes) -> tuple[bytes | None, int, bool]:
    base64_data = payload.partition(b"=")[0].translate(
        _URL_SAFE_TO_STANDARD, _NON_BASE64_BYTES
    )
    if len(base64_data) % 4 == 1:
        base64_data = base64_data[:-1]
    compressed = binascii.a2b_base64(base64_data + b"==")
    decompressor = zlib.decompressobj()
    try:
        return (
            decompressor.decompress(compressed),
            len(compressed),
            bool(compressed) and not decompressor.eof,
        )
    except zlib.error:
        return None, len(compressed), False


def _inflate_batch(texts: pa.Array) -> pa.Array:
    result_type = pa.struct(
        [("data", pa.binary()), ("packed_bytes", pa.int32()), ("cut_short", pa.bool_())]
    )
    return pa.array(
        [_inflate(payload or b"") for payload in texts.to_pylist()], result_type
    )


def inflate(payload_text: Column) -> Column:
    """Decompress a base64-encoded zlib stream into struct(data, packed_bytes, cut_short).

    Base64 decoding is lenient: it stops at the first `=`, accepts the URL-safe alphabet and skips invalid characters.
    A truncated stream yields partial data and sets `cut_short`; a corrupt stream yields null `data`.
    """
    inflate_udf = F.arrow_udf(
        _inflate_batch, "struct<data: binary, packed_bytes: int, cut_short: boolean>"
    )
    return inflate_udf(payload_text.cast("binary"))


def _unpack_numbers(packed: Column, source_dtype: str, element_type: str) -> Column:
    item_size = np.dtype(source_dtype).itemsize
    target_dtype = {"int": np.int32, "float": np.float32}[element_type]

    def read_numbers(batch: pa.Array) -> pa.Array:
        trimmed_buffers = [
            data[: len(data) - len(data) % item_size]
            for data in batch.fill_null(b"").to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, trimmed_buffers)]) // item_size
        values = np.frombuffer(b"".join(trimmed_buffers), source_dtype).astype(
            target_dtype, copy=False
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), values, mask=pc.is_null(batch)
        )

    return F.arrow_udf(read_numbers, f"array<{element_type}>")(packed)


def int32_array(packed: Column) -> Column:
    """Decode bytes as little-endian signed 32-bit integers, ignoring an incomplete trailing value."""
    return _unpack_numbers(packed, "<i4", "int")


def float32_array(packed: Column) -> Column:
    """Decode bytes as little-endian 32-bit floats (including NaN and inf), ignoring an incomplete trailing value."""
    return _unpack_numbers(packed, "<f4", "float")


def uint8_array(packed: Column) -> Column:
    """Decode bytes as unsigned 8-bit integers."""
    return _unpack_numbers(packed, "u1", "int")


def uint16_array(packed: Column) -> Column:
    """Decode bytes as little-endian unsigned 16-bit integers, ignoring an incomplete trailing value."""
    return _unpack_numbers(packed, "<u2", "int")
