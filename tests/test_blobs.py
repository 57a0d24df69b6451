"""Per-row file writes and the lossless image encoding."""

import os
import struct
import zlib

import numpy as np

from roadlens.sources.blobs import encode_images, png_bytes, write_blobs


def decode_png(data: bytes):
    """A minimal PNG reader for 8-bit images written with filter type 0."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    pos, idat, header = 8, b"", None
    while pos < len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:pos + 12 + length])
        assert crc == zlib.crc32(kind + body)
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat += body
        pos += 12 + length
    width, height, depth, color, *_ = header
    channels = 3 if color == 2 else 1
    raw = np.frombuffer(zlib.decompress(idat), np.uint8).reshape(height, 1 + width * channels)
    assert (raw[:, 0] == 0).all()
    return raw[:, 1:].reshape(height, width, channels)


def test_png_round_trip_turns_bgr_into_rgb():
    h, w = 5, 7
    bgr = np.random.default_rng(3).integers(0, 256, (h, w, 3), dtype=np.uint8)
    rgb = decode_png(png_bytes(bgr.tobytes(), h, w, 3))
    assert (rgb == bgr[:, :, ::-1]).all()
    grey = np.arange(h * w, dtype=np.uint8).reshape(h, w, 1)
    assert (decode_png(png_bytes(grey.tobytes(), h, w, 1)) == grey).all()


def test_write_blobs_reports_each_row(spark, scratch):
    blocker = f"{scratch}/blocked"
    with open(blocker, "w") as fh:
        fh.write("a file where a folder is needed")
    rows = spark.createDataFrame(
        [("a/one.bin", b"\x01\x02"), ("blocked/two.bin", b"\x03"), ("none.bin", None)],
        "path string, payload binary",
    )
    out = {r.path: (r.bytes, r.error) for r in write_blobs(rows, scratch).collect()}
    assert out["a/one.bin"] == (2, None)
    assert out["blocked/two.bin"][0] is None and out["blocked/two.bin"][1]
    assert out["none.bin"] == (None, "nothing_to_write")
    with open(f"{scratch}/a/one.bin", "rb") as fh:
        assert fh.read() == b"\x01\x02"


def test_encode_and_write_images(spark, scratch):
    h, w = 3, 4
    pixels = bytes(range(h * w * 3))
    frames = spark.createDataFrame([("img/f.jpg", h, w, 3, pixels)],
                                   "path string, height int, width int, channels int, pixels binary")
    written = write_blobs(encode_images(frames, "path"), scratch).collect()
    assert [r.error for r in written] == [None]
    with open(os.path.join(scratch, "img/f.jpg"), "rb") as fh:
        img = decode_png(fh.read())
    assert (img == np.frombuffer(pixels, np.uint8).reshape(h, w, 3)[:, :, ::-1]).all()


def test_paths_cannot_leave_the_output_folder(spark, scratch):
    rows = spark.createDataFrame(
        [("../escape.bin", b"x"), ("/abs/escape.bin", b"x"), ("a/../../escape.bin", b"x"),
         ("c:/escape.bin", b"x"), ("ok/inside.bin", b"x")],
        "path string, payload binary",
    )
    out = {r.path: r.error for r in write_blobs(rows, f"{scratch}/out").collect()}
    assert out == {"../escape.bin": "unsafe_path", "/abs/escape.bin": "unsafe_path",
                   "a/../../escape.bin": "unsafe_path", "c:/escape.bin": "unsafe_path",
                   "ok/inside.bin": None}
    assert not os.path.exists(f"{scratch}/escape.bin")
