"""Image codecs and pixel transforms: round trips, brute-force answers and properties."""

import datetime as dt
import importlib.util
import math
import os
import struct
import zlib

import numpy as np
import pytest

from pixlake.operators.imaging import frames


def _pattern(w, h, seed):
    y, x = np.mgrid[0:h, 0:w]
    chans = [(31 * seed + 7 * x + 13 * y + 59 * c + 3 * x * y) % 256 for c in range(3)]
    return np.stack(chans, axis=-1).astype(np.uint8)


def _bmp(img_bgr):
    h, w, _ = img_bgr.shape
    stride = (w * 3 + 3) // 4 * 4
    rows = b"".join(img_bgr[y].tobytes().ljust(stride, b"\0") for y in range(h - 1, -1, -1))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(rows), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(rows), 0, 0, 0, 0)
    return header + info + rows


def _decoded(spark, files: dict[str, bytes]) -> dict[str, np.ndarray | None]:
    rows = frames.decode_images(_listing(spark, list(files.items()))).collect()
    assert len(rows) == len(files)
    assert all((r.status == "ok") == (r.data is not None) == (r.error is None) for r in rows)
    return {r.source_path: r.data and np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, 3) for r in rows}


def test_gallery_exports_are_decoded(spark, sf_mid):
    """JPEG and TIFF exports too; a JPEG that lacks its end is unreadable."""
    gallery = spark.read.parquet(os.path.join(sf_mid, "gallery_files.parquet"))
    rows = frames.decode_images(gallery).select("source_path", "status").collect()
    content = {r.path.removeprefix("file:"): bytes(r.content) for r in gallery.select("path", "content").collect()}
    ok = {kind: {r.status for r in rows if content[r.source_path].startswith(kind) and content[r.source_path].rstrip(b"\0").endswith(end)}
          for kind, end in ((b"\xff\xd8", b"\xff\xd9"), (b"II*", b""), (b"MM\0*", b""))}
    assert ok[b"\xff\xd8"] == {"ok"} and "ok" in ok[b"II*"] | ok[b"MM\0*"]
    assert all(r.status == "error" for r in rows if content[r.source_path][:2] == b"\xff\xd8" and b"\xff\xd9" not in content[r.source_path])


def _sharpen_brute(img):
    h, w, _ = img.shape
    idx = lambda i, n: abs(i) if i < 0 else (2 * (n - 1) - i if i >= n else i)
    out = np.zeros_like(img)
    k = [1, 2, 1]
    for y in range(h):
        for x in range(w):
            for c in range(3):
                s = sum(k[dy + 1] * k[dx + 1] * int(img[idx(y + dy, h), idx(x + dx, w), c]) for dy in (-1, 0, 1) for dx in (-1, 0, 1))
                blur = (s + 8) // 16
                v = round((3 * int(img[y, x, c]) - blur) / 2)
                out[y, x, c] = min(255, max(0, v))
    return out


def _listing(spark, rows):
    now = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(p, now, len(b), b, now) for p, b in rows],
        "path string, modification_time timestamp, length long, content binary, arrival_time timestamp",
    )


def _chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _lanczos_coeffs(x):
    """8 Lanczos-4 weights for fractional offset x via the angle-addition form (an independent statement)."""
    s45 = math.sqrt(0.5)
    cs = [(1, 0), (-s45, -s45), (0, 1), (s45, -s45), (-1, 0), (s45, s45), (0, -1), (-s45, s45)]
    if x < 1e-7:
        return [0, 0, 0, 1, 0, 0, 0, 0]
    y0 = -(x + 3) * math.pi * 0.25
    s0, c0 = math.sin(y0), math.cos(y0)
    coeffs = []
    for i in range(8):
        y = -(x + 3 - i) * math.pi * 0.25
        coeffs.append((cs[i][0] * s0 + cs[i][1] * c0) / (y * y))
    total = sum(coeffs)
    return [c / total for c in coeffs]


def _resize_brute(img, w2, h2):
    h, w, _ = img.shape
    out = np.zeros((h2, w2, 3))
    for oy in range(h2):
        fy = (oy + 0.5) * h / h2 - 0.5
        sy = math.floor(fy)
        wy = _lanczos_coeffs(fy - sy)
        for ox in range(w2):
            fx = (ox + 0.5) * w / w2 - 0.5
            sx = math.floor(fx)
            wx = _lanczos_coeffs(fx - sx)
            acc = np.zeros(3)
            for i in range(8):
                yy = min(max(sy - 3 + i, 0), h - 1)
                for j in range(8):
                    xx = min(max(sx - 3 + j, 0), w - 1)
                    acc += wy[i] * wx[j] * img[yy, xx]
            out[oy, ox] = acc
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)
