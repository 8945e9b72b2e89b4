"""Frame images through the scan, a supplied ONNX model and the detection operator."""

import datetime as dt
import os
import struct
import zlib

import numpy as np
import pytest

from roadflow.operators.inference import OnnxDetector, RectangleDetector, detect_objects, onnx_detector
from roadflow.plans import capture
from roadflow.schemas import FRAME_IMAGES
from roadflow.sources.frames import frame_table, scan_frames, scan_pictures
from roadflow.sources.pictures import png_pixels
from tests.onnx_graph import detector_model


def png(pixels: np.ndarray) -> bytes:
    h, w, _ = pixels.shape
    raw = b"".join(b"\x00" + pixels[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_onnx_detector_scales_boxes(scratch):
    path = f"{scratch}/model.onnx"
    with open(path, "wb") as f:
        f.write(detector_model())
    det = OnnxDetector(path, input_size=(8, 8))
    image = np.zeros((16, 32, 3), dtype=np.uint8)
    image[2:6, 4:12] = (0, 0, 255)
    (cls, score, x1, y1, x2, y2), = list(det(image))
    assert cls == 2 and abs(score - 1.0) < 1e-6 and (x1, y1, x2, y2) == (4.0, 4.0, 12.0, 8.0)
    assert list(det(np.zeros((16, 32, 3), dtype=np.uint8))) == []


def test_frames_flow_through_a_supplied_model(spark, scratch):
    model = f"{scratch}/model.onnx"
    with open(model, "wb") as f:
        f.write(detector_model())
    for frame_no, level in ((1, 40), (2, 200), (3, 0)):
        folder = f"{scratch}/clips/cam_a/7"
        os.makedirs(folder, exist_ok=True)
        # Made-up frames: flat images of one grey level.
        with open(f"{folder}/{frame_no:07d}_{1742976000000 + frame_no * 100}.png", "wb") as f:
            f.write(png(np.full((12, 16, 3), level, dtype=np.uint8)))
    for name, data in (("stray.png", png(np.zeros((2, 2, 3)))), ("0000004_1742976000400.png", b"no picture")):
        with open(f"{scratch}/clips/cam_a/7/{name}", "wb") as f:
            f.write(data)
    frames = scan_frames(spark, f"{scratch}/clips")
    assert sorted(r.problem for r in frames.where("problem is not null").collect()) == ["damaged", "name"]
    meta = sorted(tuple(r) for r in frame_table(frames).where("problem is null").select("camera_id", "session_id", "frame_no", "width").collect())
    assert meta == [("cam_a", 7, 1, 16), ("cam_a", 7, 2, 16), ("cam_a", 7, 3, 16)]
    boxes = detect_objects(frames, onnx_detector(model, input_size=(4, 4), score_threshold=0.1)).collect()
    got = sorted((r.frame_no, round(r.confidence, 3)) for r in boxes)
    assert got == [(1, round(40 / 255, 3)), (2, round(200 / 255, 3))]


def grey_png(pixels: np.ndarray, filters: list[int]) -> bytes:
    """A grey PNG whose rows use the given filters in turn."""
    out, above = b"", np.zeros(pixels.shape[1], int)
    for y, row in enumerate(pixels.astype(int)):
        left, corner = np.append(0, row[:-1]), np.append(0, above[:-1])
        near = np.abs(np.stack([above - corner, left - corner, left + above - 2 * corner]))
        paeth = np.choose(near.argmin(0), [left, above, corner])
        kind = filters[y % len(filters)]
        out += bytes([kind]) + ((row - [0 * row, left, above, (left + above) // 2, paeth][kind]) % 256).astype(np.uint8).tobytes()
        above = row
    chunks = [(b"IHDR", struct.pack(">IIBBBBB", pixels.shape[1], len(pixels), 8, 0, 0, 0, 0)), (b"IDAT", zlib.compress(out)), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(struct.pack(">I", len(d)) + k + d + struct.pack(">I", zlib.crc32(k + d)) for k, d in chunks)


def test_every_png_filter_is_undone():
    pixels = np.random.default_rng(1).integers(0, 256, (20, 31))
    assert (png_pixels(grey_png(pixels, [0, 1, 2, 3, 4]))[:, :, 0] == pixels).all()
    assert png_pixels(png(np.full((2, 3, 3), (1, 2, 3)))).tolist() == [[[3, 2, 1]] * 3] * 2
    whole = grey_png(pixels, [0])
    for broken in (b"", whole[:-4], whole[:60], whole[:50] + b"x" + whole[51:], b"GIF89a"):
        with pytest.raises(ValueError, match="PNG"):
            png_pixels(broken)


def test_planted_rectangles_become_boxes_tracks_and_log_rows(spark, scratch):
    # Made-up clip: a parked car, a truck that drives past, and a person at the edge.
    start, rows, planted = dt.datetime(2025, 3, 8, 10, 0, 0), [], set()
    for no in range(1, 61):
        boxes = [(2, 5, 3, 21, 11), (7, 2 * no, 30, 2 * no + 25, 42), (0, 156, 80, 160, 90)][: 3 if no > 30 else 2]
        image = np.full((90, 160), 45)
        for kind, x1, y1, x2, y2 in boxes:
            image[y1:y2, x1:x2] = 100 + 10 * kind
        data = None if no == 7 else grey_png(image, [no % 5])[: 80 if no == 8 else None]
        planted |= {(no, k, x1, y1, min(160, x2), y2) for k, x1, y1, x2, y2 in boxes if no not in (7, 8)}
        rows += [("cam", 5, no, start + dt.timedelta(seconds=0.5 * no), data)] * (2 if no == 9 else 1)
    images = spark.createDataFrame(rows, FRAME_IMAGES).repartition(3)
    found = detect_objects(images, RectangleDetector).collect()
    assert sorted((r.frame_no, r.class_id, *map(int, r.bbox)) for r in found) == sorted(planted)
    assert {(r.frame_no, r.problem) for r in scan_pictures(images).collect() if r.problem} == {(7, "missing"), (8, "damaged")}
    snaps = capture.capture_to_log(spark, images, RectangleDetector, f"{scratch}/out").orderBy("timestamp").collect()
    assert [(r.car, r.truck, r.person, r.total) for r in snaps] == [(1, 1, 0, 2), (1, 1, 1, 2), (1, 1, 1, 2), (1, 1, 1, 2)]
    assert spark.read.parquet(f"{scratch}/out/unreadable").count() == 2


def test_stored_pictures(spark, odd):
    scanned, boxes = capture.frame_scan(spark, odd), capture.detect_objects(spark, odd)
    assert {r.problem for r in scanned.select("problem").distinct().collect()} >= {None, "missing"}
    assert boxes.select("class_id").distinct().count() >= 4
    assert boxes.join(scanned.where("problem is null"), ["session_id", "frame_no"], "left_anti").count() == 0
    last = capture.frames_to_log(spark, odd).groupBy("session_id").agg({"total": "max"}).collect()
    assert len(last) == scanned.select("session_id").distinct().count() and all(r[1] > 0 for r in last)
