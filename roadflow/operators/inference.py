"""Distributed object detection over decoded frames with a caller-supplied model.

``model_factory()`` is called once per task, so a model is loaded once and reused
for every frame of the task. The model takes an image as a NumPy array
(height x width x channels, BGR, uint8) and returns boxes as tuples
``(class_id, confidence, x1, y1, x2, y2)`` in pixels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roadflow.schemas import DETECTIONS
from roadflow.sources.pictures import png_pixels

Box = tuple[int, float, float, float, float, float]
Model = Callable[[np.ndarray], Iterable[Box]]


def image_array(image) -> np.ndarray | None:
    """The pixels (H x W x C, uint8) of a PNG file's bytes or of a Spark image struct
    (dict-like); None for a picture that is missing or damaged."""
    if image is None:
        return None
    if isinstance(image, (bytes, bytearray)):
        try:
            return png_pixels(bytes(image))
        except ValueError:
            return None
    h, w, c = int(image["height"]), int(image["width"]), int(image["nChannels"])
    return np.frombuffer(bytes(image["data"]), dtype=np.uint8).reshape(h, w, c) if h > 0 else None


def _detect(batches: Iterator[pd.DataFrame], model_factory: Callable[[], Model]) -> Iterator[pd.DataFrame]:
    model = model_factory()
    for pdf in batches:
        out = {f: [] for f in DETECTIONS.fieldNames()}
        for cam, sess, fno, img in zip(pdf["camera_id"], pdf["session_id"], pdf["frame_no"], pdf["image"]):
            pixels = image_array(img)
            for det_no, (cls, conf, x1, y1, x2, y2) in enumerate(model(pixels) if pixels is not None else ()):
                out["camera_id"].append(cam)
                out["session_id"].append(sess)
                out["frame_no"].append(fno)
                out["det_no"].append(det_no)
                out["class_id"].append(int(cls))
                out["confidence"].append(float(conf))
                out["bbox"].append([float(x1), float(y1), float(x2), float(y2)])
                out["track_id"].append(None)
        if not out["det_no"]:
            continue
        frame = pd.DataFrame(out)
        frame["track_id"] = frame["track_id"].astype("Int64")
        yield frame


def detect_objects(frames: DataFrame, model_factory: Callable[[], Model]) -> DataFrame:
    """One row per detected box (detections schema, ``track_id`` null) for frames with an
    ``image`` column of PNG bytes or decoded pixels, processed where they are read. Boxes of
    a repeated frame count once; pictures that can't be read have none (``frame_table``
    lists them)."""
    keyed = frames.select("camera_id", "session_id", "frame_no", "image").where("frame_no is not null")
    boxes = keyed.mapInPandas(lambda it: _detect(it, model_factory), DETECTIONS)
    return boxes.dropDuplicates(["session_id", "frame_no", "det_no"])


class RectangleDetector:
    """Finds plain rectangles of one grey level, as simulated clips show them: a class's
    level is ``first_level`` plus ``step`` times its id, and all else is darker. It lets the
    whole chain from pictures to log rows run without a trained model."""

    def __init__(self, first_level: int = 100, step: int = 10):
        self._first, self._step = first_level, step

    def __call__(self, image: np.ndarray) -> Iterable[Box]:
        grey = image[:, :, 0].astype(np.int16)
        framed = np.pad(grey, 1, constant_values=-1)
        corner = (grey >= self._first) & (framed[1:-1, :-2] != grey) & (framed[:-2, 1:-1] != grey)
        for y, x in np.argwhere(corner).tolist():
            level = grey[y, x]
            width, height = (int(np.argmax(np.append(line != level, True))) for line in (grey[y, x:], grey[y:, x]))
            yield int(level - self._first) // self._step, 1.0, x, y, x + width, y + height


class OnnxDetector:
    """A detector backed by an ONNX Runtime session.

    The model takes ``images`` as float32 NCHW RGB in [0, 1] at ``input_size``
    (height, width) and returns rows of ``x1, y1, x2, y2, score, class`` in input
    pixels (an end-to-end detector with its suppression built in). Frames are
    resized by nearest neighbour and boxes are scaled back to frame pixels.
    """

    def __init__(self, model_path: str, input_size: tuple[int, int] = (640, 640), score_threshold: float = 0.25):
        import onnxruntime as ort

        self.session = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        self.input_name = self.session.get_inputs()[0].name
        self.input_size = input_size
        self.score_threshold = score_threshold

    def __call__(self, image: np.ndarray) -> Iterable[Box]:
        h, w = image.shape[:2]
        in_h, in_w = self.input_size
        rows = (np.arange(in_h) * h // in_h).clip(0, h - 1)
        cols = (np.arange(in_w) * w // in_w).clip(0, w - 1)
        resized = image[rows][:, cols, :3][:, :, ::-1]
        x = np.ascontiguousarray(resized.transpose(2, 0, 1)[None], dtype=np.float32) / 255.0
        out = np.asarray(self.session.run(None, {self.input_name: x})[0], dtype=np.float64).reshape(-1, 6)
        sx, sy = w / in_w, h / in_h
        for x1, y1, x2, y2, score, cls in out:
            if score >= self.score_threshold:
                yield int(cls), float(score), x1 * sx, y1 * sy, x2 * sx, y2 * sy


def onnx_detector(model_path: str, **options) -> Callable[[], Model]:
    """A model factory for ``detect_objects``: each task opens ``model_path`` once.
    The path must be readable from every executor (shared storage, or a file
    distributed with ``SparkContext.addFile`` and resolved by ``SparkFiles.get``)."""
    return lambda: OnnxDetector(model_path, **options)
