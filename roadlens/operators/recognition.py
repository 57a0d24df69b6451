"""Running a caller's plate-recognition model over crops on the executors.

The model is built once per task by ``recognizer_factory()`` and then
called on each crop as an H x W x C uint8 array (BGR). It returns an
iterable of candidates ``(box, text, prob)``, box being the four corner
points, the shape common OCR readers return. A model error on one crop is
recorded in that row's ``error`` and the other crops go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame

READ_SCHEMA = "pos int, box array<array<double>>, text string, prob double, error string"

Recognizer = Callable[[np.ndarray], Iterable[tuple]]


def read_plates(crops: DataFrame, recognizer_factory: Callable[[], Recognizer],
                key: str = "evidence_id") -> DataFrame:
    """Every candidate the model reads from every crop: ``key``, ``pos``
    (0-based candidate order), ``box``, ``text``, ``prob`` and ``error``.

    ``crops`` holds ``key``, ``crop`` (raw bytes), ``crop_height`` and
    ``crop_width``; rows without a crop are skipped. A crop the model reads
    nothing from gives no row."""
    key_type = crops.schema[key].dataType.simpleString()

    def read(batches):
        import pandas as pd

        model = recognizer_factory()
        for pdf in batches:
            out = {key: [], "pos": [], "box": [], "text": [], "prob": [], "error": []}

            def emit(k, pos, box, text, prob, err):
                out[key].append(k)
                out["pos"].append(pos)
                out["box"].append(box)
                out["text"].append(text)
                out["prob"].append(prob)
                out["error"].append(err)

            for k, crop, h, w in zip(pdf[key], pdf["crop"], pdf["crop_height"], pdf["crop_width"]):
                if crop is None or not h or not w:
                    continue
                h, w = int(h), int(w)
                channels = len(crop) // (h * w)
                image = np.frombuffer(crop, dtype=np.uint8).reshape(h, w, channels)
                try:
                    candidates = list(model(image))
                except Exception as exc:
                    emit(k, None, None, None, None, f"{type(exc).__name__}: {exc}")
                    continue
                for pos, (box, text, prob) in enumerate(candidates):
                    corners = [[float(x), float(y)] for x, y in box] if box is not None else None
                    emit(k, pos, corners, text, None if prob is None else float(prob), None)
            if out[key]:
                yield pd.DataFrame(out)

    return crops.select(key, "crop", "crop_height", "crop_width").mapInPandas(
        read, f"`{key}` {key_type}, {READ_SCHEMA}"
    )
