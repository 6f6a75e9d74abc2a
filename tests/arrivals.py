"""Simulated arrival of fetch files, for streaming tests."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

from rankmart.schemas import RESPONSES_SCHEMA
from rankmart.sources import tables


def split_into_files(spark, tables_dir: str, pieces: int, seed: int) -> list[str]:
    """Write the responses of ``tables_dir`` as ``pieces`` files in a shuffled order."""
    rows = tables.responses(spark, tables_dir).collect()
    random.Random(seed).shuffle(rows)
    folder = tempfile.mkdtemp(prefix="arrivals-")
    size = (len(rows) + pieces - 1) // pieces
    paths = []
    for i in range(pieces):
        path = f"{folder}/src-{i}"
        spark.createDataFrame(rows[i * size:(i + 1) * size], RESPONSES_SCHEMA) \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def deliver(paths: list[str], landing: str) -> None:
    """Copy the data files of ``paths`` into the landing folder a stream watches."""
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(p, name), os.path.join(landing, f"{os.path.basename(p)}-{name}"))
