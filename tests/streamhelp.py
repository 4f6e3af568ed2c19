"""Helpers that lay out table pieces as arriving files for stream tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def split_table(source: str, folder: str, pieces: int) -> list[str]:
    """Write ``source`` as ``pieces`` Parquet files of consecutive rows into ``folder``; return their paths."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"piece-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def data_dir_with_pieces(sf_dir: str, target: str, name: str, pieces: int) -> str:
    """A table folder where table ``name`` is a folder of ``pieces`` files; other tables link to ``sf_dir``."""
    os.makedirs(target, exist_ok=True)
    for entry in os.listdir(sf_dir):
        if entry != f"{name}.parquet":
            os.symlink(os.path.join(sf_dir, entry), os.path.join(target, entry))
    split_table(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"), pieces)
    return target


class GrowingTables:
    """A table folder whose table ``name`` arrives piece by piece; other tables link to ``sf_dir``."""

    def __init__(self, sf_dir: str, target: str, name: str, pieces: int):
        os.makedirs(target, exist_ok=True)
        for entry in os.listdir(sf_dir):
            if entry != f"{name}.parquet":
                os.symlink(os.path.join(sf_dir, entry), os.path.join(target, entry))
        self.data_dir = target
        self.table_dir = os.path.join(target, f"{name}.parquet")
        os.makedirs(self.table_dir)
        self.staged = split_table(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(target + "-staged"), pieces)

    def arrivals(self):
        """Link the next piece into the table folder, one per iteration."""
        for piece in self.staged:
            os.link(piece, os.path.join(self.table_dir, os.path.basename(piece)))
            yield piece
