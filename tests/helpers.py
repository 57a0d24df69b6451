"""Test helpers: splitting a table into several Parquet files so that a
stream sees it arrive in batches."""

import os
import time

import pyarrow.parquet as pq


def split_table(src_dir: str, name: str, dest_dir: str, parts: int, order_by: str | None = None,
                first: int = 0, last: int | None = None) -> list[str]:
    """Write ``name`` as ``parts`` files ``<name>_NNN.parquet`` into
    ``dest_dir`` (only parts ``first``..``last``), each with a later
    modification time than the one before."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    if order_by:
        table = table.sort_by([(order_by, "ascending")])
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    written = []
    os.makedirs(dest_dir, exist_ok=True)
    for i in range(first, parts if last is None else last):
        path = f"{dest_dir}/{name}_{i:03d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        written.append(path)
    return written
