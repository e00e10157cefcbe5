"""SHA-256 of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, key: str, place: str, piece: str, separator: str) -> DataFrame:
    """(key, sha256) of each key's pieces, joined in the order of ``place``.

    Pieces pass through the hash one by one, so a text of any length needs no
    more memory than its longest piece.  ``key`` is a number, never NULL.
    """
    sorted_rows = rows.select(F.col(key).cast("long").alias("key"), place, F.col(piece).alias("piece")).repartition(
        "key").sortWithinPartitions("key", place).select("key", "piece")
    joint = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            keys, done = batch.column(0).to_pylist(), []
            for own, text in zip(keys, batch.column(1).to_pylist()):
                if own == now:
                    digest.update(joint)
                else:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = own, hashlib.sha256()
                digest.update(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["key", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], names=["key", "sha256"])

    return sorted_rows.mapInArrow(run, "key long, sha256 string").withColumnRenamed("key", key)
