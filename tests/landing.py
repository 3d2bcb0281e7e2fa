"""Helpers that land topic records as files, one file per micro-batch."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
    ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32()),
])


def land(folder: str, batches: list[pa.Table]) -> None:
    """Write each table as its own file with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    existing = len([f for f in os.listdir(folder) if f.endswith(".parquet")])
    for i, table in enumerate(batches):
        path = os.path.join(folder, f"part-{existing + i:05d}.parquet")
        pq.write_table(table.cast(ARROW_SCHEMA), path)
        stamp = 1_700_000_000 + 10 * (existing + i)
        os.utime(path, (stamp, stamp))


def split_topic(path: str, pieces: int) -> list[pa.Table]:
    """The landed topic in file order, cut into ``pieces`` consecutive runs."""
    t = pq.read_table(path).select(ARROW_SCHEMA.names)
    size = -(-t.num_rows // pieces)
    return [t.slice(i * size, size) for i in range(pieces) if i * size < t.num_rows]


def messages(rows: list[tuple], start_offset: int = 0) -> pa.Table:
    """Made-up test messages: (city, event time text) and, if wanted, a source id, to topic records."""
    import datetime as dt

    values, offsets, stamps = [], [], []
    for i, (city, when, *source) in enumerate(rows):
        payload = {"source_id": source[0] if source else "CCTV_CAM_01", "timestamp": when, "City": city,
                   "latitude": 28.7, "longitude": 77.1, "Crime Description": "ROBBERY",
                   "Weapon Used": "Knife"}
        values.append(json.dumps(payload).encode())
        offsets.append(start_offset + i)
        stamps.append(dt.datetime(2024, 1, 1, 1, 0, tzinfo=dt.timezone.utc))
    n = len(rows)
    return pa.table({"key": pa.array([None] * n, pa.binary()), "value": values,
                     "topic": ["incident_reports"] * n, "partition": pa.array([0] * n, pa.int32()),
                     "offset": pa.array(offsets, pa.int64()),
                     "timestamp": pa.array(stamps, pa.timestamp("us", tz="UTC")),
                     "timestamp_type": pa.array([0] * n, pa.int32())})
