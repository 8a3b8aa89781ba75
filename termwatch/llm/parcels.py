"""Pack small fixed-size records into one message row per sender and address for Spark shuffles.

With one row per record, row overhead would be several times the size of a five-byte record.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from termwatch.llm.arrays import build_binary_array, find_run_offsets

MESSAGE_SCHEMA = "address long, sender long, records binary"


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array, truncating values to their field width and zeroing unset fields."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_messages(
    sender: int, addresses: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Group the records into one message per destination address."""
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order].astype(np.int64)
    offsets = find_run_offsets(addresses)
    return pa.record_batch(
        {
            "address": addresses[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender, np.int64),
            "records": build_binary_array(records[order], offsets),
        }
    )


def unpack_messages(
    messages: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into parallel arrays of senders and records."""
    payloads = messages["records"].to_pylist()
    counts = [len(payload) // dtype.itemsize for payload in payloads]
    senders = np.repeat(messages["sender"].to_numpy(), np.array(counts, np.int64))
    return senders, np.frombuffer(b"".join(payloads), dtype)
