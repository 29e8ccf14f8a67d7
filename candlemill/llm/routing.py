"""Multi-stage shuffle of billions of small integer records as compressed packets.

Records are the columns of a matrix, sorted by its first two rows. A task sending a million records
directly to a million destinations would produce single-record packets. Each stage therefore limits
its fan-out to a few hundred and later shuffles split further, keeping packets large at any scale.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.batches import pack, iter_rows, find_run_starts, unpack

FAN_OUT = 256
BATCH_RECORDS = 2**18
PACKET_SCHEMA = "address long, packet binary"


@dataclass(frozen=True)
class Route:
    """A shuffle plan that routes each record by its first two fields.

    ``destination`` maps those fields to destinations in ascending order. After hop ``h``, each
    address covers ``reach[h]`` consecutive destinations.
    """

    destination: Callable[[np.ndarray], np.ndarray]
    reach: tuple[int, ...]

    @classmethod
    def to(
        cls, n_destinations: int, destination: Callable[[np.ndarray], np.ndarray]
    ) -> "Route":
        """Build the route with the fewest hops."""
        reach = [1]
        while reach[0] * FAN_OUT < n_destinations:
            reach.insert(0, reach[0] * FAN_OUT)
        return cls(destination, tuple(reach))

    def send(self, records: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Encode sorted records into one packet per address for the given hop."""
        key_starts = find_run_starts(*records[:2])
        addresses = self.destination(records[:2, key_starts]) // self.reach[hop]
        address_starts = find_run_starts(addresses)
        packets = [
            _encode_packet(chunk)
            for chunk in np.split(records, key_starts[address_starts], axis=1)[1:]
        ]
        return pa.record_batch(
            {
                "address": addresses[address_starts],
                "packet": pa.array(packets, "binary"),
            }
        )

    def forward(self, packets: DataFrame, hop: int = 1) -> DataFrame:
        """Route packets through the remaining hops until each ``address`` is a final destination."""
        if hop == len(self.reach):
            return packets

        def relay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, chunks in iter_packet_groups(batches):
                yield from (self.send(sort_records(chunk, 2), hop) for chunk in chunks)

        return self.forward(
            repartition_by_salted_address(packets).mapInArrow(relay, PACKET_SCHEMA),
            hop + 1,
        )


def repartition_by_salted_address(packets: DataFrame) -> DataFrame:
    """Rebalance and sort packets by address, allowing a skewed address to span several tasks."""
    return packets.hint("rebalance", "address").sortWithinPartitions("address")


def repartition_by_address(packets: DataFrame) -> DataFrame:
    """Repartition and sort packets by address, so that each address is handled by a single task."""
    return packets.repartition("address").sortWithinPartitions("address")


def iter_packet_groups(
    batches: Iterable[pa.RecordBatch], by: str = "address"
) -> Iterator[tuple]:
    """Group consecutive packets on column ``by``, yielding each key and its batches of records."""
    for key, packets in groupby(iter_rows(batches), itemgetter(by)):
        yield key, _rebatch(
            (_decode_packet(row["packet"]) for row in packets), BATCH_RECORDS
        )


def sort_records(records: np.ndarray, n_keys: int) -> np.ndarray:
    """Sort records by their first ``n_keys`` fields, in as few sorts as the value ranges allow."""
    keys = np.zeros(records.shape[1], np.int64)
    key_range = 1
    for values in records[:n_keys] if keys.size else ():
        min_value = int(values.min())
        value_range = int(values.max()) - min_value + 1
        if key_range * value_range >= 2**63:
            distinct, keys = np.unique(keys, return_inverse=True)
            key_range = len(distinct)
        keys = keys * value_range + (values - min_value)
        key_range = key_range * value_range
    return records.take(np.argsort(keys), axis=1)


def sum_by_key(records: np.ndarray) -> np.ndarray:
    """Sum the last field grouped by all other fields, returning records sorted by key."""
    records = sort_records(records, len(records) - 1)
    key_starts = find_run_starts(*records[:-1])
    aggregated = records.take(key_starts, axis=1)
    aggregated[-1] = np.add.reduceat(records[-1], key_starts)
    return aggregated


def total(batches: Iterable[np.ndarray]) -> np.ndarray:
    """Apply :func:`sum_by_key` to a stream, keeping little more than the distinct keys in memory."""
    acc = []
    for batch in _rebatch(batches, 8 * BATCH_RECORDS):
        acc = [sum_by_key(np.hstack([*acc, batch]))]
    return acc[0]


def _rebatch(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= size:
            batch = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if buffer:
        batch, buffer = np.hstack(buffer), []
        yield batch


def _encode_packet(records: np.ndarray) -> bytes:
    """Pack records into bytes, delta-encoding the two sorted key rows."""
    first, second, *others = records
    deltas = np.diff(first, prepend=-1)
    return pack(deltas, np.where(deltas, second, np.diff(second, prepend=0)), *others)


def _decode_packet(packet: bytes) -> np.ndarray:
    records = unpack(packet)
    first_deltas, second_deltas = records[:2]
    cumsum = np.cumsum(second_deltas)
    records[1] = cumsum - np.maximum.accumulate(
        np.where(first_deltas, cumsum - second_deltas, 0)
    )
    records[0] = np.cumsum(first_deltas) - 1
    return records
