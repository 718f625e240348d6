"""A multi-hop shuffle that routes messages (``parcels``) from many senders to many receivers without tiny rows.

If every sender wrote one row per receiver, rows would shrink as the corpus grows, and each receiver would need its own
shuffle partition. Above ``MAX_FAN_OUT`` receivers, messages are therefore batched into *bundles* and routed through a
butterfly network. Each hop resolves one more digit of the receiver id, so each node (``station``) has a small fan-out
and handles as much data as one receiver. A message's route depends only on its sender and receiver ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradtrail.llm.arrays import mix64, find_runs

MAX_FAN_OUT = 8192

# With more nodes than this, each task processes several nodes sequentially.
MAX_TASKS = 100_000

_BUNDLE_ARROW_SCHEMA = pa.schema(
    {"station": pa.int64(), "entries": pa.int64(), "parcels": pa.binary()}
)
_BUNDLE_SPARK_SCHEMA = "station long, entries long, parcels binary"

Handler = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes messages by their ``sender`` and ``receiver`` columns, each with about ``stations`` distinct values.

    Messages have the Spark schema ``parcel_layout``, which includes an ``entries`` count. If ``numbered`` is true,
    receiver ids lie in ``range(stations)``. Otherwise they are arbitrary integers and are hash-partitioned.
    """

    sender: str
    receiver: str
    stations: int
    parcel_layout: str
    numbered: bool

    @property
    def hops(self) -> int:
        return max(1, math.ceil(math.log(self.stations, MAX_FAN_OUT)))

    @property
    def layout(self) -> str:
        """The Spark schema of the rows returned by ``send``."""
        return self.parcel_layout if self.hops == 1 else _BUNDLE_SPARK_SCHEMA

    def send(self, parcels: pa.Table) -> pa.Table:
        """Convert one sender's messages into the rows for the first shuffle."""
        return parcels if self.hops == 1 else self._bundle(parcels, 1)

    def deliver(self, df: DataFrame, handler: Handler, output_schema: str) -> DataFrame:
        """Call ``handler`` once per receiver with all of its messages."""
        if self.hops == 1:
            partitioned = (
                df.repartitionById(self.stations, self.receiver)
                if self.numbered
                else df
            )
            return partitioned.groupBy(self.receiver).applyInArrow(
                handler, output_schema
            )

        def apply_per_node(bundles: DataFrame, func: Handler, schema: str) -> DataFrame:
            grouped = bundles.repartition(
                min(self.stations, MAX_TASKS), "station"
            ).groupBy("station")
            return grouped.applyInArrow(
                lambda group: func(_deserialise_bundles(group)), schema
            )

        def apply_per_receiver(parcels: pa.Table) -> pa.Table:
            return pa.concat_tables(
                handler(group)
                for _, group in _split(parcels, parcels[self.receiver].to_numpy())
            )

        for hop in range(2, self.hops + 1):
            df = apply_per_node(
                df,
                lambda parcels, hop=hop: self._bundle(parcels, hop),
                _BUNDLE_SPARK_SCHEMA,
            )
        return apply_per_node(df, apply_per_receiver, output_schema)

    def _bundle(self, parcels: pa.Table, hop: int) -> pa.Table:
        """Serialise one row per next-hop node, whose id has the receiver's high digits and the sender's low digits."""
        stride = math.ceil(self.stations ** (1 / self.hops)) ** (self.hops - hop)
        senders, receivers = (
            parcels[name].to_numpy().astype(np.uint64)
            for name in (self.sender, self.receiver)
        )
        destinations = receivers if self.numbered else mix64(receivers) % self.stations
        rows = []
        for node, group in _split(
            parcels, destinations - destinations % stride + mix64(senders) % stride
        ):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), group.schema
            ) as writer:
                writer.write_table(group)
            rows.append(
                (
                    node,
                    int(group["entries"].to_numpy().sum()),
                    sink.getvalue().to_pybytes(),
                )
            )
        return pa.Table.from_struct_array(
            pa.array(rows, pa.struct(_BUNDLE_ARROW_SCHEMA))
        )


def _split(parcels: pa.Table, keys: np.ndarray) -> list[tuple[int, pa.Table]]:
    parcels, order = parcels.combine_chunks(), np.argsort(keys, kind="stable")
    groups = zip(*find_runs(keys[order]), strict=True)
    return [
        (int(keys[order[start]]), parcels.take(order[start : start + size]))
        for start, size in groups
    ]


def _deserialise_bundles(bundles: pa.Table) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(bundle).read_all()
        for bundle in bundles["parcels"].to_pylist()
    )
