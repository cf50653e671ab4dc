"""Exchange numeric arrays between numbered groups, using one row per (sender, receiver) pair.

Batching values into such a *packet* avoids per-value row overhead in the shuffle. As the number of
groups grows, each group's packets become more numerous and smaller, so packets are serialized and
deserialized with vectorized column operations instead of a per-packet Python loop.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from roadtally.llm.arrays import sorted_distinct

# Two equal-length arrays: the destination group of each value, and the values.
Payload = tuple[np.ndarray, np.ndarray]


class PacketFormat:
    """Packet schema with a ``sender``, a ``receiver`` and one array per ``name=dtype`` argument."""

    def __init__(self, **dtypes: type):
        self._kinds = dtypes
        header_fields = [("sender", pa.int32()), ("receiver", pa.int32())]
        self._columns = pa.schema(
            [*header_fields, *((name, pa.binary()) for name in dtypes)]
        )

    @property
    def schema(self) -> StructType:
        return from_arrow_schema(self._columns)

    def nothing(self) -> pa.Table:
        return self._columns.empty_table()

    def pack(self, sender: int, **payloads: Payload) -> pa.Table:
        """Build one packet per destination group. Values keep their order and are cast to the field's dtype."""
        receivers = sorted_distinct(
            np.concatenate([groups.astype(np.int32) for groups, _ in payloads.values()])
        )
        columns = [np.full(len(receivers), sender, np.int32), receivers]
        for name, dtype in self._kinds.items():
            groups, values = payloads[name]
            order = np.argsort(groups, kind="stable")
            values = values[order].astype(dtype)
            offsets = np.append(
                np.searchsorted(groups[order].astype(np.int32), receivers), len(values)
            )
            buffers = [
                None,
                pa.py_buffer(offsets * values.itemsize),
                pa.py_buffer(values),
            ]
            columns.append(
                pa.Array.from_buffers(pa.large_binary(), len(receivers), buffers)
            )
        return pa.table(columns, schema=self._columns)

    def values(self, packets: pa.Table, name: str) -> np.ndarray:
        """Concatenate the arrays in field ``name`` across all packets."""
        arrays = pa.ListArray.from_arrays(
            [0, packets.num_rows], packets[name].combine_chunks()
        )
        joined = pc.binary_join(arrays, pa.scalar(b"", packets[name].type))
        return np.frombuffer(joined[0].as_py(), self._kinds[name])

    def senders(self, packets: pa.Table, name: str) -> np.ndarray:
        """Return the source group of each element of :meth:`values`."""
        lengths = (
            pc.binary_length(packets[name]).to_numpy()
            // np.dtype(self._kinds[name]).itemsize
        )
        return np.repeat(packets["sender"].to_numpy(), lengths)


def get_receiver(packets: pa.Table) -> int:
    """Return the group that received these packets."""
    return packets["receiver"][0].as_py()
