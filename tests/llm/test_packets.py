"""Round-trip tests for packet serialization."""

import numpy as np
import pyarrow as pa
import pytest

from roadtally.llm.packets import PacketFormat, get_receiver

FORMAT = PacketFormat(small=np.uint32, large=np.int64)


def load(rng, size, dtype):
    return rng.integers(40, size=size), rng.integers(
        np.iinfo(dtype).min, np.iinfo(dtype).max, size, dtype
    )


@pytest.mark.parametrize("sizes", [(0, 0), (0, 3), (1, 500), (200, 30)])
def test_routes_values_to_receivers_in_order(sizes):
    rng = np.random.default_rng(1)
    payloads = {
        n: {
            "small": load(rng, sizes[0], np.uint32),
            "large": load(rng, sizes[1], np.int64),
        }
        for n in (7, 2)
    }
    packets = pa.concat_tables(
        [
            FORMAT.nothing(),
            *(FORMAT.pack(sender, **payload) for sender, payload in payloads.items()),
        ]
    )
    assert packets.num_rows == sum(
        len({*payload["small"][0], *payload["large"][0]})
        for payload in payloads.values()
    )
    for receiver in set(packets["receiver"].to_pylist()):
        received = packets.filter(packets["receiver"].to_numpy() == receiver)
        assert get_receiver(received) == receiver
        for field in ("small", "large"):
            expected = [
                (sender, value)
                for sender in payloads
                for dest, value in zip(*payloads[sender][field])
                if dest == receiver
            ]
            assert (
                list(
                    zip(
                        FORMAT.senders(received, field),
                        FORMAT.values(received, field),
                        strict=True,
                    )
                )
                == expected
            )


def test_reading_sliced_packets_respects_slice_offset():
    receivers = np.array([2, 0, 1, 2])
    packets = FORMAT.pack(
        5,
        small=(receivers, np.array([10, 11, 12, 2**32 + 13])),
        large=(receivers[:0], receivers[:0]),
    )
    assert FORMAT.values(packets.slice(1), "small").tolist() == [12, 10, 13]
