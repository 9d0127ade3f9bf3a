"""A minimal acyclic transducer that maps words to their ids (Mihov and Maurel, 2001).

Words share states for common prefixes and suffixes. Each id is emitted on the earliest arc that
determines it, which is what allows the suffixes of different words to be merged.

The transducer is stored as an Arrow file with one row per arc, sorted by state and label. The file
is memory-mapped, so all Python workers on a machine share one copy.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from stowcast.llm.ragged import sizes_to_offsets, from_binary_array, from_list_array

# Arc labels are the 256 byte values plus this end-of-word label, which leads to the final state.
_END_LABEL = 256
_NUM_LABELS = 257
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "output": pa.list_(pa.int32())}
)


def compile_transducer(word_ids: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build the minimal transducer for exactly these words and serialize it as an Arrow file."""
    state_ids: dict[tuple, int] = {(): 0}

    def build_state(entries: list[tuple], depth: int, num_emitted: int) -> int:
        """Return the state for words sharing the first ``depth`` labels and ``num_emitted`` ids."""
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            branch = list(group)
            id_prefix = (
                branch[0][1]
                if len(branch) == 1
                else commonprefix([ids for _, ids in branch])
            )
            target = (
                0
                if label == _END_LABEL
                else build_state(branch, depth + 1, len(id_prefix))
            )
            arcs.append((label, target, id_prefix[num_emitted:]))
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    build_state(
        sorted(((*word, _END_LABEL), tuple(ids)) for word, ids in word_ids.items()),
        0,
        0,
    )
    arcs = [
        (state * _NUM_LABELS + label, target, output)
        for outgoing_arcs, state in state_ids.items()
        for label, target, output in outgoing_arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(
            pa.RecordBatch.from_struct_array(pa.array(arcs, pa.struct(_ARC_SCHEMA)))
        )
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled transducer, memory-mapped from a local file."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]

    @property
    def state_count(self) -> int:
        """The number of states. The highest-numbered state is the start state."""
        return int(self._keys[-1]) // _NUM_LABELS + 1 if len(self._keys) else 1

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, or null if it is unknown. Traversal is vectorized over words."""
        data, offsets = from_binary_array(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        sizes = np.diff(offsets) + 1
        path = np.zeros(len(labels), np.int64)
        accepted = np.zeros(len(words), bool)

        active = np.arange(len(words) if len(self._keys) else 0)
        states = np.full(len(active), self.state_count - 1)
        cursors = sizes_to_offsets(sizes)[active]
        while len(active):
            keys = states * _NUM_LABELS + labels[cursors]
            path[cursors] = arcs = np.searchsorted(self._keys[:-1], keys)
            found = self._keys[arcs] == keys
            states = self._targets[arcs]
            accepted[active[found & (states == 0)]] = True
            remaining = np.flatnonzero(found & (states != 0))
            active = active[remaining]
            states = states[remaining]
            cursors = cursors[remaining] + 1

        ids, arc_offsets = from_list_array(
            self._outputs.take(path[np.repeat(accepted, sizes)])
        )
        id_offsets = pa.array(
            arc_offsets[sizes_to_offsets(sizes * accepted)], pa.int32()
        )
        return pa.ListArray.from_arrays(id_offsets, ids, mask=pa.array(~accepted))
