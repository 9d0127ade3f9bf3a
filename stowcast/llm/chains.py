"""Vectorized Viterbi and forward-backward over label sequences concatenated into one array.

The last axis indexes the items of all sequences, and ``offsets`` marks the sequence boundaries.
"""

from collections.abc import Callable

import numpy as np

_LANE_LENGTH = 128


def scan(
    step: Callable[..., np.ndarray], initial: np.ndarray, *inputs: np.ndarray
) -> np.ndarray:
    """Return every state of ``state = step(state, *items)`` along the last axis of ``inputs``.

    Looping over a million items is slow in Python, so the items are split into lanes that run in
    lockstep from a speculative start state. A lane is recomputed until its start state matches
    the previous lane's end state, so the result equals that of a sequential loop. The recurrence
    converges quickly from any start state, so a lane rarely needs a third pass
    (Maleki et al., 2014).
    """
    num_items = inputs[0].shape[-1]
    num_lanes = max(-(-num_items // _LANE_LENGTH), 1)

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        padded = np.zeros((*values.shape[:-1], num_lanes * _LANE_LENGTH), values.dtype)
        padded[..., :num_items] = values
        return np.moveaxis(
            padded.reshape(*values.shape[:-1], num_lanes, _LANE_LENGTH), -1, 0
        ).copy()

    lane_inputs = [split_into_lanes(values) for values in inputs]
    states = np.empty((_LANE_LENGTH, *initial.shape, num_lanes), initial.dtype)
    state = start_states = np.repeat(initial[..., None], num_lanes, axis=-1)
    for pos in range(_LANE_LENGTH):
        states[pos] = state = step(state, *(values[pos] for values in lane_inputs))

    for _ in range(num_lanes - 1):
        end_states = states[-1][..., :-1]
        stale = 1 + np.flatnonzero(
            (start_states[..., 1:] != end_states).reshape(-1, num_lanes - 1).any(axis=0)
        )
        if not len(stale):
            break
        start_states[..., 1:] = end_states
        state = start_states[..., stale]
        for pos in range(_LANE_LENGTH):
            state = step(state, *(values[pos][..., stale] for values in lane_inputs))
            changed = (
                (states[pos][..., stale] != state).reshape(-1, len(stale)).any(axis=0)
            )
            stale, state = stale[changed], state[..., changed]
            if not len(stale):
                break
            states[pos][..., stale] = state
    return np.moveaxis(states, 0, -1).reshape(*initial.shape, -1)[..., :num_items]


def has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every item except the first of each sequence."""
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask[:-1]


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return the labels that maximize the sum of integer ``scores`` minus ``penalty`` per switch."""

    def forward_step(
        rel_scores: np.ndarray, score: np.ndarray, has_prev: np.ndarray
    ) -> np.ndarray:
        # Scores are relative to the best label. Clamp at -penalty, below which switching from the
        # best label scores higher than staying.
        totals = rel_scores * has_prev + score
        return np.maximum(totals - totals.max(axis=0), -penalty)

    def backtrack_step(
        label: np.ndarray, rel_scores: np.ndarray, has_next: np.ndarray
    ) -> np.ndarray:
        keeps_label = has_next & (rel_scores[label, np.arange(len(label))] > -penalty)
        switch_indices = np.flatnonzero(~keeps_label)
        label = label.copy()
        label[switch_indices] = rel_scores[:, switch_indices].argmax(axis=0)
        return label

    has_prev = has_predecessor(offsets)
    rel_scores = scan(
        forward_step, np.zeros(len(scores), scores.dtype), scores, has_prev
    )
    return scan(
        backtrack_step, np.array(0), rel_scores[:, ::-1], np.roll(has_prev, -1)[::-1]
    )[::-1]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Run forward-backward inference on binary label sequences.

    The score of a labelling is the sum of ``emissions`` over the items labelled 1, minus
    ``penalty`` per label switch. Returns each item's marginal probability of label 1, the expected
    number of switches, and the log partition function.
    """

    def apply_transition(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds, -penalty) - np.logaddexp(0, log_odds - penalty)

    def step(
        log_odds: np.ndarray, emission: np.ndarray, has_prev: np.ndarray
    ) -> np.ndarray:
        return emission + has_prev * apply_transition(log_odds)

    has_prev = has_predecessor(offsets)
    forward = scan(step, np.array(0.0), emissions, has_prev)
    backward = scan(step, np.array(0.0), emissions[::-1], np.roll(has_prev, -1)[::-1])[
        ::-1
    ]

    alpha = np.roll(forward, 1)[has_prev]
    beta = backward[has_prev]
    switch_probs = sigmoid(
        np.logaddexp(alpha, beta) - penalty - np.logaddexp(0, alpha + beta)
    )
    log_partition = np.logaddexp(0, forward - penalty * np.roll(has_prev, -1)).sum()
    return sigmoid(forward + backward - emissions), switch_probs.sum(), log_partition
