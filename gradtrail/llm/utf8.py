"""Incremental UTF-8 decoding, needed because a token may end in the middle of a multi-byte character."""

from __future__ import annotations

# Well-formed byte sequences from the Unicode Standard, as state -> [(first byte, last byte, next state)].
_TRANSITION_RANGES = {
    "ready": [
        (0x00, 0x7F, "ready"),
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ],
    "one more": [(0x80, 0xBF, "ready")],
    "two more": [(0x80, 0xBF, "one more")],
    "three more": [(0x80, 0xBF, "two more")],
    "after E0": [(0xA0, 0xBF, "one more")],
    "after ED": [(0x80, 0x9F, "one more")],
    "after F0": [(0x90, 0xBF, "two more")],
    "after F4": [(0x80, 0x8F, "two more")],
}
_TRANSITIONS = {
    (state, byte): target
    for state, ranges in _TRANSITION_RANGES.items()
    for first, last, target in ranges
    for byte in range(first, last + 1)
}


class Utf8StreamDecoder:
    """``feed`` returns complete characters and ``finish`` flushes the buffer. Invalid bytes become U+FFFD."""

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        data = self._unfinished + data
        # A byte with no valid transition resets the state machine, so the last three bytes determine its state.
        state, num_pending = "ready", 0
        for byte in data[-3:]:
            if (state, byte) not in _TRANSITIONS:
                state, num_pending = "ready", 0
            state = _TRANSITIONS.get((state, byte), "ready")
            num_pending = 0 if state == "ready" else num_pending + 1
        complete, self._unfinished = (
            data[: len(data) - num_pending],
            data[len(data) - num_pending :],
        )
        return complete.decode(errors="replace")

    def finish(self) -> str:
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
