"""Incremental UTF-8 decoding for byte streams whose chunks may end in the middle of a character."""

# A state holds the number of continuation bytes remaining and the inclusive range allowed for the next byte.
_INITIAL_STATE = (0, 1, 0)

# Lead byte ranges of well-formed UTF-8 sequences and their resulting states, per the Unicode standard.
_LEAD_BYTES = (
    (0xC2, 0xDF, (1, 0x80, 0xBF)),
    (0xE0, 0xE0, (2, 0xA0, 0xBF)),
    (0xE1, 0xEC, (2, 0x80, 0xBF)),
    (0xED, 0xED, (2, 0x80, 0x9F)),
    (0xEE, 0xEF, (2, 0x80, 0xBF)),
    (0xF0, 0xF0, (3, 0x90, 0xBF)),
    (0xF1, 0xF3, (3, 0x80, 0xBF)),
    (0xF4, 0xF4, (3, 0x80, 0x8F)),
)
_STATE_BY_LEAD_BYTE = {
    byte: state for first, last, state in _LEAD_BYTES for byte in range(first, last + 1)
}


class Utf8StreamDecoder:
    """Emits each character as soon as its last byte arrives. Invalid bytes are replaced with U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, buffering any incomplete trailing sequence."""
        data = self._held + chunk
        # An incomplete sequence is at most three bytes long, and the state machine resynchronizes at any lead byte.
        state, n_pending = _INITIAL_STATE, 0
        for byte in data[-3:]:
            remaining, min_byte, max_byte = state
            if min_byte <= byte <= max_byte:
                state = (remaining - 1, 0x80, 0xBF) if remaining > 1 else _INITIAL_STATE
                n_pending = n_pending + 1
            else:
                state = _STATE_BY_LEAD_BYTE.get(byte, _INITIAL_STATE)
                n_pending = 1
        n_complete = len(data) if state == _INITIAL_STATE else len(data) - n_pending
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ended mid-character and an empty string otherwise."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
