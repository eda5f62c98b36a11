"""Builders for SentencePiece model files with test-defined pieces and scores."""

import struct

UNIGRAM, BPE, WORD = 1, 2, 3
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


def build_model_file(
    scores: dict[str, float], model_type: int, piece_type: int = NORMAL
) -> bytes:
    """Build a serialized model that preserves whitespace and has no byte fallback."""
    pieces = [
        _encode_piece("<unk>", 0, UNKNOWN),
        *(_encode_piece(*entry, piece_type) for entry in scores.items()),
    ]
    trainer_spec = _encode_message(2, _encode_varint(3, model_type))
    normalizer_spec = _encode_message(
        3, _encode_message(1, b"identity") + _encode_varint(4, 0)
    )
    return b"".join([*pieces, trainer_spec, normalizer_spec])


def _encode_piece(text: str, score: float, piece_type: int) -> bytes:
    return _encode_message(
        1,
        _encode_message(1, text.encode())
        + _encode_float(2, score)
        + _encode_varint(3, piece_type),
    )


def _encode_message(field_number: int, payload: bytes) -> bytes:
    return bytes([8 * field_number + 2, len(payload)]) + payload


def _encode_varint(field_number: int, value: int) -> bytes:
    return bytes([8 * field_number, value])


def _encode_float(field_number: int, value: float) -> bytes:
    return bytes([8 * field_number + 5]) + struct.pack("<f", value)
