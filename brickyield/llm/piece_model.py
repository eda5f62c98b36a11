"""Read the vocabulary and settings from a SentencePiece model file."""

from collections.abc import Iterator

from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "▁"

# Protobuf field numbers and enum values used in the model file.
_PIECE_FIELD = 1
_TRAINER_FIELD = 2
_KIND_FIELD = 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_VARINT, _FIXED_64, _DELIMITED = 0, 1, 2


class PieceModel:
    """A SentencePiece vocabulary, with the word-boundary marker replaced by a regular space.

    Attributes:
        ids: The id of each piece that can match text.
        scores: Each piece's log-probability (unigram) or merge priority (BPE).
        byte_ids: Byte-fallback ids for out-of-vocabulary characters, if the model has them.
        surfaces: The bytes that each id decodes to.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self._algorithm, self._kinds = _UNIGRAM, []
        for field_number, value in _parse_protobuf_fields(model_proto):
            if field_number == _PIECE_FIELD:
                self._kinds.append(
                    dict(_parse_protobuf_fields(value)).get(_KIND_FIELD, _NORMAL)
                )
            elif field_number == _TRAINER_FIELD:
                self._algorithm = dict(_parse_protobuf_fields(value)).get(
                    _KIND_FIELD, self._algorithm
                )

        self.is_bpe = self._algorithm == _BPE
        self.unknown_id = self._processor.unk_id()
        self.adds_leading_space = self.normalise("a").startswith(" ")
        self.surfaces = [
            self._surface(piece_id, kind) for piece_id, kind in enumerate(self._kinds)
        ]
        self.ids = {
            self.surfaces[piece_id].decode(): piece_id
            for piece_id in self._ids_of_kind(_NORMAL)
        }
        self.scores = dict(
            zip(self.ids, self._processor.get_score(list(self.ids.values())))
        )
        self.byte_ids = {
            self.surfaces[piece_id][0]: piece_id
            for piece_id in self._ids_of_kind(_BYTE)
        }

    def check_supported(self) -> None:
        """Reject word and character models, and models with user-defined or disabled pieces."""
        all_kinds_supported = set(self._kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        if self._algorithm not in (_UNIGRAM, _BPE) or not all_kinds_supported:
            raise ValueError(
                "Only unigram and BPE models of learned pieces are supported"
            )

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation, using a space as the word-boundary marker."""
        return self._processor.normalize(text).replace(_SPACE_MARK, " ")

    def ids_of(self, piece: str) -> list[int]:
        """Return the id of a piece, or the fallback ids for an out-of-vocabulary character."""
        if piece in self.ids:
            return [self.ids[piece]]
        if self.byte_ids:
            return [self.byte_ids[byte] for byte in piece.encode()]
        return [self.unknown_id]

    def _ids_of_kind(self, target_kind: int) -> list[int]:
        return [
            piece_id for piece_id, kind in enumerate(self._kinds) if kind == target_kind
        ]

    def _surface(self, piece_id: int, kind: int) -> bytes:
        piece = self._processor.id_to_piece(piece_id)
        if kind == _BYTE:
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        if kind in (_UNKNOWN, _CONTROL):
            return self._processor.decode([piece_id]).encode()
        return piece.replace(_SPACE_MARK, " ").encode()


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs; needed because the library does not expose type fields."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size = 8 if wire_type == _FIXED_64 else 4
            if wire_type == _DELIMITED:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
