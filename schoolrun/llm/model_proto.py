"""Protobuf serialisation of SentencePiece models, using field numbers from the public schema."""

import struct
from collections.abc import Iterable


def serialize_bpe_model(pieces_by_rank: Iterable[str]) -> bytes:
    """Serialise a BPE model. Lower-ranked pieces merge first, and each piece's rank is its ID."""
    pieces_field, trainer_spec_field = 1, 2
    text_field = 1
    score_field = 2
    type_field = 3
    unknown_type = 2
    model_type_field, bpe_type = 3, 2

    pieces = [
        _encode_field(text_field, text.encode())
        + _encode_field(score_field, float(-rank))
        for rank, text in enumerate(pieces_by_rank)
    ]
    # SentencePiece requires an unknown piece, even if the vocabulary covers every input.
    pieces.append(
        _encode_field(text_field, b"<unk>") + _encode_field(type_field, unknown_type)
    )
    return (
        b"".join(_encode_field(pieces_field, message) for message in pieces)
        + _encode_field(trainer_spec_field, _encode_field(model_type_field, bpe_type))
        + serialize_identity_normaliser()
    )


def serialize_identity_normaliser() -> bytes:
    """Serialise a no-op normaliser spec. Appending it to a model overrides the existing spec."""
    normalizer_spec_field = 3
    name_field, charsmap_field = 1, 2
    add_dummy_prefix_field = 3
    remove_extra_whitespaces_field = 4
    escape_whitespaces_field = 5

    flag_fields = (
        add_dummy_prefix_field,
        remove_extra_whitespaces_field,
        escape_whitespaces_field,
    )
    disabled_flags = b"".join(_encode_field(field, 0) for field in flag_fields)
    return _encode_field(
        normalizer_spec_field,
        _encode_field(name_field, b"identity")
        + _encode_field(charsmap_field, b"")
        + disabled_flags,
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
