"""Serialize small convolutional networks with synthetic weights to the ONNX format for tests."""

from collections.abc import Sequence

import numpy as np

FLOAT_TYPE, INTS_ATTRIBUTE = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def random_kernels(channels: Sequence[int], seed: int = 0) -> list[np.ndarray]:
    """Return a random 3x3 kernel for each layer. The first layer takes the three colour channels as input."""
    rng = np.random.default_rng(seed)
    return [
        rng.normal(
            0, np.sqrt(2 / (9 * in_channels)), (out_channels, in_channels, 3, 3)
        ).astype(np.float32)
        for in_channels, out_channels in zip([3, *channels], channels)
    ]


def convolutional_model(
    kernels: Sequence[np.ndarray], image_size: int, batch_size: int | str = "n"
) -> bytes:
    """Serialize a stack of stride-2 convolutions with ReLU, with layers named ``block1``, ``block2`` and so on."""
    graph, previous_output = [(2, "sample")], "image"
    strides = _encode_message((1, "strides"), (8, 2), (8, 2), (20, INTS_ATTRIBUTE))
    for layer, kernel in enumerate(kernels, 1):
        weights_name = f"kernel{layer}"
        conv_output = f"linear{layer}"
        block_output = f"block{layer}"
        shape = [(1, dim) for dim in kernel.shape]
        graph += [
            (
                5,
                _encode_message(
                    *shape, (2, FLOAT_TYPE), (8, weights_name), (9, kernel.tobytes())
                ),
            ),
            (
                1,
                _encode_message(
                    (1, previous_output),
                    (1, weights_name),
                    (2, conv_output),
                    (4, "Conv"),
                    (5, strides),
                ),
            ),
            (1, _encode_message((1, conv_output), (2, block_output), (4, "Relu"))),
        ]
        previous_output = block_output
    input_dims = [
        (1, _encode_message((2 if isinstance(dim, str) else 1, dim)))
        for dim in (batch_size, 3, image_size, image_size)
    ]
    image_type = _encode_message(
        (1, _encode_message((1, FLOAT_TYPE), (2, _encode_message(*input_dims))))
    )
    graph += [
        (11, _encode_message((1, "image"), (2, image_type))),
        (12, _encode_message((1, previous_output))),
    ]
    return _encode_message(
        (1, 8), (7, _encode_message(*graph)), (8, _encode_message((2, 17)))
    )
