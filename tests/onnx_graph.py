"""A tiny ONNX detector graph written as raw protobuf, for tests.

It returns one box: fixed corners, the image's largest pixel value as the score,
and a fixed class.
"""

import struct


def _varint(n: int) -> bytes:
    out = b""
    n &= (1 << 64) - 1
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out += bytes([b | 0x80])
        else:
            return out + bytes([b])


def _field(num: int, value) -> bytes:
    if isinstance(value, int):
        return _varint(num << 3) + _varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _varint(num << 3 | 2) + _varint(len(data)) + data


def _tensor(name: str, dims, data_type: int, raw: bytes) -> bytes:
    return b"".join(_field(1, d) for d in dims) + _field(2, data_type) + _field(8, name) + _field(9, raw)


def _value_info(name: str, elem_type: int, dims) -> bytes:
    shape = b"".join(_field(1, _field(1, d) if isinstance(d, int) else _field(2, d)) for d in dims)
    tensor_type = _field(1, elem_type) + _field(2, shape)
    return _field(1, name) + _field(2, _field(1, tensor_type))


def _node(op: str, inputs, outputs, attrs=()) -> bytes:
    body = b"".join(_field(1, i) for i in inputs) + b"".join(_field(2, o) for o in outputs) + _field(4, op)
    for name, value in attrs:
        body += _field(5, _field(1, name) + _field(20, 2) + _field(3, value))
    return body


def detector_model(box=(1.0, 2.0, 3.0, 4.0), class_id=2.0) -> bytes:
    floats = lambda xs: struct.pack(f"<{len(xs)}f", *xs)
    inits = [
        _tensor("box", [1, 4], 1, floats(box)),
        _tensor("cls", [1, 1], 1, floats([class_id])),
        _tensor("shape", [2], 7, struct.pack("<2q", 1, 1)),
    ]
    nodes = [
        _node("ReduceMax", ["images"], ["m"], [("keepdims", 1)]),
        _node("Reshape", ["m", "shape"], ["score"]),
        _node("Concat", ["box", "score", "cls"], ["detections"], [("axis", 1)]),
    ]
    graph = b"".join(_field(1, n) for n in nodes) + _field(2, "test")
    graph += b"".join(_field(5, t) for t in inits)
    graph += _field(11, _value_info("images", 1, [1, 3, "h", "w"])) + _field(12, _value_info("detections", 1, [1, 6]))
    opset = _field(1, "") + _field(2, 13)
    return _field(1, 8) + _field(8, opset) + _field(7, graph)
