"""Bidirectional LSTM inference with ONNX Runtime, whose kernels are faster than NumPy's."""

from collections.abc import Callable

import numpy as np
import onnxruntime

# The ONNX data type code for float32, and the field numbers of the ONNX protobuf messages.
_FLOAT = 1
_FIELDS = {
    "Model": {"ir_version": 1, "graph": 7, "opset_import": 8},
    "OperatorSetId": {"version": 2},
    "Graph": {"node": 1, "name": 2, "initializer": 5, "input": 11, "output": 12},
    "Node": {"input": 1, "output": 2, "op_type": 4},
    "Tensor": {"dims": 1, "data_type": 2, "name": 8, "raw_data": 9},
    "ValueInfo": {"name": 1, "type": 2},
    "Type": {"tensor_type": 1},
    "TensorType": {"elem_type": 1},
}
_GATES = {
    "admit": "Sigmoid",
    "forget": "Sigmoid",
    "reveal": "Sigmoid",
    "candidate": "Tanh",
}
# One time step (character) for all windows in both directions, as (output, operator, inputs). The
# built-in LSTM operator processes one window at a time, which is slow for such a small state.
_STEP_NODES = [
    *((f"{gate}_sum", "MatMul", f"to_{gate}", "inputs") for gate in _GATES),
    *((gate, activation, f"{gate}_sum") for gate, activation in _GATES.items()),
    ("kept", "Mul", "forget", "last_cell"),
    ("added", "Mul", "admit", "candidate"),
    ("cell", "Add", "kept", "added"),
    ("squashed", "Tanh", "cell"),
    ("state", "Mul", "reveal", "squashed"),
    ("votes", "MatMul", "emission", "state"),
]


def compile_network(
    embedding: np.ndarray, gates: np.ndarray, emission: np.ndarray, tag_bias: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps (time, window) symbols to (time, tag, window) scores.

    The weights are laid out as in :class:`tagger.Weights`. Inference is single-threaded.
    """
    session = _create_step_session(gates, emission)
    n_hidden = emission.shape[2]

    def compute_tag_scores(symbols: np.ndarray) -> np.ndarray:
        n_steps, n_windows = symbols.shape
        scores = np.tile(tag_bias[:, None], (n_steps, 1, n_windows))
        inputs = np.ones((2, gates.shape[2], n_windows), np.float32)
        hidden = cell = np.zeros((2, n_hidden, n_windows), np.float32)
        embedded = embedding.take(symbols, axis=1)
        for t in range(n_steps):
            inputs[:, :n_hidden] = hidden
            inputs[0, n_hidden:-1], inputs[1, n_hidden:-1] = (
                embedded[:, t],
                embedded[:, ~t],
            )
            cell, hidden, step_scores = session.run(
                None, {"inputs": inputs, "last_cell": cell}
            )
            scores[t] += step_scores[0]
            scores[~t] += step_scores[1]
        return scores

    return compute_tag_scores


def _create_step_session(
    gates: np.ndarray, emission: np.ndarray
) -> onnxruntime.InferenceSession:
    initializers = [_encode_tensor("emission", emission)]
    for (gate, activation), weights in zip(
        _GATES.items(), np.split(gates, 4, axis=1), strict=True
    ):
        # The gates were trained with a shifted tanh(x), which is equivalent to sigmoid(2x).
        initializers.append(
            _encode_tensor(
                f"to_{gate}", 2 * weights if activation == "Sigmoid" else weights
            )
        )
    graph = _encode_message(
        "Graph",
        name="step",
        node=[
            _encode_message("Node", output=out, op_type=op, input=inputs)
            for out, op, *inputs in _STEP_NODES
        ],
        initializer=initializers,
        input=[_encode_value_info("inputs"), _encode_value_info("last_cell")],
        output=[
            _encode_value_info("cell"),
            _encode_value_info("state"),
            _encode_value_info("votes"),
        ],
    )
    opset = _encode_message("OperatorSetId", version=14)
    model = _encode_message("Model", ir_version=8, graph=graph, opset_import=opset)
    onnxruntime.disable_telemetry_events()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(model, options, ["CPUExecutionProvider"])


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    raw_data = values.astype("<f4").tobytes()
    return _encode_message(
        "Tensor", name=name, dims=[*values.shape], data_type=_FLOAT, raw_data=raw_data
    )


def _encode_value_info(name: str) -> bytes:
    tensor_type = _encode_message("TensorType", elem_type=_FLOAT)
    return _encode_message(
        "ValueInfo", name=name, type=_encode_message("Type", tensor_type=tensor_type)
    )


def _encode_message(message_type: str, **fields: int | str | bytes | list) -> bytes:
    """Serialize a protobuf message. Lists are repeated fields, and bytes may be nested messages."""
    parts = []
    for name, values in fields.items():
        tag = _FIELDS[message_type][name] << 3
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts += _encode_varint(tag), _encode_varint(value)
            else:
                payload = value.encode() if isinstance(value, str) else value
                parts += _encode_varint(tag | 2), _encode_varint(len(payload)), payload
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
