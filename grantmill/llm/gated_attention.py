"""Gated attention network for multiple instance classification of bags of passages.

See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018).
"""

from typing import NamedTuple

import numpy as np

from grantmill.llm.batches import concat_ranges
from grantmill.llm.passages import NUM_FEATURES, Bags

_HIDDEN, _GATES = 32, 16
_PARAM_SHAPES = {
    "encoder": (NUM_FEATURES, _HIDDEN),
    "encoder_bias": (_HIDDEN,),
    "content": (_HIDDEN, _GATES),
    "gate": (_HIDDEN, _GATES),
    "attention": (_GATES,),
    "output": (_HIDDEN,),
    "output_bias": (1,),
}
_PARAM_END_OFFSETS = np.cumsum([np.prod(shape) for shape in _PARAM_SHAPES.values()])


class Network(NamedTuple):
    """Network parameters, stored as views into a flat weight vector.

    A passage x is encoded as h = tanh(x @ encoder + encoder_bias). Its attention weight is the
    softmax, within its bag, of (tanh(h @ content) * sigmoid(h @ gate)) @ attention. A bag's logit
    is pooled @ output + output_bias, where pooled is the attention-weighted sum of its encodings.
    """

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray) -> "Network":
        params = zip(_PARAM_SHAPES.items(), np.split(weights, _PARAM_END_OFFSETS))
        return cls(**{name: param.reshape(shape) for (name, shape), param in params})


class ForwardPass(NamedTuple):
    """Forward pass activations. ``pooled`` and ``scores`` are per bag; the rest are per passage."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def init_weights(positive_rate: float, seed: int) -> np.ndarray:
    """Initialize random weights such that every bag initially scores ``positive_rate``."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(_PARAM_END_OFFSETS[-1])
    network = Network.of(weights)
    for layer in (network.encoder, network.content, network.gate, network.attention):
        layer[:] = rng.normal(0, len(layer) ** -0.5, layer.shape)
    network.output_bias[:] = np.log(positive_rate / (1 - positive_rate))
    return weights


def forward(weights: np.ndarray, bags: Bags) -> ForwardPass:
    """Run the forward pass. Every bag must be non-empty."""
    network = Network.of(weights)
    bag_offsets = np.cumsum(bags.sizes) - bags.sizes
    inputs = bags.features / 255
    encoded = np.tanh(inputs @ network.encoder + network.encoder_bias)
    content = np.tanh(encoded @ network.content)
    gate = _sigmoid(encoded @ network.gate)
    attn_logits = (content * gate) @ network.attention
    attention = np.exp(
        attn_logits
        - np.repeat(np.maximum.reduceat(attn_logits, bag_offsets), bags.sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_offsets), bags.sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
    scores = _sigmoid(pooled @ network.output + network.output_bias)
    return ForwardPass(inputs, encoded, content, gate, attention, pooled, scores)


def compute_gradient(weights: np.ndarray, bags: Bags, labels: np.ndarray) -> np.ndarray:
    """Compute the gradient of the bags' mean log loss with respect to the weights."""
    network = Network.of(weights)
    activations = forward(weights, bags)
    grad_logits = (activations.scores - labels) / len(labels)
    weighted_grad = np.repeat(grad_logits, bags.sizes) * activations.attention
    centered_logits = activations.encoded @ network.output - np.repeat(
        activations.pooled @ network.output, bags.sizes
    )
    grad_gated = np.outer(weighted_grad * centered_logits, network.attention)
    grad_content = grad_gated * activations.gate * (1 - activations.content**2)
    grad_gate = (
        grad_gated * activations.content * activations.gate * (1 - activations.gate)
    )
    grad_encoded = np.outer(weighted_grad, network.output)
    grad_encoded += grad_content @ network.content.T + grad_gate @ network.gate.T
    grad_encoded *= 1 - activations.encoded**2
    grads = Network(
        encoder=activations.inputs.T @ grad_encoded,
        encoder_bias=grad_encoded.sum(axis=0),
        content=activations.encoded.T @ grad_content,
        gate=activations.encoded.T @ grad_gate,
        attention=(weighted_grad * centered_logits)
        @ (activations.content * activations.gate),
        output=grad_logits @ activations.pooled,
        output_bias=grad_logits.sum(keepdims=True),
    )
    return np.concatenate([grad.ravel() for grad in grads])


def run_adam(
    weights: np.ndarray,
    bags: Bags,
    labels: np.ndarray,
    batches: np.ndarray,
    learning_rates: np.ndarray,
    weight_decay: float,
) -> np.ndarray:
    """Run one AdamW step per (batch, learning rate) pair and return the updated weights."""
    bag_offsets = np.cumsum(bags.sizes) - bags.sizes
    exp_avg = 0.0
    exp_avg_sq = 0.0
    for step, (bag_idx, lr) in enumerate(zip(batches, learning_rates), 1):
        sizes = bags.sizes[bag_idx]
        batch = Bags(bags.features[concat_ranges(bag_offsets[bag_idx], sizes)], sizes)
        grad = compute_gradient(weights, batch, labels[bag_idx])
        exp_avg = 0.9 * exp_avg + 0.1 * grad
        exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * grad**2
        update = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - lr * (update + weight_decay * weights)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
