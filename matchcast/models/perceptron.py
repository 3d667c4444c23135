"""The arithmetic of a one-hidden-layer ReLU regressor, as it runs on one task's rows."""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Ship this module with the tasks, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_INPUTS = 4

# So few rows keep their hidden layer in the processor's cache.
_ROWS_PER_MATMUL = 800

_CACHE_LINE_BYTES = 64

# Times this power of two, a unit's value lies below 1, so its ceiling is 1 if the unit is active
# and otherwise 0.
_DOWNSCALE_FACTOR = 2.0**-100

# Adam's decay rates and guard against division by zero (Kingma and Ba, 2015).
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999
_ADAM_EPSILON = 1e-8


class Network(NamedTuple):
    """All parameters in one vector: per unit its input weights, bias and output weight, and last
    the intercept."""

    values: np.ndarray

    @classmethod
    def of(cls, weights, biases, outputs, intercept: float) -> "Network":
        """Assemble a network from its parts."""
        return cls(np.append(np.column_stack([weights, biases, outputs]), intercept))

    @property
    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """The input weights (one row per unit), biases, output weights and intercept."""
        units = self.values[:-1].reshape(-1, NUM_INPUTS + 2)
        return (
            units[:, :NUM_INPUTS],
            units[:, NUM_INPUTS],
            units[:, NUM_INPUTS + 1],
            self.values[-1],
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """The output for each row of `inputs`.

        Matrix products may sum in another order from row to row. Going unit by unit gives equal
        inputs equal outputs to the last bit, so that their rounded scores cannot differ.
        """
        weights, biases, outputs, intercept = self.parts
        columns = np.ascontiguousarray(inputs.T)
        total = np.full(len(inputs), intercept)
        for unit_weights, bias, output in zip(weights, biases, outputs, strict=True):
            weighted = (unit_weights[:, None] * columns).sum(axis=0)
            total += output * np.maximum(bias + weighted, 0.0)
        return total

    def reading(self, offset: np.ndarray, scale: np.ndarray) -> "Network":
        """The network that gives for `x` what this one gives for `offset + scale * x`."""
        weights, biases, outputs, intercept = self.parts
        return Network.of(
            weights * scale, biases + weights @ offset, outputs, intercept
        )

    def gradient(
        self, inputs: np.ndarray, labels: np.ndarray, penalty: float
    ) -> np.ndarray:
        """The gradient of (squared errors + `penalty` * squared weights) / (2 * rows)."""
        stack = _NetworkStack((1, 1, len(self.values)), len(labels), penalty)
        stack.values[:] = stack.joined(self.values[None, None])
        stack.batch[:, 0] = np.column_stack([add_bias_column(inputs), labels]).T
        stack.count_rows([len(labels)])
        return stack.apart(stack.gradient())[0, 0]

    def mean_squared_error(self, rows: np.ndarray, labels: np.ndarray) -> float:
        """The error on `rows` from `with_ones`. A mean can afford the last bit of `predict`."""
        weights, biases, outputs, intercept = self.parts
        # max(x, 0) is (x + |x|) / 2, of which only the cheaper |x| must be taken unit by unit.
        layer = np.column_stack([weights, biases])
        halves = outputs / 2
        errors = rows @ (halves @ layer) + intercept - labels
        room = _aligned_zeros(len(layer), _ROWS_PER_MATMUL)
        for start in range(0, len(rows), _ROWS_PER_MATMUL):
            part = slice(start, start + _ROWS_PER_MATMUL)
            hidden = np.matmul(layer, rows[part].T, out=room[:, : len(rows) - start])
            errors[part] += halves @ np.abs(hidden, out=hidden)
        return np.mean(errors**2)


class _NetworkStack:
    """A network per label and shard, and the arrays in which their gradients are worked out.

    `values` holds all units' first weights, then their second ones, and so on, and last the
    intercepts. `batch` is indexed by column, shard and row; rows of zeros do not count. So each
    operation runs along one long stretch of memory, and all steps use the same arrays. The networks
    take turns in a single hidden layer, which therefore stays in the processor's cache.
    """

    def __init__(self, shape: tuple[int, int, int], batch_rows: int, penalty: float):
        labels, shards, size = shape
        places = np.arange(math.prod(shape)).reshape(shape)
        by_role = np.moveaxis(
            places[..., :-1].reshape(labels, shards, -1, NUM_INPUTS + 2), -1, 0
        )
        self._shape = shape
        self._order = np.append(by_role, places[..., -1])

        def parts(vector: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            units = vector[: by_role.size].reshape(by_role.shape)
            return units[:-1], units[-1], vector[by_role.size :].reshape(labels, shards)

        self.values, self._slopes, self._penalties, self._shares, self.spare = (
            _aligned_zeros(places.size) for _ in range(5)
        )
        self._value_parts, self._slope_parts = parts(self.values), parts(self._slopes)
        layer_penalties, output_penalties, _ = parts(self._penalties)
        layer_penalties[:NUM_INPUTS] = output_penalties[:] = penalty
        self._shard_of = self._order // size % shards
        self.batch = _aligned_zeros(NUM_INPUTS + 1 + labels, shards, batch_rows)
        self._errors = _aligned_zeros(labels, shards, batch_rows)
        self._per_row = _aligned_zeros(NUM_INPUTS + 1, batch_rows)
        self._per_unit = _aligned_zeros(NUM_INPUTS + 1, *by_role.shape[1:])
        self._grown_outputs = _aligned_zeros(*by_role.shape[1:])
        # `maximum` is much faster against an array of zeros than against the number.
        self._hidden, self._zeros = (
            _aligned_zeros(by_role.shape[-1], batch_rows) for _ in range(2)
        )
        self._turns = [
            (
                self.batch[: NUM_INPUTS + 1, shard],
                self._per_unit[:, label, shard],
                self._grown_outputs[label, shard],
                self._errors[label, shard],
            )
            for shard, label in np.ndindex(shards, labels)
        ]

    def joined(self, networks: np.ndarray) -> np.ndarray:
        """One vector per label and shard, all in the order of `values`."""
        return np.broadcast_to(networks, self._shape).take(self._order)

    def apart(self, vector: np.ndarray) -> np.ndarray:
        """Undo `joined`."""
        networks = np.empty(self._shape)
        networks.put(self._order, vector)
        return networks

    def count_rows(self, rows: Sequence[int]) -> None:
        """Set how many rows each shard has in the batches from now on."""
        self._shares[:] = 1 / np.take(rows, self._shard_of)

    def gradient(self) -> np.ndarray:
        """Every network's `Network.gradient` on `batch`. The next call overwrites it.

        An active unit is linear, so one product of the errors with the pattern of active units
        gives the slopes of both layers.
        """
        layer, outputs, intercepts = self._value_parts
        layer_slopes, output_slopes, intercept_slopes = self._slope_parts
        ones = self.batch[NUM_INPUTS]
        labels = self.batch[NUM_INPUTS + 1 :]
        per_unit, errors = self._per_unit, self._errors

        np.multiply(layer, _DOWNSCALE_FACTOR, out=per_unit)
        np.multiply(outputs, 1 / _DOWNSCALE_FACTOR, out=self._grown_outputs)
        np.multiply(intercepts[..., None], ones, out=errors)
        errors -= labels
        for turn in self._turns:
            self._propagate(*turn)

        np.multiply(per_unit, outputs, out=layer_slopes)
        per_unit *= layer
        np.add.reduce(per_unit, out=output_slopes)
        np.add.reduce(errors, axis=-1, out=intercept_slopes)
        self._slopes += np.multiply(self._penalties, self.values, out=self.spare)
        self._slopes *= self._shares
        return self._slopes

    def _propagate(
        self,
        inputs: np.ndarray,
        per_unit: np.ndarray,
        outputs: np.ndarray,
        errors: np.ndarray,
    ) -> None:
        """Add one network's units to its `errors`.

        `per_unit` comes with their shrunk weights, and leaves with the sums of input times error
        over the rows where each is active.
        """
        hidden = np.matmul(per_unit.T, inputs, out=self._hidden)
        errors += outputs.dot(np.maximum(hidden, self._zeros, out=hidden))
        active = np.ceil(hidden, out=hidden)
        per_row = np.multiply(inputs, errors, out=self._per_row)
        # Products with vectors read `active` where it lies; one with a matrix would copy it first.
        np.matmul(active, per_row[..., None], out=per_unit[..., None])


def add_bias_column(inputs: np.ndarray) -> np.ndarray:
    """The inputs and a column of ones, which lets the biases count as weights."""
    return np.column_stack([inputs, np.ones(len(inputs))])


def init_random_network(
    units: int, intercept: float, random: np.random.Generator
) -> Network:
    """An untrained network with uniform weights (Glorot and Bengio, 2010)."""
    hidden = np.sqrt(6 / (NUM_INPUTS + units))
    output = np.sqrt(6 / (units + 1))
    return Network.of(
        random.uniform(-hidden, hidden, (units, NUM_INPUTS)),
        random.uniform(-hidden, hidden, units),
        random.uniform(-output, output, units),
        intercept,
    )


def adam_step(
    state: Sequence[np.ndarray],
    gradient: np.ndarray,
    step: int,
    learning_rate: float,
    spare: np.ndarray | None = None,
) -> None:
    """Update `state`, the parameters and Adam's two running means, in place.

    `spare` takes the intermediate results.
    """
    values, mean, square = state
    change = np.subtract(gradient, mean, out=spare)
    change *= 1 - _ADAM_BETA1
    mean += change
    np.multiply(gradient, gradient, out=change)
    change -= square
    change *= 1 - _ADAM_BETA2
    square += change
    np.sqrt(square, out=change)
    change += _ADAM_EPSILON
    np.divide(mean, change, out=change)
    change *= learning_rate * math.sqrt(1 - _ADAM_BETA2**step) / (1 - _ADAM_BETA1**step)
    values -= change


class MiniBatchTrainer(NamedTuple):
    """Some epochs of mini-batch Adam on shards, whose rows are `with_ones` and then the labels."""

    epochs: range
    batch_rows: int
    learning_rate: float
    penalty: float
    seed: int

    def batching(self, shard: np.ndarray) -> tuple[int, int]:
        """The number of batches in an epoch, and the rows that each has room for."""
        return math.ceil(len(shard) / self.batch_rows), min(len(shard), self.batch_rows)

    def train(self, states: np.ndarray, shards: list[np.ndarray]) -> np.ndarray:
        """Per shard, the `states` (one per label) after training on that shard alone.

        The shards have the same `batching` and go in step, because for a single small network
        starting an array operation costs more than its arithmetic.
        """
        steps, width = self.batching(shards[0])
        stack = _NetworkStack(
            (len(states), len(shards), states.shape[-1]), width, self.penalty
        )
        state = [
            stack.values,
            _aligned_zeros(stack.values.size),
            _aligned_zeros(stack.values.size),
        ]
        for vector, start in zip(state, states.swapaxes(0, 1), strict=True):
            vector[:] = stack.joined(start[:, None])
        batches = np.empty((*stack.batch.shape[:2], steps, width))
        sizes = [
            len(shard) // steps + (np.arange(steps) < len(shard) % steps)
            for shard in shards
        ]
        resized_at = {0, *(len(shard) % steps for shard in shards)}
        for epoch in self.epochs:
            for place, shard in enumerate(shards):
                self._shuffle(shard, epoch, sizes[place], batches[:, place])
            for step in range(steps):
                if step in resized_at:
                    stack.count_rows([rows[step] for rows in sizes])
                stack.batch[:] = batches[:, :, step]
                number = epoch * steps + step + 1
                adam_step(
                    state, stack.gradient(), number, self.learning_rate, stack.spare
                )
        return np.stack([stack.apart(vector) for vector in state], axis=2).swapaxes(
            0, 1
        )

    def _shuffle(
        self, shard: np.ndarray, epoch: int, sizes: np.ndarray, out: np.ndarray
    ) -> None:
        """Deal each column into an epoch's batches of the given `sizes`, filled up with zeros."""
        filled = np.arange(out.shape[-1]) < sizes[:, None]
        places = np.zeros(filled.shape, np.intp)
        places[filled] = np.random.default_rng([self.seed, epoch]).permutation(
            len(shard)
        )
        gaps = np.flatnonzero(~filled)
        for column, batches in zip(shard.T, out, strict=True):
            # Checking the places would make `take` work on a copy of its output.
            column.take(places, out=batches, mode="clip").put(gaps, 0.0)


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Zeros that start at a cache line, so that no vector instruction straddles two lines."""
    memory = np.zeros(8 * math.prod(shape) + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        shape, np.float64, memory, -memory.ctypes.data % _CACHE_LINE_BYTES
    )
