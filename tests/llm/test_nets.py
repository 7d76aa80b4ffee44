import numpy as np
import pytest

from pagelex.llm.nets import Gru, Lstm


@pytest.mark.parametrize("kind", [Gru, Lstm])
def test_gradients_match_differences(kind):
    r = np.random.default_rng(0)
    cell, size = kind(), 3
    inputs, weights = r.normal(size=(5, 2, kind.gates * size)), r.normal(size=(size, kind.gates * size))
    aim = r.normal(size=(5, 2, size))
    cell.forward(inputs, weights, keep=True)
    found = cell.backward(aim)
    for array, gradient in zip((inputs, weights), found):
        for _ in range(20):
            at = tuple(r.integers(n) for n in array.shape)
            old, values = array[at], []
            for step in (1e-5, -1e-5):
                array[at] = old + step
                values.append((kind().forward(inputs, weights) * aim).sum())
            array[at] = old
            assert abs((values[0] - values[1]) / 2e-5 - gradient[at]) < 1e-6
