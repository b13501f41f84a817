import pytest


@pytest.fixture
def outcomes(frame):
    """Return a function that evaluates an expression for each value of column ``x``, as ``{value: result}``."""

    def evaluate(expression, values, data_type="string"):
        results = (
            frame([(value,) for value in values], f"x {data_type}")
            .select(expression)
            .collect()
        )
        return {value: result for value, (result,) in zip(values, results, strict=True)}

    return evaluate
