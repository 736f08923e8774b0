"""SQL expressions that convert a model's margin (log-odds of fraud) into reported values."""

PROBABILITY_DECIMALS = 3


def probability(margin: str = "margin") -> str:
    """Convert a margin to a fraud probability with the sigmoid function."""
    return f"(1D / (1D + exp(-{margin})))"


def round_probability(raw_probability: str = "probability") -> str:
    """Round a probability for reporting. Flags never use the rounded value, so 0.5 can appear with either flag."""
    return f"round({raw_probability}, {PROBABILITY_DECIMALS})"


def argmax_abs(contributions: str = "contributions") -> str:
    """Return the 1-based index of the largest absolute value in an array, taking the first on ties."""
    magnitudes = f"transform({contributions}, contribution -> abs(contribution))"
    return f"int(array_position({magnitudes}, array_max({magnitudes})))"
