"""Exceptions raised to fail a job rather than produce incorrect results."""


class InputError(ValueError):
    """An input is missing, has no usable data, or is incompatible with the given options."""


class ConvergenceError(ArithmeticError):
    """An iterative algorithm did not converge, so its result would be incorrect."""
