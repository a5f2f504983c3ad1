"""Exception raised by jobs for invalid input or configuration."""


class InputError(ValueError):
    """Raised when a job's input or configuration is invalid. The message explains what to fix."""
