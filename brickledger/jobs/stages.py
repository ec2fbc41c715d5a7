"""Report which stage of a job failed, so operators know which outputs are unaffected."""

from collections.abc import Iterator
from contextlib import contextmanager


class StageFailed(RuntimeError):
    """Raised when a job fails at ``stage``, wrapping the cause. No later stage has run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Wrap any exception raised in the block in ``StageFailed``."""
    try:
        yield
    except Exception as cause:
        raise StageFailed(name, cause) from cause
